"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed character trigrams.  Each language is
described by a few centroids, found by spherical k-means, because one language
holds several kinds of text.  The language of the centroid with the highest cosine
wins; a text farther from it than nearly all training texts were is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import hashed_ngrams, letter_codes
from hearth.sources import read_table

BITS = 12
UNDETERMINED = "und"


def trigram_counts(text: str | None) -> np.ndarray:
    """Trigram counts of a text by bucket; all zero if it is null or has no letter."""
    counts = np.zeros(1 << BITS, np.float32)
    for codes in letter_codes(text or ""):
        if (codes != 32).any():
            counts += np.bincount(hashed_ngrams(codes, (3,), BITS), minlength=1 << BITS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids as unit rows, with the language and the lowest accepted cosine of each."""

    languages: tuple[str, ...]
    owner: np.ndarray
    centroids: np.ndarray
    floor: np.ndarray
    idf: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and the cosine to it, for each row of counts."""
        cosines = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
        best = cosines.argmax(1)
        return best, cosines[np.arange(len(best)), best]


def _cluster(rows: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means, seeded by farthest points so that the result is the same each time."""
    centres = [_unit(rows.mean(0))]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[(rows @ np.array(centres).T).max(1).argmin()])
    centroids = np.array(centres)
    for _ in range(steps):
        nearest = (rows @ centroids.T).argmax(1)
        centroids = _unit(np.array([rows[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centroids)]))
    return centroids.astype(np.float32)


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", *, per_language: int = 600, clusters: int = 3) -> LanguageModel:
    """Fit centroids on about ``per_language`` labelled texts of each language.

    The texts are chosen by a hash of their content, in proportion to each language's
    count.  Only their count vectors, of fixed size, reach the driver.  Rows without text
    or language are left out.  Without any usable row the model knows no language and
    every text is undetermined.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    totals = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel((), np.zeros(0, int), np.zeros((0, 1 << BITS), np.float32), np.zeros(0), np.ones(1 << BITS, np.float32))
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    counted = F.pandas_udf(lambda texts: texts.map(lambda t: trigram_counts(t).tobytes()), "binary")
    sample = usable.where(drawn <= share[F.col("lang")]).limit(2 * per_language * len(totals)).select("lang", counted("text").alias("counts")).toPandas()
    counts = np.array([np.frombuffer(x, np.float32) for x in sample["counts"]]).reshape(len(sample), 1 << BITS)
    full = counts.any(1)
    counts, langs = counts[full], sample["lang"].to_numpy()[full]
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    rows = _unit(np.log1p(counts) * idf)
    names, owner, centroids, floor = sorted(set(langs)), [], [], []
    for i, name in enumerate(names):
        own = rows[langs == name]
        found = _cluster(own, clusters)
        centroids.append(found)
        owner += [i] * len(found)
        floor += [float(np.quantile((own @ found.T).max(1), 0.01)) * 0.5] * len(found)
    stacked = np.vstack(centroids) if centroids else np.zeros((0, 1 << BITS), np.float32)
    return LanguageModel(tuple(names), np.array(owner, int), stacked, np.array(floor), idf)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct column: the nearest language, the cosine to it (0 to 1), and whether the distance rejects it.

    Null texts and texts without a letter get ``und``, 0.0 and true.
    """

    def identify(texts: pd.Series) -> pd.DataFrame:
        langs, scores, rejected = [], [], []
        for start in range(0, len(texts), 256):
            counts = np.array([trigram_counts(t) for t in texts.iloc[start : start + 256]])
            known = counts.any(1) & bool(model.languages)
            best, cosine = model.nearest(counts) if model.languages else (np.zeros(len(counts), int), np.zeros(len(counts)))
            langs += [model.languages[model.owner[b]] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            scores += np.where(known, np.clip(cosine, 0, 1), 0.0).tolist()
            rejected += [not k or bool(c < model.floor[b]) for b, c, k in zip(best, cosine, known, strict=True)]
        return pd.DataFrame({"lang": langs, "score": scores, "rejected": rejected})

    return F.pandas_udf(identify, "lang string, score double, rejected boolean")(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Rows whose ``held_out`` is true took no part in the fit, so accuracy can be measured on them.
    """
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected"))
