"""Toxicity scores from averaged subword embeddings and a softmax layer.

A text is the bag of its character n-grams.  Each n-gram bucket has an embedding, the
text's vector is their average, and a softmax layer turns it into two class
probabilities.  Embeddings and layer are trained together.  A misspelt or inflected
insult shares most n-grams with the forms seen in training, so it scores alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import hashed_ngrams, letter_codes
from hearth.sources import read_table

BITS = 18
SIZES = (3, 4, 5)
THRESHOLD = 0.7
RARE, COMMON = 0.003, 0.15


def _buckets(text: str | None) -> list[np.ndarray]:
    return [hashed_ngrams(codes, SIZES, BITS) for codes in letter_codes(text or "")]


@dataclass(frozen=True)
class ToxicityModel:
    """Because averaging is linear, embeddings and layer fold into one weight per bucket."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total = count = 0.0
        for grams in _buckets(text):
            total += float(self.weights[grams].sum(dtype=np.float64))
            count += len(grams)
        return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + self.bias, -30, 30))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, *, size: int = 4, steps: int = 60, rate: float = 0.1, decay: float = 3e-4, scale: float = 100.0) -> ToxicityModel:
    """Train embeddings and softmax layer on bags of (buckets, shares) by Adam over all rows, at a rate that falls to zero.

    The classes weigh the same in the loss, so scores are those of a corpus with as many toxic as clean texts.
    ``decay`` keeps the weights small, as the model would otherwise learn its texts by heart.  ``scale`` multiplies the averages, which
    are tiny when a few words among hundreds decide.  Buckets in under ``RARE`` of
    the texts, or over ``COMMON`` of the clean ones, tell little about the class and keep a zero embedding.
    """
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.sign(toxic.mean() - 0.5) * 5) if len(toxic) else -5.0)
    rng = np.random.default_rng(7)
    texts_with = np.bincount(np.concatenate([b for b, _ in bags]), minlength=1 << BITS)
    clean_with = np.bincount(np.concatenate([b for (b, _), t in zip(bags, toxic, strict=True) if not t]), minlength=1 << BITS)
    telling = (texts_with >= max(2, len(bags) * RARE)) & (clean_with <= (toxic == 0).sum() * COMMON)
    bags = [(b[telling[b]], s[telling[b]]) for b, s in bags]
    row = np.repeat(np.arange(len(bags), dtype=np.int32), [len(b) for b, _ in bags])
    used = np.flatnonzero(telling)
    gram = (np.cumsum(telling, dtype=np.int32) - 1)[np.concatenate([b for b, _ in bags])]
    share = np.concatenate([s for _, s in bags]).astype(np.float32) * scale
    weight = np.where(toxic == 1, 0.5 / (toxic == 1).sum(), 0.5 / (toxic == 0).sum())
    params = [rng.normal(0, 0.01, (len(used), size)).astype(np.float32), rng.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    target = np.stack([1 - toxic, toxic], 1)
    for step in range(1, steps + 1):
        embeddings, layer, bias = params
        text = np.stack([np.bincount(row, share * embeddings[gram, k], len(bags)) for k in range(size)], 1)
        logits = text @ layer + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - target) * weight[:, None]
        # Both columns of the error are opposite, so one pass over the bags gives every embedding's gradient.
        pull = np.bincount(gram, share * error[row, 1], len(used))
        slopes = [np.outer(pull, layer[:, 1] - layer[:, 0]) + decay * embeddings, text.T @ error + decay * layer, error.sum(0)]
        for param, slope, (mean, square) in zip(params, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            param -= rate * (1 - (step - 1) / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    embeddings, layer, bias = params
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = scale * embeddings @ (layer[:, 1] - layer[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and each one's share of its n-grams."""
    grams = np.concatenate(_buckets(text))
    found, counts = np.unique(grams, return_counts=True)
    return found.astype(np.uint32), (counts / max(1, len(grams))).astype(np.float32)


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, *, per_class: int = 1200) -> ToxicityModel:
    """Fit on about ``per_class`` documents (doc_id, text) of each class in labels (doc_id, toxic).

    They are chosen by a hash of their id.  One task trains on them and returns the
    weights.  Documents without text and labels other than 0 and 1 are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    share = F.when(F.col("toxic") == 1, per_class / max(totals.get(1, 1), 1)).otherwise(per_class / max(totals.get(0, 1), 1))
    chosen = F.broadcast(known.where(drawn <= share).limit(4 * per_class))
    sample = documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted((i, toxic, text) for batch in batches for i, text, toxic in batch.itertuples(index=False))
        model = train([bag(text) for _, _, text in rows], np.array([toxic for _, toxic, _ in rows], int))
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    row = sample.repartition(1).mapInPandas(fit, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(row["weights"], np.float32), row["bias"]) if row else train([], np.zeros(0, int))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the score of an empty bag."""
    return F.pandas_udf(lambda texts: texts.map(model.score).astype("float64"), "double")(text)


def _in_fit() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 != 1


def model_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents, leaving a third of all ids out for measuring."""
    return fit_toxicity_model(documents, labels.where(_in_fit()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and decision for every document; ``held_out`` rows took no part in the fit."""
    documents = read_table(spark, sf_dir, "documents")
    model = model_from_labels(documents, read_table(spark, sf_dir, "labels"))
    scored = documents.select("doc_id", (~_in_fit()).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
