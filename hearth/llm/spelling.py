"""Grouping spelling variants: words that differ by one letter, joined to their most frequent form.

Comparing every two words is out of the question, and so is listing every string one edit away, over an
alphabet of dozens of letters.  So letters are hashed to a few symbols first.  If two words are one edit apart,
their reduced words are equal or one edit apart too.  The reduced words' full one-edit neighbourhoods are small;
they are joined to the reduced vocabulary, and the words behind each match are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import stored
from hearth.session import shuffle_partitions

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters by falling frequency, so that dealing them out in turn gives symbols that are about equally common.
BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = 6
#: Reduced words are numbers: the sum of each symbol times a power of the base, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BACK = np.uint64(pow(BASE, -1, 1 << 64))


def document_words(documents: DataFrame) -> DataFrame:
    """doc_id and word for every run of Latin letters in ``text``, with A-Z in lower case.  Null texts have none."""
    text = F.translate("text", UPPER, LOWER)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, *, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs, if at least ``min_count`` times: word, n."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


@cache
def symbol_of() -> np.ndarray:
    """The symbol, from 1 on, of every code point."""
    symbols = np.arange(0x110000, dtype=np.uint64) % SYMBOLS + 1
    symbols[[ord(letter) for letter in BY_FREQUENCY]] = np.arange(len(BY_FREQUENCY)) % SYMBOLS + 1
    return symbols


def by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of equal length together: their places in the series, one row of symbols for each, and the powers of the base."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        codes = np.frombuffer("".join(words.iloc[at]).encode("utf-32-le"), np.uint32)
        powers = np.cumprod(np.r_[np.uint64(1), np.full(length, BASE, np.uint64)])
        yield at, symbol_of()[codes].reshape(len(at), length), powers


def reduced(words: pd.Series) -> pd.Series:
    """Each word's number after its letters were hashed to symbols."""
    found = np.zeros(len(words), np.uint64)
    for at, symbols, powers in by_length(words):
        found[at] = symbols @ powers[:-1]
    return pd.Series(found.view(np.int64))


def neighbourhoods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each reduced word itself and every one that is a symbol inserted, deleted or replaced away, each once."""
    for batch in batches:
        for _, symbols, powers in by_length(batch["word"]):
            parts = symbols * powers[:-1]
            before = np.cumsum(np.c_[np.zeros(len(parts), np.uint64), parts], axis=1)  # the sum of the symbols before each place
            whole = before[:, -1:]
            last = np.c_[symbols, np.zeros(len(parts), np.uint64)]  # no symbol follows the last place
            differs = np.c_[np.ones(len(parts), bool), symbols[:, 1:] != symbols[:, :-1]]
            edits = [(whole, np.ones_like(whole, bool)), (before[:, :-1] + (whole - before[:, 1:]) * BACK, differs)]
            for symbol in range(1, SYMBOLS + 1):
                new = np.uint64(symbol)
                edits.append((whole - parts + new * powers[:-1], symbols != new))
                edits.append((before + new * powers + (whole - before) * np.uint64(BASE), last != new))
            near, kept = (np.concatenate(each, axis=1) for each in zip(*edits, strict=True))
            own = np.broadcast_to(whole, near.shape)
            yield pd.DataFrame({"short": own[kept].view(np.int64), "near_short": near[kept].view(np.int64)})


def near_words(spark: SparkSession, vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair of words exactly one inserted, deleted or replaced letter apart: word, n, near, near_n."""
    spread = shuffle_partitions(spark)  # the tables are small for the work they make
    words = stored(spark, vocabulary.select("word", "n", F.pandas_udf(reduced, "long")("word").alias("short")), "words")
    shorts = words.groupBy("short").agg(F.min("word").alias("word"))
    shorts = stored(spark, shorts.repartition(spread, "short"), "reduced-words")
    links = shorts.select("word").repartition(spread).mapInPandas(neighbourhoods, "short long, near_short long")
    links = stored(spark, links.join(shorts.select(F.col("short").alias("near_short")), "near_short"), "reduced-links")
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("short").alias("near_short"))
    apart = F.levenshtein("word", "near", 1) == 1
    return links.join(words, "short").join(others, (links["near_short"] == others["near_short"]) & apart).select("word", "n", "near", "near_n")


def follow(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``, where following forms from word to word ends.

    Each round joins the table to itself and doubles the steps taken.  Forms must not lead in a circle.
    """
    roots = stored(spark, forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(spark, roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return forms.join(roots, "word")


def spelling_variants(spark: SparkSession, vocabulary: DataFrame, *, times: int = 2) -> DataFrame:
    """Each word of ``vocabulary`` (word, n; every word once) with its usual spelling.

    ``form`` is the most frequent word one letter away, the first in code-point order among equals, if it occurs at least
    ``times`` (2 or more) times as often as the word; else null.  ``form_n`` is how often it occurs, ``n_near`` how many words are one
    letter away, and ``root`` the word reached by following forms to the end, which is the word itself if it has none.
    """
    words = stored(spark, vocabulary.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(spark, words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    near = stored(spark, near.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "near-words")
    roots = follow(spark, near.where("form is not null").select("word", "form")).select("word", "root")
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
