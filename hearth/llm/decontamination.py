"""Finding benchmark items in training documents.

Every word trigram of an item is a seed.  Where a document holds a seed, and enough of the
item's words at all, Smith-Waterman alignment compares the passage around it with the whole
item, so edited copies are found as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources import read_table

GRAM = 3
SIMILARITY = 0.5
#: Characters of benchmark text compared with the corpus in one pass.
BLOCK_CHARS = 1 << 25
WORD = re.compile(r"\w+")


class Items:
    """Benchmark items as word numbers, and the trigrams they hold."""

    def __init__(self, rows: list[tuple[object, str]]) -> None:
        words = [WORD.findall(text.lower()) for _, text in rows]
        self.ids = [item for item, _ in rows]
        self.number = {w: i for i, w in enumerate(sorted({w for own in words for w in own}), 1)}
        self.words = [self.numbers(own) for own in words]
        own = [self.grams(w) for w in self.words]
        self.item = np.repeat(np.arange(len(own)), [len(g) for g in own])
        self.at = np.concatenate([np.arange(len(g)) for g in own]) if own else np.zeros(0, np.int64)
        self.codes = np.concatenate(own) if own else np.zeros(0, np.int64)
        order = np.argsort(self.codes, kind="stable")
        self.codes, self.item, self.at = (x[order] for x in (self.codes, self.item, self.at))

    def numbers(self, words: list[str]) -> np.ndarray:
        get = self.number.get
        return np.array([get(w, 0) for w in words], np.int64)

    def grams(self, numbers: np.ndarray) -> np.ndarray:
        """A code for each trigram, -1 if it has a word that no item has."""
        a, b, c = numbers[:-2], numbers[1:-1], numbers[2:]
        n = len(self.number) + 1
        return np.where((a > 0) & (b > 0) & (c > 0), (a * n + b) * n + c, -1) if len(numbers) >= GRAM else np.zeros(0, np.int64)


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment of each row of items with the same row of passages (padded with -1 and -2).

    A match gives 1, a mismatch or a gap costs 1.
    """
    column = np.arange(passages.shape[1] + 1)
    above = np.zeros((len(items), len(column)), np.int32)
    best = np.zeros(len(items), np.int32)
    for word in items.T:
        now = np.maximum(above - 1, 0)
        np.maximum(now[:, 1:], above[:, :-1] + np.where(passages == word[:, None], 1, -1), out=now[:, 1:])
        above = np.maximum.accumulate(now + column, axis=1) - column  # gaps within the row
        best = np.maximum(best, above.max(1))
    return best


def _matches(items: Items, texts: list[np.ndarray], similarity: float) -> Iterator[tuple[int, int, float]]:
    """(text, item, similarity) for every item that a seed leads to and that reaches ``similarity``."""
    # An alignment that reaches the similarity has no more surplus words than this.
    pads = np.array([int((1 - similarity) * len(own)) + 2 for own in items.words], np.int64)
    present = np.zeros(len(items.number) + 1, bool)
    todo: list[tuple[int, int, int]] = []
    for k, numbers in enumerate(texts):
        grams = items.grams(numbers)
        where = np.flatnonzero(grams >= 0)
        low, high = np.searchsorted(items.codes, grams[where], "left"), np.searchsorted(items.codes, grams[where], "right")
        n = high - low
        if not n.any():
            continue
        seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = items.item[seed]
        present[numbers] = True
        present[0] = False
        led = np.unique(item)
        able = led[[present[items.words[i]].mean() >= similarity for i in led]]  # a match needs the item's word in the text
        present[numbers] = False
        fits = np.isin(item, able)
        item, start = item[fits], (np.repeat(where, n) - items.at[seed])[fits]
        lanes = np.unique(np.c_[item, start // pads[item] * pads[item]], axis=0)
        todo += [(i, k, at) for i, at in lanes.tolist()]
    lanes = sorted(todo, key=lambda x: (len(items.words[x[0]]), x))
    best: dict[tuple[int, int], float] = {}
    while lanes:
        longest = len(items.words[lanes[-1][0]])
        width = longest + 3 * int(pads[lanes[-1][0]])
        part = lanes[-max(1, 500_000 // width) :]
        del lanes[-len(part) :]
        left = np.full((len(part), longest), -1)
        right = np.full((len(part), width), -2)
        for row, (item, k, start) in enumerate(part):
            own, pad = items.words[item], int(pads[item])
            left[row, : len(own)] = own
            passage = texts[k][max(0, start - pad) : start + len(own) + 2 * pad]
            right[row, : len(passage)] = passage
        for (item, k, _), score in zip(part, align(left, right), strict=True):
            best[k, item] = max(best.get((k, item), 0.0), float(score) / len(items.words[item]))
    yield from ((k, item, score) for (k, item), score in best.items() if score >= similarity)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, *, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity) for every document that holds a copy of a benchmark item.

    ``similarity`` is the alignment's score per word of the item: 1 for an exact copy.  Case and punctuation
    don't count.  A copy has to share three words in a row with its item, so null texts, and items of
    fewer than three words, match nothing.  The benchmark is compared in blocks of bounded size, each with all documents.
    """
    told = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    blocks = int((told.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, similarity double"
    found = None
    for block in range(blocks):
        rows = told.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        items = Items([(r["item_id"], r["text"]) for r in rows])

        def search(batches: Iterator[pd.DataFrame], items: Items = items) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), 500):
                    part = batch.iloc[start : start + 500]
                    own = [items.numbers(WORD.findall(text.lower())) for text in part["text"]]
                    hits = [(part["doc_id"].iloc[k], items.ids[item], score) for k, item, score in _matches(items, own, similarity)]
                    yield pd.DataFrame(hits, columns=["doc_id", "item_id", "similarity"])

        matches = texts.mapInPandas(search, schema)
        found = matches if found is None else found.union(matches)
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the benchmark items it holds."""
    return benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
