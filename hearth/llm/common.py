"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from hearth.session import work_dir

#: Characters hashed at a time, which bounds the memory a very long text needs.
SLICE_CHARS = 1 << 20


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored table.

    This cuts lineage, survives lost executors, and gives the planner the table's
    true size, so that it broadcasts the table in joins only when it is small.
    """
    path = work_dir(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_codes(text: str) -> Iterator[np.ndarray]:
    """Lower-cased code points in slices, everything but letters as a space, a space at both ends.

    Slices overlap by four characters, so that short n-grams are not cut.
    """
    padded = f" {text.lower()} "
    for start in range(0, max(1, len(padded) - 4), SLICE_CHARS):
        part = padded[start : start + SLICE_CHARS + 4]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        yield np.where(_letters()[codes], codes, np.uint32(32))


def hashed_ngrams(codes: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Bucket numbers below ``2**bits`` of all character n-grams of the given sizes (at most 5)."""
    grams, found = codes, []
    for size in range(2, max(sizes) + 1):
        grams = grams[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in sizes:
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - bits))
        if len(grams) < 2:
            break
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Re-cut batches sorted by ``key`` so that no key is spread over two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        if held and keys[-1] == held[0][key].iloc[-1]:
            held.append(batch)
            continue
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        whole = pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
        if len(whole):
            yield whole
        held = [batch.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)
