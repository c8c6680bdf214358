"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, those into longer phrases, and so on.  Where phrases begin
depends only on nearby symbols: repeated tossing of deterministic coins turns the
symbols into small labels that differ between neighbours, and a phrase starts at each label
that is a local minimum.  Equal passages therefore get the same phrase names inside,
wherever they stand.  A fingerprint is a min-hash sketch of the names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Levels of phrases, the first level sketched (phrases of about ten characters), and bins in a sketch.
LEVELS, SKETCHED, BINS = 3, 2, 128
#: Characters parsed together.
CHUNK = 1 << 18
FACTOR = np.uint64(0x9E3779B97F4A7C15)
with np.errstate(over="ignore"):
    POWERS = np.multiply.accumulate(np.full(256, FACTOR))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a label differs from the one before it, plus that bit's value."""
    before = np.roll(labels, 1)
    before[first] = ~labels[first]
    apart = labels ^ before
    bit = np.bitwise_count((apart & (~apart + labels.dtype.type(1))) - labels.dtype.type(1))
    return (2 * bit + ((labels >> bit.astype(labels.dtype)) & labels.dtype.type(1)).astype(np.uint8)).astype(np.uint8)


def next_level(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that the names of one or more texts form, and the text of each."""
    at = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])])
    run = np.diff(np.r_[at, len(names)])
    names, text = names[at], text[at]
    names = np.where(run > 1, _mix(names * FACTOR + run.astype(np.uint64)), names)  # a run counts as one symbol
    first = np.r_[True, text[1:] != text[:-1]]
    labels = _toss(_toss(_toss(names, first), first), first)
    begins = first.copy()
    # A text's last symbol begins no phrase of its own, as what follows it belongs to another text.
    begins[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:]) & ~first[2:]
    begin = np.flatnonzero(begins)
    place = np.arange(len(names)) - begin[np.cumsum(begins) - 1]
    return _mix(np.add.reduceat(_mix(names) * POWERS[place & 255], begin)), text[begin]


def sketches(texts: list[str]) -> np.ndarray:
    """One row of ``BINS`` bytes for each text: for every bin the smallest name in it, 0 if there is none."""
    sizes = [len(t) for t in texts]
    found = np.zeros((len(texts), BINS), np.uint8)
    names = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if not len(names):
        return found
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    kept = []
    for level in range(1, LEVELS + 1):
        names, text = next_level(names, text)
        if level >= SKETCHED:
            kept.append((names, text))
    names, text = np.concatenate([n for n, _ in kept]), np.concatenate([t for _, t in kept]).astype(np.int64)
    bins = text * BINS + (names >> np.uint64(57)).astype(np.int64)
    order = np.lexsort((names, bins))
    first = order[np.r_[True, np.diff(bins[order]) > 0]]
    found.reshape(-1)[bins[first]] = 1 + (_mix(names[first]) % np.uint64(255)).astype(np.uint8)
    return found


def phrase_fingerprint(text: Column) -> Column:
    """Fingerprint as a string of hex digits; equal texts have equal ones.  Null counts as empty."""

    def prints(texts: pd.Series) -> pd.Series:
        whole, found, start = texts.fillna("").tolist(), [], 0
        while start < len(whole):
            end, size = start + 1, len(whole[start])
            while end < len(whole) and size + len(whole[end]) <= CHUNK:
                size += len(whole[end])
                end += 1
            found += [row.tobytes().hex() for row in sketches(whole[start:end])]
            start = end
        return pd.Series(found, dtype=object)

    return F.pandas_udf(prints, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of phrases that two texts have in common, from 0 to 1, by their fingerprints."""

    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, BINS) for x in (a, b))
        used = (a | b) > 0
        return pd.Series(np.where(used.any(1), ((a == b) & used).sum(1) / np.maximum(used.sum(1), 1), 1.0))

    return F.pandas_udf(compare, "double")(one, other)
