"""Removing byte strings that already occur earlier in a corpus, exactly.

Every string of 100 bytes is filed under one of its 24-byte grams, that with the smallest
hash.  Neighbouring strings share their gram, so a text becomes a few rows, each standing for
a stretch of strings.  Where whole stretches are equal, all but the first are repeats.  Only
stretches that share the gram but differ further out are compared byte by byte: what follows the gram
is sorted into a suffix array, a stack scan of its common prefixes yields the interval tree of
repeats, and what precedes the gram tells how far each repeat extends to the left.

A gram in a widespread phrase can have any number of different surroundings.  Beyond ``CROWD`` of them, their
single strings are compared by digest instead, which finds the same repeats and spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import stored, whole_groups
from hearth.sources import read_table

LENGTH, GRAM = 100, 24
#: Bytes hashed together; longer texts are cut into overlapping pieces.
CHUNK = 1 << 18
#: The most different surroundings of one gram that one task compares.
CROWD = 5000
PLACE = np.uint64((1 << 20) - 1)
_random = np.random.default_rng(11)
BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
with np.errstate(over="ignore"):
    UP = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * CHUNK, BASE, np.uint64)])
    DOWN = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * CHUNK, pow(BASE, -1, 1 << 64), np.uint64)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def stretches(pieces: list[bytes]) -> tuple[np.ndarray, ...]:
    """Piece, start, count, gram place, gram hash and content hash of each stretch of strings with one gram."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    sums = np.r_[np.uint64(0), np.cumsum(BYTE[data] * UP[: len(data)], dtype=np.uint64)]
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * DOWN[: len(data) - GRAM + 1])
    least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, LENGTH - GRAM + 1 - 64):
        least = np.minimum(least[:-step], least[step:])
    piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    start = np.flatnonzero(piece[: len(least)] == piece[LENGTH - 1 :])
    place = (least[start] & PLACE).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(start) != 1)]) if len(start) else np.zeros(0, np.int64)
    count = np.diff(np.r_[new, len(start)])
    start, place = start[new], place[new]
    content = _mix((sums[start + count + LENGTH - 1] - sums[start]) * DOWN[start] + (count * 128 + place - start).astype(np.uint64))
    first = np.r_[0, np.cumsum([len(p) for p in pieces])][piece[start]]
    return piece[start], start - first, count, place - start, grams[place], content


def _filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows gram, content, doc_id, start, count, lead for the stretches of all texts."""
    for batch in batches:
        held, ids, starts, size = [], [], [], 0
        texts = [*zip(batch["doc_id"], batch["text"], strict=True), (None, None)]
        for doc_id, text in texts:
            data = (text or "").encode("utf-8", "replace")
            for at in range(0, max(1, len(data) - LENGTH + 1), CHUNK):
                piece = data[at : at + CHUNK + LENGTH - 1]
                if held and (size + len(piece) > CHUNK or text is None and doc_id is None):
                    which, start, count, lead, gram, content = stretches(held)
                    yield pd.DataFrame({"gram": gram.view(np.int64), "content": content.view(np.int64), "doc_id": np.array(ids)[which], "start": start + np.array(starts)[which], "count": count.astype(np.int32), "lead": lead.astype(np.int32)})
                    held, ids, starts, size = [], [], [], 0
                if len(piece) >= LENGTH:
                    held.append(piece)
                    ids.append(doc_id)
                    starts.append(at)
                    size += len(piece)


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by gram, content and place: repeats of whole stretches, and the first of each
    content (``open``) where a gram has several.  Only one row is held between batches."""
    columns = ["gram", "content", "doc_id", "start", "count", "lead"]
    last = head = None  # the row before, and the current gram's first row while it has one content
    for batch in batches:
        rows = batch[columns].to_numpy(np.int64)
        before = np.vstack([last if last is not None else rows[:1] + 1, rows[:-1]]) if len(rows) else rows
        keep = (rows != before).any(1)  # a row read twice is no repeat
        rows = rows[keep]
        if not len(rows):
            continue
        before = np.vstack([last if last is not None else rows[:1] + 1, rows[:-1]])
        same_gram = rows[:, 0] == before[:, 0]
        copy = same_gram & (rows[:, 1] == before[:, 1])
        other = same_gram & ~copy
        run = np.cumsum(~same_gram)
        several = np.zeros(run[-1] + 1, bool)
        several[run[other]] = True
        firsts = ~same_gram & several[run]
        out = [np.c_[rows[copy], np.zeros(copy.sum(), int)], np.c_[rows[other | firsts], np.ones((other | firsts).sum(), int)]]
        if head is not None and several[0]:
            out.append(np.r_[head[0], 1][None])
            head = None
        if run[-1] > 0:
            head = None if several[run[-1]] else rows[np.flatnonzero(~same_gram)[-1]][None]
        last = rows[-1:]
        yield pd.DataFrame(np.vstack(out), columns=[*columns, "open"]).astype({"open": bool})


def _common(a: bytes, b: bytes) -> int:
    return len(commonprefix([a, b]))


def longest_with_earlier(texts: list[bytes]) -> list[int]:
    """For each text the longest prefix it shares with any text before it in the list."""
    order = sorted(range(len(texts)), key=lambda i: texts[i])
    shared = {b: _common(texts[a], texts[b]) for a, b in zip(order, order[1:], strict=False)}  # with the one before in order
    before, after = dict(zip(order[1:], order, strict=False)), dict(zip(order, order[1:], strict=False))
    found = [0] * len(texts)
    for i in range(len(texts) - 1, 0, -1):  # taken out latest first, so that only earlier ones are neighbours
        a, b = before.get(i), after.get(i)
        found[i] = max(shared.get(i, 0), shared.get(b, 0) if b is not None else 0)
        if b is not None:
            shared[b] = min(shared.get(i, 0), shared[b]) if a is not None else 0
            before[b] = a
        if a is not None:
            after[a] = b
    return found


def repeat_intervals(suffixes: list[bytes]) -> Iterator[tuple[int, list[int]]]:
    """The common-prefix interval tree of the suffixes: (length, members) of every interval of two or more."""
    order = sorted(range(len(suffixes)), key=lambda i: suffixes[i])
    prefixes = [_common(suffixes[a], suffixes[b]) for a, b in zip(order, order[1:], strict=False)]
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*prefixes, -1]):
        left = i
        while stack and stack[-1][0] > length:
            high, left = stack.pop()
            yield high, order[left : i + 1]
        if not stack or stack[-1][0] < length:
            stack.append((length, left))


def partial_repeats(contexts: list[bytes], leads: list[int]) -> Iterator[tuple[int, int, int]]:
    """(member, from, to) within each context for what an earlier context has too, aligned at the gram.

    An interval fixes how far its members agree to the right.  Their left contexts differ, so each member's
    repeat reaches as far left as it agrees with some earlier member.
    """
    right = [c[lead:] for c, lead in zip(contexts, leads, strict=True)]
    left = [c[:lead][::-1] for c, lead in zip(contexts, leads, strict=True)]
    for length, members in repeat_intervals(right):
        if length < GRAM:
            continue
        members = sorted(members)
        for i, back in zip(members, longest_with_earlier([left[m] for m in members]), strict=True):
            if i != members[0] and back + length >= LENGTH:
                yield i, leads[i] - back, leads[i] + length


def _resolved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in whole_groups(batches, "gram"):
        grams = rows["gram"].to_numpy()
        cuts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1], True])
        ids, starts, leads, contexts = (rows[c].tolist() for c in ("doc_id", "start", "lead", "context"))
        found = [(ids[a + i], starts[a + i] + low, starts[a + i] + high) for a, b in zip(cuts, cuts[1:], strict=False) for i, low, high in partial_repeats(contexts[a:b], leads[a:b])]
        yield pd.DataFrame(found, columns=["doc_id", "low", "high"])


def _later_strings(spark: SparkSession, surroundings: DataFrame) -> DataFrame:
    """(doc_id, low, high) of every string of 100 bytes in the surroundings that also starts earlier in them."""
    rows = stored(spark, surroundings, "crowded")
    strings = rows.select("doc_id", "start", "context", F.explode(F.sequence(F.lit(0), F.length("context") - LENGTH)).alias("at")).select(
        F.unhex(F.md5(F.substring("context", F.col("at") + 1, F.lit(LENGTH)))).alias("string"), "doc_id", (F.col("start") + F.col("at")).alias("low")
    )
    place = F.struct("doc_id", "low")
    firsts = strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(firsts, "string").where(place != F.col("first"))
    return later.select("doc_id", "low", (F.col("low") + LENGTH).alias("high"))


def repeated_spans(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_id, low, high): byte ranges covered by strings of 100 bytes that also start earlier.  They may overlap."""
    texts = documents.where(F.octet_length("text") >= LENGTH).select("doc_id", "text")
    schema = "gram long, content long, doc_id long, start long, count int, lead int"
    filed = texts.mapInPandas(_filed, schema).repartition("gram").sortWithinPartitions("gram", "content", "doc_id", "start")
    compared = stored(spark, filed.mapInPandas(_compared, schema + ", open boolean"), "compared")
    whole = compared.where("not open").select("doc_id", F.col("start").alias("low"), (F.col("start") + F.col("count") + LENGTH - 1).alias("high"))
    context = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), F.col("count") + LENGTH - 1)
    several = compared.where("open")
    crowded = stored(spark, several.groupBy("gram").count().where(F.col("count") > CROWD).select("gram"), "crowded_grams")

    def surroundings(rows: DataFrame) -> DataFrame:
        return rows.join(texts, "doc_id").select("gram", "doc_id", "start", "lead", context.alias("context"))

    if not crowded.isEmpty():
        whole = whole.union(_later_strings(spark, surroundings(several.join(crowded, "gram", "left_semi"))))
        several = several.join(crowded, "gram", "left_anti")
    partial = surroundings(several).repartition("gram").sortWithinPartitions("gram", "doc_id", "start").mapInPandas(_resolved, "doc_id long, low long, high long")
    return whole.union(partial)


def without_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes, for every row of documents.

    Documents are ordered by doc_id, which has to be unique and a whole number.  Null texts count as empty.
    A cut may fall inside a character, so ``kept`` is binary.
    """
    spans = repeated_spans(spark, documents).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("spans"))

    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            data, kept, end, runs = (text or "").encode("utf-8", "replace"), [], 0, 0
            for span in own if own is not None else ():
                low, high = span["low"], span["high"]
                if low > end or not runs:
                    kept.append(data[end:low])
                    runs += 1
                end = max(end, high)
            kept.append(data[end:])
            left = b"".join(kept)
            rows.append((len(data), len(data) - len(left), runs, left))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = documents.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.select("doc_id", F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary")("text", "spans").alias("r")).select("doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    found = without_repeats(spark, read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
