"""SimHash near-duplicates: BK-trees inside shards of the fingerprints.

Two fingerprints that differ in at most three of 64 bits agree on at least two of five
blocks of bits, so each of the ten pairs of blocks deals the fingerprints into shards and
every link lies inside one of them.  Each shard gets a BK-tree, whose edges carry the
Hamming distance between child and parent, and a search follows only the edges
within the radius.  A shard hands on one link per fingerprint to the smallest one it is
connected to, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import stored, whole_groups
from hearth.sources import read_table

BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over the text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    ones, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, 1 << 16):
        part = [digest(b" ".join(words[i : i + shingle]), 42) for i in range(start, min(n, start + (1 << 16)))]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a long (the same 64 bits, read as signed)."""

    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(prints, "long")(text)


def bk_tree(shard: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and edge of every node, for all shards at once (sorted by shard, first node is the root).

    Level by level, the nodes below a parent are grouped by their distance to it; the
    first of each group becomes the child at that edge.
    """
    n = len(prints)
    parent, edge = np.full(n, -1), np.zeros(n, np.int64)
    root = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if n else np.zeros(0, int)
    above = root[np.cumsum(np.r_[True, shard[1:] != shard[:-1]]) - 1] if n else np.zeros(0, int)
    rest = np.setdiff1d(np.arange(n), root, assume_unique=True)
    above = above[rest]
    while len(rest):
        apart = np.bitwise_count(prints[rest] ^ prints[above]).astype(np.int64)
        order = np.lexsort((rest, apart, above))
        rest, above, apart = rest[order], above[order], apart[order]
        first = np.r_[True, (above[1:] != above[:-1]) | (apart[1:] != apart[:-1])]
        child = rest[first][np.cumsum(first) - 1]
        parent[rest[first]], edge[rest[first]] = above[first], apart[first]
        rest, above = rest[~first], child[~first]
    return parent, edge


def shard_links(shard: np.ndarray, prints: np.ndarray, radius: int = 3, block: int = 1 << 14) -> np.ndarray:
    """For every node the index of the smallest node of its shard it is connected to within ``radius``."""
    n = len(prints)
    parent, edge = bk_tree(shard, prints)
    by_edge = np.argsort(parent * 65 + edge, kind="stable")
    keys = (parent * 65 + edge)[by_edge]
    root = np.flatnonzero(parent < 0)[np.cumsum(parent < 0) - 1]
    label = np.arange(n)

    def find(x: np.ndarray) -> np.ndarray:
        while (label[x] != x).any():
            x = label[x]
        return x

    for start in range(0, n, block):
        query = np.arange(start, min(n, start + block))
        todo = [(query, root[query])]
        while todo:
            query, node = todo.pop()
            if len(query) > 1 << 18:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near = (apart <= radius) & (query != node)
            one, other = query[near], node[near]
            while len(one):
                one, other = find(one), find(other)
                open_ = one != other
                one, other = np.minimum(one[open_], other[open_]), np.maximum(one[open_], other[open_])
                np.minimum.at(label, other, one)
            low = np.searchsorted(keys, node * 65 + np.maximum(apart - radius, 0))
            count = np.searchsorted(keys, node * 65 + np.minimum(apart + radius, 64), "right") - low
            if count.any():
                at = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                todo.append((np.repeat(query, count), by_edge[at]))
    return find(np.arange(n))


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b), a < b, that connect the distinct longs in ``fp`` as all pairs within ``radius`` bits do."""
    if not 0 <= radius <= 3:
        raise ValueError("five blocks find links of at most three bits")
    masks = [sum(((1 << w) - 1) << s for s, w in pair) for pair in combinations(BLOCKS, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "shard"):
            shard, fp = rows["shard"].to_numpy(), rows["fp"].to_numpy()
            more = np.r_[False, shard[1:] == shard[:-1]]
            more |= np.r_[more[1:], False]
            shard, fp = shard[more], fp[more]
            label = shard_links(shard, fp.view(np.uint64), radius)
            far = label != np.arange(len(fp))
            yield pd.DataFrame({"a": fp[label[far]], "b": fp[far]})

    dealt = prints.select(shards.alias("shard"), "fp").repartition("shard").sortWithinPartitions("shard", "fp")
    return dealt.mapInPandas(link, "a long, b long").distinct()


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node in links (a, b): root is the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to its smallest neighbour.  A node's neighbours are never
    gathered in one row.  Each round is stored in the shared folder.
    """
    links = stored(spark, links.select("a", "b"), "links")
    if links.isEmpty():
        return links.select(F.col("b").alias("node"), F.col("a").alias("root"))

    def starred(edges: DataFrame, larger: bool) -> DataFrame:
        ways = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        if larger:
            ways = ways.union(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
        least = ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        joined = ways.join(least, "u")
        moved = joined.where(F.col("v") > F.col("u")) if larger else joined.where(F.col("v") != F.col("m")).select("m", "v")
        moved = moved.select(F.col("m").alias("a"), F.col("v").alias("b"))
        return moved.distinct() if larger else moved.union(least.select(F.col("m").alias("a"), F.col("u").alias("b"))).distinct()

    mark = None
    while True:
        links = stored(spark, starred(starred(links, True), False).where("a < b"), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == mark:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        mark = now


def near_duplicates(spark: SparkSession, documents: DataFrame, *, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over near fingerprints.

    Texts without words, null ones included, have fingerprint zero and are linked like any
    other.  Repeated rows are kept.  Columns besides doc_id and text are ignored.
    """
    prints = stored(spark, documents.select("doc_id", simhash(F.col("text"), shingle).alias("fp")), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    roots = connected(spark, near_links(firsts.select("fp"), radius))
    group = firsts.join(roots, firsts.fp == roots.node, "left").select("fp", "first", "n", F.coalesce("root", "fp").alias("root"))
    lowest = group.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("n").alias("size"))
    shared = stored(spark, group.join(lowest.where("size > 1"), "root").select("fp", "component_id"), "components")
    return prints.join(shared, "fp", "left").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark, read_table(spark, sf_dir, "documents"))
