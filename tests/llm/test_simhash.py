"""SimHash fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from corpus_pipeline import drop_near_duplicates
from hearth.llm.simhash import fingerprint, near_duplicates, near_links, shard_links


def slow_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(prints: list[int], radius: int) -> list[int]:
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_fingerprints():
    for text in ("", None, "One", "É É x  Two\x0bTHREE four\x1cfive", "a b c a b c a b c", "x " * 70_000):
        assert fingerprint(text) == slow_fingerprint(text)


def near_prints(rng: np.random.Generator, groups: int, each: int) -> np.ndarray:
    seeds = np.repeat(rng.integers(0, 2**64, groups, np.uint64), each)
    for _ in range(4):
        seeds = seeds ^ (np.uint64(1) << rng.integers(0, 64, len(seeds), np.uint64))
    return np.unique(np.r_[seeds, np.uint64(0), np.uint64(2**64 - 1)])


def test_tree_search_finds_every_link():
    prints = near_prints(np.random.default_rng(3), 3, 60)
    labels = shard_links(np.zeros(len(prints), int), prints)
    assert labels.tolist() == components(prints.tolist(), 3)


def test_groups_match_all_pairs(spark):
    prints = near_prints(np.random.default_rng(5), 12, 15)
    links = near_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long"))
    root = {int(p): int(p) for p in prints.view(np.int64)}
    pairs = links.collect()
    for _ in pairs:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    expected = components(prints.tolist(), 3)
    groups = [root[int(p)] for p in prints.view(np.int64)]
    assert len(set(zip(groups, expected, strict=True))) == len(set(groups)) == len(set(expected))


def test_documents_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(9, base, 1), (4, base.upper(), 1), (7, base + " end", 1), (3, None, 1), (5, " \n", 1), (2, "other words here", 1), (2, "other words here", 1)]
    got = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, fp int")).collect()
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert len(got) == 7
    assert {r["doc_id"]: r["component_id"] for r in got} == {9: 4, 4: 4, 7: 4, 3: 3, 5: 3, 2: 2}
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_group_stays(spark):
    once, twice, nameless = ("".join(f"{w}{i} " for i in range(40)) for w in ("river", "stone", "cloud"))
    rows = [(1, once), (2, twice), (2, twice), (3, twice), (None, twice), (None, nameless), (None, nameless), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, once), (2, twice), (None, nameless), (4, None)], key=str)
