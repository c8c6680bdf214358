"""Packing: ids equal the tokenizer's own, placements are gapless, bounds hold."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from hearth.llm.packing import best_fit, fewest, pack_documents, sequences, pack, token_pieces

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_pieces_and_places(spark):
    texts = ["", None, "a <|endoftext|> b \n\n  c'll 12", "Überß 😀 " * 900, "word " * 1022, "word " * 1023, "word " * 1024, "x" * 5000, "a" + " " * 1_200_000 + "b"] + ["some words here"] * 40
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    rows = pack_documents(spark, df, TOKENIZER).collect()
    own = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [p["length"] for p in pieces[1:]] == [1024] * (len(pieces) - 1)
        assert sum(p["length"] for p in pieces) == len(ids) and len(pieces) == -(-len(ids) // 1024)
        for p in pieces:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes())
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(by_sequence) == fewest(np.array([r["length"] for r in rows]), 1024)


def test_bound_never_exceeds_the_packing():
    rng = np.random.default_rng(1)
    for top in (30, 60, 100):
        lengths = rng.integers(1, top + 1, 500)
        into, offset, room = best_fit(lengths, 100)
        assert np.array_equal(np.bincount(into, lengths), 100 - room) and room.min() >= 0
        assert fewest(lengths, 100) <= len(room) <= fewest(lengths, 100) * 1.2
    assert fewest(np.full(10, 51), 100) == 10


def test_sequences_hold_the_ids(spark):
    df = spark.createDataFrame([(i, "a b c " * i) for i in range(30)], "doc_id long, text string")
    packed = pack(spark, token_pieces(df, TOKENIZER, capacity=64, keep_ids=True), capacity=64)
    ids = [r["ids"] for r in sequences(packed).collect()]
    assert max(map(len, ids)) <= 64 and sum(i.count(2) for i in ids) == 30
    assert pack_documents(spark, df.where("false"), TOKENIZER).count() == 0
