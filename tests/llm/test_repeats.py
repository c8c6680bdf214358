"""Exact removal of repeats, compared with looking up every string of 100 bytes."""

from __future__ import annotations

import random

import pytest

from hearth.llm import repeats
from hearth.llm.repeats import without_repeats


def slow(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bytes]]:
    seen, found = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[doc_id] = (sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return found


@pytest.mark.parametrize("crowd", [repeats.CROWD, 6, 1])
def test_matches_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(6)
    base = "".join(rng.choices("abcdé ", k=4000))
    texts: dict[int, str | None] = {0: None, 1: "", 2: "short", 3: base, 4: base, 5: "ab" * 300, 6: base[500:599], 7: "x" * 99, 8: "x" * 101, 9: "x" * 350}
    for i in range(10, 60):
        parts = [base[a : a + rng.randint(60, 400)] for a in rng.choices(range(3900), k=4)]
        mixed = list("".join(p + "".join(rng.choices("fgh", k=rng.randint(0, 40))) for p in parts))
        for _ in range(rng.randint(0, 4)):
            mixed[rng.randrange(len(mixed))] = "#"
        texts[i] = "".join(mixed)
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int")
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in without_repeats(spark, df).collect()}
    expected = slow(texts)
    assert {i for i in texts if got[i] != expected[i]} == set()
    assert without_repeats(spark, df.where("false")).count() == 0


def test_long_text_is_cut_into_pieces(spark):
    rng = random.Random(7)
    long = "".join(rng.choices("abcdefgh", k=300_000))
    texts = {1: long, 2: "yy" + long[200_000:280_000] + "z"}
    got = {r["doc_id"]: r["n_removed"] for r in without_repeats(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 80_000}
