"""Fingerprints: equal texts, shared passages at any offset, and odd texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from hearth.llm.phrases import likeness, next_level, phrase_fingerprint, sketches


def test_inner_phrases_do_not_depend_on_the_offset():
    rng = np.random.default_rng(1)
    passage = rng.integers(97, 123, 2000).astype(np.uint64)
    inner = []
    for before in (0, 1, 7, 500):
        names = np.r_[rng.integers(97, 123, before).astype(np.uint64), passage]
        text = np.zeros(len(names), np.int32)
        for _ in range(3):
            names, text = next_level(names, text)
        inner.append(names[-20:].tolist())
    assert all(i == inner[0] for i in inner) and 2000 / 60 < len(names)


def test_likeness(spark):
    rng = random.Random(3)
    one, two = ("".join(rng.choices("abcdefgh ", k=6000)) for _ in range(2))
    rows = [(one, one), (one, one[:3000] + two[:3000]), (one, two), ("", None), ("", one), ("a" * 300_000, "a" * 300_000)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(likeness(phrase_fingerprint(F.col("a")), phrase_fingerprint(F.col("b")))).collect()]
    assert [got[0], *got[3:]] == [1, 1, 0, 1] and 0.2 < got[1] < 0.5 and got[2] < 0.1
    assert np.array_equal(sketches([one, two, ""])[1], sketches([two])[0])


def test_a_text_has_one_fingerprint_beside_any_others():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=rng.randint(0, 300))) for _ in range(300)]
    together = sketches(texts)
    assert all(np.array_equal(sketches([t])[0], row) for t, row in zip(texts, together, strict=True))
