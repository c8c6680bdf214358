"""Whitening: components as numpy finds them, exact sums, rank-deficient and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm.whitening import fit_whitening, identity_error, whitened


def table(spark, rows, kind="array<double>"):
    return spark.createDataFrame([(i, None if r is None else list(r)) for i, r in enumerate(rows)], f"id long, v {kind}").repartition(3)


@pytest.mark.parametrize("rank", [0, 1, 3])
def test_only_components_that_vary(spark, rank):
    rng = np.random.default_rng(2)
    df = table(spark, (rng.normal(size=(200, rank)) @ rng.normal(size=(rank, 5)) + 7).tolist())
    fit = fit_whitening(df, "v")
    assert len(fit.components) == rank and identity_error(df, "v", fit) < 1e-6
    assert len(fit_whitening(df, "v", components=2).components) == min(rank, 2)


def test_odd_vectors(spark):
    good = [[1.0, 2.0], [3.0, 1.0], [0.0, 5.0], [1.0, 2.0]]
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1.0, 2.0, 3.0]]
    df = table(spark, good + odd)
    fit = fit_whitening(df, "v")
    assert fit.n == 4 and fit.sums == [5, 10]
    got = [r[0] for r in df.orderBy("id").select(whitened(F.col("v"), fit)).collect()]
    assert all(len(g) == 2 for g in got[:4]) and got[0] == got[3] and got[4:] == [None] * len(odd)
    assert fit_whitening(table(spark, odd[:5]), "v") is None
