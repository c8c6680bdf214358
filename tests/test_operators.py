"""Operators checked against brute-force pandas / numpy versions on small built tables.

The tables are made up for the tests and include odd rows: nulls, NaN, ties,
constant columns, single-row groups and one group holding most rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearth.operators.features import (
    fit_group_medians,
    fit_group_modes,
    fit_standard_scale,
    fit_target_means,
    fit_vocabulary,
)
from hearth.operators.profile import (
    column_summary,
    describe_categorical,
    describe_numeric,
    equal_width_histogram,
    gaussian_density,
    table_profile,
)
from hearth.operators.stats import chi2_sf, kruskal_wallis, pairwise_correlations


@pytest.fixture(scope="module")
def mixed(spark):
    rng = np.random.default_rng(11)
    n = 400
    grp = np.where(rng.random(n) < 0.7, "hot", rng.choice(["a", "b", "c"], n)).astype(object)
    grp[:3] = None
    grp[3] = "solo"
    x = rng.normal(10, 3, n).round(1)
    y = (2 * x + rng.normal(0, 1, n)).round(1)
    cat = rng.choice(["p", "q", "r"], n).astype(object)
    cat[5:9] = None
    flag = rng.random(n) < 0.4
    pdf = pd.DataFrame({"g": grp, "x": x, "y": y, "cat": cat, "flag": flag, "const": 5.0})
    pdf.loc[10:14, "x"] = np.nan
    pdf.loc[20:22, "y"] = np.nan
    rows = []
    for r in pdf.itertuples(index=False):
        rows.append(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r))
    df = spark.createDataFrame(rows, "g string, x double, y double, cat string, flag boolean, const double")
    return pdf, df


def test_chi2_tail_known_values():
    assert abs(chi2_sf(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(chi2_sf(5.991464547107979, 2) - 0.05) < 1e-9
    assert abs(chi2_sf(11.070497693516351, 5) - 0.05) < 1e-9
    assert abs(chi2_sf(2.0, 2) - math.exp(-1.0)) < 1e-12
    assert chi2_sf(0.0, 3) == 1.0


def _kruskal_brute(values_by_level: dict[str, list[float]]) -> tuple[float, int]:
    allv = sorted(v for vs in values_by_level.values() for v in vs)
    n = len(allv)
    rank = {}
    i = 0
    while i < n:
        j = i
        while j < n and allv[j] == allv[i]:
            j += 1
        rank[allv[i]] = (i + 1 + j) / 2.0
        i = j
    ties = sum(c ** 3 - c for c in pd.Series(allv).value_counts())
    h = 12.0 / (n * (n + 1)) * sum(sum(rank[v] for v in vs) ** 2 / len(vs) for vs in values_by_level.values()) - 3 * (n + 1)
    return h / (1 - ties / (n ** 3 - n)), n


def test_kruskal_wallis_matches_brute_force(spark, mixed):
    pdf, df = mixed
    got = {r["column"]: r for r in kruskal_wallis(df, ["g", "cat", "flag"], "y", min_obs=5).collect()}
    for c in ["g", "cat", "flag"]:
        sub = pdf[[c, "y"]].dropna()
        sub = sub[sub[c].notna()]
        sizes = sub.groupby(c)["y"].size()
        keep = sizes[sizes >= 5].index
        levels = {str(k): list(sub[sub[c] == k]["y"]) for k in keep}
        h, n = _kruskal_brute(levels)
        assert got[c]["groups"] == len(levels)
        assert got[c]["n"] == n
        assert abs(got[c]["h"] - h) < 1e-9 * max(1.0, abs(h))
        assert abs(got[c]["p_value"] - chi2_sf(h, len(levels) - 1)) < 1e-12


def test_kruskal_wallis_all_ties_and_single_level(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 1.0), ("c", 2.0)], "k string, y double")
    rows = kruskal_wallis(df, ["k"], "y", min_obs=2).collect()
    assert len(rows) == 1 and rows[0]["h"] is None and rows[0]["verdict"] == "none"
    assert kruskal_wallis(df, ["k"], "y", min_obs=3).count() == 0


def test_pairwise_correlations_match_pandas(spark, mixed):
    pdf, df = mixed
    cols = ["x", "y", "const"]
    got = {(r["col_a"], r["col_b"]): r for r in pairwise_correlations(df, cols).collect()}
    assert len(got) == 9
    for a in cols:
        for b in cols:
            both = pdf[[a, b]].dropna() if a != b else pdf[[a]].dropna()
            assert got[(a, b)]["n"] == len(both)
            if "const" in (a, b):
                assert got[(a, b)]["r"] is None
            elif a == b:
                assert got[(a, b)]["r"] == 1.0
            else:
                assert abs(got[(a, b)]["r"] - both[a].corr(both[b])) < 1e-9


def test_group_medians_and_modes(spark, mixed):
    pdf, df = mixed
    med = fit_group_medians(df, ["x", "y"], "g").toPandas()
    for c in ["x", "y"]:
        for key, grp in pdf[pdf["g"].notna()].groupby("g"):
            vals = grp[c].dropna()
            row = med[(med["column"] == c) & (med["g"] == key)]
            if len(vals) == 0:
                assert len(row) == 0
                continue
            assert abs(row["median"].iloc[0] - vals.median()) < 1e-9
            assert row["n"].iloc[0] == len(vals)
        overall = med[(med["column"] == c) & med["g"].isna()]
        assert abs(overall["median"].iloc[0] - pdf[c].median()) < 1e-9

    modes = fit_group_modes(df, ["cat", "flag"], "g").toPandas()
    for c in ["cat", "flag"]:
        text = pdf[c].map(lambda v: None if v is None else (str(v).lower() if isinstance(v, (bool, np.bool_)) else v))
        frame = pd.DataFrame({"g": pdf["g"], "v": text}).dropna(subset=["v"])
        for key, grp in list(frame[frame["g"].notna()].groupby("g")) + [(None, frame)]:
            counts = grp["v"].value_counts()
            top = counts.max()
            want = sorted(counts[counts == top].index)[0]
            sel = modes[(modes["column"] == c) & (modes["g"].isna() if key is None else modes["g"] == key)]
            assert sel["mode"].iloc[0] == want and sel["freq"].iloc[0] == top


def test_target_means_and_scale(spark, mixed):
    pdf, df = mixed
    tm = fit_target_means(df, ["cat"], "y").toPandas()
    for level, grp in pdf[pdf["cat"].notna()].groupby("cat"):
        row = tm[tm["level"] == level]
        assert abs(row["target_mean"].iloc[0] - grp["y"].mean()) < 1e-9
        assert row["n"].iloc[0] == len(grp)
    overall = tm[tm["level"].isna()]
    assert abs(overall["target_mean"].iloc[0] - pdf["y"].mean()) < 1e-9

    sc = fit_standard_scale(df, ["x", "const"]).toPandas().set_index("column")
    assert sc.loc["x", "n"] == pdf["x"].notna().sum()
    assert abs(sc.loc["x", "mean"] - pdf["x"].mean()) < 1e-9
    assert abs(sc.loc["x", "scale"] - pdf["x"].std(ddof=0)) < 1e-9
    assert sc.loc["const", "scale"] == 1.0


def test_vocabulary_is_sorted_with_first_level_as_baseline(spark):
    # Made-up levels, including ones that need renaming into column-safe names.
    df = spark.createDataFrame([("b b",), ("a-1",), ("b b",), (None,), ("c",)], "k string")
    got = fit_vocabulary(df, ["k"]).orderBy("level").collect()
    assert [r["level"] for r in got] == ["a-1", "b b", "c"]
    assert [r["baseline"] for r in got] == [True, False, False]
    assert [r["n"] for r in got] == [1, 2, 1]
    assert [r["indicator"] for r in got] == [None, "k_b_b", "k_c"]


def test_profiles_match_pandas(spark, mixed):
    pdf, df = mixed
    prof = table_profile(df).toPandas().set_index("column")
    for c in pdf.columns:
        assert prof.loc[c, "rows"] == len(pdf)
        assert prof.loc[c, "missing"] == pdf[c].isna().sum()

    desc = describe_numeric(df, ["x", "y", "const"]).toPandas().set_index("column")
    for c in ["x", "y", "const"]:
        s = pdf[c].dropna()
        assert desc.loc[c, "count"] == len(s)
        assert abs(desc.loc[c, "mean"] - s.mean()) < 1e-9
        assert abs(desc.loc[c, "std"] - s.std()) < 1e-9
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert abs(desc.loc[c, name] - s.quantile(p)) < 1e-9
        assert desc.loc[c, "min"] == s.min() and desc.loc[c, "max"] == s.max()

    cat = describe_categorical(df, ["cat", "g"]).toPandas().set_index("column")
    for c in ["cat", "g"]:
        s = pdf[c].dropna()
        counts = s.value_counts()
        assert cat.loc[c, "count"] == len(s)
        assert cat.loc[c, "distinct"] == len(counts)
        assert cat.loc[c, "top"] == sorted(counts[counts == counts.max()].index)[0]
        assert cat.loc[c, "freq"] == counts.max()

    summ = column_summary(df, ["x"], ["cat"]).toPandas().set_index("column")
    assert summ.loc["x", "non_null"] == pdf["x"].notna().sum()
    assert summ.loc["x", "missing_pct"] == round(100 * pdf["x"].isna().mean(), 2)
    assert summ.loc["cat", "distinct"] == pdf["cat"].nunique()


def test_histogram_matches_numpy(spark, mixed):
    pdf, df = mixed
    got = equal_width_histogram(df, "x", 12).orderBy("bin").toPandas()
    counts, edges = np.histogram(pdf["x"].dropna(), bins=12)
    assert list(got["n"]) == list(counts)
    assert np.allclose(got["lo"], edges[:-1]) and np.allclose(got["hi"], edges[1:])


def test_density_matches_brute_force(spark, mixed):
    pdf, df = mixed
    vals = pdf["x"].dropna().to_numpy()
    got = gaussian_density(df, "x", 25, 10).orderBy("point").toPandas()
    n, s = len(vals), vals.std(ddof=1)
    h = s * n ** -0.2
    xs = np.linspace(vals.min(), vals.max(), 25)
    want = np.exp(-(((xs[:, None] - vals[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose(got["x"], xs)
    assert np.allclose(got["density"], want, rtol=1e-9)
    assert np.allclose(got["count_scale"], want * n * (vals.max() - vals.min()) / 10, rtol=1e-9)


def test_single_value_and_empty_inputs(spark):
    one = spark.createDataFrame([(3.0,), (None,)], "v double")
    hist = equal_width_histogram(one, "v", 4).orderBy("bin").collect()
    assert [r["n"] for r in hist] == [1, 0, 0, 0]
    assert gaussian_density(one, "v", 10, 5).count() == 0
    empty = one.where(F.col("v") > 100)
    assert [r["n"] for r in equal_width_histogram(empty, "v", 3).collect()] == [0, 0, 0]


def test_outside_reference_ranges_matches_brute_force(spark):
    from hearth.operators.profile import outside_reference_ranges

    # Made-up reference and request rows; one request column is always missing in the reference.
    ref = spark.createDataFrame([(10.0, 1, None), (20.0, 3, None), (None, 2, None)], "a double, b int, c double")
    req = [("x", 5.0, 2, 1.0), ("x", 15.0, 4, 2.0), ("x", None, 1, None), ("y", 25.0, 0, 3.0), ("y", 20.0, 3, None)]
    got = outside_reference_ranges(
        spark.createDataFrame(req, "g string, a double, b int, c double"), ref, ["a", "b", "c"], ["g"]
    ).toPandas().set_index("g")
    for g in ["x", "y"]:
        mine = [r for r in req if r[0] == g]
        a_out = [r[1] is not None and not 10.0 <= r[1] <= 20.0 for r in mine]
        b_out = [r[2] is not None and not 1 <= r[2] <= 3 for r in mine]
        assert got.loc[g, "rows"] == len(mine)
        assert got.loc[g, "a_outside"] == sum(a_out) and got.loc[g, "b_outside"] == sum(b_out)
        assert got.loc[g, "c_outside"] == 0
        assert got.loc[g, "outside"] == sum(x or y for x, y in zip(a_out, b_out))
        assert abs(got.loc[g, "outside_share"] - got.loc[g, "outside"] / len(mine)) < 1e-12
