"""Correlations and the Kruskal–Wallis rank test, as distributed aggregates.

Correlations use Spark's numerically stable co-moment aggregates over the
rows where both columns are present.  The rank test ranks prices with the
range-partitioned ranking operator, so no category level, however large, is
sorted inside one task; only one small row per column reaches the driver,
where the chi-square tail is evaluated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.ranking import value_ranks


def _num(c: str):
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over rows where both are present.

    Returns (col_a, col_b, n, r); r is null when n < 2 or either column is
    constant on those rows.  Each row is expanded into one (pair, x, y) entry
    per unordered pair where both values are present, and one grouped aggregate
    keyed by the pair computes the co-moments.  Keeping the aggregate narrow
    (a few buffer fields per group instead of a few per pair) keeps it inside
    generated code; map-side combining leaves one row per pair and task to
    shuffle, and the table is scanned once.
    """
    cols = list(cols)
    spark = df.sparkSession
    schema = "col_a string, col_b string, n bigint, r double"
    if not cols:
        return spark.createDataFrame([], schema)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), _num(cols[i]).alias("x"), _num(cols[j]).alias("y"))
            for i, j in pairs
        ]
    )
    present = F.filter(entries, lambda e: e["x"].isNotNull() & e["y"].isNotNull())
    long = df.select(F.explode(present).alias("e")).select("e.i", "e.j", "e.x", "e.y")
    moments = {
        (r["i"], r["j"]): r
        for r in long.groupBy("i", "j")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop("x", "y").alias("c"),
            F.var_pop("x").alias("va"),
            F.var_pop("y").alias("vb"),
        )
        .collect()
    }
    out = []
    for i, j in pairs:
        a, b = cols[i], cols[j]
        m = moments.get((i, j))
        n = int(m["n"]) if m else 0
        c, va, vb = (m["c"], m["va"], m["vb"]) if m else (None, None, None)
        if n < 2 or va is None or vb is None or va == 0 or vb == 0:
            r = None
        elif i == j:
            r = 1.0
        else:
            r = c / math.sqrt(va * vb)
        out.append((a, b, n, r))
        if i != j:
            out.append((b, a, n, r))
    return spark.createDataFrame(out, schema)


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution: Q(dof/2, x/2), the regularised gamma function."""
    if x <= 0:
        return 1.0
    return _gamma_q(dof / 2.0, x / 2.0)


def _gamma_q(a: float, x: float) -> float:
    if x < a + 1.0:
        # Series for P(a, x).
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        p = total * math.exp(-x + a * math.log(x) - math.lgamma(a))
        return max(0.0, 1.0 - p)
    # Continued fraction for Q(a, x) (modified Lentz).
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def kruskal_wallis(df: DataFrame, cats: Sequence[str], target: str, min_obs: int) -> DataFrame:
    """Kruskal–Wallis H test of ``target`` across the levels of each category column.

    Per column: rows missing the level or the target are dropped, then levels
    with fewer than ``min_obs`` rows; prices are ranked jointly (ties averaged).
    Returns (column, groups, n, h, p_value, verdict) for columns with at least
    two levels left; h and p are null when every price ties.
    """
    present = [c for c in cats if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column string, groups int, n bigint, h double, p_value double, verdict string")
    y = _num(target)
    long = (
        df.select(y.alias("_y"), *[F.col(c).cast("string").alias(c) for c in present])
        .unpivot(["_y"], present, "column", "level")
        .where(F.col("level").isNotNull() & F.col("_y").isNotNull())
    )
    sizes = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("size"))
    kept_levels = sizes.where(F.col("size") >= min_obs).select("column", "level")
    kept = long.join(kept_levels, ["column", "level"], "left_semi")
    ranks = value_ranks(kept, ["column"], "_y")
    per_level_value = kept.groupBy("column", "level", "_y").agg(F.count(F.lit(1)).alias("c"))
    joined = per_level_value.join(ranks.select("column", "_y", "midrank"), ["column", "_y"])
    rank_sums = joined.groupBy("column", "level").agg(
        F.sum(F.col("c") * F.col("midrank")).alias("R"), F.sum("c").alias("m")
    )
    per_col = rank_sums.groupBy("column").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("m").alias("n"),
        F.sum(F.col("R") * F.col("R") / F.col("m")).alias("sum_r2_n"),
    )
    ties = ranks.groupBy("column").agg(
        F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t").cast("double")).alias("tie")
    )
    rows = per_col.join(ties, "column", "left").collect()
    out = []
    for r in rows:
        k = int(r["groups"])
        if k < 2:
            continue
        n = float(r["n"])
        denom = 1.0 - (r["tie"] or 0.0) / (n ** 3 - n) if n > 1 else 0.0
        if denom <= 0:
            h = p = None
        else:
            h = (12.0 / (n * (n + 1.0)) * r["sum_r2_n"] - 3.0 * (n + 1.0)) / denom
            p = chi2_sf(h, k - 1)
        verdict = "none" if p is None else ("p < 0.05" if p < 0.05 else ("p < 0.10" if p < 0.10 else "none"))
        out.append((r["column"], k, int(r["n"]), h, p, verdict))
    return df.sparkSession.createDataFrame(out, "column string, groups int, n bigint, h double, p_value double, verdict string")
