"""Profiles of a table: counts, missing shares, summaries, frequencies and histograms.

Every profile is one or two distributed aggregates whose result has a row
per column, level or bin; nothing row-sized reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hearth.operators.ranking import exact_quantiles


def missing_flag(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: its SQL type name, the row count, filled and missing counts (one aggregate)."""
    names = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~missing_flag(df, c)).alias(c) for c in names],
    )
    long = wide.unpivot(["__rows"], names, "column", "non_missing")
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column string, type string"
    )
    return long.join(F.broadcast(types), "column").select(
        "column",
        "type",
        F.col("__rows").alias("rows"),
        "non_missing",
        (F.col("__rows") - F.col("non_missing")).alias("missing"),
    )


def to_long(df: DataFrame, cols: Sequence[str], as_text: bool = False, ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (ids..., column, value); NaN becomes null for numbers."""
    if as_text:
        vals = [F.col(c).cast("string").alias(c) for c in cols]
    else:
        vals = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols]
    return df.select(*ids, *vals).unpivot(list(ids), list(cols), "column", "value")


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column, missing ignored."""
    long = to_long(df, cols)
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long, ["column"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    out = moments.join(quarts.select("column", "q25", "q50", "q75"), "column", "left")
    return out.select(
        "column",
        "count",
        "mean",
        F.when(F.col("count") < 2, F.lit(None).cast("double")).otherwise(F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def level_counts(df: DataFrame, cols: Sequence[str], keep_null: bool = False) -> DataFrame:
    """Rows per (column, value as text); nulls are their own value when ``keep_null``."""
    long = to_long(df, cols, as_text=True)
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, distinct, top (most frequent; ties to the smallest value) and its freq per column."""
    counts = level_counts(df, cols)
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))
    return counts.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        best.alias("b"),
    ).select("column", "count", "distinct", F.col("b.v").alias("top"), (-F.col("b.neg")).alias("freq"))


def column_summary(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Filled count, missing percentage (2 places, half to even) and, for categories, distinct count."""
    cols = list(numeric) + list(categorical)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs.append(F.count_if(~missing_flag(df, c)).alias(f"{c}__nn"))
    for c in categorical:
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__d"))
    wide = df.agg(*aggs)
    parts = []
    for kind, group in (("numeric", numeric), ("categorical", categorical)):
        for c in group:
            nn = F.col(f"{c}__nn")
            parts.append(
                wide.select(
                    F.lit(c).alias("column"),
                    F.lit(kind).alias("kind"),
                    nn.alias("non_null"),
                    F.bround(
                        F.when(F.col("__rows") == 0, F.lit(0.0)).otherwise(
                            F.lit(100.0) * (F.col("__rows") - nn) / F.col("__rows")
                        ),
                        2,
                    ).alias("missing_pct"),
                    (F.col(f"{c}__d") if kind == "categorical" else F.lit(None)).cast("long").alias("distinct"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_size_profile(df: DataFrame, levels: dict[str, Column]) -> DataFrame:
    """For each grouping: number of groups and summary statistics of the per-group row counts."""
    parts = []
    for level, key in levels.items():
        sizes = (
            df.select(key.alias("_k"))
            .where(F.col("_k").isNotNull())
            .groupBy("_k")
            .agg(F.count(F.lit(1)).cast("double").alias("size"))
            .select(F.lit(level).alias("level"), "size")
        )
        parts.append(sizes)
    sizes = parts[0]
    for p in parts[1:]:
        sizes = sizes.unionByName(p)
    stats = sizes.groupBy("level").agg(
        F.count(F.lit(1)).alias("groups"),
        F.avg("size").alias("mean"),
        F.stddev_samp("size").alias("std"),
        F.min("size").alias("min"),
        F.max("size").alias("max"),
    )
    quarts = exact_quantiles(sizes, ["level"], "size", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return stats.join(quarts.select("level", "q25", "q50", "q75"), "level", "left").select(
        "level",
        "groups",
        "mean",
        F.when(F.col("groups") < 2, F.lit(None).cast("double")).otherwise(F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def frequency_extremes(df: DataFrame, col: str, top: int, bottom: int) -> DataFrame:
    """The ``top`` most and ``bottom`` least frequent non-null values, ties to the smaller value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    most = counts.orderBy(F.col("n").desc(), F.col(col).asc()).limit(top)
    least = counts.orderBy(F.col("n").asc(), F.col(col).asc()).limit(bottom)
    # Both ends hold at most top/bottom rows, so ranking them needs no partitioning.
    most = most.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(col).asc())))
    least = least.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").asc(), F.col(col).asc())))
    return most.select(F.lit("most").alias("end"), F.col("rank").cast("int"), col, "n").unionByName(
        least.select(F.lit("least").alias("end"), F.col("rank").cast("int"), col, "n")
    )


def value_range(df: DataFrame, col: str) -> tuple[float | None, float | None, int]:
    """(min, max, count) of the non-missing values of a column: three numbers to the driver."""
    v = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n")).collect()[0]
    return row["lo"], row["hi"], row["n"]


def equal_width_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins from the minimum to the maximum; the maximum falls in the last bin.

    Returns (bin, lo, hi, n) with every bin present, empty ones with n = 0.
    """
    spark = df.sparkSession
    lo, hi, n = value_range(df, col)
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if n == 0:
        return grid.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / bins
    v = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    if width == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)) + F.lit(1), F.lit(bins)).cast("int")
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def gaussian_density(df: DataFrame, col: str, points: int, bins_for_scale: int) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott bandwidth s·n^(−1/5).

    Equal values are collapsed into weighted rows first; each distinct value then
    adds its share to every grid point and a grouped sum (combined map-side)
    adds the shares up.  Returns (point, x, density, count_scale).
    """
    v = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    stats = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n"), F.stddev_samp(v).alias("s")).collect()[0]
    lo, hi, n, s = stats["lo"], stats["hi"], stats["n"], stats["s"]
    spark = df.sparkSession
    schema = "point int, x double, density double, count_scale double"
    if not n or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    xs = [lo + j * step for j in range(points)]
    xs[-1] = hi
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    weighted = df.where(v.isNotNull()).groupBy(v.alias("p")).agg(F.count(F.lit(1)).alias("w"))
    grid = F.array(*[F.lit(x) for x in xs])
    contrib = weighted.select(
        F.posexplode(
            F.transform(grid, lambda x: F.col("w") * F.exp(-F.pow((x - F.col("p")) / F.lit(h), 2) / F.lit(2.0)))
        ).alias("j", "c")
    )
    sums = contrib.groupBy("j").agg(F.sum("c").alias("c"))
    scale = n * (hi - lo) / bins_for_scale
    return sums.select(
        (F.col("j") + 1).cast("int").alias("point"),
        F.element_at(grid, (F.col("j") + 1).cast("int")).alias("x"),
        (F.col("c") * F.lit(norm)).alias("density"),
        (F.col("c") * F.lit(norm) * F.lit(scale)).alias("count_scale"),
    )


def ordered_head(df: DataFrame, order: Sequence[Column], n: int, cols: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based position (a top-n, not a full sort)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", *cols
    )


def outside_reference_ranges(rows: DataFrame, reference: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per group of ``rows``: how many rows hold an input outside the range ``reference`` spans.

    The reference ranges are one aggregate, two numbers per column, brought to
    the driver and applied as literals, so the grouped count is a single
    map-side combined aggregate over ``rows``.  A missing input, or a column the
    reference never fills, is not counted as outside.  Returns (keys..., rows,
    outside, outside_share, <col>_outside per column).
    """
    cols = list(cols)
    aggs = []
    for c in cols:
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        aggs += [F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi")]
    bounds = reference.agg(*aggs).collect()[0]
    flags = {}
    for c in cols:
        lo, hi = bounds[f"{c}__lo"], bounds[f"{c}__hi"]
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        if lo is None:
            flags[c] = F.lit(False)
        else:
            flags[c] = F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))
    any_outside = F.lit(False)
    for f in flags.values():
        any_outside = any_outside | f
    per_group = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_outside).alias("outside"),
        *[F.count_if(f).alias(f"{c}_outside") for c, f in flags.items()],
    )
    return per_group.select(
        *keys, "rows", "outside", (F.col("outside") / F.col("rows")).alias("outside_share"), *[f"{c}_outside" for c in cols]
    )
