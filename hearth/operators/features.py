"""Fitted feature state: grouped gap filling, target means, scaling, vocabularies and price trends.

Each ``fit_*`` function runs a few distributed aggregates over the training
rows and returns a small lookup DataFrame.  All lookups share one long
layout, ``(kind, column, grp, number, text)``, so the whole state is one
table that is saved, reloaded and applied to train rows, test rows and
valuation requests alike without refitting.

Applying the state is a join with lookups whose size is bounded by the
number of levels (ZIP prefixes, districts, flooring types), never by the
number of sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType

from hearth.functions import nearest_point_km, number_label, recode_by_priority, safe_name
from hearth.operators.ranking import exact_quantiles

STATE_SCHEMA = "kind string, column string, grp string, number double, text string"


def _long(df: DataFrame, cols: Sequence[str], key: str | None, as_text: bool) -> DataFrame:
    """Unpivot ``cols`` into (column, [key], value)."""
    ids = [key] if key else []
    vals = [F.col(c).cast("string") if as_text else F.col(c).cast("double") for c in cols]
    typed = df.select(*ids, *[v.alias(c) for v, c in zip(vals, cols)])
    return typed.unpivot(ids, list(cols), "column", "value")


# ---------------------------------------------------------------- medians


def fit_group_medians(df: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
    """Per-group and global exact medians of numeric columns (missing values ignored).

    Returns (column, <group>, median, n); the global row has a null group.
    """
    long = _long(df, cols, group, as_text=False)
    # One ranking pass serves both levels: rows of a known group appear under their group,
    # and every row appears once more under a null group that stands for the whole table.
    whole = long.withColumn(group, F.lit(None).cast(df.schema[group].dataType))
    stacked = long.where(F.col(group).isNotNull()).unionByName(whole)
    medians = exact_quantiles(stacked, ["column", group], "value", {"median": 0.5})
    return medians.select("column", F.col(group).cast("string").alias(group), "median", "n")


# ---------------------------------------------------------------- modes


def fit_group_modes(df: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
    """Per-group and global modes of category or flag columns, as text.

    Ties go to the smallest value in binary order ('false' before 'true').  The
    counting is a map-side combined aggregate, and picking the winner is a
    ``min`` over (−count, value), so a hot group never lands in one task whole.
    Returns (column, <group>, mode, freq); the global row has a null group.
    """
    long = _long(df, cols, group, as_text=True).where(F.col("value").isNotNull())
    counts = long.groupBy("column", group, "value").agg(F.count(F.lit(1)).alias("c"))
    best = F.min(F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v")))
    per_group = (
        counts.where(F.col(group).isNotNull())
        .groupBy("column", group)
        .agg(best.alias("b"))
        .select("column", group, F.col("b.v").alias("mode"), (-F.col("b.neg")).alias("freq"))
    )
    overall = (
        counts.groupBy("column", "value")
        .agg(F.sum("c").alias("c"))
        .groupBy("column")
        .agg(best.alias("b"))
        .select("column", F.lit(None).cast("string").alias(group), F.col("b.v").alias("mode"), (-F.col("b.neg")).alias("freq"))
    )
    return per_group.unionByName(overall)


# ---------------------------------------------------------------- target means


def fit_target_means(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Unsmoothed mean target per level of each column, plus an overall mean (level null).

    Returns (column, level, target_mean, n).
    """
    long = _long(df.withColumn("_y", F.col(target).cast("double")), cols, "_y", as_text=True)
    per_level = (
        long.where(F.col("value").isNotNull())
        .groupBy("column", F.col("value").alias("level"))
        .agg(F.avg("_y").alias("target_mean"), F.count(F.lit(1)).alias("n"))
    )
    overall_row = df.agg(F.avg(F.col(target).cast("double")).alias("m"), F.count(F.lit(1)).alias("n"))
    overall = None
    for c in cols:
        part = overall_row.select(
            F.lit(c).alias("column"), F.lit(None).cast("string").alias("level"), F.col("m").alias("target_mean"), "n"
        )
        overall = part if overall is None else overall.unionByName(part)
    return per_level.unionByName(overall)


# ---------------------------------------------------------------- scaling


def fit_standard_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and population deviation of each column (scale 1 when the deviation is 0).

    Returns (column, n, mean, scale) from one aggregate.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd")]
    wide = df.agg(*aggs)
    out = None
    for c in cols:
        part = wide.select(
            F.lit(c).alias("column"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__sd")).alias("scale"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- one-hot vocabulary


def fit_vocabulary(df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Sorted distinct non-null levels per source with row counts; the first level is the baseline.

    Returns (source, level, baseline, indicator, n).  Indicator names leave out a source's
    ``_label`` ending and replace any
    character other than a letter, digit or '_' with '_'.
    """
    long = _long(df, sources, None, as_text=True).where(F.col("value").isNotNull())
    counts = long.groupBy(F.col("column").alias("source"), F.col("value").alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first = counts.groupBy("source").agg(F.min("level").alias("_first"))
    joined = counts.join(first, "source")
    baseline = F.col("level") == F.col("_first")
    indicator = F.regexp_replace(F.concat(F.regexp_replace("source", "_label$", ""), F.lit("_"), F.col("level")), r"[^0-9A-Za-z_]", "_")
    return joined.select(
        "source",
        "level",
        baseline.alias("baseline"),
        F.when(baseline, F.lit(None).cast("string")).otherwise(indicator).alias("indicator"),
        "n",
    )


# ---------------------------------------------------------------- price trend


def monthly_group_medians(df: DataFrame, group: str, date_col: str, value: str) -> DataFrame:
    """Median value per (group, month of the date), with the previous observed month's median
    and the month-over-month growth.  Months without rows are skipped, not filled.
    """
    rows = df.where(F.col(date_col).isNotNull()).withColumn("CloseMonth", F.trunc(F.col(date_col), "month"))
    panel = exact_quantiles(rows, [group, "CloseMonth"], value, {"median_price": 0.5})
    # The panel has one row per (group, month): a window per group holds at most one row per month.
    w = Window.partitionBy(group).orderBy("CloseMonth")
    return panel.select(
        group,
        "CloseMonth",
        "n",
        "median_price",
        F.lag("median_price").over(w).alias("prev_median"),
    ).withColumn("mom_growth", F.try_divide(F.col("median_price") - F.col("prev_median"), F.col("prev_median")))


def group_growth_rate(panel: DataFrame, group: str) -> DataFrame:
    """Mean month-over-month growth per group, where a missing growth takes the next observed one.

    The first month repeats the first growth, so that growth counts twice; a
    one-month group has no growth (null).  Returns (group, months, zip_growth_rate).
    """
    ahead = Window.partitionBy(group).orderBy("CloseMonth").rowsBetween(0, Window.unboundedFollowing)
    filled = panel.withColumn("_g", F.first("mom_growth", ignorenulls=True).over(ahead))
    return filled.groupBy(group).agg(
        F.count(F.lit(1)).alias("months"), F.avg("_g").alias("zip_growth_rate")
    )


# ---------------------------------------------------------------- state table


def state_rows(
    medians: DataFrame | None,
    modes: DataFrame | None,
    target_means: DataFrame | None,
    scale: DataFrame | None,
    vocabulary: DataFrame | None,
    growth: DataFrame | None,
    group: str,
) -> DataFrame:
    """All lookups in the long (kind, column, grp, number, text) layout."""
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")
    parts = []
    if medians is not None:
        parts.append(medians.select(F.lit("median").alias("kind"), "column", F.col(group).alias("grp"), F.col("median").alias("number"), null_s.alias("text")))
    if modes is not None:
        parts.append(modes.select(F.lit("mode").alias("kind"), "column", F.col(group).alias("grp"), null_d.alias("number"), F.col("mode").alias("text")))
    if target_means is not None:
        parts.append(target_means.select(F.lit("target_mean").alias("kind"), "column", F.col("level").alias("grp"), F.col("target_mean").alias("number"), null_s.alias("text")))
    if scale is not None:
        parts.append(scale.select(F.lit("mean").alias("kind"), "column", null_s.alias("grp"), F.col("mean").alias("number"), null_s.alias("text")))
        parts.append(scale.select(F.lit("scale").alias("kind"), "column", null_s.alias("grp"), F.col("scale").alias("number"), null_s.alias("text")))
    if vocabulary is not None:
        parts.append(vocabulary.select(F.lit("level").alias("kind"), F.col("source").alias("column"), F.col("level").alias("grp"), null_d.alias("number"), null_s.alias("text")))
    if growth is not None:
        parts.append(growth.select(F.lit("growth").alias("kind"), F.lit(group).alias("column"), F.col(group).alias("grp"), F.col("zip_growth_rate").alias("number"), null_s.alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class FeatureState:
    """Fitted lookups, applied by joins.  Built from the long state table.

    Small global values (overall medians, modes, means, scaling moments and the
    one-hot vocabulary) are read to the driver once: they are a few numbers
    and level names per column and decide the output schema.  Per-group and
    per-level lookups stay DataFrames and are joined.
    """

    def __init__(self, table: DataFrame, group: str):
        self.table = table
        self.group = group
        small = table.where(
            F.col("grp").isNull() | (F.col("kind") == "level")
        ).collect()
        self.global_median = {r["column"]: r["number"] for r in small if r["kind"] == "median"}
        self.global_mode = {r["column"]: r["text"] for r in small if r["kind"] == "mode"}
        self.global_target = {r["column"]: r["number"] for r in small if r["kind"] == "target_mean"}
        self.mean = {r["column"]: r["number"] for r in small if r["kind"] == "mean"}
        self.scale = {r["column"]: r["number"] for r in small if r["kind"] == "scale"}
        levels: dict[str, list[str]] = {}
        for r in small:
            if r["kind"] == "level" and r["grp"] is not None:
                levels.setdefault(r["column"], []).append(r["grp"])
        self.levels = {k: sorted(v, key=lambda s: s.encode("utf-8")) for k, v in levels.items()}

    # -- lookups

    def group_lookup(self) -> DataFrame:
        """One row per group value with its medians, modes and growth, as wide columns."""
        t = self.table.where(F.col("grp").isNotNull() & F.col("kind").isin("median", "mode", "growth"))
        med_cols = sorted(self.global_median)
        mode_cols = sorted(self.global_mode)
        aggs = [F.max(F.when((F.col("kind") == "median") & (F.col("column") == c), F.col("number"))).alias(f"_med_{c}") for c in med_cols]
        aggs += [F.max(F.when((F.col("kind") == "mode") & (F.col("column") == c), F.col("text"))).alias(f"_mode_{c}") for c in mode_cols]
        aggs += [F.max(F.when(F.col("kind") == "growth", F.col("number"))).alias("_growth"), F.max(F.when(F.col("kind") == "growth", F.lit(True))).alias("_in_growth")]
        return t.groupBy(F.col("grp").alias("_grp")).agg(*aggs)

    def fill_gaps(self, df: DataFrame, types: dict[str, DataType] | None = None, keep_lookup: bool = False) -> DataFrame:
        """Own value, else the group's median or mode, else the global one."""
        types = types or {f.name: f.dataType for f in df.schema.fields}
        lookup = self.group_lookup()
        joined = df.join(lookup, F.col(self.group) == F.col("_grp"), "left")
        out = joined
        for c, g in self.global_median.items():
            if c in df.columns:
                out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_med_{c}"), F.lit(g)).cast(types.get(c, "double")))
        for c, g in self.global_mode.items():
            if c in df.columns:
                dtype = types.get(c, StringType())
                fill = F.coalesce(F.col(f"_mode_{c}"), F.lit(g))
                if isinstance(dtype, BooleanType):
                    fill = fill == F.lit("true")
                out = out.withColumn(c, F.coalesce(F.col(c), fill.cast(dtype)))
        drop = [c for c in out.columns if c.startswith("_med_") or c.startswith("_mode_") or c == "_grp"]
        if not keep_lookup:
            drop += ["_growth", "_in_growth"]
        return out.drop(*drop)

    def target_mean_columns(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Add ``<col>_target_mean``; null, unseen and unmatched levels take the overall mean."""
        out = df
        for c in cols:
            lut = self.table.where((F.col("kind") == "target_mean") & (F.col("column") == c) & F.col("grp").isNotNull()).select(
                F.col("grp").alias(f"_lvl_{c}"), F.col("number").alias(f"_tm_{c}")
            )
            out = out.join(lut, F.col(c).cast("string") == F.col(f"_lvl_{c}"), "left")
            out = out.withColumn(f"{c}_target_mean", F.coalesce(F.col(f"_tm_{c}"), F.lit(self.global_target.get(c)))).drop(
                f"_lvl_{c}", f"_tm_{c}"
            )
        return out

    def scaled_columns(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Add ``<col>_std`` = (x − mean) / scale with the fitted moments."""
        return df.withColumns(
            {f"{c}_std": (F.col(c).cast("double") - F.lit(self.mean[c])) / F.lit(self.scale[c]) for c in cols}
        )

    def indicator_columns(self, df: DataFrame, sources: Sequence[str]) -> DataFrame:
        """0/1 columns for every non-baseline level; null, baseline and unseen levels are all zeros."""
        cols = {}
        for s in sources:
            for level in self.levels.get(s, [])[1:]:
                cols[safe_name(f"{s.removesuffix('_label')}_{level}")] = F.coalesce(
                    (F.col(s).cast("string") == F.lit(level)).cast("int"), F.lit(0)
                )
        return df.withColumns(cols) if cols else df

    def indicator_names(self, sources: Sequence[str]) -> list[str]:
        return [safe_name(f"{s.removesuffix('_label')}_{lvl}") for s in sources for lvl in self.levels.get(s, [])[1:]]


def derived_columns(
    df: DataFrame,
    reference_year: int,
    level_tokens: Sequence[str],
    coast_points: Sequence[tuple[float, float]],
) -> DataFrame:
    """Age, recoded levels, stories label and coast distance from filled columns."""
    return df.withColumns(
        {
            "Age": F.lit(float(reference_year)) - F.col("YearBuilt").cast("double"),
            "Levels_final": recode_by_priority(F.col("Levels"), level_tokens),
            "Stories_label": number_label(F.col("Stories")),
            "dist_to_coast_km": nearest_point_km("Latitude", "Longitude", coast_points),
        }
    )


def as_flags(cols: Sequence[str]) -> dict[str, Column]:
    return {c: F.col(c).cast("int") for c in cols}
