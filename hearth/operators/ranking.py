"""Exact ranks and quantiles without collecting a group into one task.

Sorting a group inside one task (a window partitioned by the group key, or
the ``percentile`` aggregate, which buffers every value of a group) breaks
down when one key holds a large share of the rows.  The operators here
range-partition the data on (group keys, order) instead, so a hot group is
spread over many tasks, and stitch the pieces together with per-partition
offsets:

1. ``repartitionByRange(keys + order)`` gives every task a contiguous slice of
   the global order; ``spark_partition_id`` names the slice, and a reliable
   checkpoint pins the slices so every later step sees the same ones.
2. A running sum inside (slice, group) gives each row's position in its slice.
3. A small aggregate of slice totals per group, turned into offsets with a
   window over the slices of each group, gives the global position.

The slice-total table has at most one row per (slice, group), so it stays
small whenever the number of groups is modest.  Exact quantiles and
tie-averaged ranks are built on top; duplicates are collapsed into
(group, value, count) rows first, a map-side combined aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import ensure_checkpoint_dir


def running_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_before`` (total weight of rows ahead in the group's order) and ``_n`` (group total).

    ``order`` must be unique within a group (ties are the caller's job: collapse
    them into one weighted row, or add a tie-break).  Without ``weight`` each
    row weighs 1, so ``_before`` is the 0-based row number within the group.
    """
    keys = list(keys)
    # Without a number, adaptive execution joins small neighbouring slices, so a small table makes few tasks.
    number = [partitions] if partitions else []
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    sliced = (
        df.withColumn("_w", w)
        .repartitionByRange(*number, *[F.col(k).asc_nulls_first() for k in keys], *order)
        .withColumn("_pid", F.spark_partition_id())
    )
    # The slice id must be the same for both consumers below.  Range bounds come from a
    # sample that depends on upstream row order, so two evaluations could disagree;
    # a reliable checkpoint pins the slices once (and survives losing an executor).
    ensure_checkpoint_dir(df.sparkSession)
    sliced = sliced.checkpoint(eager=True)
    in_slice = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum("_w").over(in_slice), F.lit(0).cast("long")))
    totals = sliced.groupBy("_pid", *keys).agg(F.sum("_w").alias("_slice_total"))
    across = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if keys else (
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    renamed = {k: f"_o{i}" for i, k in enumerate(["_pid", *keys])}
    offsets = totals.select(
        *[F.col(k).alias(renamed[k]) for k in ["_pid", *keys]],
        F.coalesce(F.sum("_slice_total").over(across), F.lit(0).cast("long")).alias("_offset"),
        F.sum("_slice_total").over(whole).alias("_n"),
    )
    cond = None
    for k, r in renamed.items():
        part = F.col(k).eqNullSafe(F.col(r))
        cond = part if cond is None else cond & part
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[c for c in local.columns if c not in ("_local", "_pid", "_w")],
        (F.col("_offset") + F.col("_local")).alias("_before"),
        F.col("_n"),
    )


def value_ranks(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Distinct (keys, value) rows with ``_t`` (ties), ``_before``, ``_n`` and ``midrank``.

    ``midrank`` is the 1-based rank averaged over ties.  Null values are left out.
    With ``weight``, a row stands for so many equal ones, so value counts can be ranked as they are.
    """
    distinct = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_t"))
    )
    ranked = running_position(distinct, keys, [F.col(value).asc()], weight="_t")
    return ranked.withColumn("midrank", F.col("_before") + (F.col("_t") + F.lit(1)) / F.lit(2.0))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position p·(n−1) of the sorted values.

    Returns one row per group with ``n`` (non-null values) and one column per
    entry of ``probs``.  Nulls are ignored; groups without values are absent.
    ``weight`` names a column with the number of equal values a row stands for.
    """
    keys = list(keys)
    ranked = value_ranks(df, keys, value, weight)
    picks = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - F.lit(1))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        first = F.col("_before")
        last = F.col("_before") + F.col("_t") - F.lit(1)
        for side, target in (("lo", lo), ("hi", hi)):
            picks.append(
                F.when(
                    (target >= first) & (target <= last),
                    F.struct(
                        F.lit(name).alias("q"),
                        F.lit(side).alias("side"),
                        F.col(value).cast("double").alias("v"),
                        (pos - lo).alias("frac"),
                    ),
                )
            )
    hits = ranked.select(*keys, "_n", F.explode(F.filter(F.array(*picks), lambda x: x.isNotNull())).alias("h"))
    per_q = hits.groupBy(*keys, F.col("h.q").alias("q")).agg(
        F.first("_n").alias("n"),
        F.max(F.when(F.col("h.side") == "lo", F.col("h.v"))).alias("lo"),
        F.max(F.when(F.col("h.side") == "hi", F.col("h.v"))).alias("hi"),
        F.max("h.frac").alias("frac"),
    )
    per_q = per_q.withColumn("qv", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("frac"))
    return per_q.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("q") == name, F.col("qv"))).alias(name) for name in probs],
    )


def row_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row with its 0-based ``position`` in the group's order and the group size ``group_rows``."""
    ranked = running_position(df, keys, order)
    return ranked.withColumnRenamed("_before", "position").withColumnRenamed("_n", "group_rows")
