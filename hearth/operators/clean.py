"""Row filters and column rules used to clean a sales table.

Stateless rules are Column predicates, so Catalyst fuses consecutive filters
into one pass and pushes what it can into the scan.  Data-dependent rules
(quantile bounds, sparse columns) first run one aggregate whose result is a
handful of numbers, then become predicates or column drops.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hearth.functions import code_prefix, to_number
from hearth.operators.ranking import exact_quantiles


def equals_all(equals: Mapping[str, str]) -> Column:
    """Conjunction of exact equalities; a null never matches."""
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & F.coalesce(F.col(col) == F.lit(value), F.lit(False))
    return cond


def in_range(col: str | Column, lo: float | None, lo_incl: bool, hi: float | None, hi_incl: bool) -> Column:
    """Range test that is false for a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & ((c >= F.lit(lo)) if lo_incl else (c > F.lit(lo)))
    if hi is not None:
        cond = cond & ((c <= F.lit(hi)) if hi_incl else (c < F.lit(hi)))
    return F.coalesce(cond, F.lit(False))


def box(lat: str, lon: str, lat_range: tuple[float, float], lon_range: tuple[float, float]) -> Column:
    """Both coordinates present and inside their closed ranges."""
    return in_range(lat, lat_range[0], True, lat_range[1], True) & in_range(
        lon, lon_range[0], True, lon_range[1], True
    )


def all_rules(rules: Mapping[str, tuple]) -> Column:
    """Conjunction of ``in_range`` rules, one per column: (lo, lo inclusive, hi, hi inclusive)."""
    cond = F.lit(True)
    for col, (lo, lo_incl, hi, hi_incl) in rules.items():
        cond = cond & in_range(col, lo, lo_incl, hi, hi_incl)
    return cond


def quantile_bounds(df: DataFrame, col: str, lo: float, hi: float) -> tuple[float | None, float | None, int]:
    """Exact linearly interpolated quantiles of a column, ignoring missing values.

    Returns (lower, upper, n); a small driver-side result of one distributed aggregate.
    """
    rows = exact_quantiles(df.select(col), [], col, {"lo": lo, "hi": hi}).collect()
    if not rows:
        return None, None, 0
    return rows[0]["lo"], rows[0]["hi"], rows[0]["n"]


def drop_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the listed columns that exist; absent ones are ignored."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present)


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the first row per key value in ``order``; all null keys form one group.

    Written as a ``min_by`` aggregate rather than a window, so rows of a hot key
    are reduced map-side before the shuffle instead of being sorted in one task.
    ``order`` must identify a row up to exact copies.
    """
    cols = df.columns
    picked = df.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def missing_share(df: DataFrame, places: int = 2) -> list[tuple[str, float]]:
    """Missing percentage of every column (null, or NaN for floating point), rounded half to even.

    One aggregate over all columns; the result has one number per column.
    """
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        miss = c.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(c)
        exprs.append(F.sum(miss.cast("long")).alias(field.name))
    exprs.append(F.count(F.lit(1)).alias("__rows"))
    row = df.agg(*exprs).collect()[0]
    total = row["__rows"]
    out = []
    for field in df.schema.fields:
        pct = 0.0 if total == 0 else 100.0 * row[field.name] / total
        out.append((field.name, _round_half_even(pct, places)))
    return out


def _round_half_even(x: float, places: int) -> float:
    from decimal import ROUND_HALF_EVEN, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


def sparse_columns(df: DataFrame, max_pct: float) -> list[str]:
    """Columns whose rounded missing percentage is strictly above ``max_pct``."""
    return [name for name, pct in missing_share(df) if pct > max_pct]


def with_code_prefix(df: DataFrame, code_col: str, out_col: str, n: int = 3) -> DataFrame:
    """Add the first ``n`` characters of a code column as text."""
    return df.withColumn(out_col, code_prefix(F.col(code_col), n))


def prefix_in_range(prefix_col: str, lo: int, hi: int, exclude: Sequence[str] = ()) -> Column:
    """The prefix reads as a number in [lo, hi] and is not excluded."""
    num = to_number(F.col(prefix_col))
    cond = F.coalesce(num.between(F.lit(float(lo)), F.lit(float(hi))), F.lit(False))
    if exclude:
        cond = cond & ~F.coalesce(F.col(prefix_col).isin(*exclude), F.lit(False))
    return cond
