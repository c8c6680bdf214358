"""Scalar column functions for sales data."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: DataType | None = None) -> Column:
    """True for null, and for NaN when the column is floating point."""
    col = _col(c)
    if dtype is None or isinstance(dtype, (DoubleType, FloatType)):
        if dtype is None:
            return col.isNull()
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that comparisons treat it as missing (NaN > 0 is true in Spark)."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def to_number(c: str | Column) -> Column:
    """Text to double; null when the text is not a number."""
    return _col(c).try_cast("double")


def code_prefix(c: str | Column, n: int = 3) -> Column:
    """First ``n`` characters of a code written as text."""
    return F.substring(_col(c).cast("string"), 1, n)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c).cast("date"), "month")


def number_label(c: str | Column, missing: str = "Missing") -> Column:
    """A number as a level label with one decimal ('2.0'); ``missing`` for null."""
    return F.coalesce(F.format_string("%.1f", _col(c).cast("double")), F.lit(missing))


def flag_to_int(c: str | Column) -> Column:
    """Boolean to 0/1."""
    return _col(c).cast("int")


def recode_by_priority(c: str | Column, tokens: Sequence[str], other: str = "Other") -> Column:
    """The first token found as a case-sensitive substring, else ``other``; null stays null."""
    col = _col(c)
    expr = None
    for token in tokens:
        cond = col.contains(token)
        expr = F.when(cond, F.lit(token)) if expr is None else expr.when(cond, F.lit(token))
    expr = expr.otherwise(F.lit(other)) if expr is not None else F.lit(other)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(expr)


def haversine_km(lat1: str | Column, lon1: str | Column, lat2, lon2) -> Column:
    """Great-circle distance in km, atan2 form, with the inner term clamped to [0, 1]."""
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2) if not isinstance(lat2, (int, float)) else F.lit(float(lat2)))
    dphi = p2 - p1
    l1 = F.radians(_col(lon1))
    l2 = F.radians(_col(lon2) if not isinstance(lon2, (int, float)) else F.lit(float(lon2)))
    dlmb = l2 - l1
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def nearest_point_km(lat: str | Column, lon: str | Column, points: Sequence[tuple[float, float]]) -> Column:
    """Smallest haversine distance to a fixed list of (lat, lon) points; null if a coordinate is null."""
    dists = [haversine_km(lat, lon, p_lat, p_lon) for p_lat, p_lon in points]
    nearest = dists[0] if len(dists) == 1 else F.least(*dists)
    return F.when(_col(lat).isNull() | _col(lon).isNull(), F.lit(None).cast("double")).otherwise(nearest)


def band_order(c: str | Column, edges: Sequence[float]) -> Column:
    """1-based index of the right-closed band (edges[i-1], edges[i]] holding the value; the last band is open.

    Values at or below the first edge, and nulls, get no band (null).
    """
    col = _col(c)
    expr = None
    for i in range(1, len(edges)):
        cond = col <= F.lit(float(edges[i]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    expr = expr.otherwise(F.lit(len(edges))) if expr is not None else F.lit(1)
    return F.when(col.isNull() | (col <= F.lit(float(edges[0]))), F.lit(None).cast("int")).otherwise(expr)


def band_label(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed band holding the value (see ``band_order``)."""
    if len(labels) != len(edges):
        raise ValueError("need one label per band: len(edges) bands including the open last one")
    order = band_order(c, edges)
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = order == F.lit(i)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


_MONTH_RE = r"^[0-9]{4}(0[1-9]|1[0-2])$"


def month_file_reason(name: str | Column, prefix: str, suffix: str = ".csv") -> Column:
    """Why a file name is not a month file: 'prefix', 'suffix' or 'month'; null for a month file.

    A month file starts with ``prefix`` and ends with ``suffix`` (both case-sensitive) and holds
    a YYYYMM month (01-12) in the six characters that follow the prefix.
    """
    col = _col(name)
    digits = F.substring(col, len(prefix) + 1, 6)
    return (
        F.when(~col.startswith(prefix), F.lit("prefix"))
        .when(~col.endswith(suffix), F.lit("suffix"))
        .when(~digits.rlike(_MONTH_RE), F.lit("month"))
        .otherwise(F.lit(None).cast("string"))
    )


def month_file_month(name: str | Column, prefix: str, suffix: str = ".csv") -> Column:
    """First day of the month a month file's name holds; null for other files."""
    col = _col(name)
    digits = F.substring(col, len(prefix) + 1, 6)
    month = F.make_date(
        F.substring(digits, 1, 4).try_cast("int"), F.substring(digits, 5, 2).try_cast("int"), F.lit(1)
    )
    return F.when(month_file_reason(col, prefix, suffix).isNull(), month).otherwise(
        F.lit(None).cast("date")
    )


_UNSAFE = re.compile(r"[^0-9A-Za-z_]")


def safe_name(text: str) -> str:
    """A column name with every character other than a letter, digit or '_' replaced by '_'."""
    return _UNSAFE.sub("_", text)
