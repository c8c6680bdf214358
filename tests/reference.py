"""Helpers to compare a job's DataFrame with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["closed_listings", "landing_files", "valuation_requests", "holdout_predictions"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf_dir, t + '.parquet')}'")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and not hasattr(v, "isoformat"):
        v = v.tolist()
    if not isinstance(v, (list, tuple, str, dict)) and pd.isna(v):
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
        except (TypeError, ValueError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> tuple[bool, str]:
    """Compare two tables as multisets of rows (columns matched by name), floats within ``rel``."""
    cols = list(want.columns)
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return False, f"missing columns {missing}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False)), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want[cols].itertuples(index=False)), key=_key)
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if x is None or y is None:
                if not (x is None and y is None):
                    return False, f"{c}: {x!r} vs {y!r} in {a} / {b}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{c}: {x!r} vs {y!r} in {a} / {b}"
            elif x != y:
                return False, f"{c}: {x!r} vs {y!r} in {a} / {b}"
    return True, ""
