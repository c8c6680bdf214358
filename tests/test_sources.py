"""The header-aware CSV scan, incremental month ingest and the month stream."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random
import tempfile

import pytest
from hearth.streaming import jobs as SJ

SCHEMA = "ListingId string, ClosePrice double, CloseDate date, City string"


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_month_stream_without_newer_files(spark, sf_tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(SJ.P, "DEFAULT_HELD_MONTH", dt.date(2030, 1, 1))
    got = SJ.run_month_stream(spark, sf_tiny, SJ.stream_source(sf_tiny, "landing_files"), str(tmp_path))
    assert got.count() == 0 and dict(got.dtypes)["file_month"] == "date"


def test_month_stream_restart_loads_nothing_twice(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="month-stream-")
    source = SJ.stream_source(sf_tiny, "landing_files")
    first = SJ.run_month_stream(spark, sf_tiny, source, out).count()
    again = SJ.run_month_stream(spark, sf_tiny, source, out).count()
    assert first == again
