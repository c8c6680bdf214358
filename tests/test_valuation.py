"""Valued homes and estimates checked against sales, with a small saved model and pandas versions of the measures."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hearth.plans import preset as P
from hearth.plans import valuation_jobs as VJ


def test_latest_sale_record_counts(spark):
    # Made-up requests, estimates and later sales.
    at = dt.datetime(2025, 3, 31, 23, 30)
    requests = spark.createDataFrame([(i, at) for i in range(1, 10)], "request_id long, requested_at timestamp")
    estimates = spark.createDataFrame([(i, None if i == 9 else 110.0 * i) for i in range(1, 10)], "request_id long, estimate double")
    later, day, nan = at + dt.timedelta(days=1), dt.date(2025, 3, 31), float("nan")
    sales = [
        (1, 1, at, 50.0, day), (2, 1, at, 100.0, day),  # same time: the greater match_id counts
        (4, 2, at, 100.0, day), (3, 2, later, 200.0, day),  # the later record counts
        (5, 3, at, 300.0, day), (6, 3, later, None, None),  # taken back
        (7, 4, at, 400.0, dt.date(2025, 3, 30)),  # sold before the request
        (8, 5, at, nan, day), (9, 6, at, 0.0, day), (10, 7, at, 7.0, None),
        (11, 8, at, 600_000.0, dt.date(2025, 6, 1)), (12, 9, at, 1.0, day), (13, 77, at, 1.0, day),
    ]
    sales = spark.createDataFrame(sales, "match_id long, request_id long, matched_at timestamp, ClosePrice double, CloseDate date")
    zone = spark.conf.get("spark.sql.session.timeZone")
    expected = {("< $500k", 2), ("$500k–1M", 1)}
    try:
        for other in (zone, "Asia/Tokyo"):  # there, the requests are from April
            spark.conf.set("spark.sql.session.timeZone", other)
            got = VJ.compare_with_sales(requests, estimates, sales).collect()
            assert {(r["price_band"], r["n"]) for r in got} == expected and {r["request_month"] for r in got} == {dt.date(2025, 3, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    low = next(r for r in got if r["n"] == 2)
    assert np.allclose([low["mape"], low["mdape"], low["bias"]], 10.0)
