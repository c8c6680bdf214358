"""Nearest points: equal to comparing every place with every point, ties, shared coordinates and gaps included."""

from __future__ import annotations

import numpy as np
import pytest

from hearth.operators.nearest import nearest_points


def km(lat1, lon1, lat2, lon2):
    p1, p2, across = np.radians(lat1), np.radians(lat2), np.radians(lon2 - lon1)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(across / 2) ** 2
    return 2 * 6371.0 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


@pytest.mark.parametrize("n_points,k", [(300, 4), (3, 4), (0, 2)])
def test_equal_to_all_pairs(spark, n_points, k):
    # Made-up places: a town on a coarse lattice with many equal distances, one hot spot, and a few far away.
    rng = np.random.default_rng(n_points)
    points = np.r_[np.round(rng.normal([34, -118], 0.05, (300, 2)), 2), [[34.0, -118.0]] * 60, [[41.5, -124.0], [60.0, 20.0]]]
    points = [(i, float(a), float(b)) for i, (a, b) in enumerate(rng.permutation(points)[:n_points])]
    places = [(34.0, -118.0)] * 3 + [(34.013, -118.02), (33.4, -117.0), (41.0, -123.0), (-30.0, 100.0), (None, 1.0)]
    got = nearest_points(spark, spark.createDataFrame(places, "lat double, lon double"), spark.createDataFrame([*points, (-1, None, 3.0)], "id long, lat double, lon double"), k, ["id"])
    found = {(r["place_lat"], r["place_lon"], r["rank"]): (r["id"], r["distance_km"]) for r in got.collect()}
    want = {}
    for lat, lon in {p for p in places if p[0] is not None}:
        near = sorted((round(float(km(lat, lon, a, b)), 9), i) for i, a, b in points)[:k]
        want |= {(lat, lon, rank + 1): (i, d) for rank, (d, i) in enumerate(near)}
    assert found.keys() == want.keys()
    for key, (i, distance) in want.items():
        assert abs(found[key][1] - distance) < 1e-6
        # On a lattice, distances that should be equal may differ in their last digits.
        assert found[key][0] == i or sum(abs(float(km(*key[:2], *points[j][1:])) - distance) < 1e-8 for j in (i, found[key][0])) == 2
