"""The nearest of many points on a map, for many places at once.

A grid makes this a join on cells.  Each place looks through its own cell and the eight around it.  Its
nearest points are certain once all of them are nearer than any point outside those cells can be.  Places for which
that does not hold yet look again on a grid four times as coarse, until none is left.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions import haversine_km
from hearth.functions.columns import EARTH_RADIUS_KM
from hearth.session import work_dir

#: How much coarser each grid is than the last, and points that a cell of the first grid holds on average, at most.
COARSER, FEW = 4, 0.1


def _cell(degrees: str | Column, size: float) -> Column:
    return F.floor(F.col(degrees) / size if isinstance(degrees, str) else degrees / size)


def _stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    path = work_dir(spark, "nearest")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def surely_seen_km(lat: Column, size: float) -> Column:
    """No point outside a place's cell and the eight around it is nearer than this."""
    across = F.asin(F.cos(F.radians(lat)) * math.sin(math.radians(min(size, 90.0))))
    return EARTH_RADIUS_KM * F.least(F.lit(math.radians(size)), across)


def nearest_points(spark: SparkSession, places: DataFrame, points: DataFrame, k: int, order: list[str]) -> DataFrame:
    """The ``k`` nearest of ``points`` for every different (lat, lon) in ``places``, by great-circle distance.

    Both tables have ``lat`` and ``lon`` in degrees; rows that lack one are left out.  ``order`` names the columns of ``points``
    that decide between equal distances; they must tell all points apart.  Returns place_lat, place_lon, rank (from 1), distance_km and
    ``points``' columns; fewer than ``k`` rows for a place only if there are fewer points.  Any number of points or places may share
    coordinates.  Cells don't join across the 180th meridian, so no place may be nearer to it than to its ``k`` nearest points.
    """
    found_columns = ["place_lat", "place_lon", "rank", "distance_km", *points.columns]
    # Of the points at the same coordinates, only the first k can be among the nearest.
    same_spot = Window.partitionBy("lat", "lon").orderBy(*order)
    points = points.where("lat is not null and lon is not null").withColumn("rank", F.row_number().over(same_spot)).where(F.col("rank") <= k).drop("rank")
    points = _stored(spark, points)
    left = _stored(spark, places.where("lat is not null and lon is not null").select(F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon")).distinct())

    low_lat, high_lat, low_lon, high_lon, n = points.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon"), F.count("*")).first()
    size = max(math.sqrt((high_lat - low_lat) * (high_lon - low_lon) * FEW / n), 1e-4) if n else 0.0
    best = Window.partitionBy("place_lat", "place_lon").orderBy("distance_km", *order)
    nothing = points.where(F.lit(False)).select(F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"), F.lit(0).alias("rank"), F.lit(0.0).alias("distance_km"), *points.columns)
    done = [nothing]
    while n and not left.isEmpty():
        everything = size > 360
        step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        around = left.withColumn("row", F.explode(step)).withColumn("column", F.explode(step))
        around = around.select("place_lat", "place_lon", (_cell("place_lat", size) + F.col("row")).alias("row"), (_cell("place_lon", size) + F.col("column")).alias("column"))
        seen = around.join(points.withColumns({"row": _cell("lat", size), "column": _cell("lon", size)}), ["row", "column"])
        seen = seen.withColumn("distance_km", haversine_km("place_lat", "place_lon", F.col("lat"), F.col("lon")))
        seen = seen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        near = F.lit(True) if everything else F.col("distance_km") < surely_seen_km(F.col("place_lat"), size)
        seen = _stored(spark, seen.withColumn("near", near).select(*found_columns, "near"))
        enough = F.lit(1 if everything else k)
        certain = _stored(spark, seen.where("near").groupBy("place_lat", "place_lon").count().where(F.col("count") >= enough).drop("count"))
        done.append(seen.join(certain, ["place_lat", "place_lon"], "left_semi").select(*found_columns))
        left = _stored(spark, left.join(certain, ["place_lat", "place_lon"], "left_anti"))
        size *= COARSER
    return reduce(DataFrame.union, done)
