"""Comparable sales: what homes near a held-out sale sold for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators.nearest import nearest_points
from hearth.plans import listings as L
from hearth.plans import preset as P


def comparable_sales(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest cleaned training sales of every cleaned test sale, nearest first.

    These are the evidence an appraiser sets beside a model's estimate.  The subject's own earlier sale is left
    out.  Equal distances are ordered by file and row.
    """
    sales = L.cleaned_table(spark, tables_dir, "train").select(
        F.col("source_file").alias("comp_source_file"), F.col("file_row").alias("comp_file_row"), F.col("ListingId").alias("comp_id"),
        F.col("ClosePrice").alias("comp_price"), (F.col("ClosePrice") / F.col("LivingArea")).alias("price_per_sqft"),
        F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"),
    )
    subjects = L.cleaned_table(spark, tables_dir, "test").select(*P.ROW_KEY, "ListingId", F.col("Latitude").alias("place_lat"), F.col("Longitude").alias("place_lon"))
    places = subjects.select(F.col("place_lat").alias("lat"), F.col("place_lon").alias("lon"))
    # Training sales hold a listing once, so one more than k leaves k without the subject's own.
    order = ["comp_source_file", "comp_file_row"]
    near = nearest_points(spark, places, sales, k + 1, order).drop("rank")
    others = subjects.join(near, ["place_lat", "place_lon"]).where(~F.coalesce(F.col("ListingId") == F.col("comp_id"), F.lit(False)))
    rank = F.row_number().over(Window.partitionBy(*P.ROW_KEY).orderBy("distance_km", *order))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select(*P.ROW_KEY, "rank", *order, "comp_price", "distance_km", "price_per_sqft")
