"""Records of large CSV files, read by many tasks although quoted fields may hold line breaks.

A line starts a record when the quotes before it in its file are even in number.  Each split
counts its own quotes; a running sum over the splits then tells each whether it starts inside
a quoted field, so no task has to read a file from its beginning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLIT = ["path", "split_start"]


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every line with its split, its place there, and under both assumptions about the split's
    start (outside or inside quotes) how many records have started up to it."""
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),  # a split is read by one task, in order
        F.col("value").alias("line"),
        ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2).alias("odd"),
    )
    ordered = Window.partitionBy(*SPLIT).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("toggled", (F.sum("odd").over(ordered) - F.col("odd")) % 2)
    return lines.withColumns({"started_outside": F.sum(1 - F.col("toggled")).over(ordered), "started_inside": F.sum("toggled").over(ordered)})


def csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file_name, record, text) for every record of the files, numbered from 1 in each; the header is record 1.

    Quotes may only stand around a field or, doubled, inside a quoted one.  After a quote that is never
    closed, the rest of the file is one record.
    """
    lines = _lines(spark, paths)
    splits = lines.groupBy(*SPLIT).agg(
        F.sum("odd").alias("odd"), F.max("started_outside").alias("outside"), F.max("started_inside").alias("inside")
    )
    # One row per split, so the rows of one file are few.
    before = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("quoted", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    splits = splits.withColumn("started", F.when(F.col("quoted") == 1, F.col("inside")).otherwise(F.col("outside")))
    splits = splits.select(*SPLIT, "quoted", F.coalesce(F.sum("started").over(before), F.lit(0)).alias("earlier"))

    placed = lines.join(splits, SPLIT).select(
        "path", "file_name", "split_start", "place", "line", "odd",
        ((F.col("toggled") + F.col("quoted")) % 2).alias("continues"),
        (F.col("earlier") + F.when(F.col("quoted") == 1, F.col("started_inside")).otherwise(F.col("started_outside"))).alias("record"),
    )
    # A line that starts outside quotes and closes all of its own is a whole record.  Only the others are put together.
    whole = (F.col("continues") == 0) & (F.col("odd") == 0)
    pieces = F.array_sort(F.collect_list(F.struct("split_start", "place", "line")))
    joined = placed.where(~whole).groupBy("path", "file_name", "record").agg(F.array_join(pieces["line"], "\n").alias("text"))
    records = placed.where(whole).select("file_name", "record", F.col("line").alias("text")).unionByName(joined.drop("path"))
    return records.withColumn("text", F.regexp_replace("text", "\r$", ""))


def read_split_csv(spark: SparkSession, paths: Sequence[str], header: Sequence[str]) -> DataFrame:
    """The rows of CSV files that share a header, as text columns, with ``_file_name``.  Empty lines are skipped."""
    columns = ", ".join(f"`{c.replace('`', '``')}` string" for c in header)
    fields = F.from_csv("text", columns, {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"})
    rows = csv_records(spark, paths).where((F.col("record") > 1) & (F.col("text") != ""))
    return rows.select(fields.alias("row"), F.col("file_name").alias("_file_name")).select("row.*", "_file_name")
