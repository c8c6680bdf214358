"""Readers for the stored tables and the monthly file catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hearth.functions import month_file_month, month_file_reason, nan_to_null


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read lazily so that filters and column choices reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def normalise_missing(df: DataFrame) -> DataFrame:
    """Turn NaN into null in floating-point columns so that every rule treats it as missing."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(F.col(field.name)).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closed-sales rows as stored, with NaN read as missing."""
    return normalise_missing(read_table(spark, tables_dir, "closed_listings"))


def with_file_month(df: DataFrame, file_col: str, prefix: str, suffix: str = ".csv") -> DataFrame:
    """Add ``file_month`` (first day of the month the file name holds; null for other files)."""
    return df.withColumn("file_month", month_file_month(F.col(file_col), prefix, suffix))


def file_month_catalog(landing: DataFrame, prefix: str, suffix: str = ".csv") -> DataFrame:
    """Landing files with the month parsed from each name, why a file is not a month file, and
    which month files hold the latest month.  Fails when no file is a month file.
    """
    cat = landing.select(
        "file_name",
        "landed_at",
        month_file_month(F.col("file_name"), prefix, suffix).alias("file_month"),
        month_file_reason(F.col("file_name"), prefix, suffix).alias("reason"),
    )
    latest = cat.agg(F.max("file_month").alias("m")).collect()[0]["m"]
    if latest is None:
        raise ValueError("no landing file is a month file")
    return cat.withColumn(
        "latest", F.coalesce(F.col("file_month") == F.lit(latest), F.lit(False))
    )
