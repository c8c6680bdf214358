"""Streaming jobs: month ingest over the landing catalog and continuous request scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hearth.plans import preset as P
from hearth.plans import scoring_jobs as SJ
from hearth.session import work_dir
from hearth.sources import read_table
from hearth.sources.monthly_files import read_months
from hearth.streaming.ingest import start_month_stream
from hearth.streaming.scoring import start_scoring_stream


def stream_source(tables_dir: str, name: str) -> str:
    """A file-source path for one stored table: a glob that matches the table's file or folder,
    so the stream source sees the table's folder as its base and picks up files landing there."""
    return os.path.join(tables_dir, f"{name}.[p]arquet")


INGEST_COLUMNS = ["source_file", "file_row", "ListingId", "ClosePrice", "CloseDate", "file_month"]


def run_month_stream(spark: SparkSession, tables_dir: str, landing_source: str, out: str) -> DataFrame:
    """Drain the landing stream into ``out``/table (restartable from ``out``/checkpoint)."""
    rows = read_table(spark, tables_dir, "closed_listings")
    query = start_month_stream(
        spark,
        landing_source,
        rows,
        os.path.join(out, "table"),
        os.path.join(out, "skipped"),
        os.path.join(out, "checkpoint"),
        P.MONTH_FILE_PREFIX,
        P.MONTH_FILE_SUFFIX,
        P.DEFAULT_HELD_MONTH,
    )
    query.awaitTermination()
    return read_months(spark, os.path.join(out, "table"), rows.schema).select(*INGEST_COLUMNS)


def stream_new_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month ingest as a restartable stream over the landing catalog; each newer month loads once."""
    return run_month_stream(spark, tables_dir, stream_source(tables_dir, "landing_files"), work_dir(spark, "month_stream"))


def run_scoring_stream(spark: SparkSession, serving_folder: str, requests_source: str, out: str) -> DataFrame:
    """Drain a request stream through a saved serving model into ``out``/scores.

    A restart with the same folders goes on where the stream stopped, with the same model.
    """
    query = start_scoring_stream(
        spark,
        requests_source,
        SJ.load_serving(spark, serving_folder),
        os.path.join(out, "scores"),
        os.path.join(out, "quarantine"),
        os.path.join(out, "checkpoint"),
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out, "scores")).select("request_id", "estimate", "error")


def stream_request_scores(spark: SparkSession, tables_dir: str, serving_folder: str | None = None) -> DataFrame:
    """Valuation requests scored as they arrive, with the same rows as batch scoring."""
    folder = serving_folder or SJ.build_serving(spark, tables_dir)
    return run_scoring_stream(spark, folder, stream_source(tables_dir, "valuation_requests"), work_dir(spark, "score_stream"))
