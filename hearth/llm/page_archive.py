"""Archives the crawled pages and returns the index that reading the archives gives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.warc import read_archive, write_archive
from hearth.session import work_dir
from hearth.sources import read_table


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every page its payload's size and SHA-1, and whether it is stored or refers to another page."""
    path = work_dir(spark, "llm", "archive")
    write_archive(spark, read_table(spark, sf_dir, "pages"), path)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    stored_here = F.col("record_type") == "response"
    return read_archive(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(stored_here, F.length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(stored_here, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
