"""Month ingest as a restartable stream over arriving landing-catalog entries.

Each micro-batch reads the held month from the target table's log, so the
held month advances only after a batch's rows are committed, a replayed batch
finds nothing newer, and the result does not depend on how arrivals are
grouped into batches: a file loads exactly when its month is newer than
every month file that arrived before it (and than the starting floor).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.sources import monthly_files as MF


def arrivals_to_load(batch: DataFrame, held: dt.date) -> DataFrame:
    """Mark each arrival of a batch 'load' or skipped ('name' / 'not newer'), in arrival order.

    A batch holds catalog entries (one row per landing file), so ordering it
    in one window is small.
    """
    before = Window.orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.when(F.col("reason").isNull(), F.col("file_month"))).over(before)
    bar = F.greatest(F.lit(held), F.coalesce(prev, F.lit(held)))
    return batch.withColumn(
        "decision",
        F.when(F.col("reason").isNotNull(), F.lit("name"))
        .when(F.col("file_month") > bar, F.lit("load"))
        .otherwise(F.lit("not newer")),
    )


def start_month_stream(
    spark: SparkSession,
    landing_source: str,
    rows: DataFrame,
    target: str,
    skipped_target: str,
    checkpoint: str,
    prefix: str,
    suffix: str,
    floor: dt.date,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the ingest stream; call ``awaitTermination`` (it processes what is available, then stops)."""
    schema = spark.read.parquet(landing_source).schema
    arrivals = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_source)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        catalog = MF.month_catalog(batch, prefix, suffix)
        held = MF.ingest_floor(spark, target, floor)
        decided = arrivals_to_load(catalog, held).persist()
        loaded = decided.where(F.col("decision") == "load")
        MF.append_month_rows(rows, loaded, target)
        skipped = decided.where(F.col("decision") != "load").select(
            "file_name", "landed_at", "file_month", F.col("decision").alias("reason"), F.lit(batch_id).alias("batch_id")
        )
        # Rewriting the batch's own partition makes a replayed batch idempotent.
        skipped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            skipped_target
        )
        decided.unpersist()

    return (
        arrivals.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
