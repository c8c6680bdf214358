"""Valuation requests scored continuously with the saved model and state.

Scoring is stateless (a projection plus stream-static joins with the fitted
lookups), so no state store is needed; each micro-batch rewrites its own
partition of the sink, which makes a replay after a restart idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.plans.scoring_jobs import Serving, score_frame


def start_scoring_stream(
    spark: SparkSession,
    requests_source: str,
    serving: Serving,
    sink: str,
    quarantine: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start scoring arriving request files; call ``awaitTermination`` to drain what is available."""
    schema = spark.read.parquet(requests_source).schema
    requests = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(requests_source)
    scored = score_frame(requests, serving)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        for path, rows in ((sink, out), (quarantine, out.where(F.col("error").isNotNull()))):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        out.unpersist()

    return (
        scored.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
