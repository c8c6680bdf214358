"""Turns raw documents into packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import stored
from hearth.llm.decontamination import benchmark_matches
from hearth.llm.line_templates import drop_recurring_lines
from hearth.llm.packing import pack_documents
from hearth.llm.simhash import near_duplicates
from hearth.llm.toxicity import THRESHOLD, model_from_labels, toxicity_score
from hearth.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across unrelated documents."""
    cleaned = drop_recurring_lines(spark, docs).drop("n_lines_dropped")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id.

    Rows are told apart by a number of their own, since ids may repeat or be null.
    """
    numbered = stored(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    found = near_duplicates(spark, numbered.select(rank.alias("doc_id"), "text"))
    copies = found.where("doc_id._row != component_id._row").select("doc_id._row")
    return numbered.join(stored(spark, copies, "copies"), "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    leaks = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(spark, leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
