"""Evaluation of a stored hold-out scoring run: leaderboards, blends, bands and calibration.

The stored predictions are log prices, ln(1 + price); dollar predictions are
e^prediction − 1.  Exact repeats of a stored row count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import evaluate as EV
from hearth.operators import profile as PR
from hearth.operators.ranking import row_positions
from hearth.plans import preset as P
from hearth.sources import normalise_missing, read_table

ROW_KEY = ["ListingId", "model", "run_id"]


def stored_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions with repeats removed, missing predictions left out, and dollars added."""
    rows = normalise_missing(read_table(spark, tables_dir, "holdout_predictions"))
    # Rows equal in (ListingId, model, run_id) are copies of one another.
    rows = rows.dropDuplicates(ROW_KEY).where(F.col("predicted_log").isNotNull())
    return rows


def _scored(rows: DataFrame) -> DataFrame:
    """Rows with a positive actual price, with actual a, dollar prediction d and log actual."""
    return rows.where(F.col("actual_price") > 0).select(
        "ListingId",
        "model",
        "run_id",
        F.col("actual_price").alias("a"),
        F.expm1("predicted_log").alias("d"),
        F.log1p("actual_price").alias("a_log"),
        "predicted_log",
    )


def blend_rows(rows: DataFrame) -> DataFrame:
    """Per (run, listing) with forest and both boosted predictions: equal and weighted blends in log space."""
    per_model = rows.where(F.col("model").isin(*P.BLEND_MODELS)).groupBy("run_id", "ListingId", "model").agg(
        F.avg("predicted_log").alias("p"), F.max("actual_price").alias("actual_price")
    )
    wide = per_model.groupBy("run_id", "ListingId").agg(
        F.max("actual_price").alias("actual_price"),
        *[F.max(F.when(F.col("model") == m, F.col("p"))).alias(m) for m in P.BLEND_MODELS],
    )
    complete = wide.where(F.col("forest").isNotNull() & F.col("boost_depth").isNotNull() & F.col("boost_leaf").isNotNull())
    equal = sum(F.col(m) for m in P.BLEND_MODELS) / F.lit(float(len(P.BLEND_MODELS)))
    weighted = sum(F.lit(w) * F.col(m) for m, w in P.BLEND_WEIGHTS.items())
    return complete.select(
        "run_id",
        "ListingId",
        "actual_price",
        equal.alias("blend_equal_log"),
        weighted.alias("blend_weighted_log"),
        F.expm1(equal).alias("blend_equal"),
        F.expm1(weighted).alias("blend_weighted"),
    )


def blend_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal and 0.8/0.1/0.1 blends of the forest and boosted predictions, in log space and dollars."""
    return blend_rows(stored_predictions(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² in dollars and log space, MAPE and MdAPE for every stored model and the two blends."""
    rows = stored_predictions(spark, tables_dir)
    scored = _scored(rows).select("model", "a", "d", "a_log", "predicted_log")
    blends = blend_rows(rows).where(F.col("actual_price") > 0)
    for name in ("blend_equal", "blend_weighted"):
        scored = scored.unionByName(
            blends.select(
                F.lit(name).alias("model"),
                F.col("actual_price").alias("a"),
                F.col(name).alias("d"),
                F.log1p("actual_price").alias("a_log"),
                F.col(f"{name}_log").alias("predicted_log"),
            )
        )
    acc = EV.accuracy_by_group(scored, ["model"], "a", "d", "a_log", "predicted_log")
    return acc.select("model", "n", F.col("r2").alias("r2_dollars"), "r2_log", "mape", "mdape")


def band_metrics(spark: SparkSession, tables_dir: str, model: str = P.SERVING_MODEL) -> DataFrame:
    """One model's accuracy per band of actual sale price, with each band's share of sales."""
    scored = _scored(stored_predictions(spark, tables_dir)).where(F.col("model") == model)
    return EV.band_metrics(scored, "a", "d", P.BAND_EDGES, P.BAND_LABELS)


def calibration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median of predicted against actual prices per model."""
    scored = _scored(stored_predictions(spark, tables_dir))
    return EV.calibration(scored, ["model"], "a", "d")


def compare_distributions(spark: SparkSession, tables_dir: str, model: str = P.SERVING_MODEL) -> DataFrame:
    """50-bin histograms of actual and predicted prices for one model, each on its own range."""
    scored = _scored(stored_predictions(spark, tables_dir)).where(F.col("model") == model)
    parts = []
    for series, col in (("actual", "a"), ("predicted", "d")):
        hist = PR.equal_width_histogram(scored, col, P.COMPARE_BINS)
        parts.append(hist.select(F.lit(series).alias("series"), "bin", "lo", "hi", "n"))
    return parts[0].unionByName(parts[1])


def percentage_error_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing's absolute percentage error per model, ranked from worst to best within the model."""
    rows = stored_predictions(spark, tables_dir).where(F.col("actual_price") > 0)
    per = rows.groupBy("model", "ListingId").agg(
        F.avg("predicted_log").alias("p"), F.max("actual_price").alias("a")
    )
    per = per.select(
        "model",
        "ListingId",
        (F.lit(100.0) * F.abs(F.col("a") - F.expm1("p")) / F.col("a")).alias("ape"),
    )
    ranked = row_positions(per, ["model"], [F.col("ape").desc(), F.col("ListingId").asc()])
    return ranked.select("model", "ListingId", "ape", (F.col("position") + 1).cast("int").alias("rank"))
