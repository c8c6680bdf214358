"""What the serving model's estimates are worth: every home valued, and estimates checked against sales.

All jobs use a saved serving folder as ``scoring_jobs.build_serving`` or ``retrain_jobs.retrain_all``
leaves it.  Without one they train a model first.  None refits anything on the rows it values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from hearth.functions import band_label
from hearth.operators import clean as C
from hearth.operators import evaluate as EV
from hearth.operators import models as M
from hearth.operators.ranking import exact_quantiles
from hearth.plans import ingest_jobs as IJ
from hearth.plans import listings as L
from hearth.plans import preset as P
from hearth.plans import scoring_jobs as SJ
from hearth.session import work_dir
from hearth.sources import normalise_missing, read_table


def _serving(spark: SparkSession, tables_dir: str, folder: str | None) -> SJ.Serving:
    return SJ.load_serving(spark, folder or SJ.build_serving(spark, tables_dir))


def _listing_predictions(rows: DataFrame, serving: SJ.Serving) -> DataFrame:
    """``prediction``, in log space, from all of a listing's features."""
    frame, _ = L.model_frame(rows, serving.state)
    return serving.model.transform(M.assemble(frame, serving.features))


def value_all_homes(spark: SparkSession, tables_dir: str, serving_folder: str | None = None) -> DataFrame:
    """The estimated price of every single-family home on file, beside its last known price.

    Homes are the current versions of all listings, whatever their age.  A missing price excludes none, but
    area, place and size have to be plausible.  ``change`` is null where the last price is missing or not positive.
    """
    landed = IJ.landed_sales(spark, tables_dir)
    homes = IJ.rows_of(IJ.current_versions(landed), landed).where(
        C.equals_all(P.SEGMENT)
        & C.in_range(P.AREA_COL, 0.0, False, None, False)
        & C.box("Latitude", "Longitude", P.LAT_RANGE, P.LON_RANGE)
        & C.all_rules(P.PLAUSIBLE_RULES)
    )
    homes = C.with_code_prefix(homes, P.POSTAL_COL, P.ZIP_COL).where(C.prefix_in_range(P.ZIP_COL, *P.ZIP_RANGE))
    price, estimate = F.col(P.PRICE_COL), F.expm1("prediction")
    valued = _listing_predictions(homes, _serving(spark, tables_dir, serving_folder)).select(
        "ListingId", "CloseDate", price.alias("last_price"), estimate.alias("estimate"),
        F.when(price > 0, (estimate - price) / price).alias("change"),
    )
    return L.write_table(valued, work_dir(spark, "valued_homes"))


def _with_bias(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy per group of rows with actual price a and estimate d, and ``bias``, the median signed error in percent."""
    logs = rows.withColumns({"a_log": F.log1p("a"), "d_log": F.log1p("d"), "error": F.lit(100.0) * (F.col("d") - F.col("a")) / F.col("a")})
    measures = EV.accuracy_by_group(logs, keys, "a", "d", "a_log", "d_log")
    return measures.join(exact_quantiles(logs, keys, "error", {"bias": 0.5}).select(*keys, "bias"), keys, "left")


def backtest_request_estimates(spark: SparkSession, tables_dir: str, serving_folder: str | None = None) -> DataFrame:
    """How much accuracy the valuation form gives away: held-out sales valued from the form's inputs and from the full listing.

    Each cleaned sale of the test month becomes a form request.  ``rejected`` counts those that the form's
    rules refuse; both paths value the others.
    """
    serving = _serving(spark, tables_dir, serving_folder)
    sales = L.cleaned_table(spark, tables_dir, "test")
    filled = L.derive_features(sales, serving.state)
    # Only what the form asks for, so that nothing else of the listing can reach its features.
    forms = filled.select(*P.ROW_KEY, F.col(P.PRICE_COL).alias("a"), *P.REQUEST_DEFAULTS)
    checked = L.write_table(SJ.validate_frame(forms, SJ.allowed_levels(serving.state)), work_dir(spark, "replayed_requests"))
    accepted = checked.where("valid")
    by_form = SJ.score_features(accepted, serving).select(F.lit("form").alias("path"), "a", F.expm1("prediction").alias("d"))
    by_listing = _listing_predictions(sales, serving).join(accepted.select(*P.ROW_KEY, "a"), P.ROW_KEY)
    both = by_form.unionByName(by_listing.select(F.lit("listing").alias("path"), "a", F.expm1("prediction").alias("d")))
    measures = _with_bias(L.write_table(both, work_dir(spark, "replayed_estimates")), ["path"])
    counts = checked.agg(F.count_if("valid").alias("n"), F.count_if(~F.col("valid")).alias("rejected"))
    paths = counts.select(F.explode(F.array(F.lit("form"), F.lit("listing"))).alias("path"), "n", "rejected")
    return paths.join(measures.drop("n").withColumnRenamed("r2", "r2_dollars"), "path", "left").select(
        "path", "n", "rejected", "r2_dollars", "r2_log", "mape", "mdape", "bias"
    )


def utc_day(rows: DataFrame, name: str) -> Column:
    """The day of a timestamp column in UTC, whatever the session's time zone."""
    moment = F.col(name)
    if not isinstance(rows.schema[name].dataType, TimestampNTZType):
        moment = F.to_utc_timestamp(moment, F.current_timezone())
    return F.to_date(moment)


def compare_with_sales(requests: DataFrame, estimates: DataFrame, sales: DataFrame) -> DataFrame:
    """Per request month and price band, how far estimates were from what the homes then sold for.

    The latest record of a request's sale replaces the others whole, nulls included.  Sales without a price or
    from before the request are left out, as are requests without an estimate.
    """
    latest = normalise_missing(sales).groupBy("request_id").agg(
        F.max_by(F.struct(P.PRICE_COL, "CloseDate"), F.struct("matched_at", "match_id")).alias("sale")
    )
    asked = requests.select("request_id", utc_day(requests, "requested_at").alias("day"))
    rows = asked.join(estimates.where(F.col("estimate").isNotNull()), "request_id").join(latest, "request_id")
    rows = rows.where((F.col("sale.ClosePrice") > 0) & (F.col("sale.CloseDate") >= F.col("day"))).select(
        F.trunc("day", "month").alias("request_month"),
        band_label(F.col("sale.ClosePrice"), P.BAND_EDGES, P.BAND_LABELS).alias("price_band"),
        F.col("sale.ClosePrice").alias("a"), F.col("estimate").alias("d"),
    )
    return _with_bias(rows, ["request_month", "price_band"]).select("request_month", "price_band", "n", "mape", "mdape", "bias")


def request_estimate_accuracy(spark: SparkSession, tables_dir: str, serving_folder: str | None = None) -> DataFrame:
    """The valuation form's estimates compared with later sales, by request month and price band."""
    estimates = SJ.score_requests(spark, tables_dir, serving_folder).select("request_id", "estimate")
    return compare_with_sales(read_table(spark, tables_dir, "valuation_requests"), estimates, read_table(spark, tables_dir, "request_sales"))
