"""Jobs that split and clean the sales rows, and report what cleaning removes.

Every job takes the Spark session and the folder holding the stored tables
and returns a DataFrame.  Jobs that must persist their result write it under
the session's shared work folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import clean as C
from hearth.plans import listings as L
from hearth.plans import preset as P
from hearth.session import work_dir


def split_train_test(spark: SparkSession, tables_dir: str, test_month=None) -> DataFrame:
    """Label month-file rows 'train' (earlier months) or 'test' (the latest, or a given, month).

    Fails when fewer than two file months exist or no month precedes the test
    month.  Both sides are written, partitioned by split, and read back.
    """
    rows, _ = L.split_rows(spark, tables_dir, test_month)
    path = work_dir(spark, "split")
    rows.write.partitionBy("split").parquet(path)
    back = spark.read.parquet(path)
    return back.select("source_file", "file_row", "ListingId", "file_month", "split")


def _clean_output(run: L.CleanRun) -> DataFrame:
    path = work_dir(spark_of(run), f"clean_{run.side}")
    return L.write_table(run.rows, path).select(*L.CLEAN_COLUMNS)


def spark_of(run: L.CleanRun) -> SparkSession:
    return run.rows.sparkSession


def clean_train_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned training rows: single-family sales, price-trimmed, plausible, deduplicated, with
    sparse columns dropped and California ZIP prefixes only.  Written, then read back."""
    return _clean_output(L.clean_run(spark, tables_dir, "train"))


def clean_test_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned test-month rows: the same steps with the test month's own price bounds and
    sparse-column rule, and ZIP prefix 929 also excluded.  Written, then read back."""
    return _clean_output(L.clean_run(spark, tables_dir, "test"))


def _step_counts(run: L.CleanRun) -> list[int]:
    """Rows left after each step.  The row filters (steps 1-6) are counted in one pass with
    cumulative flags; only deduplication and the ZIP step need their own count."""
    s0 = run.steps[0]
    flags = [
        C.equals_all(P.SEGMENT),
        C.in_range(P.PRICE_COL, run.lower, True, run.upper, True) if run.priced else F.lit(False),
        F.lit(True),
        C.in_range(P.AREA_COL, 0.0, False, None, False),
        C.box("Latitude", "Longitude", P.LAT_RANGE, P.LON_RANGE),
        C.all_rules(P.PLAUSIBLE_RULES),
    ]
    cumulative = []
    acc = F.lit(True)
    for f in flags:
        acc = acc & f
        cumulative.append(F.count_if(acc))
    row = s0.agg(F.count(F.lit(1)), *cumulative).collect()[0]
    deduped = run.step("dedupe").count()
    final = run.rows.count()
    return list(row) + [deduped, deduped, final]


def cleaning_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning step, for train and test, with the share removed so far."""
    out = []
    for side in ("train", "test"):
        counts = _step_counts(L.clean_run(spark, tables_dir, side))
        base = counts[0]
        for i, (name, rows) in enumerate(zip(L.STEP_NAMES, counts)):
            pct = 0.0 if base == 0 else 100.0 * (base - rows) / base
            out.append((side, i, name, int(rows), pct))
    return spark.createDataFrame(out, "split string, step int, step_name string, rows bigint, removed_pct double")


def quarantine_invalid_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows that fail a row rule, each with the names of every rule it fails.

    The quarantine table is written, and so are the rows failing no rule, unchanged, for cleaning.
    """
    rows, _ = L.split_rows(spark, tables_dir)
    train = rows.where(F.col("split") == "train")
    run_bounds = C.quantile_bounds(train.where(C.equals_all(P.SEGMENT)), P.PRICE_COL, *P.PRICE_TRIM)
    lower, upper, _ = run_bounds
    rules = [
        ("segment", C.equals_all(P.SEGMENT)),
        ("price", C.in_range(P.PRICE_COL, lower, True, upper, True)),
        ("area", C.in_range(P.AREA_COL, 0.0, False, None, False)),
        ("location", C.box("Latitude", "Longitude", P.LAT_RANGE, P.LON_RANGE)),
        ("plausible", C.all_rules(P.PLAUSIBLE_RULES)),
        ("zip", C.prefix_in_range("_zip", *P.ZIP_RANGE)),
    ]
    checked = train.withColumn("_zip", F.substring(F.col(P.POSTAL_COL), 1, 3)).withColumn(
        "failed",
        F.filter(
            F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules]),
            lambda x: x.isNotNull(),
        ),
    )
    checked.where(F.size("failed") == 0).select(train.columns).write.parquet(work_dir(spark, "passed_listings"))
    bad = checked.where(F.size("failed") > 0).select("source_file", "file_row", "ListingId", "failed")
    return L.write_table(bad, work_dir(spark, "quarantine"))


def duplicate_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows whose listing id occurs more than once before deduplication, with the count.

    Counting is an aggregate (combined map-side) joined back on the id, so a hot
    id is split by the adaptive skew-join handling instead of sorted in one task.
    """
    run = L.clean_run(spark, tables_dir, "train")
    rows = run.step("plausible")
    counts = rows.groupBy(P.DEDUPE_KEY).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    counts = counts.withColumnRenamed(P.DEDUPE_KEY, "_key")
    joined = rows.join(counts, rows[P.DEDUPE_KEY].eqNullSafe(counts["_key"]), "inner")
    return joined.select(
        "source_file", "file_row", "ListingId", "ClosePrice", "CloseDate", "City", "LivingArea", "BedroomsTotal", "occurrences"
    )


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing percentage of each column after deduplication (2 places, half to even), for columns
    with any gap, and whether the sparse-column rule drops it."""
    run = L.clean_run(spark, tables_dir, "train")
    shares = C.missing_share(run.step("dedupe"))
    rows = [(name, pct, pct > P.SPARSE_MAX_PCT) for name, pct in shares if pct > 0]
    return spark.createDataFrame(rows, "column string, missing_pct double, dropped boolean")


def sanity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of the plausibility columns on cleaned train rows, garage counts the rules keep and
    price gaps, from one aggregate."""
    rows = L.clean_run(spark, tables_dir, "train").rows
    aggs = []
    names = []
    for c in P.PLAUSIBLE_REPORT_COLS:
        aggs += [F.min(F.col(c)).cast("double"), F.max(F.col(c)).cast("double")]
        names += [f"{c}_min", f"{c}_max"]
    aggs += [
        F.count_if(F.col("GarageSpaces") > 100).cast("double"),
        F.count_if(F.col("GarageSpaces").isNull()).cast("double"),
        F.count_if(F.col("ClosePrice").isNull()).cast("double"),
        F.count_if(F.col("ClosePrice") <= 0).cast("double"),
    ]
    names += ["garage_over_100", "garage_missing", "price_missing", "price_nonpositive"]
    wide = rows.agg(*[a.alias(n) for a, n in zip(aggs, names)])
    return wide.unpivot([], names, "measure", "value")


def price_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price trimming bounds per split and how many segment rows fall below and above them."""
    parts = []
    for side in ("train", "test"):
        run = L.clean_run(spark, tables_dir, side)
        seg = run.step("segment")
        price = F.col(P.PRICE_COL)
        lo = F.lit(run.lower).cast("double")
        hi = F.lit(run.upper).cast("double")
        parts.append(
            seg.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(price < lo).alias("below"),
                F.count_if(price > hi).alias("above"),
            ).select(
                F.lit(side).alias("split"),
                "rows",
                lo.alias("lower"),
                hi.alias("upper"),
                "below",
                "above",
                (F.col("below") + F.col("above")).alias("removed"),
                F.when(F.col("rows") == 0, F.lit(0.0))
                .otherwise(F.lit(100.0) * (F.col("below") + F.col("above")) / F.col("rows"))
                .alias("removed_pct"),
            )
        )
    return parts[0].unionByName(parts[1])


def approx_price_trim_bounds(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price trimming bounds per split (``percentile_approx``, rank error about 1/accuracy),
    with the rows those bounds keep.  One pass, constant memory per task, for very large splits."""
    rows, _ = L.split_rows(spark, tables_dir)
    seg = rows.where(C.equals_all(P.SEGMENT))
    lo, hi = P.PRICE_TRIM
    bounds = seg.groupBy("split").agg(
        F.count(F.col(P.PRICE_COL)).alias("n"),
        F.percentile_approx(P.PRICE_COL, [lo, hi], accuracy).alias("b"),
    ).select("split", "n", F.col("b")[0].alias("lower"), F.col("b")[1].alias("upper"))
    # One row per split: a two-row table.
    kept = seg.join(F.broadcast(bounds), "split").groupBy("split").agg(
        F.count_if(F.col(P.PRICE_COL).between(F.col("lower"), F.col("upper"))).alias("kept")
    )
    return bounds.join(kept, "split", "left").select(
        "split", "n", "lower", "upper", F.coalesce(F.col("kept"), F.lit(0)).alias("kept")
    )


def invalid_coordinate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each out-of-range or missing coordinate value that the location rule removes."""
    run = L.clean_run(spark, tables_dir, "train")
    rows = run.step("area")
    parts = []
    for col, (lo, hi) in (("Latitude", P.LAT_RANGE), ("Longitude", P.LON_RANGE)):
        bad = rows.where(~C.in_range(col, lo, True, hi, True)).select(F.lit(col).alias("column"), F.col(col).alias("value"))
        parts.append(bad)
    return parts[0].unionByName(parts[1]).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
