"""Jobs that fit, save and apply the feature state, and the price-trend panel.

All fitting reads cleaned train rows only; test rows and requests reuse the
saved state, so changing test prices changes no fitted value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions import nearest_point_km
from hearth.operators import clean as C
from hearth.operators import features as FS
from hearth.operators.ranking import exact_quantiles, row_positions
from hearth.plans import listings as L
from hearth.plans import preset as P
from hearth.session import work_dir
from hearth.sources import read_sales

DERIVED_COLUMNS = [
    "source_file", "file_row", "MainLevelBedrooms", "AssociationFee", "Stories", "GarageSpaces", "YearBuilt",
    "HighSchoolDistrict", "Flooring", "Levels", "City", "ViewYN", "Age", "Levels_final", "Stories_label",
    "HighSchoolDistrict_target_mean", "Flooring_target_mean", "LivingArea_std", "LotSizeSquareFeet_std",
    "AssociationFee_std", "zip_growth_rate", "dist_to_coast_km",
]


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.cleaned_table(spark, tables_dir, "train")


def _filled_train(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned train rows and the same rows with medians and modes filled in."""
    train = _train(spark, tables_dir)
    medians = FS.fit_group_medians(train, P.MEDIAN_COLS, P.ZIP_COL)
    modes = FS.fit_group_modes(train, P.MODE_COLS, P.ZIP_COL)
    partial = FS.state_rows(medians, modes, None, None, None, None, P.ZIP_COL)
    partial = spark.createDataFrame(partial.collect(), FS.STATE_SCHEMA)
    filled = FS.FeatureState(partial, P.ZIP_COL).fill_gaps(train)
    return train, filled


def impute_group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ZIP-prefix and global medians of the five numeric gap-filled columns."""
    return FS.fit_group_medians(_train(spark, tables_dir), P.MEDIAN_COLS, P.ZIP_COL).select(
        "column", P.ZIP_COL, "median", "n"
    )


def impute_group_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ZIP-prefix and global modes of the eleven category and flag columns."""
    return FS.fit_group_modes(_train(spark, tables_dir), P.MODE_COLS, P.ZIP_COL).select(
        "column", P.ZIP_COL, "mode", "freq"
    )


def target_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale price per district and per flooring type, and the overall mean for other levels."""
    _, filled = _filled_train(spark, tables_dir)
    return FS.fit_target_means(filled, P.TARGET_MEAN_COLS, P.PRICE_COL)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of living area, lot size and (filled) association fee."""
    _, filled = _filled_train(spark, tables_dir)
    return FS.fit_standard_scale(filled, P.SCALE_COLS)


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels and indicator names of the one-hot sources, the first level of each as baseline."""
    _, filled = _filled_train(spark, tables_dir)
    derived = FS.derived_columns(filled, P.REFERENCE_YEAR, P.LEVEL_TOKENS, P.COAST_POINTS)
    return FS.fit_vocabulary(derived, P.ONE_HOT_SOURCES)


def coast_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance in km from every sale to the nearest of five coastal points; one row per row key."""
    rows = read_sales(spark, tables_dir).select(*P.ROW_KEY, "Latitude", "Longitude")
    # Rows equal in (source_file, file_row) are copies, so any one stands for all.
    rows = rows.dropDuplicates(P.ROW_KEY)
    return rows.select(
        *P.ROW_KEY, nearest_point_km("Latitude", "Longitude", P.COAST_POINTS).alias("dist_to_coast_km")
    )


def monthly_price_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price per ZIP prefix and close month, with the previous observed month's median and growth."""
    return FS.monthly_group_medians(_train(spark, tables_dir), P.ZIP_COL, "CloseDate", P.PRICE_COL)


def zip_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast are median prices growing in each ZIP prefix?  Mean month-over-month growth of
    the monthly median price, a missing growth taking the next observed one."""
    panel = FS.monthly_group_medians(_train(spark, tables_dir), P.ZIP_COL, "CloseDate", P.PRICE_COL)
    return FS.group_growth_rate(panel, P.ZIP_COL).select(P.ZIP_COL, "months", "zip_growth_rate")


def approx_monthly_zip_median(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per ZIP prefix and close month in one pass with bounded memory
    per group (``percentile_approx``), for groups too large to rank exactly."""
    train = _train(spark, tables_dir).where(F.col("CloseDate").isNotNull())
    return train.groupBy(P.ZIP_COL, F.trunc("CloseDate", "month").alias("CloseMonth")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(P.PRICE_COL, 0.5, accuracy).cast("double").alias("median_price"),
    )


def attach_zip_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train ZIP-prefix growth attached to every cleaned train and test row by a left join."""
    train = _train(spark, tables_dir)
    test = L.cleaned_table(spark, tables_dir, "test")
    panel = FS.monthly_group_medians(train, P.ZIP_COL, "CloseDate", P.PRICE_COL)
    growth = FS.group_growth_rate(panel, P.ZIP_COL).select(F.col(P.ZIP_COL).alias("_z"), "zip_growth_rate")
    # At most one row per ZIP prefix in the cleaned range.
    growth = F.broadcast(growth)
    parts = []
    for side, rows in (("train", train), ("test", test)):
        parts.append(
            rows.join(growth, rows[P.ZIP_COL] == F.col("_z"), "left").select(
                F.lit(side).alias("split"), "source_file", "file_row", P.ZIP_COL, "zip_growth_rate"
            )
        )
    return parts[0].unionByName(parts[1])


def fit_feature_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit every lookup on cleaned train rows, save the state and return it as read back."""
    train = _train(spark, tables_dir)
    path = work_dir(spark, "feature_state")
    return L.save_state(L.fit_state(train), path)


def derive_listing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-filled and derived model inputs for every cleaned train row."""
    train = _train(spark, tables_dir)
    state = L.fitted_state(spark, train)
    return L.derive_features(train, state).select(*DERIVED_COLUMNS)


def derive_test_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The train feature state applied to the cleaned test month; nothing is refit on test rows."""
    train = _train(spark, tables_dir)
    state = L.fitted_state(spark, train)
    test = L.cleaned_table(spark, tables_dir, "test")
    return L.derive_features(test, state).select(*DERIVED_COLUMNS, "unseen_zip")


def category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category levels present only in the training set or only in the test set, with row counts."""
    train = _train(spark, tables_dir)
    state = L.fitted_state(spark, train)
    test = L.cleaned_table(spark, tables_dir, "test")
    cols = [P.ZIP_COL, "Levels_final", "AssociationFeeFrequency", "HighSchoolDistrict", "Flooring"]

    def levels(rows: DataFrame) -> DataFrame:
        filled = FS.derived_columns(state.fill_gaps(rows), P.REFERENCE_YEAR, P.LEVEL_TOKENS, P.COAST_POINTS)
        long = filled.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column", "level")
        return long.where(F.col("level").isNotNull()).groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))

    tr = levels(train)
    te = levels(test)
    train_only = tr.join(te, ["column", "level"], "left_anti").withColumn("side", F.lit("train_only"))
    test_only = te.join(tr, ["column", "level"], "left_anti").withColumn("side", F.lit("test_only"))
    return train_only.unionByName(test_only).select("column", "level", "side", "n")


def zip_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted ZIP prefixes serving accepts: train prefixes plus the serving baseline if absent."""
    train = _train(spark, tables_dir)
    seen = train.select(P.ZIP_COL).distinct().withColumn("in_train", F.lit(True))
    extra = spark.createDataFrame([(P.SERVING_BASELINE_ZIP,)], f"{P.ZIP_COL} string")
    allz = seen.unionByName(extra.withColumn("in_train", F.lit(False))).groupBy(P.ZIP_COL).agg(
        F.max("in_train").alias("in_train")
    )
    # The list is bounded by the ZIP-prefix range, so one ordered window over it is small.
    w = Window.orderBy(F.col(P.ZIP_COL).asc())
    first_train = F.min(F.when(F.col("in_train"), F.col(P.ZIP_COL))).over(Window.partitionBy())
    return allz.select(
        P.ZIP_COL,
        F.row_number().over(w).cast("int").alias("position"),
        "in_train",
        (F.col(P.ZIP_COL) == first_train).alias("baseline"),
    )


def cv_fold_assignment(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Five contiguous, unshuffled folds over cleaned train rows in source order."""
    return fold_assignment(_train(spark, tables_dir), folds)


def fold_assignment(rows: DataFrame, folds: int) -> DataFrame:
    """Contiguous folds in source order: the first n mod k folds get one extra row.

    Positions come from the range-partitioned ranking operator, so no single
    task sorts all rows.
    """
    pos = row_positions(rows.select(*P.ROW_KEY, "file_month"), [], [F.col(c).asc() for c in P.SOURCE_ORDER])
    n = F.col("group_rows")
    q = F.floor(n / folds)
    rem = n - q * folds
    big = (q + 1) * rem
    p = F.col("position")
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(rem + F.floor((p - big) / q))
    return pos.select(*P.ROW_KEY, fold.cast("int").alias("fold"))


def prepare_model_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-ready train and test rows: label, the fixed features and each row's ZIP-prefix indicator.

    All state is fitted on train rows.  Both tables are also written with one 0/1 column per ZIP-prefix
    indicator, the same on both sides, and without columns that name people, offices, addresses or contract dates.
    """
    cleaned = {side: L.cleaned_table(spark, tables_dir, side) for side in ("train", "test")}
    state = L.fitted_state(spark, cleaned["train"])
    labels = {"train": F.log(P.PRICE_COL), "test": F.log1p(P.PRICE_COL)}
    written = {}
    for side, rows in cleaned.items():
        frame, features = L.model_frame(C.drop_present(rows, P.IDENTIFIER_COLS), state)
        frame = frame.withColumns({"split": F.lit(side), "label": labels[side]})
        others = [*P.ROW_KEY, "split", P.PRICE_COL, "label", P.ZIP_COL]
        written[side] = L.write_table(frame.select(*others, *features), work_dir(spark, f"model_ready_{side}"))
    both = written["train"].unionByName(written["test"])
    coded = F.col(P.ZIP_COL).isin(*state.levels.get(P.ZIP_COL, [])[1:])
    whole = {*P.FLAG_COLS, *(f for f in P.FIXED_FEATURES if f.startswith(P.INDICATOR_PREFIXES))}
    return both.select(
        *P.ROW_KEY, "split", P.PRICE_COL, "label",
        *[F.col(f).cast("int" if f in whole else "double").alias(f) for f in P.FIXED_FEATURES],
        F.when(coded, F.concat(F.lit(f"{P.ZIP_COL}_"), P.ZIP_COL)).alias("zip_indicator"),
    )
