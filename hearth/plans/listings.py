"""Split and clean the monthly sales rows, and fit and apply the feature state.

The train side is every month file before the test month; the test side is
the test month (by default the latest).  Both sides run the same nine
cleaning steps, each with its own price bounds and sparse-column rule; the
test side also drops ZIP prefix 929.  Feature state is fitted on cleaned
train rows only and reused unchanged for test rows and requests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import clean as C
from hearth.operators import features as FS
from hearth.plans import preset as P
from hearth.session import work_dir
from hearth.sources import read_sales, with_file_month

STEP_NAMES = ["input", "segment", "price", "leakage", "area", "location", "plausible", "dedupe", "sparse", "zip"]

CLEAN_COLUMNS = [
    "source_file", "file_row", "file_month", "ListingId", "ClosePrice", "log_ClosePrice", "CloseDate",
    "LivingArea", "Latitude", "Longitude", "GarageSpaces", "PostalCode", "ZIP_prefix", "HighSchoolDistrict", "City",
]


# ---------------------------------------------------------------- split


def month_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows of month files, with their ``file_month``; rows of other files are left out."""
    rows = with_file_month(read_sales(spark, tables_dir), "source_file", P.MONTH_FILE_PREFIX, P.MONTH_FILE_SUFFIX)
    return rows.where(F.col("file_month").isNotNull())


def resolve_test_month(rows: DataFrame, test_month: dt.date | str | None = None) -> dt.date:
    """The test month (latest by default), checked against the months present."""
    months = sorted(r["file_month"] for r in rows.select("file_month").distinct().collect())
    if len(months) < 2:
        raise ValueError(f"need at least two file months to split, found {len(months)}")
    if test_month is None:
        chosen = months[-1]
    else:
        chosen = test_month if isinstance(test_month, dt.date) else dt.date.fromisoformat(str(test_month))
    if not any(m < chosen for m in months):
        raise ValueError(f"no file month precedes the test month {chosen}")
    return chosen


def split_rows(spark: SparkSession, tables_dir: str, test_month=None) -> tuple[DataFrame, dt.date]:
    """Month-file rows labelled 'train' (earlier months) or 'test' (the test month); later months dropped."""
    return label_split(month_file_rows(spark, tables_dir), test_month)


def label_split(rows: DataFrame, test_month=None) -> tuple[DataFrame, dt.date]:
    """Rows with a ``file_month``, split as ``split_rows`` does."""
    chosen = resolve_test_month(rows, test_month)
    m = F.lit(chosen)
    labelled = rows.withColumn(
        "split", F.when(F.col("file_month") == m, F.lit("test")).when(F.col("file_month") < m, F.lit("train"))
    ).where(F.col("split").isNotNull())
    return labelled, chosen


# ---------------------------------------------------------------- cleaning


@dataclass
class CleanRun:
    """Rows after each cleaning step of one side, the price bounds and the dropped sparse columns."""

    side: str
    steps: list[DataFrame] = field(default_factory=list)
    lower: float | None = None
    upper: float | None = None
    priced: int = 0
    sparse: list[str] = field(default_factory=list)

    @property
    def rows(self) -> DataFrame:
        return self.steps[-1]

    def step(self, name: str) -> DataFrame:
        return self.steps[STEP_NAMES.index(name)]


def clean_side(rows: DataFrame, side: str, zip_exclude=(), bounds: tuple[float | None, float | None, int] | None = None) -> CleanRun:
    """Run the nine cleaning steps on one side's rows.

    ``bounds``, the price bounds and the number of prices they come from, spares a pass where they are known already.
    """
    run = CleanRun(side=side)
    s0 = rows
    s1 = s0.where(C.equals_all(P.SEGMENT))
    run.lower, run.upper, run.priced = bounds or C.quantile_bounds(s1, P.PRICE_COL, *P.PRICE_TRIM)
    s2 = s1.where(C.in_range(P.PRICE_COL, run.lower, True, run.upper, True)) if run.priced else s1.limit(0)
    s3 = C.drop_present(s2, P.LEAKAGE_COLS)
    s4 = s3.where(C.in_range(P.AREA_COL, 0.0, False, None, False))
    s5 = s4.where(C.box("Latitude", "Longitude", P.LAT_RANGE, P.LON_RANGE))
    s6 = s5.where(C.all_rules(P.PLAUSIBLE_RULES))
    # Both the sparse rule and every later step read these rows, so they are stored once.
    s7 = write_table(C.first_per_key(s6, P.DEDUPE_KEY, P.SOURCE_ORDER), work_dir(rows.sparkSession, f"deduplicated_{side}"))
    run.sparse = C.sparse_columns(s7, P.SPARSE_MAX_PCT)
    s8 = C.drop_present(s7, run.sparse)
    s9 = C.with_code_prefix(s8, P.POSTAL_COL, P.ZIP_COL).where(C.prefix_in_range(P.ZIP_COL, *P.ZIP_RANGE, exclude=zip_exclude))
    s9 = s9.withColumn("log_ClosePrice", F.log(F.col(P.PRICE_COL)))
    run.steps = [s0, s1, s2, s3, s4, s5, s6, s7, s8, s9]
    return run


def clean_run(spark: SparkSession, tables_dir: str, side: str, test_month=None) -> CleanRun:
    """Split, then clean one side ('train' or 'test')."""
    rows, _ = split_rows(spark, tables_dir, test_month)
    part = rows.where(F.col("split") == side).drop("split")
    return clean_side(part, side, P.TEST_ZIP_EXCLUDE if side == "test" else ())


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and read it back, which also cuts the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cleaned_table(spark: SparkSession, tables_dir: str, side: str, test_month=None) -> DataFrame:
    """The cleaned rows of one side, written to the work folder and read back."""
    run = clean_run(spark, tables_dir, side, test_month)
    return write_table(run.rows, work_dir(spark, f"clean_{side}"))


# ---------------------------------------------------------------- feature state


def fit_state(train: DataFrame) -> DataFrame:
    """Fit every lookup on cleaned train rows; returns the long state table (not yet saved)."""
    group = P.ZIP_COL
    medians = FS.fit_group_medians(train, P.MEDIAN_COLS, group)
    modes = FS.fit_group_modes(train, P.MODE_COLS, group)
    partial = FS.state_rows(medians, modes, None, None, None, None, group)
    # Medians and modes hold at most one row per (column, ZIP prefix): small enough to pin
    # on the driver, so that the three fits below do not recompute them.
    partial = train.sparkSession.createDataFrame(partial.collect(), FS.STATE_SCHEMA)
    filled = FS.FeatureState(partial, group).fill_gaps(train)
    filled = FS.derived_columns(filled, P.REFERENCE_YEAR, P.LEVEL_TOKENS, P.COAST_POINTS)
    target = FS.fit_target_means(filled, P.TARGET_MEAN_COLS, P.PRICE_COL)
    scale = FS.fit_standard_scale(filled, P.SCALE_COLS)
    vocab = FS.fit_vocabulary(filled, P.ONE_HOT_SOURCES)
    panel = FS.monthly_group_medians(train, group, "CloseDate", P.PRICE_COL)
    growth = FS.group_growth_rate(panel, group)
    return FS.state_rows(medians, modes, target, scale, vocab, growth, group)


def save_state(state: DataFrame, path: str) -> DataFrame:
    """Save the state table and read it back; later passes use only what was read back."""
    state.repartition(1).write.mode("errorifexists").parquet(path)
    return state.sparkSession.read.parquet(path)


def fitted_state(spark: SparkSession, train: DataFrame) -> FS.FeatureState:
    table = save_state(fit_state(train), work_dir(spark, "feature_state"))
    return FS.FeatureState(table, P.ZIP_COL)


def derive_features(rows: DataFrame, state: FS.FeatureState) -> DataFrame:
    """Fill gaps and add every derived feature to cleaned rows, using only the fitted state."""
    filled = state.fill_gaps(rows, keep_lookup=True)
    filled = filled.withColumnRenamed("_growth", "zip_growth_rate").withColumn(
        "unseen_zip", ~F.coalesce(F.col(P.ZIP_COL).isin(*state.levels.get(P.ZIP_COL, [])), F.lit(False))
    ).drop("_in_growth")
    out = FS.derived_columns(filled, P.REFERENCE_YEAR, P.LEVEL_TOKENS, P.COAST_POINTS)
    out = state.target_mean_columns(out, P.TARGET_MEAN_COLS)
    out = state.scaled_columns(out, P.SCALE_COLS)
    return out


def model_frame(rows: DataFrame, state: FS.FeatureState) -> tuple[DataFrame, list[str]]:
    """Derived rows with flags as 0/1 and every indicator column; returns the frame and feature names."""
    derived = derive_features(rows, state)
    derived = derived.withColumns(FS.as_flags(P.FLAG_COLS))
    derived = state.indicator_columns(derived, P.ONE_HOT_SOURCES)
    zip_names = [n for n in state.indicator_names([P.ZIP_COL])]
    features = list(P.FIXED_FEATURES) + zip_names
    for f in features:
        if f not in derived.columns:
            derived = derived.withColumn(f, F.lit(0))
    derived = derived.withColumns({f: F.col(f).cast("double") for f in features})
    return derived, features
