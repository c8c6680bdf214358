"""Jobs that profile the raw and cleaned sales rows and test what drives price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import features as FS
from hearth.operators import profile as PR
from hearth.operators import stats as ST
from hearth.plans import listings as L
from hearth.plans import preset as P
from hearth.sources import read_table


def _before_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train rows after steps 1-8 of cleaning (deduplicated, sparse columns dropped), before the ZIP rule."""
    return L.clean_run(spark, tables_dir, "train").step("sparse")


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.cleaned_table(spark, tables_dir, "train")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the raw sales table: type, rows, filled and missing counts."""
    return PR.table_profile(read_table(spark, tables_dir, "closed_listings"))


def approx_category_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct count of every text column of the raw sales table, in one pass
    with HyperLogLog++ sketches (relative standard deviation ``rsd``)."""
    raw = read_table(spark, tables_dir, "closed_listings")
    text = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    long = raw.select(*text).unpivot([], text, "column", "value")
    return long.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("distinct"))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample deviation, extremes and quartiles of key numeric columns of cleaned train rows."""
    return PR.describe_numeric(_train(spark, tables_dir), P.DESCRIBE_NUMERIC_COLS)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, distinct values, top value and its frequency of text columns after gap filling."""
    train = _train(spark, tables_dir)
    medians = FS.fit_group_medians(train, P.MEDIAN_COLS, P.ZIP_COL)
    modes = FS.fit_group_modes(train, P.MODE_COLS, P.ZIP_COL)
    partial = spark.createDataFrame(FS.state_rows(medians, modes, None, None, None, None, P.ZIP_COL).collect(), FS.STATE_SCHEMA)
    filled = FS.FeatureState(partial, P.ZIP_COL).fill_gaps(train)
    return PR.describe_categorical(filled, P.DESCRIBE_TEXT_COLS)


def category_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored value of the main category columns and close month, nulls included."""
    train = _train(spark, tables_dir).withColumn("CloseMonth", F.date_format("CloseDate", "yyyy-MM"))
    return PR.level_counts(train, P.VALUE_COUNT_COLS + ["CloseMonth"], keep_null=True)


def zip_group_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sales each postal code and each ZIP prefix holds, before the ZIP rule."""
    rows = _before_zip(spark, tables_dir)
    return PR.group_size_profile(
        rows, {"PostalCode": F.col(P.POSTAL_COL), P.ZIP_COL: F.substring(F.col(P.POSTAL_COL), 1, 3)}
    )


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled count, missing percentage and (for categories) distinct count of the columns to impute."""
    return PR.column_summary(_train(spark, tables_dir), P.MEDIAN_COLS, P.MODE_COLS)


def postal_code_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most and ten least frequent postal codes, before the ZIP rule."""
    return PR.frequency_extremes(_before_zip(spark, tables_dir), P.POSTAL_COL, 20, 10)


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned train prices (before the ZIP rule) in 60 equal-width bins from the lowest to the highest."""
    return PR.equal_width_histogram(_before_zip(spark, tables_dir), P.PRICE_COL, P.HISTOGRAM_BINS)


def price_density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian density of cleaned train prices on 200 points, scaled to the 60-bin histogram counts."""
    return PR.gaussian_density(_before_zip(spark, tables_dir), P.PRICE_COL, P.DENSITY_POINTS, P.HISTOGRAM_BINS)


def ordered_preview(spark: SparkSession, tables_dir: str, n: int = 10, order: str = "source") -> DataFrame:
    """The first n cleaned train rows in source order or in listing-id order."""
    cols = ["source_file", "file_row", "ListingId", "ClosePrice", "CloseDate", "City", "LivingArea", "BedroomsTotal", "BathroomsTotalInteger"]
    source = [F.col(c).asc() for c in P.SOURCE_ORDER]
    if order == "source":
        keys = source
    elif order == "key":
        keys = [F.col("ListingId").asc_nulls_last(), *source]
    else:
        raise ValueError("order must be 'source' or 'key'")
    return PR.ordered_head(_train(spark, tables_dir), keys, n, cols)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations between the fifteen numeric columns, each pair over rows where both exist."""
    rows = _before_zip(spark, tables_dir)
    cols = [c for c in P.CORRELATION_COLS if c in rows.columns]
    return ST.pairwise_correlations(rows, cols)


def price_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns ranked by their correlation with sale price (3 places, half to even)."""
    mat = correlation_matrix(spark, tables_dir)
    rows = mat.where((F.col("col_a") == P.PRICE_COL) & (F.col("col_b") != P.PRICE_COL)).select(
        F.col("col_b").alias("column"), F.bround("r", 3).alias("r")
    )
    # One row per numeric column: ranking them in one window is trivial in size.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("column").asc())
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def kruskal_wallis_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kruskal–Wallis test of whether sale prices differ between the levels of each category column."""
    rows = _before_zip(spark, tables_dir)
    return ST.kruskal_wallis(rows, P.RANK_TEST_COLS, P.PRICE_COL, P.RANK_TEST_MIN_GROUP)


def imputation_fallback_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many missing values have no value in their own ZIP prefix and fall back to the global median."""
    train = _train(spark, tables_dir)
    aggs = []
    for c in P.MEDIAN_COLS:
        miss = PR.missing_flag(train, c)
        aggs += [F.count_if(miss).alias(f"{c}__m"), F.count_if(~miss).alias(f"{c}__v")]
    # One row per ZIP prefix: the per-prefix tallies are a small table.
    per_zip = train.groupBy(P.ZIP_COL).agg(*aggs)
    totals = per_zip.agg(
        *[F.sum(f"{c}__m").alias(f"{c}__missing") for c in P.MEDIAN_COLS],
        *[F.sum(F.when(F.col(f"{c}__v") == 0, F.col(f"{c}__m")).otherwise(0)).alias(f"{c}__nogroup") for c in P.MEDIAN_COLS],
    )
    parts = []
    for c in P.MEDIAN_COLS:
        m = F.coalesce(F.col(f"{c}__missing"), F.lit(0)).cast("long")
        g = F.coalesce(F.col(f"{c}__nogroup"), F.lit(0)).cast("long")
        parts.append(
            totals.select(
                F.lit(c).alias("column"),
                m.alias("missing"),
                g.alias("no_group_value"),
                F.when(m == 0, F.lit(0.0)).otherwise(F.lit(100.0) * g / m).alias("pct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
