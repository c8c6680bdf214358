"""The monthly market report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import clean as C
from hearth.operators.ranking import exact_quantiles
from hearth.plans import ingest_jobs as IJ
from hearth.plans import preset as P
from hearth.plans.listings import write_table
from hearth.session import work_dir

AREA = ["level", "area", "month"]


def market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, median prices, time on market and sale-to-list ratio for the state, each county and each ZIP prefix by month.

    It counts the current version of every single-family sale, so later corrections show in earlier months.  ``year_change`` compares the
    median price with the same area's a year before.  All medians come from one ranking pass, which spreads the state's rows over many tasks.
    """
    rows = IJ.landed_sales(spark, tables_dir)
    sales = IJ.rows_of(IJ.current_versions(rows), rows).where(C.equals_all(P.SEGMENT) & (F.col(P.PRICE_COL) > 0) & F.col("CloseDate").isNotNull())
    sales = C.with_code_prefix(sales, P.POSTAL_COL, P.ZIP_COL).where(C.prefix_in_range(P.ZIP_COL, *P.ZIP_RANGE))
    measures = {
        "median_price": F.col(P.PRICE_COL),
        "median_per_sqft": F.when(F.col(P.AREA_COL) > 0, F.col(P.PRICE_COL) / F.col(P.AREA_COL)),
        "median_days": F.col("DaysOnMarket"),
        "median_to_list": F.when(F.col("ListPrice") > 0, F.col(P.PRICE_COL) / F.col("ListPrice")),
    }
    areas = {"state": F.lit("all"), "county": F.col("CountyOrParish"), "zip": F.col(P.ZIP_COL)}
    counted = sales.select(
        F.trunc("CloseDate", "month").alias("month"), *[value.alias(name) for name, value in measures.items()],
        F.inline(F.array(*[F.struct(F.lit(level).alias("level"), area.alias("area")) for level, area in areas.items()])),
    )
    counted = write_table(counted.where("area is not null"), work_dir(spark, "report_sales"))
    each = counted.select(*AREA, F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in measures])))
    medians = exact_quantiles(each, [*AREA, "measure"], "value", {"median": 0.5}).groupBy(*AREA).pivot("measure", list(measures)).agg(F.max("median"))
    report = write_table(counted.groupBy(*AREA).agg(F.count("*").alias("sales")).join(medians, AREA, "left"), work_dir(spark, "report"))
    year_before = report.select("level", "area", F.add_months("month", 12).alias("month"), F.col("median_price").alias("before"))
    return report.join(year_before, AREA, "left").withColumn("year_change", F.col("median_price") / F.col("before") - 1).drop("before")
