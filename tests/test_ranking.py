import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hearth.operators.ranking import exact_quantiles, row_positions, value_ranks


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    # Made-up values: one hot group holding most rows, ties, nulls and a single-row group.
    keys = ["hot"] * 3000 + ["a"] * 7 + ["b"] * 2 + ["solo"] + [None] * 5
    values = list(rng.integers(0, 400, 3000).astype(float)) + [1, 2, 2, 3, 10, None, 5, 4, 4, 9, 1, 2, 3, 4, 5]
    pdf = pd.DataFrame({"k": keys, "v": values})
    df = spark.createDataFrame(pdf).withColumn("v", F.nanvl("v", F.lit(None).cast("double")))
    got = exact_quantiles(df, ["k"], "v", {"q05": 0.005, "q50": 0.5, "q75": 0.75}).toPandas()
    for key, grp in pdf.groupby("k", dropna=False):
        vals = grp["v"].dropna().to_numpy()
        row = got[got["k"].isna()] if pd.isna(key) else got[got["k"] == key]
        assert len(row) == 1
        for name, p in {"q05": 0.005, "q50": 0.5, "q75": 0.75}.items():
            assert abs(row[name].iloc[0] - np.quantile(vals, p)) < 1e-9
        assert row["n"].iloc[0] == len(vals)


def test_global_quantile_spec_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    row = exact_quantiles(df, [], "v", {"lo": 0.005, "hi": 0.995}).collect()[0]
    assert abs(row["lo"] - 1.015) < 1e-12
    assert abs(row["hi"] - 9.895) < 1e-12


def test_midranks_average_ties(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 2.0), ("x", 3.0)], "k string, v double")
    got = {r["v"]: r["midrank"] for r in value_ranks(df, ["k"], "v").collect()}
    assert got == {1.0: 1.0, 2.0: 2.5, 3.0: 4.0}


def test_row_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).withColumn("g", (F.col("id") % 3 == 0).cast("string"))
    pos = row_positions(df, ["g"], [F.col("id").desc()]).toPandas()
    for g, grp in pos.groupby("g"):
        expect = grp.sort_values("id", ascending=False)["position"].to_numpy()
        assert (expect == np.arange(len(grp))).all()
        assert (grp["group_rows"] == len(grp)).all()


def test_a_small_table_makes_few_tasks(spark):
    df = spark.range(0, 50).withColumn("g", F.col("id") % 3)
    sc = spark.sparkContext
    sc.setJobGroup("small-ranking", "rank a small table")
    row_positions(df, ["g"], [F.col("id")]).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("small-ranking")]
    sizes = [tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds if tracker.getStageInfo(s)]
    assert sizes and max(sizes) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
