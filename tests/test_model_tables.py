"""The model-ready tables and the merge of corrected sales."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from hearth.plans import feature_jobs as FJ
from hearth.plans import preset as P


def test_model_tables_agree_with_the_derived_features(spark, sf_small):
    table = FJ.prepare_model_tables(spark, sf_small).cache()
    for side, job in (("train", FJ.derive_listing_features), ("test", FJ.derive_test_features)):
        rows, derived = table.where(F.col("split") == side), job(spark, sf_small)
        assert rows.count() == derived.count() == rows.select(*P.ROW_KEY).distinct().count()
        joined = rows.alias("t").join(derived.alias("d"), P.ROW_KEY)
        for column in ("Age", "LivingArea_std", "Flooring_target_mean", "dist_to_coast_km", "GarageSpaces"):
            assert joined.where(~F.col(f"t.{column}").eqNullSafe(F.col(f"d.{column}"))).isEmpty(), column
        two = (F.col("d.Levels_final") == "Two").cast("int")
        assert joined.where(F.col("t.Levels_final_Two") != F.coalesce(two, F.lit(0))).isEmpty()
    one = table.where("split = 'test'").first()
    assert math.isclose(one["label"], math.log1p(one["ClosePrice"]))
    baseline = table.where("split = 'train' and zip_indicator is null")
    assert baseline.count() > 0 and table.select("zip_indicator").distinct().count() > 2
