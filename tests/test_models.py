"""Model operators checked against numpy: least squares, R², search bookkeeping and accuracy tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hearth.plans import model_jobs as MJ


@pytest.fixture(scope="module")
def linear(spark):
    # Made-up regression rows: y = 3 + 2a − b + noise, with a few missing feature values.
    rng = np.random.default_rng(5)
    n = 600
    a = rng.normal(0, 1, n)
    b = rng.normal(5, 2, n)
    y = 3 + 2 * a - b + rng.normal(0, 0.1, n)
    pdf = pd.DataFrame({"a": a, "b": b, "y": y, "fold": np.arange(n) % 3})
    pdf.loc[:4, "b"] = None
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, y double, fold long")
    return pdf, df


def test_predictions_run_each_model_once(spark):
    test = spark.createDataFrame([("a.csv", i) for i in range(5)], "source_file string, file_row long")
    runs = spark.sparkContext.accumulator(0)

    class Counted:
        def transform(self, rows):
            def predict(batches):
                for batch in batches:
                    runs.add(len(batch))
                    yield batch.assign(prediction=batch["file_row"] / 10)

            return rows.mapInPandas(predict, "source_file string, file_row long, prediction double")

    data = MJ.ModelData(test, test, [], 5, "", None, "")
    found = MJ.Refit(data, {}, {"one": Counted(), "two": Counted()})
    assert found.predictions.count() == 10
    assert {(r["model"], r["file_row"]): r["predicted_log"] for r in found.predictions.collect()}["two", 3] == 0.3
    assert runs.value == 10
