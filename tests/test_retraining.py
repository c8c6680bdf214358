"""Refitted models, their blends and measures against pandas, and a whole retraining run with small models."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hearth.plans import model_jobs as MJ
from hearth.plans import preset as P

KEY = ["source_file", "file_row"]


@pytest.fixture(scope="module", autouse=True)
def small_models():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(MJ, "STARTING_SETTINGS", {family: setting | {"n_estimators": 2, "max_depth": 3} for family, setting in MJ.STARTING_SETTINGS.items()})
        yield


@pytest.fixture(scope="module")
def found(spark, sf_tiny):
    return MJ.refit_tables(spark, sf_tiny)


@pytest.fixture
def refitted(found, monkeypatch):
    """Lets every job use the same refitted models."""
    monkeypatch.setattr(MJ, "refit_tables", lambda *_: found)
    return found


def measures(actual, estimate):
    error = 100 * np.abs(actual - estimate) / actual
    return 1 - ((actual - estimate) ** 2).sum() / ((actual - actual.mean()) ** 2).sum(), error.mean(), np.median(error)


def test_predictions_blends_and_leaderboard(spark, refitted):
    test = refitted.data.test.select(*KEY, "ClosePrice").toPandas()
    predicted = MJ.refit_and_predict(spark, "").toPandas()
    assert len(predicted) == 5 * len(test) and np.allclose(predicted["predicted"], np.expm1(predicted["predicted_log"]))
    wide = predicted.pivot(index=KEY, columns="model", values="predicted_log")
    blends = MJ.blend_model_predictions(spark, "").toPandas().set_index(KEY).loc[wide.index]
    wide["blend_equal"] = wide[P.BLEND_MODELS].mean(axis=1)
    wide["blend_weighted"] = sum(w * wide[m] for m, w in P.BLEND_WEIGHTS.items())
    for name in ("blend_equal", "blend_weighted"):
        assert np.allclose(blends[f"{name}_log"], wide[name]) and np.allclose(blends[name], np.expm1(wide[name]))
    actual = test.set_index(KEY).loc[wide.index, "ClosePrice"]
    board = MJ.holdout_leaderboard(spark, "").toPandas().set_index("model")
    assert set(board.index) == set(wide.columns) and (board["n"] == len(test)).all()
    for name in wide.columns:
        assert np.allclose(board.loc[name, ["r2_dollars", "mape", "mdape"]].astype(float), measures(actual, np.expm1(wide[name])))
    bands = MJ.holdout_band_metrics(spark, "").toPandas()
    assert bands["n"].sum() == len(test) and abs(bands["share"].sum() - 1) < 1e-9


def test_importance_and_reloaded_models(spark, refitted):
    ranked = MJ.feature_importance(spark, "").toPandas()
    assert list(ranked["rank"]) == list(range(1, 16)) and ranked["importance"].is_monotonic_decreasing and ranked["importance"].sum() <= 1 + 1e-9
    gains = dict(zip(refitted.data.features, refitted.models[P.SERVING_MODEL].featureImportances.toArray()))
    assert all(gains[f] == v for f, v in zip(ranked["feature"], ranked["importance"]))
    both = MJ.save_reload_models(spark, "").toPandas()
    assert len(both) == 5 * refitted.data.test.count() and (both["predicted_saved"] == both["predicted_loaded"]).all()
