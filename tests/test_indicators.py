"""Indicator columns carry the names that the model's feature list uses."""

from __future__ import annotations

from hearth.plans import listings as L
from hearth.plans import preset as P


def test_two_storey_indicator(spark, sf_small):
    train = L.cleaned_table(spark, sf_small, "train")
    frame, features = L.model_frame(train, L.fitted_state(spark, train))
    assert "Stories_2_0" in features
    wrong = frame.where("Stories_2_0 <> cast(Stories_label = '2.0' as int)").count()
    assert wrong == 0 and frame.where("Stories_2_0 = 1").count() > 0
    assert P.ONE_HOT_SOURCES.count("Stories_label") == 1
