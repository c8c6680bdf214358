"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib

import pytest

from hearth.plans.reference_sql import reference_sql
from tests.reference import duck, same_rows

MODULES = [
    "hearth.plans.cleaning_jobs",
    "hearth.plans.comparable_jobs",
    "hearth.plans.feature_jobs",
    "hearth.plans.holdout_jobs",
    "hearth.plans.ingest_jobs",
    "hearth.plans.profiling_jobs",
    "hearth.plans.report_jobs",
    "hearth.plans.scoring_jobs",
    "hearth.plans.model_jobs",
    "hearth.streaming.jobs",
]


def job(name: str):
    for mod in MODULES:
        m = importlib.import_module(mod)
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, sf_small, name):
    got = job(name)(spark, sf_small).toPandas()
    want = duck(sf_small, reference_sql()[name])
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
