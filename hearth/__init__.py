"""hearth: a Spark-native pipeline for valuing homes from monthly sales exports.

The package turns monthly closed-sale exports into cleaned training and test
tables, profiles and tests them, fits reusable feature state (grouped
imputation, target means, one-hot vocabularies, scaling, ZIP-prefix price
trends, coast distance), trains and tunes Spark ML regressors, blends and
evaluates them, and scores valuation requests in batch or as a stream.

Layout:

* ``hearth.functions``  column expressions (missing values, distances, bands ...)
* ``hearth.sources``    table readers, monthly file catalog, CSV scan, ingest
* ``hearth.operators``  schema-generic DataFrame operators (cleaning, ranking,
  profiling, statistics, feature state, models, evaluation)
* ``hearth.plans``      the home-sales jobs built from those operators
* ``hearth.streaming``  restartable streaming versions of ingest and scoring
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
