"""Train, tune, refit, blend, evaluate and persist the log-price models.

Training rows are the cleaned train month files with features from the
saved train state; the test month gets features from the same state.  The
label is ln(price) for training and ln(1 + price) for scoring the test month,
and dollar predictions are e^prediction − 1.

The full search takes hours.  It records every finished fit in a folder, from which it can go on
after a stop, and saves the best setting of each family there.  The other jobs take that folder and
refit the saved settings; none of them searches.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import evaluate as EV
from hearth.operators import features as FS
from hearth.operators import models as M
from hearth.operators.forest import ForestModel
from hearth.operators.ledger import SearchLedger, rows_digest, saved_settings, setting_json
from hearth.plans import feature_jobs as FJ
from hearth.plans import listings as L
from hearth.plans import preset as P
from hearth.session import work_dir

TEST_LABEL = "log1p_ClosePrice"
FAMILIES = ["forest", "boost_depth", "boost_leaf"]
MODEL_CLASSES = {
    "ols": LinearRegressionModel,
    "tree": DecisionTreeRegressionModel,
    "forest": ForestModel,
    "boost_depth": GBTRegressionModel,
    "boost_leaf": GBTRegressionModel,
}

SEARCHES = {
    "forest": M.SearchPlan(candidates=10),
    "boost_depth": M.SearchPlan(candidates=30),
    "boost_leaf": M.SearchPlan(candidates=30),
}
SPACES = {"forest": M.FOREST_SPACE, "boost_depth": M.DEPTHWISE_SPACE, "boost_leaf": M.LEAF_BUDGET_SPACE}


# Settings that serve until a search of the tables has saved better ones; all are points of the searched spaces.
STARTING_SETTINGS = {
    "forest": {"n_estimators": 100, "max_depth": 15, "min_samples_leaf": 2, "min_samples_split": 5, "max_features": 0.5, "bootstrap": True},
    "boost_depth": {
        "n_estimators": 100, "max_depth": 5, "learning_rate": 0.1, "subsample": 0.8, "colsample_bytree": 0.8,
        "min_child_weight": 5, "gamma": 0, "reg_lambda": 1, "reg_alpha": 0,
    },
    "boost_leaf": {
        "n_estimators": 100, "max_depth": None, "learning_rate": 0.1, "num_leaves": 31, "subsample": 1.0,
        "colsample_bytree": 0.8, "min_child_samples": 10, "reg_lambda": 1, "reg_alpha": 0,
    },
}


@dataclass
class ModelData:
    """Assembled train and test tables, the feature names, the fitted state and a digest of the cleaned training rows."""

    train: DataFrame
    test: DataFrame
    features: list[str]
    train_rows: int
    test_path: str
    state: FS.FeatureState
    digest: str


def model_data(spark: SparkSession, tables_dir: str) -> ModelData:
    """The tables models are trained and tested on, made from the stored sales."""
    return assemble_tables(spark, L.cleaned_table(spark, tables_dir, "train"), L.cleaned_table(spark, tables_dir, "test"))


def assemble_tables(spark: SparkSession, train_rows: DataFrame, test_rows: DataFrame) -> ModelData:
    """Cleaned train and test rows turned into feature vectors with the train state, with folds."""
    state = L.fitted_state(spark, train_rows)
    train, features = L.model_frame(train_rows, state)
    test, _ = L.model_frame(test_rows, state)
    folds = FJ.fold_assignment(train_rows, 5)
    train = train.join(folds, P.ROW_KEY, "inner")
    keep = [*P.ROW_KEY, "ClosePrice"]
    train = M.assemble(train, features).select(*keep, P.LABEL_COL, "fold", M.FEATURES_COL)
    test = M.assemble(test, features).select(*keep, F.log1p("ClosePrice").alias(TEST_LABEL), M.FEATURES_COL)
    # As few files as their size allows: boosting runs thousands of jobs, each with a task for every part.
    train = L.write_table(train.hint("rebalance"), work_dir(spark, "model_train"))
    test_path = work_dir(spark, "model_test")
    test = L.write_table(test, test_path)
    return ModelData(train, test, features, train.count(), test_path, state, rows_digest(train_rows))


def _builder(family: str, data: ModelData):
    if family == "forest":
        return lambda s: M.forest_estimator(s, P.LABEL_COL, P.SEED)
    if family == "boost_depth":
        return lambda s: M.depthwise_booster(s, P.LABEL_COL, P.SEED, data.train_rows)
    if family == "boost_leaf":
        return lambda s: M.leaf_budget_booster(s, P.LABEL_COL, P.SEED)
    raise ValueError(family)


def search(spark: SparkSession, data: ModelData, family: str, folder: str, plan: M.SearchPlan | None = None) -> M.SearchResult:
    """Random search with cross-validation over the training folds, going on from the fits recorded in ``folder``.

    The best setting is saved there too, and ``saved_settings`` finds it.
    """
    plan = plan or SEARCHES[family]
    ledger = SearchLedger(spark, folder, data.digest)
    settings = M.draw_candidates(SPACES[family], plan.candidates, P.SEED, plan.trees)
    train = data.train.persist()  # every fit passes over the rows many times
    result = M.random_search(
        _builder(family, data), settings, train, P.LABEL_COL, "fold", plan.folds, plan.parallelism,
        ledger.finished(family), partial(ledger.record, family),
    )
    train.unpersist()
    ledger.save_best(family, result.best)
    return result


def tune(spark: SparkSession, tables_dir: str, family: str, search_folder: str | None = None) -> DataFrame:
    """Search one family, refit its best setting on all training rows and save that model.

    ``search_folder`` holds the finished fits between runs, so a stopped search goes on where it was.
    """
    data = model_data(spark, tables_dir)
    result = search(spark, data, family, search_folder or work_dir(spark, "search"))
    model = _builder(family, data)(result.best).fit(data.train)
    model.save(work_dir(spark, f"tuned_{family}"))
    best, test_r2 = result.best_index, M.r2(model.transform(data.test), TEST_LABEL)
    rows = [(i + 1, setting_json(s), score, i == best, test_r2 if i == best else None) for i, (s, score) in enumerate(zip(result.settings, result.scores))]
    return spark.createDataFrame(rows, "candidate int, params string, mean_cv_r2 double, best boolean, test_r2_log double")


def search_ledger(spark: SparkSession, tables_dir: str, search_folder: str | None = None, plans: Mapping[str, M.SearchPlan] = SEARCHES) -> DataFrame:
    """Search all tuned families and list every fit: family, candidate, fold, params, r2, and whether the candidate is its family's best.

    This takes hours.  Stop it at any time and start it again with the same ``search_folder``: finished fits are not repeated.
    Pass that folder to the other model jobs, which then refit the saved settings.
    """
    data, folder = model_data(spark, tables_dir), search_folder or work_dir(spark, "search")
    rows = []
    for family, plan in plans.items():
        found = search(spark, data, family, folder, plan)
        for i, (setting, scores) in enumerate(zip(found.settings, found.fold_scores)):
            rows += [(family, i + 1, fold, setting_json(setting), r2, i == found.best_index) for fold, r2 in enumerate(scores)]
    return spark.createDataFrame(rows, "family string, candidate int, fold int, params string, r2 double, best boolean")


def _save_json(spark: SparkSession, path: str, obj) -> None:
    """Write a small JSON document through Spark, so it lands on the shared file system."""
    spark.createDataFrame([(json.dumps(obj, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def _load_json(spark: SparkSession, path: str):
    return json.loads(spark.read.text(path).collect()[0]["value"])


def tune_random_forest(spark: SparkSession, tables_dir: str, search_folder: str | None = None) -> DataFrame:
    """Random search over the forest space with five contiguous folds; refits and saves the best."""
    return tune(spark, tables_dir, "forest", search_folder)


def tune_depthwise_booster(spark: SparkSession, tables_dir: str, search_folder: str | None = None) -> DataFrame:
    """Random search over the depth-limited booster space; refits and saves the best."""
    return tune(spark, tables_dir, "boost_depth", search_folder)


def tune_leaf_budget_booster(spark: SparkSession, tables_dir: str, search_folder: str | None = None) -> DataFrame:
    """Random search over the leaf-budget booster space; its refitted best is the serving model."""
    return tune(spark, tables_dir, "boost_leaf", search_folder)


def fit_ols_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularised least squares of log price on the model features; saves the model and
    returns one coefficient per feature plus the intercept."""
    data = model_data(spark, tables_dir)
    model = M.ols_estimator(P.LABEL_COL).fit(data.train)
    model.write().overwrite().save(work_dir(spark, "ols_model"))
    rows = [(f, float(c)) for f, c in zip(data.features, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _predictions(model, test: DataFrame, name: str) -> DataFrame:
    return model.transform(test).select(
        F.lit(name).alias("model"),
        *P.ROW_KEY,
        F.col("prediction").alias("predicted_log"),
        F.expm1("prediction").alias("predicted"),
    )


def fit_regression_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One regression tree of log price (depth 10, 10 rows per leaf), predicting the test month."""
    data = model_data(spark, tables_dir)
    model = M.tree_estimator(P.LABEL_COL, P.SEED).fit(data.train)
    return _predictions(model, data.test, "tree").drop("model")


@dataclass
class Refit:
    data: ModelData
    settings: dict[str, dict]
    models: dict

    @cached_property
    def predictions(self) -> DataFrame:
        """Every model's predictions of the test month, stored at first use, as each reading would run all trees again."""
        found = [_predictions(model, self.data.test, name) for name, model in self.models.items()]
        return L.write_table(reduce(DataFrame.unionByName, found), work_dir(self.data.test.sparkSession, "model_predictions"))


def model_settings(spark: SparkSession, search_folder: str | None) -> dict[str, dict]:
    """Each tuned family's saved best setting, or its starting setting where no search has saved one."""
    return STARTING_SETTINGS | (saved_settings(spark, search_folder) if search_folder else {})


def refit(data: ModelData, settings: Mapping[str, Mapping], wanted: Sequence[str] = ("ols", "tree", *FAMILIES)) -> Refit:
    """Train the wanted models on all training rows, side by side.  Nothing is searched."""
    plain = {"ols": M.ols_estimator(P.LABEL_COL), "tree": M.tree_estimator(P.LABEL_COL, P.SEED)}
    train = data.train.persist()  # boosting passes over the rows many times

    def fit(name: str) -> Model | ForestModel:
        estimator = plain[name] if name in plain else _builder(name, data)(settings[name])
        return estimator.fit(train)

    with ThreadPool(len(wanted)) as pool:
        models = dict(zip(wanted, pool.map(inheritable_thread_target(train.sparkSession)(fit), wanted, chunksize=1)))
    train.unpersist()
    return Refit(data, {f: dict(settings[f]) for f in FAMILIES if f in wanted}, models)


def refit_tables(spark: SparkSession, tables_dir: str, search_folder: str | None = None, wanted: Sequence[str] = ("ols", "tree", *FAMILIES)) -> Refit:
    return refit(model_data(spark, tables_dir), model_settings(spark, search_folder), wanted)


def refit_and_predict(spark: SparkSession, tables_dir: str, search_folder: str | None = None) -> DataFrame:
    """Every model's test-month predictions in log space and dollars, tuned families refitted
    from the best settings that ``search_ledger`` saved in ``search_folder``."""
    return refit_tables(spark, tables_dir, search_folder).predictions


def _blend(preds: DataFrame) -> DataFrame:
    wide = preds.where(F.col("model").isin(*P.BLEND_MODELS)).groupBy(*P.ROW_KEY).agg(
        *[F.max(F.when(F.col("model") == m, F.col("predicted_log"))).alias(m) for m in P.BLEND_MODELS]
    )
    equal = sum(F.col(m) for m in P.BLEND_MODELS) / F.lit(float(len(P.BLEND_MODELS)))
    weighted = sum(F.lit(w) * F.col(m) for m, w in P.BLEND_WEIGHTS.items())
    return wide.select(
        *P.ROW_KEY,
        equal.alias("blend_equal_log"),
        weighted.alias("blend_weighted_log"),
        F.expm1(equal).alias("blend_equal"),
        F.expm1(weighted).alias("blend_weighted"),
    )


def blend_model_predictions(spark: SparkSession, tables_dir: str, search_folder: str | None = None) -> DataFrame:
    """Equal and 0.8/0.1/0.1 blends of the refitted forest and boosted models' test predictions."""
    return _blend(refit_tables(spark, tables_dir, search_folder, P.BLEND_MODELS).predictions)


def leaderboard(refit: Refit) -> DataFrame:
    """Accuracy on the test month of every refitted model and both blends."""
    actual = refit.data.test.select(*P.ROW_KEY, F.col("ClosePrice").alias("a"), F.col(TEST_LABEL).alias("a_log"))
    preds = refit.predictions.select("model", *P.ROW_KEY, "predicted_log", F.col("predicted").alias("d"))
    blends = _blend(refit.predictions)
    for name in ("blend_equal", "blend_weighted"):
        preds = preds.unionByName(
            blends.select(F.lit(name).alias("model"), *P.ROW_KEY, F.col(f"{name}_log").alias("predicted_log"), F.col(name).alias("d"))
        )
    scored = preds.join(actual, P.ROW_KEY)
    acc = EV.accuracy_by_group(scored, ["model"], "a", "d", "a_log", "predicted_log")
    return acc.select("model", "n", F.col("r2").alias("r2_dollars"), "r2_log", "mape", "mdape")


def holdout_leaderboard(spark: SparkSession, tables_dir: str, search_folder: str | None = None) -> DataFrame:
    """R² in dollars and log space, MAPE and MdAPE of the five models and two blends on the test
    month; the leaderboard is saved."""
    board = leaderboard(refit_tables(spark, tables_dir, search_folder))
    return L.write_table(board, work_dir(spark, "leaderboard"))


def holdout_band_metrics(spark: SparkSession, tables_dir: str, search_folder: str | None = None) -> DataFrame:
    """The serving model's accuracy per band of actual price on the test month."""
    found = refit_tables(spark, tables_dir, search_folder, [P.SERVING_MODEL])
    actual = found.data.test.select(*P.ROW_KEY, F.col("ClosePrice").alias("a"))
    preds = found.predictions.where(F.col("model") == P.SERVING_MODEL).select(*P.ROW_KEY, F.col("predicted").alias("d"))
    return EV.band_metrics(preds.join(actual, P.ROW_KEY), "a", "d", P.BAND_EDGES, P.BAND_LABELS)


def feature_importance(spark: SparkSession, tables_dir: str, search_folder: str | None = None, k: int = 15) -> DataFrame:
    """The serving model's top features by total split gain (normalised to sum to 1)."""
    found = refit_tables(spark, tables_dir, search_folder, [P.SERVING_MODEL])
    gains = found.models[P.SERVING_MODEL].featureImportances.toArray()
    ranked = sorted(zip(found.data.features, gains), key=lambda x: (-x[1], x[0].encode("utf-8")))[:k]
    rows = [(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def _parameters(model: Model | ForestModel) -> dict[str, str]:
    settings = model.settings if isinstance(model, ForestModel) else {p.name: v for p, v in model.extractParamMap().items()}
    return {name: repr(v) for name, v in settings.items()}


def load_model(spark: SparkSession, name: str, path: str) -> Model | ForestModel:
    """Load a model that was saved under its name in ``MODEL_CLASSES``."""
    kind = MODEL_CLASSES[name]
    return kind.load(spark, path) if kind is ForestModel else kind.read().session(spark).load(path)


def save_reload_models(spark: SparkSession, tables_dir: str, search_folder: str | None = None) -> DataFrame:
    """Save every refitted model with its settings and features, load each in a fresh session
    and compare its parameters and test predictions with the original's."""
    found = refit_tables(spark, tables_dir, search_folder)
    fresh, compared, before = spark.newSession(), [], found.predictions
    for name, model in found.models.items():
        path = work_dir(spark, "saved_models", name)
        model.save(os.path.join(path, "model"))
        _save_json(spark, os.path.join(path, "meta"), {"features": found.data.features, "setting": found.settings.get(name), "parameters": _parameters(model)})
        loaded = load_model(fresh, name, os.path.join(path, "model"))
        if _load_json(fresh, os.path.join(path, "meta")) != {"features": found.data.features, "setting": found.settings.get(name), "parameters": _parameters(loaded)}:
            raise RuntimeError(f"features or parameters of {name} changed on reload")
        # The reloaded model scores the test table in the fresh session; its output is
        # written and read back here so the two sides can be compared row by row.
        back = os.path.join(path, "reloaded_predictions")
        loaded.transform(fresh.read.parquet(found.data.test_path)).select(*P.ROW_KEY, F.col("prediction").alias("predicted_loaded")).write.parquet(back)
        saved = before.where(F.col("model") == name).select(*P.ROW_KEY, F.col("predicted_log").alias("predicted_saved"))
        compared.append(saved.join(spark.read.parquet(back), P.ROW_KEY).select(F.lit(name).alias("model"), *P.ROW_KEY, "predicted_saved", "predicted_loaded"))
    return reduce(DataFrame.unionByName, compared)
