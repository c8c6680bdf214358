"""Toxicity and language models: accuracy on texts that took no part in the fit, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from hearth.llm.language import document_languages, fit_language_model, identify_language
from hearth.llm.toxicity import document_toxicity, fit_toxicity_model, toxicity_score


def test_held_out_languages(spark, sf_small):
    truth = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, sf_small).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(spark):
    # Made-up words stand for two languages.
    rows = [("kala " * 9, "x"), ("mitro " * 9, "y"), ("kala sa", "x"), (None, "x"), ("kala", None), ("12 !", "y")]
    df = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_model(df)
    got = [r[0] for r in df.select(identify_language(F.col("text"), model)).collect()]
    assert [g["lang"] for g in got] == ["x", "y", "x", "und", "x", "und"]
    assert all(0 <= g["score"] <= 1 for g in got)
    none = fit_language_model(df.where("false"))
    assert {r[0]["lang"] for r in df.select(identify_language(F.col("text"), none)).collect()} == {"und"}


def test_unseen_spellings_of_insults(spark):
    # Made-up insult with varied endings: the tested ones are not in the training texts.
    plain = ["the sun is over the hill", "we walk to the river", "bread and salt on the table", "rain falls in the night"]
    rows = [(f"{t} {w}", 0) for t in plain for w in ("stone", "lamp", "door", "tree")]
    rows += [(f"{t} grobzan{w}", 1) for t in plain for w in ("ta", "lo", "mi", "re")] + [(None, 1), ("x", None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    model = fit_toxicity_model(df, df)
    assert fit_toxicity_model(df.where("false"), df).score("x") < 0.5
    assert model.score("we walk to the river grobzanku") > 0.7 > 0.3 > model.score("we walk to the river window")
    odd = spark.createDataFrame([(None,), ("",), ("ok " * 500_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity_score(F.col("text"), model)).collect())


def test_held_out_toxic_documents(spark, tables_root):
    folder = f"{tables_root}/sf0.1"
    held = document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    n = {(r["toxic"], r["predicted"]): r["count"] for r in held.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] / (n[1, 1] + n[1, 0]) > 0.8  # recall
    assert n[0, 1] / (n[0, 1] + n[0, 0]) < 0.02  # clean texts taken for toxic


def test_every_document_is_scored(spark, sf_small):
    scored = document_toxicity(spark, sf_small)
    assert scored.where("score between 0 and 1 and predicted = cast(score >= 0.7 as int)").count() == 1000
