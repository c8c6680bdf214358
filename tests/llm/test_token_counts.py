"""Token counts: equal to the tokenizer's own over whole texts, and taken from the cache the second time."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearth.llm import token_counts as TC

# Made up for the test: special strings, marks that combine with the letter before, unusual spaces, long and empty texts.
TEXTS = [
    "Hello  World", "hello world ", "hello world", "", None, " \n\t ", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>",
    "it's 12345 o'clock, isn't it?!", "é ́x ΣΑΣ ΑΣ", "a b c\u001cd\x0be\x85f", "日本語 テキスト 🙂🙂", "<|endo ftext|>",
    "x" * 50_000, "word " * 50_000, "hello world",
]


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def counted(df):
    return sorted(map(tuple, df.select("doc_id", "n_bytes", "n_tokens").collect()))


@pytest.mark.parametrize("name,drops_space", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_equal_to_the_whole_texts_counts(spark, name, drops_space):
    path = tokenizer_path(name)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_tokens", F.lit(-1))
    if name.endswith(".model"):
        ids = sentencepiece.SentencePieceProcessor(model_file=path).encode([t or "" for t in TEXTS])
    else:
        ids = Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    want = [(i, len((t or "").encode()), len(n)) for i, (t, n) in enumerate(zip(TEXTS, ids, strict=True))]
    assert counted(TC.count_tokens(spark, df, path, drops_space=drops_space)) == want


def test_cache_is_used_and_only_misses_are_added(spark, tmp_path, monkeypatch):
    path, folder = tokenizer_path("word_bpe_49k.json"), str(tmp_path / "cache")
    first = spark.createDataFrame([(1, "one two"), (2, "one  two"), (None, "three"), (None, "three")], "doc_id long, text string")
    rows = counted(TC.count_tokens(spark, first.where("doc_id is not null"), path, cache_folder=folder, drops_space=True))
    assert rows == [(1, 7, 2), (2, 8, 2)] and spark.read.parquet(folder).count() == 1
    # Stored counts are trusted, so a changed one shows where a result came from.
    stored = spark.read.parquet(folder).withColumn("n_tokens", F.lit(70).cast("long")).collect()
    changed = str(tmp_path / "changed")
    spark.createDataFrame(stored, "content binary, n_tokens long, tokenizer string").write.partitionBy("tokenizer").parquet(changed)
    got = TC.count_tokens(spark, first, path, cache_folder=changed, drops_space=True).select("n_tokens").collect()
    assert sorted(r[0] for r in got) == [1, 1, 70, 70] and spark.read.parquet(changed).select("content").distinct().count() == 2
    # Another version of the library makes another version of the tokenizer.
    monkeypatch.setattr(TC.tokenizers, "__version__", "0")
    assert {r[0] for r in TC.count_tokens(spark, first, path, cache_folder=changed, drops_space=True).select("n_tokens").collect()} == {1, 2}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert TC.count_tokens(spark, none, tokenizer_path("byte_bpe_50k.json")).collect() == []


def test_forgotten_words_and_long_texts(monkeypatch):
    monkeypatch.setattr(TC, "REMEMBERED", 3)
    monkeypatch.setattr(TC, "SLICE_CHARS", 5)
    known: dict[str, int] = {}
    for text in ("a bb ccc", "a dddd bb ccc a", "", "e" * 100 + " a", "a b c d e f g h i j"):
        assert TC.count_by_words(text, lambda words: [len(w) for w in words], known) == len(text.replace(" ", ""))
