"""Counting tokens with a cache of counts by content digest.

A corpus is counted again and again while it is filtered and mixed, mostly over texts that were
counted before.  So counts are kept in a table of (tokenizer version, content digest).  A run joins
its documents' digests to that table, tokenizes one copy of each text that is missing, and appends
the new counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import SLICE_CHARS, stored
from hearth.session import work_dir
from hearth.sources import read_table

SPACE = r"[ \t\r\n]+"
#: Words whose counts a task remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 500_000, 64
CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def tokenizer_version(path: str, data: bytes) -> str:
    """Digest of the tokenizer file with the name and version of the library that reads it."""
    library = sentencepiece if path.endswith(".model") else tokenizers
    return hashlib.sha256(f"{library.__name__} {library.__version__}\n".encode() + data).hexdigest()


@cache
def counter(kind: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """The function that counts the tokens of each text, without begin, end or other added tokens."""
    if kind == "model":
        pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    tokenizer = tokenizers.Tokenizer.from_str(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def slices(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, which begin at spaces."""
    start, end = 0, text.find(" ", SLICE_CHARS)
    while end >= 0:
        yield text[start:end]
        start, end = end + 1, text.find(" ", end + SLICE_CHARS)
    yield text[start:]


def count_by_words(text: str, count: Callable[[list[str]], list[int]], known: dict[str, int]) -> int:
    """The text's tokens as a sum over its words, each counted once and kept in ``known``."""
    total = 0
    for part in slices(text):
        words = part.split(" ")
        if new := list({w for w in words if w not in known}):
            known.update(zip(new, count(new), strict=True))
        total += sum(map(known.__getitem__, words))
        for long in [w for w in new if len(w) > LONGEST]:
            del known[long]
        if len(known) > REMEMBERED:
            known.clear()
    return total


def normalised(text: Column, drops_space: bool) -> Column:
    """The content that decides a text's count: all of it or, if the tokenizer drops white space, its words."""
    text = F.coalesce(text, F.lit(""))
    return F.trim(F.regexp_replace(text, SPACE, " ")) if drops_space else text


def count_tokens(spark: SparkSession, documents: DataFrame, tokenizer: str, *, cache_folder: str | None = None, drops_space: bool = False) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens for every row of ``documents`` (doc_id, text).

    ``tokenizer`` is the path of a ``tokenizers`` .json or a ``sentencepiece`` .model file, read where the query
    is built.  ``cache_folder`` holds the counts between runs, for any number of tokenizers; without one they serve
    this run alone.  Set ``drops_space`` for tokenizers that treat white space only as the end of a word: texts that
    differ in nothing else then share a count, and each word is tokenized once in a task.

    Null texts count as empty.  Rows with null or repeated ids keep a row each, and other columns are left out.
    """
    with open(tokenizer, "rb") as file:
        data = file.read()
    kind, version = tokenizer.rsplit(".", 1)[-1], tokenizer_version(tokenizer, data)
    folder = cache_folder or work_dir(spark, "llm", "token-counts")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(folder)

    def cached() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(folder).where(F.col("tokenizer") == version).select("content", "n_tokens")

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    texts = documents.select("doc_id", n_bytes.alias("n_bytes"), normalised(F.col("text"), drops_space).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    row = F.xxhash64("doc_id", "content")
    rows = stored(spark, texts.select("doc_id", "n_bytes", "content"), "contents")
    # One row stands for each content, so that copies neither meet in a task nor are tokenized twice.
    misses = rows.groupBy("content").agg(F.min(row).alias("row")).join(cached(), "content", "left_anti")
    missing = texts.select(row.alias("row"), "content", "text").join(stored(spark, misses.select("row"), "misses"), "row", "left_semi")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            tokens = counter(kind, data)
            counts = [count_by_words(t, tokens, known) if drops_space else tokens([t])[0] for t in batch["text"]]
            yield pd.DataFrame({"content": batch["content"], "n_tokens": counts})

    fresh = missing.select("content", "text").mapInPandas(count, "content binary, n_tokens long")
    fresh.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(folder)
    # Runs side by side may have appended the same counts.
    counts = stored(spark, cached().groupBy("content").agg(F.min("n_tokens").alias("n_tokens")), "counts")
    return rows.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is longer than a context of ``limit`` tokens.

    The tokenizer is by default the lower-casing word BPE in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark, read_table(spark, sf_dir, "documents"), path, drops_space=tokenizer is None)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
