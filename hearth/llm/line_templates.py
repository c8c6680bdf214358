"""Removing boilerplate lines by log templates.

Lines are parsed as log messages are: a tree of fixed depth sorts them by their number of
tokens and their leading tokens.  Within a leaf, each line gives several templates: its most
common tokens, from half of the line on, are the text and the others variable fields.  So a
field value that many documents share does not split a template, however large the corpus.
Templates that recur across unrelated documents are boilerplate, and their lines are dropped.
Long lines that recur word for word are boilerplate in a few unrelated documents already.

Copies of one document are not unrelated.  They are known by their other lines: a min-hash,
which prefers lines that are not short, leaves out the line that is judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import stored
from hearth.sources import read_table

LEADING = 2
SHORTEST = 2
FIELD = "<*>"
#: Tokens by which a line is recognised in copies of a document, and min-hashes a document has.
OPENING, HASHES = 4, 3
#: Characters from which on a line counts no more, so that one long passage does not stand for a document.
WEIGHT = 80


def generalised(tokens: Column) -> Column:
    """The tokens, those with a digit as a field."""
    return F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), FIELD).otherwise(t))


def parsed(line: Column, tokens: Column, long_line: int) -> Column:
    """What is known of a line without its text.

    ``sig`` and ``size`` recognise it in copies of a document.  ``leaf`` is the number of the tree's leaf, from token count and
    leading tokens, null for lines too short for a template.  ``words`` stands for the wording of long lines.
    """
    n, trimmed = F.size(tokens), F.trim(line)
    return F.struct(
        F.xxhash64(F.slice(tokens, 1, OPENING)).alias("sig"),
        F.least(F.length(trimmed), F.lit(WEIGHT)).alias("size"),
        F.when(n >= SHORTEST, F.xxhash64(n, generalised(F.slice(tokens, 1, LEADING)))).alias("leaf"),
        F.when(n >= long_line, F.xxhash64(trimmed)).alias("words"),
    )


def with_families(texts: DataFrame, long_line: int) -> DataFrame:
    """One row for each line of ``texts``: _row, _text, at, tokens, leaf, words, and ``families``, min-hashes of the document's other lines."""
    split = texts.withColumn("tokens", F.transform("lines", lambda line: F.split(F.trim(line), r"\s+")))
    known = split.withColumn("parsed", F.zip_with("lines", "tokens", lambda line, t: parsed(line, t, long_line)))

    def lowest(i: int) -> Column:
        # The smallest of exponential draws falls on a line in proportion to its length.
        def draw(o: Column) -> Column:
            return -F.log((F.pmod(F.xxhash64(o["sig"], F.lit(i)), F.lit(1 << 40)) + 1) / float(1 << 40)) / o["size"]

        ranked = F.transform(F.filter("parsed", lambda o: o["size"] > 0), lambda o: F.struct(draw(o).alias("draw"), o["sig"].alias("sig")))
        return F.slice(F.array_sort(F.array_distinct(ranked)), 1, 2)["sig"]

    known = known.select("_row", "_text", "tokens", "parsed", *[lowest(i).alias(f"_{i}") for i in range(HASHES)])
    each = known.select("_row", "_text", *[f"_{i}" for i in range(HASHES)], F.posexplode(F.arrays_zip("tokens", "parsed")).alias("at", "found"))
    other = [F.coalesce(F.when(F.get(f"_{i}", F.lit(0)) != F.col("found.parsed.sig"), F.get(f"_{i}", F.lit(0))).otherwise(F.get(f"_{i}", F.lit(1))), F.lit(0)) for i in range(HASHES)]
    return each.select("_row", "_text", "at", "found.tokens", "found.parsed.leaf", "found.parsed.words", F.array(*other).alias("families"))


def unrelated(found: DataFrame, key: str) -> DataFrame:
    """For each key how many unrelated documents have it: ``n`` by the min-hash that tells most of them apart, ``sure`` by that which tells fewest."""
    each = found.select(key, F.posexplode("families").alias("i", "family")).distinct()
    return each.groupBy(key, "i").count().groupBy(key).agg(F.max("count").alias("n"), F.min("count").alias("sure"))


def drop_recurring_lines(spark: SparkSession, documents: DataFrame, *, min_documents: int = 20, min_fixed: float = 0.5, min_copied: int = 4, long_line: int = 10) -> DataFrame:
    """``documents`` with the lines of recurring templates taken out of ``text``.

    A template recurs if at least ``min_documents`` unrelated documents have it and at
    least ``min_fixed`` of its tokens are fixed.  A line of at least ``long_line`` tokens also recurs if
    ``min_copied`` unrelated documents have it word for word, unless most of the texts with it
    seem to be edited copies, as they also do if they share other long passages.  Lines of a single token always stay.  ``n_lines_dropped`` is added.  Every row is kept: null texts stay
    null, and a text that loses all its lines becomes empty.  Rows may repeat, other columns pass through.
    """
    texts = documents.where(F.col("text").isNotNull()).select(F.xxhash64("doc_id", "text").alias("_row"), F.xxhash64("text").alias("_text"), F.split("text", "\n").alias("lines"))
    each = with_families(texts, long_line).where("leaf is not null")
    seen = stored(spark, each.select("_row", "_text", "at", "families", "leaf", "words"), "seen")

    several = stored(spark, seen.where("words is not null").groupBy("words").count().where(F.col("count") >= min_copied).select("words"), "several")
    copied = stored(spark, seen.join(several, "words").select("_row", "_text", "at", "families", "words"), "copied")
    texts = copied.select("words", "_text").distinct().groupBy("words").agg(F.count("*").alias("texts"))
    shared = unrelated(copied, "words").join(texts, "words").where((F.col("n") >= min_documents) | (F.col("sure") >= min_copied) & (2 * F.col("sure") >= F.col("texts")))
    passages = copied.join(stored(spark, shared.select("words"), "passages"), "words").select("_row", "at")

    leaves = seen.select("leaf", F.col("families")[0].alias("family")).distinct().groupBy("leaf").count().where(F.col("count") >= min_documents)
    likely = stored(spark, each.join(stored(spark, leaves.select("leaf"), "leaves"), "leaf").select("_row", "at", "families", "leaf", generalised(F.col("tokens")).alias("tokens")), "lines")
    distinct = likely.select("leaf", F.col("families")[0].alias("family"), "tokens").distinct()
    common = distinct.select("leaf", "family", F.posexplode("tokens").alias("i", "token")).where(F.col("token") != FIELD).distinct()
    common = common.groupBy("leaf", "i", "token").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    spread = likely.select("leaf", "tokens").distinct().select("leaf", F.xxhash64("leaf", "tokens").alias("key"), F.size("tokens").alias("of"), F.posexplode("tokens").alias("i", "token"))
    fixed = spread.join(common, ["leaf", "i", "token"]).groupBy("leaf", "key", "of").agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "i", "token"))).alias("parts"))
    # A template ends where the next token is less common than its last.
    ends = F.filter(F.sequence(F.lit(1), F.size("parts")), lambda k: (k >= min_fixed * F.col("of")) & ~F.get("parts", k)["n"].eqNullSafe(F.get("parts", k - 1)["n"]))
    templates = fixed.select("key", F.transform(ends, lambda k: F.xxhash64("leaf", F.slice("parts", 1, k))).alias("templates")).where(F.size("templates") > 0)

    keyed = likely.select("_row", "at", "families", F.xxhash64("leaf", "tokens").alias("key"))
    matched = stored(spark, keyed.join(templates, "key").select("_row", "at", "families", F.explode("templates").alias("template")), "templates")
    # Stored, so that its known size spares the join a shuffle by template, where a common one would fill a task.
    recurring = stored(spark, unrelated(matched, "template").where(F.col("n") >= min_documents).select("template"), "recurring")
    found = matched.join(recurring, "template").select("_row", "at")
    dropped = stored(spark, found.union(passages).groupBy("_row").agg(F.collect_set("at").alias("_dropped")), "dropped")

    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_dropped", i))
    joined = documents.withColumn("_row", F.xxhash64("doc_id", "text")).join(dropped.hint("merge"), "_row", "left")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    others = [c for c in documents.columns if c != "n_lines_dropped"]
    return joined.withColumn("n_lines_dropped", F.coalesce(F.size("_dropped"), F.lit(0))).withColumn("text", text).select(*others, "n_lines_dropped")


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without recurring lines, its new length, and how many lines went."""
    cleaned = drop_recurring_lines(spark, read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "n_lines_dropped")
