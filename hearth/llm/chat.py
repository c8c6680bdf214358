r"""Chat formatting that is proven by reading the rendered text back.

A turn is rendered as ``<s>role [INST] text [/INST]</s>``.  A parser that splits at the four
control strings recovers the turns.  Where they differ from the source, because a text
itself holds control strings, every control string inside texts and roles gets a backslash in
front and the conversation is rendered again.  The parser takes one backslash
away, so texts that already hold escaped control strings survive as well.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(?:</?s>|\[/?INST\])"
BARE_CONTROL = rf"(?<!\\){CONTROL}"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\({CONTROL})", "$1")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even where a lambda inside reads it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def render(turns: Column) -> Column:
    """One string from an array of (role, text) structs."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<s>"), t["role"], F.lit(" [INST] "), t["text"], F.lit(" [/INST]</s>"))), "")


def parse(formatted: Column) -> Column:
    """The (role, text) structs of a rendered string; null unless its control strings follow the grammar."""
    marks = F.array_join(F.regexp_extract_all(formatted, F.lit(rf"({BARE_CONTROL})"), F.lit(1)), "")

    def read(parts: Column) -> Column:
        n = F.floor(F.size(parts) / 4).cast("int")

        def turn(i: Column) -> Column:
            role, text = F.get(parts, 4 * i + 1), F.get(parts, 4 * i + 2)
            return F.struct(
                unescape(F.substring(role, F.lit(1), F.length(role) - 1)).alias("role"),
                unescape(F.substring(text, F.lit(2), F.length(text) - 2)).alias("text"),
            )

        turns = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), turn)).otherwise(F.array().cast("array<struct<role:string,text:string>>"))
        return F.when(marks == F.repeat(F.lit("<s>[INST][/INST]</s>"), n), turns)

    return let(F.split(formatted, BARE_CONTROL), read)


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Where the texts of ``role`` lie in a rendered string: (start, length) in characters, from 0."""
    parts = F.split(formatted, rf"(?<={BARE_CONTROL})|(?={BARE_CONTROL})")
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("role"), F.lit("").alias("last"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        inside = (seen["last"] == "[INST]") & (seen["role"] == f"{role} ")
        span = F.struct((seen["at"] + 1).alias("start"), (F.length(part) - 2).alias("length"))
        return F.struct(
            (seen["at"] + F.length(part)).alias("at"),
            F.when(seen["last"] == "<s>", part).otherwise(seen["role"]).alias("role"),
            part.alias("last"),
            F.when(inside, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"),
        )

    return F.aggregate(parts, zero, step, lambda seen: seen["spans"])


def format_conversations(rows: DataFrame) -> DataFrame:
    """Render each conversation of (conv_id, turn, role, text) rows.

    Returns conv_id, ``formatted``, ``turns`` as read back from it, and ``loss_mask``, the
    (start, length) spans of the assistant's texts in it.  Null roles and texts count as
    empty.  Turns with the same number, or none, are ordered by role and text; repeated
    rows stay.  Other columns are ignored.  A conversation becomes one string, so
    it has to fit in a row.
    """
    source = F.transform(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    told = rows.select("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = told.groupBy("conv_id").agg(source.alias("source")).withColumn("plain", render(F.col("source")))
    safe = F.transform("source", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    kept = F.coalesce(parse(F.col("plain")) == F.col("source"), F.lit(False))
    formatted = plain.select("conv_id", F.when(kept, F.col("plain")).otherwise(render(safe)).alias("formatted"))
    return formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), loss_spans(F.col("formatted")).alias("loss_mask"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations: all turns, and the texts under the loss mask."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    texts = let(F.col("formatted"), lambda whole: F.transform("loss_mask", lambda s: unescape(F.substring(whole, s["start"] + 1, s["length"]))))
    learned = F.array_join(texts, "")
    return formatted.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"
    )
