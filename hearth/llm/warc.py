r"""Writing web archives, and reading them in parallel without trusting the record marker.

An archive is read in splits, cut at every ``WARC/1.``.  Payloads may hold that marker too.
So each place that looks like a record only claims where its successor starts.  Tasks
follow these claims within their split, pointer jumping joins the splits, and only what can be
reached from the start of a file is a record.  Everything else is payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import stored

MARK = "WARC/1."
HEAD = re.compile(rb"\d\r\n(?:[^\r\n]+\r\n)*?Content-Length: *(\d+)\r\n(?:[^\r\n]+\r\n)*\r\n", re.IGNORECASE)


def write_archive(spark: SparkSession, pages: DataFrame, path: str, *, min_revisit: int = 1000) -> None:
    """Write a record for every row of pages (page_id, url, html) to uncompressed archives under ``path``.

    Of pages with equal payloads of at least ``min_revisit`` bytes, the one with the largest page_id is
    stored and the others refer to it.  Null html is an empty payload, a null url is left
    out, and pages without an id are always stored.
    """
    told = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    told = told.withColumn("bytes", F.octet_length("html")).withColumn("sha1", F.sha1(F.encode("html", "UTF-8")))
    large = told.where(F.col("bytes") >= min_revisit).select("page_id", "sha1")
    kept = large.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = stored(spark, large.join(kept, "sha1").where("page_id < refers_to").distinct(), "revisits")
    end = F.lit("\r\n")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    again = F.col("refers_to").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    url = F.regexp_replace("url", r"[\s\p{Cntrl}]", "")
    record = F.concat(
        F.lit(MARK + "1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"), end,
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\n")),
        F.coalesce(F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">\r\n")), F.lit("")),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, end), F.lit("")),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), end,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1"), end,
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block,
    )
    told.join(revisits, ["page_id", "sha1"], "left").select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _pieces(spark: SparkSession, path: str, content: bool) -> DataFrame:
    """What follows each marker: its place in its split, what it claims, and with ``content`` its bytes.

    A split's last row has no ``size``; its ``at`` is the number of bytes the split covers.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, at = None, 0
        for batch in batches:
            rows = []
            for file, block, value in batch.itertuples(index=False):
                if split != (file, block):
                    if split:
                        rows.append((*split, at, None, None, None))
                    split, at = (file, block), 0
                    marked = block > 0
                head = HEAD.match(value) if marked else None
                if marked:
                    length = len(MARK) + head.end() + int(head[1]) + 4 if head else None
                    rows.append((file, block, at, len(value) + len(MARK), length, value if content else None))
                at, marked = at + len(value) + len(MARK), True
            yield pd.DataFrame(rows, columns=["file", "block", "at", "size", "length", "content"]).astype({"size": "Int64", "length": "Int64"})
        if split:
            yield pd.DataFrame([(*split, at, None, None, None)], columns=["file", "block", "at", "size", "length", "content"])

    lines = spark.read.option("lineSep", MARK).text(path)
    told = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))
    return told.mapInPandas(cut, "file string, block long, at long, size long, length long, content binary")


def _follow(rows: pd.DataFrame) -> pd.DataFrame:
    """For each claim in a split the first place beyond the split that its chain leads to."""
    rows = rows.sort_values("start", ascending=False)
    exits: dict[int, int] = {}
    last = int(rows["start"].iloc[0])
    for start, after in zip(rows["start"], rows["next"], strict=True):
        exits[start] = after if after > last else exits.get(after, -1)
    return rows.assign(next=[exits[s] for s in rows["start"]])


def _reach(rows: pd.DataFrame) -> pd.DataFrame:
    """The claims in a split that are reached from the places where chains enter it."""
    rows = rows.sort_values("start")
    open_ = set(rows["start"][rows["enters"]])
    reached = []
    for start, after in zip(rows["start"], rows["next"], strict=True):
        reached.append(start in open_)
        if reached[-1]:
            open_.add(after)
    return rows[reached]


def record_starts(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """(file, start) of every true record among pieces (file, block, start, length)."""
    claims = pieces.where("length is not null").select("file", "block", "start", (F.col("start") + F.col("length")).alias("next"))
    schema = "file string, block long, start long, next long"
    jumps = claims.groupBy("file", "block").applyInPandas(_follow, schema)
    entries = jumps.select("file", F.col("next").alias("start")).union(claims.select("file", F.lit(0).cast("long"))).distinct()
    jumps = stored(spark, jumps.join(entries, ["file", "start"]).select("file", "start", "next"), "jumps")
    reached, count = stored(spark, jumps.where("start = 0").select("file", "start"), "reached"), -1
    while (now := reached.count()) != count:
        count = now
        reached = stored(spark, reached.union(reached.join(jumps, ["file", "start"]).select("file", "next")).distinct(), "reached")
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = stored(spark, jumps.join(further, ["file", "next"], "left").select("file", "start", F.coalesce("beyond", "next").alias("next")), "jumps")
    entered = claims.join(reached.withColumn("enters", F.lit(True)), ["file", "start"], "left").select("file", "block", "start", "next", F.coalesce("enters", F.lit(False)).alias("enters"))
    return entered.groupBy("file", "block").applyInPandas(_reach, schema + ", enters boolean").select("file", "start")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of uncompressed archives: record_id, record_type, refers_to, target_uri, payload_digest, http_length, payload.

    ``http_length`` is the length the HTTP header states, which a revisit keeps without its payload.
    Files that don't start with a record have none.
    """
    told = stored(spark, _pieces(spark, path, content=False).drop("content"), "pieces")
    by_file = Window.partitionBy("file").orderBy("block")
    bases = told.where("size is null").select("file", "block", (F.sum("at").over(by_file) - F.col("at")).alias("base"))
    # The marker stands before the piece: at the very start of a file that is a piece of its own.
    pieces = told.where("size is not null").join(bases, ["file", "block"]).withColumn("start", F.col("base") + F.col("at") - len(MARK))
    pieces = stored(spark, pieces, "claims")
    starts = record_starts(spark, pieces).withColumn("record", F.col("start"))
    owned = pieces.join(starts, ["file", "start"], "left").withColumn("record", F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("start")))
    alone = (F.col("record") == F.col("start")) & (F.col("length") <= F.col("size"))
    odd = stored(spark, owned.where(~F.coalesce(alone, F.lit(False))).select("file", "block", "at", "start", F.coalesce("record", F.lit(-1)).alias("record")), "odd")

    found = _pieces(spark, path, content=True).where("size is not null").select("file", "block", "at", "content")
    records = found.join(odd, ["file", "block", "at"], "left_anti").select("content")
    if not odd.isEmpty():
        parts = F.array_sort(F.collect_list(F.struct("start", "content")))
        joined = F.aggregate(parts, F.lit(b""), lambda whole, p: F.when(F.length(whole) == 0, p["content"]).otherwise(F.concat(whole, F.lit(MARK.encode()), p["content"])))
        records = records.union(found.join(odd, ["file", "block", "at"]).where("record >= 0").groupBy("file", "record").agg(joined.alias("content")).select("content"))

    def parse(contents: pd.Series) -> pd.DataFrame:
        rows = []
        for content in contents:
            head = HEAD.match(content)
            fields = dict(re.findall(r"([^:\r\n]+): *([^\r\n]*)\r\n", head[0].decode("utf-8", "replace").lstrip("0123456789\r\n")))
            fields = {k.lower(): v for k, v in fields.items()}
            block = content[head.end() : head.end() + int(head[1])]
            http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
            length = re.search(rb"(?im)^Content-Length: *(\d+)", http)
            rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"), fields.get("warc-target-uri"), fields.get("warc-payload-digest"), int(length[1]) if length else len(payload), payload))
        return pd.DataFrame(rows, columns=["record_id", "record_type", "refers_to", "target_uri", "payload_digest", "http_length", "payload"])

    schema = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, http_length long, payload binary"
    return records.select(F.pandas_udf(parse, schema)("content").alias("r")).select("r.*")
