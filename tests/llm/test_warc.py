"""Archives read back whole, whatever the payloads hold and wherever the splits fall."""

from __future__ import annotations

import hashlib

import pytest

from hearth.llm.warc import read_archive, write_archive

# Made-up payloads: some hold the record marker, one a whole record.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [(i, f"http://a.example/{i}", t) for i, t in enumerate(["", None, "é" * 700, FAKE, "x" + FAKE * 3, "WARC/1." * 50, "é" * 700, "WARC/1.1\r\n", "same"] + ["same", "y" * 5000] * 8)]


@pytest.mark.parametrize("split", ["333b", "4k", "128m"])
def test_round_trip(spark, tmp_path, split):
    path = str(tmp_path / "archive")
    write_archive(spark, spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(2), path)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = {r["record_id"]: r for r in read_archive(spark, path).collect()}
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert len(got) == len(PAGES)
    for i, url, html in PAGES:
        row, payload = got[f"<urn:page:{i}>"], (html or "").encode()
        last = max(j for j, _, t in PAGES if t == html)
        again = len(payload) >= 1000 and i != last
        assert (row["record_type"], row["refers_to"]) == (("revisit", f"<urn:page:{last}>") if again else ("response", None))
        assert (row["target_uri"], row["http_length"], bytes(row["payload"])) == (url, len(payload), b"" if again else payload)
        assert row["payload_digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()


def test_no_pages(spark, tmp_path):
    write_archive(spark, spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0
