"""Archives written and read back, plain and compressed. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import os
from base64 import b32encode
from hashlib import sha1

from pyspark.sql import functions as F

from curbtally.llm import warc
from curbtally.llm.warc import Files, WarcReader, archive_records, page_number, read_warc, write_warc

PAGES = "page_id long, url string, html string, type string"


def rows_of(df):
    return {page_number_of(row["record_id"]): row for row in df.where("type <> 'warcinfo'").collect()}


def page_number_of(name):
    return int(name.rsplit(":", 1)[1])


def test_pages_come_back_whole(spark, scratch_dir):
    texts = {5: "<p>é</p>", 3: "<p>é</p>", 9: None, 7: "", 1: "WARC/1.1\r\n\r\n" * 3, 8: "long " * 900_000, 2: "<p>é</p>"}
    urls = {5: "http://a.example/x y\r\nWARC-Type: metadata", 3: None}
    df = spark.createDataFrame([(at, urls.get(at, f"http://b.example/{at}"), text, "x") for at, text in texts.items()], PAGES)
    write_warc(archive_records(df), scratch_dir)
    found = rows_of(read_warc(spark, scratch_dir))
    assert found.keys() == texts.keys()
    firsts = {5: 2, 3: 2, 9: 7}
    for at, text in texts.items():
        data, row = (text or "").encode(), found[at]
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == "sha1:" + b32encode(sha1(data).digest()).decode()
        assert row["type"] == ("revisit" if at in firsts else "response")
        assert row["refers_to"] == (f"urn:page:{firsts[at]}" if at in firsts else None)
        assert (row["payload"] is None) if at in firsts else bytes(row["payload"]) == data
    assert found[5]["target_uri"] == "http://a.example/x%20y%0D%0AWARC-Type:%20metadata" and found[3]["target_uri"] is None
    assert not [name for name in os.listdir(scratch_dir) if name.startswith("_")]
    assert read_warc(spark, scratch_dir).where(page_number("record_id").isNull()).count() > 0  # the files' own records

    all_long = rows_of(read_again(spark, archive_records(df, least_bytes=100), f"{scratch_dir}/least"))
    assert {row["type"] for row in all_long.values()} == {"response"}


def read_again(spark, records, folder):
    write_warc(records, folder)
    return read_warc(spark, folder)


def test_filters_reach_the_reader(spark, scratch_dir):
    df = spark.createDataFrame([(at, f"http://{'ab'[at % 2]}.example/{at}", f"page {at // 2}", "x") for at in range(40)], PAGES)
    write_warc(archive_records(df), scratch_dir)
    wanted = read_warc(spark, scratch_dir, payload=False).where("type = 'response' and target_uri like 'http://a%' and payload_bytes = 7")
    assert "payload" not in wanted.columns
    assert {page_number_of(row["record_id"]) for row in wanted.collect()} == set(range(20, 40, 2))
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    assert "payload_bytes" in plan and "(type#" not in plan.split("Filter")[1].split("\n")[0]
    assert read_warc(spark, scratch_dir).where(F.col("record_id").isin("urn:page:4", "urn:page:5")).count() == 2


def test_unwanted_payloads_are_skipped_in_plain_and_compressed_files(scratch_dir):
    body = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\nhello"
    record = lambda kind, data: f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: application/http\r\nContent-Length: {len(data)}\r\n\r\n".encode() + data + b"\r\n\r\n"
    data = record("request", b"GET / HTTP/1.1\r\n\r\n" + b"x" * 3_000_000) + record("response", body)
    for name, content in (("a.warc", data), ("b.warc.gz", gzip.compress(data))):
        path = f"{scratch_dir}/{name}"
        with open(path, "wb") as file:
            file.write(content)
        reader = WarcReader(path, ["type", "payload_bytes", "payload"])
        assert list(reader.pushFilters([warc.EqualTo(("type",), "response")])) == []
        assert reader.partitions() == [Files([path])]
        assert [row for batch in reader.read(reader.partitions()[0]) for row in batch.to_pylist()] == [{"type": "response", "payload_bytes": 5, "payload": b"hello"}]


def test_files_are_dealt_by_size(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "PARTITION_BYTES", 100)
    for name, size in (("a", 60), ("b", 30), ("c", 60), ("_left", 5), ("d", 500)):
        with open(f"{scratch_dir}/{name}", "wb") as file:
            file.write(b"\n" * size)
    dealt = [[os.path.basename(path) for path in part.paths] for part in WarcReader(scratch_dir, []).partitions()]
    assert dealt == [["a", "b"], ["c"], ["d"]]
    empty = spark.createDataFrame([], PAGES)
    write_warc(archive_records(empty), f"{scratch_dir}/none")
    assert read_warc(spark, f"{scratch_dir}/none").count() == 0
