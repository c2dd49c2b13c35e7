"""Web archives: what is written comes back, through the index and from the files themselves, on made-up pages."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from carecohort.llm import web_archive
from carecohort.session import local_path, new_output_dir

SCHEMA = "page_id long, url string, html string, key string, file string, hash string"


def _pages(spark, rows):
    return spark.createDataFrame([(*r, "k", "f", "h") for r in rows], SCHEMA)


ROWS = [
    (5, "https://www.Example.org/a b?q=1#top", "<p>Été</p>"),
    (2, "http://www.example.org/a b?q=1", "<p>Été</p>"),
    (9, "http://example.com", None),
    (8, None, ""),
    (7, "no scheme\r\nX: y", "\r\n\r\nWARC/1.1\r\n"),
    (None, "http://example.com/x", "<p>Été</p>"),
    (6, "http://example.com/x", "z" * 3_000_000),
    (6, "http://example.com/x", "z" * 3_000_000),
]


@pytest.fixture(scope="module")
def archive(spark):
    return web_archive.write_archive(_pages(spark, ROWS), new_output_dir(spark, "archive-test"))


def test_every_page_comes_back(spark, archive):
    records = web_archive.read_records(archive, web_archive.find_captures(archive, _pages(spark, ROWS))).collect()
    got = sorted(((r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes) for r in records), key=str)
    first = {"<p>Été</p>": 2, "": 8, "\r\n\r\nWARC/1.1\r\n": 7, "z" * 3_000_000: 6}
    want = []
    for page_id, url, html in ROWS:
        origin = first[html or ""]
        again = page_id != origin
        want.append((page_id, url, "revisit" if again else "response", origin if again else None, len((html or "").encode())))
    assert got == sorted(want, key=str)
    payloads = {r.page_id: bytes(r.payload).decode() for r in records if r.record_type == "response"}
    assert payloads == {page: html for html, page in first.items()}
    # The SHA-1 of no bytes in base 32, as archives commonly show it.
    assert {r.payload_digest for r in records if r.payload_bytes == 0} == {"3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"}


def test_addresses_that_differ_in_case_scheme_and_fragment_are_one(spark, archive):
    asked = spark.createDataFrame([("ftp://WWW.example.org/a b?q=1",), ("http://example.org/",)], "url string")
    assert {r.page_id for r in web_archive.find_captures(archive, asked).collect()} == {2, 5}


def test_files_are_plain_archives(archive, spark):
    captures = web_archive.find_captures(archive, _pages(spark, ROWS)).collect()
    name = captures[0].file
    text = gzip.open(f"{local_path(archive.folder)}/{name}").read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")


def test_one_address_over_many_blocks_and_files(spark):
    pages = spark.range(7000).select(
        F.col("id").alias("page_id"),
        F.when(F.col("id") % 3 == 0, "http://hot.example.net/").otherwise(F.concat(F.lit("http://h"), "id", F.lit(".example.net/"))).alias("url"),
        F.concat(F.lit("page "), F.col("id") % 10).alias("html"),
    )
    folder = new_output_dir(spark, "archive-test")
    archive = web_archive.write_index(web_archive.write_records(pages, folder, least_bytes=7), folder, files=5)
    assert len(archive.parts) == 5
    hot = web_archive.find_captures(archive, spark.createDataFrame([("http://hot.example.net/",)], "url string"))
    assert sorted(r.page_id for r in hot.collect()) == list(range(0, 7000, 3))
    records = web_archive.read_records(archive, web_archive.find_captures(archive, pages))
    # Every payload is shorter than the bound from which copies become revisits.
    assert records.count() == 7000 and records.where("record_type = 'revisit'").count() == 0


def test_empty_table(spark):
    none = _pages(spark, [])
    archive = web_archive.write_archive(none, new_output_dir(spark, "archive-test"))
    assert archive.parts == [] and web_archive.read_records(archive, web_archive.find_captures(archive, none)).count() == 0
