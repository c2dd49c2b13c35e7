"""Write web pages to WARC archives, and find captures through a two-level index.

Every task that writes pages fills archive files of its own, one gzip member a record, so any record can be read alone.  Pages with
equal payloads are stored once: the one with the smallest page_id is the response, the others are revisits that refer to it.

Captures are indexed under their address with the host reversed (``org,example,www)/path``), so a site's pages lie together.  The
sorted lines are written in compressed blocks of 1000.  Beside each index file lies its directory, one line a block.  A lookup
finds the index file by its first key, the block by binary search in the directory, and reads just that block and the records
it names.

Archive and index files are opened through pyarrow.fs, so the folder may be in any store it knows.  A lost task's files stay
behind unused: only files named in the tables that Spark committed count.

Odd input: a null html counts as an empty payload; a null url is kept as null under the key ``)``.  Equal rows, and rows that
share a page_id, each get a record.  A page without page_id may refer to another, but nothing refers to it.  An empty table gives
an archive without files.  Memory follows the longest single page.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.llm.tables import store
from carecohort.session import new_output_dir
from carecohort.sources.tables import read_table

BLOCK_LINES = 1000
FILE_BYTES = 1 << 30
STRETCH_BYTES = 64 << 20
CAPTURE = "key string, page_id long, url string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


class Archive(NamedTuple):
    """Where an archive lies, and the first and last key of each of its index files, in order."""

    folder: str
    parts: list[tuple[str, str, str]]


def url_key(url: Column) -> Column:
    """The sort key of an address: reversed host, ``)``, then path and query; without scheme, fragment and blanks."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"#.*", "")
    host = F.lower(F.regexp_extract(plain, r"://([^/?]*)", 1))
    rest = F.regexp_replace(plain, r"^.*?://[^/?]*", "")
    turned = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.regexp_replace(F.concat(turned, F.lit(")"), rest), r"[\x00-\x20]", "+")


def _open(path: str, write: bool = False):
    """A stream of a file in any store that the path's scheme names."""
    store_, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    if write:
        store_.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        return store_.open_output_stream(inner, compression=None)
    return store_.open_input_file(inner)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, first_url: str | None, date: str) -> bytes:
    """One archive record; with ``first`` it is a revisit of that page and leaves its payload out."""

    def address(text: str) -> str:
        return text.replace("\r", "%0D").replace("\n", "%0A")

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {address(url)}")
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
        if first_url is not None:
            head.append(f"WARC-Refers-To-Target-URI: {address(first_url)}")
    head += [f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[str, str, int, int | None, bytes]:
    """Type, payload digest, payload length, the page referred to, and the stored payload of one archive record.

    A response's digest and length are taken from the payload that was read; a revisit only has those it was given.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        return "response", _digest(payload), len(payload), None, payload
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    refers_to = int(fields["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">"))
    return "revisit", fields["WARC-Payload-Digest"].removeprefix("sha1:"), length, refers_to, b""


def repeated_payloads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id and payload hash of every page whose payload a page with a smaller id has too, with that page's id and url."""
    html = F.coalesce("html", F.lit(""))
    hashed = pages.where(F.octet_length(html) >= least_bytes).select("page_id", "url", F.sha2(html, 256).alias("hash"))
    first = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("first")
    groups = hashed.groupBy("hash").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
    # A payload may be shared by a large part of all pages, so its group is looked up in sixteen places.
    groups = groups.select("hash", "first", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt"))
    salted = hashed.withColumn("salt", (F.xxhash64("page_id") % 16 + 16) % 16)
    found = salted.join(groups, ["hash", "salt"]).where(~F.col("page_id").eqNullSafe(F.col("first.page_id")))
    found = found.select("page_id", "hash", F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_url"))
    return found.distinct()


def write_records(pages: DataFrame, folder: str, least_bytes: int = 0, captured: datetime | None = None) -> DataFrame:
    """Write every page to archive files under ``folder``; returns each record's key, page, file, offset and length."""
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name = None, ""
        for batch in batches:
            files, offsets, lengths = [], [], []
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to", "refers_url"))):
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"archive/{uuid.uuid4().hex}.warc.gz"
                    out = _open(f"{folder}/{name}", write=True)
                page_id, url, html, first, first_url = row
                member = gzip.compress(_record(page_id, url, (html or "").encode(), first, first_url, date), 6, mtime=0)
                files.append(name), offsets.append(out.tell()), lengths.append(len(member))
                out.write(member)
            places = {"file": files, "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())}
            yield pa.record_batch({c: batch.column(c) for c in ("key", "page_id", "url")} | {"file": pa.array(files, pa.string())} | places)
        if out is not None:
            out.close()

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", url_key(F.col("url")).alias("key"))
    repeats = store(repeated_payloads(rows, least_bytes), "repeated-pages").withColumnRenamed("page_id", "_id")
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.sha2(F.coalesce("html", F.lit("")), 256) == F.col("hash"))
    marked = rows.join(repeats, same, "left").select("key", "page_id", "url", "html", "refers_to", "refers_url")
    return store(marked.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str, files: int | None = None) -> Archive:
    """Write the captures as sorted, compressed blocks, each index file with a directory of its blocks.

    Spark chooses how many index files there are unless ``files`` does.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, lines, directory, keys = f"index/{uuid.uuid4().hex}", None, [], [], []

        def end_block() -> None:
            directory.append(json.dumps([keys[0], keys[-1], out.tell()]))
            out.write(gzip.compress("\n".join(lines).encode(), 6, mtime=0))
            lines.clear()

        first = last = None
        for batch in batches:
            for key, *rest in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    out, first = _open(f"{folder}/{name}.cdx.gz", write=True), key
                if not lines:
                    keys = [key]
                keys[1:] = [key]
                last = key
                lines.append(f"{key} {json.dumps(rest)}")
                if len(lines) == BLOCK_LINES:
                    end_block()
        if out is None:
            return
        if lines:
            end_block()
        out.close()
        with _open(f"{folder}/{name}.dir", write=True) as listing:
            listing.write("\n".join(directory).encode())
        yield pa.record_batch({"name": [name], "first": [first], "last": [last]})

    # The page is part of the order, so an address with very many captures is spread over index files.
    order = ["key", "page_id", "file", "offset"]
    ordered = captures.repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order)
    parts = store(ordered.mapInArrow(write, "name string, first string, last string"), "index-files")
    # One row an index file, however many captures there are.
    return Archive(folder, sorted((tuple(p) for p in parts.collect()), key=lambda p: (p[1].encode(), p[2].encode())))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, captured: datetime | None = None) -> Archive:
    """Archive pages (page_id, url, html) under ``folder`` and index them; payloads under ``least_bytes`` are never revisits."""
    return write_index(write_records(pages, folder, least_bytes, captured), folder)


def find_captures(archive: Archive, urls: DataFrame) -> DataFrame:
    """Look up addresses (column ``url``) in the index; returns key, page_id, url, file, offset and length of every capture.

    Addresses that differ only in scheme, fragment or the host's case have one key, and all its captures are found.
    """
    folder, parts = archive
    firsts, lasts = [p[1].encode() for p in parts], [p[2].encode() for p in parts]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The index files that may hold each key; an often captured one is in several."""
        for batch in batches:
            keys, files = [], []
            for key in batch.column("key").to_pylist():
                for part in range(bisect_left(lasts, key.encode()), bisect_right(firsts, key.encode())):
                    keys.append(key), files.append(part)
            yield pa.record_batch({"part": pa.array(files, pa.int32()), "key": pa.array(keys, pa.string())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, directory, index, at, block = None, [], None, None, []
        for batch in batches:
            found = []
            for number, key in zip(batch.column("part").to_pylist(), batch.column("key").to_pylist()):
                if number != part:
                    part, at = number, None
                    with _open(f"{folder}/{parts[part][0]}.dir") as listing:
                        directory = [json.loads(line) for line in listing.read().decode().split("\n")]
                    begins, ends = [d[0].encode() for d in directory], [d[1].encode() for d in directory]
                    index = _open(f"{folder}/{parts[part][0]}.cdx.gz")
                    size = index.size()
                wanted = key.encode()
                for place in range(bisect_left(ends, wanted), bisect_right(begins, wanted)):
                    if place != at:
                        start, at = directory[place][2], place
                        stop = directory[place + 1][2] if place + 1 < len(directory) else size
                        index.seek(start)
                        lines = gzip.decompress(index.read(stop - start)).decode().split("\n")
                        block = [line.split(" ", 1) for line in lines]
                        block_keys = [line[0].encode() for line in block]
                    for line in block[bisect_left(block_keys, wanted) : bisect_right(block_keys, wanted)]:
                        found.append((key, *json.loads(line[1])))
                        if len(found) == 10_000:
                            yield _captures(found)
                            found = []
            yield _captures(found)

    # Keys go to the task of their index file, in order, so every file and block is opened once.
    keys = urls.select(url_key(F.col("url")).alias("key")).distinct().mapInArrow(choose, "part int, key string")
    return keys.repartition("part").sortWithinPartitions("part", "key").mapInArrow(search, CAPTURE)


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * 6
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "page_id", "url", "file", "offset", "length"])


def read_records(archive: Archive, captures: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that captures name, each by its range; without ``payloads`` that column stays null."""
    folder = archive.folder

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows, size = [], 0
            for page_id, url, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, source = file, _open(f"{folder}/{file}")
                source.seek(offset)
                kind, digest, full, first, payload = parse_record(zlib.decompress(source.read(length), wbits=31))
                rows.append((page_id, url, kind, digest, full, first, payload if payloads and kind == "response" else None))
                size += full if payloads else 0
                if size > STRETCH_BYTES:
                    yield _records(rows)
                    rows, size = [], 0
            if rows:
                yield _records(rows)

    # Stretches of a file go to different tasks, and each is read from front to back.
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    placed = captures.repartition("file", stretch).sortWithinPartitions("file", "offset")
    return placed.select("page_id", "url", "file", "offset", "length").mapInArrow(read, RECORD)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look every address up again, and report what the archive holds for it."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(pages, new_output_dir(spark, "web-archive"))
    records = read_records(archive, find_captures(archive, pages), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
