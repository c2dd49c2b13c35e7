"""Read uploaded .xlsx workbooks of patient records.

A workbook is an archive of XML parts.  Python tasks only unzip it, in pieces that end between rows or shared strings, so
a large sheet is spread over tasks; Spark's XML functions read the pieces.  Cells that point to a shared string get it by a join, and
each cell finds its patient column by a join with the file's header row.

The first sheet in the workbook's own order is read.  Files that are no workbook are named by :func:`unreadable_files`.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.schema import PATIENT_COLUMNS
from carecohort.session import new_output_dir
from carecohort.sources.tables import write_and_reload
from carecohort.sources.upload_csv import ALIASES, typed_columns

PIECE_BYTES = 1 << 20
# The parts that hold a patient table; the others are skipped.
PARTS = re.compile(r"(^|/)(workbook|styles|sharedstrings|worksheets/[^/]+)\.xml$|(^|/)_rels/workbook\.xml\.rels$", re.I)
# The end of a row or a shared string, with any namespace prefix.
ITEM_START = re.compile(rb"<(\w+:)?(row|si)[\s/>]")
ITEM_END = re.compile(rb"</(\w+:)?(row|si)\s*>|<(\w+:)?(row|si)(\s[^<>]*)?/>")
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, OSError, UnicodeDecodeError)

XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}
TEXT = "struct<t:string, r:array<struct<t:string>>>"
CELL = f"struct<_r:string, _t:string, _s:int, v:string, `is`:{TEXT}>"
WORKBOOK = "workbookPr struct<_date1904:string>, sheets struct<sheet:array<struct<_id:string>>>"
RELATIONS = "Relationship array<struct<_Id:string, _Target:string>>"
STYLES = "numFmts struct<numFmt:array<struct<_numFmtId:int, _formatCode:string>>>, cellXfs struct<xf:array<struct<_numFmtId:int>>>"
# Number formats that every workbook knows and that show dates or times.
DATE_FORMATS = [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]


def _pieces(part) -> Iterator[tuple[int, bytes]]:
    """Runs of whole rows or shared strings, each with the number of those before it; other parts come whole."""
    rest, before, started = b"", 0, False
    while chunk := part.read(PIECE_BYTES):
        rest += chunk
        if not started and (start := ITEM_START.search(rest)):
            rest, started = rest[start.start() :], True
        ends = list(ITEM_END.finditer(rest)) if started else []
        if ends:
            yield before, b"<items>" + rest[: ends[-1].end()] + b"</items>"
            before, rest = before + len(ends), rest[ends[-1].end() :]
    if not started:
        yield 0, rest


def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The XML parts of each workbook in pieces; a file that can't be unzipped gives one row without a part."""

    def row(file_name, part=None, before=0, xml=None):
        columns = {"file_name": [file_name], "part": pa.array([part], pa.string()), "before": pa.array([before], pa.int64())}
        return pa.record_batch(columns | {"xml": pa.array([xml], pa.string())})

    for batch in batches:
        for file_name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content.as_py() or b""))
                # Read everything once before anything is passed on: a damaged file gives no rows at all.
                if archive.testzip():
                    raise zipfile.BadZipFile
            except UNREADABLE:
                yield row(file_name)
                continue
            names = [name for name in archive.namelist() if PARTS.search(name)]
            if not names:
                yield row(file_name)
            for name in names:
                with archive.open(name) as part:
                    for before, xml in _pieces(part):
                        yield row(file_name, name.lower(), before, re.sub(r"^\ufeff?<\?xml.*?\?>", "", xml.decode(errors="replace")))


def open_workbooks(uploads: DataFrame) -> DataFrame:
    """Unzip each distinct file once and write its parts to the shared folder, for the functions below."""
    files = uploads.select("file_name", "content").dropDuplicates(["file_name"])
    parts = files.mapInArrow(unzip, "file_name string, part string, before long, xml string")
    return write_and_reload(uploads.sparkSession, parts, new_output_dir(uploads.sparkSession, "workbook_parts"))


def _xml(schema: str, column: str = "xml") -> Column:
    return F.from_xml(column, schema, XML_OPTIONS)


def _shows_dates(number_format: Column, custom: Column) -> Column:
    """Whether a cell format is a date: a known one, or one whose code names parts of a date outside quoted text."""
    code = F.get(F.filter(custom, lambda f: f["_numFmtId"] == number_format), F.lit(0))["_formatCode"]
    letters = F.regexp_replace(code, r'"[^"]*"|\[[^\]]*\]|\\.|_.', "")
    return number_format.isin(DATE_FORMATS) | F.coalesce(letters.rlike("(?i)[ymdhs]") & ~letters.rlike("(?i)general"), F.lit(False))


def first_sheets(parts: DataFrame) -> DataFrame:
    """Per readable workbook the part that holds its first sheet, which of its cell formats are dates, and its day zero."""
    kinds = {"book": "workbook.xml", "links": "workbook.xml.rels", "styles": "styles.xml"}
    found = parts.groupBy("file_name").agg(*[F.max(F.when(F.col("part").endswith(end), F.col("xml"))).alias(k) for k, end in kinds.items()])
    read = found.select("file_name", _xml(WORKBOOK, "book").alias("b"), _xml(RELATIONS, "links").alias("l"), _xml(STYLES, "styles").alias("s"))
    sheet = F.get(F.col("b.sheets.sheet"), F.lit(0))["_id"]
    target = F.get(F.filter("l.Relationship", lambda r: r["_Id"] == sheet), F.lit(0))["_Target"]
    path = F.lower(F.when(target.startswith("/"), F.substr(target, F.lit(2))).otherwise(F.concat(F.lit("xl/"), target)))
    dates = F.transform("s.cellXfs.xf", lambda x: _shows_dates(x["_numFmtId"], F.col("s.numFmts.numFmt")))
    day_zero = F.when(F.col("b.workbookPr._date1904").isin("1", "true"), F.lit("1904-01-01")).otherwise(F.lit("1899-12-30")).cast("date")
    return read.select("file_name", path.alias("part"), dates.alias("dates"), day_zero.alias("day_zero")).where("part is not null")


def _date_text(serial: Column, day_zero: Column) -> Column:
    """A date cell's number of days as text, to the second; the time is left out at midnight."""
    seconds = F.round(serial * 86400).cast("long")
    days, second = F.floor(seconds / 86400).cast("int"), F.pmod(seconds, F.lit(86400))
    # Day 60 of the 1900 calendar, 29 February, never was, so the days before it count from one day later.
    days = days + F.when((F.year(day_zero) == 1899) & (days < 60), 1).otherwise(0)
    time = F.format_string(" %02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.concat(F.date_add(day_zero, days).cast("string"), F.when(second == 0, "").otherwise(time))


def _number_text(value: Column) -> Column:
    """A number cell as text without an exponent or an empty fraction."""
    plain = F.when(value.rlike("[eE]"), value.try_cast("double").try_cast("decimal(38,18)").cast("string")).otherwise(value)
    return F.regexp_replace(plain, r"\.0*$|(\.\d*[1-9])0+$", "$1")


def _joined_text(text: Column) -> Column:
    """A string's text, or its formatted runs put together."""
    return F.coalesce(text["t"], F.array_join(F.transform(text["r"], lambda r: F.coalesce(r["t"], F.lit(""))), ""))


def _cells(parts: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every cell of the given pieces as file_name, row (from 1), place and text; a row without cells has one without place."""
    pieces = parts.join(sheets, ["file_name", "part"]).select("*", _xml(f"row array<struct<_r:long, c:array<{CELL}>>>").alias("p"))
    rows = pieces.select("file_name", "before", "dates", "day_zero", F.posexplode("p.row").alias("i", "row"))
    number = F.coalesce("row._r", F.col("before") + F.col("i") + 1)
    cells = rows.select("file_name", "dates", "day_zero", number.alias("row_number"), F.posexplode_outer("row.c").alias("j", "c"))
    shared = parts.where(F.col("part").endswith("sharedstrings.xml")).select("file_name", "before", _xml(f"si array<{TEXT}>").alias("p"))
    strings = shared.select("file_name", "before", F.posexplode("p.si").alias("i", "si"))
    strings = strings.select("file_name", (F.col("before") + F.col("i")).alias("shared"), _joined_text(F.col("si")).alias("shared_text"))
    kind, value = F.coalesce("c._t", F.lit("n")), F.col("c.v")
    cells = cells.withColumn("shared", F.when(kind == "s", value.try_cast("long")))
    is_date = F.coalesce(F.get("dates", F.coalesce("c._s", F.lit(0))), F.lit(False))
    text = (
        F.when(kind == "s", F.col("shared_text"))
        .when(kind == "inlineStr", _joined_text(F.col("c.is")))
        .when(kind == "e", None)
        .when(kind == "b", F.when(value == "1", "TRUE").otherwise("FALSE"))
        .when(kind != "n", value)
        .when(is_date, _date_text(value.try_cast("double"), F.col("day_zero")))
        .otherwise(_number_text(value))
    )
    place = F.coalesce(F.regexp_extract("c._r", "^[A-Z]+", 0), F.col("j").cast("string"))
    return cells.join(strings, ["file_name", "shared"], "left").select("file_name", "row_number", "j", place.alias("place"), text.alias("text"))


def workbook_headers(parts: DataFrame) -> DataFrame:
    """Per readable workbook the places of the patient columns that its first row names: file_name, name, place."""
    top = _cells(parts.where("before = 0 or part like '%sharedstrings.xml'"), first_sheets(parts)).where("row_number = 1")
    name = F.col("text")
    for column, others in ALIASES.items():
        name = F.when(F.col("text").isin(others), column).otherwise(name)
    # A column's own name goes before another name for it, and the first of equal names counts.
    first = F.min_by("place", F.struct(name != F.col("text"), "j")).alias("place")
    return top.where(name.isin(PATIENT_COLUMNS)).groupBy("file_name", name.alias("name")).agg(first)


def ingest_workbooks(parts: DataFrame, headers: DataFrame) -> DataFrame:
    """Typed patient rows of all workbooks: file_name, row_no (1 for the row below the header) and the patient columns."""
    cells = _cells(parts, first_sheets(parts)).where("row_number > 1")
    named = cells.join(headers, ["file_name", "place"], "left")
    rows = named.groupBy("file_name", "row_number").agg(*[F.max(F.when(F.col("name") == c, F.col("text"))).alias(c) for c in PATIENT_COLUMNS])
    return rows.select("file_name", (F.col("row_number") - 1).alias("row_no"), *typed_columns(F.col))


def unreadable_files(parts: DataFrame) -> DataFrame:
    """Names of the files that can't be opened as a workbook."""
    return parts.select("file_name").distinct().join(first_sheets(parts), "file_name", "left_anti")
