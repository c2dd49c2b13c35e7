"""Ingest uploaded patient CSV files held as text lines.

Each file's line 0 is its header; data lines are parsed with Spark's CSV
parser (``from_csv``), so quoted commas and doubled quotes are handled in
the JVM.  Columns are matched to the patient schema by header name per
file, pandas' missing-value tokens become null, and numbers are typed
leniently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.functions.parsing import lenient_double, lenient_long
from carecohort.schema import MISSING_TOKENS, PATIENT_COLUMNS

DOUBLE_COLUMNS = {"Age", "MPR"}
LONG_COLUMNS = {"Total_Visits", "Total_Days_Supplied", "Prescription_Count"}
# Header names accepted for a patient column besides its own name.
ALIASES = {"Prescription_Count": ["Total_Prescriptions"]}

CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _header_fields(headers: DataFrame) -> int:
    """Most fields that any header can name: one more than its commas."""
    return headers.agg(F.max(F.length("line") - F.length(F.replace("line", F.lit(","))) + 1)).first()[0] or 1


def _with_fields(df: DataFrame, name: str, fields: int) -> DataFrame:
    """Parse ``line`` once into a struct column, then view its first ``fields`` fields as an array."""
    schema = ", ".join(f"_c{i} STRING" for i in range(fields))
    parsed = df.withColumn("_parsed", F.from_csv(F.col("line"), schema, CSV_OPTIONS))
    return parsed.withColumn(name, F.array(*[F.col(f"_parsed._c{i}") for i in range(fields)])).drop("_parsed", "line")


def _null_tokens(c):
    return F.when(c.isNull() | c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _header_position(name: str) -> Column:
    """Where ``_hdr`` names a patient column, by its own name or else by another; 0 or null if it doesn't."""
    pos = F.array_position(F.col("_hdr"), name)
    for alias in ALIASES.get(name, []):
        pos = F.when(pos > 0, pos).otherwise(F.array_position(F.col("_hdr"), alias))
    return pos


def typed_columns(text_of: Callable[[str], Column]) -> list[Column]:
    """The patient columns in their types, from the text that ``text_of`` gives for each; missing-value tokens are null."""
    out = []
    for name in PATIENT_COLUMNS:
        value = _null_tokens(text_of(name))
        if name in DOUBLE_COLUMNS:
            value = lenient_double(value)
        elif name in LONG_COLUMNS:
            value = lenient_long(value)
        out.append(value.alias(name))
    return out


def ingest_patient_csv(lines: DataFrame) -> DataFrame:
    """Typed patient rows, one per distinct (file_name, line_no) data line; headers may be of any width."""
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    fields = _header_fields(lines.where(F.col("line_no") == 0))
    headers = _with_fields(distinct.where(F.col("line_no") == 0).select("file_name", "line"), "_hdr", fields)
    data = _with_fields(distinct.where(F.col("line_no") > 0).select("file_name", "line_no", "line"), "_f", fields)
    # One header row per file: adaptive execution broadcasts it when its
    # measured size is small, and splits a file holding a large share of the
    # lines when it is not.
    joined = data.join(headers, "file_name", "left")

    def field(name: str) -> Column:
        pos = _header_position(name)
        return F.when(pos > 0, F.element_at(F.col("_f"), pos.cast("int")))

    return joined.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), *typed_columns(field))


def csv_headers(lines: DataFrame) -> DataFrame:
    """Patient columns that each file's header names: file_name, name."""
    top = lines.where(F.col("line_no") == 0).dropDuplicates(["file_name"])
    headers = _with_fields(top.select("file_name", "line"), "_hdr", _header_fields(top))
    named = F.array_compact(F.array(*[F.when(_header_position(c) > 0, F.lit(c)) for c in PATIENT_COLUMNS]))
    return headers.select("file_name", F.explode(named).alias("name"))
