"""Write a patient table as CSV files and read them back.

Fields with a comma, quote or line break are quoted with inner quotes
doubled; null is the empty field and an empty string the quoted empty
field, so reading back with the same options restores every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def plain_number(value: Column) -> Column:
    """A double as decimal text without an exponent, in as few digits as read back to the same value."""
    text = value.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,19)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, numbers in plain decimal notation, and no index column."""
    numbers = {c: plain_number(F.col(c)) for c, kind in df.dtypes if kind == "double"}
    df.withColumns(numbers).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


# Reading: quoted fields may span lines; an unquoted empty field is null and a
# quoted empty field an empty string (the null marker is a text never written).
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
}


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with the given schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
