"""Naming conventions, readers and writers for CSV exports."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.sources.files import literal_path

EXPORT_SUFFIX = ".csv"

# Multiline CSV files are not splittable across tasks, so keep part files small.
ROWS_PER_FILE = 1_000_000

# RFC 4180 with timezone-naive microsecond timestamps. Null is an empty field and the empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_CSV_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def list_table_exports(table: str, file_names: Iterable[str]) -> list[str]:
    """Return the file names that match ``*<table>*.csv``, from earliest to latest.

    The order is lexicographic, not chronological: ``users_9.csv`` sorts after ``users_10.csv``.
    """
    return sorted(
        name for name in file_names if table in name and name.endswith(EXPORT_SUFFIX)
    )


def is_export_of(table: Column) -> Column:
    """Return the ``list_table_exports`` filter as a predicate on the ``file_name`` column."""
    return F.col("file_name").contains(table) & F.col("file_name").endswith(
        EXPORT_SUFFIX
    )


def get_latest_export(table: str, file_names: Iterable[str]) -> str | None:
    """Return the last file name from ``list_table_exports``, or None if nothing matches."""
    return max(list_table_exports(table, file_names), default=None)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` losslessly as a folder of CSV part files with headers."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode=mode
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output, failing on malformed data. ``schema`` must match the header's column order."""
    # Spark reads "" as null unless nullValue is overridden, so use a random sentinel that won't occur in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, **_CSV_READ_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(literal_path(path), schema=schema)


def read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read every line of an export, including headers, as ``piece`` (the source file name) and ``line_text``."""
    lines = spark.read.text(literal_path(path), lineSep=line_sep)
    return lines.selectExpr("_metadata.file_name AS piece", "value AS line_text")


def read_multiline_records(
    spark: SparkSession, path: str, line_sep: str, n_fields: int
) -> DataFrame:
    """Read records that may span multiple lines, skipping headers. The output schema matches ``read_lines``."""
    fields = [f"field_{index}" for index in range(n_fields)]
    records = spark.read.csv(
        literal_path(path),
        schema=", ".join(f"{name} string" for name in [*fields, "misfit"]),
        header=True,
        multiLine=True,
        escape='"',
        lineSep=line_sep,
        columnNameOfCorruptRecord="misfit",
    )
    quoted_fields = [
        f"""concat('"', replace(ifnull({name}, ''), '"', '""'), '"')"""
        for name in fields
    ]
    line_text_expr = (
        f"coalesce(misfit, concat_ws(',', {', '.join(quoted_fields)})) AS line_text"
    )
    return records.selectExpr("_metadata.file_name AS piece", line_text_expr)
