"""Data quality checks for archived exports: type inference, timestamp parsing, validation and diffs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.cells import parse_timestamp
from perkline.functions.literals import identifier
from perkline.runtime import run_in_parallel, create_local_dataframe
from perkline.schemas import COLUMN_TYPES, ID_COLUMNS, TABLE_NAMES
from perkline.sources.archive import ExportArchive
from perkline.sources.inference import CELL_COUNTS, INFERRED_TYPE, count_cells
from perkline.sources.records import (
    map_cells_to_columns,
    parse_header,
    write_partitioned_records,
)

# Timestamp columns that determine cohort membership and length of stay.
KEY_TIMESTAMP_COLUMNS = {
    "users": ("sign_up_date",),
    "sessions": ("session_start",),
    "hotels": ("check_in_time", "check_out_time"),
}


def infer_column_types(archive: ExportArchive) -> DataFrame:
    """Infer each export column's type, with counts of the cells that do and don't match each type."""
    header_columns = (
        archive.headers()
        .selectExpr("file_name", "posexplode(fields) AS (at, column_name)")
        .selectExpr("file_name", "at + 1 AS column_position", "column_name")
    )
    cell_counts = count_cells(archive.laid_out_lines(), ["file_name"])
    return (
        header_columns.join(cell_counts, ["file_name", "column_position"], "left")
        .fillna(0, list(CELL_COUNTS))
        .selectExpr(
            *header_columns.columns, f"{INFERRED_TYPE} AS inferred_type", *CELL_COUNTS
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, row, null and distinct counts, minimum, maximum and mean.

    Booleans are treated as 0 and 1. Strings get a separate minimum and maximum, in byte order, and no mean.
    """
    # Union the schema with the value counts so that the columns of an empty table are still profiled.
    schema_rows = [
        (position, name, dtype) for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    schema_df = create_local_dataframe(
        df.sparkSession,
        schema_rows,
        "column_position int, column_name string, stored_type string",
    )
    return (
        _count_values(df)
        .unionByName(schema_df.coalesce(1), allowMissingColumns=True)
        .groupBy("column_position")
        .agg(
            F.expr("max(column_name) AS column_name"),
            F.expr("max(stored_type) AS stored_type"),
            F.expr("ifnull(sum(n_cells), 0) AS n_rows"),
            F.expr(
                "ifnull(sum(n_cells) FILTER (WHERE number IS NULL AND text IS NULL), 0) AS n_null"
            ),
            F.expr("count(number) + count(text) AS n_distinct"),
            F.expr("min(number) AS min_number"),
            F.expr("max(number) AS max_number"),
            F.expr(
                "sum(number * n_cells) / sum(n_cells) FILTER (WHERE number IS NOT NULL) AS mean_number"
            ),
            F.expr("min(text) AS min_text"),
            F.expr("max(text) AS max_text"),
        )
    )


def parse_times(archive: ExportArchive) -> DataFrame:
    """Return the raw text, parsed value and status of each ``KEY_TIMESTAMP_COLUMNS`` cell in the latest exports."""

    def unpivot_timestamps(table: str) -> DataFrame:
        latest = archive.latest(table)
        columns = KEY_TIMESTAMP_COLUMNS[table]
        header_columns = [
            name
            for export in latest.exports
            for name in parse_header(export.header_line)
        ]
        stack_args = ", ".join(f"'{name}', {name}_text" for name in columns)
        return (
            map_cells_to_columns(latest.laid_out_lines(columns), columns)
            .filter("well_formed")
            .selectExpr(
                "line_id",
                f"stack({len(columns)}, {stack_args}) AS (column_name, raw_text)",
            )
            .filter(F.col("column_name").isin(header_columns))
        )

    status_sql = "nvl2(raw_text, nvl2(parsed_time, 'ok', 'unreadable'), 'missing')"
    return (
        reduce(DataFrame.union, map(unpivot_timestamps, KEY_TIMESTAMP_COLUMNS))
        .selectExpr("*", f"{parse_timestamp('raw_text')} AS parsed_time")
        .selectExpr("*", f"{status_sql} AS parse_status")
    )


def validate_latest(archive: ExportArchive, folder: str) -> DataFrame:
    """Validate column types and required IDs in the latest exports, and return the rejected lines.

    Each table's valid and quarantined rows are written to ``folder/<table>``.
    """

    def validate_table(table: str) -> DataFrame:
        records = archive.latest(table).records(table, required=ID_COLUMNS[table])
        rejected = write_partitioned_records(
            records, COLUMN_TYPES[table], f"{folder}/{table}"
        ).quarantined
        return rejected.selectExpr(f"'{table}' AS table_name", "*")

    rejected_by_table = run_in_parallel(
        archive.lines.sparkSession, validate_table, TABLE_NAMES
    )
    return reduce(DataFrame.union, rejected_by_table.values())


def diff_latest(archive: ExportArchive) -> DataFrame:
    """Return the IDs that were added, removed or changed between each table's last two exports.

    Each ID's typed rows are compared as a set, so duplicates and formatting differences are ignored.
    """

    def diff_table(table: str) -> DataFrame:
        latest_exports = archive.latest(table, count=2)
        id_column = ID_COLUMNS[table][0]
        change_type_sql = "CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END"
        return (
            latest_exports.records(table, required=[id_column])
            .filter("reason IS NULL")
            .withColumn(
                "is_new",
                F.col("file_name").isin(sorted(latest_exports.file_names)[-1:]),
            )
            .groupBy(*COLUMN_TYPES[table])
            .agg(
                F.expr("bool_or(NOT is_new) AS in_old"),
                F.expr("bool_or(is_new) AS in_new"),
            )
            .groupBy(id_column)
            .agg(
                F.expr("bool_or(in_old != in_new) AS differs"),
                F.expr("bool_or(in_old) AS in_old"),
                F.expr("bool_or(in_new) AS in_new"),
            )
            .filter("differs")
            .selectExpr(
                f"'{table}' AS table_name",
                f"string({id_column}) AS record_id",
                f"{change_type_sql} AS change_type",
            )
        )

    return reduce(DataFrame.union, map(diff_table, TABLE_NAMES))


def _count_values(df: DataFrame) -> DataFrame:
    """Return the count (``n_cells``) of each distinct ``number`` or ``text`` per ``column_position``, including null.

    A ``count(DISTINCT)`` per column would make Spark copy each full-width row once per column and sort the
    copies. Unpivoting yields one narrow row per cell, and each task holds only the distinct values it sees.
    Values are grouped in their original type because casting to double loses precision for large integers.
    """
    numeric_types = sorted({dtype for _, dtype in df.dtypes} - {"string"})
    numeric_columns = [f"number_{index}" for index in range(len(numeric_types))]
    stack_rows = []
    for position, (name, dtype) in enumerate(df.dtypes, 1):
        fields = [
            identifier(name) if t == dtype else f"CAST(NULL AS {t})"
            for t in ("string", *numeric_types)
        ]
        stack_rows.append(f"{position}, {', '.join(fields)}")
    group_keys = ["column_position", "text", *numeric_columns]
    # Aggregate the number instead of reading it from the grouping key, which normalises -0.0 to 0.0.
    double_casts = (
        ", ".join(f"double({column})" for column in numeric_columns) or "double(NULL)"
    )
    return (
        df.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(group_keys)})"
        )
        .groupBy(*group_keys)
        .agg(
            F.expr(f"min(coalesce({double_casts})) AS number"),
            F.expr("count(*) AS n_cells"),
        )
        .drop(*numeric_columns)
    )
