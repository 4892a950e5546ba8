"""Parse lines of CSV text into typed records, each with a validation result.

The transformations take a DataFrame with a ``line_text`` column and the *layout* of that line's export:
``n_fields``, the number of header fields, and ``positions``, the header index of each requested column.
This allows lines from exports with different headers to be parsed in the same DataFrame.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from perkline.functions.cells import parse_as_type, split_record, null_if_missing

MALFORMED = "malformed"
UNREADABLE = "unreadable"
MISSING_ID = "missing_id"

VALID_LANE = "valid"
QUARANTINE_LANE = "quarantine"
VALIDITY_PARTITION_EXPR = f"if(reason IS NULL, '{VALID_LANE}', '{QUARANTINE_LANE}')"

_LAYOUT_COLUMNS = ("n_fields", "positions")


def parse_header(header_line: str) -> list[str]:
    """Return the column names in a header line."""
    return next(csv.reader([header_line])) or [""]


def with_layout(
    lines_df: DataFrame,
    header_line: str,
    columns: Iterable[str],
    extra_positions: Iterable[int] = (),
) -> DataFrame:
    """Add the layout columns to lines that share one header. Columns missing from it get position -1."""
    header = parse_header(header_line)
    positions = [
        *(header.index(column) if column in header else -1 for column in columns),
        *extra_positions,
    ]
    positions_expr = f"CAST(array({', '.join(map(str, positions))}) AS array<int>)"
    return lines_df.selectExpr(
        "*", f"{len(header)} AS n_fields", f"{positions_expr} AS positions"
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines, then add a ``well_formed`` flag and the ``cells`` array (null if malformed)."""
    non_empty_df = lines_df.filter("line_text != ''")
    split_df = _prevent_filter_pushdown(
        non_empty_df.selectExpr("*", f"{split_record('line_text')} AS cells")
    )
    checked_df = split_df.selectExpr(
        "*", "array_size(cells) <=> n_fields AS well_formed"
    )
    return checked_df.selectExpr(
        *lines_df.columns, "well_formed", "if(well_formed, cells, NULL) AS cells"
    )


def map_cells_to_columns(lines_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the layout columns with ``well_formed`` and one ``<column>_text`` per column, null if missing."""
    text_exprs = [
        f"{null_if_missing(f'get(cells, positions[{index}])')} AS {column}_text"
        for index, column in enumerate(columns)
    ]
    return _prevent_filter_pushdown(
        split_lines(lines_df).selectExpr(
            *_passthrough_columns(lines_df), "well_formed", *text_exprs
        )
    )


def cast_and_validate_records(
    lines_df: DataFrame,
    column_types: Mapping[str, str],
    required: Sequence[str] = (),
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Replace the layout columns with the typed columns and a validation result.

    ``reason`` is null for a valid record. Otherwise it is the first match among ``MALFORMED``
    (invalid quoting, or a field count that differs from the header), ``UNREADABLE`` (a cell cannot be
    parsed as its column's type) and ``MISSING_ID`` (a ``required`` column is null). ``bad_columns``
    lists the columns that failed validation.
    """
    cast_exprs = [
        f"{parse_as_type(f'{name}_text', data_type, time_formats)} AS {name}"
        for name, data_type in column_types.items()
    ]
    unreadable_expr = _matching_names_sql(
        {
            name: f"{name}_text IS NOT NULL AND {name} IS NULL"
            for name, data_type in column_types.items()
            if data_type != "string"
        }
    )
    missing_expr = _matching_names_sql(
        {name: f"well_formed AND {name} IS NULL" for name in required}
    )
    reason_expr = f"""CASE WHEN NOT well_formed THEN '{MALFORMED}'
        WHEN _unreadable IS NOT NULL THEN '{UNREADABLE}'
        WHEN _absent IS NOT NULL THEN '{MISSING_ID}'
    END"""
    output_columns = [*_passthrough_columns(lines_df), *column_types]
    return _prevent_filter_pushdown(
        map_cells_to_columns(lines_df, column_types)
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "*", f"{unreadable_expr} AS _unreadable", f"{missing_expr} AS _absent"
        )
        .selectExpr(
            *output_columns,
            f"{reason_expr} AS reason",
            "coalesce(_unreadable, _absent) AS bad_columns",
        )
    )


@dataclass(frozen=True)
class PartitionedRecords:
    """Typed records stored as a Parquet table, with one ``lane=<name>`` partition per destination."""

    stored: DataFrame
    columns: Sequence[str]

    def lane(self, name: str) -> DataFrame:
        return self.stored.filter(f"lane = '{name}'").drop("lane")

    @property
    def valid(self) -> DataFrame:
        """The typed records that passed validation."""
        return self.lane(VALID_LANE).drop("line_text", "reason", "bad_columns")

    @property
    def quarantined(self) -> DataFrame:
        """The rejected lines, with their raw text and rejection reason."""
        return self.lane(QUARANTINE_LANE).drop(*self.columns)


def with_output_partition(
    records_df: DataFrame, partition_expr: str = VALIDITY_PARTITION_EXPR
) -> DataFrame:
    """Add the ``lane`` partition column. Only rejected lines keep their raw text."""
    other_columns = [name for name in records_df.columns if name != "line_text"]
    raw_text_expr = "if(reason IS NULL, NULL, line_text) AS line_text"
    return records_df.selectExpr(
        *other_columns, raw_text_expr, f"{partition_expr} AS lane"
    )


def write_partitioned_records(
    records_df: DataFrame,
    columns: Iterable[str],
    path: str,
    partition_expr: str = VALIDITY_PARTITION_EXPR,
) -> PartitionedRecords:
    """Overwrite ``path`` with the valid and quarantined records, parsing each line only once."""
    output_df = with_output_partition(records_df, partition_expr)
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="lane")
    stored_df = records_df.sparkSession.read.schema(output_df.schema).parquet(path)
    return PartitionedRecords(stored_df, list(columns))


def _passthrough_columns(lines_df: DataFrame) -> list[str]:
    return [name for name in lines_df.columns if name not in _LAYOUT_COLUMNS]


def _matching_names_sql(conditions: Mapping[str, str]) -> str:
    """Build SQL for the sorted, comma-separated names whose condition is true, or null if none is."""
    name_exprs = [
        f"if({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    ]
    return (
        f"nullif(concat_ws(',', {', '.join(name_exprs)}), '')"
        if name_exprs
        else "string(NULL)"
    )


def _prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Pass rows through a generator expression, which acts as a barrier to predicate pushdown.

    A filter pushed through a projection gets its own copy of every expression it uses, so filtering on
    ``reason`` would split and parse each line dozens of times. The generator also starts a new
    codegen method, which helps because the JVM only JIT-compiles methods below a certain size.
    """
    return df.selectExpr("inline(array(struct(*)))")
