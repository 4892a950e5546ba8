"""Test helpers for building small tables and comparing results."""

import itertools
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from perkline.schemas import COLUMN_TYPES, to_ddl
from perkline.sources.files import Journal

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name, records):
    """Build the named Arrow table from dicts. Missing values become null, and timestamps may be ISO strings."""
    columns = {}
    for column, data_type in COLUMN_TYPES[name].items():
        values = [record.get(column) for record in records]
        if data_type == "timestamp_ntz":
            values = [
                datetime.fromisoformat(v) if isinstance(v, str) else v for v in values
            ]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def table(spark, name, records):
    return spark.createDataFrame(
        make_arrow_table(name, records), to_ddl(COLUMN_TYPES[name])
    )


def write_tables(folder, **records):
    """Write every declared table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in COLUMN_TYPES:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_archive_records(exports):
    """Build records for both archive tables from ``{file name: [header, line, ...]}``, with exports one day apart."""
    files, lines = [], []
    for day, (name, (header, *body)) in enumerate(exports.items(), 1):
        files.append(
            dict(file_name=name, exported_at=datetime(2023, 4, day), header_line=header)
        )
        for text in body:
            lines.append(
                dict(line_id=2**33 + 3 * len(lines), file_name=name, line_text=text)
            )
    return {"export_files": files, "export_lines": lines}


def run_sql(folder, sql):
    """Run a DuckDB query against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in COLUMN_TYPES:
            path = Path(f"{folder}/{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result):
    """Collect rows as tuples, sorted in an order that is robust to floating-point rounding errors."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True),
        key=_row_sort_key,
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates. ``expected`` is a table or a list of tuples."""
    expected_rows = (
        sorted(expected, key=_row_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    actual_rows = collect_sorted_rows(actual)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual, folder, sql):
    """Assert that column names, types and rows match the result of the SQL query."""
    result = actual.toArrow()
    expected = run_sql(folder, sql)
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


def assert_matches_frame(actual, expected, tolerance=1e-9):
    """Assert that rows match a pandas DataFrame on the columns of ``actual``, treating pandas NaN as null."""
    expected_table = pa.Table.from_pandas(
        expected[actual.columns], preserve_index=False
    )
    assert_same_rows(actual, expected_table, tolerance)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at_journal_entry(entry_number, after=False):
    """Simulate a crash just before (or ``after``) the given journal append, counting from 1 within this context."""
    original_append = Journal.append
    counter = itertools.count(1)

    def append_or_crash(journal, entry):
        should_crash = next(counter) == entry_number
        if after or not should_crash:
            original_append(journal, entry)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(Journal, "append", append_or_crash):
        yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_executed_plans(spark, action):
    """Call ``action`` and return the physical plans of all the Spark actions it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spark.range(1).count()
    baseline_id = list_executions().last().executionId()
    action()
    execution_ids = range(baseline_id + 1, list_executions().last().executionId() + 1)
    return "\n".join(
        status_store.execution(exec_id).get().physicalPlanDescription()
        for exec_id in execution_ids
    )


def _row_sort_key(row):
    non_float_keys = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return non_float_keys, [f"{round(value, 6) + 0.0:.9g}" for value in floats], floats


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
