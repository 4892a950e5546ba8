"""Tests for column profiling of stored tables."""

import math
import re

import pytest

from perkline.plans.export_checks import profile_columns
from perkline.runtime import materialize, create_local_dataframe
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = "id bigint, fare double, booked boolean, name string"


def collect_column_profiles(spark, rows, schema=SCHEMA):
    return collect_sorted_rows(
        profile_columns(create_local_dataframe(spark, rows, schema))
    )


def test_aggregates_before_sorting_with_fixed_number_of_grouping_keys(spark):
    columns = [
        f"{data_type}(id % {n}) AS {data_type}_{n}"
        for data_type in ("bigint", "string")
        for n in range(1, 31)
    ]
    profiles = profile_columns(materialize(spark.range(100).selectExpr(*columns)))
    plan = get_physical_plan(profiles)
    first_stage = plan.rpartition("Exchange")[2]
    assert "Expand" not in plan and plan.count("FileScan") == 1
    assert "FileScan" in first_stage and "Sort" not in first_stage
    assert (
        len(re.search(r"HashAggregate\(keys=\[(.*?)\]", first_stage)[1].split(", "))
        == 3
    )
    assert [row.n_distinct for row in sorted(profiles.collect())] == [*range(1, 31)] * 2


def test_statistics_skip_nulls_and_mean_includes_duplicates(spark):
    rows = [(1, 0.5, True, "a")] * 3 + [
        (5, None, False, "A"),
        (None, 2.5, None, "a "),
        (None, None, None, None),
    ]
    assert collect_column_profiles(spark, [*rows, (None, None, None, "")]) == [
        (1, "id", "bigint", 7, 3, 2, 1.0, 5.0, 2.0, None, None),
        (2, "fare", "double", 7, 3, 2, 0.5, 2.5, 1.0, None, None),
        (3, "booked", "boolean", 7, 3, 2, 0.0, 1.0, 0.75, None, None),
        (4, "name", "string", 7, 1, 4, None, None, None, "", "a "),
    ]


@pytest.mark.parametrize("n_rows", [0, 2])
def test_profiles_empty_and_all_null_columns(spark, n_rows):
    assert collect_column_profiles(spark, [(None,) * 4] * n_rows) == [
        (position, *column.split(), n_rows, n_rows, 0, *[None] * 5)
        for position, column in enumerate(SCHEMA.split(", "), 1)
    ]


def test_numeric_distinct_counts_use_original_data_types(spark):
    rows = [(2**63 - 1, 0.0, -0.0, math.nan), (2**63 - 2, -0.0, math.inf, math.nan)]
    bigints, zeros, edge_cases, nans = (
        row[5:9]
        for row in collect_column_profiles(
            spark, rows, "a bigint, b double, c double, d double"
        )
    )
    assert bigints == (2, 2.0**63, 2.0**63, 2.0**63) and zeros == (1, 0.0, 0.0, 0.0)
    assert (
        repr(edge_cases) == "(2, -0.0, inf, inf)" and repr(nans) == "(1, nan, nan, nan)"
    )


def test_profiles_string_only_table_with_arbitrary_column_names(spark):
    schema = "text string, column_position string, `a.b'` string"
    assert collect_column_profiles(
        spark, [("é", "1", "x"), ("z", "1", None)], schema
    ) == [
        (1, "text", "string", 2, 0, 2, None, None, None, "z", "é"),
        (2, "column_position", "string", 2, 0, 1, None, None, None, "1", "1"),
        (3, "a.b'", "string", 2, 1, 1, None, None, None, "x", "x"),
    ]
