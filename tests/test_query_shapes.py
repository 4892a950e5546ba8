"""Tests for each query's output contract: column names, order, types and unique key."""

import tomllib
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from perkline.queries.catalog import all_queries
from tests.support import run_sql
from tests.test_queries_match_sql import QUERY_SQL

EXPECTED_PLAN_SHAPES = tomllib.loads(
    Path(__file__).with_name("query_shapes.toml").read_text()
)


@pytest.mark.parametrize("name", EXPECTED_PLAN_SHAPES)
def test_output_schema_and_key_uniqueness(spark, small_dir, name):
    """Use the reference SQL where available, since other tests verify that the query matches its columns and rows."""
    [query] = (query for query in all_queries() if query.__name__ == name)
    result = (
        run_sql(small_dir, QUERY_SQL[query])
        if query in QUERY_SQL
        else query(spark, small_dir).toArrow()
    )
    schema = from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
    expected = EXPECTED_PLAN_SHAPES[name]
    columns = [[field.name, field.dataType.simpleString()] for field in schema]
    assert columns == [column.split() for column in expected["columns"].split(",")]
    if expected["key"]:
        assert len(result.group_by(expected["key"]).aggregate([])) == len(result) > 0
