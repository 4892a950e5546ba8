"""Tests for CSV parsing. All fields and lines are synthetic, and many are intentionally malformed."""

from datetime import datetime

import pytest

from perkline.functions.cells import parse_as_type, split_record
from perkline.runtime import create_local_dataframe
from perkline.sources.records import cast_and_validate_records, with_layout

PARSE_CASES = {
    "bigint": {
        "-12": -12,
        "+007.0": 7,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1.5": None,
        "1.00": None,
        "1e3": None,
        " 1": None,
        "1\n": None,
        "١": None,
    },
    "double": {
        "1": 1.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1.5E-2": 0.015,
        "1d": None,
        "0x1p3": None,
        "Infinity": None,
        "1,5": None,
        ".": None,
    },
    "boolean": {
        "TrUe": True,
        "1": True,
        "FALSE": False,
        "0": False,
        "yes": None,
        "1.0": None,
    },
    "timestamp_ntz": {
        "2023-01-04": datetime(2023, 1, 4),
        "2023-01-04T01:02:03.5": datetime(2023, 1, 4, 1, 2, 3, 500000),
        "01/05/2023 10:00": datetime(2023, 1, 5, 10),
        "01/05/2023T10:00Z": datetime(2023, 1, 5, 10),
        "2023-01-03 23:30:00-05:00": datetime(2023, 1, 3, 23, 30),
        "2023-03-12 02:30": datetime(2023, 3, 12, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "2023-02-29": None,
        "13/01/2023": None,
        "2023-1-4": None,
        "2023-01-04Z": None,
        "2023-01-04 24:00": None,
        "2023-01-04 10:00:60": None,
        "2023-01-04 10:00+25:00": None,
        "2023-01-04 10:00:00.1234567": None,
        "today": None,
    },
}

CSV_SPLIT_CASES = {
    "a,, b ,": ["a", "", " b ", ""],
    '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
    '"""",\\': ['"', "\\"],
    '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    '"open,b': None,
    'a"b,c': None,
    '"a"b,c': None,
    ' "a",b': None,
}


def evaluate_expression(spark, texts, expression):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", expression).collect())


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_fields_are_parsed_strictly(spark, kind):
    assert (
        evaluate_expression(spark, PARSE_CASES[kind], parse_as_type("text", kind))
        == PARSE_CASES[kind]
    )


def test_split_record_follows_rfc_4180(spark):
    assert (
        evaluate_expression(spark, CSV_SPLIT_CASES, split_record("text"))
        == CSV_SPLIT_CASES
    )


def test_validation_resolves_columns_by_name_and_reports_first_error(spark):
    column_types = {"id": "bigint", "flag": "boolean", "absent": "double"}
    expected = {
        "true,ignored,1": (1, True, None, None, None),
        '"N/A",,"2"': (2, None, None, None, None),
        "true,1": (None, None, None, "malformed", None),
        "maybe,,x": (None, None, None, "unreadable", "flag,id"),
        "maybe,,NA": (None, None, None, "unreadable", "flag"),
        "0,,null": (None, False, None, "missing_id", "id"),
    }
    lines = create_local_dataframe(
        spark, [(text,) for text in ["", *expected]], "line_text string"
    )
    records = cast_and_validate_records(
        with_layout(lines, "flag,extra,id", column_types), column_types, required=["id"]
    )
    assert {text: tuple(rest) for text, *rest in records.collect()} == expected
