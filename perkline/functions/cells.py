"""Strict CSV parsing.

Spark's CSV reader and casts are permissive: they repair malformed quotes, trim cells, and accept
``yes`` as a boolean or ``2023`` as a timestamp. Deciding which lines to quarantine requires an exact
grammar, so each cast here is guarded by a pattern. Cells that don't match are parsed as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from perkline.functions.literals import string

# Strings that represent a missing value in exported data.
NULL_VALUES = ("", "NA", "N/A", "NaN", "NULL", "null", "None")

# One RFC 4180 field. Possessive quantifiers prevent a stack overflow on very long fields.
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER = "[+-]?[0-9]++(?:[.]0)?"
_DECIMAL = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_YEAR = "(?!0000)[0-9]{4}"
_DATE = f"(?:{_YEAR}-[0-9][0-9]-[0-9][0-9]|[0-9][0-9]/[0-9][0-9]/{_YEAR})"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = ":[0-5][0-9](?:[.][0-9]{1,6})?"
_TIME = f"{_DATE}(?:[ T]{_HOUR_MINUTE}(?:{_SECOND})?(?:Z|[+-]{_HOUR_MINUTE})?)?"


def _full_match(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def split_record(line: str) -> str:
    """Split a CSV record into unquoted cells, or return null if its quoting is malformed."""
    fields = f"regexp_extract_all(concat({line}, ','), r'({_FIELD}),', 1)"
    unquoted_field = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {_full_match(line, f"{_FIELD}(?:,{_FIELD})*+")}
        THEN transform({fields}, field -> if(startswith(field, '"'), {unquoted_field}, field))
    END"""


def null_if_missing(cell: str) -> str:
    """Return the cell's text, or null if it is one of ``NULL_VALUES``."""
    null_literals = ", ".join(f"'{value}'" for value in NULL_VALUES)
    return f"if({cell} IN ({null_literals}), NULL, {cell})"


def read_bigint(cell: str) -> str:
    """Parse a signed 64-bit integer, allowing the ``.0`` suffix added by tools that store integers as floats."""
    integer_part = f"substring_index({cell}, '.', 1)"
    return (
        f"if({_full_match(cell, _INTEGER)}, try_cast({integer_part} AS bigint), NULL)"
    )


def read_double(cell: str) -> str:
    """Parse a decimal number with an optional exponent."""
    return f"if({_full_match(cell, _DECIMAL)}, try_cast({cell} AS double), NULL)"


def read_boolean(cell: str) -> str:
    """Parse ``true``/``false`` (case-insensitive) or ``1``/``0`` as a boolean."""
    return f"""CASE
        WHEN {cell} = 'false' THEN false
        WHEN {_full_match(cell, "(?i:true|1)")} THEN true
        WHEN {_full_match(cell, "(?i:false|0)")} THEN false
    END"""


def parse_timestamp(cell: str) -> str:
    """Parse an ISO or MM/dd/yyyy date with an optional time. Any timezone offset is dropped, not applied."""
    reordered_date = f"concat_ws('-', substr({cell}, 7, 4), substr({cell}, 1, 2), substr({cell}, 4, 2))"
    date_part = (
        f"if(substr({cell}, 3, 1) = '/', {reordered_date}, substr({cell}, 1, 10))"
    )
    time_part = f"regexp_extract({cell}, '[ T][0-9:.]+', 0)"
    return f"if({_full_match(cell, _TIME)}, try_cast(concat({date_part}, {time_part}) AS timestamp_ntz), NULL)"


def parse_formatted_timestamp(cell: str, pattern: str) -> str:
    """Parse a timestamp using a Spark datetime pattern with no timezone. Parsing as UTC avoids DST gaps."""
    utc_timestamp = f"try_to_timestamp(concat({cell}, ' Z'), {string(f'{pattern} X')})"
    return f"timestampadd(MICROSECOND, unix_micros({utc_timestamp}), TIMESTAMP_NTZ '1970-01-01')"


def extract_timezone(cell: str) -> str:
    """Return the timezone suffix of a valid timestamp string, or null if it has none."""
    return rf"nullif(regexp_extract({cell}, r'(?:Z|[+-]{_HOUR_MINUTE})\z', 0), '')"


def parse_as_type(cell: str, data_type: str, time_formats: Sequence[str] = ()) -> str:
    """Parse the cell as the Spark type ``data_type``. Timestamps fall back to ``time_formats``."""
    if data_type == "timestamp_ntz":
        parse_exprs = [
            parse_timestamp(cell),
            *(parse_formatted_timestamp(cell, fmt) for fmt in time_formats),
        ]
        return f"coalesce({', '.join(parse_exprs)})"
    parsers = {"bigint": read_bigint, "double": read_double, "boolean": read_boolean}
    return cell if data_type == "string" else parsers[data_type](cell)
