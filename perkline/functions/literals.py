"""Format Python names and values as Spark SQL identifiers and literals."""

from __future__ import annotations

from datetime import date, datetime


def identifier(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    """Return a string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return a double literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def wall_clock(timestamp: date | datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal, so that comparisons don't depend on the session timezone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
