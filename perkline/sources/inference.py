"""Type inference for CSV columns, based on a full scan of their values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.cells import parse_as_type, null_if_missing
from perkline.sources.records import split_lines

# Candidate types for inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "boolean")

CELL_COUNTS = ("n_missing", "n_values", *(f"n_{dtype}" for dtype in INFERRED_TYPES))

# SQL expression over ``CELL_COUNTS``: the first type that fits every value, or null if there are no values.
INFERRED_TYPE = "CASE n_values WHEN 0 THEN NULL {} ELSE 'string' END".format(
    " ".join(f"WHEN n_{dtype} THEN '{dtype}'" for dtype in INFERRED_TYPES)
)


def count_cells(lines: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``CELL_COUNTS`` for well-formed lines, grouped by ``group_keys`` and 1-based ``column_position``."""
    return (
        split_lines(lines)
        .filter("well_formed")
        .selectExpr(*group_keys, "posexplode(cells) AS (at, text)")
        .selectExpr(
            *group_keys,
            "at + 1 AS column_position",
            f"{null_if_missing('text')} AS cell",
        )
        .groupBy(*group_keys, "column_position")
        .agg(
            F.expr("count_if(cell IS NULL) AS n_missing"),
            F.expr("count(cell) AS n_values"),
            *(
                F.expr(f"count({parse_as_type('cell', dtype)}) AS n_{dtype}")
                for dtype in INFERRED_TYPES
            ),
        )
    )


def infer_types(lines: DataFrame, positions: Iterable[int]) -> dict[int, str]:
    """Infer one export's column types at the 0-based ``positions``. Columns with no values default to string."""
    types = dict.fromkeys(positions, "string")
    counts = count_cells(lines).filter((F.col("column_position") - 1).isin(*types))
    return types | dict(
        counts.selectExpr(
            "column_position - 1", f"nvl({INFERRED_TYPE}, 'string')"
        ).collect()
    )


def get_undeclared_column_names(
    header: Sequence[str], declared: Iterable[str]
) -> dict[int, str]:
    """Return unique column names, keyed by position, for header fields not matched to a declared column.

    A field keeps its name, with its 1-based position appended if the name is empty or collides case-insensitively.
    """
    declared = list(declared)
    used_names = {"", *map(str.lower, declared)}
    names = {}
    for index, name in enumerate(header):
        if name not in declared or header.index(name) != index:
            while name.lower() in used_names:
                name = f"{name}_{index + 1}"
            used_names.add(name.lower())
            names[index] = name
    return names
