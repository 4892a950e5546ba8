"""Numeric SQL expressions that handle missing values, empty groups and floating-point error."""

from __future__ import annotations

from collections.abc import Sequence

from perkline.functions.literals import double, identifier

# Relative differences below this threshold can be caused by summation order alone.
ROUNDING_TOLERANCE = 1e-12


def exceeds_tolerance(low: str, high: str) -> str:
    """Check whether ``high`` exceeds ``low`` by more than the relative ``ROUNDING_TOLERANCE``."""
    return f"({high} - {low} > {double(ROUNDING_TOLERANCE)} * least(abs({low}), abs({high})))"


def measured(value: str) -> str:
    """Cast ``value`` to double, replacing NaN with null."""
    return f"nanvl(double({value}), NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio if ``denominator`` is positive, otherwise 0."""
    return f"if({denominator} > 0, {numerator} / {denominator}, 0D)"


def clip(value: str, low: str, high: str) -> str:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def stable_mean(value: str) -> str:
    """Compute a mean that is exact for constant input, so that groups with the same value compare equal."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def squared_distance(columns: Sequence[str], centre: Sequence[float]) -> str:
    """Compute the squared Euclidean distance from the point in ``columns`` to ``centre``."""
    deltas = [
        f"({identifier(name)} - {double(coord)})"
        for name, coord in zip(columns, centre, strict=True)
    ]
    return " + ".join(f"{delta} * {delta}" for delta in deltas)


def _squared_distance_array(
    columns: Sequence[str], centres: Sequence[Sequence[float]]
) -> str:
    return (
        f"array({', '.join(squared_distance(columns, centre) for centre in centres)})"
    )


def nearest_centre(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> str:
    """Return the zero-based index of the nearest centre, breaking ties by lowest index.

    Points with a null coordinate get -1. Keeping the result non-nullable prevents a join on it from
    pushing a null filter down to the scan, which would duplicate the entire model expression.
    """
    distances = _squared_distance_array(columns, centres)
    return f"int(ifnull(array_position({distances}, array_min({distances})), 0) - 1)"


def nearest_centre_distance(
    columns: Sequence[str], centres: Sequence[Sequence[float]]
) -> str:
    """Compute the Euclidean distance to the nearest centre."""
    return f"sqrt(array_min({_squared_distance_array(columns, centres)}))"
