"""Exact and approximate quantiles for large columns, and quantile-based outlier capping.

Spark's exact ``percentile`` collects every distinct value in one task. Instead, a sketch brackets
each target rank, and a counting pass finds the exact value inside the bracket. A bracket with too
many values to collect is sketched again, which shrinks it by a factor of over 300. Two passes suffice
for 30 million values, and four for 10 billion. All columns are processed in the same passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from perkline.functions.literals import double, identifier
from perkline.functions.numbers import clip, measured
from perkline.runtime import coalesce_to_parallelism, get_shuffle_parallelism

LOWER_CAP, UPPER_CAP = 0.01, 0.99

MAX_COLLECTED_VALUES = 100_000

MERGE_FAN_IN = 256
_UNIFORM_PROBABILITIES = (np.arange(4000) + 0.5) / 4000

# Approximate quantiles use a deterministic sketch with a relative rank error of at most 1/3000.
_GUARANTEED_SKETCH = "approx_percentile({value}, array({shares}), 3000)"

# Brackets use a faster, randomised KLL sketch. An unusually large error only costs an extra pass.
_FAST_SKETCH = "kll_sketch_get_quantile_double(kll_sketch_agg_double({value}, 8192), array({shares}))"
_FAST_SKETCH_ERROR = 0.0005

# Bracket half-widths, as fractions of the value count. Small inputs need wider ones to span whole ranks.
_MARGINS = (0.001, 0.01, 0.1, 1.0)

Bounds = Mapping[str, Sequence[float | None]]
_Rank = tuple[str, int]


@dataclass(frozen=True)
class ColumnSummary:
    """Column statistics, ignoring null and NaN. If no values remain, only ``count`` is set."""

    count: int
    minimum: float | None
    maximum: float | None
    quantiles: tuple[float | None, ...]


@dataclass(frozen=True)
class _Bracket:
    """A value range within one column. ``listed`` means it has few enough values to collect."""

    column: str
    low: float
    high: float
    listed: bool


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, ColumnSummary]:
    """Estimate quantiles in a single pass, with a relative rank error of at most 0.05%."""
    requests = [(_column_value_sql(column), probabilities) for column in columns]
    return dict(
        zip(columns, _compute_sketches(df, requests, _GUARANTEED_SKETCH), strict=True)
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_listed: int = MAX_COLLECTED_VALUES,
) -> dict[str, ColumnSummary]:
    """Compute exact quantiles by linear interpolation at position p * (n - 1) of each sorted column."""
    sketch_probabilities = [
        p for probability in probabilities for p in _bracket_probabilities(probability)
    ]
    requests = [(_column_value_sql(column), sketch_probabilities) for column in columns]
    sketches = dict(
        zip(columns, _compute_sketches(df, requests, _FAST_SKETCH), strict=True)
    )

    brackets_by_rank: dict[_Rank, _Bracket] = {}
    for column, sketch in sketches.items():
        estimates = dict(zip(sketch_probabilities, sketch.quantiles, strict=True))
        for probability in probabilities if sketch.count else ():
            bracket = _select_bracket(
                column, probability, sketch.count, estimates, max_listed
            )
            position = probability * (sketch.count - 1)
            brackets_by_rank[column, math.floor(position)] = brackets_by_rank[
                column, math.ceil(position)
            ] = bracket
    values_by_rank = _find_values_at_ranks(df, brackets_by_rank, max_listed)

    def interpolate_quantile(column: str, probability: float) -> float | None:
        if sketches[column].count == 0:
            return None
        position = probability * (sketches[column].count - 1)
        lower = values_by_rank[column, math.floor(position)]
        upper = values_by_rank[column, math.ceil(position)]
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        column: replace(
            sketch,
            quantiles=tuple(interpolate_quantile(column, p) for p in probabilities),
        )
        for column, sketch in sketches.items()
    }


def clip_columns(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Cast each column in ``bounds`` to double and clip it to its lower and upper bound."""
    return df.withColumns(
        {
            column: F.expr(clip(_column_value_sql(column), double(low), double(high)))
            for column, (low, high) in bounds.items()
        }
    )


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    lower: float = LOWER_CAP,
    upper: float = UPPER_CAP,
) -> DataFrame:
    """Cap each column at its own exact quantiles. Missing columns are skipped; no rows are dropped."""
    if lower > upper:
        raise ValueError(
            f"the lower quantile {lower} exceeds the upper quantile {upper}"
        )
    existing_columns = [column for column in columns if column in df.columns]
    summaries = exact_quantiles(df, existing_columns, (lower, upper))
    return clip_columns(
        df, {column: summary.quantiles for column, summary in summaries.items()}
    )


def _column_value_sql(column: str) -> str:
    return measured(identifier(column))


def _compute_sketches(
    df: DataFrame, requests: Sequence[tuple[str, Sequence[float]]], sketch_sql: str
) -> list[ColumnSummary]:
    """Estimate quantiles for each (SQL expression, probabilities) request in a single pass.

    No task merges more than about ``MERGE_FAN_IN`` sketches. If several tasks are needed, each returns
    evenly spaced quantiles, which are weighted by value count and merged on the driver.
    """
    if not all(0 <= p <= 1 for _, probabilities in requests for p in probabilities):
        raise ValueError("quantiles must lie between 0 and 1")
    if not requests:
        return []
    n_groups = math.ceil(get_shuffle_parallelism(df.sparkSession) / MERGE_FAN_IN)
    agg_exprs = []
    for value, probabilities in requests:
        probabilities_sql = ", ".join(
            map(double, probabilities if n_groups == 1 else _UNIFORM_PROBABILITIES)
        )
        estimates_sql = f"if(count({value}) > 0, {sketch_sql.format(value=value, shares=probabilities_sql)}, NULL)"
        agg_sql = f"struct(count({value}), min({value}), max({value}), {estimates_sql}) AS summary_{len(agg_exprs)}"
        agg_exprs.append(F.expr(agg_sql))
    coalesced = coalesce_to_parallelism(df)
    if n_groups == 1:
        groups = coalesced.agg(*agg_exprs)
    else:
        groups = (
            coalesced.withColumn("_group", F.spark_partition_id() % n_groups)
            .groupBy("_group")
            .agg(*agg_exprs)
        )
    summary_rows = groups.drop("_group").collect()
    return [
        _merge_summaries(
            [row[index] for row in summary_rows if row[index][0]],
            probabilities,
            n_groups > 1,
        )
        for index, (_, probabilities) in enumerate(requests)
    ]


def _merge_summaries(
    summaries: Sequence[Row], probabilities: Sequence[float], evenly_spaced: bool
) -> ColumnSummary:
    if not summaries:
        return ColumnSummary(0, None, None, (None,) * len(probabilities))
    counts, minima, maxima, values = zip(*summaries, strict=True)
    estimates = values[0]
    if evenly_spaced:
        weights = np.repeat(counts, len(_UNIFORM_PROBABILITIES))
        quantiles = np.quantile(
            np.ravel(values), probabilities, weights=weights, method="inverted_cdf"
        ).tolist()
        estimates = map({0: min(minima), 1: max(maxima)}.get, probabilities, quantiles)
    return ColumnSummary(sum(counts), min(minima), max(maxima), tuple(estimates))


def _probability_bounds(probability: float, margin: float) -> tuple[float, float]:
    return max(probability - margin, 0.0), min(probability + margin, 1.0)


def _bracket_probabilities(probability: float) -> list[float]:
    """Return ``probability`` and the bounds of every candidate bracket around it."""
    return [
        probability,
        *(
            bound
            for margin in _MARGINS
            for bound in _probability_bounds(probability, margin)
        ),
    ]


def _select_bracket(
    column: str,
    probability: float,
    count: int,
    estimates: Mapping[float, float],
    max_listed: int,
) -> _Bracket:
    """Return the narrowest estimated bracket that contains both ranks adjacent to the target quantile."""
    margin = next(
        (m for m in _MARGINS if (m - _FAST_SKETCH_ERROR) * count >= 2), _MARGINS[-1]
    )
    low, high = _probability_bounds(probability, margin)
    can_collect = (high - low + 2 * _FAST_SKETCH_ERROR) * count <= max_listed
    return _Bracket(column, estimates[low], estimates[high], can_collect)


def _bucket_sql(value: str, low: str, high: str) -> str:
    """Build SQL that assigns buckets 0-4: below ``low``, at ``low``, in between, at ``high``, above ``high``."""
    return f"""CASE WHEN {value} < {low} THEN 0 WHEN {value} = {low} THEN 1
        WHEN {value} < {high} THEN 2 WHEN {value} = {high} THEN 3 ELSE 4
    END"""


def _compute_histograms(
    df: DataFrame, brackets: Iterable[_Bracket]
) -> dict[_Bracket, list[Row]]:
    """Return a histogram of each bracket's column, bucketed by ``_bucket_sql`` and sorted ascending.

    The bracket's bounds get single-value bins, as do the values inside it if ``listed`` is set.
    """
    unique_brackets = list(dict.fromkeys(brackets))
    columns = list(dict.fromkeys(bracket.column for bracket in unique_brackets))
    bracket_structs = ", ".join(
        f"""struct({index} AS bracket, {columns.index(bracket.column)} AS at,
            {double(bracket.low)} AS low, {double(bracket.high)} AS high, {bracket.listed} AS listed)"""
        for index, bracket in enumerate(unique_brackets)
    )
    has_own_bin = "x = low OR x = high OR (listed AND x > low AND x < high)"
    bins = (
        df.selectExpr(f"array({', '.join(map(_column_value_sql, columns))}) AS xs")
        .selectExpr("xs", f"inline(array({bracket_structs}))")
        .selectExpr("*", "xs[at] AS x")
        .filter("x IS NOT NULL")
        .groupBy(
            "bracket",
            F.expr(f"{_bucket_sql('x', 'low', 'high')} AS zone"),
            F.expr(f"if({has_own_bin}, x, NULL) AS value"),
        )
        .agg(F.expr("count(*) AS size"))
        .collect()
    )
    histograms = defaultdict(list)
    for bin_row in sorted(bins, key=lambda row: (row.zone, row.value or 0.0)):
        histograms[unique_brackets[bin_row.bracket]].append(bin_row)
    return histograms


def _locate_rank(histogram: Sequence[Row], rank: int) -> tuple[Row, float]:
    """Return the bin containing ``rank`` and the rank's fractional position within that bin."""
    for bin_row in histogram:
        if rank < bin_row.size:
            return bin_row, (rank + 0.5) / bin_row.size
        rank -= bin_row.size
    raise RuntimeError("the input changed between two passes; materialize it first")


def _find_values_at_ranks(
    df: DataFrame, brackets_by_rank: Mapping[_Rank, _Bracket], max_listed: int
) -> dict[_Rank, float]:
    """Find the value at each rank by narrowing its bracket until the rank falls in a single-value bin."""
    values_by_rank = {}
    while brackets_by_rank:
        histograms = _compute_histograms(df, brackets_by_rank.values())
        unresolved = {}
        for (column, rank), bracket in brackets_by_rank.items():
            bin_row, p = _locate_rank(histograms[bracket], rank)
            if bin_row.value is None:
                bucket = _bucket_sql(
                    _column_value_sql(column), double(bracket.low), double(bracket.high)
                )
                unresolved[column, rank] = (
                    f"if({bucket} = {bin_row.zone}, {_column_value_sql(column)}, NULL)",
                    p,
                )
            else:
                values_by_rank[column, rank] = bin_row.value
        requests = [
            (value_sql, _bracket_probabilities(p))
            for value_sql, p in unresolved.values()
        ]
        sketches = _compute_sketches(df, requests, _FAST_SKETCH)
        brackets_by_rank = {}
        for ((column, rank), (_, p)), sketch in zip(
            unresolved.items(), sketches, strict=True
        ):
            estimates = dict(
                zip(_bracket_probabilities(p), sketch.quantiles, strict=True)
            )
            brackets_by_rank[column, rank] = _select_bracket(
                column, p, sketch.count, estimates, max_listed
            )
    return values_by_rank
