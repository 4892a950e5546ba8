"""Single-pass Poisson bootstrap confidence intervals for segment means, without replicating rows.

Each resample assigns every user a Poisson(1) weight (Oza and Russell, AISTATS 2001), derived from a
hash of the seed, user and resample index. Partitions are therefore resampled independently, only
partial sums are shuffled, and the intervals don't depend on partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.literals import double, identifier
from perkline.functions.numbers import clip, stable_mean

N_RESAMPLES = 1000

_DRAW_BATCH_SIZE = 64

# The increment and the two xorshift-multiply stages of the SplitMix64 generator.
_SPLITMIX_STEP = 0x9E3779B97F4A7C15
_SPLITMIX_STAGES = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def bootstrap_mean_intervals(
    segments: DataFrame,
    metrics: Sequence[str],
    confidence_level: float = 0.95,
    n_resamples: int = N_RESAMPLES,
    seed: int = 42,
    key: str = "user_id",
) -> DataFrame:
    """Return the exact mean and its percentile interval (``ci_low``, ``ci_high``) per segment and metric.

    The metrics must have no missing values.
    """
    metrics = list(metrics)
    seeded_df = segments.selectExpr(
        "cluster_id",
        f"xxhash64({seed}L, {identifier(key)}) AS user_seed",
        *(f"double({name}) AS {name}" for name in metrics),
    )
    percentiles_sql = f"array({double((1 - confidence_level) / 2)}, {double((1 + confidence_level) / 2)})"
    ci_bounds = (
        _compute_resampled_sums(seeded_df, metrics, n_resamples)
        .groupBy("cluster_id", "resample")
        .agg(
            *(
                F.expr(f"try_divide(sum({name}), sum(size)) AS {name}")
                for name in metrics
            )
        )
        .groupBy("cluster_id")
        .agg(
            *(
                F.expr(f"percentile({name}, {percentiles_sql}) AS {name}_ends")
                for name in metrics
            )
        )
    )
    observed_stats = seeded_df.groupBy("cluster_id").agg(
        F.expr("count(*) AS n_users"),
        *(
            F.expr(
                f"struct({stable_mean(m)} AS mean, min({m}) AS low, max({m}) AS high) AS {m}"
            )
            for m in metrics
        ),
    )

    def build_interval_sql(name: str) -> str:
        low, high = (
            clip(f"{name}_ends[{i}]", f"{name}.low", f"{name}.high") for i in (0, 1)
        )
        return f"""struct('{name}' AS metric, n_users, {name}.mean AS mean_value,
            {low} AS ci_low, {high} AS ci_high)"""

    intervals_sql = f"inline(array({', '.join(map(build_interval_sql, metrics))}))"
    return observed_stats.join(ci_bounds, "cluster_id").selectExpr(
        "cluster_id", intervals_sql
    )


def _compute_resampled_sums(
    df: DataFrame, metrics: list[str], n_resamples: int
) -> DataFrame:
    """Compute the total weight (``size``) and weighted metric sums per partition, segment and resample."""

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        poisson_lookup = _build_poisson_lookup()
        groups = (group for batch in batches for group in batch.groupby("cluster_id"))
        for cluster_id, cluster_groups in groupby(groups, itemgetter(0)):
            sums = np.zeros((n_resamples, len(metrics) + 1))
            for _, pdf in cluster_groups:
                seeds = pdf["user_seed"].to_numpy()
                values = pdf[metrics].assign(size=1.0).to_numpy()
                for start in range(0, len(pdf), _DRAW_BATCH_SIZE):
                    chunk = slice(start, start + _DRAW_BATCH_SIZE)
                    sums += (
                        poisson_lookup.take(
                            _generate_random_draws(seeds[chunk], n_resamples)
                        ).T
                        @ values[chunk]
                    )
            sums_pdf = pd.DataFrame(sums, columns=[*metrics, "size"])
            yield sums_pdf.assign(cluster_id=cluster_id, resample=sums_pdf.index)

    # Sort by segment so each task holds only one segment's sums in memory at a time.
    sums_schema = ", ".join(f"{name} double" for name in [*metrics, "size"])
    sorted_df = df.sortWithinPartitions("cluster_id")
    return sorted_df.mapInPandas(
        resample_partition, f"{sums_schema}, cluster_id int, resample int"
    )


def _generate_random_draws(seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Generate a row of ``n_draws`` pseudorandom 16-bit integers for each 64-bit seed."""
    increments = (
        np.arange(1, math.ceil(n_draws / 4) + 1, dtype=np.uint64) * _SPLITMIX_STEP
    )
    bits = seeds.astype(np.uint64)[:, None] + increments
    for shift, multiplier in _SPLITMIX_STAGES:
        bits = (bits ^ (bits >> shift)) * multiplier
    return (bits ^ (bits >> 31)).view(np.uint16)[:, :n_draws]


def _build_poisson_lookup() -> np.ndarray:
    """Build an inverse CDF lookup table that maps each 16-bit integer to a Poisson(1) count."""
    cdf = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(float)
