"""Tune k-means in PCA space: number of clusters, number of initialisations and sample size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from perkline.clustering.kmeans import (
    N_STARTS,
    SEED,
    assign_clusters,
    fit_best_start,
    fit_each_start,
)
from perkline.clustering.points import seeded_uniform
from perkline.clustering.probes import ALLOWED_ERROR, estimate_silhouettes
from perkline.clustering.projection import PCA_COLUMNS
from perkline.functions.literals import double
from perkline.functions.numbers import nearest_centre
from perkline.runtime import create_local_dataframe
from perkline.sources.run_log import report

_CLUSTER_SCHEMA = "cluster_id int, centre_x double, centre_y double, n_users bigint, total_cost double"


def compare_starts(
    projected_df: DataFrame, k: int = 3, n_starts: int = N_STARTS, seed: int = SEED
) -> DataFrame:
    """Return the final clusters for each random initialisation; ``is_best`` flags the lowest-cost run."""
    fits = fit_each_start(projected_df, PCA_COLUMNS, k, n_starts, seed)
    best_start = min(range(n_starts), key=lambda start: fits[start].cost)
    rows = [
        (start + 1, *cluster, start == best_start)
        for start, fit in enumerate(fits)
        for cluster in fit.cluster_rows()
    ]
    return create_local_dataframe(
        projected_df.sparkSession,
        rows,
        f"start_no int, {_CLUSTER_SCHEMA}, is_best boolean",
    )


def compare_cluster_counts(
    projected_df: DataFrame,
    cluster_counts: Sequence[int] = range(2, 9),
    seed: int = SEED,
    allowed_error: float = ALLOWED_ERROR,
) -> DataFrame:
    """Return the best clusters and estimated silhouette score for each k; ``is_chosen`` flags the top-scoring k."""
    fits = fit_best_start(projected_df, PCA_COLUMNS, cluster_counts, seed=seed)
    label_exprs = [
        f"{nearest_centre(PCA_COLUMNS, fit.centres)} AS k{k}" for k, fit in fits.items()
    ]
    estimates = estimate_silhouettes(
        projected_df.selectExpr("*", *label_exprs),
        PCA_COLUMNS,
        [f"k{k}" for k in fits],
        allowed_error,
    )
    report(
        projected_df.sparkSession,
        "silhouettes",
        {name: estimate and estimate._asdict() for name, estimate in estimates.items()},
    )
    scores = {
        k: estimate and estimate.value
        for k, estimate in zip(fits, estimates.values(), strict=True)
    }
    best_k = max(
        (k for k in fits if scores[k] is not None), key=scores.get, default=None
    )
    rows = [
        (k, *cluster, scores[k], k == best_k)
        for k in fits
        for cluster in fits[k].cluster_rows()
    ]
    schema = f"k int, {_CLUSTER_SCHEMA}, overall_silhouette double, is_chosen boolean"
    return create_local_dataframe(projected_df.sparkSession, rows, schema)


def segment_from_sample(
    projected_df: DataFrame,
    k: int = 3,
    fraction: float = 0.1,
    min_sample_size: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Fit k centres on a sample of users, flagged ``in_sample``, then assign every user a ``cluster_id``."""
    sample_fraction = max(fraction, min_sample_size / max(projected_df.count(), 1))
    in_sample_expr = f"{seeded_uniform('user_id', seed + 1)} <= {double(sample_fraction)} AS in_sample"
    flagged_df = projected_df.selectExpr("*", in_sample_expr)
    fits = fit_best_start(flagged_df.filter("in_sample"), PCA_COLUMNS, [k], seed=seed)
    return assign_clusters(flagged_df, PCA_COLUMNS, fits[k].means)
