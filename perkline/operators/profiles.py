"""Segment profiling: metric means, chart data, household mix, exemplar users and trip value.

Each report first aggregates users by segment, so the unpartitioned window functions run over a
small number of aggregated rows, never over user-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.clustering.projection import MODEL_INPUTS
from perkline.functions.literals import double
from perkline.functions.numbers import exceeds_tolerance, measured, stable_mean
from perkline.operators.cleaning import clean_stays
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule, get_trip_visits
from perkline.operators.joins import lookup_join, summary_join, with_global_aggregates
from perkline.schemas import NOISE_CLUSTER_ID, TravelTables

# The axes of the radar chart, in order.
RADAR_METRICS = (
    "avg_clicks",
    "avg_flight_fare",
    "avg_hotel_price",
    "nights",
    "checked_bags",
)


def cluster_count(segments: DataFrame) -> DataFrame:
    """Return one row with ``n_clusters`` (excluding noise) and ``n_noise``, the number of noise users."""
    return (
        segments.groupBy("cluster_id")
        .count()
        .selectExpr(
            f"int(count_if(cluster_id != {NOISE_CLUSTER_ID})) AS n_clusters",
            f"ifnull(sum(count) FILTER (WHERE cluster_id = {NOISE_CLUSTER_ID}), 0) AS n_noise",
        )
    )


def cluster_means(
    segments: DataFrame, metrics: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return ``n_users`` and the unweighted mean of each metric per segment. Noise is a separate group."""
    return segments.groupBy("cluster_id").agg(
        F.expr("count(*) AS n_users"), *_mean_exprs(metrics)
    )


def profile_density_clusters(
    points: DataFrame, metrics: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return ``cluster_means`` for a density clustering, plus core user counts and the number of clusters."""
    count_exprs = (F.expr("count(*) AS n_users"), F.expr("count_if(is_core) AS n_core"))
    clusters = points.groupBy("cluster_id").agg(*count_exprs, *_mean_exprs(metrics))
    return with_global_aggregates(
        clusters, f"int(count_if(cluster_id != {NOISE_CLUSTER_ID})) AS n_clusters"
    )


def scale_across_clusters(
    means: DataFrame, metrics: Sequence[str] = RADAR_METRICS
) -> DataFrame:
    """Unpivot ``cluster_means`` and min-max scale each metric to [0, 1] across segments.

    A metric with the same mean in every segment, within tolerance, is scaled to 0.5.
    """
    low, high = (
        f"{agg_func}(mean_value) OVER (PARTITION BY metric)"
        for agg_func in ("min", "max")
    )
    return means.unpivot(
        ["cluster_id", "n_users"], list(metrics), "metric", "mean_value"
    ).selectExpr(
        "*",
        f"if({exceeds_tolerance(low, high)}, (mean_value - {low}) / ({high} - {low}), 0.5D) AS scaled_value",
    )


def build_radar_series(
    means: DataFrame, metrics: Sequence[str] = RADAR_METRICS
) -> DataFrame:
    """Build a radar polygon per ``cluster_means`` row: one point per metric, closed by repeating the first."""
    axis_sql = (
        f"int(array_position(array({', '.join(map(repr, metrics))}), metric)) - 1"
    )
    return (
        scale_across_clusters(means, metrics)
        .selectExpr("*", f"{axis_sql} AS axis")
        .selectExpr(
            "cluster_id",
            f"explode(if(axis = 0, array(0, {len(metrics)}), array(axis))) AS point_index",
            "concat('Cluster ', cluster_id) AS series_label",
            "metric",
            f"2 * pi() * axis / {len(metrics)} AS angle",
            "scaled_value",
        )
    )


def profile_households(segments: DataFrame) -> DataFrame:
    """Return each segment's breakdown by household type, with the ``lift`` over the overall population."""
    groups = segments.groupBy("cluster_id", "has_children", "married").agg(
        F.expr("count(*) AS n_users"),
        F.expr("avg(cancellation_rate) AS cancellation_rate"),
    )
    cluster_share = "n_users / sum(n_users) OVER (PARTITION BY cluster_id)"
    population_share = (
        "sum(n_users) OVER (PARTITION BY has_children, married) / sum(n_users) OVER ()"
    )
    return groups.selectExpr(
        "cluster_id",
        "has_children",
        "married",
        "n_users",
        f"{cluster_share} AS share_of_cluster",
        f"({cluster_share}) / ({population_share}) AS lift",
        "cancellation_rate",
    )


def find_exemplars(segments: DataFrame, per_cluster: int = 10) -> DataFrame:
    """Return the ``per_cluster`` users nearest to each segment's centroid.

    Spark limits each partition to ``per_cluster`` rows per segment before the shuffle.
    """
    centres = segments.groupBy("cluster_id").agg(
        F.expr("avg(pca_x) AS centre_x"), F.expr("avg(pca_y) AS centre_y")
    )
    rank_sql = "row_number() OVER (PARTITION BY cluster_id ORDER BY round(mean_distance, 9), user_id)"
    return (
        summary_join(segments, centres, "cluster_id")
        .selectExpr("*", "hypot(pca_x - centre_x, pca_y - centre_y) AS mean_distance")
        .selectExpr(
            "cluster_id",
            f"{rank_sql} AS exemplar_rank",
            "user_id",
            "mean_distance",
            *MODEL_INPUTS,
        )
        .filter(f"exemplar_rank <= {per_cluster}")
    )


def build_scatter_grid(segments: DataFrame, cell_size: float = 0.25) -> DataFrame:
    """Count users per segment in each grid cell of the PCA plane, for plotting populations of any size."""
    cell_exprs = [
        F.expr(f"int(floor(pca_{axis} / {double(cell_size)})) AS cell_{axis}")
        for axis in "xy"
    ]
    return (
        segments.groupBy(*cell_exprs, "cluster_id")
        .agg(F.expr("count(*) AS n_users"))
        .selectExpr(
            "*",
            "n_users / sum(n_users) OVER (PARTITION BY cell_x, cell_y) AS share_of_cell",
        )
    )


def compute_trip_value(
    segments: DataFrame, tables: TravelTables, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Aggregate trip count and value by segment and cancellation status, counting a trip once per segment.

    A trip is cancelled if any of its sessions is a cancellation. Its value is the mean of its booking rows.
    """
    user_clusters = segments.select("user_id", "cluster_id").distinct()
    visits = get_trip_visits(tables.sessions, rule).select("user_id", "trip_id")
    trip_clusters = (
        lookup_join(visits, user_clusters, "user_id")
        .select("trip_id", "cluster_id")
        .distinct()
    )

    trip_facts = tables.sessions.filter("boolean(cancellation)").selectExpr(
        "trip_id", "true AS cancelled", "double(NULL) AS fare", "double(NULL) AS stay"
    )
    if tables.flights is not None:
        fare_sql = measured("base_fare_usd")
        trip_facts = trip_facts.union(
            tables.flights.selectExpr("trip_id", "false", fare_sql, "NULL")
        )
    if tables.hotels is not None:
        stay_cost_sql = measured("double(nights) * rooms * hotel_per_room_usd")
        trip_facts = trip_facts.union(
            clean_stays(tables.hotels).selectExpr(
                "trip_id", "false", "NULL", stay_cost_sql
            )
        )
    trips = trip_facts.groupBy("trip_id").agg(
        F.expr("bool_or(cancelled) AS cancelled"),
        F.expr("avg(fare) AS fare"),
        F.expr("avg(stay) AS stay"),
    )
    return (
        trip_clusters.join(trips, "trip_id", "left")
        .groupBy("cluster_id", F.expr("ifnull(cancelled, false) AS is_cancelled"))
        .agg(
            F.expr("count(*) AS n_trips"),
            F.expr("sum(ifnull(fare, 0)) AS flight_value_usd"),
            F.expr("sum(ifnull(stay, 0)) AS hotel_value_usd"),
        )
    )


def _mean_exprs(metrics: Sequence[str]) -> list[Column]:
    return [F.expr(f"{stable_mean(metric)} AS {metric}") for metric in metrics]
