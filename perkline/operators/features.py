"""The behavioural feature table: one row per engaged user, summarising their sessions and bookings.

Every feature is derived from *totals*: additive per-user sums and counts. The batch, incremental,
backfill and streaming jobs all share this definition.

A booking counts once for each session of its trip. To avoid a many-to-many join, bookings are
pre-aggregated per trip, and each session contributes its trip's totals to its user.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.numbers import measured, ratio_or_zero
from perkline.operators.cleaning import clean_stays, fill_missing_with_zero
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule, filter_user_sessions
from perkline.operators.joins import lookup_join
from perkline.operators.quantiles import (
    LOWER_CAP,
    UPPER_CAP,
    Bounds,
    ColumnSummary,
    approx_quantiles,
    clip_columns,
    exact_quantiles,
)
from perkline.runtime import fits_broadcast, run_in_parallel, materialize
from perkline.schemas import TravelTables
from perkline.sources.run_log import report

# The columns of the feature table, in order.
USER_ATTRIBUTES = (
    "user_id",
    "has_children",
    "married",
    "home_airport_lat",
    "home_airport_lon",
)
METRICS = (
    "n_sessions",
    "avg_clicks",
    "total_cancellations",
    "flight_discount",
    "total_flights",
    "hotel_booked",
    "checked_bags",
    "avg_flight_fare",
    "seats",
    "nights",
    "avg_hotel_price",
    "cancellation_rate",
)

# The metrics whose outliers are capped.
CAPPED_METRICS = ("avg_clicks", "avg_flight_fare", "avg_hotel_price", "nights")

# Map each metric to the predicate it counts or the column it averages.
_SESSION_COUNTS = {
    "n_sessions": "session_id IS NOT NULL",
    "total_cancellations": "boolean(cancellation)",
    "total_flights": "boolean(flight_booked)",
    "hotel_booked": "boolean(hotel_booked)",
}
_SESSION_MEANS = {"avg_clicks": "page_clicks", "flight_discount": "flight_discount"}
_FLIGHT_MEANS = {
    "checked_bags": "checked_bags",
    "avg_flight_fare": "base_fare_usd",
    "seats": "seats",
}
_STAY_MEANS = {"nights": "nights", "avg_hotel_price": "hotel_per_room_usd"}


@dataclass(frozen=True)
class FeatureTable:
    """The capped feature table, with pre-capping summary statistics for each capped metric."""

    rows: DataFrame
    spreads: Mapping[str, ColumnSummary]

    @property
    def bounds(self) -> Bounds:
        """The lower and upper bound of each capped metric."""
        return {metric: summary.quantiles for metric, summary in self.spreads.items()}

    @property
    def n_users(self) -> int:
        return self.spreads["avg_clicks"].count


def union_and_sum(
    dfs: Sequence[DataFrame], keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Union DataFrames by name, allowing missing columns, and sum all non-key columns per key."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in union_df.columns
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*sum_exprs)


def aggregate_trip_totals(
    flights: DataFrame | None, hotels: DataFrame | None
) -> DataFrame | None:
    """Aggregate flights and cleaned stays per trip. Return None if both tables are missing."""
    dfs = []
    if flights is not None:
        dfs.append(flights.selectExpr("trip_id", *_sum_and_count_exprs(_FLIGHT_MEANS)))
    if hotels is not None:
        dfs.append(
            clean_stays(hotels).selectExpr(
                "trip_id", *_sum_and_count_exprs(_STAY_MEANS)
            )
        )
    return (
        union_and_sum(dfs, ["trip_id"]).filter("trip_id IS NOT NULL") if dfs else None
    )


def aggregate_session_totals(
    sessions: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Aggregate session clicks, flags and row count (``n_visits``) per key. Also supports streaming input."""
    counts = [
        f"if({condition}, 1L, 0L) AS {name}"
        for name, condition in _SESSION_COUNTS.items()
    ]
    return union_and_sum(
        [
            sessions.selectExpr(
                *keys, "1L AS n_visits", *counts, *_sum_and_count_exprs(_SESSION_MEANS)
            )
        ],
        keys,
    )


def visit_totals(sessions: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Materialize ``aggregate_session_totals`` per key and trip to avoid rescanning the sessions."""
    return materialize(aggregate_session_totals(sessions, [*keys, "trip_id"]))


def compute_booking_contributions(
    visits: DataFrame,
    trip_totals: DataFrame,
    keys: Sequence[str] = ("user_id",),
    broadcast_trips: bool | None = None,
) -> DataFrame:
    """Join each ``visit_totals`` row to its trip's totals and weight them by ``n_visits``."""
    trip_visits = visits.select(*keys, "trip_id", "n_visits").filter(
        "trip_id IS NOT NULL"
    )
    weighted_exprs = [
        f"{name} * n_visits AS {name}"
        for name in trip_totals.columns
        if name != "trip_id"
    ]
    return lookup_join(
        trip_visits, trip_totals, "trip_id", fits=broadcast_trips
    ).selectExpr(*keys, *weighted_exprs)


def aggregate_user_totals(
    sessions: DataFrame,
    trip_totals: DataFrame | None,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Aggregate all given sessions per key, including their bookings if ``trip_totals`` is provided."""
    if trip_totals is None:
        return aggregate_session_totals(sessions, keys)
    tasks = partial(visit_totals, sessions, keys), partial(fits_broadcast, trip_totals)
    visits, broadcast_trips = run_in_parallel(
        sessions.sparkSession, call, tasks
    ).values()
    return union_and_sum(
        [
            visits.drop("trip_id"),
            compute_booking_contributions(visits, trip_totals, keys, broadcast_trips),
        ],
        keys,
    )


def compute_user_metrics(
    totals: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Compute every metric whose input columns are in ``totals``. Means with a zero count are null."""
    available_cols = set(totals.columns)
    metric_exprs = {name: name for name in METRICS if name in available_cols}
    metric_exprs |= {
        name: f"try_divide({name}_sum, {name}_count)"
        for name in METRICS
        if f"{name}_sum" in available_cols
    }
    if "n_sessions" in available_cols:
        metric_exprs["cancellation_rate"] = ratio_or_zero(
            "total_cancellations", "n_sessions"
        )
    return totals.selectExpr(
        *keys,
        *(
            f"{metric_exprs[name]} AS {name}"
            for name in METRICS
            if name in metric_exprs
        ),
    )


def assemble_features(
    users: DataFrame,
    totals: DataFrame,
    rule: CohortRule = CAMPAIGN_RULE,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Join attributes and metrics for engaged users with an account, leaving missing values unfilled."""
    engaged_totals = totals.filter(
        rule.engaged("n_sessions", "total_flights + hotel_booked")
    )
    attributes = users.select(*USER_ATTRIBUTES)
    metrics = compute_user_metrics(engaged_totals, keys)
    # Checking the size of the attributes costs one scan; checking the metrics would compute them twice.
    if fits_broadcast(attributes):
        return F.broadcast(attributes).join(metrics, "user_id")
    return lookup_join(attributes, metrics, "user_id")


def aggregate_period_totals(
    tables: TravelTables, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Aggregate each user's totals over the rule's period."""
    trip_totals = aggregate_trip_totals(tables.flights, tables.hotels)
    return aggregate_user_totals(
        filter_user_sessions(tables.sessions, rule), trip_totals
    )


def build_uncapped_features(
    tables: TravelTables, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Build the feature table without capping outliers. Source and silver tables give the same result."""
    return fill_missing_with_zero(
        assemble_features(tables.users, aggregate_period_totals(tables, rule), rule)
    )


def cap_features(uncapped_df: DataFrame, exact: bool = True) -> FeatureTable:
    """Cap outliers at the 1st and 99th percentiles. The percentiles include non-bookers' zero values."""
    df = materialize(uncapped_df)
    metrics = [metric for metric in CAPPED_METRICS if metric in df.columns]
    compute_quantiles = exact_quantiles if exact else approx_quantiles
    summaries = compute_quantiles(df, metrics, (LOWER_CAP, UPPER_CAP))
    bounds = {metric: summary.quantiles for metric, summary in summaries.items()}
    table = FeatureTable(clip_columns(df, bounds), summaries)
    report(
        df.sparkSession,
        "features",
        {"n_users": table.n_users, "exact": exact, "bounds": bounds},
    )
    return table


def build_features(
    tables: TravelTables, rule: CohortRule = CAMPAIGN_RULE, exact: bool = True
) -> FeatureTable:
    """Build the feature table. Metrics for a missing flights or hotels table are omitted, not zero-filled."""
    return cap_features(build_uncapped_features(tables, rule), exact)


def _sum_and_count_exprs(source_cols: Mapping[str, str]) -> list[str]:
    exprs = []
    for name, column in source_cols.items():
        exprs.append(f"{measured(column)} AS {name}_sum")
        exprs.append(f"if({measured(column)} IS NULL, 0L, 1L) AS {name}_count")
    return exprs
