"""Data quality audits for pipeline assumptions about stay lengths, join keys and duplicates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.numbers import measured
from perkline.operators.cleaning import STAY_NIGHTS, clean_stays
from perkline.operators.cohort import (
    CAMPAIGN_RULE,
    CohortRule,
    get_engaged_user_ids,
    filter_sessions_in_period,
    get_trip_visits,
)
from perkline.operators.features import union_and_sum
from perkline.operators.joins import semi_join, lookup_join
from perkline.runtime import materialize
from perkline.schemas import TravelTables

# Maps each join key and source table to the tables expected to contain matching values.
KEY_COUNTERPARTS = {
    "user_id": {"users": ("sessions",), "sessions": ("users",)},
    "session_id": {"sessions": ()},
    "trip_id": {
        "sessions": ("flights", "hotels"),
        "flights": ("sessions",),
        "hotels": ("sessions",),
    },
}


def audit_stay_repairs(hotels: DataFrame) -> DataFrame:
    """Count the stays that cleaning drops, corrects or leaves unchanged, by check-in month."""
    status_expr = """CASE
        WHEN actual IS NULL THEN 'missing_time'
        WHEN actual < 0 THEN 'reversed'
        WHEN actual = 0 THEN 'same_day'
        WHEN nights IS NULL THEN 'nights_missing'
        WHEN nights != actual THEN 'nights_wrong'
        ELSE 'correct'
    END"""
    return (
        hotels.selectExpr("*", f"{STAY_NIGHTS} AS actual")
        .groupBy(
            F.expr("trunc(date(check_in_time), 'month') AS check_in_month"),
            F.expr(f"{status_expr} AS verdict"),
        )
        .agg(
            F.expr("count(*) AS n_stays"),
            F.expr("ifnull(sum(nights), 0) AS stored_nights"),
            F.expr("ifnull(sum(actual), 0) AS actual_nights"),
        )
    )


def audit_key_integrity(tables: TravelTables) -> DataFrame:
    """Report nulls, duplicates, skew and unmatched rows for each join key.

    Tables that share a key are unioned and counted in a single aggregation to avoid joins.
    """
    available_tables, reports = tables.present(), []
    for key, related_tables in KEY_COUNTERPARTS.items():
        table_names = [name for name in related_tables if name in available_tables]
        counts = union_and_sum(
            [
                available_tables[name].selectExpr(key, f"1L AS {name}")
                for name in table_names
            ],
            [key],
        )
        stats_exprs = [
            _key_stats_sql(
                key,
                name,
                [other for other in related_tables[name] if other in available_tables],
            )
            for name in table_names
        ]
        summary = counts.selectExpr(f"array({', '.join(stats_exprs)}) AS entries")
        reports.append(summary.selectExpr("inline(entries)"))
    return reduce(DataFrame.union, reports)


def audit_fare_fanout(
    sessions: DataFrame, flights: DataFrame, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Compute each engaged user's mean fare per session-booking pair, per trip, and per uncancelled trip."""
    fare = measured("base_fare_usd")
    bookings = flights.selectExpr(
        "trip_id",
        "1L AS n_rows",
        f"{fare} AS fare_sum",
        f"if({fare} IS NULL, 0L, 1L) AS n_fares",
    )
    cancellations = sessions.filter("boolean(cancellation)").selectExpr(
        "trip_id", "1L AS n_cancelled"
    )
    trips = union_and_sum([bookings, cancellations], ["trip_id"]).filter("n_rows > 0")
    visits = get_trip_visits(sessions, rule).select("user_id", "trip_id")
    user_fares = (
        lookup_join(visits, trips, "trip_id")
        .groupBy("user_id", *trips.columns)
        .count()
        .selectExpr(
            "*",
            "try_divide(fare_sum, n_fares) AS trip_fare",
            "n_cancelled IS NULL AS kept",
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(count * n_rows) AS n_pairs"),
            F.expr(
                "try_divide(sum(count * fare_sum), sum(count * n_fares)) AS pair_mean_fare"
            ),
            F.expr("count(*) AS n_trips"),
            F.expr("avg(trip_fare) AS trip_mean_fare"),
            F.expr("count_if(kept) AS n_kept_trips"),
            F.expr("avg(trip_fare) FILTER (WHERE kept) AS kept_mean_fare"),
        )
    )
    return user_fares.join(get_engaged_user_ids(sessions, rule), "user_id")


def count_rows_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named DataFrame as ``stage`` and ``n_rows``."""
    counts = [
        df.selectExpr(f"'{name}' AS stage", "count(*) AS n_rows")
        for name, df in stages.items()
    ]
    return reduce(DataFrame.union, counts)


def build_pipeline_stages(
    tables: TravelTables, rule: CohortRule = CAMPAIGN_RULE
) -> dict[str, DataFrame]:
    """Return a DataFrame for each stage up to the feature table, with derived stages pruned to key columns."""
    required_cols = (
        "user_id",
        "trip_id",
        "session_id",
        "session_start",
        "flight_booked",
        "hotel_booked",
    )
    in_period = materialize(
        filter_sessions_in_period(tables.sessions, rule).select(*required_cols)
    )
    cohort = materialize(get_engaged_user_ids(in_period, rule))
    cohort_sessions = materialize(
        lookup_join(
            in_period.select("user_id", "trip_id"), cohort, "user_id", "left_semi"
        )
    )
    cohort_users = lookup_join(
        tables.users.select("user_id"), cohort, "user_id", "left_semi"
    )
    stages = tables.present() | {
        "sessions_in_period": in_period,
        "cohort_sessions": cohort_sessions,
        "cohort_users": cohort_users,
        "user_features": cohort_users,
    }
    if tables.flights is not None:
        stages["cohort_flights"] = semi_join(
            tables.flights.select("trip_id"), cohort_sessions, "trip_id"
        )
    if tables.hotels is not None:
        stages["clean_stays"] = clean_stays(tables.hotels).select("trip_id")
        stages["cohort_hotels"] = semi_join(
            stages["clean_stays"], cohort_sessions, "trip_id"
        )
    return stages


def _key_stats_sql(key: str, table: str, related_tables: list[str]) -> str:
    """Build SQL that aggregates key statistics from per-table key counts (null where a table lacks the key)."""
    key_not_null = f"{key} IS NOT NULL"
    is_unmatched = " AND ".join(
        [key_not_null, *(f"{other} IS NULL" for other in related_tables)]
    )
    n_unmatched = f"ifnull(sum({table}) FILTER (WHERE {is_unmatched}), 0)"
    return f"""struct(
        '{table}.{key}' AS key_column,
        ifnull(sum({table}), 0) AS n_rows,
        ifnull(sum({table}) FILTER (WHERE NOT {key_not_null}), 0) AS n_null,
        count({table}) FILTER (WHERE {key_not_null}) AS n_distinct,
        count_if({key_not_null} AND {table} > 1) AS n_repeated,
        ifnull(max({table}) FILTER (WHERE {key_not_null}), 0) AS max_rows,
        {n_unmatched if related_tables else "bigint(NULL)"} AS n_unmatched
    )"""
