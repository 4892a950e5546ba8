"""Campaign reach and retention metrics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime, time

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.literals import identifier
from perkline.functions.numbers import ratio_or_zero
from perkline.operators.cohort import (
    BOOKED,
    CAMPAIGN_RULE,
    CohortRule,
    filter_sessions_in_period,
    filter_user_sessions,
)
from perkline.runtime import coalesce_to_parallelism

CUTOFFS = (date(2022, 10, 1), date(2023, 1, 4), date(2023, 4, 1), date(2023, 7, 1))
SESSION_THRESHOLDS = (2, 4, 8)

# A sketch retains 2**14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_LOG_SIZE = 14


def compute_cohort_sizes(
    users: DataFrame,
    sessions: DataFrame,
    cutoffs: Sequence[date] = CUTOFFS,
    thresholds: Sequence[int] = SESSION_THRESHOLDS,
) -> DataFrame:
    """Count registered cohort users for every start date and session threshold in a single scan."""
    rules = [CohortRule(datetime.combine(cutoff, time())) for cutoff in sorted(cutoffs)]
    agg_exprs, struct_exprs = [], []
    for i, rule in enumerate(rules):
        agg_exprs += [
            F.expr(f"count_if({rule.in_period()}) AS rows_{i}"),
            F.expr(
                f"count_if({rule.in_period()} AND session_id IS NOT NULL) AS sessions_{i}"
            ),
            F.expr(f"count_if({rule.in_period()} AND {BOOKED}) AS bookings_{i}"),
        ]
        for threshold in thresholds:
            is_engaged = CohortRule(min_sessions=threshold).engaged(
                f"sessions_{i}", f"bookings_{i}"
            )
            struct_exprs.append(f"""struct(
                DATE '{rule.start.date()}' AS cutoff,
                {threshold} AS min_sessions,
                count_if(rows_{i} > 0) AS n_active,
                count_if(sessions_{i} >= {threshold}) AS n_returning,
                count_if(bookings_{i} > 0) AS n_bookers,
                count_if({is_engaged}) AS n_cohort,
                ifnull(sum(rows_{i}) FILTER (WHERE {is_engaged}), 0) AS n_cohort_sessions
            )""")
    activity = (
        filter_user_sessions(sessions, rules[0]).groupBy("user_id").agg(*agg_exprs)
    )
    registered_activity = activity.join(users.select("user_id").distinct(), "user_id")
    return registered_activity.selectExpr(
        f"array({', '.join(struct_exprs)}) AS entries"
    ).selectExpr("inline(entries)")


def compute_monthly_retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute monthly active users, bookers and retention for each sign-up month."""
    sign_ups = (
        users.filter("sign_up_date IS NOT NULL AND user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr("trunc(date(min(sign_up_date)), 'month') AS signup_month"))
    )
    monthly_activity = (
        sessions.filter("session_start IS NOT NULL")
        .groupBy(
            "user_id", F.expr("trunc(date(session_start), 'month') AS activity_month")
        )
        .agg(F.expr(f"bool_or({BOOKED}) AS booked"))
    )
    active_counts = (
        monthly_activity.join(sign_ups, "user_id")
        .groupBy("signup_month", "activity_month")
        .agg(F.expr("count(*) AS n_active"), F.expr("count_if(booked) AS n_bookers"))
    )
    cohort_sizes = sign_ups.groupBy("signup_month").agg(F.expr("count(*) AS n_signups"))
    return active_counts.join(cohort_sizes, "signup_month").selectExpr(
        "signup_month",
        "activity_month",
        "n_signups",
        "n_active",
        "n_bookers",
        "n_active / n_signups AS retention",
    )


def estimate_active_users(
    sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Estimate distinct users, bookers and trips per month and for the whole period (``'all'``).

    Theta sketches retain the smallest hashes, so duplicates and row order don't affect them, and the
    monthly sketches merge into the overall one without a second scan.
    """
    id_exprs = {
        "n_users": "user_id",
        "n_bookers": f"if({BOOKED}, user_id, NULL)",
        "n_trips": "trip_id",
    }
    # Hash the values first because sketches ignore empty strings.
    hash_exprs = {
        name: f"nvl2({expr}, xxhash64({expr}), NULL)" for name, expr in id_exprs.items()
    }
    monthly_sketches = (
        coalesce_to_parallelism(filter_sessions_in_period(sessions, rule))
        .groupBy(F.expr("trunc(date(session_start), 'month') AS month"))
        .agg(
            F.expr("count(*) AS n_rows"),
            *(
                F.expr(
                    f"theta_sketch_agg({hash_exprs[name]}, {SKETCH_LOG_SIZE}) AS {name}"
                )
                for name in id_exprs
            ),
        )
        .selectExpr(
            "substring_index(string(month), '-', 2) AS time_span", "n_rows", *id_exprs
        )
    )
    overall_sketches = monthly_sketches.selectExpr(
        "'all' AS time_span",
        "ifnull(sum(n_rows), 0) AS n_rows",
        *(f"theta_union_agg({name}, {SKETCH_LOG_SIZE}) AS {name}" for name in id_exprs),
    )
    estimate_exprs = (f"theta_sketch_estimate({name}) AS {name}" for name in id_exprs)
    return monthly_sketches.union(overall_sketches).selectExpr(
        "time_span", "n_rows", *estimate_exprs
    )


def daily_activity(sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE) -> DataFrame:
    """Aggregate daily sessions, clicks, bookings and cancellations, deduplicating redelivered rows.

    Supports batch and streaming input. Streaming deduplication keeps state for every row seen, so
    it is keyed on a hash of all columns, which is much smaller than the full row.
    """
    hashed_df = filter_sessions_in_period(sessions, rule).selectExpr(
        f"{_row_hash_sql(sessions)} AS digest",
        "date(session_start) AS activity_date",
        "session_id IS NOT NULL AS identified",
        "page_clicks",
        "flight_booked",
        "hotel_booked",
        "cancellation",
    )
    return (
        hashed_df.mapInArrow(_deduplicate_locally, hashed_df.schema)
        .dropDuplicates(["activity_date", "digest"])
        .groupBy("activity_date")
        .agg(
            F.expr("count_if(identified) AS n_sessions"),
            F.expr("ifnull(sum(page_clicks), 0) AS total_clicks"),
            F.expr("count_if(boolean(flight_booked)) AS total_flights"),
            F.expr("count_if(boolean(hotel_booked)) AS hotel_booked"),
            F.expr("count_if(boolean(cancellation)) AS total_cancellations"),
        )
        .selectExpr(
            "*",
            f"{ratio_or_zero('total_cancellations', 'n_sessions')} AS cancellation_rate",
        )
    )


def _row_hash_sql(df: DataFrame) -> str:
    """Return SQL for the SHA-256 hash of a whole row. Adding zero normalises -0.0 to 0.0."""
    fields = [
        (
            f"{identifier(name)} + 0D AS {identifier(name)}"
            if dtype == "double"
            else identifier(name)
        )
        for name, dtype in df.dtypes
    ]
    timestamp_format = "'y-M-d H:m:s.SSSSSS'"
    options = f"map('timestampNTZFormat', {timestamp_format}, 'timestampFormat', {timestamp_format})"
    return f"unhex(sha2(to_json(struct({', '.join(fields)}), {options}), 256))"


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop duplicates within each Arrow batch ahead of streaming deduplication, which shuffles every row."""
    for batch in batches:
        yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
