"""Streaming jobs that maintain aggregates and segments by upserting each batch's changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from perkline.clustering.model import SegmentModel
from perkline.operators.cleaning import fill_missing_with_zero
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule, filter_user_sessions
from perkline.operators.engagement import daily_activity
from perkline.operators.features import (
    USER_ATTRIBUTES,
    assemble_features,
    aggregate_session_totals,
    compute_user_metrics,
)
from perkline.plans.incremental import IncrementalTotals
from perkline.runtime import create_local_dataframe
from perkline.schemas import REQUIRED_TABLES, TravelTables, to_ddl
from perkline.sources.batch_table import BatchTable
from perkline.streaming.runner import for_each_batch, for_each_multi_table_batch


def track_session_metrics(
    sessions: DataFrame, folder: str, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Maintain click, discount, booking and cancellation metrics for every user, engaged or not."""
    metrics_df = compute_user_metrics(
        aggregate_session_totals(filter_user_sessions(sessions, rule))
    )
    return _upsert_updates(metrics_df, folder, "user_id")


def track_daily_activity(
    sessions: DataFrame, folder: str, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Maintain daily activity. Late rows update their event date, and redelivered rows are deduplicated."""
    return _upsert_updates(daily_activity(sessions, rule), folder, "activity_date")


def track_hotel_metrics(
    sessions: DataFrame,
    hotels: DataFrame,
    folder: str,
    rule: CohortRule = CAMPAIGN_RULE,
) -> DataFrame:
    """Maintain each user's mean stay length and room price. ``hotels`` may be static or streaming."""
    totals = IncrementalTotals(sessions.sparkSession, folder, ["hotels"])
    trip_sessions = filter_user_sessions(sessions, rule).filter("trip_id IS NOT NULL")
    for_each_multi_table_batch(
        {"sessions": trip_sessions, "hotels": hotels}, folder, totals.add
    )
    user_totals_df = totals.users.read().selectExpr(
        "user_id", "nights_count AS n_pairs", *totals.booking_terms
    )
    return compute_user_metrics(
        user_totals_df.filter("n_pairs > 0"), ["user_id", "n_pairs"]
    )


def track_segments(
    tables: TravelTables,
    model: SegmentModel,
    folder: str,
    rule: CohortRule = CAMPAIGN_RULE,
) -> DataFrame:
    """Maintain every engaged user's features and segment, scored with a frozen model.

    Sessions must be a stream. The other tables may be static or streaming, and their rows may arrive at any time.
    """
    spark = tables.sessions.sparkSession
    filtered_sessions = filter_user_sessions(tables.sessions, rule)
    sources = replace(
        tables, users=tables.users.select(*USER_ATTRIBUTES), sessions=filtered_sessions
    )
    totals = IncrementalTotals(
        spark,
        folder,
        [name for name in tables.present() if name not in REQUIRED_TABLES],
    )
    accounts_table = BatchTable(
        spark, f"{folder}/accounts", to_ddl(dict(sources.users.dtypes)), key="user_id"
    )

    def score_users(users: DataFrame) -> DataFrame:
        return model.score(
            fill_missing_with_zero(
                assemble_features(
                    accounts_table.read(users), totals.users.read(users), rule
                )
            )
        )

    schema = to_ddl(
        dict(score_users(create_local_dataframe(spark, [], "user_id bigint")).dtypes)
    )
    segments_table = BatchTable(spark, f"{folder}/segments", schema, key="user_id")

    def process_batch(batch_id: int, batch_dfs: dict[str, DataFrame]) -> None:
        totals.add(batch_id, batch_dfs)
        accounts_table.commit(batch_id, batch_dfs["users"])
        changed_user_dfs = (
            table.read_last_batch().select("user_id")
            for table in (totals.users, accounts_table)
        )
        segments_table.commit(batch_id, score_users(DataFrame.union(*changed_user_dfs)))

    for_each_multi_table_batch(sources.present(), folder, process_batch)
    return segments_table.read()


def _upsert_updates(aggregate_df: DataFrame, folder: str, key: str) -> DataFrame:
    """Run a streaming aggregation in update mode, upsert into ``folder/current`` and return that table."""
    table = BatchTable(
        aggregate_df.sparkSession,
        f"{folder}/current",
        to_ddl(dict(aggregate_df.dtypes)),
        key,
    )

    def upsert_batch(batch_id: int, updates_df: DataFrame) -> None:
        if table.has(batch_id):
            # Spark only commits a batch's state when its rows are consumed, so send replays to the noop sink.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_id, updates_df)

    for_each_batch(aggregate_df, folder, upsert_batch, mode="update")
    return table.read()
