"""Streaming ingestion of cleaned rows into the typed stays table and the cohort's silver tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.operators.cleaning import STAY_NIGHTS, clean_stays, nan_to_null
from perkline.operators.cohort import (
    CAMPAIGN_RULE,
    CohortRule,
    aggregate_user_activity,
    filter_user_sessions,
)
from perkline.operators.features import union_and_sum
from perkline.operators.joins import lookup_join
from perkline.runtime import run_in_parallel, temporary_copy
from perkline.schemas import COLUMN_TYPES, TravelTables, to_ddl
from perkline.sources.appended_table import AppendOnlyTable
from perkline.sources.archive import ExportArchive
from perkline.sources.batch_table import MAX_VERSIONS, BatchTable
from perkline.sources.records import PartitionedRecords, with_output_partition
from perkline.sources.silver import SilverLayer
from perkline.sources.tables import table_path
from perkline.streaming.runner import append_to_table, for_each_multi_table_batch

_ACTIVITY_SCHEMA = (
    "user_id bigint, n_sessions bigint, n_bookings bigint, newly_engaged boolean"
)

# The key column that determines whether each table's rows are eligible for silver.
_FILTER_KEY_BY_TABLE = {
    "users": "user_id",
    "sessions": "user_id",
    "flights": "trip_id",
    "hotels": "trip_id",
}


def ingest_stays(archive: ExportArchive, folder: str) -> PartitionedRecords:
    """Parse and clean a stream of hotel export lines, appending them to ``folder/stays``.

    Valid and quarantined records are partitions of one file sink, so both get each batch exactly once.
    A line whose export isn't listed yet fails its batch, which is retried on the next run.
    """
    cleaned_df = (
        archive.of("hotels").records("hotels").withColumn("nights", F.expr(STAY_NIGHTS))
    )
    output_df = with_output_partition(
        cleaned_df.filter("reason IS NOT NULL OR nights > 0")
    )
    stored_df = append_to_table(output_df, folder, "stays", partition_by="lane")
    return PartitionedRecords(stored_df, list(COLUMN_TYPES["hotels"]))


def feed_cohort_sessions(
    sessions: DataFrame,
    folder: str,
    rule: CohortRule = CAMPAIGN_RULE,
    compact_every: int = MAX_VERSIONS,
) -> DataFrame:
    """Like ``update_silver_layer``, but update only ``folder/silver/sessions.parquet``."""
    updater = _SilverUpdater(sessions.sparkSession, folder, rule, compact_every)
    updater.catch_up({"sessions": sessions})
    return updater.table("sessions").read()


def update_silver_layer(
    tables: TravelTables,
    folder: str,
    rule: CohortRule = CAMPAIGN_RULE,
    compact_every: int = MAX_VERSIONS,
) -> SilverLayer:
    """Incrementally update ``folder/silver`` from streams of all tables, regardless of arrival order.

    A row is buffered until its user is engaged, or its trip appears in an engaged user's session. Buffers are
    tables rather than streaming state, where one very active user would overload a single task. Emitted rows
    are pruned from them every ``compact_every`` batches. The layer is committed whenever it has caught up.
    """
    spark = tables.sessions.sparkSession
    silver = SilverLayer(spark, f"{folder}/silver")
    silver.break_seal()
    _SilverUpdater(spark, folder, rule, compact_every).catch_up(tables.present())
    silver.seal(list(tables.present()), {"rule": repr(rule)})
    return silver


@dataclass(frozen=True)
class _SilverUpdater:
    spark: SparkSession
    folder: str
    rule: CohortRule
    compact_every: int

    def table(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            table_path(f"{self.folder}/silver", name),
            to_ddl(COLUMN_TYPES[name]),
        )

    def catch_up(self, streams: Mapping[str, DataFrame]) -> None:
        cleaners = {
            "sessions": lambda df: filter_user_sessions(df, self.rule),
            "hotels": clean_stays,
        }
        cleaned_streams = {
            name: nan_to_null(cleaners[name](df) if name in cleaners else df).dropna(
                subset=_FILTER_KEY_BY_TABLE[name]
            )
            for name, df in streams.items()
        }
        for_each_multi_table_batch(cleaned_streams, self.folder, self._take)

    def _take(self, batch_id: int, batch_dfs: dict[str, DataFrame]) -> None:
        """Process one micro-batch. Sessions go first, since they determine eligibility in the other tables."""
        sessions = batch_dfs.pop("sessions")
        engaged_expr = self.rule.engaged("n_sessions", "n_bookings")
        activity_table = self._state("activity", _ACTIVITY_SCHEMA, "user_id")
        counts_df = aggregate_user_activity(sessions, self.rule).selectExpr(
            "user_id",
            "n_sessions",
            "n_flight_bookings + n_hotel_bookings AS n_bookings",
        )
        previous_df = activity_table.read(sessions).selectExpr(
            *counts_df.columns, f"int({engaged_expr}) AS was_engaged"
        )
        newly_engaged_expr = (
            f"{engaged_expr} AND ifnull(was_engaged, 0) = 0 AS newly_engaged"
        )
        activity_table.commit(
            batch_id,
            union_and_sum([previous_df, counts_df]).selectExpr(
                *counts_df.columns, newly_engaged_expr
            ),
        )
        # Every user with a new session was just upserted, so new sessions only need this batch's activity.
        updated_users = activity_table.read_last_batch()
        user_eligibility = activity_table.read().filter(
            engaged_expr
        ), updated_users.filter("newly_engaged")
        appended_df = self._release(
            batch_id,
            "sessions",
            sessions,
            *user_eligibility,
            candidates=updated_users.filter(engaged_expr),
        )
        if not batch_dfs:
            return

        # Each trip is inserted only once, so there are no older versions to rank or prune.
        trips_table = self._state("trips", "trip_id string", prune=lambda df: df)
        trip_ids_df = appended_df.select("trip_id").dropna()
        trips_table.commit(
            batch_id,
            lookup_join(
                trip_ids_df, trips_table.read(), "trip_id", "left_anti"
            ).distinct(),
        )
        eligibility_by_key = {
            "user_id": user_eligibility,
            "trip_id": (trips_table.read(), trips_table.read_last_batch()),
        }
        run_in_parallel(
            self.spark,
            lambda name: self._release(
                batch_id,
                name,
                batch_dfs[name],
                *eligibility_by_key[_FILTER_KEY_BY_TABLE[name]],
            ),
            batch_dfs,
        )

    def _release(
        self,
        batch_id: int,
        name: str,
        batch_df: DataFrame,
        eligible_df: DataFrame,
        newly_eligible_df: DataFrame,
        candidates: DataFrame | None = None,
    ) -> DataFrame:
        """Append and return the new rows of eligible keys and the buffered rows of newly eligible keys.

        A single join splits the new rows into those to append and those to buffer. Pass ``candidates`` to
        restrict that join to a subset of ``eligible_df`` when no other eligible key has a new row.
        """
        join_key = _FILTER_KEY_BY_TABLE[name]
        table = self.table(name)

        def filter_pending(df: DataFrame) -> DataFrame:
            return lookup_join(df, eligible_df.select(join_key), join_key, "left_anti")

        buffer_table = self._state(f"held_{name}", table.schema, prune=filter_pending)
        backfill_df = lookup_join(
            buffer_table.read(),
            newly_eligible_df.select(join_key),
            join_key,
            "left_semi",
        )
        keys_df = (eligible_df if candidates is None else candidates).selectExpr(
            join_key, "true AS _admitted"
        )
        with temporary_copy(
            lookup_join(batch_df, keys_df, join_key, "left")
        ) as flagged_df:
            matched_df = flagged_df.filter("_admitted").drop("_admitted")
            appended_df = table.append(
                batch_id,
                matched_df.unionByName(backfill_df).select(*COLUMN_TYPES[name]),
            )
            buffer_table.commit(
                batch_id, flagged_df.filter("_admitted IS NULL").drop("_admitted")
            )
        return appended_df

    def _state(
        self,
        name: str,
        schema: str,
        key: str | None = None,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, key, self.compact_every, prune
        )
