"""Update per-user totals incrementally, without reprocessing earlier batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from perkline.operators.cleaning import fill_missing_with_zero
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule, filter_user_sessions
from perkline.operators.features import (
    FeatureTable,
    union_and_sum,
    assemble_features,
    compute_booking_contributions,
    cap_features,
    aggregate_session_totals,
    aggregate_trip_totals,
    aggregate_user_totals,
    visit_totals,
)
from perkline.runtime import materialize, create_local_dataframe
from perkline.schemas import COLUMN_TYPES, to_ddl
from perkline.sources.appended_table import AppendOnlyTable
from perkline.sources.batch_table import BatchId, BatchTable


@dataclass(frozen=True)
class IncrementalFeatures:
    """An incrementally maintained feature table covering all session batches processed so far.

    Totals are also stored for users who are not engaged yet, so their earlier sessions count once they qualify.
    """

    totals: BatchTable
    trips: DataFrame | None
    rule: CohortRule

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        flights: DataFrame | None = None,
        hotels: DataFrame | None = None,
        rule: CohortRule = CAMPAIGN_RULE,
    ) -> IncrementalFeatures:
        """Resume from the state in ``folder``. ``flights`` and ``hotels`` must cover all upcoming batches."""
        trips = aggregate_trip_totals(flights, hotels)
        return cls(
            _open_user_totals_table(spark, folder, trips),
            None if trips is None else materialize(trips),
            rule,
        )

    def add(self, batch_id: BatchId, sessions: DataFrame) -> None:
        """Merge a batch of sessions into the stored state. Idempotent per ``batch_id``."""
        if not self.totals.has(batch_id):
            batch_totals = aggregate_user_totals(
                filter_user_sessions(sessions, self.rule), self.trips
            )
            self.totals.commit(
                batch_id, union_and_sum([self.totals.read(sessions), batch_totals])
            )

    def features(self, users: DataFrame) -> FeatureTable:
        """Return the current feature table, capped at bounds computed from the current population."""
        return cap_features(
            fill_missing_with_zero(
                assemble_features(users, self.totals.read(), self.rule)
            )
        )


class IncrementalTotals:
    """Maintains per-user totals in ``users``, allowing sessions and bookings to arrive in any order.

    New visits are joined to all bookings so far, and earlier visits are joined to the new bookings only.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bookings: Sequence[str]
    ) -> None:
        trips = _get_trip_totals(
            {name: _create_empty_table(spark, name) for name in bookings}
        )
        self.users = _open_user_totals_table(spark, f"{folder}/totals", trips)
        self.booking_terms = trips.drop("trip_id").columns if bookings else []
        self._trips = (
            BatchTable(spark, f"{folder}/trips", to_ddl(dict(trips.dtypes)), "trip_id")
            if bookings
            else None
        )
        self._visits = AppendOnlyTable(
            spark, f"{folder}/visits", "user_id bigint, trip_id string, n_visits bigint"
        )

    def add(self, batch_id: int, batch_tables: Mapping[str, DataFrame]) -> None:
        """Update totals for the users affected by a batch's sessions or bookings. Idempotent per ``batch_id``."""
        if self.users.has(batch_id):
            return
        visits = visit_totals(batch_tables["sessions"])
        deltas = [visits.drop("trip_id")]
        if self._trips:
            trip_deltas = materialize(_get_trip_totals(batch_tables))
            self._visits.append(
                batch_id, visits.select("user_id", "trip_id", "n_visits").dropna()
            )
            if not trip_deltas.isEmpty():
                self._trips.commit(
                    batch_id,
                    union_and_sum(
                        [self._trips.read(trip_deltas), trip_deltas], ["trip_id"]
                    ),
                )
                deltas.append(
                    compute_booking_contributions(
                        self._visits.read(before=batch_id), trip_deltas
                    )
                )
            deltas.append(
                compute_booking_contributions(visits, self._trips.read(visits))
            )
        user_deltas = materialize(union_and_sum(deltas))
        self.users.commit(
            batch_id, union_and_sum([self.users.read(user_deltas), user_deltas])
        )


def _create_empty_table(spark: SparkSession, table: str) -> DataFrame:
    return create_local_dataframe(spark, [], to_ddl(COLUMN_TYPES[table]))


def _get_trip_totals(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    return aggregate_trip_totals(tables.get("flights"), tables.get("hotels"))


def _open_user_totals_table(
    spark: SparkSession, folder: str, trips: DataFrame | None
) -> BatchTable:
    column_types = aggregate_session_totals(
        _create_empty_table(spark, "sessions")
    ).dtypes
    column_types += [] if trips is None else trips.drop("trip_id").dtypes
    return BatchTable(spark, folder, to_ddl(dict(column_types)), key="user_id")
