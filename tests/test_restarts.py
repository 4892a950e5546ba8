"""Tests that stateful jobs produce the same results after crashes, reruns and late-arriving data."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from perkline.operators.cohort import CohortRule
from perkline.operators.features import build_features, build_uncapped_features
from perkline.plans.backfill import backfill_features
from perkline.plans.history import SegmentHistory
from perkline.plans.incremental import IncrementalFeatures
from perkline.plans.refresh import publish_perks, refresh_gold
from perkline.plans.snapshots import merge_exports
from perkline.queries import cohort_sql, exports_sql, features_sql, streams_sql
from perkline.queries.cohort import list_silver_rows
from perkline.queries.segments import create_temp_gold, save_and_reload_model
from perkline.schemas import TABLE_NAMES, TravelTables
from perkline.sources.appended_table import AppendOnlyTable
from perkline.sources.archive import ExportArchive
from perkline.sources.batch_table import BatchTable
from perkline.sources.tables import read_table, read_tables
from perkline.streaming import attribution, ingest, metrics
from perkline.streaming.runner import replay_table, read_parquet_stream
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    stop_at_journal_entry,
)

N_BATCHES = 3


class LandingZone:
    """Landing directories that receive source tables as batches of interleaved rows."""

    def __init__(self, spark, source, folder, *tables):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.tables = tables

    def deliver(self, batch_id):
        for name in self.tables:
            rows = pq.read_table(f"{self.source}/{name}.parquet")
            (self.folder / name).mkdir(exist_ok=True)
            pq.write_table(
                rows[batch_id::N_BATCHES], self.folder / name / f"{batch_id}.parquet"
            )

    def stream(self, name):
        return read_parquet_stream(
            self.spark, str(self.folder / name), name, files_per_batch=1
        )

    def run_with_a_stop(self, job, entry):
        """Run the job after each batch arrives, crashing the second run at the given journal entry."""
        self.deliver(0)
        job()
        self.deliver(1)
        with stop_at_journal_entry(entry), pytest.raises(StreamingQueryException):
            job()
        self.deliver(2)
        return job()


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    return LandingZone(spark, odd_dir, tmp_path, "sessions", "flights", "export_lines")


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.mark.parametrize(
    ("job", "entry", "sql"),
    [
        *(
            (ingest.feed_cohort_sessions, n, cohort_sql.COHORT_SESSIONS)
            for n in (1, 2, 3)
        ),
        (metrics.track_session_metrics, 1, features_sql.SESSION_METRICS),
        (metrics.track_daily_activity, 1, streams_sql.DAILY_ACTIVITY),
    ],
    ids=lambda value: "sql" if isinstance(value, str) else None,
)
def test_session_streams_recover_from_crash(feed, state, job, entry, sql):
    result = feed.run_with_a_stop(lambda: job(feed.stream("sessions"), state), entry)
    assert_matches_sql(result, feed.source, sql)


def test_released_sessions_are_removed_from_held_sessions(spark, feed, state):
    def job():
        return ingest.feed_cohort_sessions(
            feed.stream("sessions"), state, compact_every=1
        )

    assert_matches_sql(
        feed.run_with_a_stop(job, 3), feed.source, cohort_sql.COHORT_SESSIONS
    )
    expected_sql = f"""
    SELECT user_id FROM ({cohort_sql.CAMPAIGN_SESSIONS})
    WHERE user_id NOT IN ({cohort_sql.ENGAGED_IDS})
    """
    held_sessions = BatchTable(spark, f"{state}/held_sessions", "user_id bigint").read()
    assert not held_sessions.isEmpty()
    assert_matches_sql(held_sessions, feed.source, expected_sql)


def test_replaying_committed_stateful_batch_is_idempotent(feed, state):
    def job():
        return metrics.track_session_metrics(feed.stream("sessions"), state)

    for batch_id in range(N_BATCHES):
        feed.deliver(batch_id)
    with stop_at_journal_entry(2, after=True), pytest.raises(StreamingQueryException):
        job()
    assert_matches_sql(job(), feed.source, features_sql.SESSION_METRICS)


def test_trip_skewed_by_later_batch_is_spread_across_files(spark, tmp_path, state):
    hot_key_row = dict(user_id=1, session_start="2023-02-01", trip_id="hot")
    feed = LandingZone(spark, None, tmp_path, "sessions", "flights")
    for batch_id, records in enumerate(
        [([hot_key_row], [hot_key_row] * 2), ([hot_key_row] * 40_000, [])]
    ):
        for name, rows in zip(feed.tables, records, strict=True):
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows), tmp_path / name / f"{batch_id}.parquet"
            )
        attributed_flights = attribution.attribute_flights(
            *map(feed.stream, feed.tables), state
        )
    rows_per_file = [
        n_rows
        for _, n_rows in attributed_flights.groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 80_002 and max(rows_per_file) < 0.3 * sum(
        rows_per_file
    )


@pytest.mark.parametrize("entry", [3, 7])
def test_streamed_silver_recovers_from_crash_and_is_readable_by_batch_jobs(
    spark, odd_dir, tmp_path, state, entry
):
    feed = LandingZone(spark, odd_dir, tmp_path, *TABLE_NAMES)

    def job():
        return ingest.update_silver_layer(
            TravelTables(*map(feed.stream, TABLE_NAMES)), state
        )

    silver = feed.run_with_a_stop(job, entry)
    assert_matches_sql(list_silver_rows(silver.read()), odd_dir, cohort_sql.SILVER_ROWS)
    assert_matches_sql(
        spark.read.parquet(f"{silver.folder}/hotels.parquet"),
        odd_dir,
        cohort_sql.COHORT_STAYS,
    )
    assert_matches_sql(
        build_features(silver.read()).rows, odd_dir, features_sql.USER_FEATURES
    )


def test_append_retry_publishes_already_journaled_batch(spark, state):
    table = AppendOnlyTable(spark, state, "id bigint")
    table.append(0, spark.range(3))
    with stop_at_journal_entry(1, after=True), pytest.raises(SimulatedCrash):
        table.append(1, spark.range(3, 5))
    assert collect_sorted_rows(table.append(1, spark.range(99))) == [(3,), (4,)]
    assert table.read(before=1).count() == 3 and spark.read.parquet(state).count() == 5


def test_batch_replay_does_not_duplicate_attributed_flights(feed, state):
    for batch_id in range(N_BATCHES):
        feed.deliver(batch_id)
        attributed_flights = attribution.attribute_flights(
            feed.stream("sessions"), feed.stream("flights"), state
        )
        # Simulate a crash after the output is written but before the checkpoint commit.
        Path(state, "checkpoint", "commits", str(batch_id)).unlink()
        Path(state, "checkpoint", "commits", f".{batch_id}.crc").unlink(missing_ok=True)
    assert_matches_sql(attributed_flights, feed.source, streams_sql.ATTRIBUTED_FLIGHTS)


def test_hotel_metrics_recover_from_crash(spark, feed, state):
    def job():
        hotels = read_table(spark, feed.source, "hotels")
        return metrics.track_hotel_metrics(feed.stream("sessions"), hotels, state)

    assert_matches_sql(
        feed.run_with_a_stop(job, 1), feed.source, streams_sql.STAY_METRICS
    )


def test_stream_scoring_recovers_from_crash(spark, feed, state):
    tables = read_tables(spark, feed.source)
    model = save_and_reload_model(tables)

    def job():
        return metrics.track_segments(
            replace(tables, sessions=feed.stream("sessions")), model, state
        )

    assert_same_rows(
        feed.run_with_a_stop(job, 2), model.score(build_uncapped_features(tables))
    )


def test_ingests_stays_across_multiple_runs(spark, feed, state):
    archive = ExportArchive.read(spark, feed.source)
    for batch_id in range(N_BATCHES):
        feed.deliver(batch_id)
        stays = ingest.ingest_stays(
            replace(archive, lines=feed.stream("export_lines")), state
        )
    valid_stays = stays.valid.select("line_id", "file_name", *stays.columns)
    assert_matches_sql(valid_stays, feed.source, exports_sql.EXPORTED_STAYS)
    assert collect_sorted_rows(stays.quarantined.select("bad_columns")) == [
        ("check_out_time",)
    ]


def test_replay_table_produces_multiple_micro_batches(spark, small_dir, state):
    metrics.track_session_metrics(replay_table(spark, small_dir, "sessions"), state)
    assert len(list(Path(state, "checkpoint", "commits").glob("[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_incremental_features_apply_each_batch_exactly_once(spark, odd_dir, state):
    tables = read_tables(spark, odd_dir)

    def add_batch(batch_id):
        features = IncrementalFeatures.open(spark, state, tables.flights, tables.hotels)
        features.add(
            f"part-{batch_id}",
            tables.sessions.filter(f"pmod(hash(page_clicks), 3) = {batch_id}"),
        )
        return features

    add_batch(2)
    with stop_at_journal_entry(1), pytest.raises(SimulatedCrash):
        add_batch(0)
    for batch_id in (0, 2, 1):
        features = add_batch(batch_id)
    assert_matches_sql(
        features.features(tables.users).rows, odd_dir, features_sql.USER_FEATURES
    )


def test_merge_exports_resumes_after_crash_and_is_idempotent(spark, small_dir, state):
    archive = ExportArchive.read(spark, small_dir)
    with stop_at_journal_entry(2), pytest.raises(SimulatedCrash):
        merge_exports(archive, "sessions", state)
    merge_exports(archive, "sessions", state)
    rerun_result = merge_exports(archive.only(["sessions_8.csv"]), "sessions", state)
    assert_matches_sql(rerun_result, small_dir, exports_sql.LATEST_SESSIONS)


def test_backfill_overwrites_only_requested_date(spark, odd_dir, state):
    tables, (early_date, late_date) = read_tables(spark, odd_dir), (
        date(2023, 3, 1),
        date(2023, 6, 1),
    )
    expected_late_rows = collect_sorted_rows(
        backfill_features(tables, [early_date, late_date], state).filter(
            f"as_of_date = '{late_date}'"
        )
    )
    for users, n_early_rows in (
        (tables.users.filter("user_id = 119"), 1),
        (tables.users.limit(0), 0),
    ):
        history = backfill_features(replace(tables, users=users), [early_date], state)
        assert history.filter(f"as_of_date = '{early_date}'").count() == n_early_rows
        assert_same_rows(
            history.filter(f"as_of_date = '{late_date}'"), expected_late_rows
        )


def test_gold_refresh_is_idempotent_and_preserves_perks(spark, odd_dir):
    tables = read_tables(spark, odd_dir)
    since = datetime(2023, 6, 1)
    gold = create_temp_gold(tables, CohortRule(end=since))
    perks = collect_sorted_rows(
        publish_perks(gold).select("cluster_id", "perk").distinct()
    )
    refresh_gold(gold, tables, since)
    first_refresh_rows = collect_sorted_rows(gold.read())
    assert refresh_gold(gold, tables, since).filter("outcome = 'inserted'").isEmpty()
    assert_same_rows(gold.read(), first_refresh_rows)
    assert_same_rows(gold.read().select("cluster_id", "perk").distinct(), perks)


def test_segment_history_runs_are_atomic_and_idempotent(spark, odd_dir, state):
    tables = read_tables(spark, odd_dir)
    history = SegmentHistory(spark, state)
    pre_campaign_date = date(2022, 1, 1)
    early_date = date(2023, 3, 1)
    late_date = date(2023, 6, 1)
    history.run(tables, pre_campaign_date)
    assert history.last_run() is None
    history.run(tables, early_date)
    first_snapshot = collect_sorted_rows(history.read())
    with stop_at_journal_entry(3), pytest.raises(SimulatedCrash):
        history.run(tables, late_date)
    assert collect_sorted_rows(history.read()) == first_snapshot
    history.run(tables, late_date)
    second_snapshot = collect_sorted_rows(history.read())
    history.run(tables, late_date)
    assert collect_sorted_rows(history.read()) == second_snapshot != first_snapshot
    assert history.model(early_date) != history.model(late_date)
    with pytest.raises(ValueError, match="already reached"):
        history.run(tables, early_date)
