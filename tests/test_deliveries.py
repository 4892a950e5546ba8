"""Tests for the contents of multi-table micro-batches and the amount of data they scan."""

import re

import pyarrow.parquet as pq

from perkline.schemas import TABLE_NAMES, TravelTables
from perkline.sources.batch_table import BatchTable
from perkline.streaming.ingest import update_silver_layer
from perkline.streaming.runner import for_each_multi_table_batch, read_parquet_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    capture_executed_plans,
    collect_sorted_rows,
)


def make_session(user_id, trip_id=None, session_id="s"):
    return dict(
        session_id=session_id,
        user_id=user_id,
        trip_id=trip_id,
        session_start="2023-02-01",
    )


def make_bookings(*trip_ids):
    """Build booking records usable in either the flights or the hotels table."""
    return [
        dict(
            trip_id=trip_id,
            check_in_time="2023-03-01",
            check_out_time="2023-03-02",
            nights=1,
        )
        for trip_id in trip_ids
    ]


def deliver(spark, folder, batch_id, **tables):
    """Write a new Parquet file for each table and return streaming DataFrames keyed by table name."""
    for name, records in tables.items():
        (folder / name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, records), folder / name / f"{batch_id}.parquet"
        )
    return {
        name: read_parquet_stream(spark, str(folder / name), name) for name in tables
    }


def collect_first_batch(spark, folder, **tables):
    batch_dfs = {}
    for_each_multi_table_batch(
        deliver(spark, folder, 0, **tables),
        str(folder / "state"),
        lambda _, dfs: batch_dfs.update(dfs),
    )
    return batch_dfs


def ingest_batch(
    spark, folder, batch_id, user_ids=(), sessions=(), trip_ids=(), **options
):
    users = [dict(user_id=user_id) for user_id in user_ids]
    bookings = make_bookings(*trip_ids)
    streams = deliver(
        spark,
        folder,
        batch_id,
        users=users,
        sessions=sessions,
        flights=bookings,
        hotels=bookings,
    )
    return update_silver_layer(
        TravelTables(**streams), str(folder / "state"), **options
    ).read()


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_reading_one_table_of_a_batch_does_not_scan_other_tables(spark, tmp_path):
    batch_dfs = collect_first_batch(
        spark, tmp_path, users=[dict(user_id=1)] * 3, flights=[dict(trip_id="t")] * 50
    )
    assert {name: count_scanned_rows(df) for name, df in batch_dfs.items()} == {
        "users": 3,
        "flights": 50,
    }


def test_batch_preserves_null_rows_duplicates_and_empty_tables(spark, tmp_path):
    tables = dict(
        users=[{}, dict(user_id=1), dict(user_id=1)], flights=[{}, {}], hotels=[]
    )
    batch_dfs = collect_first_batch(spark, tmp_path, **tables)
    for name, records in tables.items():
        assert_same_rows(batch_dfs[name], make_arrow_table(name, records))


def test_silver_batch_reads_id_state_once_per_dependent_table(
    spark, tmp_path, no_broadcasts
):
    def run_batch(batch_id):
        ingest_batch(
            spark,
            tmp_path,
            batch_id,
            [batch_id],
            [make_session(batch_id, f"t{batch_id}")] * 2,
            [f"t{batch_id}", "unseen"],
        )

    run_batch(0)
    plans = capture_executed_plans(spark, lambda: run_batch(1)).split(
        "== Physical Plan =="
    )

    def count_plans_reading(table):
        return sum(
            bool(re.search(rf"Location: .*/{table}/version-0+1\b", plan))
            for plan in plans
        )

    # Each state table is read for its own update. Activity also filters users, and trips filter flights and hotels.
    assert (count_plans_reading("activity"), count_plans_reading("trips")) == (2, 3)
    pending_write_plans = [
        plan for plan in plans if re.search(r"Arguments: .*/held_\w+/version", plan)
    ]
    assert len(pending_write_plans) == len(TABLE_NAMES) and not any(
        "Join" in plan for plan in pending_write_plans
    )
    [trips_write_plan] = [
        plan for plan in plans if re.search("Arguments: .*/trips/version", plan)
    ]
    assert "LeftSemi" not in trips_write_plan and "Window" not in trips_write_plan


def test_silver_preserves_counts_of_null_duplicate_and_late_rows(
    spark, tmp_path, no_broadcasts
):
    early_sessions = [
        make_session(1, "a"),
        make_session(1, "a"),
        make_session(2, "b"),
        make_session(3, "c"),
    ]
    late_sessions = [
        make_session(1, "a", session_id=None),
        make_session(3),
        make_session(3, ""),
    ]
    excluded_sessions = [
        make_session(None, "d"),
        make_session(None, "d"),
        make_session(4, "d", session_id=None),
        make_session(4, "d", session_id=None),
    ]
    batches = [
        (
            [3, 3, 4, None],
            early_sessions + excluded_sessions,
            ["b", "c", "c", "d", "A", "", None],
        ),
        ([], [make_session(2)], []),
        ([], [], []),
        ([1, 2], late_sessions, ["a", "a", "b", "a "]),
    ]
    for batch_id, batch in enumerate(batches):
        silver = ingest_batch(spark, tmp_path, batch_id, *batch, compact_every=2)
    assert collect_sorted_rows(silver.users.select("user_id")) == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]
    assert_same_rows(
        silver.sessions,
        make_arrow_table(
            "sessions", [*early_sessions, make_session(2), *late_sessions]
        ),
    )
    for name in ("flights", "hotels"):
        assert_same_rows(
            getattr(silver, name), make_arrow_table(name, make_bookings("", *"aabbcc"))
        )
    # The third batch compacted the state, leaving only user 3 (released after compaction) and user 4 (still pending).
    assert collect_sorted_rows(
        BatchTable(spark, f"{tmp_path}/state/held_sessions", "user_id bigint").read()
    ) == [(3,), (4,), (4,)]
    trips = BatchTable(spark, f"{tmp_path}/state/trips", "trip_id string").read()
    assert collect_sorted_rows(trips) == [("",), ("a",), ("b",), ("c",)]
    assert len({file.rpartition("/")[0] for file in trips.inputFiles()}) == 2
