"""Tests for storage layers and tables, including crash recovery."""

from datetime import datetime
from types import SimpleNamespace
from unittest import mock

import pytest

from perkline.runtime import (
    new_temp_path,
    materialize,
    releasing_scratch,
    get_shared_folder,
    create_local_dataframe,
    temporary_copy,
)
from perkline.sources import files
from perkline.sources.batch_table import BatchTable
from perkline.sources.gold import PARQUET_NAME, GoldLayer, MissingGoldError
from perkline.sources.silver import IncompleteSilverError, SilverLayer
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    stop_at_journal_entry,
)

SCHEMA = "user_id bigint, cluster_id int"


def segments(spark, *rows):
    return create_local_dataframe(spark, rows, SCHEMA)


def test_materialize_writes_to_shared_folder(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file
    assert new_temp_path(spark, "x") != new_temp_path(spark, "x")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_encoded_folder_names_are_unique_and_path_safe():
    names = [
        files.encode_folder_name(text)
        for text in ("a/b", "a~2f~b", "..", "_a", "sessions_9.csv")
    ]
    assert len(set(names)) == 5 and names[-1] == "sessions_9.csv"
    assert not any("/" in name or name.startswith((".", "_")) for name in names)


def test_silver_is_complete_only_after_seal_until_next_write(spark, tmp_path):
    silver = SilverLayer(spark, str(tmp_path))
    for name in ("users", "sessions", "hotels"):
        silver.write_table(name, spark.range(2))
    assert not silver.is_complete()
    silver.seal(["users", "sessions"], {})
    assert list(silver.read().present()) == ["users", "sessions"]
    silver.write_table("users", spark.range(3))
    with pytest.raises(IncompleteSilverError):
        silver.read()


def test_silver_with_missing_table_is_incomplete(spark, tmp_path):
    silver = SilverLayer(spark, str(tmp_path))
    silver.write_table("users", spark.range(2))
    silver.seal(["users", "sessions"], {})
    assert not silver.is_complete()


def test_gold_is_overwritten_in_both_formats(spark, tmp_path):
    gold = GoldLayer(spark, str(tmp_path))
    with pytest.raises(MissingGoldError):
        gold.read()
    gold.overwrite(segments(spark, (1, 0), (2, 1)))
    gold.overwrite(segments(spark, (3, 2)), csv=False)
    assert (
        collect_sorted_rows(gold.read())
        == collect_sorted_rows(gold.read_csv())
        == [(3, 2)]
    )
    with pytest.raises(MissingGoldError, match="without a model"):
        gold.model()


@pytest.mark.parametrize(
    ("entry", "visible"), [(1, [(1, 0), (2, 0)]), (2, [(1, 0), (2, 1), (3, 1)])]
)
def test_gold_upsert_is_atomic_and_retryable(spark, tmp_path, entry, visible):
    gold = GoldLayer(spark, str(tmp_path))
    changes = segments(spark, (2, 1), (3, 1))
    gold.overwrite(segments(spark, (1, 0), (2, 0)))
    with stop_at_journal_entry(entry), pytest.raises(SimulatedCrash):
        gold.upsert(changes)
    assert collect_sorted_rows(gold.read()) == visible
    merged = [(1, 0), (2, 1), (3, 1)]
    assert (
        collect_sorted_rows(gold.upsert(changes))
        == collect_sorted_rows(gold.read_csv())
        == merged
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / PARQUET_NAME))) == merged
    )


@pytest.mark.parametrize(("entry", "visible"), [(1, [(1, 0)]), (2, [(2, 1)])])
def test_gold_overwrite_is_atomic(spark, tmp_path, entry, visible):
    gold = GoldLayer(spark, str(tmp_path))
    gold.overwrite(segments(spark, (1, 0)))
    with stop_at_journal_entry(entry), pytest.raises(SimulatedCrash):
        gold.overwrite(segments(spark, (2, 1)))
    assert collect_sorted_rows(gold.read()) == visible
    assert (
        collect_sorted_rows(gold.overwrite(segments(spark, (3, 2))))
        == collect_sorted_rows(gold.read_csv())
        == [(3, 2)]
    )


def test_journal_returns_latest_entry_after_each_append(spark, tmp_path):
    journal = files.Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for number in range(20):
        journal.append({"number": number})
        assert journal.latest() == {"number": number}


def test_batch_appends_are_idempotent_and_preserve_duplicate_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id in (0, 0, 1, "june", "june"):
        table.commit(batch_id, segments(spark, (1, 1), (1, 1)))
    assert collect_sorted_rows(table.read()) == [(1, 1)] * 6


def test_upserts_keep_latest_row_and_compact_periodically(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, "user_id", max_versions=3)
    expected = {}
    for batch_id in range(8):
        rows = {batch_id: batch_id, batch_id // 2: None}
        table.commit(batch_id, segments(spark, *rows.items()))
        expected |= rows
        assert_same_rows(table.read(), list(expected.items()))
        assert_same_rows(table.read_last_batch(), list(rows.items()))
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
    assert collect_sorted_rows(
        table.read(segments(spark, (7, 0), (7, 1), (99, 0)))
    ) == [(7, 7)]


def test_uncommitted_batch_is_not_visible(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    with stop_at_journal_entry(1), pytest.raises(SimulatedCrash):
        table.commit("first", segments(spark, (1, 1)))
    assert not table.has("first") and collect_sorted_rows(table.read()) == []
    table.commit("second", segments(spark, (2, 2)))
    assert collect_sorted_rows(table.read()) == [(2, 2)]


def test_scratch_cleanup_deletes_only_tables_created_in_context(spark):
    outer_df = materialize(spark.range(3))
    with releasing_scratch(spark):
        [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert not files.exists(spark, file) and outer_df.count() == 3


def test_temporary_copy_is_deleted_on_exception(spark):
    source_df = materialize(spark.range(3, numPartitions=1))
    with pytest.raises(SimulatedCrash), temporary_copy(source_df) as copy_df:
        [file] = copy_df.inputFiles()
        assert_same_rows(copy_df, source_df)
        raise SimulatedCrash
    assert not files.exists(spark, file) and source_df.count() == 3


def test_published_gold_stays_intact_when_replacement_write_fails(spark, tmp_path):
    gold = GoldLayer(spark, str(tmp_path))
    gold.overwrite(segments(spark, (1, 0)))
    with mock.patch(
        "perkline.sources.gold.write_csv", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        gold.upsert(segments(spark, (2, 1)))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / PARQUET_NAME))) == [
        (1, 0)
    ]
    assert collect_sorted_rows(gold.read()) == [(1, 0), (2, 1)]


def test_sessions_since_prunes_earlier_month_partitions(spark, tmp_path):
    silver = SilverLayer(spark, str(tmp_path))
    session_starts = [
        (datetime(2023, month, day),) for month in (1, 2, 3) for day in (1, 20)
    ]
    silver.write_table(
        "sessions",
        create_local_dataframe(spark, session_starts, "session_start timestamp_ntz"),
    )
    silver.seal(["sessions"], {})
    for file in tmp_path.glob("sessions.parquet/*=2023-01-01/*.parquet"):
        file.write_text("Made unreadable for this test.")
    assert_same_rows(
        silver.sessions_since(datetime(2023, 2, 10)).select("session_start"),
        session_starts[3:],
    )


def test_all_named_batches_are_tracked_with_bounded_journal_entry_size(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    batch_names = ["a/b", "", "long" * 100, "last"]
    for user_id, name in enumerate(batch_names):
        with stop_at_journal_entry(1), pytest.raises(SimulatedCrash):
            table.commit(name, segments(spark, (user_id, 9)))
        assert not table.has(name)
        table.commit(name, segments(spark, (user_id, 0)))
    for name in batch_names:
        table.commit(name, segments(spark, (9, 9)))
    assert_same_rows(table.read(), [(user_id, 0) for user_id in range(4)])
    assert files.Journal(spark, f"{tmp_path}/_journal").latest()["names"] == ["last"]
