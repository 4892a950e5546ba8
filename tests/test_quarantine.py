"""Tests that each export line is either stored as a typed row or quarantined, never both."""

from perkline.plans.export_checks import validate_latest
from perkline.plans.snapshots import merge_exports
from perkline.sources.archive import ExportArchive
from tests.odd_site import EXPORTS


def read_valid_and_quarantined(spark, output_dir):
    return (
        spark.read.parquet(str(output_dir / f"lane={partition}"))
        for partition in ("valid", "quarantine")
    )


def test_validation_stores_typed_rows_and_raw_rejects(spark, odd_dir, tmp_path):
    validate_latest(ExportArchive.read(spark, odd_dir), str(tmp_path))
    valid, quarantined = read_valid_and_quarantined(spark, tmp_path / "users")
    assert sorted(row.user_id for row in valid.collect()) == [1, 2, 2, 2**63 - 1]
    assert dict(valid.dtypes)["sign_up_date"] == "timestamp_ntz"
    assert sorted(row.line_text for row in quarantined.collect()) == sorted(
        EXPORTS["users_9.csv"][5:]
    )


def test_merge_quarantines_rejected_lines(spark, odd_dir, tmp_path):
    merged = merge_exports(
        ExportArchive.read(spark, odd_dir), "sessions", str(tmp_path)
    )
    clicks = {row.session_id: row.page_clicks for row in merged.collect()}
    assert clicks == {"s1": None, "s2": 4, "s3": 9, "s4": 1, "s10": 5}
    valid, quarantined = read_valid_and_quarantined(
        spark, tmp_path / "exports" / "sessions_9.csv"
    )
    reason_counts = dict(quarantined.groupBy("reason").count().collect())
    assert reason_counts == {"malformed": 5, "unreadable": 2, "missing_id": 2}
    n_lines = sum(line != "" for line in EXPORTS["sessions_9.csv"][1:])
    assert valid.count() + quarantined.count() == n_lines
