"""End-to-end tests of the pipeline and its CLI, using directories that persist between runs."""

import json
import shutil
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from perkline.cli import parse_options
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule
from perkline.operators.extraction import SignUpWindow
from perkline.plans.cleansing import ensure_silver
from perkline.plans.pipeline import Pipeline
from perkline.queries import cohort_sql, exports_sql, features_sql, streams_sql
from perkline.queries.catalog import all_queries
from perkline.queries.features import HISTORY_DATES
from perkline.queries.segments import warm_start
from perkline.schemas import COLUMN_TYPES
from perkline.sources.bronze import ExportDialect, MissingExportError
from perkline.sources.gold import GoldLayer, MissingGoldError
from perkline.sources.tables import read_tables
from perkline.streaming.site import SiteStreams
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

GROWING_TABLES = ("sessions", "export_lines")


def perkline(spark, *args):
    options = parse_options([str(arg) for arg in args])
    options.job(spark, options)


def land(landing_dir, source_dir, batch_id):
    """Write half of the sessions and export lines to ``landing_dir``. Batch 0 also writes all other tables in full."""
    for name in COLUMN_TYPES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        if name in GROWING_TABLES or batch_id == 0:
            batch = table[batch_id::2] if name in GROWING_TABLES else table
            pq.write_table(
                batch, landing_dir / f"{name}.parquet" / f"{batch_id}.parquet"
            )


def test_end_to_end_from_extraction_to_perk_refresh(spark, small_dir, tmp_path, capsys):
    bronze_args = ("--bronze", tmp_path / "bronze")
    output_args = ("--output", tmp_path)
    gold = GoldLayer(spark, str(tmp_path / "gold"))
    perkline(spark, "extract", "--source", small_dir, *bronze_args)
    perkline(spark, "run", *bronze_args, *output_args)

    labels = collect_sorted_rows(gold.read().select("user_id", "cluster_id"))
    assert len(gold.read().columns) == 20
    assert_same_rows(gold.read_csv(), gold.read(), tolerance=0)
    [summary] = (
        json.loads(file.read_text()) for file in tmp_path.glob("reports/summary/*.json")
    )
    assert (summary["n_users"], summary["n_clusters"]) == (len(labels), 3)
    assert (
        0 < summary["explained_variance"] < 1
        and 0 < summary["estimated_silhouette"] < 1
    )
    row_counts = {
        path.stem: spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("reports/*.*")
    }
    assert row_counts == dict(
        cluster_means=3, radar_series=18, perk_comparison=15, perk_intervals=15
    )

    perkline(spark, "run", *bronze_args, *output_args, "--warm-start")
    perkline(spark, "perks", *output_args)
    perkline(spark, "refresh", *bronze_args, *output_args, "--since", "2023-07-01")
    assert_same_rows(gold.read_csv().select("user_id", "cluster_id"), labels)
    assert gold.read().filter("perk IS NULL").isEmpty()
    perkline(spark, "report", *output_args)
    assert "No Cancellation Fees" in capsys.readouterr().out


def test_complete_silver_is_reused_without_bronze(spark, small_dir, tmp_path):
    source = read_tables(spark, small_dir)
    first_run_rows = collect_sorted_rows(
        Pipeline(spark, str(tmp_path / "bronze"), str(tmp_path)).run_from_source(source)
    )
    resumed = Pipeline(spark, str(tmp_path / "nothing"), str(tmp_path))
    assert_same_rows(resumed.run_from_source(source), first_run_rows)
    assert not (tmp_path / "nothing").exists()
    with pytest.raises(MissingExportError):
        resumed.run(rebuild_silver=True)
    assert resumed.silver.is_complete()
    assert_same_rows(resumed.gold.read(), first_run_rows)


def test_silver_is_rebuilt_when_cohort_rule_changes(spark, small_dir, tmp_path):
    pipeline = Pipeline(spark, str(tmp_path / "bronze"), str(tmp_path))
    pipeline.extract(read_tables(spark, small_dir))
    later_rule = CohortRule(datetime(2023, 6, 1))
    reuse_flags = []
    for rule in (later_rule, later_rule, CAMPAIGN_RULE):
        tables, reused = ensure_silver(pipeline.bronze, pipeline.silver, rule)
        assert pipeline.silver.details()["cohort_users"] == tables.users.count()
        reuse_flags.append(reused)
    assert reuse_flags == [False, True, False]


def test_run_and_report_fail_without_writing_when_exports_are_missing(spark, tmp_path):
    with pytest.raises(MissingExportError, match=r"\*users\*.csv or \*sessions\*.csv"):
        perkline(spark, "run", "--bronze", tmp_path / "bronze", "--output", tmp_path)
    with pytest.raises(MissingGoldError):
        perkline(spark, "report", "--output", tmp_path)
    assert list(tmp_path.iterdir()) == []


def test_keep_column_propagates_extra_column_from_source_to_silver(
    spark, small_dir, tmp_path
):
    source_dir = tmp_path / "db"
    birthdate_expr = "sign_up_date - INTERVAL 30 YEARS"
    users = read_tables(spark, small_dir).users.selectExpr(
        "*", f"{birthdate_expr} AS birthdate", "1 AS unwanted"
    )
    users.write.parquet(str(source_dir / "users.parquet"))
    for name in ("sessions", "flights", "hotels"):
        shutil.copy(f"{small_dir}/{name}.parquet", source_dir)
    bronze_args = (
        "--bronze",
        tmp_path / "bronze",
        "--keep-column",
        "users.birthdate:timestamp_ntz",
    )
    perkline(spark, "extract", "--source", source_dir, *bronze_args)
    perkline(spark, "run", *bronze_args, "--output", tmp_path)
    silver = spark.read.parquet(str(tmp_path / "silver" / "users.parquet"))
    assert_same_rows(
        silver, users.drop("unwanted").join(silver, "user_id", "left_semi")
    )


@pytest.mark.parametrize(
    ("command", "saved", "sql"),
    [
        (
            ("query", "stay_repair_audit"),
            "queries/stay_repair_audit",
            cohort_sql.STAY_REPAIRS,
        ),
        (
            ("backfill", "--dates", *HISTORY_DATES),
            "feature_history",
            features_sql.FEATURE_HISTORY,
        ),
    ],
    ids=["query", "backfill"],
)
def test_results_are_saved_as_plain_parquet(
    spark, odd_dir, tmp_path, command, saved, sql
):
    perkline(spark, *command, "--source", odd_dir, "--output", tmp_path)
    result = spark.read.parquet(f"{tmp_path}/{saved}.parquet")
    assert_matches_sql(
        result, odd_dir, f"SELECT {', '.join(result.columns)} FROM ({sql})"
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        parse_options(["query", "--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(query.__name__ in help_tokens for query in all_queries())
    assert "end_to_end" in help_tokens and "landed_bronze" not in help_tokens


STREAM_SQL = {
    "stays": exports_sql.EXPORTED_STAYS,
    "cohort_sessions": cohort_sql.COHORT_SESSIONS,
    "session_metrics": features_sql.SESSION_METRICS,
    "daily_activity": streams_sql.DAILY_ACTIVITY,
    "hotel_metrics": streams_sql.STAY_METRICS,
    "session_flights": streams_sql.ATTRIBUTED_FLIGHTS,
}


@pytest.mark.parametrize("name", STREAM_SQL)
def test_stream_resumes_with_new_files_but_rejects_changed_rule(
    spark, odd_dir, tmp_path, name
):
    command = ("stream", name, "--source", tmp_path / "db", "--output", tmp_path)
    land(tmp_path / "db", odd_dir, 0)
    perkline(spark, *command)
    land(tmp_path / "db", odd_dir, 1)
    with pytest.raises(ValueError, match="was begun with"):
        perkline(spark, *command, "--campaign-start", "2023-06-01")
    perkline(spark, *command, "--snapshot")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/snapshots/{name}.parquet"),
        odd_dir,
        STREAM_SQL[name],
    )


def test_segment_stream_keeps_initial_model_across_restarts(spark, odd_dir, tmp_path):
    tables = read_tables(spark, odd_dir)
    gold = GoldLayer(spark, str(tmp_path / "gold"))
    labels = collect_sorted_rows(
        gold.overwrite(*warm_start(tables)).select("user_id", "cluster_id", "pca_x")
    )
    perkline(spark, "score", "--source", odd_dir, "--output", tmp_path)
    for batch_id in (0, 1):
        land(tmp_path / "db", odd_dir, batch_id)
        perkline(
            spark,
            "stream",
            "segments",
            "--source",
            tmp_path / "db",
            "--output",
            tmp_path,
            "--snapshot",
        )
        gold.overwrite(spark.range(1), csv=False)
    for output_name in ("scored_users", "snapshots/segments"):
        scored = spark.read.parquet(f"{tmp_path}/{output_name}.parquet")
        assert_same_rows(scored.select("user_id", "cluster_id", "pca_x"), labels)
    drift = spark.read.parquet(f"{tmp_path}/reports/feature_drift.parquet")
    assert_same_rows(drift.select("mean_shift", "spread_ratio"), [(0.0, 1.0)] * 7)


def run_with_staggered_arrival(landing_dir, source_dir, first_table, run_stream):
    """Run a stream with only ``first_table`` populated, then with all tables, and return the second result."""
    for is_first_run in (True, False):
        for name in COLUMN_TYPES:
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            batch = table if (name == first_table) == is_first_run else table[:0]
            pq.write_table(
                batch, landing_dir / f"{name}.parquet" / f"{is_first_run}.parquet"
            )
        result = run_stream(is_first_run)
    return result


@pytest.mark.parametrize("first", ["sessions", "hotels"])
def test_hotel_metrics_are_independent_of_table_arrival_order(
    spark, odd_dir, tmp_path, first
):
    streams = SiteStreams(spark, str(tmp_path / "db"), str(tmp_path))
    result = run_with_staggered_arrival(
        tmp_path / "db", odd_dir, first, lambda _: streams.hotel_metrics()
    )
    assert_matches_sql(result, odd_dir, streams_sql.STAY_METRICS)


def test_segment_stream_includes_late_arriving_users_and_bookings(
    spark, odd_dir, tmp_path
):
    segments = GoldLayer(spark, str(tmp_path / "gold")).overwrite(
        *warm_start(read_tables(spark, odd_dir))
    )
    streams = SiteStreams(spark, str(tmp_path / "db"), str(tmp_path))
    result = run_with_staggered_arrival(
        tmp_path / "db", odd_dir, "sessions", lambda _: streams.segments()
    )
    assert_same_rows(result.select(*segments.columns), segments)


def test_lines_arriving_before_their_export_is_listed_are_not_lost(
    spark, odd_dir, tmp_path
):
    def run_stream(is_first_run):
        with (
            pytest.raises(StreamingQueryException, match="not listed yet")
            if is_first_run
            else nullcontext()
        ):
            return SiteStreams(spark, str(tmp_path / "db"), str(tmp_path)).stays()

    result = run_with_staggered_arrival(
        tmp_path / "db", odd_dir, "export_lines", run_stream
    )
    assert_matches_sql(result, odd_dir, exports_sql.EXPORTED_STAYS)


def test_silver_is_rebuilt_when_sign_up_window_or_dialect_changes(
    spark, small_dir, tmp_path
):
    pipeline = Pipeline(spark, str(tmp_path / "bronze"), str(tmp_path))
    source = read_tables(spark, small_dir)
    pipeline.run_from_source(source)
    result_2021 = pipeline.run_from_source(
        source, SignUpWindow(datetime(2021, 1, 1), datetime(2021, 12, 31))
    )
    assert collect_sorted_rows(
        result_2021.join(source.users, "user_id")
        .selectExpr("year(sign_up_date)")
        .distinct()
    ) == [(2021,)]
    other_pipeline = replace(
        pipeline, dialect=ExportDialect(time_formats=["dd.MM.yyyy"])
    )
    assert [
        ensure_silver(p.bronze, p.silver)[1]
        for p in (pipeline, other_pipeline, other_pipeline)
    ] == [True, False, True]


def test_keep_all_propagates_undeclared_parquet_columns_to_silver(
    spark, small_dir, tmp_path
):
    source_dir = tmp_path / "db"
    users = read_tables(spark, small_dir).users.selectExpr(
        "*", "date(sign_up_date) AS `born on`", "7 AS reason"
    )
    users.write.parquet(str(source_dir / "users.parquet"))
    for name in ("sessions", "flights", "hotels"):
        shutil.copy(f"{small_dir}/{name}.parquet", source_dir)
    bronze_args = ("--bronze", tmp_path / "bronze", "--keep-all")
    perkline(spark, "extract", "--source", source_dir, *bronze_args)
    perkline(spark, "run", *bronze_args, "--output", tmp_path)
    silver = spark.read.parquet(str(tmp_path / "silver" / "users.parquet"))
    assert silver.dtypes == users.dtypes
    assert_same_rows(silver, users.join(silver, "user_id", "left_semi"))
