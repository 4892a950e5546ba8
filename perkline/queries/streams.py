"""Streaming queries that replay source tables in micro-batches and return their sink table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from perkline.clustering.projection import PCA_COLUMNS
from perkline.operators.cohort import CohortRule
from perkline.queries.cohort import list_silver_rows
from perkline.queries.segments import MID_CAMPAIGN, save_and_reload_model
from perkline.runtime import new_temp_path, run_in_parallel
from perkline.schemas import TravelTables
from perkline.sources.archive import ExportArchive
from perkline.sources.tables import read_table, read_tables
from perkline.streaming import attribution, ingest, metrics
from perkline.streaming.runner import replay_table


def stream_bronze_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a stream of hotel export lines: append typed, cleaned stays and quarantine invalid lines."""
    lines = replay_table(spark, sf_dir, "export_lines")
    archive = replace(ExportArchive.read(spark, sf_dir), lines=lines)
    stays = ingest.ingest_stays(archive, new_temp_path(spark, "stays"))
    return stays.valid.select("line_id", "file_name", *stays.columns)


def stream_cohort_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream sessions into silver, buffering each user's sessions until the user returns or books."""
    sessions = replay_table(spark, sf_dir, "sessions")
    return ingest.feed_cohort_sessions(sessions, new_temp_path(spark, "cohort"))


def stream_silver_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the silver layer from four streams arriving in any order, then list its rows with a batch read."""
    streams = run_in_parallel(
        spark,
        lambda name: replay_table(spark, sf_dir, name),
        read_tables(spark, sf_dir).present(),
    )
    return list_silver_rows(
        ingest.update_silver_layer(
            TravelTables(**streams), new_temp_path(spark, "live-silver")
        ).read()
    )


def stream_session_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each user's click, discount, booking and cancellation metrics from the session stream."""
    sessions = replay_table(spark, sf_dir, "sessions")
    return metrics.track_session_metrics(
        sessions, new_temp_path(spark, "session-metrics")
    )


def stream_session_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute flights to users by joining the session and flight streams, regardless of arrival order."""
    table_names = ("sessions", "flights")
    sessions, flights = run_in_parallel(
        spark, lambda name: replay_table(spark, sf_dir, name), table_names
    ).values()
    return attribution.attribute_flights(
        sessions, flights, new_temp_path(spark, "session-flights")
    )


def stream_hotel_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each user's mean stay length and room price by joining the session stream to cleaned stays."""
    sessions = replay_table(spark, sf_dir, "sessions")
    hotels = read_table(spark, sf_dir, "hotels")
    return metrics.track_hotel_metrics(
        sessions, hotels, new_temp_path(spark, "hotel-metrics")
    )


def stream_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily sessions, bookings and cancellations from a stream with late and duplicate rows."""
    sessions = replay_table(spark, sf_dir, "sessions")
    return metrics.track_daily_activity(
        sessions, new_temp_path(spark, "daily-activity")
    )


def stream_segment_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each engaged user's segment from the session stream, using a model saved mid-campaign."""
    tables = read_tables(spark, sf_dir)
    model = save_and_reload_model(tables, CohortRule(end=MID_CAMPAIGN))
    streaming_tables = replace(tables, sessions=replay_table(spark, sf_dir, "sessions"))
    segments = metrics.track_segments(
        streaming_tables, model, new_temp_path(spark, "live-segments")
    )
    return segments.select("user_id", "n_sessions", "cluster_id", *PCA_COLUMNS)
