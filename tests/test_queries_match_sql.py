"""Tests that each query expressible in SQL matches its reference SQL on sample, edge-case and empty tables."""

import pytest

from perkline.queries import (
    cohort,
    cohort_sql,
    exports,
    exports_sql,
    extracts,
    extracts_sql,
    features,
    features_sql,
    segments,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

QUERY_SQL = {
    extracts.extract_users: extracts_sql.USERS_OF_2022,
    extracts.extract_sessions: extracts_sql.SESSIONS_OF_2022_USERS,
    extracts.extract_flights: extracts_sql.FLIGHTS_OF_2022_USERS,
    extracts.extract_hotels: extracts_sql.STAYS_OF_2022_USERS,
    exports.latest_snapshot_scan: exports_sql.LATEST_LINES,
    exports.bronze_load: exports_sql.LOAD_REPORT,
    exports.csv_scan: exports_sql.LOADED_SESSIONS,
    exports.csv_schema_inference: exports_sql.INFERRED_COLUMN_TYPES,
    exports.csv_inferred_load: exports_sql.COLUMN_PROFILES,
    exports.parse_mixed_timestamps: exports_sql.PARSED_TIMES,
    exports.strip_timezone: exports_sql.ZONED_TIMES,
    exports.validate_records: exports_sql.REJECTED_LINES,
    exports.snapshot_diff: exports_sql.CHANGED_RECORDS,
    exports.snapshot_upsert: exports_sql.LATEST_SESSIONS,
    cohort.sessions_in_period: cohort_sql.CAMPAIGN_SESSIONS,
    cohort.user_activity: cohort_sql.USER_ACTIVITY,
    cohort.engaged_cohort: cohort_sql.ENGAGED_IDS,
    cohort.stay_nights: cohort_sql.STAY_LENGTHS,
    cohort.clean_stays: cohort_sql.REPAIRED_STAYS,
    cohort.cohort_users: cohort_sql.COHORT_USERS,
    cohort.cohort_sessions: cohort_sql.COHORT_SESSIONS,
    cohort.cohort_flights: cohort_sql.COHORT_FLIGHTS,
    cohort.cohort_hotels: cohort_sql.COHORT_STAYS,
    cohort.session_flights: cohort_sql.COHORT_SESSION_FLIGHTS,
    cohort.session_hotels: cohort_sql.COHORT_SESSION_STAYS,
    cohort.bronze_to_silver: cohort_sql.SILVER_ROWS_FROM_EXPORTS,
    cohort.silver_extra_columns: cohort_sql.EXTRA_SILVER_VALUES,
    cohort.silver_sink: cohort_sql.SILVER_ROW_COUNTS,
    cohort.silver_scan: cohort_sql.SILVER_ROWS,
    cohort.stage_counts: cohort_sql.STAGE_COUNTS,
    cohort.headline_counts: cohort_sql.HEADLINE_COUNTS,
    cohort.stay_repair_audit: cohort_sql.STAY_REPAIRS,
    cohort.key_integrity_audit: cohort_sql.KEY_INTEGRITY,
    cohort.trip_fanout_effect: cohort_sql.FARE_FANOUT,
    cohort.cohort_cutoff_sweep: cohort_sql.COHORT_SIZES,
    cohort.signup_cohort_retention: cohort_sql.MONTHLY_RETENTION,
    features.user_base: features_sql.USER_ATTRIBUTES,
    features.session_metrics: features_sql.SESSION_METRICS,
    features.cancellation_rate: features_sql.CANCELLATION_RATES,
    features.flight_metrics: features_sql.FLIGHT_METRICS,
    features.hotel_metrics: features_sql.HOTEL_METRICS,
    features.assemble_features: features_sql.UNFILLED_FEATURES,
    features.zero_fill: features_sql.UNCAPPED_FEATURES,
    features.user_features: features_sql.USER_FEATURES,
    features.user_features_sessions_only: features_sql.SESSION_ONLY_FEATURES,
    features.feature_matrix: features_sql.MODEL_INPUT_VALUES,
    features.incremental_user_features: features_sql.USER_FEATURES,
    features.feature_backfill: features_sql.FEATURE_HISTORY,
    features.quantile_bounds: features_sql.OUTLIER_CAPS,
    features.winsorize: features_sql.CAPPED_FLIGHTS,
    segments.standardize: features_sql.STANDARDIZED_INPUTS,
    segments.feature_correlations: features_sql.INPUT_CORRELATIONS,
    streams.stream_bronze_hotels: exports_sql.EXPORTED_STAYS,
    streams.stream_cohort_sessions: cohort_sql.COHORT_SESSIONS,
    streams.stream_silver_layer: cohort_sql.SILVER_ROWS,
    streams.stream_session_metrics: features_sql.SESSION_METRICS,
    streams.stream_session_flights: streams_sql.ATTRIBUTED_FLIGHTS,
    streams.stream_hotel_metrics: streams_sql.STAY_METRICS,
    streams.stream_daily_activity: streams_sql.DAILY_ACTIVITY,
}

parametrize_queries = pytest.mark.parametrize("query", QUERY_SQL)


@parametrize_queries
def test_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, QUERY_SQL[query])


@parametrize_queries
def test_edge_case_tables_without_broadcasts(spark, odd_dir, no_broadcasts, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, QUERY_SQL[query])


@parametrize_queries
def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, QUERY_SQL[query])
