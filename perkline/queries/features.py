"""Queries for the user feature table, its intermediate steps and outlier capping."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.clustering.projection import MODEL_INPUTS
from perkline.functions.literals import wall_clock
from perkline.operators import cleaning, features, quantiles
from perkline.operators.cohort import get_engaged_user_ids, filter_user_sessions
from perkline.operators.quantiles import LOWER_CAP, UPPER_CAP
from perkline.plans.backfill import backfill_features
from perkline.plans.incremental import IncrementalFeatures
from perkline.runtime import new_temp_path, run_in_parallel, create_local_dataframe
from perkline.schemas import TravelTables
from perkline.sources.tables import read_table, read_tables

BATCH_CUTOFF_DATES = (date(2023, 4, 1), date(2023, 7, 1))
HISTORY_DATES = (date(2023, 2, 1), date(2023, 4, 1), date(2023, 6, 1), date(2023, 8, 1))


def user_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the user attributes that are copied into the feature table."""
    return read_table(spark, sf_dir, "users").select(*features.USER_ATTRIBUTES)


def session_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute click, discount, booking and cancellation metrics for each user with a campaign session."""
    sessions = filter_user_sessions(read_table(spark, sf_dir, "sessions"))
    return features.compute_user_metrics(features.aggregate_session_totals(sessions))


def cancellation_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cancellations per campaign session for each user with at least one such session."""
    return session_metrics(spark, sf_dir).select("user_id", "cancellation_rate")


def flight_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean checked bags, fare and seats for each cohort user with a flight."""
    trips = features.aggregate_trip_totals(read_table(spark, sf_dir, "flights"), None)
    return _compute_booking_metrics(read_table(spark, sf_dir, "sessions"), trips)


def hotel_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean nights and room price for each cohort user with a hotel stay."""
    trips = features.aggregate_trip_totals(None, read_table(spark, sf_dir, "hotels"))
    return _compute_booking_metrics(read_table(spark, sf_dir, "sessions"), trips)


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table without filling nulls or capping outliers."""
    tables = read_tables(spark, sf_dir)
    return features.assemble_features(
        tables.users, features.aggregate_period_totals(tables)
    )


def zero_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table with missing values filled with zero and outliers uncapped."""
    return features.build_uncapped_features(read_tables(spark, sf_dir))


def user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table used for segmentation: 17 columns for each engaged user.

    Missing values are filled with zero. Clicks, fares, room prices and nights are then winsorized at
    their exact 1st and 99th percentiles, so that a few outliers don't dominate the clustering.
    """
    return features.build_features(read_tables(spark, sf_dir)).rows


def user_features_sessions_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the reduced feature table for a site with no flights or hotels tables."""
    tables = TravelTables(
        read_table(spark, sf_dir, "users"), read_table(spark, sf_dir, "sessions")
    )
    return features.build_features(tables).rows


def approx_user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table with approximate quantile bounds, which take one pass at any data size.

    Each bound has a rank error of at most 0.05%. The bounds used are logged.
    """
    return features.build_features(read_tables(spark, sf_dir), exact=False).rows


def feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the seven model inputs for each engaged user, cast to double."""
    input_exprs = (f"double({name}) AS {name}" for name in MODEL_INPUTS)
    return user_features(spark, sf_dir).selectExpr("user_id", *input_exprs)


def incremental_user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table incrementally from three session batches, split by ``session_end``.

    Each batch is merged into persisted per-user totals and never read again. The result equals
    ``user_features``.
    """
    tables = read_tables(spark, sf_dir)
    state_path = new_temp_path(spark, "feature-state")
    state = IncrementalFeatures.open(spark, state_path, tables.flights, tables.hotels)
    april, july = map(wall_clock, BATCH_CUTOFF_DATES)
    batch_expr = f"CASE WHEN session_end < {april} THEN 'winter' WHEN session_end < {july} THEN 'spring' ELSE 'rest' END"
    sessions = tables.sessions.withColumn("batch", F.expr(batch_expr))
    landing_path = new_temp_path(spark, "deliveries")
    # Partition by batch so that loading one batch doesn't scan the others.
    sessions.write.parquet(landing_path, partitionBy="batch")
    for batch_id in ("winter", "spring", "rest"):
        state.add(
            batch_id,
            spark.read.schema(sessions.schema)
            .parquet(landing_path)
            .filter(f"batch = '{batch_id}'"),
        )
    return state.features(tables.users).rows


def feature_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill point-in-time feature snapshots for four past dates, for audits and trend analysis.

    Each snapshot has its own cohort and outlier bounds, and is unaffected by later sessions.
    """
    path = new_temp_path(spark, "feature-history")
    return backfill_features(read_tables(spark, sf_dir), HISTORY_DATES, path)


def quantile_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact quantile bounds and the uncapped min and max of the four capped features."""
    feature_stats = features.build_features(read_tables(spark, sf_dir)).spreads
    return create_local_dataframe(
        spark,
        [
            (name, s.count, s.minimum, *s.quantiles, s.maximum)
            for name, s in feature_stats.items()
        ],
        "feature string, n_users bigint, "
        "min_value double, lower_bound double, upper_bound double, max_value double",
    )


def approx_quantile_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantile bounds and medians for raw clicks, fares and room prices, and for cleaned nights."""
    sources = {
        ("page_clicks",): read_table(spark, sf_dir, "sessions"),
        ("base_fare_usd",): read_table(spark, sf_dir, "flights"),
        ("hotel_per_room_usd", "nights"): cleaning.clean_stays(
            read_table(spark, sf_dir, "hotels")
        ),
    }
    probabilities = (LOWER_CAP, 0.5, UPPER_CAP)
    results = run_in_parallel(
        spark,
        lambda cols: quantiles.approx_quantiles(sources[cols], cols, probabilities),
        sources,
    )
    return create_local_dataframe(
        spark,
        [
            (name, s.count, *s.quantiles)
            for column_stats in results.values()
            for name, s in column_stats.items()
        ],
        "measure string, n_values bigint, lower_bound double, median_value double, upper_bound double",
    )


def winsorize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Winsorize fares and checked bags for all flights. Flights have no ``nights`` column, so it is skipped."""
    flights = read_table(spark, sf_dir, "flights")
    return quantiles.winsorize(flights, ["base_fare_usd", "checked_bags", "nights"])


def _compute_booking_metrics(sessions: DataFrame, trips: DataFrame) -> DataFrame:
    totals = features.union_and_sum(
        [
            features.compute_booking_contributions(
                features.visit_totals(filter_user_sessions(sessions)), trips
            )
        ]
    )
    return features.compute_user_metrics(
        totals.join(get_engaged_user_ids(sessions), "user_id")
    )
