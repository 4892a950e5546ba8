"""Queries for the engaged cohort, its silver tables and source table audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from perkline.functions.literals import identifier, string
from perkline.operators import audits, cleaning, cohort, engagement
from perkline.plans.cleansing import build_silver, write_silver
from perkline.queries.exports import landed_bronze
from perkline.runtime import new_temp_path
from perkline.schemas import ESSENTIAL_COLUMNS, ID_COLUMNS, TravelTables
from perkline.sources.bronze import ExportDialect
from perkline.sources.inference import INFERRED_TYPES
from perkline.sources.silver import SilverLayer
from perkline.sources.tables import read_table, read_tables

# The timestamp column reported as row_time for each silver table.
_ROW_TIMES = {
    "users": "sign_up_date",
    "sessions": "session_start",
    "flights": "departure_time",
    "hotels": "check_in_time",
}


def sessions_in_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sessions that started during the campaign."""
    return cohort.filter_sessions_in_period(read_table(spark, sf_dir, "sessions"))


def user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count campaign sessions and bookings per user, and add the ``engaged`` flag.

    A single session with no booking is not enough data to segment a user.
    """
    return cohort.aggregate_user_activity(read_table(spark, sf_dir, "sessions"))


def engaged_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the IDs of users with multiple sessions or a booking during the campaign."""
    return cohort.get_engaged_user_ids(read_table(spark, sf_dir, "sessions"))


def stay_nights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stay's stored night count alongside the count derived from its dates."""
    return read_table(spark, sf_dir, "hotels").selectExpr(
        "trip_id", "nights AS stored_nights", f"{cleaning.STAY_NIGHTS} AS actual_nights"
    )


def clean_stays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the unreliable ``nights`` column from stay dates, keeping only stays of at least one night."""
    return cleaning.clean_stays(read_table(spark, sf_dir, "hotels"))


def cohort_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the silver users table: users with multiple sessions or a booking during the campaign."""
    users = read_table(spark, sf_dir, "users")
    sessions = read_table(spark, sf_dir, "sessions")
    return _create_temp_silver(spark).write_table(
        "users", cohort.cohort_users(users, sessions)
    )


def cohort_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the silver sessions table: the campaign sessions of engaged users."""
    sessions = read_table(spark, sf_dir, "sessions")
    return _create_temp_silver(spark).write_table(
        "sessions", cohort.cohort_sessions(sessions)
    )


def cohort_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the silver flights table: flights for trips referenced by the cohort's campaign sessions."""
    flights = read_table(spark, sf_dir, "flights")
    sessions = read_table(spark, sf_dir, "sessions")
    return _create_temp_silver(spark).write_table(
        "flights", cohort.filter_cohort_bookings(flights, sessions)
    )


def cohort_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the silver hotels table: cleaned stays for trips referenced by the cohort's campaign sessions."""
    stays = clean_stays(spark, sf_dir)
    sessions = read_table(spark, sf_dir, "sessions")
    return _create_temp_silver(spark).write_table(
        "hotels", cohort.filter_cohort_bookings(stays, sessions)
    )


def session_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join cohort sessions to flights, returning the input rows for the flight features."""
    flights = read_table(spark, sf_dir, "flights")
    detail_columns = ("base_fare_usd", "checked_bags", "seats")
    return _select_attributed_bookings(
        flights, detail_columns, read_table(spark, sf_dir, "sessions")
    )


def session_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join cohort sessions to cleaned stays, returning the input rows for the hotel features."""
    detail_columns = ("hotel_name", "nights", "rooms", "hotel_per_room_usd")
    return _select_attributed_bookings(
        clean_stays(spark, sf_dir),
        detail_columns,
        read_table(spark, sf_dir, "sessions"),
    )


def bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build typed, cleaned silver tables for the engaged cohort from the latest CSV exports.

    Invalid lines are quarantined. Returns the table name, IDs and timestamp of every silver row.
    """
    return list_silver_rows(
        build_silver(landed_bronze(spark, sf_dir), _create_temp_silver(spark))
    )


def silver_extra_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver with only the essential columns declared, and unpivot the remaining columns.

    Undeclared columns pass through with inferred types, so they never cause a line to be rejected. Each
    value goes in whichever of the four typed output columns matches its type.
    """
    bronze = landed_bronze(
        spark, sf_dir, ExportDialect(declared=ESSENTIAL_COLUMNS, keep_all=True)
    )
    dtypes = (*INFERRED_TYPES, "string")
    cell_type = f"struct<column_name:string,{','.join(f'{dtype}_value:{dtype}' for dtype in dtypes)}>"

    def build_cell_expr(name: str, column_dtype: str) -> str:
        values = ", ".join(
            identifier(name) if dtype == column_dtype else "NULL" for dtype in dtypes
        )
        return f"CAST(struct({string(name)}, {values}) AS {cell_type})"

    def unpivot_extra_columns(table: str, df: DataFrame) -> DataFrame:
        cell_exprs = [
            build_cell_expr(name, dtype)
            for name, dtype in df.dtypes
            if name not in ESSENTIAL_COLUMNS[table]
        ]
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"string({ID_COLUMNS[table][0]}) AS record_id",
            f"inline(CAST(array({', '.join(cell_exprs)}) AS array<{cell_type}>))",
        )

    silver = build_silver(bronze, _create_temp_silver(spark))
    return reduce(
        DataFrame.union,
        [unpivot_extra_columns(*table) for table in silver.present().items()],
    )


def silver_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver directly from the typed source tables and return the row count of each silver table."""
    silver_tables = write_silver(read_tables(spark, sf_dir), _create_temp_silver(spark))
    return audits.count_rows_by_stage(silver_tables.present()).withColumnRenamed(
        "stage", "table_name"
    )


def silver_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver from the source tables, then read it back as a downstream job would and list its rows."""
    silver = _create_temp_silver(spark)
    write_silver(read_tables(spark, sf_dir), silver)
    return list_silver_rows(silver.read())


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage, from the source tables to the feature table."""
    return audits.count_rows_by_stage(
        audits.build_pipeline_stages(read_tables(spark, sf_dir))
    )


def headline_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts reported by a run: campaign sessions, cohort users and feature rows."""
    stages = audits.build_pipeline_stages(read_tables(spark, sf_dir))
    reported_stages = ("sessions_in_period", "cohort_users", "user_features")
    return audits.count_rows_by_stage({name: stages[name] for name in reported_stages})


def stay_repair_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report errors in the stored night counts and the effect of cleaning, by month."""
    return audits.audit_stay_repairs(read_table(spark, sf_dir, "hotels"))


def key_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit join keys for nulls, duplicates, skew and unmatched rows, which the jobs do not check."""
    return audits.audit_key_integrity(read_tables(spark, sf_dir))


def trip_fanout_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how join fan-out (repeated sessions or bookings) and cancelled trips affect each user's mean fare."""
    sessions = read_table(spark, sf_dir, "sessions")
    flights = read_table(spark, sf_dir, "flights")
    return audits.audit_fare_fanout(sessions, flights)


def cohort_cutoff_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the sensitivity of the cohort size to the start date and session threshold."""
    users = read_table(spark, sf_dir, "users")
    sessions = read_table(spark, sf_dir, "sessions")
    return engagement.compute_cohort_sizes(users, sessions)


def signup_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count monthly active and booking users per sign-up month to track retention, the campaign's goal."""
    users = read_table(spark, sf_dir, "users")
    sessions = read_table(spark, sf_dir, "sessions")
    return engagement.compute_monthly_retention(users, sessions)


def approx_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct visitors, bookers and trips per campaign month and overall.

    Uses sketches to avoid shuffling every ID, with a standard error below 1%.
    """
    return engagement.estimate_active_users(read_table(spark, sf_dir, "sessions"))


def _create_temp_silver(spark: SparkSession) -> SilverLayer:
    return SilverLayer(spark, new_temp_path(spark, "silver"))


def _select_attributed_bookings(
    bookings: DataFrame, detail_columns: tuple[str, ...], sessions: DataFrame
) -> DataFrame:
    attributed_df = cohort.attribute_bookings(
        bookings.select("trip_id", *detail_columns), sessions
    )
    return attributed_df.select(*cohort.VISIT_COLUMNS, *detail_columns)


def list_silver_rows(silver: TravelTables) -> DataFrame:
    """Return the IDs, timestamp and nights of every silver row, with nulls for columns its table lacks."""

    def align_schema(table_name: str, df: DataFrame) -> DataFrame:
        def column_or_null(column: str, dtype: str) -> str:
            return column if column in df.columns else f"{dtype}(NULL) AS {column}"

        return df.selectExpr(
            f"'{table_name}' AS table_name",
            column_or_null("user_id", "bigint"),
            column_or_null("session_id", "string"),
            column_or_null("trip_id", "string"),
            f"{_ROW_TIMES[table_name]} AS row_time",
            column_or_null("nights", "bigint"),
        )

    return reduce(
        DataFrame.union, [align_schema(*table) for table in silver.present().items()]
    )
