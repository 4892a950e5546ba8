"""Queries that read and validate the raw CSV exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.cells import extract_timezone
from perkline.plans import export_checks
from perkline.plans.snapshots import merge_exports
from perkline.runtime import new_temp_path, run_in_parallel
from perkline.schemas import TABLE_NAMES
from perkline.sources.archive import ExportArchive
from perkline.sources.bronze import DEFAULT_DIALECT, BronzeLayer, ExportDialect
from perkline.sources.exports import EXPORT_SUFFIX
from perkline.sources.tables import write_table


def landed_bronze(
    spark: SparkSession, sf_dir: str, dialect: ExportDialect = DEFAULT_DIALECT
) -> BronzeLayer:
    """Create a temporary bronze layer containing the archive's latest export of each table."""
    bronze = BronzeLayer(spark, new_temp_path(spark, "bronze"), dialect)
    ExportArchive.read(spark, sf_dir).latest(*TABLE_NAMES).land(bronze.folder)
    return bronze


def latest_snapshot_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw lines of each table's latest export."""
    archive = ExportArchive.read(spark, sf_dir)
    scans = [
        archive.latest(table).lines.selectExpr(f"'{table}' AS table_name", "*")
        for table in TABLE_NAMES
    ]
    return reduce(DataFrame.union, scans)


def bronze_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each table's latest export and count its malformed, unparseable and loaded lines.

    The counts sum to the export's line count, exposing a corrupt export before silver is built from it.
    """
    return landed_bronze(spark, sf_dir).load(new_temp_path(spark, "intake")).report()


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the latest sessions export into typed rows and quarantine invalid lines.

    Columns are matched by header name. Nulls, booleans and timestamps are accepted in several formats.
    """
    return (
        landed_bronze(spark, sf_dir)
        .load_table("sessions", new_temp_path(spark, "intake"))
        .rows
    )


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of every CSV export.

    One invalid value makes a column fall back to string, so the result also counts the values that parse
    as each type.
    """
    exports = ExportArchive.read(spark, sf_dir).named(
        F.col("file_name").endswith(EXPORT_SUFFIX)
    )
    return export_checks.infer_column_types(exports)


def csv_inferred_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each table's latest export with a fully inferred schema and profile the stored columns.

    Useful for exploring another system's exports: an invalid value makes its column fall back to string
    instead of causing the row to be rejected.
    """
    bronze = landed_bronze(spark, sf_dir, ExportDialect(declared={}, keep_all=True))
    output_dir = new_temp_path(spark, "inferred")
    loaded_tables = bronze.load(f"{output_dir}/intake").tables.present()

    def write_and_profile(name: str) -> DataFrame:
        profile = export_checks.profile_columns(
            write_table(loaded_tables[name], output_dir, name)
        )
        return profile.selectExpr(f"'{name}' AS table_name", "*")

    return reduce(
        DataFrame.union,
        run_in_parallel(spark, write_and_profile, loaded_tables).values(),
    )


def parse_mixed_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw and parsed value of each sign-up, session start, check-in and check-out timestamp.

    These timestamps determine cohort membership and stay lengths, and their format varies by row.
    ``parse_status`` is ``ok``, ``missing`` or ``unreadable``.
    """
    return export_checks.parse_times(ExportArchive.read(spark, sf_dir))


def strip_timezone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parsed wall-clock time and dropped time zone for each timestamp that included a zone."""
    return (
        parse_mixed_timestamps(spark, sf_dir)
        .selectExpr("*", f"{extract_timezone('raw_text')} AS dropped_zone")
        .filter("dropped_zone IS NOT NULL AND parsed_time IS NOT NULL")
        .drop("parse_status")
    )


def validate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate types and required IDs in the latest exports to keep corrupt records out of the model.

    Writes both valid and quarantined rows. Returns each rejected line with its rejection reason.
    """
    archive = ExportArchive.read(spark, sf_dir)
    rejected_df = export_checks.validate_latest(
        archive, new_temp_path(spark, "validated")
    )
    return rejected_df.select("table_name", "line_id", "reason", "bad_columns")


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the records added, removed or changed between each table's last two exports.

    Silver is reused without a freshness check, so a non-empty result means it is stale.
    """
    return export_checks.diff_latest(ExportArchive.read(spark, sf_dir))


def snapshot_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all sessions exports into one stored table holding the latest version of each session.

    Sessions missing from later exports are retained. ``file_name`` identifies each row's source export.
    """
    archive = ExportArchive.read(spark, sf_dir)
    return merge_exports(archive, "sessions", new_temp_path(spark, "snapshots"))
