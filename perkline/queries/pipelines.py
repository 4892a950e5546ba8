"""End-to-end pipeline runs, starting from either CSV exports or source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkline.plans.pipeline import Pipeline
from perkline.queries.exports import landed_bronze
from perkline.runtime import new_temp_path
from perkline.sources.tables import read_tables


def end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load CSV exports into silver, fit three segments, write gold and reports, and return the gold table."""
    bronze = landed_bronze(spark, sf_dir)
    return Pipeline(spark, bronze.folder, new_temp_path(spark, "output")).run().segments


def source_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract 2022 sign-ups from the source tables, build bronze, silver and gold, and return the gold table."""
    pipeline = Pipeline(
        spark, new_temp_path(spark, "bronze"), new_temp_path(spark, "output")
    )
    return pipeline.run_from_source(read_tables(spark, sf_dir))
