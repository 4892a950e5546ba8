"""Marketing reports on the baseline segments from ``standing_segments``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkline.operators import perks, profiles
from perkline.operators.bootstrap import bootstrap_mean_intervals
from perkline.plans.reporting import write_gold_reports
from perkline.queries.segments import create_temp_gold, standing_segments, warm_start
from perkline.runtime import new_temp_path
from perkline.sources.gold import GoldLayer
from perkline.sources.tables import read_table, read_tables


def cluster_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the user count and the means of the seven model inputs for each segment."""
    return profiles.cluster_means(standing_segments(spark, sf_dir))


def profile_minmax(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale the five radar chart metrics across segments."""
    return profiles.scale_across_clusters(cluster_stats(spark, sf_dir))


def radar_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the closed polygons for the radar chart that compares segment behaviour."""
    return profiles.build_radar_series(cluster_stats(spark, sf_dir))


def perk_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labelled bar chart data for the perk dashboard."""
    return perks.perk_comparison(cluster_stats(spark, sf_dir)).drop(
        "n_users", "scaled_value"
    )


def gold_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the gold table and read back only the columns that the perk reports need."""
    gold = create_temp_gold(read_tables(spark, sf_dir))
    return gold.read().select("user_id", "cluster_id", *perks.PERK_METRICS)


def gold_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the segments on the metric associated with each of the five perks.

    The gold table is written first, and all reports are built from it without refitting. The cluster
    means, radar series and confidence intervals are written alongside the returned comparison.
    """
    gold = create_temp_gold(read_tables(spark, sf_dir))
    return write_gold_reports(gold, new_temp_path(spark, "reports")).perk_comparison


def perk_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the segment means of the five perk metrics."""
    return bootstrap_mean_intervals(
        standing_segments(spark, sf_dir), perks.PERK_METRICS
    )


def perk_hypothesis_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an ANOVA across segments for each perk metric and identify the leading segment."""
    return perks.compute_anova(standing_segments(spark, sf_dir))


def segment_personas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the best-matching marketing persona to each segment."""
    return perks.assign_personas(standing_segments(spark, sf_dir))


def recommend_perk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the gold table as Parquet and CSV, with a recommended perk for every user."""
    segments, model = warm_start(read_tables(spark, sf_dir))
    gold = GoldLayer(spark, new_temp_path(spark, "gold"))
    published = gold.overwrite(perks.recommend_perks(segments), model)
    return published.select("user_id", "cluster_id", "perk", "perk_score")


def segment_households(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show how families and couples are distributed across segments, for perk targeting."""
    return profiles.profile_households(standing_segments(spark, sf_dir))


def segment_exemplars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the ten users nearest to each segment's centroid, as typical cases for marketers to inspect."""
    return profiles.find_exemplars(standing_segments(spark, sf_dir))


def segment_scatter_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin all users' PCA coordinates into a grid that is small enough to plot."""
    return profiles.build_scatter_grid(standing_segments(spark, sf_dir))


def segment_trip_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the value of each segment's cancelled and non-cancelled trips, to inform its perk budget."""
    return profiles.compute_trip_value(
        standing_segments(spark, sf_dir), read_tables(spark, sf_dir)
    )


def segment_discount_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each segment's booking rate with and without a discount, to see where discounts may pay off."""
    return perks.compute_discount_response(
        standing_segments(spark, sf_dir), read_table(spark, sf_dir, "sessions")
    )
