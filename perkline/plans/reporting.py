"""Build marketing reports from the stored gold layer only. No models are fitted here."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from perkline.operators.bootstrap import bootstrap_mean_intervals
from perkline.operators.perks import PERK_METRICS, perk_comparison
from perkline.operators.profiles import cluster_means, build_radar_series
from perkline.runtime import run_in_parallel
from perkline.sources.gold import GoldLayer
from perkline.sources.tables import write_table


@dataclass(frozen=True)
class GoldReports:
    """Report tables for the segment profile, radar chart and perk dashboard."""

    cluster_means: DataFrame
    radar_series: DataFrame
    perk_comparison: DataFrame
    perk_intervals: DataFrame


def write_gold_reports(gold: GoldLayer, output_dir: str) -> GoldReports:
    """Overwrite each report's Parquet table in ``output_dir`` and return the tables read back from storage."""
    spark, segments = gold.spark, gold.read()

    def write_reports(**reports: DataFrame) -> dict[str, DataFrame]:
        return run_in_parallel(
            spark, lambda name: write_table(reports[name], output_dir, name), reports
        )

    metric_reports = write_reports(
        cluster_means=cluster_means(segments),
        perk_intervals=bootstrap_mean_intervals(segments, PERK_METRICS),
    )
    means = metric_reports["cluster_means"]
    chart_reports = write_reports(
        radar_series=build_radar_series(means), perk_comparison=perk_comparison(means)
    )
    return GoldReports(**metric_reports, **chart_reports)
