"""The main pipeline: source tables to bronze, silver, gold and reports.

Output is written to three folders under the output root: ``silver``, ``gold`` and ``reports``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule
from perkline.operators.extraction import SIGN_UPS_2022, SignUpWindow, extract_tables
from perkline.operators.features import build_features
from perkline.plans.cleansing import build_silver, ensure_silver, is_reusable
from perkline.plans.refresh import refresh_gold
from perkline.plans.reporting import GoldReports, write_gold_reports
from perkline.plans.segmentation import (
    THREE_SEGMENTS,
    SegmentationResult,
    SegmentationSettings,
    SegmentationSummary,
    fit_segments,
)
from perkline.schemas import TravelTables
from perkline.sources.bronze import DEFAULT_DIALECT, BronzeLayer, ExportDialect
from perkline.sources.files import Journal
from perkline.sources.gold import GoldLayer
from perkline.sources.silver import SilverLayer


@dataclass(frozen=True)
class PipelineResult:
    """The outputs of a pipeline run, with tables read back from storage."""

    segments: DataFrame
    summary: SegmentationSummary
    reports: GoldReports


@dataclass(frozen=True)
class Pipeline:
    """The storage layers for one site and the configuration used to build them."""

    spark: SparkSession
    bronze_root: str
    output_root: str
    rule: CohortRule = CAMPAIGN_RULE
    settings: SegmentationSettings = THREE_SEGMENTS
    dialect: ExportDialect = DEFAULT_DIALECT

    @property
    def bronze(self) -> BronzeLayer:
        return BronzeLayer(self.spark, self.bronze_root, self.dialect)

    @property
    def silver(self) -> SilverLayer:
        return SilverLayer(self.spark, f"{self.output_root}/silver")

    @property
    def gold(self) -> GoldLayer:
        return GoldLayer(self.spark, f"{self.output_root}/gold")

    def extract(
        self, source: TravelTables, window: SignUpWindow = SIGN_UPS_2022
    ) -> dict[str, str]:
        """Export one sign-up cohort from the source tables to bronze, and return the export names."""
        return self.bronze.add(extract_tables(source, window).present())

    def run(self, rebuild_silver: bool = False) -> PipelineResult:
        """Build gold and the reports from bronze. If loading or cleaning fails, gold is left unchanged."""
        summary = self._write_gold(rebuild_silver).summarize()
        reports_folder = f"{self.output_root}/reports"
        Journal(self.spark, f"{reports_folder}/summary").append(asdict(summary))
        return PipelineResult(
            self.gold.read(), summary, write_gold_reports(self.gold, reports_folder)
        )

    def run_from_source(
        self, source: TravelTables, window: SignUpWindow = SIGN_UPS_2022
    ) -> DataFrame:
        """Build gold from the source tables, reusing silver if it is already complete for this window."""
        if not is_reusable(self.bronze, self.silver, self.rule, window):
            self.extract(source, window)
            build_silver(self.bronze, self.silver, self.rule, window)
        self._write_gold(rebuild_silver=False)
        return self.gold.read()

    def refresh(self, since: datetime) -> DataFrame:
        """Rebuild silver, and use the saved model to rescore users active at or after ``since``."""
        tables = build_silver(self.bronze, self.silver, self.rule)
        return refresh_gold(
            self.gold, tables, since, self.rule, self.silver.sessions_since(since)
        )

    def from_saved_centres(self) -> Pipeline:
        """Return a copy that warm-starts k-means from the saved centres, to keep cluster IDs stable."""
        return replace(
            self,
            settings=replace(self.settings, start_centres=self.gold.model().centres),
        )

    def _write_gold(self, rebuild_silver: bool) -> SegmentationResult:
        tables, _ = ensure_silver(self.bronze, self.silver, self.rule, rebuild_silver)
        features = build_features(tables, self.rule)
        result = fit_segments(features.rows, self.settings)
        self.gold.overwrite(result.segments, result.model(features.bounds))
        return result
