"""Streaming jobs for one site, reading source tables that receive new Parquet files over time."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from perkline.clustering.model import SegmentModel
from perkline.operators.audits import count_rows_by_stage
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule
from perkline.schemas import TravelTables
from perkline.sources.archive import ExportArchive
from perkline.sources.files import Journal
from perkline.sources.gold import GoldLayer
from perkline.sources.tables import read_tables, table_path
from perkline.streaming import attribution, ingest, metrics
from perkline.streaming.runner import read_parquet_stream


@dataclass(frozen=True)
class SiteStreams:
    """A site's streaming jobs. Each processes the files that landed since its last run and returns its table.

    Checkpoints and state are stored in ``output_root/streams/<job>``.
    """

    spark: SparkSession
    source_root: str
    output_root: str
    rule: CohortRule = CAMPAIGN_RULE
    files_per_batch: int | None = None

    def stays(self) -> DataFrame:
        """Ingest typed, cleaned stays from the export archive. Fails until every line's export is listed."""
        archive = replace(
            ExportArchive.read(self.spark, self.source_root),
            lines=self._watch("export_lines"),
        )
        stays = ingest.ingest_stays(archive, self._state("stays"))
        return stays.valid.select("line_id", "file_name", *stays.columns)

    def cohort_sessions(self) -> DataFrame:
        """Ingest the sessions of users who have returned or booked, backfilling their earlier sessions."""
        return ingest.feed_cohort_sessions(
            self._watch("sessions"), self._state("cohort_sessions"), self.rule
        )

    def silver(self) -> DataFrame:
        """Update all silver tables for downstream batch jobs, and return their row counts."""
        layer = ingest.update_silver_layer(
            self._watch_all(), self._state("silver"), self.rule
        )
        return count_rows_by_stage(layer.read().present())

    def session_metrics(self) -> DataFrame:
        """Update each user's click, discount, booking and cancellation metrics."""
        folder = self._state("session_metrics")
        return metrics.track_session_metrics(self._watch("sessions"), folder, self.rule)

    def daily_activity(self) -> DataFrame:
        """Update daily session, booking and cancellation counts, deduplicating redelivered rows."""
        return metrics.track_daily_activity(
            self._watch("sessions"), self._state("daily_activity"), self.rule
        )

    def hotel_metrics(self) -> DataFrame:
        """Update each user's mean stay length and room price, whether the stay or the session arrives first."""
        folder = self._state("hotel_metrics")
        return metrics.track_hotel_metrics(
            self._watch("sessions"), self._watch("hotels"), folder, self.rule
        )

    def session_flights(self) -> DataFrame:
        """Attribute flights to users, whether the flight or the session arrives first."""
        folder = self._state("session_flights")
        return attribution.attribute_flights(
            self._watch("sessions"), self._watch("flights"), folder, self.rule
        )

    def segments(self) -> DataFrame:
        """Update each engaged user's segment, using a snapshot of the gold model from this job's first run."""
        folder = self._state("segments")
        model_snapshot = Journal(self.spark, f"{folder}/model").settle(
            lambda: GoldLayer(self.spark, f"{self.output_root}/gold").model().to_dict()
        )
        return metrics.track_segments(
            self._watch_all(), SegmentModel.from_dict(model_snapshot), folder, self.rule
        )

    def _watch_all(self) -> TravelTables:
        available_tables = read_tables(self.spark, self.source_root).present()
        return TravelTables(**{name: self._watch(name) for name in available_tables})

    def _watch(self, table_name: str) -> DataFrame:
        return read_parquet_stream(
            self.spark,
            table_path(self.source_root, table_name),
            table_name,
            self.files_per_batch,
        )

    def _state(self, job_name: str) -> str:
        """Return the job's state folder. Raises if the rule changed, since the state was filtered by the old one."""
        folder = f"{self.output_root}/streams/{job_name}"
        initial_settings = Journal(self.spark, f"{folder}/settings").settle(
            lambda: {"rule": repr(self.rule)}
        )
        if initial_settings["rule"] != repr(self.rule):
            raise ValueError(
                f"the stream in {folder} was begun with {initial_settings['rule']}"
            )
        return folder


STREAMS = (
    SiteStreams.stays,
    SiteStreams.cohort_sessions,
    SiteStreams.silver,
    SiteStreams.session_metrics,
    SiteStreams.daily_activity,
    SiteStreams.hotel_metrics,
    SiteStreams.session_flights,
    SiteStreams.segments,
)
