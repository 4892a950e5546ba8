"""Refit the segments on a schedule and track each user's segment membership over time."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.clustering.kmeans import Centres, assign_clusters, refit_centres
from perkline.clustering.model import SegmentModel
from perkline.clustering.projection import PCA_COLUMNS, Projection
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule
from perkline.operators.features import build_features
from perkline.operators.joins import lookup_join
from perkline.plans.segmentation import WARM_START, SegmentationResult
from perkline.runtime import materialize, create_local_dataframe
from perkline.schemas import TravelTables
from perkline.sources.files import Journal
from perkline.sources.models import load_model, save_model

HISTORY_SCHEMA = "user_id bigint, valid_from date, valid_to date, cluster_id int"


@dataclass(frozen=True)
class SegmentHistory:
    """An SCD Type 2 table of segment membership. Each user's current row has a null ``valid_to``.

    Each run writes its model and the merged history under its own date, then commits them with a
    journal entry. An interrupted run therefore leaves the previous history in effect.
    """

    spark: SparkSession
    folder: str
    rule: CohortRule = CAMPAIGN_RULE
    usual_centres: Centres = WARM_START.start_centres

    def last_run(self) -> date | None:
        """Return the date of the latest committed run, if any."""
        entry = self._journal.latest()
        return entry and date.fromisoformat(entry["as_of_date"])

    def read(self) -> DataFrame:
        """Read the history as of ``last_run``."""
        if (day := self.last_run()) is None:
            return create_local_dataframe(self.spark, [], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(
            f"{self.folder}/{day}/history.parquet"
        )

    def model(self, day: date) -> SegmentModel:
        """Load the model fitted for the given date."""
        return load_model(self.spark, f"{self.folder}/{day}/model")

    def run(self, tables: TravelTables, day: date) -> None:
        """Refit on the sessions before ``day``, and update the history for new and reassigned users.

        Repeating the latest run is a no-op, and a date with no engaged users is skipped.
        """
        last_run_date = self.last_run()
        if last_run_date and day < last_run_date:
            raise ValueError(
                f"the history in {self.folder} has already reached {last_run_date}"
            )
        if day == last_run_date:
            return
        features = build_features(
            tables, replace(self.rule, end=datetime.combine(day, time()))
        )
        if not features.n_users:
            return
        history = self.read()
        projection = Projection.fit(features.rows)
        current_assignments = history.filter("valid_to IS NULL").selectExpr(
            "user_id", "cluster_id AS previous_id"
        )
        projected = projection.project(features.rows).select("user_id", *PCA_COLUMNS)
        projected = materialize(
            lookup_join(projected, current_assignments, "user_id", "left")
        )
        centres = refit_centres(projected, PCA_COLUMNS, self._start(projected)).tolist()
        result = SegmentationResult(
            assign_clusters(projected, PCA_COLUMNS, centres),
            ["user_id"],
            projection,
            centres,
        )

        changed = result.points.filter("NOT cluster_id <=> previous_id")
        new_rows = changed.selectExpr(
            "user_id",
            f"DATE '{day}' AS valid_from",
            "date(NULL) AS valid_to",
            "cluster_id",
        )
        new_rows = new_rows.distinct()
        end_dates = new_rows.selectExpr("user_id", "valid_from AS moved_on")
        updated_history = lookup_join(history, end_dates, "user_id", "left").selectExpr(
            "user_id",
            "valid_from",
            "coalesce(valid_to, moved_on) AS valid_to",
            "cluster_id",
        )
        updated_history.union(new_rows).write.parquet(
            f"{self.folder}/{day}/history.parquet", mode="overwrite"
        )
        save_model(
            self.spark, result.model(features.bounds), f"{self.folder}/{day}/model"
        )
        self._journal.append({"as_of_date": day.isoformat()})

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/_journal")

    def _start(self, projected: DataFrame) -> Centres:
        """Initialise each centre at the current mean of its previous members, to keep cluster IDs stable."""
        means = dict(
            projected.groupBy("previous_id")
            .agg(F.array(*map(F.avg, PCA_COLUMNS)))
            .collect()
        )
        return [
            means.get(cluster_id, centre)
            for cluster_id, centre in enumerate(self.usual_centres)
        ]
