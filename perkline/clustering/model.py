"""An immutable fitted segmentation model for scoring new users."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from perkline.clustering.kmeans import assign_clusters
from perkline.clustering.projection import PCA_COLUMNS, Projection
from perkline.functions.literals import double, identifier, string
from perkline.functions.numbers import nearest_centre_distance, clip
from perkline.operators.quantiles import clip_columns


def segment_columns(feature_columns: list[str], projection: Projection) -> list[str]:
    """Return the segment table columns: the features, cluster id and up to two principal components."""
    return [
        *feature_columns,
        "cluster_id",
        *(c for c in PCA_COLUMNS if c in projection.coordinates),
    ]


@dataclass(frozen=True)
class SegmentModel:
    """The outlier caps, projection and k-means centres of one fit."""

    bounds: dict[str, list[float | None]]
    projection: Projection
    centres: list[list[float]]

    def score(self, uncapped_df: DataFrame) -> DataFrame:
        """Cap, project and assign each row independently, adding the distance to its nearest centre.

        Returns an empty DataFrame if the model was fitted on no rows.
        """
        coordinates = self.projection.coordinates
        projected_df = self.projection.project(clip_columns(uncapped_df, self.bounds))
        scored_df = assign_clusters(projected_df, coordinates, self.centres).selectExpr(
            *segment_columns(uncapped_df.columns, self.projection),
            f"{nearest_centre_distance(coordinates, self.centres)} AS centre_distance",
        )
        return scored_df if self.projection.n_rows else scored_df.limit(0)

    def drift(self, uncapped_df: DataFrame) -> DataFrame:
        """Compute drift metrics for each model input, relative to the training data.

        ``mean_shift`` is measured in training standard deviations, and ``spread_ratio`` is the ratio
        of the current to the training standard deviation. Without drift they are 0 and 1; both are
        null for an input that was constant in training. ``capped_share`` is the fraction of users
        outside the model's caps.
        """
        projection, entries = self.projection, []
        for name, mean, stddev in zip(
            projection.inputs, projection.means, projection.deviations
        ):
            raw = f"double({identifier(name)})"
            capped = (
                clip(raw, *map(double, self.bounds[name]))
                if name in self.bounds
                else raw
            )
            entries.append(f"""struct(
                {string(name)} AS feature,
                count(*) AS n_users,
                {double(mean if projection.n_rows else None)} AS fitted_mean,
                avg({capped}) AS current_mean,
                try_divide(avg({capped}) - {double(mean)}, {double(stddev)}) AS mean_shift,
                try_divide(stddev_pop({capped}), {double(stddev)}) AS spread_ratio,
                avg(int({capped} != {raw})) AS capped_share
            )""")
        return uncapped_df.selectExpr(
            f"array({', '.join(entries)}) AS entries"
        ).selectExpr("inline(entries)")

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> SegmentModel:
        return cls(data["bounds"], Projection(**data["projection"]), data["centres"])
