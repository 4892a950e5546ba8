"""Segment a feature table: standardise, optionally apply PCA, then cluster."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from perkline.clustering import kmeans
from perkline.clustering.dbscan import EPS, MIN_SAMPLES, dbscan
from perkline.clustering.model import SegmentModel, segment_columns
from perkline.clustering.probes import Estimate, estimate_silhouettes
from perkline.clustering.projection import MODEL_INPUTS, Projection
from perkline.operators.profiles import cluster_count
from perkline.operators.quantiles import Bounds
from perkline.runtime import materialize
from perkline.sources.run_log import report

METHODS = ("kmeans", "dbscan")

# Error tolerance for the silhouette estimate in a run summary.
SUMMARY_ERROR = 0.02


@dataclass(frozen=True)
class SegmentationSettings:
    """Configuration for a segmentation run.

    If ``n_components`` is None, PCA is skipped and the z-scores are clustered directly. If ``start_centres``
    is set, it replaces the random k-means initialisation and cluster IDs follow the order of those centres.
    """

    method: str = "kmeans"
    inputs: Sequence[str] = MODEL_INPUTS
    n_components: int | None = 2
    n_clusters: int = 5
    n_starts: int = kmeans.N_STARTS
    seed: int = kmeans.SEED
    max_iterations: int = kmeans.MAX_ITERATIONS
    start_centres: kmeans.Centres | None = None
    eps: float = EPS
    min_samples: int = MIN_SAMPLES

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(
                f"unknown method {self.method!r}; choose from {', '.join(METHODS)}"
            )


FIVE_SEGMENTS = SegmentationSettings()
THREE_SEGMENTS = SegmentationSettings(n_clusters=3)
WARM_START = SegmentationSettings(start_centres=((-1.0, 0.0), (1.0, 1.0), (1.0, -1.0)))
DBSCAN_SETTINGS = SegmentationSettings(method="dbscan")


@dataclass(frozen=True)
class SegmentationSummary:
    """Quality metrics for a segmentation run. Metrics that don't apply are None."""

    n_users: int
    n_clusters: int
    explained_variance: float | None
    estimated_silhouette: float | None
    silhouette_error: float | None


@dataclass(frozen=True)
class SegmentationResult:
    """A fitted segmentation. ``points`` holds features, coordinates, ``cluster_id`` and, for DBSCAN, ``is_core``."""

    points: DataFrame
    feature_columns: list[str]
    projection: Projection
    centres: list[list[float]] | None

    @property
    def segments(self) -> DataFrame:
        """The unscaled features with ``cluster_id``, plus ``pca_x`` and ``pca_y`` if PCA was applied."""
        return self.points.select(
            *segment_columns(self.feature_columns, self.projection)
        )

    def model(self, bounds: Bounds) -> SegmentModel | None:
        """Return the fitted model with its feature clipping bounds, or None for DBSCAN, which has no centres."""
        if self.centres is None:
            return None
        clip_bounds = {metric: list(limits) for metric, limits in bounds.items()}
        return SegmentModel(clip_bounds, self.projection, self.centres)

    def count_clusters(self) -> int:
        """Log and return the number of non-empty clusters, excluding noise."""
        counts = cluster_count(self.points).first()
        report(self.points.sparkSession, "clusters", counts.asDict())
        return counts.n_clusters

    def estimate_silhouette(
        self, allowed_error: float = SUMMARY_ERROR
    ) -> Estimate | None:
        """Estimate the mean silhouette score in the clustering space. Return None for fewer than two clusters."""
        estimates = estimate_silhouettes(
            self.points, self.projection.coordinates, allowed_error=allowed_error
        )
        return estimates["cluster_id"]

    def summarize(self, allowed_error: float = SUMMARY_ERROR) -> SegmentationSummary:
        """Compute and log quality metrics. The silhouette score requires at least two clusters."""
        projection = self.projection
        n_clusters = self.count_clusters()
        variance = projection.explained_variance if projection.n_components else None
        silhouette = self.estimate_silhouette(allowed_error) if n_clusters > 1 else None
        summary = SegmentationSummary(
            projection.n_rows, n_clusters, variance, *(silhouette or (None, None))
        )
        report(self.points.sparkSession, "segmentation", asdict(summary))
        return summary


def fit_segments(
    features: DataFrame, settings: SegmentationSettings = FIVE_SEGMENTS
) -> SegmentationResult:
    """Fit segments to a feature table. Materialize ``features`` first, as it is scanned several times."""
    projection = Projection.fit(features, settings.inputs, settings.n_components)
    projected_df = projection.project(features)
    coordinate_columns = projection.coordinates
    if settings.method == "dbscan":
        points = materialize(
            dbscan(projected_df, coordinate_columns, settings.eps, settings.min_samples)
        )
        return SegmentationResult(points, features.columns, projection, None)
    centres = fit_centres(projected_df, coordinate_columns, settings)
    points = kmeans.assign_clusters(projected_df, coordinate_columns, centres)
    return SegmentationResult(points, features.columns, projection, centres)


def fit_centres(
    projected_df: DataFrame,
    coordinate_columns: Sequence[str],
    settings: SegmentationSettings,
) -> list[list[float]]:
    """Fit k-means centres from ``start_centres`` if set, otherwise keep the best of the random initialisations."""
    k = settings.n_clusters
    max_iterations = settings.max_iterations
    if settings.start_centres is not None:
        return kmeans.refit_centres(
            projected_df, coordinate_columns, settings.start_centres, max_iterations
        ).tolist()
    n_starts, seed = settings.n_starts, settings.seed
    fits = kmeans.fit_best_start(
        projected_df, coordinate_columns, [k], n_starts, seed, max_iterations
    )
    return fits[k].means.tolist()
