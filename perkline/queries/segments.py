"""Queries for fitting, tuning, scoring and refreshing segments."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from perkline.clustering import dbscan
from perkline.clustering import silhouette as silhouettes
from perkline.clustering.model import SegmentModel
from perkline.clustering.neighbours import kth_distances
from perkline.clustering.projection import MODEL_INPUTS, PCA_COLUMNS, Projection
from perkline.functions.literals import double, wall_clock
from perkline.operators import comparisons, profiles
from perkline.operators.cleaning import fill_missing_with_zero
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule, filter_user_sessions
from perkline.operators.features import (
    union_and_sum,
    assemble_features,
    build_features,
    cap_features,
    aggregate_trip_totals,
    build_uncapped_features,
    aggregate_user_totals,
)
from perkline.plans import tuning
from perkline.plans.history import SegmentHistory
from perkline.plans.refresh import refresh_gold
from perkline.plans.segmentation import (
    DBSCAN_SETTINGS,
    FIVE_SEGMENTS,
    THREE_SEGMENTS,
    WARM_START,
    SegmentationSettings,
    fit_segments,
)
from perkline.queries.features import HISTORY_DATES, user_features
from perkline.runtime import new_temp_path, materialize
from perkline.schemas import TravelTables
from perkline.sources.gold import GoldLayer
from perkline.sources.models import load_model, save_model
from perkline.sources.tables import read_tables

NEW_USERS_FROM = datetime(2023, 1, 1)
MID_CAMPAIGN = datetime(2023, 5, 1)
LAST_FIT = datetime(2023, 7, 1)

CANDIDATE_RADII = (0.05, 0.1, 0.2, 0.5)

# Distances below this are floating-point error between users with identical features.
NEGLIGIBLE_DISTANCE = 1e-9


def warm_start(
    tables: TravelTables, rule: CohortRule = CAMPAIGN_RULE
) -> tuple[DataFrame, SegmentModel]:
    """Refit the three baseline segments from preset centroids and return the segments and model."""
    features = build_features(tables, rule)
    fit = fit_segments(features.rows, WARM_START)
    return fit.segments, fit.model(features.bounds)


def standing_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the baseline segments used by all reports: features, ``cluster_id`` and PCA coordinates."""
    return warm_start(read_tables(spark, sf_dir))[0]


def create_temp_gold(
    tables: TravelTables, rule: CohortRule = CAMPAIGN_RULE, csv: bool = False
) -> GoldLayer:
    """Create a temporary gold layer containing the ``warm_start`` segments and model."""
    spark = tables.users.sparkSession
    gold = GoldLayer(spark, new_temp_path(spark, "gold"))
    gold.overwrite(*warm_start(tables, rule), csv=csv)
    return gold


def save_and_reload_model(
    tables: TravelTables, rule: CohortRule = CAMPAIGN_RULE
) -> SegmentModel:
    """Save the ``warm_start`` model to a temporary path and load it back."""
    spark = tables.users.sparkSession
    model_path = new_temp_path(spark, "model")
    save_model(spark, warm_start(tables, rule)[1], model_path)
    return load_model(spark, model_path)


def standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the seven model inputs to z-scores, so that dollar amounts don't outweigh counts."""
    features = user_features(spark, sf_dir)
    projection = Projection.fit(features)
    z_scores = projection.standardize(features).select("user_id", *projection.z_columns)
    return z_scores.toDF("user_id", *MODEL_INPUTS)


def pca_project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each user onto the first two principal components, which are used for clustering."""
    features = user_features(spark, sf_dir)
    return Projection.fit(features).project(features).select("user_id", *PCA_COLUMNS)


def pca_explained_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the explained variance and feature loadings of each principal component."""
    return Projection.fit(user_features(spark, sf_dir)).component_table(spark)


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between model inputs to identify redundant features."""
    return Projection.fit(user_features(spark, sf_dir)).correlation_table(spark)


def segment_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment users with the defaults: standardisation, two-component PCA, then k-means with k=5.

    Keeps the best of ten initialisations and reports the explained variance and estimated silhouette score.
    """
    return _segment_with_summary(user_features(spark, sf_dir), FIVE_SEGMENTS)


def segment_users_no_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means with k=5 on all seven z-scores, avoiding the information loss of PCA.

    Keeps the best of ten initialisations and reports an estimated silhouette score.
    """
    return _segment_with_summary(
        user_features(spark, sf_dir), replace(FIVE_SEGMENTS, n_components=None)
    )


def kmeans_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user to one of three k-means segments, using the best of ten random initialisations."""
    fit = fit_segments(user_features(spark, sf_dir), THREE_SEGMENTS)
    return fit.segments.select("user_id", "cluster_id", *PCA_COLUMNS)


def warm_start_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the three baseline segments from preset centroids and write the segments and model to gold.

    Without random initialisation, results are deterministic and cluster IDs stay stable.
    """
    return create_temp_gold(read_tables(spark, sf_dir)).read()


def gold_parquet_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit three segments with random initialisation, write them to gold as Parquet and read them back."""
    features = build_features(read_tables(spark, sf_dir))
    fit = fit_segments(features.rows, THREE_SEGMENTS)
    gold = GoldLayer(spark, new_temp_path(spark, "gold"))
    return gold.overwrite(fit.segments, fit.model(features.bounds), csv=False)


def gold_csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the baseline segments to gold and read them back from the CSV copy."""
    return create_temp_gold(read_tables(spark, sf_dir), csv=True).read_csv()


def kmeans_restarts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the results of ten random k-means restarts to assess sensitivity to initialisation."""
    return tuning.compare_starts(pca_project(spark, sf_dir))


def choose_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare k-means cost and estimated silhouette score for k from 2 to 8, to help choose k."""
    return tuning.compare_cluster_counts(pca_project(spark, sf_dir))


def sampled_fit_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit three centroids on a sample, then assign all users, to segment very large datasets cheaply."""
    return tuning.segment_from_sample(pca_project(spark, sf_dir))


def silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact Euclidean silhouette score of the baseline segments.

    The score is near 1 for compact, well-separated segments and near 0 for overlapping ones.
    """
    return silhouettes.silhouette(standing_segments(spark, sf_dir), PCA_COLUMNS)


def approx_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the baseline segments' silhouette score to within 0.01, at a fraction of the exact cost."""
    return silhouettes.approx_silhouette(standing_segments(spark, sf_dir), PCA_COLUMNS)


def segment_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate the baseline segments: check that users keep their segment when their fold is held out."""
    return comparisons.compute_fold_stability(
        standing_segments(spark, sf_dir), WARM_START.start_centres
    )


def dbscan_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run DBSCAN on two principal components to find segments and outliers.

    Unlike k-means, DBSCAN needs no cluster count and labels outliers as noise, with ``cluster_id``
    -1.
    """
    return _segment_with_cluster_count(user_features(spark, sf_dir), DBSCAN_SETTINGS)


def dbscan_segments_no_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run DBSCAN on all seven z-scores to find segments and outliers.

    Preserves differences between users that PCA would discard, and reports the cluster count.
    """
    return _segment_with_cluster_count(
        user_features(spark, sf_dir), replace(DBSCAN_SETTINGS, n_components=None)
    )


def cluster_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the DBSCAN clusters and the users labelled as noise."""
    return profiles.cluster_count(
        dbscan.dbscan(pca_project(spark, sf_dir), PCA_COLUMNS)
    )


def dbscan_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each DBSCAN cluster's size, core point count and means, with the overall silhouette score."""
    fit = fit_segments(user_features(spark, sf_dir), DBSCAN_SETTINGS)
    profile = profiles.profile_density_clusters(fit.points)
    if fit.count_clusters() < 2:
        return profile.selectExpr("*", "double(NULL) AS overall_silhouette")
    scores = silhouettes.silhouette(fit.points, PCA_COLUMNS).select(
        "cluster_id", "overall_silhouette"
    )
    return profile.join(scores, "cluster_id")


def dbscan_quality_no_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the DBSCAN clusters fitted on all seven z-scores and estimate the overall silhouette score.

    In seven dimensions, the exact score would require all pairwise distances. The estimate
    is within 0.01 of the exact score.
    """
    fit = fit_segments(
        user_features(spark, sf_dir), replace(DBSCAN_SETTINGS, n_components=None)
    )
    score = double(fit.summarize(allowed_error=0.01).estimated_silhouette)
    return profiles.profile_density_clusters(fit.points).selectExpr(
        "*", f"{score} AS estimated_silhouette"
    )


def dbscan_eps_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clusters and core, border and noise points at four candidate radii, to tune DBSCAN's eps."""
    return dbscan.compare_radii(
        pca_project(spark, sf_dir), PCA_COLUMNS, CANDIDATE_RADII
    )


def dbscan_core_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the smallest eps at which each user is a core point, for tuning eps and scoring outliers."""
    core_distances = kth_distances(
        pca_project(spark, sf_dir), PCA_COLUMNS, dbscan.MIN_SAMPLES
    )
    distance_expr = (
        f"if(core_distance < {NEGLIGIBLE_DISTANCE}, 0D, core_distance) AS core_distance"
    )
    return core_distances.selectExpr("user_id", distance_expr)


def segment_method_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate the baseline k-means segments against the DBSCAN clusters.

    A high adjusted Rand index means that both algorithms find similar clusters.
    """
    kmeans_labels = standing_segments(spark, sf_dir).selectExpr(
        "user_id", *PCA_COLUMNS, "cluster_id AS kmeans_id"
    )
    combined_labels = dbscan.dbscan(kmeans_labels, PCA_COLUMNS).withColumnRenamed(
        "cluster_id", "dbscan_id"
    )
    contingency = comparisons.build_contingency_table(
        combined_labels, "kmeans_id", "dbscan_id", "share_of_kmeans"
    )
    return comparisons.with_adjusted_rand_index(contingency, "kmeans_id", "dbscan_id")


def score_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign new users to segments using a saved model fitted on existing users."""
    tables = read_tables(spark, sf_dir)
    is_existing_user = f"ifnull(sign_up_date < {wall_clock(NEW_USERS_FROM)}, false)"
    model = save_and_reload_model(
        replace(tables, users=tables.users.filter(is_existing_user))
    )
    new_user_features = build_uncapped_features(
        replace(tables, users=tables.users.filter(f"NOT {is_existing_user}"))
    )
    return model.score(new_user_features).select(
        "user_id", "cluster_id", *PCA_COLUMNS, "centre_distance"
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift in each model input against a model saved mid-campaign, to decide when to refit."""
    tables = read_tables(spark, sf_dir)
    return save_and_reload_model(tables, CohortRule(end=MID_CAMPAIGN)).drift(
        build_uncapped_features(tables)
    )


def gold_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold table as of the end of June, then upsert the users who have been active since."""
    tables = read_tables(spark, sf_dir)
    merged = refresh_gold(
        create_temp_gold(tables, CohortRule(end=LAST_FIT)), tables, since=LAST_FIT
    )
    return merged.select(
        "user_id",
        "outcome",
        "previous_cluster_id",
        "cluster_id",
        "n_sessions",
        *PCA_COLUMNS,
    )


def segment_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute user transitions between baseline segments from the early to the late campaign period."""
    tables = read_tables(spark, sf_dir)
    sessions = filter_user_sessions(tables.sessions).selectExpr(
        "*", f"session_start >= {wall_clock(MID_CAMPAIGN)} AS late"
    )
    totals = materialize(
        aggregate_user_totals(
            sessions,
            aggregate_trip_totals(tables.flights, tables.hotels),
            ["user_id", "late"],
        )
    )

    def build_period_features(predicate: str) -> DataFrame:
        return fill_missing_with_zero(
            assemble_features(
                tables.users, union_and_sum([totals.filter(predicate).drop("late")])
            )
        )

    overall_features = cap_features(build_period_features("true"))
    model = fit_segments(overall_features.rows, WARM_START).model(
        overall_features.bounds
    )
    return comparisons.compute_segment_migration(
        model.score(build_period_features("NOT late")),
        model.score(build_period_features("late")),
    )


def segment_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit on four dates and return each user's segment history (SCD Type 2); current rows have no end date.

    Each fit is initialised from the current positions of each segment's previous members, to keep IDs stable.
    """
    tables = read_tables(spark, sf_dir)
    history = SegmentHistory(spark, new_temp_path(spark, "history"))
    for as_of_date in HISTORY_DATES:
        history.run(tables, as_of_date)
    return history.read()


def _segment_with_summary(
    features: DataFrame, settings: SegmentationSettings
) -> DataFrame:
    fit = fit_segments(features, settings)
    fit.summarize()
    return fit.segments


def _segment_with_cluster_count(
    features: DataFrame, settings: SegmentationSettings
) -> DataFrame:
    fit = fit_segments(features, settings)
    fit.count_clusters()
    return fit.segments
