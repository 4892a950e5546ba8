"""Brute-force reference implementations of the clustering algorithms, for inputs that fit in memory."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from perkline.queries.features_sql import UNCAPPED_FEATURES
from tests.support import run_sql

FEATURE_COLUMNS = [
    "avg_clicks",
    "total_flights",
    "cancellation_rate",
    "avg_flight_fare",
    "avg_hotel_price",
    "nights",
    "checked_bags",
]
CAPPED_COLUMNS = ["avg_clicks", "avg_flight_fare", "avg_hotel_price", "nights"]
PCA_COLUMNS = ["pca_x", "pca_y"]
INITIAL_CENTROIDS = np.array([[-1.0, 0.0], [1.0, 1.0], [1.0, -1.0]])


def pairwise_distances(points, other_points):
    return np.sqrt(
        sum(
            (a[:, None] - b) ** 2 for a, b in zip(points.T, other_points.T, strict=True)
        )
    )


def assign_clusters(points, centroids):
    return pairwise_distances(points, centroids).argmin(axis=1)


def fit_lloyd_kmeans(points, centroids, tolerance=1e-4):
    for _ in range(300):
        labels = assign_clusters(points, centroids)
        new_centroids = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else centroid
                for k, centroid in enumerate(centroids)
            ]
        )
        centroids, shift = new_centroids, ((new_centroids - centroids) ** 2).sum()
        if shift <= tolerance:
            break
    return centroids


def cost(points, labels):
    return sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in set(labels)
    )


def best_kmeans_cost(points, k):
    """Return the lowest cost across ten k-means++ initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        costs.append(
            cost(
                points,
                assign_clusters(
                    points, fit_lloyd_kmeans(points, centroids, tolerance=1e-12)
                ),
            )
        )
    return min(costs)


def assert_good_kmeans(points, labels, k, slack=1.05):
    assert set(labels) == set(range(k))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    assert (assign_clusters(points, centroids) == labels).mean() >= 0.99
    assert cost(points, labels) <= slack * best_kmeans_cost(points, k)


def dbscan(points, eps, min_samples):
    """Return cluster labels and core point flags. Points must be sorted by ascending id."""
    adjacency = pairwise_distances(points, points) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] == -1:
            label, frontier = labels.max() + 1, [seed]
            while len(frontier):
                reached = adjacency[frontier].any(axis=0) & (labels == -1)
                labels[reached] = label
                frontier = np.flatnonzero(reached & is_core)
    return labels, is_core


def silhouette_scores(points, labels):
    """Return the silhouette coefficient of each point."""
    scores = np.zeros(len(points))
    cluster_masks = {label: labels == label for label in set(labels)}
    for index, own_label in enumerate(labels):
        distances = pairwise_distances(points[[index]], points)[0]
        if cluster_masks[own_label].sum() > 1:
            intra_distance = distances[cluster_masks[own_label]].sum() / (
                cluster_masks[own_label].sum() - 1
            )
            inter_distance = min(
                distances[mask].mean()
                for label, mask in cluster_masks.items()
                if label != own_label
            )
            scores[index] = (inter_distance - intra_distance) / (
                max(intra_distance, inter_distance) or 1
            )
    return scores


def build_uncapped_features(folder, sessions="true", users="true"):
    """Build uncapped features ordered by user id, filtering on the ``sessions`` and ``users`` SQL predicates."""
    sql = f"""
    WITH some_sessions AS (FROM sessions WHERE {sessions}), some_users AS (FROM users WHERE {users})
    FROM (WITH sessions AS (FROM some_sessions), users AS (FROM some_users) {UNCAPPED_FEATURES})
    ORDER BY user_id
    """
    return run_sql(folder, sql).to_pandas()


@dataclass
class ReferenceSegmentModel:
    """Reference pipeline: outlier capping, standard scaling, two-component PCA and warm-started k-means."""

    caps: pd.DataFrame
    means: pd.Series
    deviations: pd.Series
    variances: np.ndarray
    components: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, uncapped_df):
        caps = uncapped_df[CAPPED_COLUMNS].quantile([0.01, 0.99])
        features_df = _cap_features(uncapped_df, caps)[FEATURE_COLUMNS]
        means = features_df.mean()
        stddevs = features_df.std(ddof=0).where(features_df.nunique() > 1, np.inf)
        scaled = ((features_df - means) / stddevs).to_numpy()
        _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
        components *= np.sign([row[np.abs(row).argmax()] for row in components])[
            :, None
        ]
        centroids = fit_lloyd_kmeans(scaled @ components[:2].T, INITIAL_CENTROIDS)
        return cls(caps, means, stddevs, singular_values**2, components, centroids)

    def scale(self, capped_df):
        return ((capped_df[FEATURE_COLUMNS] - self.means) / self.deviations).to_numpy()

    def score(self, uncapped_df):
        capped_df = _cap_features(uncapped_df, self.caps)
        points = self.scale(capped_df) @ self.components[:2].T
        return capped_df.assign(
            cluster_id=assign_clusters(points, self.centres),
            pca_x=points[:, 0],
            pca_y=points[:, 1],
            centre_distance=pairwise_distances(points, self.centres).min(axis=1),
        )


def _cap_features(features_df, caps):
    return features_df.assign(
        **{name: features_df[name].clip(*caps[name]) for name in CAPPED_COLUMNS}
    )
