"""Tests for segment fitting, scoring and reporting queries against brute-force reference results."""

from dataclasses import dataclass
from math import comb, pi

import numpy as np
import pandas as pd
import pytest

from perkline.operators.perks import PERKS
from perkline.queries import (
    exports_sql,
    extracts_sql,
    features_sql,
    pipelines,
    reports,
    streams,
)
from perkline.queries import segments as queries
from perkline.sources.run_log import read_last_report
from tests import brute_force
from tests.brute_force import (
    FEATURE_COLUMNS,
    PCA_COLUMNS,
    ReferenceSegmentModel,
    build_uncapped_features,
)
from tests.support import (
    make_archive_records,
    assert_matches_frame,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

RADAR_COLUMNS = [
    "avg_clicks",
    "avg_flight_fare",
    "avg_hotel_price",
    "nights",
    "checked_bags",
]


@dataclass
class ReferenceSite:
    """A directory of input tables with its brute-force reference model and baseline segments."""

    folder: str
    model: ReferenceSegmentModel
    segments: pd.DataFrame

    @property
    def points(self):
        return self.segments[PCA_COLUMNS].to_numpy()

    @property
    def by_cluster(self):
        return self.segments.groupby("cluster_id")

    def mean_z_scores(self, metrics):
        values = self.segments[list(metrics)]
        return (
            ((values - values.mean()) / values.std(ddof=0))
            .groupby(self.segments.cluster_id)
            .mean()
        )


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def site(request):
    folder = request.getfixturevalue(request.param)
    uncapped = build_uncapped_features(folder)
    model = ReferenceSegmentModel.fit(uncapped)
    return ReferenceSite(folder, model, model.score(uncapped))


def to_pandas_sorted_by_user(df):
    return df.toArrow().to_pandas().sort_values("user_id", ignore_index=True)


def test_pca_projection(spark, site):
    assert_matches_frame(queries.pca_project(spark, site.folder), site.segments)


def test_pca_explained_variance(spark, site):
    ratios = site.model.variances / site.model.variances.sum()
    expected = [
        (i + 1, ratios[i], ratios[: i + 1].sum(), *site.model.components[i])
        for i in range(7)
    ]
    assert_same_rows(queries.pca_explained_variance(spark, site.folder), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.standing_segments,
        queries.warm_start_segments,
        queries.gold_csv_sink,
        reports.gold_scan,
    ],
)
def test_kmeans_warm_start(spark, site, query):
    assert_matches_frame(query(spark, site.folder), site.segments)


@pytest.mark.parametrize(
    ("query", "k"),
    [
        (queries.segment_users, 5),
        (queries.kmeans_segments, 3),
        (queries.gold_parquet_sink, 3),
    ],
)
def test_kmeans_random_init(spark, site, query, k):
    result = query(spark, site.folder)
    assert_matches_frame(result.drop("cluster_id"), site.segments)
    brute_force.assert_good_kmeans(
        site.points, to_pandas_sorted_by_user(result).cluster_id.to_numpy(), k
    )


def test_kmeans_random_init_without_pca(spark, site):
    result = queries.segment_users_no_pca(spark, site.folder)
    assert result.columns[-2:] == ["cancellation_rate", "cluster_id"]
    labels = to_pandas_sorted_by_user(result).cluster_id.to_numpy()
    brute_force.assert_good_kmeans(
        site.model.scale(site.segments), labels, 5, slack=1.1
    )


def assert_fit_matches_centroids(fit, points):
    centroids = fit.sort_values("cluster_id")[["centre_x", "centre_y"]].to_numpy()
    labels = brute_force.assign_clusters(points, centroids)
    assert list(fit.sort_values("cluster_id").n_users) == list(
        np.bincount(labels, minlength=len(fit))
    )
    assert fit.total_cost.to_numpy() == pytest.approx(
        ((points - centroids[labels]) ** 2).sum()
    )
    for cluster_id in set(labels):
        assert (
            np.linalg.norm(
                points[labels == cluster_id].mean(axis=0) - centroids[cluster_id]
            )
            <= 0.05
        )
    return labels


def test_kmeans_restarts(spark, site):
    result = queries.kmeans_restarts(spark, site.folder).toPandas()
    assert sorted(set(result.start_no)) == list(range(1, 11))
    for _, fit in result.groupby("start_no"):
        assert_fit_matches_centroids(fit, site.points)
    costs = result.groupby("start_no").total_cost.first()
    assert list(result.start_no[result.is_best]) == [costs.idxmin()] * 3
    assert costs.min() <= 1.05 * brute_force.cost(
        site.points, site.segments.cluster_id.to_numpy()
    )


def test_choose_k(spark, site):
    result = queries.choose_k(spark, site.folder).toPandas()
    assert result.groupby("k").size().to_dict() == {k: k for k in range(2, 9)}
    for k, fit in result.groupby("k"):
        labels = assert_fit_matches_centroids(fit, site.points)
        assert fit.total_cost.max() <= 1.1 * brute_force.best_kmeans_cost(
            site.points, k
        )
        exact_silhouette = brute_force.silhouette_scores(site.points, labels).mean()
        assert fit.overall_silhouette.to_numpy() == pytest.approx(
            exact_silhouette, abs=0.02
        )
    assert set(result.k[result.is_chosen]) == {
        result.groupby("k").overall_silhouette.max().idxmax()
    }


def test_kmeans_fit_on_sample(spark, site):
    result = to_pandas_sorted_by_user(queries.sampled_fit_segments(spark, site.folder))
    expected_size = min(max(0.1 * len(result), 2000), len(result))
    assert result.in_sample.sum() == pytest.approx(expected_size, rel=0.1)
    actual_cost = brute_force.cost(site.points, result.cluster_id.to_numpy())
    assert actual_cost <= 1.1 * brute_force.best_kmeans_cost(site.points, 3)


@pytest.mark.parametrize(
    ("query", "tolerance"),
    [(queries.silhouette, 1e-12), (queries.approx_silhouette, 1e-3)],
)
def test_silhouette(spark, site, query, tolerance):
    labels = site.segments.cluster_id.to_numpy()
    scores = brute_force.silhouette_scores(site.points, labels)
    expected = [
        (int(k), int((labels == k).sum()), scores[labels == k].mean(), scores.mean())
        for k in set(labels)
    ]
    assert_same_rows(query(spark, site.folder), expected, tolerance)


def test_segment_stability(spark, site):
    users = site.segments.assign(fold=site.segments.user_id % 5, same=False)
    for fold in range(5):
        is_holdout = (users.fold == fold).to_numpy()
        centroids = brute_force.fit_lloyd_kmeans(
            site.points[~is_holdout], brute_force.INITIAL_CENTROIDS
        )
        users.loc[is_holdout, "same"] = (
            brute_force.assign_clusters(site.points[is_holdout], centroids)
            == users.cluster_id[is_holdout]
        )
    expected = users.groupby(["fold", "cluster_id"], as_index=False).same.agg(
        n_users="size", n_same="sum", agreement="mean"
    )
    assert_matches_frame(queries.segment_stability(spark, site.folder), expected)


def test_dbscan_segments(spark, site):
    labels, _ = brute_force.dbscan(site.points, 0.5, 5)
    expected = site.segments.assign(cluster_id=labels)
    assert_matches_frame(queries.dbscan_segments(spark, site.folder), expected)
    counts = [(labels.max() + 1, (labels == -1).sum())]
    assert collect_sorted_rows(queries.cluster_count(spark, site.folder)) == counts


def test_dbscan_segments_without_pca(spark, site):
    labels, _ = brute_force.dbscan(site.model.scale(site.segments), 0.5, 5)
    expected = site.segments.assign(cluster_id=labels)
    assert_matches_frame(queries.dbscan_segments_no_pca(spark, site.folder), expected)


def test_dbscan_quality(spark, site):
    labels, is_core = brute_force.dbscan(site.points, 0.5, 5)
    groups = site.segments.assign(cluster_id=labels, core=is_core).groupby("cluster_id")
    score = (
        brute_force.silhouette_scores(site.points, labels).mean()
        if labels.max() > 0
        else np.nan
    )
    expected = (
        groups[FEATURE_COLUMNS]
        .mean()
        .assign(
            n_users=groups.size(),
            n_core=groups.core.sum(),
            n_clusters=labels.max() + 1,
            overall_silhouette=score,
        )
    )
    assert_matches_frame(
        queries.dbscan_quality(spark, site.folder), expected.reset_index()
    )


def test_dbscan_quality_without_pca(spark, site):
    points = site.model.scale(site.segments)
    labels, is_core = brute_force.dbscan(points, 0.5, 5)
    groups = site.segments.assign(cluster_id=labels, core=is_core).groupby("cluster_id")
    score = (
        brute_force.silhouette_scores(points, labels).mean()
        if labels.max() > 0
        else np.nan
    )
    expected = (
        groups[FEATURE_COLUMNS]
        .mean()
        .assign(
            n_users=groups.size(),
            n_core=groups.core.sum(),
            n_clusters=labels.max() + 1,
            estimated_silhouette=round(score, 4),
        )
    )
    assert_matches_frame(
        queries.dbscan_quality_no_pca(spark, site.folder), expected.reset_index()
    )


def test_dbscan_eps_sweep(spark, site):
    expected = []
    for eps in (0.05, 0.1, 0.2, 0.5):
        labels, is_core = brute_force.dbscan(site.points, eps, 5)
        sizes = np.bincount(labels[labels >= 0])
        counts = (
            len(sizes),
            is_core.sum(),
            sizes.sum() - is_core.sum(),
            (labels < 0).sum(),
        )
        expected.append((eps, *map(int, counts), int(sizes.max(initial=0))))
    assert_same_rows(queries.dbscan_eps_sweep(spark, site.folder), expected)


def test_dbscan_core_distances(spark, site):
    core_distances = np.partition(
        brute_force.pairwise_distances(site.points, site.points), 4
    )[:, 4]
    expected = site.segments.assign(core_distance=core_distances)
    assert_matches_frame(queries.dbscan_core_distances(spark, site.folder), expected)


def test_kmeans_dbscan_agreement(spark, site):
    labels = pd.DataFrame(
        {
            "kmeans_id": site.segments.cluster_id,
            "dbscan_id": brute_force.dbscan(site.points, 0.5, 5)[0],
        }
    )
    joint_pairs, kmeans_pairs, dbscan_pairs = (
        sum(comb(size, 2) for size in labels.groupby(keys).size())
        for keys in (["kmeans_id", "dbscan_id"], "kmeans_id", "dbscan_id")
    )
    chance_pairs = kmeans_pairs * dbscan_pairs / comb(len(labels), 2)
    expected = labels.value_counts().rename("n_users").reset_index()
    expected["share_of_kmeans"] = expected.n_users / expected.groupby(
        "kmeans_id"
    ).n_users.transform("sum")
    expected["adjusted_rand"] = (joint_pairs - chance_pairs) / (
        (kmeans_pairs + dbscan_pairs) / 2 - chance_pairs
    )
    assert_matches_frame(queries.segment_method_agreement(spark, site.folder), expected)


def test_score_new_users(spark, site):
    existing_user_filter = "coalesce(sign_up_date < '2023-01-01', false)"
    model = ReferenceSegmentModel.fit(
        build_uncapped_features(site.folder, users=existing_user_filter)
    )
    expected = model.score(
        build_uncapped_features(site.folder, users=f"NOT {existing_user_filter}")
    )
    assert_matches_frame(queries.score_new_users(spark, site.folder), expected)


def test_feature_drift(spark, site):
    model = ReferenceSegmentModel.fit(
        build_uncapped_features(site.folder, sessions="session_start < '2023-05-01'")
    )
    uncapped = build_uncapped_features(site.folder)
    capped = model.score(uncapped)[FEATURE_COLUMNS]
    stddevs = model.deviations.replace(np.inf, np.nan)
    expected = pd.DataFrame(
        {
            "n_users": len(capped),
            "fitted_mean": model.means,
            "current_mean": capped.mean(),
            "mean_shift": (capped.mean() - model.means) / stddevs,
            "spread_ratio": capped.std(ddof=0) / stddevs,
            "capped_share": (capped != uncapped[FEATURE_COLUMNS]).mean(),
        }
    )
    assert_matches_frame(
        queries.feature_drift(spark, site.folder), expected.reset_index(names="feature")
    )


def test_discount_response(spark, site):
    sql = "FROM sessions WHERE session_start >= '2023-01-04' AND user_id IS NOT NULL"
    sessions = run_sql(site.folder, f"{sql} AND cancellation IS NOT TRUE").to_pandas()
    expected = []
    for cluster_id, rows in sessions.merge(
        site.segments[["user_id", "cluster_id"]]
    ).groupby("cluster_id"):
        for product in ("flight", "hotel"):
            booked = rows[f"{product}_booked"].eq(True)
            has_discount = rows[f"{product}_discount"]
            discounted = booked[has_discount.eq(True)]
            full_price = booked[has_discount.eq(False)]
            rates = (
                discounted.mean(),
                full_price.mean(),
                discounted.mean() - full_price.mean(),
            )
            expected.append(
                (cluster_id, product, len(discounted), len(full_price), *rates)
            )
    result = reports.segment_discount_response(spark, site.folder)
    assert_matches_frame(result, pd.DataFrame(expected, columns=result.columns))


def test_gold_refresh(spark, site):
    training_features = build_uncapped_features(
        site.folder, sessions="session_start < '2023-07-01'"
    )
    model = ReferenceSegmentModel.fit(training_features)
    existing = model.score(training_features).set_index("user_id")
    active_user_filter = (
        "user_id IN (SELECT user_id FROM sessions WHERE session_start >= '2023-07-01')"
    )
    scored = model.score(
        build_uncapped_features(site.folder, users=active_user_filter)
    ).set_index("user_id")
    scored["outcome"] = np.where(
        scored.index.isin(existing.index), "updated", "inserted"
    )
    expected = pd.concat(
        [scored, existing[~existing.index.isin(scored.index)].assign(outcome="kept")]
    )
    expected["previous_cluster_id"] = existing.cluster_id.astype("Int64")
    assert_matches_frame(
        queries.gold_refresh(spark, site.folder), expected.reset_index()
    )


def test_segment_migration(spark, site):
    def predict_clusters(session_filter):
        scored = site.model.score(build_uncapped_features(site.folder, session_filter))
        return scored.set_index("user_id").cluster_id.astype("Int64")

    from_labels = predict_clusters("session_start < '2023-05-01'")
    to_labels = predict_clusters("session_start >= '2023-05-01'")
    transitions = pd.DataFrame({"from_cluster": from_labels, "to_cluster": to_labels})
    expected = (
        transitions.groupby(list(transitions), dropna=False)
        .size()
        .rename("n_users")
        .reset_index()
    )
    from_cluster_sizes = expected.groupby(
        "from_cluster", dropna=False
    ).n_users.transform("sum")
    expected["share_of_from"] = expected.n_users / from_cluster_sizes
    assert_matches_frame(queries.segment_migration(spark, site.folder), expected)


def test_stream_scoring(spark, site):
    model = ReferenceSegmentModel.fit(
        build_uncapped_features(site.folder, sessions="session_start < '2023-05-01'")
    )
    expected = model.score(build_uncapped_features(site.folder))
    assert_matches_frame(streams.stream_segment_scoring(spark, site.folder), expected)


def test_cluster_means(spark, site):
    expected = (
        site.by_cluster[FEATURE_COLUMNS].mean().assign(n_users=site.by_cluster.size())
    )
    assert_matches_frame(
        reports.cluster_stats(spark, site.folder), expected.reset_index()
    )


def expected_scaled_means(site):
    means = site.by_cluster[RADAR_COLUMNS].mean().rename_axis(columns="metric")
    scaled = (means - means.min()) / (means.max() - means.min())
    rows = pd.DataFrame(
        {"mean_value": means.stack(), "scaled_value": scaled.stack()}
    ).reset_index()
    return rows.assign(
        n_users=rows.cluster_id.map(site.by_cluster.size()),
        perk=rows.metric.map(PERKS),
        bar_label=rows.mean_value.map("{:.1f}".format),
    )


@pytest.mark.parametrize(
    "query", [reports.profile_minmax, reports.perk_metrics, reports.gold_report]
)
def test_scaled_means(spark, site, query):
    assert_matches_frame(query(spark, site.folder), expected_scaled_means(site))


def test_radar_series(spark, site):
    axes = pd.DataFrame(
        {"metric": [*RADAR_COLUMNS, RADAR_COLUMNS[0]], "point_index": range(6)}
    )
    expected = expected_scaled_means(site).merge(axes)
    expected["angle"] = 2 * pi * (expected.point_index % 5) / 5
    expected["series_label"] = "Cluster " + expected.cluster_id.astype(str)
    assert_matches_frame(reports.radar_series(spark, site.folder), expected)


def test_bootstrap_confidence_intervals(spark, site):
    rng = np.random.default_rng(0)
    result = reports.perk_intervals(spark, site.folder).collect()
    assert len(result) == 5 * site.by_cluster.ngroups
    for row in result:
        values = site.by_cluster.get_group(row.cluster_id)[row.metric].to_numpy()
        assert (row.n_users, row.mean_value) == (
            len(values),
            pytest.approx(values.mean()),
        )
        float_tolerance = 1e-9 * np.abs(values).max()
        assert (
            values.min() - float_tolerance
            <= row.ci_low
            <= row.ci_high
            <= values.max() + float_tolerance
        )
        if len(values) >= 100:
            means = [rng.choice(values, len(values)).mean() for _ in range(10_000)]
            ci_tolerance = values.std() / len(values) ** 0.5 / 2 + float_tolerance
            expected_bounds = np.quantile(means, [0.025, 0.975])
            assert [row.ci_low, row.ci_high] == pytest.approx(
                expected_bounds, abs=ci_tolerance
            )


def test_anova(spark, site):
    expected = []
    n = len(site.segments)
    k = site.by_cluster.ngroups
    for metric in PERKS:
        values = site.segments[metric]
        fitted = site.by_cluster[metric].transform("mean")
        ss_between = ((fitted - values.mean()) ** 2).sum()
        ss_within = ((values - fitted) ** 2).sum()
        means = site.by_cluster[metric].mean()
        statistics = (
            ss_between / (k - 1) / (ss_within / (n - k)),
            ss_between / (ss_between + ss_within),
        )
        expected.append((metric, *statistics, int(means.idxmax()), means.max()))
    assert_same_rows(reports.perk_hypothesis_tests(spark, site.folder), expected)


def test_personas(spark, site):
    z = site.mean_z_scores(
        ["total_flights", "avg_clicks", "flight_discount", "cancellation_rate"]
    )
    scores = pd.DataFrame(
        {
            "efficiency_score": (z.total_flights - z.avg_clicks) / 2,
            "browser_score": (z.avg_clicks + z.flight_discount) / 2,
            "flexibility_score": z.cancellation_rate,
        }
    )
    names = np.array(
        ["Efficiency Travelers", "Browsers / Cost Optimizers", "Flexibility Seekers"]
    )
    expected = scores.assign(
        persona=names[scores.values.argmax(axis=1)], n_users=site.by_cluster.size()
    )
    assert_matches_frame(
        reports.segment_personas(spark, site.folder), expected.reset_index()
    )


def test_recommended_perks(spark, site):
    z = site.mean_z_scores(PERKS)
    top_perks = pd.DataFrame(
        {"perk": z.idxmax(axis=1).map(PERKS), "perk_score": z.max(axis=1)}
    )
    expected = site.segments.join(top_perks, on="cluster_id")
    assert_matches_frame(reports.recommend_perk(spark, site.folder), expected)


def test_households(spark, site):
    household_columns = ["has_children", "married"]
    expected = site.segments.groupby(
        ["cluster_id", *household_columns], as_index=False
    ).cancellation_rate.agg(n_users="size", cancellation_rate="mean")
    expected["share_of_cluster"] = expected.n_users / expected.groupby(
        "cluster_id"
    ).n_users.transform("sum")
    overall_share = expected.groupby(household_columns).n_users.transform("sum") / len(
        site.segments
    )
    expected["lift"] = expected.share_of_cluster / overall_share
    assert_matches_frame(reports.segment_households(spark, site.folder), expected)


def test_exemplars(spark, site):
    centroid_distances = np.linalg.norm(
        site.points - site.by_cluster[PCA_COLUMNS].transform("mean"), axis=1
    )
    users = site.segments.assign(
        mean_distance=centroid_distances, order=centroid_distances.round(9)
    )
    users = users.sort_values(["order", "user_id"])
    users["exemplar_rank"] = users.groupby("cluster_id").cumcount() + 1
    assert_matches_frame(
        reports.segment_exemplars(spark, site.folder), users[users.exemplar_rank <= 10]
    )


def test_scatter_grid(spark, site):
    cell_x, cell_y = np.floor(site.points.T * 4).astype(int)
    cells = pd.DataFrame(
        {"cell_x": cell_x, "cell_y": cell_y, "cluster_id": site.segments.cluster_id}
    )
    expected = cells.value_counts().rename("n_users").reset_index()
    expected["share_of_cell"] = expected.n_users / expected.groupby(
        ["cell_x", "cell_y"]
    ).n_users.transform("sum")
    assert_matches_frame(reports.segment_scatter_grid(spark, site.folder), expected)


def test_trip_value(spark, site):
    user_trips = run_sql(
        site.folder,
        """
        SELECT DISTINCT user_id, trip_id,
            EXISTS (FROM sessions c WHERE c.trip_id = s.trip_id AND c.cancellation) AS is_cancelled,
            (SELECT coalesce(avg(base_fare_usd), 0) FROM flights f
             WHERE f.trip_id = s.trip_id AND NOT isnan(base_fare_usd)) AS flight,
            (SELECT coalesce(avg((check_out_time::DATE - check_in_time::DATE) * rooms * price), 0)
             FROM (SELECT *, hotel_per_room_usd AS price FROM hotels) h
             WHERE h.trip_id = s.trip_id AND check_out_time::DATE > check_in_time::DATE
               AND NOT isnan(price)) AS hotel
        FROM sessions s
        WHERE session_start >= '2023-01-04' AND trip_id IS NOT NULL AND user_id IS NOT NULL
        """,
    ).to_pandas()
    trips = user_trips.merge(site.segments[["user_id", "cluster_id"]]).drop_duplicates(
        ["cluster_id", "trip_id"]
    )
    expected = trips.groupby(["cluster_id", "is_cancelled"], as_index=False).agg(
        n_trips=("trip_id", "size"),
        flight_value_usd=("flight", "sum"),
        hotel_value_usd=("hotel", "sum"),
    )
    assert_matches_frame(reports.segment_trip_value(spark, site.folder), expected)


LOADED_TABLES = {
    name: exports_sql.loaded_rows_sql(name)
    for name in ("users", "sessions", "flights", "hotels")
}
EXTRACTED_TABLES = {
    "users": extracts_sql.USERS_OF_2022,
    "sessions": extracts_sql.SESSIONS_OF_2022_USERS,
    "flights": extracts_sql.FLIGHTS_OF_2022_USERS,
    "hotels": extracts_sql.STAYS_OF_2022_USERS,
}


@pytest.mark.parametrize(
    ("query", "inputs", "tables"),
    [
        (pipelines.end_to_end, LOADED_TABLES, "medium_dir"),
        (pipelines.source_to_gold, EXTRACTED_TABLES, "medium_dir"),
        (pipelines.source_to_gold, EXTRACTED_TABLES, "odd_dir"),
    ],
)
def test_pipeline_end_to_end(spark, request, query, inputs, tables):
    folder = request.getfixturevalue(tables)
    sql = f"""
    WITH {", ".join(f"new_{name} AS ({subquery})" for name, subquery in inputs.items())}
    FROM (
        WITH {", ".join(f"{name} AS (FROM new_{name})" for name in inputs)}
        {features_sql.UNCAPPED_FEATURES}
    )
    """
    uncapped = run_sql(folder, sql).to_pandas()
    result = query(spark, folder)
    assert_matches_frame(
        result.drop("cluster_id"), ReferenceSegmentModel.fit(uncapped).score(uncapped)
    )
    gold = to_pandas_sorted_by_user(result)
    brute_force.assert_good_kmeans(
        gold[PCA_COLUMNS].to_numpy(), gold.cluster_id.to_numpy(), 3
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (queries.pca_explained_variance, 7),
        (queries.segment_users, 0),
        (queries.kmeans_restarts, 0),
        (queries.choose_k, 0),
        (queries.sampled_fit_segments, 0),
        (queries.segment_stability, 0),
        (queries.dbscan_quality, 0),
        (queries.dbscan_quality_no_pca, 0),
        (queries.dbscan_eps_sweep, 4),
        (queries.dbscan_core_distances, 0),
        (queries.score_new_users, 0),
        (queries.feature_drift, 7),
        (queries.gold_refresh, 0),
        (queries.segment_migration, 0),
        (reports.gold_report, 0),
        (reports.perk_hypothesis_tests, 5),
        (reports.recommend_perk, 0),
        (reports.segment_exemplars, 0),
        (streams.stream_segment_scoring, 0),
        (pipelines.source_to_gold, 0),
    ],
)
def test_empty_tables(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows


def test_header_only_exports_produce_empty_gold(spark, tmp_path):
    exports = {f"{name}.csv": ["user_id,trip_id"] for name in LOADED_TABLES}
    folder = write_tables(tmp_path, **make_archive_records(exports))
    assert pipelines.end_to_end(spark, folder).collect() == []


def test_exports_without_bookings_raise_on_missing_model_inputs(spark, empty_dir):
    with pytest.raises(
        ValueError, match="avg_flight_fare, avg_hotel_price, nights, checked_bags"
    ):
        pipelines.end_to_end(spark, empty_dir)


def test_segment_history(spark, site):
    history_rows, current_by_user = [], {}
    for as_of_date, rows in (
        run_sql(site.folder, features_sql.FEATURE_HISTORY)
        .to_pandas()
        .groupby("as_of_date")
    ):
        z_scores = (
            (
                (rows[FEATURE_COLUMNS] - rows[FEATURE_COLUMNS].mean())
                / rows[FEATURE_COLUMNS].std(ddof=0)
            )
            .fillna(0)
            .to_numpy()
        )
        components = np.linalg.eigh(z_scores.T @ z_scores)[1][:, :-3:-1]
        points = z_scores @ (
            components * np.sign(components[np.abs(components).argmax(axis=0), [0, 1]])
        )
        prev_labels = np.array(
            [
                current_by_user[user_id][3] if user_id in current_by_user else -1
                for user_id in rows.user_id
            ]
        )
        initial_centroids = [
            points[prev_labels == k].mean(axis=0) if k in prev_labels else centroid
            for k, centroid in enumerate(brute_force.INITIAL_CENTROIDS)
        ]
        labels = brute_force.assign_clusters(
            points, brute_force.fit_lloyd_kmeans(points, np.array(initial_centroids))
        )
        for user_id, label in zip(
            rows.user_id[labels != prev_labels], labels[labels != prev_labels].tolist()
        ):
            if user_id in current_by_user:
                current_by_user[user_id][2] = as_of_date
            current_by_user[user_id] = [user_id, as_of_date, None, label]
            history_rows.append(current_by_user[user_id])
    assert len(history_rows) > len(current_by_user)
    assert_same_rows(
        queries.segment_history(spark, site.folder), list(map(tuple, history_rows))
    )


def test_runs_log_summary_metrics(spark, site):
    labels = to_pandas_sorted_by_user(
        queries.segment_users(spark, site.folder)
    ).cluster_id.to_numpy()
    feature_report = read_last_report(spark, "features")
    summary = read_last_report(spark, "segmentation")
    caps = build_uncapped_features(site.folder)[brute_force.CAPPED_COLUMNS].quantile(
        [0.01, 0.99]
    )
    bounds = {name: pytest.approx(list(caps[name])) for name in caps}
    assert feature_report == {"n_users": len(labels), "exact": True, "bounds": bounds}
    assert (summary["n_users"], summary["n_clusters"]) == (len(labels), 5)
    assert summary["explained_variance"] == pytest.approx(
        site.model.variances[:2].sum() / site.model.variances.sum()
    )
    exact_silhouette = brute_force.silhouette_scores(site.points, labels).mean()
    assert (
        abs(summary["estimated_silhouette"] - exact_silhouette)
        <= summary["silhouette_error"] + 1e-4
    )

    dbscan_labels = to_pandas_sorted_by_user(
        queries.dbscan_segments(spark, site.folder)
    ).cluster_id
    assert read_last_report(spark, "clusters") == {
        "n_clusters": dbscan_labels.max() + 1,
        "n_noise": (dbscan_labels < 0).sum(),
    }
