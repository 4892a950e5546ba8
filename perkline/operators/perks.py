"""Matching segments to perks and personas.

Each report first aggregates users by segment, so window functions run over a few aggregated rows
rather than user-level data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.numbers import exceeds_tolerance, stable_mean
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule, filter_user_sessions
from perkline.operators.features import union_and_sum
from perkline.operators.joins import summary_join
from perkline.operators.profiles import scale_across_clusters
from perkline.schemas import NOISE_CLUSTER_ID

# Perks keyed by the metric that indicates affinity for them. Ties go to the first perk listed.
PERKS = {
    "avg_clicks": "Exclusive Discounts",
    "nights": "1 Night Free",
    "avg_hotel_price": "Free Hotel Meal",
    "checked_bags": "Free Checked Bag",
    "avg_flight_fare": "No Cancellation Fees",
}
PERK_METRICS = tuple(PERKS)

DISCOUNTED_PRODUCTS = ("flight", "hotel")

# Marketing personas keyed by score column. Ties go to the first persona listed.
PERSONAS = {
    "efficiency_score": "Efficiency Travelers",
    "browser_score": "Browsers / Cost Optimizers",
    "flexibility_score": "Flexibility Seekers",
}


def perk_comparison(means: DataFrame) -> DataFrame:
    """Score each row of ``cluster_means`` on the metric associated with each perk."""
    when_clauses = " ".join(
        f"WHEN '{metric}' THEN '{perk}'" for metric, perk in PERKS.items()
    )
    return scale_across_clusters(means, PERK_METRICS).selectExpr(
        "cluster_id",
        "metric",
        f"CASE metric {when_clauses} END AS perk",
        "n_users",
        "mean_value",
        "scaled_value",
        "format_string('%.1f', mean_value) AS bar_label",
    )


def compute_anova(
    segments: DataFrame, metrics: Sequence[str] = PERK_METRICS
) -> DataFrame:
    """Run a one-way ANOVA across segments for each metric and report the segment with the highest mean."""
    anova_stats = (
        _compute_cluster_moments(segments, metrics)
        .groupBy("metric")
        .agg(
            F.expr("count(*) AS k"),
            F.expr("sum(n_users) AS n"),
            F.expr("sum(n_users * offset * offset) AS between_sum"),
            F.expr("sum(n_users * variance) AS within_sum"),
            F.expr("max_by(cluster_id, struct(mean, -cluster_id)) AS top_cluster_id"),
            F.expr("max(mean) AS top_mean"),
        )
    )
    metric_literals = ", ".join(map(repr, metrics))
    metrics_df = segments.sparkSession.sql(
        f"SELECT explode(array({metric_literals})) AS metric"
    )
    return metrics_df.join(anova_stats, "metric", "left").selectExpr(
        "metric",
        "try_divide(try_divide(between_sum, k - 1), try_divide(within_sum, n - k)) AS f_statistic",
        "try_divide(between_sum, between_sum + within_sum) AS eta_squared",
        "top_cluster_id",
        "top_mean",
    )


def compute_cluster_z_scores(segments: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each segment's ``n_users`` and mean z-score per metric, standardised over all users."""
    metric_window = "OVER (PARTITION BY metric)"
    total_variance = f"sum(n_users * (variance + offset * offset)) {metric_window} / sum(n_users) {metric_window}"
    return (
        _compute_cluster_moments(segments, metrics)
        .selectExpr("*", f"ifnull(try_divide(offset, sqrt({total_variance})), 0) AS z")
        .groupBy("cluster_id", "n_users")
        .agg(
            *(
                F.expr(f"max(z) FILTER (WHERE metric = '{name}') AS {name}")
                for name in metrics
            )
        )
    )


def assign_personas(segments: DataFrame) -> DataFrame:
    """Score each segment on every persona and assign the best match. The noise cluster's persona is null."""
    metrics = ("total_flights", "avg_clicks", "flight_discount", "cancellation_rate")
    scores = compute_cluster_z_scores(segments, metrics).selectExpr(
        "cluster_id",
        "n_users",
        "(total_flights - avg_clicks) / 2 AS efficiency_score",
        "(avg_clicks + flight_discount) / 2 AS browser_score",
        "cancellation_rate AS flexibility_score",
    )
    return scores.selectExpr("*", f"{_null_if_noise(_argmax_sql(PERSONAS))} AS persona")


def recommend_perks(segments: DataFrame) -> DataFrame:
    """Add the ``perk`` whose metric has the highest z-score in the user's segment, and its ``perk_score``."""
    top_perks = compute_cluster_z_scores(segments, PERK_METRICS).selectExpr(
        "cluster_id",
        f"{_null_if_noise(_argmax_sql(PERKS))} AS perk",
        f"{_null_if_noise(_greatest_sql(PERKS))} AS perk_score",
    )
    base_df = segments.drop("perk", "perk_score")
    return summary_join(base_df, top_perks, "cluster_id").select(
        *base_df.columns, "perk", "perk_score"
    )


def compute_discount_response(
    segments: DataFrame, sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Compute session conversion rates with and without a discount offer, per segment and product.

    Cancellation sessions are excluded because they repeat their trip's booking flags. Sessions with
    a null discount flag are also excluded. Offers aren't randomised, so ``rate_gap`` indicates where
    a discount is worth testing, not its causal effect.
    """
    indicator_exprs, struct_exprs = [], []
    for product in DISCOUNTED_PRODUCTS:
        is_offered = f"boolean({product}_discount)"
        is_booked = f"boolean({product}_booked)"
        for group, condition in (
            ("offered", is_offered),
            ("plain", f"NOT {is_offered}"),
        ):
            indicator_exprs.append(f"if({condition}, 1L, 0L) AS {product}_{group}")
            indicator_exprs.append(
                f"if({condition} AND {is_booked}, 1L, 0L) AS {product}_{group}_booked"
            )
        struct_exprs.append(f"""struct(
            '{product}' AS product,
            {product}_offered AS n_offered,
            {product}_plain AS n_plain,
            try_divide({product}_offered_booked, {product}_offered) AS offered_rate,
            try_divide({product}_plain_booked, {product}_plain) AS plain_rate
        )""")
    eligible_sessions = filter_user_sessions(sessions, rule).filter(
        "boolean(cancellation) IS NOT TRUE"
    )
    user_counts = union_and_sum(
        [eligible_sessions.selectExpr("user_id", *indicator_exprs)]
    )
    labelled_df = user_counts.join(
        segments.select("user_id", "cluster_id").distinct(), "user_id"
    )
    return (
        union_and_sum([labelled_df.drop("user_id")], ["cluster_id"])
        .selectExpr("cluster_id", f"inline(array({', '.join(struct_exprs)}))")
        .selectExpr("*", "offered_rate - plain_rate AS rate_gap")
    )


def _compute_cluster_moments(segments: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the mean, deviation from the grand mean (``offset``) and variance per segment and metric."""
    structs_sql = ", ".join(
        f"""struct('{name}' AS metric, {stable_mean(name)} AS mean,
            if({exceeds_tolerance(f'min({name})', f'max({name})')}, var_pop({name}), 0D) AS variance)"""
        for name in metrics
    )
    metric_window = "OVER (PARTITION BY metric)"
    grand_mean = f"sum(n_users * mean) {metric_window} / sum(n_users) {metric_window}"
    means_differ = exceeds_tolerance(
        f"min(mean) {metric_window}", f"max(mean) {metric_window}"
    )
    return (
        segments.groupBy("cluster_id")
        .agg(F.expr("count(*) AS n_users"), F.expr(f"array({structs_sql}) AS moments"))
        .selectExpr("cluster_id", "n_users", "inline(moments)")
        .selectExpr("*", f"if({means_differ}, mean - {grand_mean}, 0D) AS offset")
    )


def _greatest_sql(columns: Mapping[str, str]) -> str:
    return f"greatest({', '.join(columns)})"


def _argmax_sql(labels_by_column: Mapping[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN {column} THEN '{label}'" for column, label in labels_by_column.items()
    )
    return f"CASE {_greatest_sql(labels_by_column)} {when_clauses} END"


def _null_if_noise(expr: str) -> str:
    return f"if(cluster_id = {NOISE_CLUSTER_ID}, NULL, {expr})"
