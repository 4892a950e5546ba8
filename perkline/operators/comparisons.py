"""Comparison of cluster assignments for the same users across methods, folds or periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.clustering.kmeans import Centres, refit_without_folds
from perkline.clustering.projection import PCA_COLUMNS
from perkline.functions.numbers import nearest_centre
from perkline.operators.joins import summary_join
from perkline.runtime import materialize


def build_contingency_table(
    labels: DataFrame, first_col: str, second_col: str, share_col: str
) -> DataFrame:
    """Count ``n_users`` per label pair and add their proportion of the ``first_col`` group as ``share_col``."""
    counts = materialize(
        labels.groupBy(first_col, second_col).agg(F.expr("count(*) AS n_users"))
    )
    # Wrap the label in an array to get a null-safe join key.
    keyed_df = counts.selectExpr("*", f"array({first_col}) AS _first")
    group_sizes = keyed_df.groupBy("_first").agg(F.expr("sum(n_users) AS _size"))
    return summary_join(keyed_df, group_sizes, "_first").selectExpr(
        *counts.columns, f"n_users / _size AS {share_col}"
    )


def with_adjusted_rand_index(
    contingency_df: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Add the adjusted Rand index (Hubert and Arabie, 1985) to the output of ``build_contingency_table``.

    The index is 1 for equivalent clusterings and near 0 for independent ones.
    """

    def count_pairs(*group_cols: str) -> Column:
        group_sizes = contingency_df.groupBy(*group_cols).agg(
            F.expr("sum(n_users) AS size")
        )
        return group_sizes.selectExpr("sum(size * (size - 1D) / 2)").scalar()

    groupings = {
        "in_both": (first_col, second_col),
        "in_first": (first_col,),
        "in_second": (second_col,),
        "n_pairs": (),
    }
    pair_counts = contingency_df.withColumns(
        {name: count_pairs(*cols) for name, cols in groupings.items()}
    )
    numerator = "n_pairs * in_both - in_first * in_second"
    denominator = "n_pairs * (in_first + in_second) / 2 - in_first * in_second"
    ari_sql = f"ifnull(try_divide({numerator}, {denominator}), 1)"
    return pair_counts.selectExpr(
        *contingency_df.columns, f"{ari_sql} AS adjusted_rand"
    )


def compute_segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count segment transitions between two periods. A null segment means not engaged in that period."""
    transitions = before.selectExpr("user_id", "cluster_id AS from_cluster").join(
        after.selectExpr("user_id", "cluster_id AS to_cluster"), "user_id", "full"
    )
    return build_contingency_table(
        transitions, "from_cluster", "to_cluster", "share_of_from"
    )


def compute_fold_stability(
    segments: DataFrame,
    initial_centres: Centres,
    n_folds: int = 5,
    feature_cols: Sequence[str] = PCA_COLUMNS,
) -> DataFrame:
    """Count users per fold and segment whose assignment is unchanged after refitting with their fold held out."""
    folds_df = segments.withColumn("fold", F.expr(f"int(pmod(user_id, {n_folds}))"))
    when_clauses = " ".join(
        f"WHEN {fold} THEN {nearest_centre(feature_cols, centres)}"
        for fold, centres in enumerate(
            refit_without_folds(folds_df, feature_cols, initial_centres, n_folds)
        )
    )
    return (
        folds_df.groupBy("fold", "cluster_id")
        .agg(
            F.expr("count(*) AS n_users"),
            F.expr(f"count_if(cluster_id = CASE fold {when_clauses} END) AS n_same"),
        )
        .selectExpr("*", "n_same / n_users AS agreement")
    )
