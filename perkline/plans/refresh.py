"""Update the gold layer without refitting: add perks, and rescore users with the saved model."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from perkline.operators.cohort import (
    CAMPAIGN_RULE,
    CohortRule,
    filter_sessions_in_period,
)
from perkline.operators.features import build_uncapped_features
from perkline.operators.joins import semi_join, lookup_join, summary_join
from perkline.operators.perks import recommend_perks
from perkline.runtime import materialize
from perkline.schemas import TravelTables
from perkline.sources.gold import GoldLayer


def publish_perks(gold: GoldLayer) -> DataFrame:
    """Add each user's recommended perk to the gold table, and return the updated table."""
    return gold.revise(recommend_perks(gold.read_for_revision()))


def refresh_gold(
    gold: GoldLayer,
    tables: TravelTables,
    since: datetime,
    rule: CohortRule = CAMPAIGN_RULE,
    recent_df: DataFrame | None = None,
) -> DataFrame:
    """Rescore and upsert engaged users with a session at or after ``since``; other users are unchanged.

    Returns the merged gold table with each user's ``outcome`` (inserted, updated or kept) and
    ``previous_cluster_id``. The write is idempotent. Pass the recent sessions as ``recent_df`` when
    they can be read more cheaply than by scanning all sessions.
    """
    existing_gold = gold.read_for_revision()
    recent_df = filter_sessions_in_period(
        tables.sessions if recent_df is None else recent_df, CohortRule(start=since)
    )
    active_tables = replace(
        tables, users=materialize(semi_join(tables.users, recent_df, "user_id"))
    )
    scored = (
        gold.model()
        .score(build_uncapped_features(active_tables, rule))
        .drop("centre_distance")
    )
    if "perk" in existing_gold.columns:
        perks = existing_gold.select("cluster_id", "perk", "perk_score").distinct()
        scored = summary_join(scored, perks, "cluster_id", "left")
    previous_assignments = existing_gold.selectExpr(
        "user_id", "cluster_id AS previous_cluster_id"
    ).distinct()
    upserts = materialize(scored.join(previous_assignments, "user_id", "left"))

    merged = gold.upsert(upserts.drop("previous_cluster_id"))
    outcomes = upserts.selectExpr(
        "user_id",
        "nvl2(previous_cluster_id, 'updated', 'inserted') AS outcome",
        "previous_cluster_id",
    )
    return lookup_join(merged, outcomes.distinct(), "user_id", "left").selectExpr(
        *merged.columns,
        "ifnull(outcome, 'kept') AS outcome",
        "nvl2(outcome, previous_cluster_id, cluster_id) AS previous_cluster_id",
    )
