"""Backfill point-in-time snapshots of the feature table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.literals import double, wall_clock
from perkline.functions.numbers import clip
from perkline.operators.cleaning import fill_missing_with_zero
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule, filter_user_sessions
from perkline.operators.features import (
    CAPPED_METRICS,
    union_and_sum,
    assemble_features,
    aggregate_trip_totals,
    aggregate_user_totals,
)
from perkline.operators.quantiles import LOWER_CAP, UPPER_CAP, exact_quantiles
from perkline.runtime import materialize
from perkline.schemas import TravelTables

_KEYS = ("as_of_date", "user_id")


def backfill_features(
    tables: TravelTables,
    dates: Sequence[date],
    path: str,
    rule: CohortRule = CAMPAIGN_RULE,
) -> DataFrame:
    """Write the features as of the start of each date, and return the full history table.

    The table at ``path`` is partitioned by ``as_of_date``, and only the given dates are overwritten.
    Each date has its own cohort and caps, but all dates share the same scan of the sessions.
    """
    if not dates:
        raise ValueError("give at least one date to backfill")
    dates = sorted(set(dates))
    uncapped = materialize(_build_uncapped_history(tables, dates, rule))
    history, empty_dates = _cap_features_by_date(uncapped, dates)
    writer = history.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="as_of_date")
    # Dynamic overwrite skips partitions with no new rows, so clear their stale rows explicitly.
    for day in empty_dates:
        history.drop("as_of_date").limit(0).write.parquet(
            f"{path}/as_of_date={day}", mode="overwrite"
        )
    return (
        history.sparkSession.read.schema(history.schema)
        .parquet(path)
        .select(*history.columns)
    )


def _build_uncapped_history(
    tables: TravelTables, dates: list[date], rule: CohortRule
) -> DataFrame:
    """Aggregate each user's sessions between consecutive dates, then build features from cumulative totals."""
    date_cases = " ".join(
        f"WHEN session_start < {wall_clock(day)} THEN DATE '{day}'" for day in dates
    )
    sessions = (
        filter_user_sessions(tables.sessions, rule)
        .filter(f"session_start < {wall_clock(dates[-1])}")
        .selectExpr("*", f"CASE {date_cases} END AS as_of_date")
    )
    interval_totals = aggregate_user_totals(
        sessions, aggregate_trip_totals(tables.flights, tables.hotels), _KEYS
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    snapshot_dates = F.expr(
        f"explode(filter(array({date_literals}), day -> day >= as_of_date))"
    )
    cumulative_totals = union_and_sum(
        [interval_totals.withColumn("as_of_date", snapshot_dates)], _KEYS
    )
    features = fill_missing_with_zero(
        assemble_features(tables.users, cumulative_totals, rule, _KEYS)
    )
    return features.select(
        *_KEYS, *(name for name in features.columns if name not in _KEYS)
    )


def _cap_features_by_date(
    uncapped: DataFrame, dates: list[date]
) -> tuple[DataFrame, list[date]]:
    """Return the features capped at per-date quantiles, and the dates that have no rows."""
    metrics = [metric for metric in CAPPED_METRICS if metric in uncapped.columns]
    aliases = {
        (metric, day): f"{metric}_{day:%Y%m%d}" for metric in metrics for day in dates
    }
    metrics_by_date = uncapped.selectExpr(
        *(
            f"if(as_of_date = DATE '{day}', {m}, NULL) AS {alias}"
            for (m, day), alias in aliases.items()
        )
    )
    summaries = exact_quantiles(
        metrics_by_date, metrics_by_date.columns, (LOWER_CAP, UPPER_CAP)
    )

    def build_cap_clause(metric: str, day: date) -> str:
        bounds = map(double, summaries[aliases[metric, day]].quantiles)
        return f"WHEN DATE '{day}' THEN {clip(metric, *bounds)}"

    cap_exprs = {
        m: F.expr(
            f"CASE as_of_date {' '.join(build_cap_clause(m, d) for d in dates)} END"
        )
        for m in metrics
    }
    empty_dates = [
        day for day in dates if summaries[aliases[metrics[0], day]].count == 0
    ]
    return uncapped.withColumns(cap_exprs), empty_dates
