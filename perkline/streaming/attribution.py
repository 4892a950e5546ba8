"""Attribute flights to users by incrementally joining the session and flight streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perkline.operators.cleaning import nan_to_null
from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule, get_trip_visits
from perkline.operators.joins import semi_join, many_to_many_join
from perkline.schemas import to_ddl
from perkline.sources.appended_table import AppendOnlyTable
from perkline.streaming.runner import for_each_multi_table_batch

_SESSION_COLUMNS = ("user_id", "session_id", "session_start", "cancellation", "trip_id")
_FLIGHT_COLUMNS = ("departure_time", "base_fare_usd", "checked_bags", "seats")


def attribute_flights(
    sessions: DataFrame,
    flights: DataFrame,
    folder: str,
    rule: CohortRule = CAMPAIGN_RULE,
) -> DataFrame:
    """Join sessions to flights on ``trip_id`` and append each matching pair to ``folder/pairs``.

    Either side may arrive arbitrarily late, so both are retained indefinitely. They are stored in tables
    rather than streaming state, which would pin each trip to a single partition. Each batch's joins are
    salted for the trip ids that are skewed at that point.
    """
    spark = sessions.sparkSession
    join_inputs = {
        "visits": get_trip_visits(sessions, rule).select(*_SESSION_COLUMNS),
        "flights": nan_to_null(
            flights.filter("trip_id IS NOT NULL").select("trip_id", *_FLIGHT_COLUMNS)
        ),
    }
    visits_table, flights_table = (
        AppendOnlyTable(spark, f"{folder}/{name}", to_ddl(dict(df.dtypes)))
        for name, df in join_inputs.items()
    )
    column_types = dict(join_inputs["visits"].dtypes + join_inputs["flights"].dtypes)
    pairs_table = AppendOnlyTable(spark, f"{folder}/pairs", to_ddl(column_types))

    def join_on_trip(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        return many_to_many_join(
            new_df, semi_join(stored_df, new_df, "trip_id"), "trip_id"
        ).select(*column_types)

    def process_batch(batch_id: int, batch_dfs: dict[str, DataFrame]) -> None:
        new_visits = visits_table.append(batch_id, batch_dfs["visits"])
        new_flights = flights_table.append(batch_id, batch_dfs["flights"])
        pairs_table.append(
            batch_id,
            join_on_trip(new_visits, flights_table.read()).union(
                join_on_trip(new_flights, visits_table.read(before=batch_id))
            ),
        )

    for_each_multi_table_batch(join_inputs, folder, process_batch)
    return pairs_table.read()
