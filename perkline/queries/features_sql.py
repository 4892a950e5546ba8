"""DuckDB SQL for the feature table and its statistics, enumerating every session-booking pair."""

from perkline.clustering.projection import MODEL_INPUTS
from perkline.operators.features import CAPPED_METRICS
from perkline.queries.cohort_sql import (
    CAMPAIGN_SESSIONS,
    COHORT_SESSION_FLIGHTS,
    COHORT_SESSION_STAYS,
)
from perkline.queries.extracts_sql import FLIGHTS, USERS


def _winsorize_sql(source_sql: str, *columns: str) -> str:
    capped_exprs = [f"""CASE WHEN {name} IS NOT NULL THEN least(
            greatest({name}::DOUBLE, quantile_cont({name}::DOUBLE, 0.01) OVER ()),
            quantile_cont({name}::DOUBLE, 0.99) OVER ()
        ) END AS {name}""" for name in columns]
    return f"SELECT * REPLACE ({', '.join(capped_exprs)}) FROM ({source_sql})"


USER_ATTRIBUTES = f"""
SELECT user_id, has_children, married, home_airport_lat, home_airport_lon FROM {USERS}
"""

SESSION_METRICS = f"""
SELECT user_id, count(session_id) AS n_sessions, avg(page_clicks) AS avg_clicks,
       count(*) FILTER (cancellation) AS total_cancellations,
       avg(flight_discount::INT) AS flight_discount,
       count(*) FILTER (flight_booked) AS total_flights,
       count(*) FILTER (hotel_booked) AS hotel_booked,
       if(n_sessions > 0, total_cancellations / n_sessions, 0) AS cancellation_rate
FROM ({CAMPAIGN_SESSIONS}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

CANCELLATION_RATES = f"SELECT user_id, cancellation_rate FROM ({SESSION_METRICS})"

FLIGHT_METRICS = f"""
SELECT user_id, avg(checked_bags) AS checked_bags, avg(base_fare_usd) AS avg_flight_fare,
       avg(seats) AS seats
FROM ({COHORT_SESSION_FLIGHTS}) GROUP BY user_id
"""

HOTEL_METRICS = f"""
SELECT user_id, avg(nights) AS nights, avg(hotel_per_room_usd) AS avg_hotel_price
FROM ({COHORT_SESSION_STAYS}) GROUP BY user_id
"""

UNFILLED_FEATURES = f"""
SELECT * EXCLUDE (cancellation_rate), cancellation_rate
FROM ({USER_ATTRIBUTES})
JOIN ({SESSION_METRICS}) USING (user_id)
LEFT JOIN ({FLIGHT_METRICS}) USING (user_id)
LEFT JOIN ({HOTEL_METRICS}) USING (user_id)
WHERE n_sessions > 1 OR total_flights > 0 OR hotel_booked > 0
"""

UNCAPPED_FEATURES = f"""
SELECT user_id, coalesce(has_children, false) AS has_children, coalesce(married, false) AS married,
       coalesce(COLUMNS(* EXCLUDE (user_id, has_children, married)), 0)
FROM ({UNFILLED_FEATURES})
"""

USER_FEATURES = _winsorize_sql(UNCAPPED_FEATURES, *CAPPED_METRICS)

SESSION_ONLY_FEATURES = f"""
SELECT * EXCLUDE (checked_bags, avg_flight_fare, seats, nights, avg_hotel_price)
FROM ({USER_FEATURES})
"""

MODEL_INPUT_VALUES = f"""
SELECT user_id, {", ".join(f"{name}::DOUBLE AS {name}" for name in MODEL_INPUTS)}
FROM ({USER_FEATURES})
"""

FEATURE_HISTORY = "WITH all_sessions AS (FROM sessions) " + " UNION ALL ".join(f"""
    SELECT DATE '{as_of_date}' AS as_of_date, * FROM (
        WITH sessions AS (FROM all_sessions WHERE session_start < TIMESTAMP '{as_of_date}') {USER_FEATURES}
    )
    """ for as_of_date in ("2023-02-01", "2023-04-01", "2023-06-01", "2023-08-01"))

OUTLIER_CAPS = f"WITH uncapped AS ({UNCAPPED_FEATURES}) " + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_users, min({name}) AS min_value,
           quantile_cont({name}, 0.01) AS lower_bound, quantile_cont({name}, 0.99) AS upper_bound,
           max({name}) AS max_value
    FROM uncapped
    """ for name in CAPPED_METRICS)

CAPPED_FLIGHTS = _winsorize_sql(FLIGHTS, "base_fare_usd", "checked_bags")

_Z_SCORES = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0,
        ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"""
    for name in MODEL_INPUTS
)

STANDARDIZED_INPUTS = f"SELECT user_id, {_Z_SCORES} FROM ({USER_FEATURES})"

INPUT_CORRELATIONS = f"WITH features AS ({USER_FEATURES}) " + " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_users,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS pearson
    FROM features
    """ for i, a in enumerate(MODEL_INPUTS) for b in MODEL_INPUTS[i + 1 :])
