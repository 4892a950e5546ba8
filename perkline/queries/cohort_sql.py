"""DuckDB reference SQL for the cohort, silver table and audit queries."""

from perkline.queries.exports_sql import (
    TYPED_CELLS,
    parseable_rows_sql,
    loaded_rows_sql,
)
from perkline.schemas import ESSENTIAL_COLUMNS
from perkline.queries.extracts_sql import FLIGHTS, HOTELS, SESSIONS, USERS

CAMPAIGN_SESSIONS = (
    f"SELECT * FROM {SESSIONS} WHERE session_start >= TIMESTAMP '2023-01-04'"
)

USER_ACTIVITY = f"""
SELECT user_id, count(session_id) AS n_sessions,
       count(*) FILTER (flight_booked) AS n_flight_bookings,
       count(*) FILTER (hotel_booked) AS n_hotel_bookings,
       n_sessions > 1 OR n_flight_bookings > 0 OR n_hotel_bookings > 0 AS engaged
FROM ({CAMPAIGN_SESSIONS}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

ENGAGED_IDS = f"SELECT user_id FROM ({USER_ACTIVITY}) WHERE engaged"

STAY_LENGTHS = """
SELECT trip_id, nights AS stored_nights, check_out_time::DATE - check_in_time::DATE AS actual_nights
FROM hotels
"""

REPAIRED_STAYS = f"""
SELECT * REPLACE (check_out_time::DATE - check_in_time::DATE AS nights)
FROM {HOTELS} WHERE check_out_time::DATE > check_in_time::DATE
"""

COHORT_USERS = f"SELECT * FROM {USERS} WHERE user_id IN ({ENGAGED_IDS})"

COHORT_SESSIONS = (
    f"SELECT * FROM ({CAMPAIGN_SESSIONS}) WHERE user_id IN ({ENGAGED_IDS})"
)

COHORT_FLIGHTS = f"""
SELECT * FROM {FLIGHTS} WHERE trip_id IN (SELECT trip_id FROM ({COHORT_SESSIONS}))
"""

COHORT_STAYS = f"""
SELECT * FROM ({REPAIRED_STAYS}) WHERE trip_id IN (SELECT trip_id FROM ({COHORT_SESSIONS}))
"""

COHORT_SESSION_FLIGHTS = f"""
SELECT user_id, session_id, trip_id, session_start, cancellation, base_fare_usd, checked_bags, seats
FROM ({COHORT_SESSIONS}) JOIN {FLIGHTS} USING (trip_id)
"""

COHORT_SESSION_STAYS = f"""
SELECT user_id, session_id, trip_id, session_start, cancellation,
       hotel_name, nights, rooms, hotel_per_room_usd
FROM ({COHORT_SESSIONS}) JOIN ({REPAIRED_STAYS}) USING (trip_id)
"""

SILVER_ROWS = f"""
SELECT 'users' AS table_name, user_id, NULL::VARCHAR AS session_id, NULL::VARCHAR AS trip_id,
       sign_up_date AS row_time, NULL::BIGINT AS nights
FROM ({COHORT_USERS})
UNION ALL SELECT 'sessions', user_id, session_id, trip_id, session_start, NULL FROM ({COHORT_SESSIONS})
UNION ALL SELECT 'flights', NULL, NULL, trip_id, departure_time, NULL FROM ({COHORT_FLIGHTS})
UNION ALL SELECT 'hotels', NULL, NULL, trip_id, check_in_time, nights FROM ({COHORT_STAYS})
"""

SILVER_ROW_COUNTS = f"""
SELECT table_name, count(silver.table_name) AS n_rows
FROM (VALUES ('users'), ('sessions'), ('flights'), ('hotels')) AS names(table_name)
LEFT JOIN ({SILVER_ROWS}) silver USING (table_name)
GROUP BY table_name
"""

SILVER_ROWS_FROM_EXPORTS = f"""
WITH users AS ({loaded_rows_sql("users")}), sessions AS ({loaded_rows_sql("sessions")}),
     flights AS ({loaded_rows_sql("flights")}), hotels AS ({loaded_rows_sql("hotels")})
{SILVER_ROWS}
"""

EXTRA_SILVER_VALUES = f"""
WITH users AS ({parseable_rows_sql("users")}), sessions AS ({parseable_rows_sql("sessions")}),
     flights AS ({parseable_rows_sql("flights")}), hotels AS ({parseable_rows_sql("hotels")}),
kept AS (
    SELECT * FROM sessions WHERE session_start >= TIMESTAMP '2023-01-04' AND user_id IN ({ENGAGED_IDS})
), silver AS (
    SELECT 'sessions' AS table_name, line_id, session_id AS record_id FROM kept
    UNION ALL SELECT 'users', line_id, user_id::VARCHAR FROM users SEMI JOIN kept USING (user_id)
    UNION ALL SELECT 'flights', line_id, trip_id FROM flights SEMI JOIN kept USING (trip_id)
    UNION ALL SELECT 'hotels', line_id, trip_id FROM hotels SEMI JOIN kept USING (trip_id)
              WHERE check_out_time::DATE > check_in_time::DATE
), essential(table_name, names) AS (
    VALUES {", ".join(f"('{table}', {list(columns)})" for table, columns in ESSENTIAL_COLUMNS.items())}
)
SELECT table_name, record_id, column_name, bigint_value, double_value, boolean_value, string_value
FROM silver JOIN ({TYPED_CELLS}) USING (table_name, line_id) JOIN essential USING (table_name)
WHERE NOT list_contains(names, column_name)
"""

STAGE_COUNTS = f"""
SELECT 'users' AS stage, count(*) AS n_rows FROM users
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'flights', count(*) FROM flights
UNION ALL SELECT 'hotels', count(*) FROM hotels
UNION ALL SELECT 'sessions_in_period', count(*) FROM ({CAMPAIGN_SESSIONS})
UNION ALL SELECT 'clean_stays', count(*) FROM ({REPAIRED_STAYS})
UNION ALL SELECT 'cohort_users', count(*) FROM ({COHORT_USERS})
UNION ALL SELECT 'cohort_sessions', count(*) FROM ({COHORT_SESSIONS})
UNION ALL SELECT 'cohort_flights', count(*) FROM ({COHORT_FLIGHTS})
UNION ALL SELECT 'cohort_hotels', count(*) FROM ({COHORT_STAYS})
UNION ALL SELECT 'user_features', count(*) FROM ({COHORT_USERS})
"""

HEADLINE_COUNTS = f"""
SELECT * FROM ({STAGE_COUNTS}) WHERE stage IN ('sessions_in_period', 'cohort_users', 'user_features')
"""

STAY_REPAIRS = """
SELECT date_trunc('month', check_in_time)::DATE AS check_in_month,
       CASE WHEN check_in_time IS NULL OR check_out_time IS NULL THEN 'missing_time'
            WHEN actual < 0 THEN 'reversed' WHEN actual = 0 THEN 'same_day'
            WHEN nights IS NULL THEN 'nights_missing' WHEN nights <> actual THEN 'nights_wrong'
            ELSE 'correct' END AS verdict,
       count(*) AS n_stays,
       coalesce(sum(nights), 0)::BIGINT AS stored_nights,
       coalesce(sum(actual), 0)::BIGINT AS actual_nights
FROM (SELECT *, check_out_time::DATE - check_in_time::DATE AS actual FROM hotels)
GROUP BY ALL
"""


def _key_audit_sql(table: str, key: str, *related_tables: str) -> str:
    unmatched_conditions = [
        f"NOT EXISTS (FROM {related_table} o WHERE o.{key} = k)"
        for related_table in related_tables
    ]
    unmatched_count_expr = f"coalesce(sum(n) FILTER ({' AND '.join(['k IS NOT NULL', *unmatched_conditions])}), 0)"
    return f"""
    SELECT '{table}.{key}' AS key_column, coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS n_null, count(k) AS n_distinct,
           count(k) FILTER (n > 1) AS n_repeated,
           coalesce(max(n) FILTER (k IS NOT NULL), 0) AS max_rows,
           ({unmatched_count_expr if related_tables else "NULL"})::BIGINT AS n_unmatched
    FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY ALL)
    """


KEY_INTEGRITY = " UNION ALL ".join(
    [
        _key_audit_sql("users", "user_id", "sessions"),
        _key_audit_sql("sessions", "session_id"),
        _key_audit_sql("sessions", "user_id", "users"),
        _key_audit_sql("sessions", "trip_id", "flights", "hotels"),
        _key_audit_sql("flights", "trip_id", "sessions"),
        _key_audit_sql("hotels", "trip_id", "sessions"),
    ]
)

FARE_FANOUT = f"""
WITH pairs AS ({COHORT_SESSION_FLIGHTS}),
by_pair AS (
    SELECT user_id, count(*) AS n_pairs, avg(base_fare_usd) AS pair_mean_fare FROM pairs GROUP BY ALL
), trips AS (
    SELECT user_id, trip_id, avg(base_fare_usd) AS fare,
           NOT EXISTS (FROM sessions s WHERE s.trip_id = pairs.trip_id AND s.cancellation) AS kept
    FROM pairs GROUP BY user_id, trip_id
), by_trip AS (
    SELECT user_id, count(*) AS n_trips, avg(fare) AS trip_mean_fare,
           count(*) FILTER (kept) AS n_kept_trips, avg(fare) FILTER (kept) AS kept_mean_fare
    FROM trips GROUP BY ALL
)
SELECT * FROM by_pair JOIN by_trip USING (user_id)
"""

COHORT_SIZES = " UNION ALL ".join(
    f"""
    SELECT DATE '{cutoff}' AS cutoff, {min_sessions} AS min_sessions, count(*) AS n_active,
           count(*) FILTER (n >= {min_sessions}) AS n_returning, count(*) FILTER (booked) AS n_bookers,
           count(*) FILTER (n >= {min_sessions} OR booked) AS n_cohort,
           coalesce(sum(used) FILTER (n >= {min_sessions} OR booked), 0)::BIGINT AS n_cohort_sessions
    FROM (
        SELECT count(*) AS used, count(session_id) AS n, bool_or(flight_booked OR hotel_booked) AS booked
        FROM sessions JOIN users USING (user_id)
        WHERE session_start >= TIMESTAMP '{cutoff}' GROUP BY user_id
    )
    """
    for cutoff in ("2022-10-01", "2023-01-04", "2023-04-01", "2023-07-01")
    for min_sessions in (2, 4, 8)
)

MONTHLY_RETENTION = """
SELECT signup_month, date_trunc('month', session_start)::DATE AS activity_month, n_signups,
       count(DISTINCT user_id) AS n_active,
       count(DISTINCT user_id) FILTER (flight_booked OR hotel_booked) AS n_bookers,
       count(DISTINCT user_id) / n_signups AS retention
FROM (
    SELECT user_id, date_trunc('month', sign_up_date)::DATE AS signup_month,
           count(*) OVER (PARTITION BY signup_month) AS n_signups
    FROM users WHERE sign_up_date IS NOT NULL
) JOIN sessions USING (user_id)
WHERE session_start IS NOT NULL
GROUP BY 1, 2, 3
"""
