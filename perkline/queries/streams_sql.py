"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from perkline.queries.cohort_sql import CAMPAIGN_SESSIONS, REPAIRED_STAYS
from perkline.queries.extracts_sql import FLIGHTS

ATTRIBUTED_FLIGHTS = f"""
SELECT user_id, session_id, session_start, cancellation, trip_id,
       departure_time, base_fare_usd, checked_bags, seats
FROM ({CAMPAIGN_SESSIONS}) JOIN {FLIGHTS} USING (trip_id)
WHERE user_id IS NOT NULL
"""

STAY_METRICS = f"""
SELECT user_id, count(*) AS n_pairs, avg(nights) AS nights, avg(hotel_per_room_usd) AS avg_hotel_price
FROM ({CAMPAIGN_SESSIONS}) JOIN ({REPAIRED_STAYS}) USING (trip_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

DAILY_ACTIVITY = """
SELECT session_start::DATE AS activity_date, count(session_id) AS n_sessions,
       coalesce(sum(page_clicks), 0)::BIGINT AS total_clicks,
       count(*) FILTER (flight_booked) AS total_flights,
       count(*) FILTER (hotel_booked) AS hotel_booked,
       count(*) FILTER (cancellation) AS total_cancellations,
       if(n_sessions > 0, total_cancellations / n_sessions, 0) AS cancellation_rate
FROM (SELECT DISTINCT * FROM sessions)
WHERE session_start >= TIMESTAMP '2023-01-04'
GROUP BY activity_date
"""
