"""DuckDB SQL for the extracts of users who signed up in 2022."""

from perkline.schemas import COLUMN_TYPES


def _nan_to_null_sql(table: str) -> str:
    columns = [
        f"if(isnan({name}), NULL, {name}) AS {name}" if dtype == "double" else name
        for name, dtype in COLUMN_TYPES[table].items()
    ]
    return f"(SELECT {', '.join(columns)} FROM {table})"


# The source tables as subqueries, with NaN read as null.
USERS = _nan_to_null_sql("users")
SESSIONS = _nan_to_null_sql("sessions")
FLIGHTS = _nan_to_null_sql("flights")
HOTELS = _nan_to_null_sql("hotels")

USERS_OF_2022 = f"""
SELECT * FROM {USERS}
WHERE sign_up_date BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2022-12-31'
"""

SESSIONS_OF_2022_USERS = f"""
SELECT s.* FROM {SESSIONS} s JOIN ({USERS_OF_2022}) u ON s.user_id = u.user_id
"""

FLIGHTS_OF_2022_USERS = f"""
SELECT f.* FROM {FLIGHTS} f JOIN ({SESSIONS_OF_2022_USERS}) s ON f.trip_id = s.trip_id
"""

STAYS_OF_2022_USERS = f"""
SELECT h.* FROM {HOTELS} h JOIN ({SESSIONS_OF_2022_USERS}) s ON h.trip_id = s.trip_id
"""
