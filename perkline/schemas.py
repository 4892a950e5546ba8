"""Schemas for the four travel tables, and the container used to pass them between jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from perkline.functions.literals import identifier

COLUMN_TYPES = {
    "users": {
        "user_id": "bigint",
        "sign_up_date": "timestamp_ntz",
        "has_children": "boolean",
        "married": "boolean",
        "home_airport": "string",
        "home_airport_lat": "double",
        "home_airport_lon": "double",
    },
    "sessions": {
        "session_id": "string",
        "user_id": "bigint",
        "trip_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "page_clicks": "bigint",
        "flight_discount": "boolean",
        "hotel_discount": "boolean",
        "flight_discount_amount": "double",
        "hotel_discount_amount": "double",
        "flight_booked": "boolean",
        "hotel_booked": "boolean",
        "cancellation": "boolean",
    },
    "flights": {
        "trip_id": "string",
        "base_fare_usd": "double",
        "checked_bags": "bigint",
        "seats": "bigint",
        "departure_time": "timestamp_ntz",
        "return_time": "timestamp_ntz",
        "return_flight_booked": "boolean",
        "origin_airport": "string",
        "destination": "string",
        "destination_airport": "string",
        "destination_airport_lat": "double",
        "destination_airport_lon": "double",
        "trip_airline": "string",
    },
    "hotels": {
        "trip_id": "string",
        "check_in_time": "timestamp_ntz",
        "check_out_time": "timestamp_ntz",
        "nights": "bigint",
        "rooms": "bigint",
        "hotel_name": "string",
        "hotel_per_room_usd": "double",
    },
    "export_files": {
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "header_line": "string",
    },
    "export_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
}

# Columns required to build the gold layer. The others are only passed through to silver.
ESSENTIAL_COLUMNS = {
    "users": (
        "user_id",
        "sign_up_date",
        "has_children",
        "married",
        "home_airport_lat",
        "home_airport_lon",
    ),
    "sessions": (
        "session_id",
        "user_id",
        "trip_id",
        "session_start",
        "page_clicks",
        "flight_discount",
        "flight_booked",
        "hotel_booked",
        "cancellation",
    ),
    "flights": ("trip_id", "base_fare_usd", "checked_bags", "seats"),
    "hotels": (
        "trip_id",
        "check_in_time",
        "check_out_time",
        "nights",
        "hotel_per_room_usd",
    ),
}

# Supported data types for CSV export fields.
CELL_TYPES = ("string", "bigint", "double", "boolean", "timestamp_ntz")

TABLE_NAMES = ("users", "sessions", "flights", "hotels")
REQUIRED_TABLES = ("users", "sessions")

# ID columns required for a record to be valid. The first is the primary key.
ID_COLUMNS = {
    "users": ("user_id",),
    "sessions": ("session_id", "user_id"),
    "flights": ("trip_id",),
    "hotels": ("trip_id",),
}

# The ``cluster_id`` for users who are not assigned to any segment.
NOISE_CLUSTER_ID = -1


@dataclass(frozen=True)
class ExtraColumn:
    """A site-specific column that is passed through to silver but not required by any job."""

    table: str
    name: str
    kind: str


def get_column_types(
    table: str, extra_columns: Iterable[ExtraColumn] = ()
) -> dict[str, str]:
    """Return a name-to-type mapping of a table's declared columns, followed by its extra columns."""
    declared_types = COLUMN_TYPES[table]
    return declared_types | {
        c.name: c.kind
        for c in extra_columns
        if c.table == table and c.name not in declared_types
    }


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark types."""
    return ", ".join(
        f"{identifier(name)} {dtype}" for name, dtype in column_types.items()
    )


@dataclass(frozen=True)
class TravelTables:
    """The tables for one site. ``flights`` or ``hotels`` is None if the site doesn't sell that product."""

    users: DataFrame
    sessions: DataFrame
    flights: DataFrame | None = None
    hotels: DataFrame | None = None

    def present(self) -> dict[str, DataFrame]:
        """Return the available tables, keyed by name."""
        tables = {name: getattr(self, name) for name in TABLE_NAMES}
        return {name: table for name, table in tables.items() if table is not None}
