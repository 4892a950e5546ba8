"""A small, fully synthetic test dataset with edge cases in every table."""

import random
from datetime import datetime, timedelta

from tests.support import make_archive_records

NAN = float("nan")

# IDs that differ only in case or whitespace, or that look like a missing value.
EDGE_CASE_IDS = ["", " ", "NA", "null", "T1", "t1 ", 'a"b', "a,b", "line\nbreak"]
EDGE_CASE_NAMES = [
    "",
    "  padded  ",
    'The "Grand", Süd',
    "two\nlines",
    "a\r\nb",
    "\\",
    "宿",
    "x" * 9000,
    "N/A",
]

# Boundary values for the cohort rules, plus a timestamp in New York's daylight saving time gap.
EDGE_CASE_TIMESTAMPS = [
    "2022-01-01 00:00:00",
    "2022-12-31 00:00:00",
    "2022-12-31 00:00:00.000001",
    "2023-01-03 23:59:59.999999",
    "2023-01-04 00:00:00",
    "2023-03-12 02:30:00",
    "2023-04-01 00:00:00",
    "2023-05-01 00:00:00",
    "2023-07-01 00:00:00",
]

_SESSIONS_HEADER = (
    "user_id,note,session_start,session_id,page_clicks,flight_booked,trip_id"
)

# Many of these lines are deliberately malformed.
EXPORTS = {
    "users_8.csv": [
        "user_id,sign_up_date,married",
        "1,2022-01-05,true",
        "2,2022-02-01,0",
        "7,,",
    ],
    "users_9.csv": [
        "married,home_airport_lat,sign_up_date,user_id",
        "TRUE,NA,01/05/2022,1.0",
        "true,1e1,2022-02-01T00:00Z,+2",
        "true,1e1,2022-02-01T00:00Z,+2",
        "False,-.5,2022-03-04 05:06:07.123456-05:00,9223372036854775807",
        "yes,Infinity,2022-02-30,9223372036854775808",
        "1,5.,2022-03-04 24:00,3",
        "0,1d,2022-3-4,4.00",
        '"","N/A",None,""',
        "1,2,0000-01-01, 5",
        "1,2,2022-01-01",
    ],
    "users_10.csv": ["user_id", "99"],
    "weekly_USERS.csv": ["user_id", "98"],
    "users_9.csv.bak": ["user_id", "97"],
    "sessions_9.csv": [
        _SESSIONS_HEADER,
        '1,"a ""quoted"", note",2023-01-04,s1,3.0,1,t1',
        "1,,2023-01-03 23:30:00-05:00,s2,4,0,t2",
        "2,,03/12/2023 02:30,s3,,false,t2",
        "2,,03/12/2023 02:30,s3,9,false,t2",
        "2,,2023-02-01T01:02:03.5,NULL,-1,false,NA",
        "NaN,,2023-02-01,s4,1,true,t3",
        ",,,,,,",
        "",
        "   ",
        _SESSIONS_HEADER,
        '1,say "hi",2023-02-01,s5,1,true,t1',
        '1,"open,2023-02-01,s6,1,true,t1',
        '1,"closed"late,2023-02-01,s7,1,true,t1',
        "1,,2023-02-01,s8,1,true,t1,extra",
        "1,,2023-02-01 10:00:00.1234567,s9,#ERR,pending,t1",
    ],
    "sessions_10.csv": ["session_id,page_clicks", "s1,", "s10,5"],
    "flights_[9].csv": ["trip_id,base_fare_usd,seats"],
    "hotels_8.csv": [
        "trip_id,check_in_time,check_out_time,hotel_name",
        "t1,2023-02-01 15:00,2023-02-04 11:00,Old name",
        "t0,2023-02-01,2023-02-02,Gone",
    ],
    "hotels_9.csv": [
        "hotel_name,nights,check_out_time,check_in_time,trip_id",
        '"  The ""Grand"", Süd ",-3,02/04/2023 11:00,2023-02-01T15:00:00,t1',
        '"' + 'long ""name"", ' * 4000 + '",1,2023-04-02 00:01,2023-04-01 23:59,t2',
        '"two\nlines",1,2023-04-02,2023-04-01,t2',
        "Same day,1,2023-04-01 18:00,2023-04-01 09:00,t2",
        "No trip,2,2023-04-03,2023-04-01,",
        "Bad time,2,soon,2023-04-01,t1",
    ],
}


def make_edge_case_records():
    """Generate records for all six tables. One user and one trip each account for about a third of the sessions."""
    rng = random.Random(7)
    user_ids = [-7, 0, 2**40 + 1, 2**63 - 1, *range(1, 120)]
    trip_ids = [*EDGE_CASE_IDS, *(f"t{i}" for i in range(150))]

    def random_timestamp(start_date, days):
        timestamp = datetime.fromisoformat(start_date) + timedelta(
            seconds=rng.randrange(days * 86400)
        )
        return (
            datetime.fromisoformat(rng.choice(EDGE_CASE_TIMESTAMPS))
            if rng.random() < 0.15
            else timestamp
        )

    def random_amount():
        return (
            rng.choice([NAN, 0.0, -0.0, -50.0, 1e7])
            if rng.random() < 0.1
            else rng.uniform(9, 900)
        )

    def sample_skewed(values):
        return values[-1] if rng.random() < 1 / 3 else rng.choice(values)

    def inject_nulls(records, non_nullable=()):
        return [
            {c: v for c, v in r.items() if c in non_nullable or rng.random() > 0.07}
            for r in records
        ]

    def add_duplicates_and_null_row(records):
        return records + rng.choices(records, k=len(records) // 8) + [{}]

    users = [
        dict(
            user_id=user_id,
            sign_up_date=random_timestamp("2021-10-01", 600),
            has_children=rng.random() < 0.3,
            married=rng.random() < 0.5,
            home_airport=rng.choice(EDGE_CASE_NAMES),
            home_airport_lat=random_amount(),
            home_airport_lon=random_amount(),
        )
        for user_id in user_ids
    ]
    sessions = [
        dict(
            session_id=rng.choice(EDGE_CASE_IDS) if i % 20 == 0 else f"s{i}",
            user_id=sample_skewed([555, 556, *user_ids]),
            trip_id=(
                sample_skewed(["unbooked", *trip_ids]) if rng.random() < 0.7 else None
            ),
            session_start=random_timestamp("2022-11-01", 290),
            session_end=random_timestamp("2022-11-01", 290),
            page_clicks=rng.choice([-1, 10**12]) if i % 400 == 0 else rng.randrange(60),
            flight_discount=rng.random() < 0.3,
            hotel_discount=rng.random() < 0.3,
            flight_discount_amount=random_amount(),
            hotel_discount_amount=random_amount(),
            flight_booked=rng.random() < 0.3,
            hotel_booked=rng.random() < 0.2,
            cancellation=rng.random() < 0.1,
        )
        for i in range(700)
    ]
    base_session = dict(session_id="twin", user_id=3, session_start="2023-02-02")
    duplicate_sessions = [
        base_session | {"flight_discount_amount": value}
        for value in (0.0, -0.0, NAN, NAN, None)
    ]
    flights = [
        dict(
            trip_id=rng.choice(trip_ids),
            base_fare_usd=random_amount(),
            checked_bags=rng.randrange(4),
            seats=rng.randrange(4),
            departure_time=random_timestamp("2023-01-01", 300),
            destination=rng.choice(EDGE_CASE_NAMES),
            trip_airline=rng.choice(EDGE_CASE_NAMES),
        )
        for _ in range(200)
    ]
    hotels = [
        dict(
            trip_id=rng.choice(trip_ids),
            check_in_time=(check_in := random_timestamp("2023-01-01", 300)),
            check_out_time=check_in + timedelta(hours=rng.randrange(-40, 200)),
            nights=rng.randrange(-2, 9),
            rooms=rng.randrange(1, 4),
            hotel_name=rng.choice(EDGE_CASE_NAMES),
            hotel_per_room_usd=random_amount(),
        )
        for _ in range(200)
    ]
    return {
        "users": inject_nulls(users, non_nullable=["user_id"]),
        "sessions": add_duplicates_and_null_row(inject_nulls(sessions))
        + duplicate_sessions,
        "flights": add_duplicates_and_null_row(inject_nulls(flights)),
        "hotels": add_duplicates_and_null_row(inject_nulls(hotels)),
        **make_archive_records(EXPORTS),
    }
