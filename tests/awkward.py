"""Small raw tables of edge cases: nulls, duplicates, ties, boundary values and hot keys.

All names and texts, including the malformed CSV lines, are synthetic test data.
"""

import random
from datetime import datetime, timedelta

GUEST_USER_ID = "guest"
USER_IDS = [f"U{number}" for number in range(40)]
MOVIE_IDS = [f"M{number}" for number in range(30)]

# Start times of activity bursts, covering an ISO year end, a DST gap and the jobs' cutoffs.
BASE_TIMESTAMPS = [
    datetime(2000, 1, 1),
    datetime(2024, 12, 29, 22),
    datetime(2025, 1, 5, 22),
    datetime(2025, 1, 20, 12),
    datetime(2025, 2, 16, 22),
    datetime(2025, 2, 23, 22),
    datetime(2025, 3, 2, 22),
    datetime(2025, 3, 3, 22),
    datetime(2025, 3, 9, 0),
    datetime(2025, 3, 11, 22),
    datetime(2025, 3, 17, 22),
]
SIGNUP_DATES = [
    None,
    datetime(2023, 5, 31, 23, 59, 59, 999999),
    datetime(2024, 12, 1),
    datetime(2025, 1, 31, 12),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31),
    datetime(2025, 3, 31, 0, 0, 0, 1),
    datetime(2025, 4, 1, 0, 0, 0, 1),
]
TEXTS = [
    None,
    "",
    "NA",
    "Twin",
    "Twin",
    " padded ",
    'Say "when", please',
    "two\nlines",
    "old\r\nline\rends",
    "back\\slash\\",
    "#hash",
    "Exactly15Chars!",
    "🎬" * 15,
    "ｚ wide",
]
GENRES = [
    None,
    "",
    "Action",
    "Comedy",
    "comedy",
    "Drama",
    "Drama ",
    "Sci-Fi",
    "Others",
    "Unknown",
]
DURATIONS = [
    None,
    "",
    "tbd",
    "90d",
    "101,5",
    "NaN",
    " 104 ",
    "1.1e2",
    "0",
    "-1",
    "60",
    "+120.",
]
COUNTRIES = [
    None,
    "",
    "USA",
    "USA",
    "USA",
    "usa",
    "UK ",
    "NA",
    "Österreich",
    "Korea, South",
]
AGE_GROUPS = [None, "18-24", "25-34", "n/a"]
DEVICES = [None, "", "Mobile", "Mobile", "Smart TV", 'TV 55", wall', "Unknown"]
MINUTES = [
    None,
    float("nan"),
    0.0,
    -5.0,
    0.25,
    15.0,
    30.0,
    30.0,
    60.0,
    210.0,
    840.0,
    2000.0,
]
DELAYS = [timedelta(hours=hours) for hours in (-1, 0, 0, 1, 24, 24.001, 500)]

CSV_FILES = [
    (
        "watch_logs",
        'timestamp,"user_id",note,movie_id,watch_time,device,user_id',
        '2025-03-09 02:30:00.5,U1,"a, b",M1,12.5,"TV 55"", wall",ignored',
        '2025-01-01,"NA",,M2,-3, padded ',
        "",
        ",,,,,,",
        "2025-01-01,U1",
        "2025-02-30,U1,,M1,1,TV",
        "2025-01-01 24:00:00,U1,,M1,1,TV",
        "2025-01-01T10:00:00,U1,,M1,1,TV",
        "2025-01-01 10:00:00.1234567,U1,,M1,1,TV",
        "2025-01-01,U1,,M1,1e3,TV",
        "2025-01-01,U1,,M1,٣,TV",
        '2025-01-01,U1,,M1,1,"open',
        '2025-01-01,U"1,,M1,1,TV',
        '2025-01-01,"U1"x,,M1,1,TV',
        "2025-01-01,U1,,M1,1,TV,U1,",
    ),
    ("watch_logs", "user_id,movie_id,watch_time,device,timestamp"),
    ("watch_logs", 'user_id,"movie_id', "U1,M1"),
    (
        "movies",
        "movie_id,title,genre,duration,release_year",
        'M1,"' + 'very, ""long"" ' * 3000 + '",Drama,tbd,0007',
        "M2,back\\slash,None,90,",
        "M3,Too late,Drama,90,20245",
        "M4,Signed,Drama,90,+2024",
    ),
    ("movies", None, "M1,No header"),
    (
        "users",
        "User_Id,name,signup_date,country",
        "U1,Ann,2024-02-29,NA",
        "U2,Bo,yesterday,UK",
    ),
    ("ratings", "user_id,stars", "U1,5"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        offset = timedelta(
            minutes=15 * rng.randrange(20), microseconds=choice([0, 0, 0, 1])
        )
        return choice(BASE_TIMESTAMPS) + offset

    def random_user_id() -> str:
        return (
            GUEST_USER_ID
            if rng.random() < 1 / 3
            else choice([*USER_IDS, "", "u1", "stranger"])
        )

    def random_profile() -> tuple:
        return (
            choice(TEXTS),
            choice(SIGNUP_DATES),
            choice(COUNTRIES),
            choice(AGE_GROUPS),
        )

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def make_viewing() -> tuple:
        user_id = random_user_id()
        event_time = random_timestamp()
        favourites_start = sum(map(ord, user_id)) % 5 * 6
        movie_id = choice(
            MOVIE_IDS[favourites_start : favourites_start + 6] * 4
            + ["M0", "M0", choice(MOVIE_IDS), "", "gone"]
        )
        row = (
            maybe_null(user_id),
            maybe_null(movie_id),
            choice(MINUTES),
            choice(DEVICES),
            maybe_null(event_time),
        )
        return *row, event_time + choice(DELAYS)

    def make_user_update(update_id: int) -> tuple:
        deleted = rng.random() < 0.2
        return (
            update_id,
            random_user_id(),
            random_timestamp(),
            deleted,
            *([None] * 4 if deleted else random_profile()),
        )

    def make_movie_update(update_id: int) -> tuple:
        movie_id = choice([*MOVIE_IDS[:8], "", "gone", "m1"])
        attributes = (
            choice(TEXTS),
            choice(GENRES),
            choice(DURATIONS),
            choice([None, 2020]),
        )
        return update_id, movie_id, choice(BASE_TIMESTAMPS[:2]), *attributes

    def make_assignment() -> tuple:
        arm = choice(["control", "control", "variant"])
        return (
            maybe_null(random_user_id()),
            choice("abcdef"),
            maybe_null(arm),
            random_timestamp(),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    repeated_viewings = [
        (GUEST_USER_ID, "M1", 30.0, "Mobile", BASE_TIMESTAMPS[3], BASE_TIMESTAMPS[3])
    ] * 40
    movies = [
        (
            movie_id,
            choice(TEXTS),
            choice(GENRES),
            choice(DURATIONS),
            choice([None, 0, 2020]),
        )
        for movie_id in [*MOVIE_IDS, "M1", "M2", "", None]
    ]
    return {
        "watch_logs": with_duplicates(
            [make_viewing() for _ in range(700)] + repeated_viewings
        ),
        "movies": with_duplicates(
            [*movies, ("M3", "Lone", "Shorts", "tbd", 2020), (None,) * 5]
        ),
        "users": with_duplicates(
            [
                (user_id, *random_profile())
                for user_id in [
                    *USER_IDS,
                    GUEST_USER_ID,
                    "U1",
                    "idle",
                    None,
                    *["U2"] * 22,
                ]
            ]
        ),
        "user_updates": with_duplicates(
            [make_user_update(update_id) for update_id in range(150)]
        ),
        "experiment_assignments": with_duplicates(
            [make_assignment() for _ in range(200)]
        ),
        "movie_updates": with_duplicates(
            [make_movie_update(update_id) for update_id in range(12)]
        ),
        "csv_lines": [
            (file_id, feed, line_no, line)
            for file_id, (feed, *lines) in enumerate(CSV_FILES)
            for line_no, line in enumerate(lines, start=1)
            if line is not None
        ],
    }
