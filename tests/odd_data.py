"""A small synthetic dataset of edge-case and malformed rows for tests."""

import math
import random
import zipfile

from tests.support import seconds, write_tables, build_zip

HUGE_ID = 2**62
TITLES = [
    None,
    "",
    " padded ",
    "Twin (1999)",
    "Twin (1999)",
    "twin (1999)",
    "Café",
    "Café",
    "～ wide",
    "\U0001f3ac astral",
    'tab\t"quote"\\ and\r\nbreak',
    "\\N",
    "long " * 2000,
]
GENRES = [None, "", "Drama", "Drama", "drama", "Drama ", "Comedy|Drama", "Drama|Comedy"]

# Deliberately malformed lines, mixed with a few valid ones.
RATING_LINES = [
    "1::1::4::1000000000",
    "1::1::4::1000000000",
    " 002 :: 2 :: 3.50 :: 1000000001 ",
    "3\t2::NA\t",
    "4::9::::NA",
    "999999999999999999::3::0.5::999999999999999999",
    "",
    "user::film::stars::time",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    "-1::2::3::4",
    "1::1234567890123456789::3::4",
    "1::2::3,5::4",
    "1::2::3.::4",
    "1::2::1e0::4",
    "1::2::４::4",
    "1::2::NaN::4",
    "1::2::3::2001-01-01",
    "1::2::3::4 ",
    '"1"::2::3::4',
]
MOVIE_LINES = [
    "1::First (1990)::Drama",
    "2::Listed twice::Comedy",
    " 02 ::Listed again::Comedy::restored",
    '3::"Quoted": a\ttab\\:::Drama',
    "4::No genres",
    "5",
    "",
    "film::title::genres",
    "m6::Bad id::Drama",
]


def movies():
    """Generate movies 1-150, skipping every tenth id from 20, plus a large-id and an unrated movie."""
    rows = []
    for item_id in range(1, 151):
        title = (
            TITLES[item_id - 1] if item_id <= len(TITLES) else f"Film {item_id % 120}"
        )
        genres = GENRES[item_id % len(GENRES)] if item_id <= 24 else f"Genre {item_id}"
        if item_id % 10 or item_id <= len(TITLES):
            rows.append((item_id, title, genres))
    return [*rows, (HUGE_ID, "Huge id", "Drama"), (777, "Never rated", "Unrated")]


def ratings():
    """Generate skewed ratings from 1995 to 2008, with duplicates, nulls and out-of-range values."""
    rng = random.Random(7)
    rows = []
    for _ in range(3600):
        user_id = rng.choice([1, rng.randint(2, 12), rng.randint(2, 400)])
        item_id = rng.choice([2, rng.randint(1, 24), rng.randint(1, 170)])
        rating = rng.gauss(3.2 + (item_id % 5 - 2) / 3 + (user_id % 3 - 1) / 2, 0.9)
        ts = rng.randrange(seconds("1995-06-01"), seconds("2009-01-01"))
        rows.append((user_id, item_id, min(5.0, max(0.5, round(rating * 2) / 2)), ts))
    rows += rng.sample(rows, 200) + [rows[0]] * 150
    rows += [
        (user_id, item_id, 5.5 - rating, ts)
        for user_id, item_id, rating, ts in rows[:40]
    ]
    for user_id, rating in enumerate(
        [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 3.7, 9.0], 1
    ):
        rows += [
            (user_id, 3, rating, seconds("2004-02-29")),
            (user_id, 4, rating, None),
        ] * 2
    boundary_times = [
        "1969-12-31T23:59:59",
        "1996-08-02T23:59:59",
        "1996-08-03",
        "2003-01-08T12:00:00",
    ]
    rows += [(5, 2, 4.0, seconds(iso_time)) for iso_time in boundary_times]
    rows += [
        (HUGE_ID + i % 2, HUGE_ID, 3.7, seconds("2005-05-05") + i) for i in range(9)
    ]
    return [*rows, (500, 500, None, None)]


def rating_feed():
    """Generate late, redelivered and incomplete events, and timestamp ties with existing ratings."""
    rng = random.Random(11)
    start_ts = seconds("2009-01-01")
    payloads = [
        (
            rng.randint(390, 420),
            rng.choice([2, rng.randint(1, 180)]),
            rng.randint(1, 10) / 2,
            ts,
        )
        for ts in range(start_ts, start_ts + 60 * 86_400, 20_000)
    ]
    payloads += [
        (user_id, item_id, 1.0, ts)
        for user_id, item_id, _, ts in ratings()[:10] + payloads[:10]
    ]
    payloads += [(7, 7, None, start_ts), (7, 7, 3.0, None), (7, 7, math.nan, start_ts)]
    payloads += [(900, 7, 3.7, start_ts)] * 3
    events = [
        (i, *payload, (start_ts + i * 21_000) * 10**6 + 1)
        for i, payload in enumerate(payloads)
    ]
    return events + rng.sample(events, 60)


def release_members():
    """Return the contents of each valid archive, keyed by archive id."""
    lines = [
        f"{user_id}::{item_id}::{rating}::{ts}"
        for user_id, item_id, rating, ts in ratings()[:1500]
        if rating is not None
    ]
    movie_lines = [
        f"{item_id}::Film {item_id % 30}::Genre {item_id % 7}"
        for item_id in range(1, 120)
    ]
    first_release = {
        "club/ratings.dat": "\n".join(lines[:1000] + RATING_LINES) + "\n",
        "club/movies.dat": "\n".join(movie_lines + MOVIE_LINES) + "\n",
        "club/old_ratings.dat": lines[0],
        "notes.txt": "not data",
    }
    return {
        1: first_release,
        2: {
            "ratings.dat": "\r\n".join(lines[1000:]),
            "a/b/movies.dat": b"2::Bad \xff byte::X\r\n",
        },
        3: {
            "ratings.dat": "\n\n" + lines[0] + "\n\n",
            "extra/ratings.dat": "1::2\r::3::4",
        },
        4: {"movies.dat": movie_lines[0], "ratings.dat": ""},
        5: first_release,
    }


def release_archives():
    """Build rows for the valid archives plus empty, truncated and corrupt ones."""
    members = release_members()
    uncompressed = build_zip(members[1], zipfile.ZIP_STORED)
    archives = {archive_id: build_zip(files) for archive_id, files in members.items()}
    archives |= {
        6: b"",
        7: archives[1][:-30],
        8: uncompressed.replace(b"Film 3", b"Film ?", 1),
    }
    return [
        (archive_id, f"club-{archive_id}.zip", content)
        for archive_id, content in archives.items()
    ]


def write_all(data_dir):
    """Write every table to ``data_dir``."""
    return write_tables(
        data_dir,
        ratings=ratings(),
        movies=movies(),
        rating_feed=rating_feed(),
        rating_lines=[
            (i, f"r{i % 2}.dat", line) for i, line in enumerate(RATING_LINES)
        ],
        movie_lines=[(i, "m.dat", line) for i, line in enumerate(MOVIE_LINES)],
        release_archives=release_archives(),
    )
