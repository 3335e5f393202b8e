"""Small test datasets. All titles, accounts and malformed lines are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from reelwise.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
SECONDS_PER_DAY = 86400
NEW_YEAR_2021 = 1609459200
BIG_ID = 2**53 + 1

MOVIES = [
    (10, "Alpha, The (1990)", "Action|Drama"),
    (20, "Beta (1991)", "Drama"),
    (30, "Gamma (1992)", "Action"),
    (40, 'Say "Hi" (1993)', "Comedy"),
    (50, "Delta (1994)", "(no genres listed)"),
    (60, "Bare", None),
    (70, "Unrated (1995)", "Horror"),
]
FOUR_RATERS = {
    1: {10: 5, 20: 1, 30: 4, 40: 2},
    2: {10: 4, 20: 2, 30: 5, 40: 1},
    3: {20: 4, 50: 5, 99: 1.5},
    4: {10: 3, 60: 3},
}
FOUR_RATERS_REPORT = [
    "((no genres listed),[3::1::3::5.0::3.5])",
    "(Action,[1::2::4::4.5::3.0, 2::2::4::4.5::3.0, 4::1::2::3.0::3.0])",
    "(Comedy,[1::1::4::2.0::3.0, 2::1::4::1.0::3.0])",
    "(Drama,[1::2::4::3.0::3.0, 2::2::4::3.0::3.0, 3::1::3::4.0::3.5, 4::1::2::3.0::3.0])",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}


def write_table(path, table_name, rows):
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    columns = {
        column: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (column, dtype) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def create_df(spark, table_name, rows):
    return spark.createDataFrame(rows, SCHEMAS[table_name])


def make_rating_rows(ratings_by_user):
    """Build rating rows from ``{user: {movie: rating}}``, assigning timestamps in input order."""
    entries = [
        (user, movie, float(rating))
        for user, user_ratings in ratings_by_user.items()
        for movie, rating in user_ratings.items()
    ]
    return [(*entry, ts) for ts, entry in enumerate(entries)]


def make_profile_rows(profile_id, movie_ratings):
    """Build profile rows from ``(movie, rating)`` pairs."""
    return [
        (profile_id, pos, movie, None if rating is None else float(rating), None)
        for pos, (movie, rating) in enumerate(movie_ratings)
    ]


def make_dirty_tables():
    """Generate a small version of every table with hot keys, nulls, duplicates and malformed values."""
    rng = random.Random(7)
    movie_ids = [-3, 0, *range(1, 61), 78499, 5_000_000_123, BIG_ID]
    ratings = _make_dirty_ratings(rng, movie_ids)
    return {
        "ratings": ratings,
        "movies": _make_dirty_movies(rng, movie_ids),
        "profile_ratings": _make_dirty_profiles(rng, movie_ids),
        "rating_updates": _make_dirty_rating_updates(rng, ratings, movie_ids),
        "movie_updates": [
            (5, 1, "Newest", None, 1),
            (2, 1, "Older, delivered later", "Drama", 3),
            (3, 900, None, "Drama", 1),
            (3, 900, None, "Drama", 1),
            (9, 900, "Added", "Noir|", 3),
        ],
        "rating_lines": _make_dirty_rating_lines(ratings),
        "movie_lines": _make_dirty_movie_lines(rng, movie_ids),
        "profile_lines": _make_dirty_profile_lines(rng, movie_ids),
    }


def _random_rating(rng):
    return rng.choice([0.5, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0, 5.0])


def _random_timestamp(rng):
    return NEW_YEAR_2021 + rng.randrange(-30 * SECONDS_PER_DAY, 30 * SECONDS_PER_DAY)


def _make_dirty_ratings(rng, movie_ids):
    users = [-100_001, -1, 0, *range(1, 41), 99_999, 100_000, 7_000_000_000_001, BIG_ID]
    rows = [
        (user, movie, _random_rating(rng), _random_timestamp(rng))
        for user in users
        for movie in rng.sample(movie_ids, rng.choice([1, 2, 4, 5, 8, 12, 20, 45]))
    ]
    rows += [
        (200 + user, movie, 5.0, _random_timestamp(rng))
        for user in range(7)
        for movie in range(1, 6)
    ]
    rows += [(300, movie, -1.0, None) for movie in range(1, 8)] + [
        (301, movie, 0.0, 5) for movie in (1, 70)
    ]
    rows += [
        (user, movie, _random_rating(rng), NEW_YEAR_2021)
        for user in (400, 401)
        for movie in range(800, 806)
    ]
    rows += [
        (user, movie, _random_rating(rng), ts)
        for user, movie, _, ts in rng.sample(rows, 40)
    ] + rng.sample(rows, 20)
    rows += [(1, 2, rating, None) for rating in (NAN, INF, -INF, None)] + [
        (None, 2, 4.0, 1),
        (2, None, 4.0, None),
    ]
    rows += [
        (3, 61, 0.0, -1),
        (3, 62, 3.25, NEW_YEAR_2021 - 1),
        (4, 62, 10.0, NEW_YEAR_2021),
        (0, 71, 4.0, None),
    ]
    rows += [
        (1000 + user, 7, rng.choice([0.5, 5.0]), _random_timestamp(rng))
        for user in range(250)
    ] + [(5, 9, 2.0, 77)] * 300
    rng.shuffle(rows)
    return rows


def _random_genres(rng):
    clean = "|".join(
        rng.sample(
            ["Drama", "Noir", "Épopée", "Western", "Farce", "😀", "ｚ"],
            rng.randint(1, 3),
        )
    )
    dirty = [
        None,
        "",
        "|",
        "(unlisted)",
        f"{clean}||",
        f"|{clean}",
        f"{clean}|{clean}",
        " drama",
    ]
    return rng.choice([clean] * 8 + dirty)


def _make_dirty_movies(rng, movie_ids):
    titles = [
        "Plain",
        'Said "so", twice',
        " padded ",
        "back\\slash",
        "😀",
        "ｚ",
        "",
        None,
    ]
    rows = [
        (movie, rng.choice(titles), _random_genres(rng))
        for movie in movie_ids[:-12] + movie_ids[:15] + [78499]
    ]
    return rows + rows[:4] + [(950, "Never rated", "Unseen")]


def _make_dirty_profiles(rng, movie_ids):
    def assign_random_ratings(movies):
        return [(movie, rng.randint(1, 5)) for movie in movies]

    rows = [
        *make_profile_rows(1, assign_random_ratings(rng.sample(movie_ids[:50], 15))),
        *make_profile_rows(
            2,
            [
                (3, 5),
                (3, 1),
                (None, 4),
                (8, None),
                (9, NAN),
                (10, 0),
                (12345, 5),
                (70, 4),
            ],
        ),
        *make_profile_rows(3, assign_random_ratings([78499, 1, BIG_ID, 5_000_000_123])),
        *make_profile_rows(4, [(12345, 5)]),
        *make_profile_rows(5, [(None, 5), (4, None)]),
        *make_profile_rows(6, assign_random_ratings([800, 801])),
        *make_profile_rows(
            BIG_ID, assign_random_ratings(rng.choices(movie_ids[:6], k=90))
        ),
    ]
    rng.shuffle(rows)
    return rows


def _make_dirty_rating_updates(rng, ratings, movie_ids):
    updates = [
        (
            user,
            movie,
            rng.choice([0.0, _random_rating(rng), _random_rating(rng)]),
            rng.choice([ts, None, _random_timestamp(rng)]),
        )
        for user, movie, _, ts in rng.sample(ratings, 120)
    ]
    inserts = [
        (
            rng.choice([2, 6, 500, 501]),
            rng.choice(movie_ids),
            _random_rating(rng),
            _random_timestamp(rng),
        )
        for _ in range(150)
    ]
    return [
        (*row, rng.choice([1, 2, 5])) for row in updates + inserts + inserts[:10]
    ] + [(None, 1, NAN, 3, 7)]


def _number_lines(file_name, lines):
    return [(file_name, line_number, line) for line_number, line in enumerate(lines, 1)]


def _make_dirty_rating_lines(ratings):
    lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in ratings
    ]
    parseable = [
        "+07,001, 4.50 ,2021-01-01,extra",
        "8,2,4e0",
        "8,3,.5,",
        "8,4,3.,+9",
        "8,4,3,009",
    ]
    parseable += ["9,5,1e-5", "10,5,2e7"]
    malformed = [
        "user,movie,rating",
        "",
        "  ",
        "1;2;3",
        "1,2",
        " 1,2,3",
        "1,2.0,3",
        '"1","2","3"',
    ]
    malformed += ["1,2,3½", "1,2,1e999"]
    malformed += [
        "9223372036854775808,1,3",
        "1,2,3d",
        "1,2,0x1p1",
        "١,2,3",
        "1,2,3 ",
        "1,2,\t3",
    ]
    return [
        *_number_lines("big.csv", lines[:900]),
        *_number_lines("odd name=50%+[x].csv", [*malformed, *lines[900:]]),
        *_number_lines("007", parseable),
    ]


def _make_dirty_movie_lines(rng, movie_ids):
    lines = [
        "movie,title,genres",
        "",
        "1",
        "2,",
        '2,"",Noir',
        '3,"Open,Drama',
        "4,Comma, The,Drama",
    ]
    lines += ['5,In "quotes",Drama', "6,Four,Drama,fields", " 7,Padded,Drama"]
    lines += ['+008,"Said ""so"", twice",', '9,back\\,"Drama"', '10,"a\\",Farce']
    lines += [
        f"{movie},Title {movie},{_random_genres(rng) or ''}"
        for movie in movie_ids[:-12] + movie_ids[:5]
    ]
    return [(3 * line_number, line) for line_number, line in enumerate(lines, 1)]


def _make_dirty_profile_lines(rng, movie_ids):
    def make_valid_lines(count):
        return [
            f"0,{movie},{rng.randint(1, 5)},1700000000"
            for movie in rng.choices(movie_ids, k=count)
        ]

    return [
        *_number_lines("ada.txt", make_valid_lines(15)),
        *_number_lines("long list.txt", make_valid_lines(60)),
        *_number_lines(
            "cut.txt", [*make_valid_lines(3), "0,5,n/a", *make_valid_lines(2), ""]
        ),
        *_number_lines("header.txt", ["user,movie,rating", *make_valid_lines(4)]),
        *_number_lines("unknown.txt", ["0,12345, 4.5 "]),
    ]
