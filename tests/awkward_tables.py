"""Small versions of the site's tables, populated mostly with edge cases.

All data is synthetic, including the deliberately malformed CSV lines and JSON bodies.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tasteloom.schemas import RATINGS_SCHEMA, TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 3, 22, tzinfo=UTC)
NAN = float("nan")

USER_IDS = [*range(-3, 50), 2**31, 2**32 + 1, 2**53 + 1, 2**53 + 2, -(2**62)]
ANIME_IDS = [*range(-1, 26), 2**32 + 3, 2**60 + 1]
REQUEST_IDS = [*range(-2, 22), 2**40]
TITLES = [
    "Alpha",
    "alpha",
    " Alpha ",
    "Beta",
    "Gamma, Part 2",
    'The "Delta"',
    "Back\\slash\\",
    "Two\nLines",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{CRESCENT MOON} Moon",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}eta",
    "",
    "unknown",
    "Long " * 30,
    "Eta",
    "Theta",
    "Iota",
    "Kappa",
]
GENRES = [
    "Noir",
    "Neo-Noir, Heist",
    " Noir,Heist,",
    "Heist, Heist",
    "Drama, Hentai",
    "hentai, Drama",
    "",
    ",",
    "\tDrama\N{NO-BREAK SPACE},\N{IDEOGRAPHIC SPACE}Caf\N{LATIN SMALL LETTER E WITH ACUTE} Life",
    "x_y, 4-Panel",
]
GENRE_TERMS = [
    "Noir",
    "noir",
    "Heist",
    "Noir, H",
    "ram",
    "D",
    "",
    " ",
    "Drama ",
    "Hentai",
    "Western",
    None,
]
SEARCH_INPUTS = [
    "alp",
    " ALPHA\t",
    "eta",
    "Gama, prt",
    "caf",
    "\N{CRESCENT MOON}",
    "long " * 20,
    "nior",
    "hent",
    " ",
    None,
]
NUMBER_FIELDS = [
    "7",
    "7",
    "7",
    "0",
    "-1",
    "+8",
    " 9 ",
    '"6"',
    "007",
    "8.5",
    "1e2",
    "-2.5E-1",
    "",
    '""',
    " ",
    "unknown",
    " UNKNOWN ",
    "NaN",
    "nan",
    "N/A",
    '"7,5"',
    "1d",
    "Infinity",
    "\t5",
    "2147483648",
    "9223372036854775808",
]
TEXT_FIELDS = [
    "Alpha",
    " Alpha ",
    '"Noir, Heist"',
    '"The ""Delta"""',
    "Back\\",
    '""',
    "",
    '""""',
    '","',
]
MALFORMED_LINES = [
    "",
    " ",
    "1,2,3",
    '1,2,3,"cut',
    '1,2,3,a"b,c,6,7,8,9',
    '1,2,3,"a"b,c,6,7,8,9',
    "," * 9,
    "user_id",
]
REQUEST_BODIES = [
    '{"mode":"normal"}',
    "{}",
    ' { "page": [1, {"mode": 3}] } ',
    '{"mode":"normal","cluster":"x"}',
    '{"mode":"personalize","cluster":0}',
    '{"cluster":1,"mode":"personalize"}',
    '{"mode":"personalize","cluster":2.0}',
    '{"mode":"personalize","cluster":1e0}',
    '{"mode":"personalize","cluster":1.5}',
    '{"mode":"personalize","cluster":"1"}',
    '{"mode":"personalize","cluster":true}',
    '{"mode":"personalize","cluster":[1]}',
    '{"mode":"personalize","cluster":null}',
    '{"mode":"personalize"}',
    '{"mode":null}',
    '{"mode":1}',
    '{"mode":"Normal"}',
    '{"Mode":"surprise"}',
    '{"mode":["normal"]}',
    '{"mode":"normal"} x',
    "{}{}",
    '{},"a":1',
    "{}]",
    "{'mode':'normal'}",
    '[{"mode":"normal"}]',
    '"normal"',
    "null",
    " false\n",
    "0",
    "-0.0e5",
    '""',
    "[ ]",
    "true",
    "0.1",
    "00",
    '" "',
    "[[]]",
    "null x",
    '{"mode":"nor',
    "",
    None,
]


def write_table(path, name, rows):
    """Write tuples as a Parquet file with the schema of the named table."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_tables(folder):
    for name, rows in generate_edge_case_rows().items():
        write_table(folder / f"{name}.parquet", name, rows)


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def make_array(values):
        return maybe_null([maybe_null(choice(values)) for _ in range(rng.randrange(5))])

    def make_timestamp(steps):
        """Sample a coarse time grid so that ties and exact 10- or 30-minute gaps are common."""
        return START_TIME + timedelta(
            minutes=10 * rng.randrange(steps), microseconds=choice([0, 0, 0, 1])
        )

    def shuffle_with_duplicates(rows):
        return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 5)

    def make_rating():
        index = choice(
            [0, rng.randrange(len(ANIME_IDS)), rng.randrange(len(ANIME_IDS))]
        )
        title = (
            None
            if index == 4
            else TITLES[(index + (rng.random() < 0.03)) % len(TITLES)]
        )
        genre = (
            None
            if index == 5
            else GENRES[(index + (rng.random() < 0.03)) % len(GENRES)]
        )
        user_id = USER_IDS[
            min(
                rng.randrange(len(USER_IDS)),
                choice([len(USER_IDS), rng.randrange(len(USER_IDS))]),
            )
        ]
        features = (
            choice([6 + index / 10] * 9 + [NAN]),
            900 - index**2,
            choice([index * 7.0] * 9 + [NAN]),
            index % 9,
        )
        return tuple(
            map(
                maybe_null,
                (
                    user_id,
                    ANIME_IDS[index],
                    rng.randint(-1, 11),
                    title,
                    genre,
                    *features,
                ),
            )
        )

    def make_csv_line():
        record = ",".join(
            choice(TEXT_FIELDS if index in (3, 4) else NUMBER_FIELDS)
            for index in range(9)
        )
        return choice(
            [record] * 5 + [choice(MALFORMED_LINES), choice([*MALFORMED_LINES, header])]
        )

    def make_update(update_id):
        ids = maybe_null(choice([*USER_IDS[:12], 777])), maybe_null(
            choice([*ANIME_IDS[:14], 888])
        )
        score = maybe_null(rng.randint(0, 10))
        removed = rng.random() < 0.2
        return update_id, *ids, score, removed, make_timestamp(20), make_timestamp(20)

    def make_cluster_row():
        return (
            choice(ANIME_IDS[:20]),
            rng.randrange(11),
            choice([0.0, 6.5, 8.1]),
            1000,
            choice([0.0, 40.0]),
            choice([1, 9]),
            choice([0, 1, 2, 4]),
        )

    header = ",".join(RATINGS_SCHEMA.names)
    line_counts = {
        "many.csv": 200,
        "few.csv": 4,
        "pair.csv": 2,
        "single.csv": 1,
        "bare.csv": 0,
    }
    return {
        "ratings": shuffle_with_duplicates([make_rating() for _ in range(700)]),
        "rating_lines": [
            (file_name, n + 1, make_csv_line() if n else header)
            for file_name, n_lines in line_counts.items()
            for n in range(n_lines + 1)
        ],
        "rating_updates": shuffle_with_duplicates(
            [make_update(update_id) for update_id in range(300)]
        ),
        "stored_clusters": shuffle_with_duplicates(
            [make_cluster_row() for _ in range(90)]
        ),
        "rec_requests": [
            (
                request_id,
                make_array([*TITLES, "Alpah", "??"]),
                make_array(GENRE_TERMS),
                make_timestamp(3),
            )
            for request_id in REQUEST_IDS
        ],
        "scored_candidates": [
            (
                request_id,
                anime_id,
                choice([9.5, 9.5, 11.25, 0.0, -1.5]),
                make_timestamp(2) + timedelta(minutes=10 * (request_id % 5)),
            )
            for request_id in [*REQUEST_IDS[3:], 99]
            for anime_id in rng.sample([*ANIME_IDS, 888], rng.randint(1, 20))
        ],
        "saved_recommendations": [
            (
                request_id,
                rank,
                maybe_null(choice(GENRES)),
                maybe_null(choice(TITLES)),
                choice([0, 1, 1, 2, None]),
            )
            for request_id in range(-4, 12)
            for rank in rng.sample(range(40), choice([1, 3, 8, 25]))
        ],
        "serve_calls": shuffle_with_duplicates(
            [
                (call_id, maybe_null(rng.randint(-4, 13)), body, make_timestamp(9))
                for call_id, body in enumerate(REQUEST_BODIES * 4)
            ]
        ),
        "typed_queries": [
            (
                query_id,
                maybe_null(choice([1, 1, 2, 2**40])),
                choice(["anime", "genre"]),
                choice(SEARCH_INPUTS),
                make_array(TITLES),
                make_timestamp(150),
            )
            for query_id in range(150)
        ],
        "title_list": shuffle_with_duplicates(
            [(maybe_null(choice(ANIME_IDS)), title) for title in [*TITLES[:-2], None]]
        ),
        "genre_list": shuffle_with_duplicates(
            [(genre,) for genre in [*GENRES[:-1], None]]
        ),
    }
