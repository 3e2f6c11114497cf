"""Builders for small test feeds. All posts, accounts and malformed lines are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Start half an hour before midnight so that longer feeds cross hour and date boundaries.
START = datetime(2024, 2, 29, 23, 30, tzinfo=timezone.utc)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_TABLE_COLUMNS = {
    "posts": {
        "post_id": _ID,
        "ts": _TIME,
        "arrived_at": _TIME,
        "user_id": _ID,
        "author": pa.struct(
            {"screen_name": _TEXT, "followers": _ID, "verified": pa.bool_()}
        ),
        "geo": pa.struct({"lat": pa.float64(), "lon": pa.float64()}),
        "lang": _TEXT,
        "text": _TEXT,
        "reply_to_id": _ID,
        "repost_of_id": _ID,
    },
    "feed_lines": {
        "line_id": _ID,
        "connection_id": _ID,
        "arrived_at": _TIME,
        "payload": _TEXT,
    },
    "delete_notices": {"post_id": _ID, "user_id": _ID, "noticed_at": _TIME},
    "post_ratings": {"rating_id": _ID, "post_id": _ID, "verdict": _TEXT},
    "stop_words": {"word": _TEXT},
    "positive_words": {"word": _TEXT},
    "negative_words": {"word": _TEXT},
    "track_terms": {"track_name": _TEXT, "term": _TEXT},
    "word_edits": {
        "edit_id": _ID,
        "edited_at": _TIME,
        "list_name": _TEXT,
        "word": _TEXT,
        "edit_kind": _TEXT,
    },
}

WORD_LISTS = {
    "stop": ["the", "the", "a", "fine", "", "; comment"],
    "positive": [
        "good",
        "good",
        "nice",
        "fine",
        "sick",
        "Great",
        "a+",
        "it's",
        "naïve",
        " ok",
        "",
    ],
    "negative": [
        "bad",
        "awful",
        "sick",
        "2-faced",
        "not good",
        "${x}",
        "back\\slash",
        "#sad",
    ],
}
TRACKS = {
    "monitor": ["Cup", "#Fair", "cup", None],
    "trending": ["car", ""],
    "scores": ["vote", " padded"],
    "capture": ["VOTE", "two words"],
    "wide": ["cup", "car", "vote", "@ann", "c++", "#b", "a.b", "ÉTÉ", "rain"],
    "a/b=c": ["#a"],
    "": ["rain"],
    "silent": ["never"],
}

_SENTIMENT_WORDS = [
    [
        "good",
        "GOOD",
        "nice",
        "good!",
        "(nice).",
        "sick",
        "it's",
        "naïve",
        "a++",
        "great",
        "fine",
    ],
    [
        "bad",
        "Bad",
        "awful",
        "awful",
        "b.a.d",
        '"awful"',
        "2-faced",
        "##sad",
        "back\\slash",
    ],
]
_TOPIC_WORDS = [
    "cup",
    "Cup",
    "CAR",
    "car",
    "vote",
    "Vote",
    "rain",
    "cup,",
    "#fair",
    "été",
    "c++",
]
_HASHTAGS = [
    "#a",
    "#a",
    "#a",
    "#b",
    "#A",
    "#a,",
    "#",
    "##a",
    "#é",
    "#😀",
    "#￮",
    "#a\nb",
]
_EDGE_CASE_TOKENS = [
    *(
        "the",
        "a",
        "",
        "",
        "\t",
        "\n",
        "good\nbad",
        "good\r",
        "bad day",
        "car\x0bvote",
        "x#y",
    ),
    *(
        "@Ann",
        "@bob!",
        "mail@ann",
        "@u1",
        "@U2,@u3",
        "éaux",
        "😀good😀",
        "ÀB",
        "　",
        "NIÇE",
    ),
    *("end,Positive)\nmore", "(", "https://link.example/1", "100%s", "Kind"),
]
_COORDINATES = [
    *(
        None,
        None,
        None,
        None,
        (48.5, 2.5),
        (48.1, 2.9),
        (-0.5, -0.5),
        (90.0, 180.0),
        (0.0, 7.0),
    ),
    *((0.0, 0.0), (91.0, 5.0), (None, 5.0), (None, None)),
]


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_post(
    post_id: int, seconds: float = 0, text: str | None = "", **overrides
) -> dict:
    """Build an English post with no arrival delay, then apply any field ``overrides``."""
    defaults = {
        "ts": at(seconds),
        "arrived_at": at(seconds),
        "user_id": post_id,
        "lang": "en",
    }
    return {"post_id": post_id, "text": text, **defaults, **overrides}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of table ``name``."""
    return pa.Table.from_pylist(rows, pa.schema(_TABLE_COLUMNS[name]))


def make_df(spark: SparkSession, rows: list[dict], name: str = "posts") -> DataFrame:
    """Build a DataFrame from ``rows`` using the schema of table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def append_table_file(table_dir: Path, rows: list[dict], name: str = "posts") -> Path:
    """Atomically add a Parquet file for table ``name`` to ``table_dir``."""
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(name, rows), table_dir / "_arriving")
    return (table_dir / "_arriving").rename(path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table round-robin across three Parquet files. Omitted tables are written empty."""
    for name in _TABLE_COLUMNS:
        for offset in range(3):
            append_table_file(
                data_dir / f"{name}.parquet", tables.get(name, [])[offset::3], name
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows covering edge cases for every input table."""
    rng = random.Random(seed)
    lexicons = {
        f"{name}_words": [{"word": w} for w in words]
        for name, words in WORD_LISTS.items()
    }
    term_rows = [
        {"track_name": name, "term": term}
        for name, terms in TRACKS.items()
        for term in terms
    ]
    return {
        **lexicons,
        "track_terms": term_rows,
        "posts": _add_duplicates(
            rng, _generate_random_posts(rng) + _build_edge_case_posts()
        ),
        "feed_lines": _generate_raw_lines(rng),
        "delete_notices": _generate_notices(rng),
        "post_ratings": _generate_ratings(rng),
        "word_edits": _edits(rng),
    }


def _generate_random_posts(rng: random.Random) -> list[dict]:
    """Generate posts with bursts, gaps and alternating sentiment, about a third from one user."""
    posts, second = [], 0.0
    for post_id in range(1, 501):
        second += rng.choices(
            [0, 0.5, 1, 2, 5, 60, 61, 600], [30, 8, 40, 30, 20, 3, 2, 0.7]
        )[0]
        lag = rng.choices(
            [0, 0.0005, 1, 30, 31, -30, -0.0005, 86_400], [9, 2, 9, 1, 1, 1, 1, 1]
        )
        user_id = 1 if rng.random() < 1 / 3 else rng.randint(2, 25)
        screen_name = rng.choice([f"u{user_id}"] * 5 + [f"U{user_id}", "ann", None])
        profile = (
            screen_name,
            rng.choice([None, 0, 10, 500]),
            rng.choice([None, True, False]),
        )
        parent_ids = [
            post_id - 1,
            post_id - 1,
            post_id - 9,
            post_id,
            post_id + 2,
            3,
            -7,
        ]
        posts.append(
            make_post(
                post_id,
                second,
                _generate_text(rng, gloom=0.9 if post_id // 60 % 2 else 0.1),
                ts=at(second - lag[0]),
                user_id=user_id,
                author=rng.choice([profile] * 9 + [None]),
                geo=rng.choice(_COORDINATES),
                lang=rng.choice(["en"] * 15 + ["EN", "en-gb", "fr", "und", "", None]),
                reply_to_id=rng.choice([None] * 7 + parent_ids),
                repost_of_id=rng.choice([None] * 25 + parent_ids),
            )
        )
    return posts


def _generate_text(rng: random.Random, gloom: float) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, "", " \t"])
    story_id = rng.randrange(12)
    tokens = [
        *rng.choices(_SENTIMENT_WORDS[rng.random() < gloom], k=rng.randint(0, 4)),
        *rng.choices(_TOPIC_WORDS, k=rng.randint(0, 3)),
        *rng.choices(_HASHTAGS, k=rng.randint(0, 3)),
        *rng.sample([f"#s{story_id}{suffix}" for suffix in "xyz"], k=rng.randint(0, 2)),
        *rng.choices(_EDGE_CASE_TOKENS, k=rng.randint(0, 3)),
    ]
    rng.shuffle(tokens)
    return " ".join(tokens)


def _build_edge_case_posts() -> list[dict]:
    """Build cases random data misses: copied text, a deep thread, long posts and a repost ring."""
    copied_posts = [
        make_post(600 + i, second, "vote now #pushed #a", user_id=30 + i % 7)
        for i, second in enumerate(
            [0, 100, 100, 290, 300, 400, 600, 601, 900, 1500, 1501]
        )
    ]
    thread = [
        make_post(700 + i, 50 + i, "nice", reply_to_id=699 + i) for i in range(40)
    ]
    many_tags = " ".join(f"#many{i}" for i in range(70))
    long_posts = [
        make_post(800 + i, 70, f"{'rain ' * 4000}{many_tags} vote bad")
        for i in range(2)
    ]
    ring = [
        (40, -1, 0),
        (41, -1, 60),
        (42, -1, 120),
        (43, -1, 181),
        (40, -2, 61),
        (41, -2, 30),
    ]
    ring += [
        (41, -3, 10),
        (42, -3, 10),
        (43, -3, 20),
        (44, -3, 5),
        (44, -3, 50),
        (44, -2, 500),
    ]
    reposts = [
        make_post(900 + i, second, "RT #a", user_id=user_id, repost_of_id=original_id)
        for i, (user_id, original_id, second) in enumerate(ring)
    ]
    return copied_posts + thread + long_posts + reposts


def _add_duplicates(rng: random.Random, posts: list[dict]) -> list[dict]:
    """Add delayed redeliveries, some with changed fields, and exact duplicates."""
    deliveries = list(posts)
    for original in rng.sample(posts, 40):
        for delay in rng.sample([1, 600, 601, 1200, 1801], rng.randint(1, 3)):
            override = rng.choice([{}, {"text": None}, {"lang": "de"}, {"lang": "en"}])
            arrival = {"arrived_at": original["arrived_at"] + timedelta(seconds=delay)}
            deliveries.append(original | override | arrival)
    return deliveries + rng.sample(deliveries, 30) + [posts[200]] * 25


def _generate_raw_lines(rng: random.Random) -> list[dict]:
    valid = {
        "post_id": 1,
        "ts": "2024-02-29T23:59:59.123Z",
        "user": {"user_id": 2, "screen_name": "é", "followers": 3, "verified": False},
        "geo": {"lat": 1.5, "lon": 2},
        "lang": "en",
        "text": 'a "good"\nvote 😀',
    }
    overrides = [
        *(
            {},
            {},
            {"text": ""},
            {"geo": None},
            {"lang": None, "extra": [1]},
            {"delete": None},
        ),
        *(
            {"post_id": "1"},
            {"post_id": 2**63},
            {"post_id": -(2**63)},
            {"post_id": 1.0},
        ),
        *({"user": None}, {"user": "ann"}, {"user": {"user_id": 5}}, {"text": None}),
        *({"ts": "2023-02-29T00:00:00.000Z"}, {"ts": "2024-02-29"}, {"ts": 17}),
    ]
    payloads = [json.dumps(valid | override) for override in overrides] + [
        *(
            None,
            "",
            " \r\n",
            "[]",
            "null",
            "7",
            "Rate limit",
            "{}",
            json.dumps([valid]),
        ),
        *(json.dumps(valid)[:-9], json.dumps(valid) + "x", "{},{}", "{'post_id':1}"),
        *(
            '{"delete":{"post_id":1,"user_id":2}}',
            '{"limit":{"missed":"9"}}',
            '{"limit":0}',
        ),
        *(
            json.dumps({"limit": {"missed": missed}})
            for missed in (-1, 0, 5, 5, 12, 40, 41)
        ),
    ]
    for i in range(12):
        id_fields = {"post_id": 10 + i % 5, "user": {"user_id": i % 3}}
        payloads.append(json.dumps(valid | id_fields | {"text": f"#a #a #t{i % 4}"}))
    payloads += ['{"delete":{"post_id":11}}', '{"delete":{"post_id":"12"}}']
    shuffled = rng.sample(payloads * 3, 3 * len(payloads))
    return [
        {
            "line_id": n,
            "connection_id": n // 50,
            "arrived_at": at(20 * n),
            "payload": payload,
        }
        for n, payload in enumerate(shuffled)
    ]


def _generate_notices(rng: random.Random) -> list[dict]:
    return [
        {
            "post_id": post_id,
            "user_id": 0,
            "noticed_at": at(rng.randrange(-60, 5000, 60)),
        }
        for post_id in rng.choices(range(450, 560), k=80)
    ]


def _generate_ratings(rng: random.Random) -> list[dict]:
    verdicts = ["Positive", "Negative", "Neutral"] * 3 + ["Unsure", "positive", None]
    return [
        {
            "rating_id": n,
            "post_id": rng.randint(1, 520),
            "verdict": rng.choice(verdicts),
        }
        for n in range(600)
    ]


def _edits(rng: random.Random) -> list[dict]:
    return [
        {
            "edit_id": edit_id,
            "edited_at": at(rng.choice([-10, 60, 70, 900, 2000, 99_999])),
            "list_name": rng.choice(
                ["stop", "positive", "negative", "negative", "other"]
            ),
            "word": rng.choice(
                ["good", "bad", "sick", "fine", "rain", "car", "Cup", "a+"]
            ),
            "edit_kind": rng.choice(["add", "add", "remove", "remove", "undo"]),
        }
        for edit_id in range(60)
    ]
