"""A small synthetic test warehouse with skewed keys and deliberately malformed rows.

In every table one hot key accounts for about a third of the rows, and hand-written edge cases are
added to the generated rows.
"""

import json
import random
from datetime import datetime, timedelta

EDGE_CASE_TEXT = [
    "",
    "   ",
    "Hello, hello  WORLD!",
    "don't stop_me-now",
    "...3.14 Élan élan—vital",
    "tab\tform\ffeed\vvertical no\u00a0break “curly” e\u0301 ДОМ 文 🙂",
]

EDGE_CASE_COMMENTS = [
    "",
    "null",
    "not json",
    '{"subreddit":"cut","author":"u1","sco',
    '[{"subreddit":"list","author":"u1","score":1}]',
    '{"subreddit":"twice","subreddit":"twice","author":"u1","score":1}',
    '{"subreddit":null,"author":null,"score":4,"body":null}',
    '{"subreddit":null,"author":"u1","score":"8"}',
    '{"subreddit":4096,"author":17,"score":2.9}',
    '{"subreddit":"","author":"","score":3,"body":7}',
    '{"subreddit":"\\u0068ot","score":5,"created_utc":1704067200000}',
    '{"subreddit":"Hot ","author":"u2","score":true,"awards":{"score":99}}',
    '{"subreddit":"hot","author":["u2"],"score":-1,"created_utc":-1}',
    '{"subreddit":"hot","author":"u2","score":"2.9"}',
    '{"subreddit":"hot","author":"u2","score":null}',
    '{"subreddit":"hot","author":"u2","score":18446744073709551615}',
    '{"subreddit":"huge","author":"u3","score":9000000000000000000}',
    '{"subreddit":"huge","author":"u3","score":9000000000000000000}',
    '{"subreddit":"zero","author":"u4","score":0,"body":"quiet"}',
    '{"subreddit":"below","author":"u4","score":-3,"created_utc":0}',
    '{"subreddit":"hot","author":"u5","score":1,"id":"own","parent_id":"own"}',
    '{"subreddit":"hot","author":"u5","score":1,"id":"x","parent_id":"y"}',
    '{"subreddit":"hot","author":"u5","score":1,"id":"y","parent_id":"x"}',
    '{"subreddit":"hot","author":"u5","score":1,"id":"z","parent_id":"y"}',
    '{"subreddit":"hot","author":"u5","score":2,"id":"c7","parent_id":7}',
]

EDGE_CASE_PAGECOUNTS = [
    "",
    "20240310-020000 en Short 99",
    " 20240310-020000\ten\u00a0Padded  007 1 extra ",
    "20240310-020000 en Fraction 3.5 1",
    "20240310-020000 en Vast 99999999999999999999 1",
    "20240310-020000 EN Shouting 900 1",
    "20240310-020000 en special:kept +50 -",
    "20240310-020000 en Unseen 0 0",
    "20240310-030000 en Negative -4 0",
    "20240230-000000 en No_such_day 5 1",
    "20240310-023000 en Half_past 5 1",
    "yesterday en Žluťoučký 5 1",
    "20240311-120000 en After_a_gap 70 1",
]

EDGE_CASE_READINGS = [
    "",
    "  ",
    "station,date,observation,value,mflag,qflag,sflag,obstime",
    '"Q,1","20240301","TMAX","300","","","N",""',
    '"Q,1",20240301,TMIN,+10',
    "S1,20240301,TMAX,900,,X,N,",
    "S1,20240301,TMAX,800,, ,N,0700,resent",
    "S1,20240302,TMAX, 12,,,N,",
    "S1,20240302,TMIN,22.5,,,N,",
    "S1,20240302,tmax,700,,,N,",
    "S1,20240302,TMAX,3000000000,,,N,",
    "S1,20240415,SNOW,3,,,N,",
    "S1,20240302",
    ",20240302,TMAX,1,,,N,",
    "S2,,TMIN,1,,,N,",
    "S2,20240230,TMAX,10,,,N,",
    "S2,20240230,TMIN,35,,,N,",
    "Far,2024-03-05,TMAX,2147483647,,,N,",
    "Far,2024-03-05,TMIN,-2147483648,,,N,",
]

EDGE_CASE_LOG_LINES = [
    "",
    'h1 - - [10/Mar/2024:02:30:00 -0400] "GET /x HTTP/1.0" 404 -',
    'h1 - someone [10/Mar/2024:02:30:00 -0400] "GET /a HTTP/1.0" 200 9',
    'h1 - - [10/Mar/2024:02:30:00 -0400] "GET /a b HTTP/1.0" 200 9',
    'h1 - - [10/Mar/2024:02:30:00 -0400] "get /a HTTP/1.0" 200 9',
    'h1 - - [10/Mar/2024:02:30:00 -0400] "GET /a HTTP/1.0" 200 9 ',
    'h1 - - [10/Mar/2024:02:30:00 -0400] "GET /a HTTP/1.0" 200 9\u2028',
    'h1 - - [10/Mar/2024:02:30:00 -0400] "GET /a HTTP/1.0" 200 99999999999999999999',
    'H1 - - [10/Mar/2024:02:30:00 +0900] "POST /ü?q=1 HTTP/1.1" 500 5000000000',
    'h2 - - [31/Jun/2024:10:00:00 -0400] "GET /a HTTP/1.0" 200 007',
    'h2 - - [- -0400] "GET /a HTTP/1.0" 200 0',
]

EDGE_CASE_REQUESTS = [
    (None, None, None, None),
    (None, datetime(2024, 3, 10, 2, 30), "/orphan", 5),
    ("", datetime(2024, 3, 10, 2, 30), "?only=query", 0),
    ("silent", None, None, None),
    ("edge", datetime(2024, 3, 10, 1, 45), "/", None),
    ("edge", datetime(2024, 3, 10, 2, 15), "/exactly", 5_000_000_000),
    ("edge", datetime(2024, 3, 10, 2, 45, 0, 1), "/just-over", 1),
    ("early", datetime(1969, 12, 31, 23, 40), "/", -1),
    ("early", datetime(1970, 1, 1, 0, 20), "/later", 1),
]

EDGE_CASE_LINKS = [
    "",
    "# a remark",
    ": 1 2",
    "7 : 8",
    "7: 8,9",
    "7: 99999999999999999999",
    "100:: 100\t5\u00a05 ",
    "-3 +4 9000000000000",
    "500:",
    "501: 501",
    "600: 601",
    "601: 602",
    "602: 600",
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    log_lines = _shuffle_into_files(_generate_log_lines(rng) + EDGE_CASE_LOG_LINES, rng)
    requests = _generate_requests(rng) + EDGE_CASE_REQUESTS
    rng.shuffle(requests)
    texts = [_generate_sentence(rng) for _ in range(60)] + EDGE_CASE_TEXT
    return {
        "text_lines": _shuffle_into_files(texts, rng),
        "comment_lines": _shuffle_into_files(
            _generate_comments(rng) + EDGE_CASE_COMMENTS, rng
        ),
        "pagecount_lines": _shuffle_into_files(
            _generate_pagecounts(rng) + EDGE_CASE_PAGECOUNTS, rng
        ),
        "weather_lines": _shuffle_into_files(
            _generate_readings(rng) + EDGE_CASE_READINGS, rng
        ),
        "access_log_lines": log_lines + log_lines[:3] * 30,
        "link_lines": _shuffle_into_files(_links(rng) + EDGE_CASE_LINKS, rng),
        "stored_requests": [
            (index * 7 - 1_000, *row) for index, row in enumerate(requests)
        ],
        "path_searches": [
            (1, 100, 200),
            (2, 100, 200),
            (3, 77_777, 77_777),
            (4, 100, 77_777),
            (5, 600, 602),
            (6, 200, 100),
            *((10 + offset, 100, 300 + offset) for offset in range(8)),
        ],
        "documents": [
            (index, text, rng.choice(["en", "de", None]))
            for index, text in enumerate([*texts, None, "two\nlines two"])
        ],
    }


def _shuffle_into_files(lines: list[str], rng: random.Random) -> list[tuple]:
    """Shuffle the lines across four files so that any row can arrive late."""
    shuffled = rng.sample(lines, len(lines))
    return [
        (index * 3, f"file-{rng.randrange(4)}", line)
        for index, line in enumerate(shuffled)
    ]


def _skewed_choice(rng: random.Random, hot_key, other_keys: list):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _generate_sentence(rng: random.Random) -> str:
    words = [f"w{i}" for i in range(25)]
    return " ".join(_skewed_choice(rng, "The", words) for _ in range(rng.randrange(12)))


def _generate_comments(rng: random.Random) -> list[str]:
    return [
        json.dumps(
            {
                "id": f"c{i}",
                "parent_id": f"c{i - 1 if i < 40 else _skewed_choice(rng, 0, [9, -1])}",
                "subreddit": _skewed_choice(rng, "hot", list("abcdef")),
                "author": _skewed_choice(rng, "bot", ["[deleted]", "u1", "u2", "u3"]),
                "score": rng.randrange(-5, 12),
                "created_utc": 1_704_067_200 + rng.randrange(20 * 86_400),
                "body": _generate_sentence(rng),
            }
        )
        for i in range(240)
    ]


def _generate_pagecounts(rng: random.Random) -> list[str]:
    hours = ["20240309-220000", "20240309-230000", "20240310-000000", "20240310-030000"]
    languages = ["en"] * 5 + ["en.b"]
    titles = ["Main_Page", "Special:Search", *(f"Page_{i}" for i in range(25))]
    return [
        f"{_skewed_choice(rng, '20240310-020000', hours)} {_skewed_choice(rng, 'de', languages)}"
        f" {_skewed_choice(rng, 'Hot', titles)} {rng.randrange(9)} 1"
        for _ in range(500)
    ]


def _generate_readings(rng: random.Random) -> list[str]:
    station_dates = [
        (f"S{station}", date)
        for station in range(5)
        for date in ("20240225", "20240229", "20240301", "20240320")
    ]
    return [
        ",".join(
            [
                *_skewed_choice(rng, station_dates[0], station_dates),
                observation,
                str(base_value + 25 * rng.randrange(4)),
            ]
        )
        for observation, base_value in [("TMAX", 50), ("TMIN", -50), ("PRCP", 0)] * 50
    ]


def _generate_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 3, 9, 18) + timedelta(minutes=10 * rng.randrange(200))


def _generate_log_lines(rng: random.Random) -> list[str]:
    return [
        f'{host} - - [{timestamp:%d/Mar/%Y:%H:%M:%S} -0400] "GET {path} HTTP/1.1" 200 {num_bytes}'
        for host, timestamp, path, num_bytes in _generate_requests(rng)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    hosts = [f"h{rng.randrange(14)}" for _ in range(10)]
    paths = [f"/p{i}{query}" for i in range(30) for query in ("", "?a?b")]
    return [
        (
            _skewed_choice(rng, "proxy", hosts),
            _generate_timestamp(rng),
            _skewed_choice(rng, "/", paths),
            rng.randrange(5_000),
        )
        for _ in range(250)
    ]


def _links(rng: random.Random) -> list[str]:
    """Generate a random graph with a hub and long chains from the source and to the destination."""
    core = [
        f"{node}: "
        + " ".join(str(_skewed_choice(rng, 1, list(range(40)))) for _ in range(2))
        for node in range(40)
    ]
    chains = [f"{node}: {node + 1}" for node in (*range(300, 310), *range(400, 420))]
    return [
        *core,
        *chains,
        "1: 2 3 4 5 6 7 8 9",
        "100: 20 300",
        "420: 3",
        "8: 200",
        "9: 200",
    ]
