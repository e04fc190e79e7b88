"""Fuzz the parsers against pure-Python reference implementations using mutated synthetic lines."""

import csv
import json
import random
import re
import string
from decimal import Decimal

import pytest

from linemill.functions.text import words
from linemill.sources.access_log import parse_access_log
from linemill.sources.adjacency import parse_adjacency
from linemill.sources.comments import parse_comments
from linemill.sources.pagecounts import FIELD_NAMES as PAGECOUNT_FIELDS
from linemill.sources.pagecounts import parse_pagecounts
from linemill.sources.weather import FIELD_NAMES as WEATHER_FIELDS
from linemill.sources.weather import parse_weather
from tests.support import make_lines_df

FUZZ_TOKENS = [
    *' \t\v\f\x00\x7f\x85\xa0\u2028\u3000\ufeff",:+-.\\[]{}0079eaZ٣É🙂',
    *("null", "true", '""', "2147483648", "9223372036854775807", '"score":1,'),
]
MISSING = object()


def generate_fuzzed_lines(*samples: str, count: int = 10_000) -> list[str]:
    rng, lines = random.Random(3), []
    for _ in range(count):
        line = rng.choice(samples)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *FUZZ_TOKENS])
                + line[pos + rng.randrange(3) :]
            )
        lines.append(line)
    return lines


def to_bounded_int(number, bits):
    return int(number) if -(2 ** (bits - 1)) - 1 < number < 2 ** (bits - 1) else None


def parse_integer(text, bits=64):
    return (
        to_bounded_int(int(text), bits)
        if re.fullmatch("[+-]?[0-9]+", text or "")
        else None
    )


def plain_comment(line):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    decoder = json.JSONDecoder(
        object_pairs_hook=reject_duplicate_keys, parse_float=Decimal
    )
    try:
        record = decoder.raw_decode(line.lstrip(" \t"))[0]
    except (ValueError, ArithmeticError):
        return None
    if not isinstance(record, dict):
        return None
    subreddit = record.get("subreddit", MISSING)
    author = record.get("author", MISSING)
    raw_score = record.get("score")
    if isinstance(raw_score, str):
        score = parse_integer(raw_score.strip())
    else:
        score = (
            to_bounded_int(raw_score, 64)
            if isinstance(raw_score, (int, Decimal))
            else None
        )
    strict_ok = (
        isinstance(subreddit, str)
        and type(raw_score) is int
        and to_bounded_int(raw_score, 32) is not None
    )
    names_ok = all(
        type(name) in (str, int, Decimal, type(None)) for name in (subreddit, author)
    )
    coerced_ok = names_ok and score is not None
    return (score, strict_ok, coerced_ok) if strict_ok or coerced_ok else None


def plain_pagecount(line):
    fields = line.split()
    views = parse_integer(fields[3]) if len(fields) >= 5 else None
    return None if views is None else (*fields[:3], views, fields[4])


def plain_reading(line):
    if not line.strip(" "):
        return None
    fields = [field or None for field in next(csv.reader([line]))] + [None] * 8
    return (*fields[:3], parse_integer(fields[3], 32), *fields[4:8])


def plain_request(line):
    request_pattern = r'"[A-Z]+ (\S+) HTTP/[0-9][.][0-9]" [0-9]+ ([0-9]+)'
    match = re.fullmatch(
        rf"(\S+) - - \[(\S+) [+-][0-9]+\] {request_pattern}", line, re.ASCII
    )
    size = match and parse_integer(match[4])
    return None if size is None else (*match.groups()[:3], size)


def plain_adjacency(line):
    head, *rest = line.split() or [""]
    ids = [parse_integer(token) for token in (head.replace(":", ""), *rest)]
    return None if None in ids else (ids[0], ids[1:])


def has_only_proper_quotes(line):
    field_pattern = '(?:(?:"[^"]*")+|[^",]*)'
    return re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line)


COMMENTS = generate_fuzzed_lines(
    '{"subreddit":"a","author":"u","score":12}',
    '{"score": "-34" , "author": null, "subreddit": 56}',
    '{"subreddit":"a","author":1,"score":7.25,"x":{"score":[1]}}',
    count=40_000,
)
READINGS = generate_fuzzed_lines(
    "A,20240101,TMAX,-56,,,E,0700", '"A,B","","TMIN","12",,"","N",1,more'
)
REQUESTS = generate_fuzzed_lines(
    'h - - [01/Jan/2024:00:00:01 -0400] "GET /a HTTP/1.0" 200 123'
)


@pytest.mark.parametrize(
    ("parse", "columns", "plain", "lines"),
    [
        (parse_comments, ("score", "strict_ok", "coerced_ok"), plain_comment, COMMENTS),
        (
            parse_pagecounts,
            PAGECOUNT_FIELDS,
            plain_pagecount,
            generate_fuzzed_lines("k en Title 412 90"),
        ),
        (
            parse_weather,
            WEATHER_FIELDS,
            plain_reading,
            [*filter(has_only_proper_quotes, READINGS)],
        ),
        (
            parse_access_log,
            ("host", "datetime", "path", "bytes"),
            plain_request,
            REQUESTS,
        ),
        (
            parse_adjacency,
            ("node", "neighbors"),
            plain_adjacency,
            generate_fuzzed_lines("12: 34 5", "-6:"),
        ),
    ],
    ids=["comments", "pagecounts", "weather", "access log", "adjacency"],
)
def test_parser_matches_reference_on_fuzzed_lines(spark, parse, columns, plain, lines):
    rows = (
        parse(make_lines_df(spark, lines)).select("line", "reason", *columns).collect()
    )
    results = [
        (line, None if reason else tuple(fields)) for line, reason, *fields in rows
    ]
    assert [(line, fields) for line, fields in results if fields != plain(line)][
        :10
    ] == []


def test_tokenizer_matches_reference_on_fuzzed_text(spark):
    separators = str.maketrans(
        dict.fromkeys(string.punctuation + string.whitespace, " ")
    )
    lines_df = make_lines_df(
        spark,
        generate_fuzzed_lines("Don't STOP_me—ΟΔΟΣ İstanbul ẞ", string.printable[:95]),
    )
    for line, tokens in lines_df.select("line", words("line")).collect():
        assert tokens == [
            word for word in line.lower().translate(separators).split(" ") if word
        ]
