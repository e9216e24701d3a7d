"""Test the log line and timestamp parsers. All lines, including malformed ones, are synthetic."""

import random
import re
import time
from datetime import datetime

from footfall.functions.log_format import LINE_FIELDS
from footfall.operators.parsing import (
    parse_valid_lines,
    with_fields,
    with_logged_time,
    with_record_time,
)
from footfall.plans.records import with_request_parts
from tests.support import make_df, log_line, collect_rows

BASE_LOG_FIELDS = {
    "client_ip": "10.0.0.1",
    "ident": "-",
    "remote_user": "-",
    "time_text": "05/03/2024:10:00:00 +0200",
    "request": "GET /a HTTP/1.1",
    "status": "200",
    "bytes_sent": "512",
    "referer": "-",
    "user_agent": "Agent/1.0",
}

# Naive regex for the log format, with unrestricted backtracking.
REFERENCE_LOG_PATTERN = re.compile(
    r'((?:\d{1,3}\.){3}\d{1,3})? (\S+) (\S+) \[(.+?)\] "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"',
    re.ASCII,
)


def parse_fields_by_line(spark, lines):
    parsed_df = parse_valid_lines(
        make_df(spark, [(line,) for line in lines], "log_line STRING")
    )
    return {
        row[0]: row[1:]
        for row in collect_rows(parsed_df.select("log_line", *LINE_FIELDS))
    }


def test_well_formed_lines_parse_to_expected_fields(spark):
    cases = {
        log_line(): {},
        log_line(size="-"): {"bytes_sent": "-"},
        log_line(agent=""): {"user_agent": ""},
        log_line(agent="a$1\\b\r 🌿"): {"user_agent": "a$1\\b\r 🌿"},
        log_line(client="a.example.org"): {"client_ip": None},
        log_line(client="2001:db8::1"): {"client_ip": None},
        log_line(client="::ffff:10.0.0.1"): {},
        log_line(client="999.999.999.999"): {"client_ip": "999.999.999.999"},
        log_line(client="1234.5.6.7"): {"client_ip": "234.5.6.7"},
        f"site:80 {log_line()}": {},
        f'{log_line()} "extra"': {},
        log_line() + log_line(client="10.0.0.2"): {},
        log_line(user="ann lee"): {
            "client_ip": None,
            "ident": "ann",
            "remote_user": "lee",
        },
        log_line(user='"ann"'): {"remote_user": '"ann"'},
        log_line(agent='A \\"x\\" B'): {"user_agent": "A \\"},
        log_line(request='GET /"a" HTTP/1.1'): {"request": 'GET /"a" HTTP/1.1'},
        log_line(time="]"): {"time_text": "]"},
    }
    expected = {
        line: tuple({**BASE_LOG_FIELDS, **overrides}.values())
        for line, overrides in cases.items()
    }
    assert parse_fields_by_line(spark, cases) == expected


def test_malformed_lines_become_empty_records(spark):
    lines = [
        None,
        "",
        "\n" * 12,
        log_line()[:-1],
        log_line().removesuffix(' "-" "Agent/1.0"'),
        log_line().removeprefix("10.0.0.1 "),
        log_line(status="20"),
        log_line(status="٢٠٠"),
        log_line(size="5\t12"),
        log_line(time=""),
    ]
    records_df = with_fields(
        make_df(spark, [(line,) for line in lines], "log_line STRING")
    )
    assert collect_rows(records_df.drop("log_line")) == [(False, *[""] * 9)] * len(
        lines
    )


def test_parser_matches_reference_pattern_on_fuzzed_lines(spark):
    rng = random.Random(1)
    insertions = [
        '"',
        " ",
        "[",
        "]",
        "\t",
        "1",
        ".",
        "",
        '] "',
        '" "',
        '" 200 - "',
        " a b [",
        "é",
    ]
    lines = set()
    for _ in range(20_000):
        line = log_line() * rng.choice([1, 1, 2])
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(insertions)
                + line[pos + rng.choice([0, 0, 1, 3, 25]) :]
            )
        lines.add(line)
    expected = {
        line: match.groups()
        for line in lines
        if (match := REFERENCE_LOG_PATTERN.search(line))
    }
    assert 0.2 < len(expected) / len(lines) < 0.8
    assert parse_fields_by_line(spark, lines) == expected


def test_adversarial_lines_parse_in_linear_time(spark):
    # Catastrophic backtracking: the reference pattern would try about 10**16 paths on this line.
    unterminated_line = " a b [" * 10_000 + 'x] "' * 10_000 + 'x" 200 1 "x' * 10_000
    lines = [unterminated_line, log_line(client="host.example", agent="x" * 10**6)]
    start_time = time.monotonic()
    assert list(parse_fields_by_line(spark, lines)) == lines[1:]
    assert time.monotonic() - start_time < 30


def test_lenient_and_strict_timestamp_parsing(spark):
    cases = {
        "05/03/2024:10:00:00 +0200": ("2024-03-05 08:00:00", "2024-03-05 08:00:00"),
        "31/12/2023:20:00:00 -0730": ("2024-01-01 03:30:00", "2024-01-01 03:30:00"),
        "01/01/1970:00:00:00 +0030": ("1969-12-31 23:30:00", "1969-12-31 23:30:00"),
        "01/01/2100:00:00:00 -0030": ("2100-01-01 00:30:00", "2100-01-01 00:30:00"),
        "05/mAR/2024:10:00:00 +1800": (None, "2024-03-04 16:00:00"),
        "29/Feb/2024:00:00:00 +0000": (None, "2024-02-29 00:00:00"),
        "31/02/2019:00:00:00 +0000": ("2019-03-03 00:00:00", None),
        "00/00/2024:00:00:00 +0000": ("2023-11-30 00:00:00", None),
        "01/13/2024:24:60:60 +0000": ("2025-01-02 01:01:00", None),
        "05/03/2024:23:59:60 +0000": ("2024-03-06 00:00:00", None),
        "05/03/2024:18:01:00 +1801": ("2024-03-05 00:00:00", None),
        "05/03/2024:10:00:00 +2400": (None, None),
        "05/03/2024:10:00:00 +0060": (None, None),
        "05/03/2024:10:00:00 +02:00": (None, None),
        "05/03/2024:10:00:00 +0200\n": (None, None),
        "5/3/2024:10:00:00 +0200": (None, None),
        "05/ſep/2024:10:00:00 +0200": (None, None),
        "yesterday": (None, None),
    }
    df = make_df(spark, [(text,) for text in cases], "time_text STRING")
    for text, *timestamps in collect_rows(with_logged_time(with_record_time(df))):
        assert timestamps == [
            t and datetime.fromisoformat(f"{t}Z") for t in cases[text]
        ], text


def test_request_parsing_requires_exactly_three_parts(spark):
    cases = [
        ("GET /a HTTP/1.1", "GET", "/a", "HTTP/1.1"),
        ("GET /a HTTP/1.1  ", "GET", "/a", "HTTP/1.1"),
        ("GET /a HTTP/1.1\t", "GET", "/a", "HTTP/1.1\t"),
        ("GET  /a", "GET", "", "/a"),
        ("  x", "", "", "x"),
        ("GET /a", None, None, None),
        ("GET /a ", None, None, None),
        ("GET /a b HTTP/1.1", None, None, None),
        ("", None, None, None),
    ]
    requests_df = make_df(spark, [case[:1] for case in cases], "request STRING")
    assert collect_rows(with_request_parts(requests_df)) == cases
