"""Small tables in which nearly every value is an edge case.

All IP addresses, usernames, user agents and malformed lines are synthetic test data.
"""

import random

from tests.support import NOON, at, log_line, seed_rows

SITE = "https://www.site.example"
MIDNIGHT = NOON + 12 * 3600

CLIENTS = [
    ("10.0.0.1", "1a", "X"),
    ("10.0.0.11", "a", "X"),
    ("10.0.0.1", "1", "aX"),
    ("10.0.0.2", "a", "GoodBOT/2"),
    ("10.0.0.3", "ab", "ot/1"),
    ("10.0.0.3", "a", "bot/1"),
    ("010.000.0.03", "-", "  Élan/1 x"),
    ("10.0.1.4", "-", "élan/1"),
    ("10.0.1.4", "B", "élan/1"),
    ("10.1.0.5", "b", "élan/1"),
    ("256.0.0.1", "-", ""),
    ("255.255.255.255", "-", "-"),
    (None, "-", "X"),
    (None, "c", "X"),
    (None, "-", "/x\t🌿"),
    (None, "-", "/x\t～"),
]
PATHS = [
    "/",
    "/a",
    "/A",
    "/a?x=1?y",
    "/a/b",
    "/b/",
    "//c",
    "/static/x.js",
    "/static",
    "*",
    "?q",
]
FUNNEL = ["/cart", "/cart?step=1", "/checkout", "/checkout/done"]
REQUESTS = [f"GET {path} HTTP/1.1" for path in [*PATHS, "/🌿", "/～", *FUNNEL * 4]] + [
    "",
    "GET /a",
    "GET  /a",
    " /a HTTP/1.1",
    "* /b HTTP/1.1  ",
    "get /a b HTTP/1.1",
    "GET\t/a\tHTTP/1.1",
]
REFERERS = [
    "",
    "-",
    "not a url",
    "http://",
    "HTTPS://Ünï.Example:8080/x",
    "http://a.example?q#f",
    SITE,
    *[
        f"{SITE}{path}"
        for path in ("/", "/a?x", "/A", "/cart", "/static/x.js", "/gone")
    ],
]
SIZES = [
    "0",
    "-",
    "512",
    "+5",
    "1e3",
    "٥",
    "3000000000",
    "999999999999",
    "1000000000000",
]
STATUSES = ["200", "304", "404", "500", "503", "000"]
EDGE_CASE_TIMES = [
    "31/02/2024:10:00:00 +0000",
    "00/00/2024:24:61:60 -2359",
    "05/13/2024:10:00:00 +2400",
    "29/fEB/2024:23:59:59 -1800",
    "29/Feb/2023:10:00:00 +0000",
    "05/03/2024:10:00:00 +1801",
    "05/03/2024:10:00:00 +0060",
    "31/12/1969:23:59:58 +0000",
    "05/Mär/2024:10:00:00 +0100",
    "yesterday",
]
EVENT_TIMES = [None, -1, 0, 1799.999999, 1800, NOON]
LINE_CORRUPTIONS = [
    lambda line: None,
    lambda line: "",
    lambda line: line[: len(line) // 2],
    lambda line: line[:-1],
    lambda line: line[:30] + line,
    lambda line: f"site:80 {line} extra",
    lambda line: line.replace('" "', '" "A \\"x\\" '),
]
# Time offsets at, just below and just above the thresholds that the jobs use.
TIME_OFFSETS_S = [
    0,
    0,
    1,
    4,
    5,
    59,
    60,
    299,
    300,
    600,
    601,
    1799,
    1800,
    1801,
    3600,
    3601,
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "access_log_lines": _generate_lines(rng),
        "access_records": _records(rng),
        "visit_messages": _generate_messages(rng),
        "count_updates": _generate_updates(rng),
        "visits_count": [
            *seed_rows(),
            (7, "last 1 minute", 5, at(1)),
            (8, "last year's", 9, at(NOON * 2)),
        ],
        "robot_labels": [
            (
                n,
                *rng.choice(CLIENTS[6:]),
                rng.choice([True, False, None]),
                at(NOON + n % 2),
            )
            for n in range(20)
        ],
        "events": [
            (1, at(rng.choice(EVENT_TIMES)), rng.choice([None, 0, 1, -1]))
            for _ in range(40)
        ],
    }


def _random_time_near(rng, *base_times):
    return rng.choice(base_times) + rng.choice([-1, 1]) * rng.choice(TIME_OFFSETS_S)


def _generate_lines(rng):
    rows = []
    for _ in range(300):
        arrival_s = _random_time_near(rng, NOON, NOON + 2096, NOON + 2100, MIDNIGHT)
        logged_time = at(_random_time_near(rng, arrival_s) + 19800).strftime(
            rng.choice(["%d/%m/%Y:%H:%M:%S +0530", "%d/%b/%Y:%H:%M:%S +0530"])
        )
        if rng.random() < 0.15:
            logged_time = rng.choice(EDGE_CASE_TIMES)
        ip, user, agent = rng.choice(CLIENTS)
        fields = [
            rng.choice(values) for values in (REQUESTS, STATUSES, SIZES, REFERERS)
        ]
        text = log_line(ip or "host.example", user, logged_time, *fields, agent)
        if rng.random() < 0.2:
            text = rng.choice(LINE_CORRUPTIONS)(text)
        server = rng.choice(["web-1", "web-1", "WEB-1", "web 2"])
        rows.append((server, at(arrival_s + rng.choice([0, 0, 0.001])), text))
    rows += rows[:30] + [("gone", at(NOON - 86400), None)]
    rows += [
        ("web-1", at(NOON + n), log_line(agent=f"Flood/{n % 3}")) for n in range(40, 79)
    ]
    rng.shuffle(rows)
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _records(rng):
    base_times = [NOON, MIDNIGHT, MIDNIGHT, MIDNIGHT - 2 * 86400, MIDNIGHT - 5 * 86400]
    rows = []
    for _ in range(700):
        ip, user, agent = rng.choice(CLIENTS + [CLIENTS[7]] * 8)
        outlier_s = rng.choice(
            [None, None, -1, NOON - 29 * 86400, NOON - 30 * 86400, NOON * 2]
        )
        event_time_s = (
            outlier_s if rng.random() < 0.05 else _random_time_near(rng, *base_times)
        )
        fields = [
            rng.choice(values) for values in (REQUESTS, STATUSES, SIZES, REFERERS)
        ]
        rows.append((ip, "-", user, at(event_time_s), *fields, agent))
    rows += rows[:50]
    ids = rng.sample(range(-40_000, 40_000), len(rows))
    return [(record_id, *row) for record_id, row in zip(ids, rows, strict=True)]


def _generate_messages(rng):
    values = [
        None,
        b"",
        b" ",
        "é".encode(),
        "é".encode(),
        *[b"%d" % n for n in range(12)],
    ]
    offsets = [
        *range(4000, 4200),
        *range(2**26 - 50, 2**26 + 50),
        *range(2**60, 2**60 + 100),
    ]
    rows = [
        (
            offset,
            rng.choice(["apache_access_logs"] * 9 + ["Apache_access_logs"]),
            rng.choice([0, 0, 0, 0, 1]),
            rng.choice([None, b"unique_visitors", b"other"]),
            rng.choice(values),
            at(
                _random_time_near(rng, MIDNIGHT, MIDNIGHT + 1800)
                + rng.choice([0, 0, 0.001, 0.999])
            ),
            0,
        )
        for offset in offsets
    ]
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _generate_updates(rng):
    scope_names = [
        None,
        "last 1 minute",
        "last 1 minute ",
        "LAST 1 HOUR",
        "last 1 day",
        "last year's",
    ]
    rows = [
        (
            update_id,
            rng.choice(scope_names),
            at(NOON + rng.choice([0, 60, 7200.5])),
            rng.choice([0, 7, 3_000_000_000]) + update_id,
            at(NOON + rng.choice([-0.5, 0, 0.000001, 3600, 10800])),
        )
        for update_id in range(120)
    ]
    rows += rows[:10]
    rng.shuffle(rows)
    return rows
