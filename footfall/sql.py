"""Shared DuckDB SQL fragments for the ``*_SQL`` reference queries.

The reference queries compute exact results, including the ground truth for approximate jobs, and
favor simplicity over performance. Jobs never run them; tests use them to verify job output.
"""

import string

VISITOR_ID = "coalesce(client_ip, 'null') || remote_user || user_agent"

_REQUEST_PARTS = "string_split(rtrim(request, ' '), ' ')"
_REQUEST = f"""CASE WHEN len({_REQUEST_PARTS}) = 3 THEN {_REQUEST_PARTS} END AS parts,
        string_split(parts[2], '?')[1] AS path"""

_TOKEN = r"([^ \t\n\v\f\r]+)"
_OFFSET = (
    """to_minutes((zone[1] || '1')::INT * (zone[2:3]::INT * 60 + zone[4:5]::INT))"""
)

# `lines` CTE: well-formed lines with parsed fields, timestamps, request parts and visitor ID.
LINES = rf"""matches AS MATERIALIZED (
    SELECT *, unnest(regexp_extract(
        log_line,
        '((?:\d{{1,3}}\.){{3}}\d{{1,3}})? {_TOKEN} {_TOKEN} \[(.+?)\] "(.*?)" (\d{{3}}) {_TOKEN}'
            || ' "(.*?)" "(.*?)"',
        ['client_ip', 'ident', 'remote_user', 'time_text', 'request', 'status', 'bytes_sent',
         'referer', 'user_agent']))
    FROM access_log_lines
), fields AS MATERIALIZED (
    SELECT * REPLACE (nullif(client_ip, '') AS client_ip),
        CASE WHEN regexp_full_match(
                time_text, '\d\d/(\d\d|[A-Za-z]{{3}})/\d{{4}}:\d\d:\d\d:\d\d [+-]\d\d[0-5]\d')
            THEN regexp_split_to_array(time_text, '[/: ]') END AS t,
        t[7] AS zone
    FROM matches WHERE status <> ''
), lines AS (
    SELECT *, {VISITOR_ID} AS visitor_id, {_REQUEST},
        CASE WHEN len(t[2]) = 2 AND zone[2:3] <= '23' THEN
            make_date(t[3]::INT, 1, 1) + to_months(t[2]::INT - 1) + to_days(t[1]::INT - 1)
            + to_seconds(t[4]::INT * 3600 + t[5]::INT * 60 + t[6]::INT) - {_OFFSET} END AS ts,
        CASE WHEN t[3] > '0000' AND t[4] <= '23' AND t[6] <= '59' AND zone[2:5] <= '1800' THEN
            try_strptime(time_text[:-7], ['%d/%m/%Y:%H:%M:%S', '%d/%b/%Y:%H:%M:%S']) - {_OFFSET}
            END AS logged_ts,
        make_timestamp(epoch_us(received_at)) AS arrival_ts
    FROM fields
)"""

# `records` CTE: access records with visitor ID, request parts and date.
RECORDS = f"""records AS (
    SELECT *, ts::DATE AS log_date, {VISITOR_ID} AS visitor_id, {_REQUEST}
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM access_records)
)"""

# `visits` CTE: decoded messages from the visit topic.
VISITS = """visits AS (
    SELECT *, make_timestamp(epoch_us(msg_ts)) AS ts, decode(msg_value) AS visitor_id
    FROM visit_messages WHERE topic = 'apache_access_logs' AND msg_value IS NOT NULL
)"""

UPDATES = """updates AS (
    SELECT * REPLACE (make_timestamp(epoch_us(window_end)) AS window_end,
        make_timestamp(epoch_us(computed_at)) AS computed_at)
    FROM count_updates
)"""

SCOPES = """scopes(scope_name, length_s, slide_s) AS (
    VALUES ('last 5 seconds', 5, 1), ('last 1 minute', 60, 5), ('last 5 minutes', 300, 60),
        ('last 30 minutes', 1800, 60), ('last 1 hour', 3600, 300), ('last 1 day', 86400, 3600)
)"""


def ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def floor_time(ts: str, seconds: int | str) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``seconds`` since the epoch."""
    return (
        f"make_timestamp(floor(epoch({ts}) / {seconds})::BIGINT * {seconds} * 1000000)"
    )


def window_ends(ts: str, length_s: int | str, slide_s: int | str) -> str:
    """Return a select expression that emits one ``window_end`` row per window containing ``ts``."""
    steps = f"unnest(generate_series(1, {length_s} // {slide_s}))"
    return f"{floor_time(ts, slide_s)} + to_seconds({steps} * {slide_s}) AS window_end"


def numbered_sessions(source: str) -> str:
    """Return a subquery that adds ``session_no`` to visits, with a 30-minute inactivity timeout."""
    visitor_window = "OVER (PARTITION BY visitor_id ORDER BY ts)"
    return f"""(
    SELECT *, (sum(coalesce(pause_us > 1800000000, true)::INT) {visitor_window})::BIGINT AS session_no
    FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) {visitor_window} AS pause_us FROM {source})
)"""
