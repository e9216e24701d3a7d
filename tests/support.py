"""Helpers for building test data and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from footfall.scopes import SCOPES
from footfall.sources import tables

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
NOON = 1_709_640_000  # 2024-03-05 12:00:00 UTC

TABLES = (
    tables.ACCESS_LOG_LINES,
    tables.ACCESS_RECORDS,
    tables.EDGE_RECORDS,
    tables.VISIT_MESSAGES,
    tables.COUNT_UPDATES,
    tables.VISITS_COUNT,
    tables.ROBOT_LABELS,
    tables.Table("events", "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT"),
)
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(second):
    return None if second is None else EPOCH + timedelta(seconds=second)


@contextmanager
def configured(spark, setting, value):
    spark.conf.set(setting.name, value)
    try:
        yield
    finally:
        spark.conf.unset(setting.name)


def log_line(
    client="10.0.0.1",
    user="-",
    time="05/03/2024:10:00:00 +0200",
    request="GET /a HTTP/1.1",
    status="200",
    size="512",
    referer="-",
    agent="Agent/1.0",
):
    return (
        f'{client} - {user} [{time}] "{request}" {status} {size} "{referer}" "{agent}"'
    )


def line_row(line_id, second, text=None, server="web-1", **fields):
    """Build a raw log row whose logged timestamp defaults to its arrival time."""
    fields.setdefault("time", at(second).strftime("%d/%m/%Y:%H:%M:%S +0000"))
    return line_id, server, at(second), log_line(**fields) if text is None else text


def record_row(
    record_id,
    second,
    ip="10.0.0.1",
    user="-",
    agent="Agent/1.0",
    path="/a",
    referer="-",
):
    request = f"GET {path} HTTP/1.1"
    return record_id, ip, "-", user, at(second), request, "200", "512", referer, agent


def message_row(offset, second, visitor_id, topic="apache_access_logs"):
    value = None if visitor_id is None else visitor_id.encode()
    return offset, topic, 0, b"unique_visitors", value, at(second), 0


def seed_rows():
    return [
        (row_id, scope.name, 0, at(0)) for row_id, scope in enumerate(SCOPES, start=1)
    ]


def make_arrow_table(rows, ddl):
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows, ddl):
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def make_visits_df(spark, visits):
    """Build a visits DataFrame from ``(epoch second, visitor ID)`` pairs."""
    rows = [(at(second), visitor_id) for second, visitor_id in visits]
    return make_df(spark, rows, "ts TIMESTAMP, visitor_id STRING")


def add_parquet_file(folder, rows, ddl):
    """Atomically add a Parquet file to a directory."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, ddl), folder / "_incomplete")
    (folder / "_incomplete").rename(folder / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder, **rows_by_table):
    """Append rows to the standard tables; a new ``visits_count`` defaults to six seed rows."""
    if not Path(tables.VISITS_COUNT.path(folder)).exists():
        rows_by_table.setdefault("visits_count", seed_rows())
    for table in TABLES:
        add_parquet_file(
            table.path(folder), rows_by_table.get(table.name, []), table.schema
        )
    return str(folder)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(table.path(data_dir))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    return list(
        zip(*[column.to_pylist() for column in _to_utc(result).columns], strict=True)
    )


def assert_df_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _to_utc(actual)
    expected = _to_utc(expected)
    assert actual.schema == expected.schema
    assert Counter(_normalize_rows(actual)) == Counter(_normalize_rows(expected))


def assert_estimates_close(actual, expected, column="unq_count", tolerance=0.08):
    """Assert that rows match, allowing a relative error in ``column``.

    The default tolerance corresponds to five standard errors.
    """
    actual, expected = _to_utc(actual), _to_utc(expected)
    key_tables = [table.drop_columns(column) for table in (actual, expected)]
    assert_df_equal(*key_tables)
    expected_by_key = dict(
        zip(_normalize_rows(key_tables[1]), expected[column].to_pylist(), strict=True)
    )
    for key, estimate in zip(
        _normalize_rows(key_tables[0]), actual[column].to_pylist(), strict=True
    ):
        assert (
            abs(estimate - expected_by_key[key]) <= tolerance * expected_by_key[key]
        ), key


def _to_utc(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    utc_type = ARROW_TYPES["TIMESTAMP"]
    dtypes = [
        utc_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, dtypes, strict=True)))


def _normalize_rows(table):
    """Return rows with timestamps as epoch microseconds and floats to ten significant digits."""

    def normalize_column(column):
        if pa.types.is_floating(column.type):
            return [value and f"{value:.10g}" for value in column.to_pylist()]
        is_timestamp = pa.types.is_timestamp(column.type)
        return (column.cast(pa.int64()) if is_timestamp else column).to_pylist()

    return list(zip(*map(normalize_column, table.columns), strict=True))
