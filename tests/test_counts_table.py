"""Tests for the counts table, backed by Parquet or an embedded in-memory database."""

from datetime import datetime, timedelta, timezone

import pytest

from footfall.settings import MAX_RESULT_ROWS
from footfall.sinks.counts import ParquetCountsTable, build_initial_counts
from footfall.sinks.jdbc import (
    Database,
    DatabaseError,
    JdbcCountsTable,
    PlainCountsTable,
    create_in_memory_database,
)
from footfall.sources.tables import COUNT_UPDATES, VISITS_COUNT
from tests.support import at, configured, make_df, collect_rows, seed_rows


@pytest.fixture(params=["parquet", "database"])
def table(request, spark, tmp_path):
    if request.param == "parquet":
        table = ParquetCountsTable(spark, tmp_path)
    else:
        table = JdbcCountsTable(spark, create_in_memory_database(spark))
    table.create(make_df(spark, seed_rows(), VISITS_COUNT.schema))
    return table


def updates(spark, *rows):
    """Build a DataFrame from ``(update_id, scope_name, window_end, count, computed_at)`` tuples."""
    update_rows = [
        (update_id, name, at(end), count, at(computed_at))
        for update_id, name, end, count, computed_at in rows
    ]
    return make_df(spark, update_rows, COUNT_UPDATES.schema)


def counts(table):
    return [count for _, _, count, _, _ in sorted(collect_rows(table.read()))]


def test_update_requires_exact_scope_name_match(spark, table):
    initial_rows = sorted(collect_rows(table.read()))
    unmatched_names = ["last 1 week", "last 1 hour ", "LAST 1 HOUR", "x' OR ''='", None]
    unmatched_updates = [(2, name, 60, 1, 61) for name in unmatched_names]
    table.apply(
        updates(spark, (1, "last 1 day", 60, 3 * 10**9, 61), *unmatched_updates)
    )
    *other_rows, updated_row = sorted(collect_rows(table.read()))
    assert other_rows == initial_rows[:5]
    assert updated_row[:4] == (6, "last 1 day", 3 * 10**9, at(60))
    assert updated_row[4] >= at(61)


def test_keeps_latest_update_regardless_of_arrival_order(spark, table):
    steps = [
        ((5, 60, 7, 70), 7),
        ((9, 55, 1, 99), 7),
        ((9, 60, 2, 69), 7),
        ((4, 60, 3, 70), 7),
        ((5, 60, 7, 70), 7),
        ((6, 60, 4, 70), 4),
        ((1, 60, 5, 70.000001), 5),
        ((0, 65, 0, 66), 0),
    ]
    for (update_id, end, count, computed_at), expected in steps:
        table.apply(
            updates(spark, (update_id, "last 1 minute", end, count, computed_at))
        )
        assert counts(table) == [0, expected, 0, 0, 0, 0]


def test_create_preserves_counts_in_existing_table(spark, table):
    table.apply(updates(spark, (1, "last 5 seconds", 1, 4, 1)))
    table.create(build_initial_counts(spark))
    assert counts(table) == [4, 0, 0, 0, 0, 0]


def test_update_fails_if_table_does_not_exist(spark, tmp_path):
    with pytest.raises(RuntimeError, match="must be created"):
        ParquetCountsTable(spark, tmp_path).apply(updates(spark))
    with pytest.raises(DatabaseError, match="does not exist"):
        JdbcCountsTable(spark, create_in_memory_database(spark)).apply(updates(spark))


def test_jdbc_table_reports_matched_rows_and_sets_update_timestamp(spark):
    table = JdbcCountsTable(spark, create_in_memory_database(spark))
    table.create(
        make_df(spark, [(n, "twice", 0, at(0)) for n in (1, 2)], VISITS_COUNT.schema)
    )
    for _ in range(2):
        assert collect_rows(table.deliver(updates(spark, (2, "twice", 60, 4, 61)))) == [
            ("twice", 2)
        ]
    assert collect_rows(table.deliver(updates(spark, (1, "twice", 55, 9, 56)))) == [
        ("twice", 2)
    ]
    assert counts(table) == [4, 4]
    for *_, updated_at in collect_rows(table.read()):
        assert abs(datetime.now(timezone.utc) - updated_at) < timedelta(minutes=5)


def test_constraint_violation_raises_and_rolls_back_batch(spark):
    database = create_in_memory_database(spark)
    table = JdbcCountsTable(spark, database)
    table.create(build_initial_counts(spark))
    with database.transaction(spark) as connection:
        connection.createStatement().execute(
            "ALTER TABLE visits_count ADD CHECK (unq_count >= 0)"
        )
    with pytest.raises(DatabaseError, match="check constraint"):
        table.apply(
            updates(
                spark, (1, "last 5 seconds", 60, 4, 61), (2, "last 1 day", 60, -1, 61)
            )
        )
    assert counts(table) == [0] * 6


def test_plain_table_keeps_latest_non_overflowing_count_across_restarts(
    spark, tmp_path
):
    database = create_in_memory_database(spark)
    PlainCountsTable(spark, database, tmp_path).create(build_initial_counts(spark))
    overflow_update = (3, "last 1 day", 90, 2**31, 91)
    batches = [
        [
            (2, "last 1 day", 60, 2**31 - 1, 61),
            overflow_update,
            (4, "last 1 day ", 99, 2**31, 99),
        ],
        [(1, "last 1 day", 30, 5, 31), overflow_update, (5, "last 1 hour", 30, 7, 31)],
    ]
    for batch in batches:
        table = PlainCountsTable(spark, database, tmp_path)
        table.apply(updates(spark, *batch))
    assert counts(table) == [0, 0, 0, 0, 7, 2**31 - 1]
    assert collect_rows(table.failed_updates()) == collect_rows(
        updates(spark, overflow_update)
    )
    with pytest.raises(DatabaseError, match="SCOPE_NAME"):
        JdbcCountsTable(spark, database).create(build_initial_counts(spark))


def test_create_enforces_max_result_rows(spark):
    with configured(spark, MAX_RESULT_ROWS, 5), pytest.raises(
        ValueError, match="maxResultRows"
    ):
        JdbcCountsTable(spark, create_in_memory_database(spark)).create(
            build_initial_counts(spark)
        )


def test_rejects_invalid_connection_settings(spark):
    with pytest.raises(DatabaseError, match="no JDBC library"):
        JdbcCountsTable(spark, Database("jdbc:unknown:counts")).read()
    with pytest.raises(DatabaseError, match="not found"):
        JdbcCountsTable(spark, Database("jdbc:derby:memory:absent")).create(
            build_initial_counts(spark)
        )
    with pytest.raises(ValueError, match="plain table name"):
        JdbcCountsTable(
            spark, create_in_memory_database(spark), "counts; DROP TABLE counts"
        )


def test_database_repr_omits_passwords():
    # Dummy password, not a real credential.
    assert "sesame" not in repr(
        Database("jdbc:x:counts?password=sesame", {"password": "sesame"})
    )
