"""Test the stores with repeated, overlapping and interrupted loads."""

import pytest

from footfall.operators.visits import logged_visits
from footfall.operators.windows import exact_counts
from footfall.scopes import LAST_5_MINUTES, SCOPES
from footfall.sinks.tables import AppendTable
from footfall.sources.tables import ACCESS_LOG_LINES
from footfall.stores.archive import ARCHIVE_SUMMARY_SQL, LogArchive
from footfall.stores.backfill import BackfilledHistory
from footfall.stores.corrections import CorrectableCounts
from footfall.stores.registry import VisitorRegistry
from footfall.stores.sketches import HourlySketches
from tests.support import (
    NOON,
    assert_df_equal,
    at,
    make_df,
    line_row,
    collect_rows,
    run_sql,
    make_visits_df,
)


@pytest.fixture
def lines(spark, awkward_dir):
    return ACCESS_LOG_LINES.read(spark, awkward_dir)


def test_backfill_replaces_previous_backfill(spark, tmp_path, lines):
    BackfilledHistory(spark, tmp_path).rebuild(lines)
    history = BackfilledHistory(spark, tmp_path)
    history.rebuild(make_df(spark, [line_row(1, NOON)], ACCESS_LOG_LINES.schema))
    assert [count for *_, count in collect_rows(history.read())] == [1] * 88
    assert len(list(tmp_path.glob("version=1/scope_name=*"))) == len(SCOPES)


def test_archive_deduplicates_overlapping_and_repeated_loads(
    spark, tmp_path, lines, awkward_dir
):
    archive = LogArchive(spark, tmp_path / "archive")
    for predicate in ("line_id < 200", "line_id > 100", "false", "true"):
        archive.load(lines.filter(predicate))
    assert_df_equal(archive.summary(), run_sql(ARCHIVE_SUMMARY_SQL, awkward_dir))


def test_archive_partitions_by_log_date_and_quarantines_invalid_lines_unchanged(
    spark, tmp_path
):
    rows = [
        line_row(1, NOON, time="01/Mar/2024:00:30:00 +0100"),
        line_row(2, NOON, time="never"),
        line_row(3, NOON, text=" not a log line "),
        (4, "web-1", at(NOON), None),
    ]
    archive = LogArchive(spark, tmp_path)
    archive.load(make_df(spark, rows, ACCESS_LOG_LINES.schema))
    (record,) = collect_rows(archive.records())
    logged_at = at(NOON - 4 * 86400 - 45000)
    assert record[:5] == (1, "10.0.0.1", "-", "-", logged_at)
    assert record[5:] == (
        "GET /a HTTP/1.1",
        "200",
        "512",
        "-",
        "Agent/1.0",
        logged_at.date(),
    )
    assert list(tmp_path.glob("*/area=records/log_date=2024-02-29/*.parquet"))
    reasons = ["no_time", "malformed", "null_line"]
    rejected = [(*row, reason) for row, reason in zip(rows[1:], reasons, strict=True)]
    assert sorted(collect_rows(archive.quarantine().drop("log_date"))) == rejected


def test_incrementally_merged_counts_match_full_recompute(spark, tmp_path, lines):
    counts = CorrectableCounts(spark, tmp_path)
    for load_id in range(3):
        counts.merge(
            logged_visits(lines.filter(f"line_id % 3 = {load_id}")), f"part-{load_id}"
        )
    assert counts.merge(logged_visits(lines), "everything-again").isEmpty()
    expected_df = exact_counts(logged_visits(lines), [LAST_5_MINUTES])
    assert_df_equal(counts.read(), expected_df.drop("scope_name"))


def test_retry_completes_interrupted_merge(spark, tmp_path, monkeypatch):
    counts = CorrectableCounts(spark, tmp_path)
    counts.merge(make_visits_df(spark, [(0, "a")]), "first")
    late_visits_df = make_visits_df(spark, [(0, "a"), (240, "b")])
    original_append = AppendTable.append

    def fail_on_counts(table, df, load):
        if "old_count" in df.columns:
            raise OSError("made to fail")
        original_append(table, df, load)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "append", fail_on_counts)
        counts.merge(late_visits_df, "late")
    expected_changes = [
        (at(300), 1, 2),
        *[(at(end), None, 1) for end in (360, 420, 480, 540)],
    ]
    for _ in range(2):
        assert (
            sorted(collect_rows(counts.merge(late_visits_df, "late")))
            == expected_changes
        )
    assert [count for _, count in sorted(collect_rows(counts.read()))] == [
        1,
        1,
        1,
        1,
        2,
        1,
        1,
        1,
        1,
    ]


def test_registry_upsert_is_idempotent_per_load(spark, tmp_path):
    loads = {
        "old": [(5, "a"), (6, "a"), (7, "b")],
        "new": [(1, "a"), (9, "c"), (9, "c")],
    }
    for name in ("old", "new", "new", "old"):
        VisitorRegistry(spark, tmp_path).merge(make_visits_df(spark, loads[name]), name)
    assert sorted(collect_rows(VisitorRegistry(spark, tmp_path).read())) == [
        ("a", at(1), at(6), 3, "updated"),
        ("b", at(7), at(7), 1, "unchanged"),
        ("c", at(9), at(9), 2, "inserted"),
    ]


def test_reloading_keeps_one_sketch_per_hour(spark, tmp_path):
    store = HourlySketches(spark, tmp_path)
    first_load = [(0, "a"), (3600, "a"), (3601, "")]
    second_load = [(1, "b"), (86400, "a")]
    for visits in (first_load, second_load, first_load):
        store.load(make_visits_df(spark, visits))
    assert sorted(hour for hour, _ in collect_rows(store.read())) == [
        at(0),
        at(3600),
        at(86400),
    ]
    estimates_df = store.calendar_estimates().drop("period_start")
    expected = [("day", 1, 1), ("day", 2, 3), ("month", 3, 3), ("week", 3, 3)]
    assert sorted(collect_rows(estimates_df)) == expected
