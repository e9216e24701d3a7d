"""Tests for archive retention across repeated and interrupted expiry runs."""

import shutil
from datetime import timedelta

import pytest

from footfall.cli import main
from footfall.files import Location
from footfall.scopes import DAY
from footfall.sources.tables import ACCESS_RECORDS
from footfall.stores.expiry import ExpiringArchive
from tests.support import NOON, at, make_df, record_row, collect_rows, write_tables

DAYS = [at(NOON).date() + timedelta(offset) for offset in range(3)]
RECORDS = [
    record_row(10 * day + i, NOON + day * DAY, user=user)
    for day in range(3)
    for i, user in enumerate("aab")
]


def totals(*stored_counts):
    return [(day, 3, 2, count) for day, count in zip(DAYS, stored_counts, strict=True)]


@pytest.fixture
def archive(spark, tmp_path):
    archive = ExpiringArchive(spark, tmp_path / "archive")
    archive.load(
        make_df(spark, [*RECORDS, record_row(99, None)], ACCESS_RECORDS.schema), "first"
    )
    return archive


def test_repeated_expiry_and_late_loads_preserve_totals(spark, tmp_path, archive):
    for cutoff in (DAYS[1], DAYS[2], DAYS[2], DAYS[1]):
        archive.expire(cutoff)
    archive.load(make_df(spark, RECORDS, ACCESS_RECORDS.schema), "first")
    archive.load(make_df(spark, RECORDS[:6], ACCESS_RECORDS.schema), "late")
    assert sorted(collect_rows(archive.summary())) == totals(0, 0, 3)
    assert [partition.name for partition in tmp_path.rglob("log_date=*")] == [
        f"log_date={DAYS[2]}"
    ]


@pytest.mark.parametrize("step", ["rename", "remove"])
def test_interrupted_expiry_completes_on_retry(archive, monkeypatch, step):
    def fail(*_):
        raise OSError("storage is unavailable")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, step, fail)
        archive.expire(DAYS[2])
    assert sorted(collect_rows(archive.summary())) == totals(3, 3, 3)
    archive.expire(DAYS[2])
    assert sorted(collect_rows(archive.summary())) == totals(0, 0, 3)


def test_externally_written_partitions_are_reported_but_not_deleted(
    spark, tmp_path, archive
):
    copied_archive = ExpiringArchive(
        spark, shutil.copytree(tmp_path / "archive", tmp_path / "other")
    )
    copied_archive.expire(DAYS[1])
    assert copied_archive.overdue() == [
        f"{tmp_path}/other/records/load=first/log_date={DAYS[0]}"
    ]
    assert copied_archive.records().count() == 6
    assert sorted(collect_rows(copied_archive.summary())) == totals(3, 3, 3)


def test_expire_command_loads_records_and_applies_cutoff(spark, tmp_path):
    table_path = ACCESS_RECORDS.path(
        write_tables(tmp_path / "data", access_records=RECORDS)
    )
    command = (
        f"expire --store {tmp_path}/archive --add first={table_path} --cutoff {DAYS[1]}"
    )
    assert main([*command.split(), "--output", f"{tmp_path}/out"], spark) == 0
    assert sorted(collect_rows(spark.read.parquet(f"{tmp_path}/out"))) == totals(
        0, 3, 3
    )
