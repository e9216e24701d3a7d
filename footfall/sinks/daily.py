"""Tables for long-running jobs, partitioned by UTC date into ``day=<date>`` directories.

The cost of writing, or of reading selected days, does not grow with the job's age. Superseded
directories are retained temporarily, so read these tables via their classes, not as plain Parquet.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.utc import utc_date
from footfall.sinks.tables import StagedTable, VersionedTable

Days = Collection[date] | None


def with_day(rows: DataFrame, time: Column | str) -> DataFrame:
    """Add ``day``, the UTC date clamped to the supported range. Nulls map to the minimum date."""
    min_date = F.lit(date(1600, 1, 1))
    max_date = F.lit(date.max)
    return rows.withColumn(
        "day", F.least(F.greatest(utc_date(time), min_date), max_date)
    )


class _BatchRange(NamedTuple):
    """An inclusive range of consecutive micro-batches stored in one directory."""

    first: int
    last: int

    @property
    def folder(self) -> str:
        return f"batches={self.first}_{self.last}"


class IncrementalTable(StagedTable):
    """An append-only table of micro-batch output, partitioned by ``day``.

    Compaction is tiered: every ``FAN_IN`` batches form one range, every ``FAN_IN`` ranges a larger
    one, and so on. Thus n batches span O(log n) directories and each row is rewritten O(log n)
    times. ``merge`` combines rows during compaction and must preserve their aggregate result.
    """

    FAN_IN = 8
    # Skip compaction above this total input size, since the files are already large.
    MAX_COMPACTED_BYTES = 16 << 30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, ["day", *partition_by])
        self._merge = merge
        self._days_in = lru_cache(maxsize=1024)(self._list_days)

    def has(self, batch_id: int) -> bool:
        return any(batch_range.last >= batch_id for batch_range in self._runs())

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. Batches must arrive in ID order."""
        if not self.has(batch_id):
            self._write(rows, _BatchRange(batch_id, batch_id).folder)
            self._compact(batch_id + 1)

    def read(self, days: Days = None) -> DataFrame:
        """Read the table, scanning only the partitions for ``days`` if given."""
        partitions = [
            (batch_range, day)
            for batch_range in self._runs()
            for day in self._days_in(batch_range)
        ]
        folders = [
            f"{batch_range.folder}/day={day}"
            for batch_range, day in partitions
            if days is None or day in days
        ]
        return self._read(*folders)

    def last_batches(self) -> dict[date, int]:
        """Map each day to an upper bound on the ID of the last batch that modified it."""
        return {
            day: batch_range.last
            for batch_range in self._runs()
            for day in self._days_in(batch_range)
        }

    def _runs(self) -> list[_BatchRange]:
        """Return the batch ranges in order, excluding those superseded by compaction."""
        matches = (
            re.fullmatch(r"batches=(\d+)_(\d+)", name) for name in self._root.names()
        )
        all_ranges = (
            _BatchRange(*map(int, match.groups())) for match in matches if match
        )
        active_ranges = []
        for batch_range in sorted(all_ranges, key=lambda r: (r.first, -r.last)):
            if not active_ranges or batch_range.first > active_ranges[-1].last:
                active_ranges.append(batch_range)
        return active_ranges

    def _compact(self, batch_count: int) -> None:
        range_size = 1
        while batch_count % (range_size * self.FAN_IN) == 0:
            range_size *= self.FAN_IN
        if range_size == 1:
            return
        target_range = _BatchRange(batch_count - range_size, batch_count - 1)
        folders = [r.folder for r in self._runs() if r.first >= target_range.first]
        if (
            sum((self._root / folder).size() for folder in folders)
            <= self.MAX_COMPACTED_BYTES
        ):
            merged_df = self._merge(self._read(*folders)).hint(
                "rebalance", *self._partition_by
            )
            self._write(merged_df, target_range.folder)
            self._retention.replaced(folders)

    def _list_days(self, batch_range: _BatchRange) -> list[date]:
        names = (self._root / batch_range.folder).names()
        return [
            date.fromisoformat(name[4:]) for name in names if name.startswith("day=")
        ]


class DailyTable(VersionedTable):
    """A table partitioned by ``day`` that supports overwriting selected partitions.

    Each version stores only the partitions it overwrote, plus a manifest locating all partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        retention_s: float | None = None,
    ) -> None:
        super().__init__(spark, path, schema, ["day"], retention_s)

    def last_batches(self) -> dict[date, int]:
        """Map each day to the batch ID of its latest overwrite."""
        return {
            date.fromisoformat(day): batch_id
            for day, (_, batch_id) in self._contents().items()
        }

    def read(self, days: Days = None) -> DataFrame:
        """Read the current version, optionally restricted to ``days``."""
        manifest = self._contents()
        selected_days = manifest if days is None else manifest.keys() & map(str, days)
        folders = (f"{manifest[day][0]}/day={day}" for day in selected_days)
        return self._read(
            *[folder for folder in folders if (self._root / folder).exists()]
        )

    def replace(self, rows: DataFrame, batch_id_by_day: Mapping[date, int]) -> None:
        """Atomically overwrite the partitions for the given days with ``rows``."""
        current_version = self.version()
        old_manifest = self._contents()
        folder = f"version={0 if current_version is None else current_version + 1}"
        new_manifest = old_manifest | {
            str(day): (folder, batch_id) for day, batch_id in batch_id_by_day.items()
        }
        self._write(rows, folder, json.dumps(new_manifest))
        for day in batch_id_by_day:
            self._retention.wrote(f"{folder}/day={day}")
        self._retention.replaced(
            _referenced_folders(old_manifest) - _referenced_folders(new_manifest)
        )

    def _contents(self) -> dict[str, tuple[str, int]]:
        """Load the current manifest, which maps each day to its version directory and batch ID."""
        return json.loads(self._note(f"version={self.version()}") or "{}")


def _referenced_folders(manifest: Mapping[str, tuple[str, int]]) -> set[str]:
    """Return the version and partition directories referenced by a manifest."""
    versions = {day: version for day, (version, _) in manifest.items()}
    return {
        *versions.values(),
        *(f"{version}/day={day}" for day, version in versions.items()),
    }
