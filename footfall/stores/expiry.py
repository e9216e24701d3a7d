"""Record archive with a retention period. Only daily totals are kept for expired dates."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.files import Location
from footfall.functions.clients import visitor_id
from footfall.functions.utc import utc_date
from footfall.session import new_work_dir
from footfall.sinks.retention import RetentionPolicy
from footfall.sinks.tables import AppendTable
from footfall.sources.tables import ACCESS_RECORDS

log = logging.getLogger(__name__)

TOTALS_SCHEMA = "log_date DATE, hits BIGINT, visitors BIGINT"
CUTOFFS = (date(2024, 2, 5), date(2024, 2, 19))


class ExpiringArchive:
    """Records partitioned by UTC date, plus hit and unique-visitor totals for expired dates.

    Like the other tables, it deletes only directories written by the current process. Expired
    partitions from earlier processes are no longer read but still contain IP addresses and
    usernames; ``overdue`` lists them so their owner can delete them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Location(spark, f"{path}/records")
        schema = f"{ACCESS_RECORDS.schema}, log_date DATE"
        self._records = AppendTable(
            spark, self._folder.path, schema, partition_by=["log_date"]
        )
        self._totals = AppendTable(spark, f"{path}/totals", TOTALS_SCHEMA)
        self._own_days = RetentionPolicy(self._folder, seconds=0)

    def load(self, records: DataFrame, load: str) -> None:
        """Append a named load idempotently, dropping records with null or expired timestamps."""
        if self._records.has(load):
            return
        unexpired = self._unexpired(records.withColumn("log_date", utc_date("ts")))
        self._records.append(unexpired.hint("rebalance", "log_date"), load)
        for partition in self._day_folders(load):
            self._own_days.wrote(partition)

    def expire(self, cutoff: date) -> None:
        """Store daily totals for dates before ``cutoff``, then delete their records.

        The totals are committed atomically. Rerunning with the same or an earlier cutoff only
        completes any interrupted deletion.
        """
        if cutoff > (self.cutoff() or date.min):
            expired = self.records().filter(F.col("log_date") < cutoff)
            self._totals.append(_compute_daily_totals(expired), cutoff.isoformat())
        self._own_days.replaced(self._expired_folders())
        for path in self.overdue():
            log.warning(
                "expired, but written by another process and left to its owner: %s",
                path,
            )

    def cutoff(self) -> date | None:
        """Return the earliest unexpired date, or ``None`` if expiry has never run."""
        return max(map(date.fromisoformat, self._totals.loads()), default=None)

    def records(self) -> DataFrame:
        return self._unexpired(self._records.read())

    def overdue(self) -> list[str]:
        """Return the paths of expired partitions that are still on disk."""
        return [
            (self._folder / partition).path for partition in self._expired_folders()
        ]

    def summary(self) -> DataFrame:
        """Return daily ``hits``, ``visitors`` and ``stored_records`` (including overdue ones)."""
        totals = self._totals.read().unionByName(_compute_daily_totals(self.records()))
        stored_counts = (
            self._records.read()
            .groupBy("log_date")
            .agg(F.count("*").alias("stored_records"))
        )
        return totals.join(stored_counts, "log_date", "left").fillna(
            0, "stored_records"
        )

    def _unexpired(self, records: DataFrame) -> DataFrame:
        log_date = F.col("log_date")
        cutoff = self.cutoff()
        return records.filter(
            log_date.isNotNull() if cutoff is None else log_date >= cutoff
        )

    def _day_folders(self, load: str) -> list[str]:
        names = (self._folder / f"load={load}").names()
        return [
            f"load={load}/{name}"
            for name in sorted(names)
            if name.startswith("log_date=")
        ]

    def _expired_folders(self) -> list[str]:
        if (cutoff := self.cutoff()) is None:
            return []
        partitions = (
            path for load in self._records.loads() for path in self._day_folders(load)
        )
        return [
            path
            for path in partitions
            if _parse_partition_date(path) < cutoff.timetuple()[:3]
        ]


def _parse_partition_date(folder: str) -> tuple[int, ...]:
    """Return a ``(year, month, day)`` tuple, since the year may be out of range for ``date``."""
    return tuple(map(int, folder.rpartition("=")[2].rsplit("-", 2)))


def _compute_daily_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("log_date").agg(
        F.count("*").alias("hits"), F.count_distinct(visitor_id()).alias("visitors")
    )


def expire_access_records(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoffs: tuple[date, ...] = CUTOFFS,
) -> DataFrame:
    """Archive records and expire old ones, keeping daily hit and unique-visitor totals."""
    archive = ExpiringArchive(spark, folder or new_work_dir(spark, "expiring-archive"))
    archive.load(ACCESS_RECORDS.read(spark, data_dir), ACCESS_RECORDS.name)
    for cutoff in cutoffs:
        archive.expire(cutoff)
    return archive.summary()


TOTALS_AFTER_EXPIRY_SQL = f"""WITH {sql.RECORDS}
SELECT log_date, count(*) AS hits, count(DISTINCT visitor_id) AS visitors,
    count(*) FILTER (log_date >= DATE '{max(CUTOFFS)}') AS stored_records
FROM records WHERE ts IS NOT NULL
GROUP BY log_date"""
