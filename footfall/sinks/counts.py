"""The result table, which holds the latest count for each scope."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.scopes import SCOPES, Scope
from footfall.sinks.tables import SnapshotTable

COUNTS_SCHEMA = (
    "id BIGINT, scope_name STRING, unq_count BIGINT, window_end TIMESTAMP, "
    "last_update_date TIMESTAMP"
)

# Sort key for updates within a scope; the highest value is the latest update.
UPDATE_ORDER = ("window_end", "computed_at", "update_id")


class CountsTable(ABC):
    """A result table with a fixed set of rows. Updates never insert new rows."""

    @abstractmethod
    def create(self, seed_df: DataFrame) -> None:
        """Create the table from ``(id, scope_name, unq_count, last_update_date)`` if missing."""

    @abstractmethod
    def apply(self, updates_df: DataFrame) -> None:
        """Atomically apply the latest update to each row, matching exactly on scope name.

        Updates older than a row's current value are ignored, so out-of-order and duplicate
        updates are safe.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows, with the columns of ``COUNTS_SCHEMA``."""


class ParquetCountsTable(CountsTable):
    """Parquet-backed result table. ``last_update_date`` is the update's ``computed_at``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, f"{COUNTS_SCHEMA}, update_id BIGINT")

    def create(self, seed_df: DataFrame) -> None:
        if self._table.version() is None:
            initial_columns = {
                "unq_count": F.col("unq_count").cast("long"),
                "window_end": F.lit(None).cast("timestamp"),
                "update_id": F.lit(None).cast("long"),
            }
            self._table.publish(seed_df.withColumns(initial_columns))

    def apply(self, updates_df: DataFrame) -> None:
        version = self._table.version()
        if version is None:
            raise RuntimeError("the result table must be created before it is updated")
        self._table.publish(_apply_updates(self._table.read(version), updates_df))

    def read(self) -> DataFrame:
        return self._table.read().drop("update_id")


def build_initial_counts(
    spark: SparkSession, scopes: Sequence[Scope] = SCOPES
) -> DataFrame:
    """Build the default seed data for a result table: one row per scope with a count of 0."""
    scope_names = F.lit([scope.name for scope in scopes])
    return spark.range(1, len(scopes) + 1, numPartitions=1).select(
        "id",
        F.element_at(scope_names, F.col("id").cast("int")).alias("scope_name"),
        F.lit(0).cast("long").alias("unq_count"),
        F.current_timestamp().alias("last_update_date"),
    )


def _apply_updates(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    # A single aggregation selects each scope's latest update and matches it to the scope's few
    # target rows. Scopes with no target rows are dropped when the array is exploded.
    rows_df = target_df.select("scope_name", F.struct("*").alias("row"))
    candidates_df = updates_df.select(
        "scope_name", F.struct(*UPDATE_ORDER, "unq_count").alias("offer")
    )
    matched_df = (
        rows_df.unionByName(candidates_df, allowMissingColumns=True)
        .groupBy("scope_name")
        .agg(F.collect_list("row").alias("rows"), F.max("offer").alias("offer"))
        .select(F.inline("rows"), "offer")
        .withColumnRenamed("last_update_date", "computed_at")
    )
    latest_update = F.greatest(F.struct(*UPDATE_ORDER, "unq_count"), "offer")
    return (
        matched_df.select("id", "scope_name", latest_update.alias("newest"))
        .select("id", "scope_name", "newest.*")
        .withColumnRenamed("computed_at", "last_update_date")
    )
