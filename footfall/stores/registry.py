"""Registry of all visitors seen to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.operators.visits import arrival_visits, visits_from_records
from footfall.session import new_work_dir
from footfall.sinks.tables import SnapshotTable
from footfall.sources.tables import ACCESS_LOG_LINES, ACCESS_RECORDS

REGISTRY_SCHEMA = "visitor_id STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, hits BIGINT, merge_action STRING"


class VisitorRegistry:
    """Tracks each visitor's first and last visit, hit count and latest merge action."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, REGISTRY_SCHEMA)

    def merge(self, visits: DataFrame, load: str) -> None:
        """Upsert visitors, unless a load with this name has already been merged.

        Load names are committed atomically with the rows, so a retry cannot double-count hits.
        """
        merged_loads = self._table.loads()
        if load not in merged_loads:
            self._table.publish(_upsert(self.read(), visits), [*merged_loads, load])

    def read(self) -> DataFrame:
        return self._table.read()


def _upsert(registry: DataFrame, visits: DataFrame) -> DataFrame:
    existing = registry.drop("merge_action").withColumn("is_loaded", F.lit(False))
    incoming = visits.select(
        "visitor_id",
        F.col("ts").alias("first_seen"),
        F.col("ts").alias("last_seen"),
        F.lit(1).alias("hits"),
        F.lit(True).alias("is_loaded"),
    )
    merge_action = (
        F.when(F.bool_and("is_loaded"), "inserted")
        .when(F.bool_or("is_loaded"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.unionByName(incoming)
        .groupBy("visitor_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("hits").alias("hits"),
            merge_action.alias("merge_action"),
        )
    )


def visitor_registry_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the visitor registry from the archived records, and merge new log lines into it."""
    folder = folder or new_work_dir(spark, "registry")
    registry = VisitorRegistry(spark, folder)
    registry.merge(visits_from_records(ACCESS_RECORDS.read(spark, data_dir)), "records")
    registry.merge(arrival_visits(ACCESS_LOG_LINES.read(spark, data_dir)), "lines")
    return registry.read()


MERGED_REGISTRY_SQL = f"""WITH {sql.RECORDS}, {sql.LINES}, loads AS (
    SELECT visitor_id, ts, 1 AS load_no FROM records WHERE ts IS NOT NULL
    UNION ALL
    SELECT visitor_id, arrival_ts, 2 FROM lines
)
SELECT visitor_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS hits,
    CASE WHEN min(load_no) = 2 THEN 'inserted' WHEN max(load_no) = 2 THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM loads GROUP BY visitor_id"""
