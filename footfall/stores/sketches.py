"""Hourly visitor sketches that roll up to longer periods without rescanning the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.sketches import estimate_distinct_count, sketch_union_agg
from footfall.functions.utc import month_start, period_start, utc_date, week_start
from footfall.operators.summaries import sketch_visitors
from footfall.operators.visits import visits_from_records
from footfall.scopes import HOUR
from footfall.session import new_work_dir
from footfall.sinks.tables import SnapshotTable
from footfall.sources.tables import ACCESS_RECORDS

GRAINS = {"day": utc_date, "week": week_start, "month": month_start}


class HourlySketches:
    """Stores one bounded-size sketch for each hour with at least one visit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, "hour_start TIMESTAMP, sketch BINARY")

    def load(self, visits: DataFrame) -> None:
        """Merge visits into the hourly sketches. Sketch union is idempotent, so reloads are safe."""
        hourly_visits = visits.withColumn("hour_start", period_start("ts", HOUR))
        new_sketches = sketch_visitors(hourly_visits, ["hour_start"]).drop("visits")
        sketches_by_hour = self.read().unionByName(new_sketches).groupBy("hour_start")
        self._table.publish(
            sketches_by_hour.agg(sketch_union_agg("sketch").alias("sketch"))
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def calendar_estimates(self) -> DataFrame:
        """Return ``(grain, period_start, active_hours, visitors)`` per day, week and month."""
        periods = [
            F.struct(
                F.lit(grain).alias("grain"),
                truncate("hour_start").alias("period_start"),
            )
            for grain, truncate in GRAINS.items()
        ]
        return (
            self.read()
            .select("sketch", F.inline(F.array(*periods)))
            .groupBy("grain", "period_start")
            .agg(
                F.count("*").alias("active_hours"),
                estimate_distinct_count(sketch_union_agg("sketch")).alias("visitors"),
            )
        )


def visitor_sketch_store(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store hourly sketches and estimate daily, weekly and monthly unique visitors from them."""
    folder = folder or new_work_dir(spark, "sketches")
    store = HourlySketches(spark, folder)
    store.load(visits_from_records(ACCESS_RECORDS.read(spark, data_dir)))
    return store.calendar_estimates()


EXACT_PERIOD_VISITORS_SQL = f"""WITH {sql.RECORDS}
SELECT grain, date_trunc(grain, ts)::DATE AS period_start,
    count(DISTINCT date_trunc('hour', ts)) AS active_hours, count(DISTINCT visitor_id) AS visitors
FROM records, unnest(['day', 'week', 'month']) grains(grain)
WHERE ts IS NOT NULL GROUP BY ALL"""
