"""Apply precomputed count updates to a result table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.session import new_work_dir
from footfall.sinks.counts import CountsTable
from footfall.sinks.jdbc import (
    Database,
    JdbcCountsTable,
    PlainCountsTable,
    create_in_memory_database,
)
from footfall.sources.tables import COUNT_UPDATES, VISITS_COUNT
from footfall.streaming.runner import (
    UNTIL_CAUGHT_UP,
    RunningJob,
    StreamOptions,
    start_foreach_batch,
)
from footfall.streaming.services import create_seeded_counts_table


def start_applying_updates(
    updates: DataFrame,
    table: CountsTable,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
) -> RunningJob:
    """Apply each micro-batch of updates to a Parquet or database table."""
    query = start_foreach_batch(
        updates, lambda batch, _: table.apply(batch), folder, options
    )
    return RunningJob([query], table.read)


def latest_counts_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply a stream of count updates so that each scope's row holds its latest count."""
    folder = folder or new_work_dir(spark, "updates")
    table = create_seeded_counts_table(spark, data_dir, folder)
    return start_applying_updates(
        COUNT_UPDATES.stream(spark, data_dir), table, folder
    ).result()


LATEST_COUNTS_SQL = f"""WITH {sql.UPDATES}
SELECT id, scope_name, coalesce(u.unq_count, seed.unq_count) AS unq_count, window_end,
    coalesce(computed_at, make_timestamp(epoch_us(seed.last_update_date))) AS last_update_date
FROM visits_count seed LEFT JOIN updates u USING (scope_name)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY window_end DESC, computed_at DESC, update_id DESC) = 1"""


def deliver_and_verify(updates: DataFrame, table: JdbcCountsTable) -> DataFrame:
    """Write the updates and return the rows affected and the stored count for each scope name."""
    rows_affected = table.deliver(updates)
    stored_counts = (
        table.read().groupBy("scope_name").agg(F.max("unq_count").alias("stored_count"))
    )
    return (
        updates.select("scope_name")
        .dropna()
        .distinct()
        .join(rows_affected, "scope_name", "left")
        .join(stored_counts, "scope_name", "left")
        .fillna({"rows_affected": 0})
    )


def jdbc_counts_sink(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the latest counts to a SQL database (in-memory by default)."""
    table = JdbcCountsTable(spark, database or create_in_memory_database(spark))
    table.create(VISITS_COUNT.read(spark, data_dir))
    return deliver_and_verify(COUNT_UPDATES.read(spark, data_dir), table)


DELIVERY_REPORT_SQL = """WITH newest AS (
    SELECT scope_name, last(unq_count ORDER BY window_end, computed_at, update_id) AS newest_count
    FROM count_updates WHERE scope_name IS NOT NULL GROUP BY ALL
)
SELECT scope_name, count(id) AS rows_affected,
    max(newest_count) FILTER (id IS NOT NULL) AS stored_count
FROM newest LEFT JOIN visits_count USING (scope_name) GROUP BY ALL"""


def update_plain_table(
    updates: DataFrame, table: PlainCountsTable, folder: str
) -> DataFrame:
    """Stream updates into a deployed table and return each row with its failed update count."""
    counts = start_applying_updates(updates, table, folder).result()
    failed_count = F.count_distinct("update_id").alias("failed_updates")
    return (
        counts.join(
            table.failed_updates().groupBy("scope_name").agg(failed_count),
            "scope_name",
            "left",
        )
        .select(
            "id",
            "scope_name",
            F.expr("int(unq_count)"),
            "last_update_date",
            "failed_updates",
        )
        .fillna({"failed_updates": 0})
    )
