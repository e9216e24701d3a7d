"""Audits of Kafka message delivery and of the result table's history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.utc import period_number
from footfall.operators.ordering import aggregate_in_order
from footfall.scopes import HOUR
from footfall.sinks.counts import UPDATE_ORDER
from footfall.sources.tables import COUNT_UPDATES, VISIT_MESSAGES, VISITS_COUNT


def audit_partitions(deliveries: DataFrame) -> DataFrame:
    """Report size, redeliveries, offset gaps and out-of-order messages per topic partition.

    Rows with the same topic, partition and offset are deliveries of one message. Each partition is
    processed in offset ranges, so heavily skewed partitions are supported.
    """
    partition_keys = ["topic", "msg_partition"]
    messages = aggregate_in_order(
        deliveries,
        partition_keys,
        F.col("msg_offset"),
        ["msg_offset", "msg_ts"],
        F.count("*").alias("deliveries"),
        F.bool_or(F.col("msg_value").isNull()).alias("is_null"),
    )
    topic_message_count = F.sum("messages").over(Window.partitionBy("topic"))
    return (
        messages.groupBy(*partition_keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("messages"),
            F.count_if("is_null").alias("null_values"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(F.col("msg_offset") > F.col("earlier_msg_offset") + 1).alias(
                "gaps"
            ),
            F.count_if(F.col("msg_ts") < F.col("earlier_msg_ts")).alias("out_of_order"),
        )
        .withColumn("topic_share", F.col("messages") / topic_message_count)
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the topics for partition skew, redeliveries, offset gaps and out-of-order messages."""
    return audit_partitions(VISIT_MESSAGES.read(spark, data_dir))


PARTITION_AUDIT_SQL = """WITH ordered AS (
    SELECT *, lag(msg_offset) OVER by_offset AS lower_offset, max(msg_ts) OVER by_offset AS newest
    FROM (SELECT *, count(*) AS copies FROM visit_messages GROUP BY ALL)
    WINDOW by_offset AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
    count(*) - count(msg_value) AS null_values,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (msg_offset > lower_offset + 1) AS gaps,
    count(*) FILTER (msg_ts < newest) AS out_of_order,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM ordered GROUP BY topic, msg_partition"""


def build_table_snapshots(
    table: DataFrame, updates: DataFrame, interval_s: int = HOUR
) -> DataFrame:
    """Snapshot the result table at each multiple of ``interval_s`` in the updates' time range.

    Updates are first deduplicated to one per scope and interval, so the running maximum processes
    only as many rows as the output has, regardless of the number of updates.
    """
    effective_step = (
        period_number(F.timestamp_micros(F.unix_micros("computed_at") - 1), interval_s)
        + 1
    )
    latest_updates = updates.groupBy("scope_name", effective_step.alias("step")).agg(
        F.max(F.struct(*UPDATE_ORDER, "unq_count")).alias("update")
    )
    first_step = F.min(effective_step)
    last_step = F.max(period_number("computed_at", interval_s))
    steps = updates.agg(
        F.when(first_step <= last_step, F.sequence(first_step, last_step))
    ).scalar()
    as_of = F.col("step") * interval_s
    age_us = as_of * 1_000_000 - F.unix_micros("shown.window_end")
    return (
        table.withColumn("steps", steps)
        .select("id", "scope_name", "unq_count", F.explode("steps").alias("step"))
        .join(latest_updates, ["scope_name", "step"], "left")
        .withColumn(
            "shown", F.max("update").over(Window.partitionBy("id").orderBy("step"))
        )
        .select(
            F.timestamp_seconds(as_of).alias("as_of"),
            "id",
            "scope_name",
            F.coalesce("shown.unq_count", "unq_count").alias("unq_count"),
            "shown.window_end",
            F.floor(age_us / 1_000_000).alias("age_s"),
        )
    )


def counts_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct hourly snapshots of the result table, with the staleness of each count."""
    return build_table_snapshots(
        VISITS_COUNT.read(spark, data_dir), COUNT_UPDATES.read(spark, data_dir)
    )


TABLE_SNAPSHOTS_SQL = f"""WITH {sql.UPDATES}, hours AS (
    SELECT min(computed_at) AS earliest, unnest(generate_series(
        date_trunc('hour', earliest), max(computed_at), INTERVAL 1 HOUR)) AS as_of
    FROM updates
)
SELECT as_of, id, seed.scope_name, coalesce(u.unq_count, seed.unq_count) AS unq_count, window_end,
    floor(epoch(as_of - window_end))::BIGINT AS age_s
FROM hours JOIN visits_count seed ON as_of >= earliest
LEFT JOIN updates u ON u.scope_name = seed.scope_name AND computed_at <= as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, id ORDER BY window_end DESC, computed_at DESC, update_id DESC) = 1"""
