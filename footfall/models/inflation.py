"""Detect clients that inflate visitor counts by rotating IP addresses or user agents.

Many IDs sharing an IP or user agent is not enough evidence, since gateways and popular browsers
produce the same pattern. Detection relies on timing instead: each ID of a rotating client starts
shortly after another ends, overlaps with few others, and never reappears. Users behind a gateway
overlap, return, arrive hours apart or have separate logins. The method is unsupervised.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clients import IDENTITY_FIELDS, login_name, network_address
from footfall.functions.utc import utc_date
from footfall.scopes import MINUTE
from footfall.sources.tables import ACCESS_RECORDS, EDGE_RECORDS

_GROUP_KEY = ("shared", "client")


@dataclass(frozen=True)
class RotationConfig:
    """Thresholds for detecting takeovers (one ID replacing another) and flagging a group."""

    max_pause_s: int = 10 * MINUTE
    # Maximum number of other active IDs, to allow for clients that use several concurrently.
    max_overlap: int = 2
    # Takeover rate under the null hypothesis, and the minimum score needed to reject it.
    chance: float = 0.25
    min_score: float = 8.0


def find_rotation_suspects(
    records: DataFrame, config: RotationConfig = RotationConfig()
) -> DataFrame:
    """Return one row per group of related IDs, scoring the evidence that they are one client.

    ``shared`` names the attribute the IDs share and ``client`` is its value; groups can overlap.
    ``takeovers`` counts single-day IDs that started shortly after another ID with the same login
    ended. ``score`` is the log-likelihood ratio of the takeover rate against ``config.chance``.
    A group is ``suspected`` if its score reaches the threshold and most of its IDs are takeovers;
    ``excess_visitors`` is then the estimated overcount. Records with a null timestamp are ignored.
    """
    takeovers, ids = F.col("takeovers"), F.col("ids")
    suspected = (F.col("score") >= config.min_score) & (takeovers > ids / 2)
    return (
        _with_takeovers(_build_timelines(_daily_activity_spans(records)), config)
        .groupBy(*_GROUP_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("ids", "hits", "one_day_ids", "takeovers")
            ]
        )
        .withColumn(
            "score", F.round(_log_likelihood_ratio(takeovers, ids, config.chance), 3)
        )
        .withColumn("suspected", suspected)
        .withColumn("excess_visitors", F.when(suspected, takeovers).otherwise(0))
    )


def _daily_activity_spans(records: DataFrame) -> DataFrame:
    """Return the first and last activity time, in epoch seconds, per ID and day."""
    second = F.unix_seconds("ts")
    id_window = Window.partitionBy(*IDENTITY_FIELDS)
    return (
        records.filter(F.col("ts").isNotNull())
        .groupBy(*IDENTITY_FIELDS, utc_date("ts").alias("day"))
        .agg(
            F.min(second).alias("start"),
            F.max(second).alias("end"),
            F.count("*").alias("hits"),
        )
        .withColumn("is_first", F.col("day") == F.min("day").over(id_window))
        .withColumn("is_only", F.count("*").over(id_window) == 1)
    )


def _build_timelines(spans: DataFrame) -> DataFrame:
    """Count activity span starts and ends per group, login and second."""
    address = F.col("client_ip")
    subnet_agent_key = F.concat(
        network_address(address, 24), F.lit("/24 "), "user_agent"
    )
    group_keys = {
        "address": address,
        "network and agent": F.when(address.isNotNull(), subnet_agent_key),
        "agent": F.col("user_agent"),
        "login": login_name(),
    }
    memberships = F.map_from_arrays(
        F.lit(list(group_keys)), F.array(*group_keys.values())
    )
    span_events = F.stack(F.lit(2), "start", F.lit(True), "end", F.lit(False))
    is_start = F.col("is_start")
    return (
        spans.select("*", F.explode(memberships).alias(*_GROUP_KEY))
        .filter(F.col("client").isNotNull())
        .select("*", span_events.alias("second", "is_start"))
        .groupBy(*_GROUP_KEY, "remote_user", "day", "second")
        .agg(
            F.count_if(is_start).alias("starts"),
            F.count_if(~is_start).alias("ends"),
            F.count_if(is_start & (F.col("start") == F.col("end"))).alias("instants"),
            F.count_if(is_start & F.col("is_first")).alias("ids"),
            F.count_if(is_start & F.col("is_only")).alias("one_day_ids"),
            F.sum(F.when(is_start, F.col("hits"))).alias("hits"),
        )
    )


def _with_takeovers(timelines: DataFrame, config: RotationConfig) -> DataFrame:
    # Each window partition has at most 86,400 rows (one per second), regardless of group size.
    window = Window.partitionBy(*_GROUP_KEY, "remote_user", "day").orderBy("second")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    gap_s = F.col("second") - F.max(F.when(F.col("ends") > 0, F.col("second"))).over(
        preceding
    )
    n_active = F.sum(F.col("starts") - F.col("ends")).over(window) + F.col("instants")
    is_takeover = (gap_s <= config.max_pause_s) & (n_active - 1 <= config.max_overlap)
    return timelines.withColumn(
        "takeovers", F.when(is_takeover, F.col("one_day_ids")).otherwise(0)
    )


def _log_likelihood_ratio(successes: Column, trials: Column, p_null: float) -> Column:
    """Return the one-sided binomial log-likelihood ratio; 0 unless the rate exceeds ``p_null``."""
    rate = successes / trials
    failures = trials - successes
    failure_term = F.when(
        failures > 0, failures * F.log((1 - rate) / (1 - p_null))
    ).otherwise(0)
    return F.when(
        rate > p_null, successes * F.log(rate / p_null) + failure_term
    ).otherwise(0)


def detect_inflated_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that inflate unique-visitor counts by rotating IP addresses or user agents."""
    return find_rotation_suspects(ACCESS_RECORDS.read(spark, data_dir))


def detect_inflated_edge_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that rotate IP addresses or user agents in the edge records."""
    return find_rotation_suspects(EDGE_RECORDS.read(spark, data_dir))
