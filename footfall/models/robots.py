"""Behaviour-based robot detection, including robots that spoof browser user agents."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import is_robot_agent, login_name, visitor_id
from footfall.functions.requests import is_asset, is_direct
from footfall.functions.utc import to_utc, period_number
from footfall.models.logistic import fit_probability
from footfall.operators.visits import with_path
from footfall.scopes import HOUR
from footfall.scratch import materialize, scratch_tables
from footfall.sources.tables import ACCESS_RECORDS, ROBOT_LABELS

DEFAULT_LABELS_BEFORE = datetime(2024, 3, 11, tzinfo=timezone.utc)


def behaviour_features() -> dict[str, Column]:
    """Return per-visitor feature aggregates. All support map-side aggregation in constant space."""
    flags = {
        "asset": is_asset(F.col("path")),
        "no_referer": is_direct(F.col("referer")),
        "client_error": F.col("status").startswith("4"),
        "cached": F.col("status") == "304",
        "head": F.col("request").startswith("HEAD "),
        "post": F.col("request").startswith("POST "),
        "old_protocol": F.col("request").endswith("HTTP/1.0"),
        "robots_file": F.col("path") == "/robots.txt",
        "robot_agent": is_robot_agent(F.col("user_agent")),
        "no_platform": ~F.col("user_agent").contains(";"),
        "login": login_name().isNotNull(),
    }
    hour_bitmask = F.bit_or(F.pow(2, F.pmod(period_number("ts", HOUR), 24)).cast("int"))
    return {
        **{
            f"{name}_share": F.count_if(flag) / F.count("*")
            for name, flag in flags.items()
        },
        "log_hits": F.log1p(F.count("*")),
        "log_assets": F.log1p(F.count_if(flags["asset"])),
        "log_referred": F.log1p(F.count_if(~flags["no_referer"])),
        "hours_of_day": F.bit_count(F.coalesce(hour_bitmask, F.lit(0))),
    }


def score_robots(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the non-null labels and return ``(visitor_id, hits, robot_score)`` per visitor.

    Each label is one training example, so conflicting labels cancel out.
    """
    features = behaviour_features()
    visitors = materialize(
        with_path(records)
        .groupBy(visitor_id())
        .agg(
            F.count("*").alias("hits"),
            *[expr.alias(name) for name, expr in features.items()],
        )
    )
    valid_labels = labels.filter(F.col("is_robot").isNotNull()).select(
        visitor_id(), "is_robot"
    )
    with scratch_tables(records.sparkSession) as checkpoint:
        train_df = checkpoint(visitors.join(valid_labels, "visitor_id"))
        score = fit_probability(train_df, list(features), "is_robot")
    return visitors.select("visitor_id", "hits", score.alias("robot_score"))


def classify_robot_visitors(
    spark: SparkSession, data_dir: str, labels_before: datetime = DEFAULT_LABELS_BEFORE
) -> DataFrame:
    """Score every visitor as robot or human, training only on labels reviewed before a cutoff."""
    labels = ROBOT_LABELS.read(spark, data_dir).filter(
        F.col("reviewed_at") < to_utc(labels_before)
    )
    return score_robots(ACCESS_RECORDS.read(spark, data_dir), labels)


HITS_PER_VISITOR_SQL = f"""WITH {sql.RECORDS}
SELECT visitor_id, count(*) AS hits FROM records GROUP BY ALL"""

HELD_OUT_VERDICTS_SQL = f"""
SELECT {sql.VISITOR_ID} AS visitor_id, bool_or(is_robot) AS verdict
FROM robot_labels WHERE is_robot IS NOT NULL
GROUP BY ALL HAVING min(reviewed_at) >= '2024-03-11 00:00:00Z' AND count(DISTINCT is_robot) = 1"""
