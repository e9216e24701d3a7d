"""Predict the probability that a visitor returns."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import login_name
from footfall.functions.utc import to_utc, utc_date
from footfall.models.logistic import fit_probability
from footfall.operators.visits import visits_from_records
from footfall.scratch import materialize
from footfall.sources.tables import ACCESS_RECORDS

DEFAULT_CUTOFF = date(2024, 2, 26)


def predict_returns(
    records: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Predict each prior visitor's probability of returning within ``horizon_days`` of ``cutoff``.

    The model is trained on features as of one horizon earlier, so its labels are known by the
    cutoff. Records on or after the cutoff are not read.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    daily_activity = (
        visits_from_records(
            records.filter(F.col("ts") < to_utc(cutoff)), login_name().alias("login")
        )
        .groupBy("visitor_id", utc_date("ts").alias("log_date"))
        .agg(
            F.count("*").alias("hits"),
            F.count("login").alias("logins"),
            F.max("ts").alias("ts"),
        )
    )
    is_past = F.col("age") > 0
    features = _loyalty_features(is_past, horizon_days)
    visitors = materialize(
        daily_activity.withColumn("as_of", F.explode(F.lit([train_cutoff, cutoff])))
        .withColumn("age", F.datediff("as_of", "log_date"))
        .groupBy("visitor_id", "as_of")
        .agg(
            F.count_if(is_past).alias("active_days"),
            F.max(F.when(is_past, F.col("ts"))).alias("last_seen"),
            F.bool_or(~is_past).alias("returned"),
            *[expr.alias(name) for name, expr in features.items()],
        )
        .filter(F.col("active_days") > 0)
    )
    train_df = visitors.filter(F.col("as_of") == train_cutoff)
    score = fit_probability(train_df, list(features), "returned")
    return visitors.filter(F.col("as_of") == cutoff).select(
        "visitor_id", "active_days", "last_seen", score.alias("return_score")
    )


def _loyalty_features(is_past: Column, horizon_days: int) -> dict[str, Column]:
    """Return feature aggregates over a visitor's active days; ``age`` is days before ``as_of``."""
    age = F.when(is_past, F.col("age"))
    return {
        "log_days": F.log1p(F.count(age)),
        "log_recent_days": F.log1p(F.count_if(age <= horizon_days)),
        "log_days_away": F.log1p(F.min(age)),
        "log_days_spanned": F.log1p(F.max(age) - F.min(age)),
        "log_hits": F.log1p(F.sum(F.when(is_past, F.col("hits")))),
        "has_login": F.bool_or(is_past & (F.col("logins") > 0)).cast("double"),
    }


def predict_returning_visitors(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which visitors seen before the cutoff date will return within a week."""
    return predict_returns(ACCESS_RECORDS.read(spark, data_dir), cutoff)


EARLIER_VISITORS_SQL = f"""WITH {sql.RECORDS}
SELECT visitor_id, count(DISTINCT log_date) AS active_days, max(ts) AS last_seen
FROM records WHERE ts < '2024-02-26' GROUP BY ALL"""

ACTUAL_RETURNS_SQL = f"""WITH {sql.RECORDS}
SELECT visitor_id, bool_or(log_date BETWEEN '2024-02-26' AND '2024-03-03') AS returned
FROM records GROUP BY ALL HAVING min(ts) < '2024-02-26'"""
