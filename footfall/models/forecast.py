"""Forecast next week's hourly unique visitors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.utc import to_epoch_seconds, timestamp_literal, period_number
from footfall.operators.visits import visits_from_records
from footfall.scopes import HOUR
from footfall.sources.tables import ACCESS_RECORDS

DEFAULT_FIRST_DAY = date(2024, 2, 26)
HOURS_PER_WEEK = 168


def hourly_forecast(
    visits: DataFrame, first_day: date, training_weeks: int = 4
) -> DataFrame:
    """Return a week of ``(hour_start, forecast, baseline)``, fitted on the preceding full weeks.

    The forecast is the product of the weekday's median total, the hour's median share of daily
    traffic, and a linear weekly trend. Medians make it robust to spikes and outages. The baseline
    is the mean over the training hours. After the hourly aggregation, every step processes one row
    per hour regardless of traffic volume.
    """
    end = to_epoch_seconds(first_day)
    start = end - training_weeks * HOURS_PER_WEEK * HOUR
    counts = (
        visits.filter(
            (F.col("ts") >= timestamp_literal(start))
            & (F.col("ts") < timestamp_literal(end))
        )
        .groupBy((period_number("ts", HOUR) - start // HOUR).alias("hour"))
        .agg(F.count_distinct("visitor_id").alias("visitors"))
    )
    hour = F.col("hour")
    is_training = hour < training_weeks * HOURS_PER_WEEK
    hours = (
        visits.sparkSession.range(
            (training_weeks + 1) * HOURS_PER_WEEK, numPartitions=1
        )
        .toDF("hour")
        .join(counts, "hour", "left")
        .withColumn("visitors", F.when(is_training, F.coalesce("visitors", F.lit(0))))
    )

    day = F.floor(hour / 24)
    week = F.floor(hour / HOURS_PER_WEEK)
    day_window = Window.partitionBy(day)
    weekday_window = Window.partitionBy(day % 7)
    week_window = Window.partitionBy(week)
    hour_of_day_window = Window.partitionBy(hour % 24)
    hour_of_week_window = Window.partitionBy(hour % HOURS_PER_WEEK)
    fitted = (
        hours.withColumn("day_total", F.sum("visitors").over(day_window))
        .withColumn("usual_total", F.median("day_total").over(weekday_window))
        .withColumn(
            "level",
            F.median(F.try_divide("day_total", "usual_total")).over(week_window),
        )
        .withColumns(
            {
                "share": F.median(F.try_divide("visitors", "day_total")).over(
                    hour_of_day_window
                ),
                "baseline": F.avg("day_total").over(hour_of_day_window) / 24,
            }
        )
    )
    intercept = F.regr_intercept("level", week).over(hour_of_week_window)
    slope = F.regr_slope("level", week).over(hour_of_week_window)
    trend = F.coalesce(intercept + slope * week, F.lit(1.0))
    forecast = F.greatest(F.col("usual_total") * F.col("share") * trend, F.lit(0.0))
    hour_start = F.timestamp_seconds(hour * HOUR + start).alias("hour_start")
    future = fitted.withColumn("forecast", forecast).filter(~is_training)
    return future.select(hour_start, "forecast", "baseline")


def forecast_hourly_visitors(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_FIRST_DAY
) -> DataFrame:
    """Forecast a week of hourly unique visitors for capacity planning and alerting."""
    return hourly_forecast(
        visits_from_records(ACCESS_RECORDS.read(spark, data_dir)), first_day
    )


ACTUAL_HOURLY_VISITORS_SQL = f"""WITH {sql.RECORDS}
SELECT hour_start, count(DISTINCT visitor_id) AS visitors
FROM range(TIMESTAMP '2024-01-29', TIMESTAMP '2024-03-04', INTERVAL 1 HOUR) hours(hour_start)
LEFT JOIN records ON hour_start = date_trunc('hour', ts)
GROUP BY ALL ORDER BY hour_start"""
