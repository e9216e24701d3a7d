"""Segment visitors by browsing behaviour using k-means clustering."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import visitor_id
from footfall.functions.utc import utc_date
from footfall.operators.visits import with_path
from footfall.scratch import materialize, scratch_tables
from footfall.sources.tables import ACCESS_RECORDS

MEASURES = ("hits", "active_days", "paths")
MAX_ITERATIONS = 100
# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

Centres = Sequence[Sequence[float]]


def visitor_activity(records: DataFrame) -> DataFrame:
    """Count hits, active days and distinct paths per visitor."""
    return (
        with_path(records)
        .groupBy(visitor_id())
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct(utc_date("ts")).alias("active_days"),
            F.count_distinct("path").alias("paths"),
        )
    )


def with_segments(activity: DataFrame, n_segments: int = 5) -> DataFrame:
    """Add ``segment`` using k-means on the log-scaled measures. Segment 0 has the fewest hits.

    Many visitors share the same feature vector, so the model is fitted on distinct points weighted
    by visitor count. This has the same optimum with far fewer rows.
    """
    activity = materialize(activity)
    with scratch_tables(activity.sparkSession) as checkpoint:
        points = checkpoint(
            activity.groupBy(*MEASURES).count().sortWithinPartitions(*MEASURES)
        )
        centres = _fit_centres(points, n_segments)
    segment = _nearest_centre(sorted(centres))["segment"] if centres else F.lit(0)
    return activity.withColumn("segment", segment)


def _fit_centres(points: DataFrame, n_segments: int) -> Centres:
    sample = points.select(_feature_vector()).take(n_segments + 1)
    if len(sample) <= n_segments:
        return [point for (point,) in sample]
    train_df = points.select(
        array_to_vector(_feature_vector()).alias("features"), "count"
    )
    kmeans = KMeans(k=n_segments, weightCol="count", maxIter=MAX_ITERATIONS)
    with ThreadPoolExecutor(len(SEEDS)) as pool:
        models = list(
            pool.map(lambda seed: kmeans.fit(train_df, {kmeans.seed: seed}), SEEDS)
        )
    best = min(models, key=lambda model: model.summary.trainingCost)
    return _reseed_empty_clusters(
        points, [c.tolist() for c in best.clusterCenters()], n_segments
    )


def _reseed_empty_clusters(
    points: DataFrame, centres: Centres, n_segments: int
) -> Centres:
    """Reseed each empty cluster with the point farthest from its nearest centre."""
    while True:
        nearest = _nearest_centre(centres)
        non_empty, farthest = points.agg(
            F.collect_set(nearest["segment"]),
            F.max_by(_feature_vector(), nearest["distance"]),
        ).first()
        if len(non_empty) == n_segments:
            return centres
        centres = [*(centres[segment] for segment in non_empty), farthest]


def _feature_vector() -> Column:
    return F.array(*[F.log1p(measure) for measure in MEASURES])


def _nearest_centre(centres: Centres) -> Column:
    coordinates = [F.log1p(measure) for measure in MEASURES]
    candidates = []
    for segment, centre in enumerate(centres):
        distance = sum((x - c) ** 2 for x, c in zip(coordinates, centre, strict=True))
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    return F.array_min(F.array(*candidates))


def segment_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by hits, active days and distinct paths."""
    return with_segments(visitor_activity(ACCESS_RECORDS.read(spark, data_dir)))


VISITOR_ACTIVITY_SQL = f"""WITH {sql.RECORDS}
SELECT visitor_id, count(*) AS hits, count(DISTINCT log_date) AS active_days,
    count(DISTINCT path) AS paths
FROM records GROUP BY ALL"""
