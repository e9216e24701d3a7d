"""Page and section metrics: top pages, audience overlap and PageRank."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import visitor_id
from footfall.functions.requests import (
    ASSET_SECTION,
    DEFAULT_SITE,
    referring_path,
    section,
)
from footfall.functions.utc import utc_date
from footfall.operators.graph import page_rank
from footfall.operators.ordering import top_per_group
from footfall.operators.visits import page_views, visits_from_records, with_path
from footfall.scratch import materialize
from footfall.sources.tables import ACCESS_RECORDS

# Target size of the hash buckets for a visitor's sections. Each pair of buckets forms a tile.
SECTIONS_PER_TILE = 32


def get_most_visited_pages(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` pages by unique visitors, breaking ties by ascending path."""
    daily_counts = (
        page_views(visits_from_records(records, "request"))
        .groupBy(utc_date("ts").alias("log_date"), "path")
        .agg(
            F.count_distinct("visitor_id").alias("visitors"),
            F.count("*").alias("views"),
        )
    )
    top_pages = top_per_group(
        daily_counts, ["log_date"], [F.desc("visitors"), "path"], top_n
    )
    return top_pages.select("log_date", "place", "path", "visitors", "views")


def top_pages_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten pages with the most unique visitors."""
    return get_most_visited_pages(ACCESS_RECORDS.read(spark, data_dir))


MOST_VISITED_PAGES_SQL = f"""WITH {sql.RECORDS}, pages AS (
    SELECT log_date, path, count(DISTINCT visitor_id) AS visitors, count(*) AS views
    FROM records WHERE ts IS NOT NULL AND NOT starts_with(path, '/static/') GROUP BY ALL
)
SELECT log_date,
    (row_number() OVER (PARTITION BY log_date ORDER BY visitors DESC, path))::INT AS place,
    path, visitors, views
FROM pages QUALIFY place <= 10"""


def compute_section_overlap(
    records: DataFrame, tile: int = SECTIONS_PER_TILE
) -> DataFrame:
    """Compute the exact audience overlap for each pair of sections with a visitor in common.

    Tiling avoids a self-join on visitor ID. Most visitors fit in one tile, and identical tiles are
    aggregated so that pairs are generated once per distinct tile. A scanner with thousands of
    sections is spread across tasks as many small tiles. Every generated pair appears in the result.
    """
    visitor_sections = materialize(
        with_path(records)
        .select(visitor_id(), section(F.col("path")).alias("section"))
        .filter(~F.col("section").isin("", ASSET_SECTION))
        .distinct()
    )
    audience_sizes = (
        visitor_sections.groupBy("section").count().toDF("section_a", "visitors_a")
    )
    overlap_counts = (
        build_section_tiles(visitor_sections, tile)
        .groupBy("left", "right")
        .count()
        .withColumn("a", F.explode("left"))
        .withColumn("b", F.explode("right"))
        .filter((F.col("a") < F.col("b")) | (F.get("left", 0) != F.get("right", 0)))
        .groupBy(
            F.least("a", "b").alias("section_a"),
            F.greatest("a", "b").alias("section_b"),
        )
        .agg(F.sum("count").alias("shared_visitors"))
    )
    union_size = F.col("visitors_a") + F.col("visitors_b") - F.col("shared_visitors")
    return (
        overlap_counts.join(audience_sizes, "section_a")
        .join(audience_sizes.toDF("section_b", "visitors_b"), "section_b")
        .select("section_a", "section_b", "visitors_a", "visitors_b", "shared_visitors")
        .withColumn("jaccard", F.col("shared_visitors") / union_size)
    )


def build_section_tiles(visitor_sections: DataFrame, tile: int) -> DataFrame:
    """Return ``left`` and ``right`` section arrays for each pair of a visitor's hash buckets."""
    section_counts = (
        visitor_sections.groupBy("visitor_id").count().filter(F.col("count") > tile)
    )
    num_buckets = F.coalesce(F.ceil(F.col("count") / tile), F.lit(1))
    bucket = F.pmod(F.xxhash64("section"), num_buckets)
    other_bucket = F.col("other")

    def collect_sections(name: str, condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("section")))).alias(
            name
        )

    return (
        visitor_sections.join(section_counts, "visitor_id", "left")
        .withColumn("own", bucket)
        .repartition("visitor_id", "own")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .groupBy(
            "visitor_id", F.least("own", other_bucket), F.greatest("own", other_bucket)
        )
        .agg(
            collect_sections("left", F.col("own") <= other_bucket),
            collect_sections("right", F.col("own") >= other_bucket),
        )
    )


def section_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the audience overlap between site sections."""
    return compute_section_overlap(ACCESS_RECORDS.read(spark, data_dir))


SECTION_OVERLAP_SQL = f"""WITH {sql.RECORDS}, members AS (
    SELECT visitor_id, split_part(path, '/', 2) AS section,
        count(*) OVER (PARTITION BY section) AS audience
    FROM records WHERE starts_with(path, '/') AND section NOT IN ('', 'static')
    GROUP BY visitor_id, section
)
SELECT a.section AS section_a, b.section AS section_b, a.audience AS visitors_a,
    b.audience AS visitors_b, count(*) AS shared_visitors,
    count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM members a JOIN members b ON a.visitor_id = b.visitor_id AND a.section < b.section
GROUP BY a.section, b.section, a.audience, b.audience"""


def build_link_graph(records: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Return internal links as ``(source, target, weight)`` edges, weighted by unique visitors."""
    return (
        page_views(records.withColumn("source", referring_path(F.col("referer"), site)))
        .filter(F.col("source") != F.col("path"))
        .groupBy("source", F.col("path").alias("target"))
        .agg(F.count_distinct(visitor_id()).alias("weight"))
    )


def page_importance(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Rank pages by PageRank over the internal links that visitors followed."""
    links = build_link_graph(ACCESS_RECORDS.read(spark, data_dir), site)
    return page_rank(links).withColumnRenamed("node", "path")


LINK_GRAPH_SQL = f"""WITH {sql.RECORDS}
SELECT string_split(referer[len('{DEFAULT_SITE}/'):], '?')[1] AS source, path AS target,
    count(DISTINCT visitor_id) AS weight
FROM records
WHERE starts_with(referer, '{DEFAULT_SITE}/') AND NOT starts_with(path, '/static/')
    AND source <> path
GROUP BY ALL"""
