"""Visitor breakdowns by referer, user agent, HTTP method and status, network and bytes sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import (
    agent_family,
    is_ipv4_address,
    network_address,
    visitor_id,
)
from footfall.functions.requests import referer_host, parse_request, response_size
from footfall.functions.utc import utc_date, week_start
from footfall.operators.ordering import top_per_group
from footfall.operators.visits import visits_from_records
from footfall.scratch import materialize
from footfall.sources.tables import ACCESS_RECORDS


def aggregate_by_referer_host(records: DataFrame) -> DataFrame:
    """Count hits, unique visitors and first-touch visitors per referring host."""
    sort_key = F.when(F.col("ts").isNotNull(), F.struct("ts", "record_id"))
    visitor_hosts = records.groupBy(
        visitor_id(), referer_host(F.col("referer")).alias("host")
    ).agg(F.count("*").alias("hits"), F.min(sort_key).alias("first_moment"))
    # Grouping sets compute the per-host totals and each visitor's first host in a single pass.
    grouped = visitor_hosts.withColumn("source", F.col("host")).groupingSets(
        [["host"], ["visitor_id"]], "host", "visitor_id"
    )
    is_host_row = F.col("host").isNotNull()
    return (
        grouped.agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("visitors"),
            F.min_by("source", "first_moment").alias("first_host"),
        )
        .groupBy(F.coalesce("host", "first_host").alias("referer_host"))
        .agg(
            F.sum(F.when(is_host_row, F.col("hits"))).alias("hits"),
            F.sum(F.when(is_host_row, F.col("visitors"))).alias("visitors"),
            F.count_if(~is_host_row).alias("first_touch_visitors"),
        )
        .filter(F.col("referer_host").isNotNull())
    )


def referer_host_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unique visitors per referring host, with first-touch attribution."""
    return aggregate_by_referer_host(ACCESS_RECORDS.read(spark, data_dir))


BY_REFERER_HOST_SQL = f"""WITH {sql.RECORDS}, referred AS (
    SELECT visitor_id, regexp_extract(referer, '^[Hh][Tt][Tt][Pp][Ss]?://([^/:?#]*)', 1) AS host,
        CASE WHEN referer IN ('', '-') THEN '(direct)' WHEN host = '' THEN '(other)'
            ELSE {sql.ascii_lower("host")} END AS referer_host,
        ts IS NOT NULL AND row_number() OVER (
            PARTITION BY visitor_id ORDER BY ts NULLS LAST, record_id) = 1 AS is_first
    FROM records
)
SELECT referer_host, count(*) AS hits, count(DISTINCT visitor_id) AS visitors,
    count(*) FILTER (is_first) AS first_touch_visitors
FROM referred GROUP BY ALL"""


def aggregate_by_agent_family(records: DataFrame) -> DataFrame:
    """Compute hits, unique visitors and weekly visitor share per week and user agent family."""
    family = agent_family(F.col("user_agent")).alias("agent_family")
    group_cols = ["week_start", "agent_family"]
    counts = materialize(
        visits_from_records(records, week_start("ts").alias("week_start"), family)
        .groupingSets([group_cols, ["week_start"]], *group_cols)
        .agg(
            F.count("*").alias("hits"), F.count_distinct("visitor_id").alias("visitors")
        )
    )
    # Agent families are client-supplied and have unbounded cardinality, so join the weekly totals
    # instead of using a window partitioned by week.
    is_total = F.col("agent_family").isNull()
    weekly_totals = counts.filter(is_total).select(
        "week_start", F.col("visitors").alias("audience")
    )
    share = F.col("visitors") / F.col("audience")
    return (
        counts.filter(~is_total)
        .join(weekly_totals, "week_start")
        .select(*group_cols, "hits", "visitors", share.alias("visitor_share"))
    )


def agent_family_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly unique visitors by user agent family (browser or robot)."""
    return aggregate_by_agent_family(ACCESS_RECORDS.read(spark, data_dir))


BY_AGENT_FAMILY_SQL = f"""WITH {sql.RECORDS}, named AS (
    SELECT visitor_id, date_trunc('week', ts)::DATE AS week_start,
        regexp_extract(user_agent, '^ *([^/ ]*)', 1) AS product,
        CASE WHEN product IN ('', '-') THEN '(none)' ELSE {sql.ascii_lower("product")} END
            AS agent_family,
        count(DISTINCT visitor_id) OVER (PARTITION BY week_start) AS audience
    FROM records WHERE ts IS NOT NULL
)
SELECT week_start, agent_family, count(*) AS hits, count(DISTINCT visitor_id) AS visitors,
    visitors / audience AS visitor_share
FROM named GROUP BY week_start, agent_family, audience"""


def aggregate_by_method_and_status(records: DataFrame) -> DataFrame:
    """Count hits and visitors by method and status class, deduplicating visitors in subtotals.

    Records are pre-aggregated by visitor, method and status class, as ``cube`` replicates each
    input row.
    """
    method = F.coalesce(parse_request(F.col("request")).http_method, F.lit("(none)"))
    status_class = F.concat(F.substring("status", 1, 1), F.lit("xx"))
    dimensions = method.alias("http_method"), status_class.alias("status_class")
    grain = F.lit(["both", "method", "status", "total"])[F.grouping_id().cast("int")]
    return (
        records.groupBy(*dimensions, visitor_id())
        .count()
        .cube("http_method", "status_class")
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("hits"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
        .fillna("*", ["http_method", "status_class"])
        .select("grain", "http_method", "status_class", "hits", "visitors")
    )


def method_status_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unique visitors and hits by request method and status class."""
    return aggregate_by_method_and_status(ACCESS_RECORDS.read(spark, data_dir))


BY_METHOD_AND_STATUS_SQL = f"""WITH {sql.RECORDS}
SELECT grain,
    if(grain IN ('both', 'method'), coalesce(parts[1], '(none)'), '*') AS http_method,
    if(grain IN ('both', 'status'), status[1] || 'xx', '*') AS status_class,
    count(*) AS hits, count(DISTINCT visitor_id) AS visitors
FROM records, unnest(['both', 'method', 'status', 'total']) grains(grain)
GROUP BY ALL"""


def aggregate_by_network(records: DataFrame) -> DataFrame:
    """Count addresses, visitors and hits per /8, /16 and /24 subnet, skipping invalid addresses."""
    client_ip = F.col("client_ip")
    networks = [
        F.struct(
            F.lit(length).alias("prefix_length"),
            network_address(client_ip, length).alias("network"),
        )
        for length in (8, 16, 24)
    ]
    return (
        records.filter(is_ipv4_address(client_ip))
        .groupBy("client_ip", visitor_id())
        .count()
        .select("*", F.inline(F.array(*networks)))
        .groupBy("prefix_length", "network")
        .agg(
            F.count_distinct("client_ip").alias("addresses"),
            F.count_distinct("visitor_id").alias("visitors"),
            F.sum("count").alias("hits"),
        )
    )


def subnet_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitors and addresses per subnet to help identify gateways and crawler farms."""
    return aggregate_by_network(ACCESS_RECORDS.read(spark, data_dir))


BY_NETWORK_SQL = rf"""WITH {sql.RECORDS}, addressed AS (
    SELECT *, try_cast(string_split(client_ip, '.') AS INT[]) AS octets
    FROM records WHERE regexp_full_match(client_ip, '\d{{1,3}}(\.\d{{1,3}}){{3}}')
)
SELECT prefix_length,
    array_to_string(list_resize(octets[:prefix_length // 8], 4, 0), '.') AS network,
    count(DISTINCT client_ip) AS addresses, count(DISTINCT visitor_id) AS visitors, count(*) AS hits
FROM addressed, unnest([8, 16, 24]) prefixes(prefix_length)
WHERE list_max(octets) <= 255 GROUP BY ALL"""


def get_top_downloaders(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's ``top_n`` visitors by bytes sent, with their share of the daily total."""
    responses = visits_from_records(
        records,
        utc_date("ts").alias("log_date"),
        response_size(F.col("bytes_sent")).alias("size"),
    )
    visitor_totals = responses.groupBy("log_date", "visitor_id").agg(
        F.sum("size").alias("total_bytes"), F.count("*").alias("hits")
    )
    # Rescanning two narrow columns for the totals is cheaper than materializing per-visitor rows.
    daily_totals = responses.groupBy("log_date").agg(
        F.sum(F.col("size").cast("double")).alias("day_bytes")
    )
    share = F.try_divide("total_bytes", "day_bytes").alias("byte_share")
    return (
        top_per_group(
            visitor_totals, ["log_date"], [F.desc("total_bytes"), "visitor_id"], top_n
        )
        .join(daily_totals, "log_date")
        .select("log_date", "place", "visitor_id", "total_bytes", "hits", share)
    )


def top_visitors_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 visitors per day by bytes sent."""
    return get_top_downloaders(ACCESS_RECORDS.read(spark, data_dir))


TOP_DOWNLOADERS_SQL = rf"""WITH {sql.RECORDS}, totals AS (
    SELECT log_date, visitor_id, count(*) AS hits,
        sum(if(regexp_full_match(bytes_sent, '\d{{1,12}}'), bytes_sent, '0')::BIGINT)::BIGINT
            AS total_bytes
    FROM records WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT log_date,
    (row_number() OVER (PARTITION BY log_date ORDER BY total_bytes DESC, visitor_id))::INT AS place,
    visitor_id, total_bytes, hits,
    total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY log_date), 0) AS byte_share
FROM totals QUALIFY place <= 20"""
