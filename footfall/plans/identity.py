"""Visitor ID collisions, alternative visitor definitions and identity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import IDENTITY_FIELDS, login_name, visitor_id
from footfall.functions.utc import utc_date
from footfall.operators.graph import connected_components
from footfall.scratch import materialize
from footfall.sources.tables import ACCESS_RECORDS


def find_colliding_ids(records: DataFrame) -> DataFrame:
    """Return each ``(client_ip, remote_user, user_agent)`` that shares its ID with another.

    Records are aggregated first, so each window partition holds one row per distinct triple.
    """
    return (
        records.groupBy(*IDENTITY_FIELDS)
        .agg(F.count("*").alias("hits"))
        .select(visitor_id(), *IDENTITY_FIELDS, "hits")
        .withColumn("triples", F.count("*").over(Window.partitionBy("visitor_id")))
        .filter(F.col("triples") > 1)
    )


def visitor_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID collisions caused by concatenating the identity fields without a separator."""
    return find_colliding_ids(ACCESS_RECORDS.read(spark, data_dir))


COLLIDING_IDS_SQL = f"""WITH {sql.RECORDS}
SELECT visitor_id, client_ip, remote_user, user_agent, count(*) AS hits,
    count(*) OVER (PARTITION BY visitor_id) AS triples
FROM records GROUP BY visitor_id, client_ip, remote_user, user_agent
QUALIFY triples > 1"""


def count_daily_visitors_by_rule(records: DataFrame) -> DataFrame:
    """Compute exact daily visitor counts under five definitions of a visitor.

    Records are first deduplicated by day and client, as each distinct count replicates its input.
    """
    daily_clients = (
        records.filter(F.col("ts").isNotNull())
        .select(utc_date("ts").alias("log_date"), *IDENTITY_FIELDS)
        .distinct()
    )
    return daily_clients.groupBy("log_date").agg(
        F.count_distinct(visitor_id()).alias("by_visitor_id"),
        F.count("*").alias("by_triple"),
        F.count_distinct(F.struct("client_ip", "user_agent")).alias("by_ip_and_agent"),
        F.count_distinct("client_ip").alias("by_ip"),
        F.count_distinct(login_name()).alias("by_login"),
    )


def identity_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily unique visitors under several definitions of a visitor."""
    return count_daily_visitors_by_rule(ACCESS_RECORDS.read(spark, data_dir))


COUNTS_BY_RULE_SQL = f"""WITH {sql.RECORDS}
SELECT log_date, count(DISTINCT visitor_id) AS by_visitor_id,
    count(DISTINCT (client_ip, remote_user, user_agent)) AS by_triple,
    count(DISTINCT (client_ip, user_agent)) AS by_ip_and_agent,
    count(DISTINCT client_ip) AS by_ip,
    count(DISTINCT nullif(remote_user, '-')) AS by_login
FROM records WHERE ts IS NOT NULL GROUP BY ALL"""


def resolve_identities(records: DataFrame) -> DataFrame:
    """Return ``(visitor_id, person_id, person_size)``, identifying a person by their smallest ID.

    IDs belong to one person if they are transitively connected by shared logins or devices (IP
    address and user agent). Each ID is linked only to one representative per shared match key, so
    a login with a million IDs produces a million edges rather than one per pair.
    """
    clients = materialize(records.select(*IDENTITY_FIELDS).distinct())
    null_string = F.lit(None).cast("string")
    match_keys = F.array(
        F.when(login_name().isNotNull(), F.array(null_string, "remote_user")),
        F.when(F.col("client_ip").isNotNull(), F.array("client_ip", "user_agent")),
    )
    visitor_keys = clients.select(
        visitor_id(), F.explode(match_keys).alias("trait")
    ).dropna()
    shared_keys = materialize(
        visitor_keys.groupBy("trait")
        .agg(F.min("visitor_id").alias("b"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = visitor_keys.join(shared_keys, "trait").select(
        F.col("visitor_id").alias("a"), "b"
    )
    components = connected_components(edges.filter(F.col("a") != F.col("b")))
    persons = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("least"), F.count("*").alias("size")
        )
    )
    linked_visitors = components.join(persons, "component").withColumnRenamed(
        "node", "visitor_id"
    )
    return (
        clients.select(visitor_id())
        .distinct()
        .join(linked_visitors, "visitor_id", "left")
        .select(
            "visitor_id",
            F.coalesce("least", "visitor_id").alias("person_id"),
            F.coalesce("size", F.lit(1)).alias("person_size"),
        )
    )


def stitch_visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor IDs that share a login or a device to a single person ID."""
    return resolve_identities(ACCESS_RECORDS.read(spark, data_dir))


IDENTITY_RESOLUTION_SQL = f"""WITH RECURSIVE {sql.RECORDS}, clients AS (
    SELECT DISTINCT visitor_id, client_ip, remote_user, user_agent FROM records
), links AS (
    SELECT a.visitor_id AS a, b.visitor_id AS b
    FROM clients a JOIN clients b USING (remote_user) WHERE remote_user <> '-'
    UNION
    SELECT a.visitor_id, b.visitor_id FROM clients a JOIN clients b USING (client_ip, user_agent)
), reachable AS (
    SELECT visitor_id, visitor_id AS other FROM clients
    UNION
    SELECT visitor_id, b FROM reachable JOIN links ON other = a
)
SELECT visitor_id, min(other) AS person_id, count(*) AS person_size FROM reachable GROUP BY ALL"""
