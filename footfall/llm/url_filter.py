"""URL filtering using allow/block rules and host reputation from the link graph.

Rules classify the pages they match, and those pages' hosts become seeds. Trust propagates from
allowed seeds along links as personalised PageRank (Gyöngyi, Garcia-Molina and Pedersen,
"TrustRank", VLDB 2004). Distrust propagates from blocked seeds along reversed links, to the hosts
that link to them (Krishnan and Raj, "Anti-Trust Rank", AIRWeb 2006). Both can also propagate
between hosts in the same domain, so a new subdomain inherits the domain's reputation.

Both scores are computed together on a graph with one node per host and score kind. Edge weights
and hot keys are computed once, so each iteration needs one join and one aggregation. No Python runs
on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.joins import salted_join, make_salted_joiner
from footfall.llm.text import lower_ascii, null_to_empty
from footfall.operators.frames import union_all
from footfall.scratch import materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"
TRUST, DISTRUST = KINDS = ("trust", "distrust")
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Captures a host's last two labels, or three for suffixes like co.uk. IP addresses do not match.
DOMAIN_PATTERN = r"(?<![^.@])([^.@]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.:@]*+))(?::\d*+)?$"

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Rule:
    """Matches URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule says {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Propagation:
    """Reputation propagation settings and thresholds for blocking a host.

    A host's initial trust and distrust are the fractions of its pages allowed and blocked by
    rules. Scores are not normalized by the number of seeds, so the thresholds are independent of
    crawl size. A host is blocked if its distrust is at least ``min_distrust`` and exceeds
    ``trust_weight`` times its trust.

    A host sends ``domain_share`` of its reputation to its domain and the rest along its links. The
    domain distributes its share evenly across its hosts in the next iteration. Propagation runs
    for up to ``steps`` iterations, stopping early once the residual mass of each score kind is at
    most ``tolerance``. Like the thresholds, the tolerance is absolute, because all residual mass
    could flow to a single host.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.25
    trust_weight: float = 2.0
    domain_share: float = 0.0
    tolerance: float = 0.0


def classify_pages(
    pages: DataFrame, rules: Sequence[Rule], config: Propagation = Propagation()
) -> DataFrame:
    """Classify pages (``page_id, url, html``) as allowed or blocked.

    Returns ``page_id, host, path, rule, verdict, trust, distrust``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is
    null and the host's scores determine the verdict. A URL that is null or lacks ``://`` gets an
    empty host and path and zero scores, and is blocked. Null HTML has no links. Duplicate rows are
    preserved.
    """
    with scratch_tables(pages.sparkSession) as checkpoint:
        parsed = checkpoint(_parse_and_match_rules(pages, rules))
        hosts = checkpoint(
            parsed.groupBy("host").agg(
                F.count("*").alias("pages"),
                (F.count_if(F.col("ruling") == ALLOW) / F.count("*")).alias(TRUST),
                (F.count_if(F.col("ruling") == BLOCK) / F.count("*")).alias(DISTRUST),
            )
        )
        links = (
            parsed.select("host", F.explode("targets").alias("target"))
            .filter((F.col("host") != "") & (F.col("host") != F.col("target")))
            .distinct()
        )
        scores = checkpoint(_scores(hosts, links, config, checkpoint))
        scored_pages = salted_join(
            parsed, scores, hosts.select("host", "pages"), "left"
        )
        return materialize(
            scored_pages.fillna(0.0, KINDS).select(
                "page_id", "host", "path", "rule", _verdict(config), *KINDS
            )
        )


def _parse_and_match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    targets = F.regexp_extract_all("html", F.lit(LINK_PATTERN), 1)
    parsed = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(null_to_empty("url"), URL_PATTERN, 1)).alias(
            "host"
        ),
        F.regexp_extract(null_to_empty("url"), URL_PATTERN, 2).alias("path"),
        F.array_distinct(F.transform(targets, lower_ascii)).alias("targets"),
    )
    rules_by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    matched_rule = _first_matching_rule(rules_by_precedence)
    return parsed.withColumns({"rule": matched_rule[0], "ruling": matched_rule[1]})


def _first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return ``[name, verdict]`` for the first matching rule, or null if none matches."""
    host, path = F.col("host"), F.col("path")

    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(is_match, F.lit([rule.name, rule.verdict]))

    return F.coalesce(*map(match_rule, rules), F.lit(None).cast("ARRAY<STRING>"))


def _scores(
    hosts: DataFrame, links: DataFrame, config: Propagation, checkpoint: Materializer
) -> DataFrame:
    """Compute ``(host, trust, distrust)`` by summing the damped mass propagated from the seeds."""
    edges, degrees = _build_graph(hosts, links, config.domain_share, checkpoint)
    join = make_salted_joiner(degrees)
    mass_by_kind = [
        F.sum(F.when(F.col("node.kind") == kind, F.col("mass"))) for kind in KINDS
    ]
    propagated_mass = F.sum(config.damping * F.col("mass") * F.col("weight"))

    seeds = F.array(
        *[F.struct(_node(kind, "host"), F.col(kind).alias("mass")) for kind in KINDS]
    )
    frontiers = [
        hosts.select(F.inline(seeds).alias("node", "mass")).filter(F.col("mass") > 0)
    ]
    for _ in range(config.steps):
        residuals = frontiers[-1].agg(*mass_by_kind).first()
        if all((mass or 0) <= config.tolerance for mass in residuals):
            break
        contributions = join(edges, frontiers[-1], "inner")
        frontiers.append(
            checkpoint(
                contributions.groupBy("target")
                .agg(propagated_mass)
                .toDF("node", "mass")
            )
        )
    return (
        union_all(frontiers)
        .groupBy("node.host")
        .agg(*mass_by_kind)
        .toDF("host", *KINDS)
    )


def _build_graph(
    hosts: DataFrame, links: DataFrame, domain_share: float, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return edges ``(node, target, weight)`` and ``(node, degree)`` for all potential hot keys."""
    # Prefix domain nodes with a slash so they cannot collide with host names.
    domain = F.concat(F.lit("/"), F.regexp_extract("host", DOMAIN_PATTERN, 1))
    host_domains = hosts.withColumn("domain", domain).filter(
        (domain != "/") & F.lit(domain_share > 0)
    )

    def build_edges(
        df: DataFrame, weight: float, *edge_specs: tuple[str, str, str]
    ) -> DataFrame:
        endpoints = F.array(
            *[
                F.struct(_node(kind, src), _node(kind, dst))
                for kind, src, dst in edge_specs
            ]
        )
        return df.select(
            F.inline(endpoints).alias("node", "target"), F.lit(weight).alias("weight")
        )

    link_edges = build_edges(
        links, 1 - domain_share, (TRUST, "host", "target"), (DISTRUST, "target", "host")
    )
    host_to_domain = build_edges(
        host_domains, domain_share, *[(kind, "host", "domain") for kind in KINDS]
    )
    domain_to_host = build_edges(
        host_domains, 1.0, *[(kind, "domain", "host") for kind in KINDS]
    )
    fan_out_edges = checkpoint(link_edges.union(domain_to_host))
    degrees = checkpoint(
        fan_out_edges.groupBy("node").agg(F.count("*").alias("degree"))
    )
    normalized_edges = salted_join(fan_out_edges, degrees, degrees).withColumn(
        "weight", F.expr("weight / degree")
    )
    return (
        checkpoint(normalized_edges.drop("degree").unionByName(host_to_domain)),
        degrees,
    )


def _node(kind: str, host_col: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(host_col).alias("host"))


def _verdict(config: Propagation) -> Column:
    distrust = F.col(DISTRUST)
    is_distrusted = (distrust >= config.min_distrust) & (
        distrust > config.trust_weight * F.col(TRUST)
    )
    host_verdict = F.when(is_distrusted | (F.col("host") == ""), BLOCK).otherwise(ALLOW)
    return F.coalesce("ruling", host_verdict).alias("verdict")
