import random
import re

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.tables import PAGES
from footfall.llm.url_filter import ALLOW, BLOCK, Propagation, Rule, classify_pages
from tests.llm.corpus import read_stored_rows
from tests.support import make_df, collect_rows

# All hosts are fictitious.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://example.org",
    "HTTP://Sub.EXAMPLE.org/es/É?x=/de/#y",
    "http://notexample.org/es/",
    "http://example.org/en/12",
    "http://example.org/EN/1",
    "http://example.org:80/es/",
    "x?to=ftp://É.com/de/a://b\n/c#/fr/",
    "://com/fr/",
    "http://a.com?/de/",
    "http:///de/" + "x" * 100_000,
]


def reference_rule_verdict(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return page_id, host, path, rule and rule.name, rule and rule.verdict


def collect_rule_verdicts(classified_df):
    return sorted((*row[:4], row[3] and row[4]) for row in collect_rows(classified_df))


def make_pages_df(spark, links):
    def make_page_row(host, targets):
        return (
            0,
            f"http://{host}/",
            "".join(f"<A id=1 HREF='//{t.upper()}/x'>" for t in targets),
        )

    return make_df(spark, [make_page_row(*link) for link in links], PAGES.schema)


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    rows = [*enumerate(EDGE_CASE_URLS), (4, EDGE_CASE_URLS[4])]
    conflicting_schema = f"{PAGES.schema}, host STRING, rule STRING"
    pages_df = make_df(
        spark, [(*row, None, "x", "y") for row in rows], conflicting_schema
    )
    classified_df = classify_pages(pages_df, queries.URL_RULES)
    assert collect_rule_verdicts(classified_df) == sorted(
        reference_rule_verdict(*row) for row in rows
    )
    assert {row[4] for row in collect_rows(classified_df) if not row[1]} == {BLOCK}


def test_sample_matches_reference_verdicts(spark, sample_dir):
    classified_df = queries.page_verdicts(spark, sample_dir)
    rows = read_stored_rows(sample_dir, "pages", "page_id", "url")
    assert collect_rule_verdicts(classified_df) == sorted(
        reference_rule_verdict(*row) for row in rows
    )
    assert {row[4] for row in collect_rows(classified_df)} == {ALLOW, BLOCK}


def test_blocks_hosts_linking_to_blocked_hosts_unless_offset_by_trust(spark):
    links = [
        ("spam.test", ["victim.test"]),
        ("farm.test", ["spam.test", "farm.test"]),
        ("feeder.test", ["farm.test"]),
        ("news.test", ["spam.test"]),
        ("good.test", ["news.test"]),
        ("victim.test", []),
    ]
    rules = [
        Rule(ALLOW, "good.test"),
        Rule(ALLOW, "spam.test"),
        Rule(BLOCK, "spam.test"),
    ]
    classified_df = classify_pages(
        make_pages_df(spark, links), rules, Propagation(steps=2, trust_weight=1)
    )
    blocked_hosts = {row[1] for row in collect_rows(classified_df) if row[4] == BLOCK}
    assert blocked_hosts == {"spam.test", "farm.test", "feeder.test"}


def test_scores_match_matrix_power_series(spark):
    rng = random.Random(1)
    hosts = [f"h{i}.test" for i in range(12)]
    links = [(host, [hosts[0], *rng.sample(hosts, 2)]) for host in hosts * 2]
    adjacency = np.zeros((12, 12))
    for host, targets in links:
        adjacency[hosts.index(host), [hosts.index(target) for target in targets]] = 1
    np.fill_diagonal(adjacency, 0)

    def propagate(edges, seed):
        transition = 0.85 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        return sum(np.linalg.matrix_power(transition, power) for power in range(4))[
            seed
        ]

    rules = [Rule(ALLOW, hosts[1]), Rule(BLOCK, hosts[0])]
    classified_df = classify_pages(
        make_pages_df(spark, links), rules, Propagation(steps=3)
    )
    expected = dict(zip(hosts, zip(propagate(adjacency, 1), propagate(adjacency.T, 0))))
    assert all(
        row[5:] == pytest.approx(expected[row[1]])
        for row in collect_rows(classified_df)
    )


def test_domain_reputation_propagates_only_to_sibling_hosts(spark):
    blocked_hosts = ["a.spam.co.zz", "b.spam.co.zz", "10.0.0.1"]
    sibling_host = "new.spam.co.zz:8080"
    unrelated_hosts = ["shop.co.zz", "11.0.0.1", "x" * 100_000]
    pages_df = make_pages_df(
        spark, [(host, []) for host in [*blocked_hosts, sibling_host, *unrelated_hosts]]
    )
    rules = [Rule(BLOCK, host) for host in blocked_hosts]
    classified_df = classify_pages(
        pages_df, rules, Propagation(steps=2, domain_share=0.6)
    )
    actual = {row[1]: (row[4], row[6]) for row in collect_rows(classified_df)}
    assert actual[sibling_host] == (BLOCK, pytest.approx(0.85**2 * 0.6 * 2 / 3))
    assert {actual[host] for host in unrelated_hosts} == {(ALLOW, 0.0)}


def test_propagation_stops_at_convergence_tolerance(spark):
    pages_df = make_pages_df(spark, [("a.test", ["b.test"]), ("b.test", ["a.test"])])
    config = Propagation(damping=0.1, steps=1000, tolerance=0.02)
    classified_df = classify_pages(pages_df, [Rule(ALLOW, "a.test")], config)
    trust = {row[1]: row[5] for row in collect_rows(classified_df)}
    assert trust == pytest.approx({"a.test": 1.01, "b.test": 0.1})


@pytest.mark.parametrize("domain_share, blocked", [(0.0, 9), (0.2, 7)])
def test_unrelated_seeds_do_not_affect_link_chain(spark, domain_share, blocked):
    chain = [f"h{i}.test" for i in range(10)]
    links = [
        (chain[0], []),
        *((host, [target]) for target, host in zip(chain, chain[1:])),
    ]
    unrelated_seeds = [(f"s{i}.invalid", []) for i in range(2000)]
    rules = [Rule(BLOCK, chain[0]), Rule(BLOCK, "invalid")]

    def classify_chain(link_graph):
        pages_df = make_pages_df(spark, link_graph)
        classified_df = classify_pages(
            pages_df, rules, Propagation(domain_share=domain_share)
        )
        rows_by_host = {row[1]: row for row in collect_rows(classified_df)}
        return [rows_by_host[host][4] for host in chain], [
            rows_by_host[host][6] for host in chain
        ]

    verdicts, distrust = classify_chain(links)
    assert verdicts == [BLOCK] * blocked + [ALLOW] * (len(chain) - blocked)
    assert classify_chain(links + unrelated_seeds) == (
        verdicts,
        pytest.approx(distrust),
    )


def test_hub_host_splits_trust_evenly_across_outlinks(spark):
    targets = [f"h{i}.test" for i in range(400)]
    pages_df = make_pages_df(
        spark, [("hub.test", targets), *((host, []) for host in targets)]
    )
    classified_df = classify_pages(pages_df, [Rule(ALLOW, "hub.test")])
    trust = {row[1]: row[5] for row in collect_rows(classified_df)}
    assert trust == pytest.approx(
        {"hub.test": 1.0} | dict.fromkeys(targets, 0.85 / 400)
    )
