from collections import Counter, defaultdict

import pytest

from footfall.operators.graph import connected_components, page_rank
from footfall.plans.pages import LINK_GRAPH_SQL, page_importance
from tests.support import make_df, collect_rows, run_sql


def compute_reference_pagerank(edges, iterations=20):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weight = Counter()
    for source, _, weight in edges:
        out_weight[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weight[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weight[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_page_importance_matches_reference_pagerank(spark, data_dir):
    expected = compute_reference_pagerank(
        collect_rows(run_sql(LINK_GRAPH_SQL, data_dir))
    )
    assert dict(collect_rows(page_importance(spark, data_dir))) == pytest.approx(
        expected, rel=1e-10
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_sharding_hub_edges_preserves_pagerank_scores(spark, iterations):
    edges = (
        [(0, n, n) for n in range(1, 30)]
        + [(n, 0, 1) for n in range(1, 9)]
        + [(40, 41, 2)]
    )
    edges_df = make_df(spark, edges, "source INT, target INT, weight INT")
    scores = dict(collect_rows(page_rank(edges_df, iterations, links_per_shard=4)))
    assert scores == pytest.approx(
        compute_reference_pagerank(edges, iterations), rel=1e-10
    )


def test_connected_components_of_long_chain_star_cycle_and_self_loop(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(make_df(spark, edges, "a INT, b INT"))
    for node, component in sorted(collect_rows(components_df)):
        nodes_by_component[component].append(node)
    expected = [range(301), range(1000, 1200), range(2000, 2003), [3000]]
    assert list(nodes_by_component.values()) == [list(nodes) for nodes in expected]
