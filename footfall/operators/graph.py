"""Graph algorithms as repeated joins. Intermediate results go to shared storage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.frames import union_all
from footfall.scratch import materialize, scratch_tables

# The links out of one node are spread over join keys with about this many links each.
LINKS_PER_SHARD = 100_000
# How many steps of a walk are planned together before the lineage is cut.
STEPS_PER_TABLE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of the undirected edges ``(a, b)``.

    This is randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Every node is replaced
    by the node with the least hash in its neighbourhood, until no edge is left. Each pass shrinks
    the graph by a constant factor on average, so even a chain of n nodes takes O(log n) passes,
    and a component of any size never has to meet in one task.
    """
    with scratch_tables(edges.sparkSession) as keep:
        edges = keep(edges)
        passes = []
        while not passes or not edges.isEmpty():
            passes.append(keep(_choose_leaders(edges, seed=len(passes))))
            edges = keep(_contract(edges, passes[-1]))

        labels = passes.pop()
        for leaders in reversed(passes):
            later = labels.toDF("leader", "final")
            labels = leaders.join(later, "leader", "left").select(
                "node", F.coalesce("final", "leader").alias("leader")
            )
        return materialize(labels.toDF("node", "component"))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(F.xxhash64(F.lit(seed), end), F.col(end).alias("node")) for end in "ab"
    )
    ends = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("least")
    )
    return ends.groupBy("node").agg(F.min("least")["node"].alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "x"), "a")
        .join(leaders.toDF("b", "y"), "b")
        .filter(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def page_rank(
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """``(node, score)`` after a fixed number of iterations on links ``(source, target, weight)``.

    Scores start equal and always sum to 1: whatever does not flow along a link is spread evenly.
    Summing that remainder would cost an extra job in every iteration. But the update is linear, so
    this follows one unit of mass per node along the links for 0, 1, 2, ... steps, and mixes those
    walks at the end in the proportions that the remainders would have had.
    """
    with scratch_tables(links.sparkSession) as keep:
        links = keep(links)
        nodes = keep(_nodes(links, links_per_shard))
        walks = _propagate_mass(
            nodes, keep(_shard_links(links, nodes, damping)), iterations, keep
        )
        mass_by_step = dict(walks.groupBy("step").sum("mass").collect())
        weights = _walk_weights(
            [mass_by_step.get(step, 0.0) for step in range(iterations + 1)]
        )
        score = F.sum(F.col("mass") * F.get(F.lit(weights), "step"))
        return materialize(walks.groupBy("node").agg(score.alias("score")))


def _nodes(links: DataFrame, links_per_shard: int) -> DataFrame:
    ends = union_all(
        [
            links.select(F.col("source").alias("node"), "weight"),
            links.select(F.col("target").alias("node")),
        ]
    )
    return ends.groupBy("node").agg(
        F.sum("weight").alias("out_weight"),
        (F.floor(F.count("weight") / links_per_shard) + 1).alias("shards"),
    )


def _shard_links(links: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    targets = nodes.select(
        F.col("node").alias("target"), F.col("shards").alias("target_shards")
    )
    return (
        links.withColumnRenamed("source", "node")
        .join(nodes, "node")
        .join(targets, "target")
        .select(
            "node",
            F.pmod(F.xxhash64("target"), "shards").alias("shard"),
            "target",
            "target_shards",
            (damping * F.col("weight") / F.col("out_weight")).alias("share"),
        )
    )


def _propagate_mass(
    nodes: DataFrame,
    links: DataFrame,
    steps: int,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """``(step, node, mass)``: where the mass is after each number of steps."""
    walk = nodes.selectExpr("node", "shards", "1D AS mass", "0 AS step")
    stored, pending = [walk], []
    for step in range(1, steps + 1):
        walk = (
            walk.selectExpr(
                "node", "mass", "explode(sequence(0L, shards - 1)) AS shard"
            )
            .join(links, ["node", "shard"])
            .groupBy("target", "target_shards")
            .agg(F.expr("sum(mass * share) AS mass"))
            .selectExpr(
                "target AS node", "target_shards AS shards", "mass", f"{step} AS step"
            )
        )
        pending.append(walk)
        if len(pending) == STEPS_PER_TABLE or step == steps:
            stored.append(keep(union_all(pending)))
            walk = stored[-1].filter(F.col("step") == step)
            pending = []
    return union_all(stored)


def _walk_weights(masses: Sequence[float]) -> list[float]:
    """The weight of the walk of each length, given the total mass that is left after it.

    What an iteration spreads to every node is whatever brings the total back to 1. By the end, the
    amount spread in the last iteration has walked no step, the one before it one step, and so on.
    """
    weights: list[float] = []
    for _ in masses:
        still_walking = sum(weight * mass for weight, mass in zip(weights, masses[1:]))
        weights.insert(0, (1 - still_walking) / masses[0] if masses[0] else 0.0)
    return weights
