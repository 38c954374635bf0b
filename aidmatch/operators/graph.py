"""Connected components and PageRank using joins and aggregations, with lineage truncated between iterations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.operators.frames import union_by_name
from aidmatch.operators.skew import (
    HotKeys,
    find_hot_keys_from_counts,
    find_hot_keys,
    look_up,
)
from aidmatch.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 4


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    edge_leader = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), edge_leader.alias("leader")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader"),
        F.count("*").alias("links"),
    )


def _replace_with_leader(
    df: DataFrame, column: str, leaders: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_next")
    )
    return (
        look_up(df, leader_lookup, [column], "left", hot)
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map both endpoints to their leaders, dropping self-loops and duplicate edges."""
    hot_keys = find_hot_keys_from_counts(leaders, ["node"], "links")
    return _deduplicate_edges(
        _replace_with_leader(
            _replace_with_leader(edges, "a", leaders, hot_keys), "b", leaders, hot_keys
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for every node with a neighbour, where ``leader`` is one member of its component.

    ``edges`` is undirected, with endpoints ``a`` and ``b``. Each iteration merges every node into a randomly ranked
    neighbour (randomised contraction) until no edges remain, so even a long path shrinks by a constant factor
    per seed, and a high-degree node costs only a partial aggregate and a salted join. Each seed is used for
    two iterations, in the second of which all neighbours of a high-degree node get the same leader.
    """
    leader_history = []
    edges = materialize(_deduplicate_edges(edges), "links")
    while not edges.isEmpty():
        leader_history.append(
            materialize(_elect_leaders(edges, len(leader_history) // 2), "leaders")
        )
        edges = materialize(_contract_edges(edges, leader_history[-1]), "links")
    leaders = leader_history.pop() if leader_history else edges.toDF("node", "leader")
    for previous_leaders in reversed(leader_history):
        leaders = _replace_with_leader(previous_leaders, "leader", leaders)
    return leaders.select("node", "leader")


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component."""
    return _replace_with_leader(
        nodes.withColumn("component", F.col(node_col)),
        "component",
        find_connected_components(edges),
        hot={},
    )


def with_component_aggregates(
    nodes: DataFrame, node_col: str, edges: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Return each node with ``aggregates`` computed over its connected component."""
    members = materialize(with_component(nodes, node_col, edges), "members")
    component_stats = members.groupBy("component").agg(*aggregates)
    return look_up(
        members.select(node_col, "component"), component_stats, ["component"]
    ).drop("component")


def page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return ``(node, score, incoming)`` after exactly ``iterations`` steps over distinct ``(source, target)`` edges.

    A dangling node distributes its score across all nodes. Dangling mass and teleportation are both uniform,
    so each step adds one uniform mass, which then propagates along the edges like the earlier ones. It is
    therefore enough to propagate a mass of 1 per node: the scores are a weighted sum of its distribution
    after each step. No step waits for a global sum, and only nodes that still receive mass are processed.
    """
    edges = materialize(edges.select("source", "target").distinct(), "links")
    edge_weights = edges.groupBy("source").agg((damping / F.count("*")).alias("share"))
    hot_keys = find_hot_keys(edges, ["source"])
    edges = materialize(
        look_up(edges, edge_weights, ["source"], hot=hot_keys), "shares"
    )

    def propagate(contributions: DataFrame, amount: Column, step: int) -> DataFrame:
        received = contributions.groupBy(F.col("target").alias("node")).agg(
            F.sum(amount).alias("amount")
        )
        return received.withColumn("step", F.lit(step))

    frontier = materialize(propagate(edges, F.col("share"), 1), "flow")
    active_edges = materialize(
        look_up(
            edges,
            frontier.select(F.col("node").alias("source")),
            ["source"],
            hot=hot_keys,
        ),
        "onward",
    )
    flows, pending_flows = [frontier], []
    for step in range(2, iterations + 1):
        contributions = look_up(
            active_edges,
            frontier.select(F.col("node").alias("source"), "amount"),
            ["source"],
            hot=hot_keys,
        )
        frontier = propagate(contributions, F.col("share") * F.col("amount"), step)
        pending_flows.append(frontier)
        if len(pending_flows) == _ITERATIONS_PER_CHECKPOINT or step == iterations:
            flows.append(materialize(union_by_name(*pending_flows), "flow"))
            frontier = flows[-1].filter(F.col("step") == step)
            pending_flows = []

    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("is_target").alias("incoming")), "nodes"
    )
    flow = union_by_name(
        nodes.withColumns({"amount": F.lit(1.0), "step": F.lit(0)}), *flows
    )
    mass_by_step = dict(flow.groupBy("step").sum("amount").collect())

    # weights[k] is the uniform mass added k steps ago to bring the total score back to 1.
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_step.get(age, 0.0)
            for age, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    score = F.sum(F.col("amount") * F.get(F.lit(weights), "step"))
    return flow.groupBy("node").agg(
        score.alias("score"), F.sum("incoming").alias("incoming")
    )
