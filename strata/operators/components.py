"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative: the node with the lowest hash among itself and
its neighbours. On average the graph shrinks by a constant factor regardless of topology, so even a
long chain converges in O(log n) iterations, and the edge count never exceeds that of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup
from strata.session import checkpoint_reliably


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of an undirected graph, given as two columns of non-null node IDs.

    Returns each ``node`` with its ``component`` (the smallest node ID in it) and ``component_size``.
    """
    edges = edges.toDF("a", "b")
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(checkpoint_reliably(_choose_leaders(edges, seed=len(mappings))))
        edges = checkpoint_reliably(_contract_edges(edges, mappings[-1]))

    # Compose the mappings in reverse, starting from the smallest, to keep most joins small.
    leaders = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(mapping, leaders.toDF("leader", "final"), "leader")
        leaders = resolved.select("node", F.coalesce("final", "leader").alias("leader"))

    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(leaders, components, "leader").drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative (``leader``), which may be the node itself."""
    sort_key = "named_struct('hash', xxhash64({seed}, {end}), 'node', {end})"
    min_endpoint = f"least({sort_key.format(seed=seed, end='a')}, {sort_key.format(seed=seed, end='b')})"
    return (
        edges.selectExpr(f"{min_endpoint} AS winner", "explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(F.expr("min(winner).node").alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    edges = lookup(edges, leaders.toDF("a", "leader_a"), "a")
    edges = lookup(edges, leaders.toDF("b", "leader_b"), "b")
    return (
        edges.filter("leader_a <> leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
