"""Graph traversals over an edge DataFrame, one join-and-aggregate per round.

Each round's result is written to the shared scratch folder before the next
round reads it, so the plan never grows with the number of rounds and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import components
from skyledger.operators.keys import ascending, with_dense_key
from skyledger.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of each undirected connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``. Nodes are
    numbered in their order, so the smallest number stands for the smallest node.
    The number of rounds grows with the logarithm of a component's size, not with
    its longest path.
    """
    numbered = materialize(with_dense_key(nodes.select("node").distinct(), ascending("node"), "id", "cc-nodes"), "cc-nodes")
    source = numbered.select(F.col("node").alias("src"), F.col("id").alias("a"))
    target = numbered.select(F.col("node").alias("dst"), F.col("id").alias("b"))
    found = components(edges.join(source, "src").join(target, "dst").select("a", "b"))
    labelled = numbered.join(found.select(F.col("node").alias("id"), "component"), "id", "left")
    names = numbered.select(F.col("id").alias("first"), F.col("node").alias("component"))
    return labelled.select("node", F.coalesce("component", "id").alias("first")).join(names, "first").select("node", "component")


def shortest_hops(nodes: DataFrame, edges: DataFrame, start) -> DataFrame:
    """(node, hops): fewest directed edges from ``start`` to every reachable node."""
    frontier = materialize(nodes.where(F.col("node") == F.lit(start)).select(
        "node", F.lit(0).alias("hops")).distinct(), "bfs-frontier")
    reached = frontier
    for step in count(1):
        nxt = (edges.join(frontier, edges["src"] == frontier["node"])
               .select(F.col("dst").alias("node")).distinct()
               .join(reached.select("node"), "node", "left_anti")
               .select("node", F.lit(step).alias("hops")))
        nxt = materialize(nxt, "bfs-frontier")
        if nxt.limit(1).count() == 0:
            break
        reached = materialize(reached.unionByName(nxt), "bfs-reached")
        frontier = nxt
    return reached
