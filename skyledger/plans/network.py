"""The route network: airports as nodes, flown routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import connected_components, shortest_hops
from skyledger.plans.normalize import RELATIONAL_CTES

HUB = "Vila Serena (VS)"


def _graph(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = (flights.select(F.explode(F.array("origin", "destination")).alias("node"))
             .where(F.col("node").isNotNull()).distinct())
    edges = (flights.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
             .select(F.col("origin").alias("src"), F.col("destination").alias("dst")).distinct())
    return nodes, edges


def route_network_components(flights: DataFrame) -> DataFrame:
    """(airport, component, size) with the component named by its smallest airport."""
    nodes, edges = _graph(flights)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("airport"), "component", "size")


def reachable_airports(flights: DataFrame, start: str = HUB) -> DataFrame:
    """(airport, legs): fewest legs from ``start`` over the directed routes flown."""
    nodes, edges = _graph(flights)
    hops = shortest_hops(nodes, edges, start)
    return hops.select(F.col("node").alias("airport"), F.col("hops").cast("int").alias("legs"))


# Independent formulations in DuckDB SQL (recursive closures), used by tests.
_GRAPH_CTES = """,
nodes AS (SELECT DISTINCT node FROM (SELECT origin AS node FROM flights UNION ALL
                                     SELECT destination FROM flights) WHERE node IS NOT NULL),
edges AS (SELECT DISTINCT origin AS src, destination AS dst FROM flights
          WHERE origin IS NOT NULL AND destination IS NOT NULL)"""

ROUTE_NETWORK_COMPONENTS_SQL = "WITH RECURSIVE " + RELATIONAL_CTES + _GRAPH_CTES + """,
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(a, b) AS (SELECT node, node FROM nodes
                UNION SELECT r.a, u.dst FROM reach r JOIN und u ON r.b = u.src)
SELECT a AS airport, min(b) AS component, count(DISTINCT b) AS size FROM reach GROUP BY a"""

REACHABLE_AIRPORTS_SQL = ("WITH RECURSIVE " + RELATIONAL_CTES + _GRAPH_CTES + """,
hop(node, legs) AS (SELECT node, 0 FROM nodes WHERE node = '@START@'
                    UNION SELECT e.dst, h.legs + 1 FROM hop h JOIN edges e ON h.node = e.src
                    WHERE h.legs < (SELECT count(*) FROM nodes))
SELECT node AS airport, CAST(min(legs) AS INTEGER) AS legs FROM hop GROUP BY node""").replace(
    "@START@", HUB)
