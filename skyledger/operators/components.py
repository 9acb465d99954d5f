"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize


def _minimum(links: DataFrame) -> DataFrame:
    """Each id's smallest neighbour, written: a join can split hot ids only if it shuffles both its sides."""
    return materialize(links.groupBy("a").agg(F.min("b").alias("low")), "minima")


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Join linked ids into sets: ``node`` and ``component``, the smallest id of its set.

    ``links`` has two integer columns, ``a`` and ``b``; their order, repeated rows
    and links of an id to itself do not matter. Ids without a link to another id
    are not in the result. No links give an empty result.

    Union-find by alternating stars: each id hands its larger neighbours to its
    smallest neighbour, then does the same with its smaller ones, until every set
    is one star around its smallest id. Each round is written to the shared
    checkpoint folder, so a lost executor repeats one round at most. Minima are
    combined before they are shuffled, and adaptive execution splits the join of
    an id with very many links.
    """
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .distinct(), "links")
    seen = _fingerprint(links)
    while seen[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(both.join(_minimum(both), "a").where("b > a")
                            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "links")
        low = _minimum(large)
        small = (large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).distinct())
        links = materialize(small, "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
