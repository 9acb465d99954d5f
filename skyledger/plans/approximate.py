"""Approximate aggregates with stated error bounds.

Distinct travellers use HyperLogLog++ (``approx_count_distinct``) and fare
quantiles use Spark's Greenwald-Khanna ``percentile_approx``; both merge small
per-partition sketches, so a destination or route holding a large share of
the rows costs a sketch, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.warehouse import Warehouse
from skyledger.session import materialize

# Relative standard deviation of the distinct-count sketch: a 10% bound is
# about five standard deviations.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_ROUTE_SHARE = 0.004


def approx_distinct_travellers_per_destination(wh: Warehouse) -> DataFrame:
    per = wh.flights_facts.groupBy("Destination_SK").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("Users_SK", DISTINCT_RSD).cast("double").alias("travellers_estimate"))
    a = wh.airports_dim
    return per.join(a, per["Destination_SK"] == a["Airport_SK"]).select(
        F.col("airport").alias("city"), "flights", "travellers_estimate")


def approx_fare_quantiles_by_route(flights: DataFrame) -> DataFrame:
    priced = flights.where(F.col("price").isNotNull() & F.col("origin").isNotNull()
                           & F.col("destination").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    per = priced.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("flights"),
                                                      q.alias("q"))
    return per.select("origin", "destination", "flights", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))


def approx_top_routes(flights: DataFrame, threshold: float = HEAVY_ROUTE_SHARE) -> DataFrame:
    """Routes carrying at least ``threshold`` of all flights.

    Route counts are combined map-side, so the shuffle carries one row per
    route per partition; the total is a sum over the per-route rows. The counts
    returned are exact, which is within any error bound.
    """
    per = flights.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("n"))
    per = materialize(per, "route-counts")
    total = per.agg(F.sum("n")).first()[0] or 0
    return (per.where(F.col("n") >= F.lit(threshold * total))
            .select("origin", "destination", F.col("n").cast("double").alias("flights_estimate")))
