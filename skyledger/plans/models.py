"""Models over the warehouse: a fare model and traveller segments.

The fare model is a least-squares line of fare on distance per flight type and
airline, fitted with one aggregation (sums of x, y, x*x and x*y per group), so
training is a single distributed pass. Each group's averages lean on those of its
flight type, and these on all flights, the more so the fewer rows the group has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.plans.warehouse import Warehouse
from skyledger.session import materialize

TEST_FROM = dt.date(2024, 1, 1)
# The wider group's averages count as this many rows of a group.
PRIOR = 30
SEGMENTS = 4
SEED = 7


def _sums(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per group, the rows and the sums that a least-squares line needs."""
    x, y = F.col("x"), F.col("y")
    sums = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}_n"),
                                 *[F.sum(v).alias(f"{prefix}_{k}") for k, v in sums.items()])


def _lean(prefix: str, wider: dict[str, Column]) -> dict[str, Column]:
    """A group's averages with ``PRIOR`` rows of the wider group's averages added."""
    zero = F.lit(0.0)
    rows = F.coalesce(F.col(f"{prefix}_n"), zero) + PRIOR
    return {k: (F.coalesce(F.col(f"{prefix}_{k}"), zero) + PRIOR * v) / rows for k, v in wider.items()}


def _features(flights: DataFrame) -> DataFrame:
    return flights.select(
        "id", "origin", "destination", "departure_date",
        F.col("price").cast("double").alias("y"), F.col("distance").cast("double").alias("x"),
        F.coalesce(F.col("flight_type"), F.lit("")).alias("ft"),
        F.lower(F.trim(F.coalesce(F.col("agency"), F.lit("")))).alias("ag"))


def fare_model(flights: DataFrame, test_from: dt.date = TEST_FROM) -> DataFrame:
    """Predicted fares for flights departing on or after ``test_from``; (id, predicted_price)."""
    rows = _features(flights.where(F.col("price").isNotNull() & F.col("departure_date").isNotNull()))
    train = rows.where(F.col("departure_date") < F.lit(test_from))
    test = rows.where(F.col("departure_date") >= F.lit(test_from))
    # A missing distance is filled with its route's mean distance: distance depends on the route.
    route_x = train.where(F.col("x").isNotNull()).groupBy("origin", "destination").agg(
        F.avg("x").alias("route_x"))
    fit = train.where(F.col("x").isNotNull())
    by_pair = _sums(fit, ["ft", "ag"], "p")
    by_type = _sums(fit, ["ft"], "t")
    # The averages over all training flights are four numbers, read once.
    total = _sums(fit, [], "g").first()
    overall = {k: F.lit(total[f"g_{k}"] / total["g_n"] if total["g_n"] else None).cast("double")
               for k in ("x", "y", "xx", "xy")}
    t = test.join(route_x, [test["origin"].eqNullSafe(route_x["origin"]),
                            test["destination"].eqNullSafe(route_x["destination"])], "left").select(
        test["*"], "route_x")
    t = t.join(by_pair, ["ft", "ag"], "left").join(by_type, ["ft"], "left")
    x = F.coalesce(F.col("x"), F.col("route_x"))
    mean = _lean("p", _lean("t", overall))
    spread = mean["xx"] - mean["x"] * mean["x"]
    slope = F.when(spread > 0, (mean["xy"] - mean["x"] * mean["y"]) / spread).otherwise(0.0)
    pred = mean["y"] + slope * F.coalesce(x - mean["x"], F.lit(0.0))
    return t.select("id", pred.cast("double").alias("predicted_price"))


def traveller_segments(wh: Warehouse, k: int = SEGMENTS) -> DataFrame:
    """Travellers with a trip clustered by k-means on trips, spend, cabin mix and reach."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    ft = wh.flight_type_dim.select("Flight_type_SK", "flight_type")
    fl = wh.flights_facts.join(ft, "Flight_type_SK", "left").groupBy("Users_SK").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("flight_spend"),
        F.avg(F.when(F.lower(F.col("flight_type")) == "business", 1.0).otherwise(0.0)).alias("business_share"),
        F.avg(F.when(F.lower(F.col("flight_type")) == "premium", 1.0).otherwise(0.0)).alias("premium_share"),
        F.count_distinct("Destination_SK").alias("destinations"))
    trips = wh.travels_snap.groupBy("Users_SK").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("Hotels_cost").cast("double").alias("hotel_spend"))
    feats = trips.join(fl, "Users_SK").join(wh.users_dim.select("Users_SK", "id"), "Users_SK")
    cols = ["trips", "flights", "flight_spend", "hotel_spend", "business_share", "premium_share",
            "destinations"]
    # Written, as scaling and every step of the clustering read all of it again.
    feats = materialize(feats.select("id", *[F.col(c).cast("double").alias(c) for c in cols]), "traveller-features")
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment").fit(scaled)
    out = model.transform(scaled)
    return out.select(F.col("id").alias("user_id"), F.col("segment").cast("int").alias("segment"),
                      *[F.col(c) for c in cols])
