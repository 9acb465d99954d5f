"""The most visited city over stand-in flights built from the shared order tables.

A line item is a flight, its order the trip and the order's customer the
traveller; the destination city is the name of the supplier's nation. It is the
smallest end-to-end slice of the travel model over tables every test set has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.ranking import competition_rank


def standin_most_visited_city(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                              supplier: DataFrame, nation: DataFrame) -> DataFrame:
    nations = nation.select("n_nationkey", "n_name").dropDuplicates(["n_nationkey"])
    nation_keys = nations.select(F.col("n_nationkey").alias("nk"))
    owners = (customer.select("c_custkey", "c_nationkey")
              .join(nation_keys, F.col("c_nationkey") == F.col("nk"), "left_semi"))
    trips = orders.select("o_orderkey", "o_custkey").join(
        owners, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
    legs = lineitem.where(F.col("l_shipdate").isNotNull()).select("l_orderkey", "l_suppkey")
    # Count legs per supplier first, so the joins that follow see one row per supplier.
    per_supplier = (legs.join(trips, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
                    .groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("n")))
    with_city = (per_supplier.join(supplier.select("s_suppkey", "s_nationkey"),
                                   F.col("l_suppkey") == F.col("s_suppkey"))
                 .join(nations, F.col("s_nationkey") == F.col("n_nationkey")))
    per_city = with_city.groupBy(F.col("n_name").alias("city")).agg(
        F.sum("n").cast("long").alias("flights"))
    return competition_rank(per_city, "flights", "rank").select("city", "flights", "rank")


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    base = source_dir.rstrip("/")
    t = {n: spark.read.parquet(f"{base}/{n}.parquet")
         for n in ("lineitem", "orders", "customer", "supplier", "nation")}
    return standin_most_visited_city(t["lineitem"], t["orders"], t["customer"], t["supplier"],
                                     t["nation"])


# Independent formulation in DuckDB SQL over the shared tables, used by tests.
STANDIN_MOST_VISITED_CITY_SQL = """
WITH f AS (
  SELECT sn.n_name AS city FROM lineitem l
  JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN supplier s ON l.l_suppkey = s.s_suppkey
  JOIN (SELECT DISTINCT n_nationkey FROM nation) cn ON c.c_nationkey = cn.n_nationkey
  JOIN (SELECT n_nationkey, min(n_name) AS n_name FROM nation GROUP BY n_nationkey) sn
    ON s.s_nationkey = sn.n_nationkey
  WHERE l.l_shipdate IS NOT NULL),
c AS (SELECT city, count(*) AS flights FROM f GROUP BY city)
SELECT city, flights, CAST(rank() OVER (ORDER BY flights DESC) AS INTEGER) AS rank FROM c"""
