"""What fares do over time, and what clients could have saved on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import key_to_date
from skyledger.plans.normalize import RELATIONAL_CTES
from skyledger.plans.warehouse import Warehouse, warehouse_sql

PRODUCT = ("origin", "destination", "flight_type", "agency")


def fare_index(flights: DataFrame) -> DataFrame:
    """Per quarter, how dear flying is against the first quarter (100), whatever is flown.

    A product is a route with its flight type and airline, and its fare in a
    quarter is the mean price. From one quarter to the next, the products flown in
    both are priced at old and new fares, once in the old and once in the new
    quarter's numbers; the index follows the geometric mean of both ratios.
    """
    quarter = F.year("departure_date") * 4 + F.quarter("departure_date") - 1
    fares = (flights.where("departure_date is not null and price > 0").groupBy(*PRODUCT, quarter.alias("quarter"))
             .agg(F.count(F.lit(1)).alias("flown"), (F.sum("price").cast("double") / F.count(F.lit(1))).alias("fare")))
    # One row for each quarter of the calendar: all windows over them are small.
    by_time = Window.orderBy("quarter")
    quarters = fares.select("quarter").distinct().withColumn("n", F.row_number().over(by_time))
    # A product has at most one row for each quarter.
    before = Window.partitionBy(*PRODUCT).orderBy("n")
    kept = (fares.join(quarters, "quarter")
            .select("n", "flown", "fare", *[F.lag(c).over(before).alias(f"old_{c}") for c in ("n", "flown", "fare")])
            .where("old_n = n - 1"))
    cost = {f"{x}_{y}": F.sum(F.col(x) * F.col(y)) for x in ("fare", "old_fare") for y in ("flown", "old_flown")}
    steps = kept.groupBy("n").agg(F.count(F.lit(1)).alias("products"), F.log(F.sqrt(
        cost["fare_old_flown"] / cost["old_fare_old_flown"] * cost["fare_flown"] / cost["old_fare_flown"])).alias("step"))
    return quarters.join(steps, "n", "left").select(
        (F.col("quarter") / 4).cast("int").alias("year"), (F.col("quarter") % 4 + 1).cast("int").alias("quarter"),
        F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        (100 * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(by_time))).alias("fare_index"))


def missed_fare_savings(wh: Warehouse, days: int = 3) -> DataFrame:
    """Per company, what it paid above the lowest fare for the same route and type within ``days`` days.

    The lowest fare of each route, type and day comes first, so the window over
    neighbouring days holds one row a day, however many flights a route has.
    """
    route = ["Origin_SK", "Destination_SK", "Flight_type_SK"]
    flights = wh.flights_facts.where("price is not null").select(*route, "departure_date", "price", "Users_SK")
    day = F.datediff(key_to_date("departure_date"), F.lit("1970-01-01"))
    near = Window.partitionBy(*route).orderBy("day").rangeBetween(-days, days)
    lowest = (flights.groupBy(*route, "departure_date").agg(F.min("price").alias("least")).withColumn("day", day)
              .select(*route, "departure_date", F.min("least").over(near).alias("lowest")))
    per_user = flights.join(lowest, [*route, "departure_date"]).groupBy("Users_SK").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("price").alias("spend"),
        F.count(F.when(F.col("price") > F.col("lowest"), 1)).alias("dearer_flights"),
        F.sum(F.col("price") - F.col("lowest")).alias("savings"))
    return per_user.join(wh.users_dim.select("Users_SK", "company"), "Users_SK").groupBy("company").agg(
        F.sum("flights").alias("flights"), F.sum("spend").cast("decimal(22,2)").alias("spend"),
        F.sum("dearer_flights").alias("dearer_flights"), F.sum("savings").cast("decimal(22,2)").alias("savings"))


# Independent formulations in DuckDB SQL: joins of each quarter with the one before, and of each flight with its neighbours.
FARE_INDEX_SQL = "WITH RECURSIVE " + RELATIONAL_CTES + """,
f AS (SELECT origin, destination, flight_type, agency, year(departure_date) * 4 + quarter(departure_date) - 1 AS q,
             CAST(price AS DOUBLE) AS price FROM flights WHERE departure_date IS NOT NULL AND price > 0),
g AS (SELECT q, origin, destination, flight_type, agency, count(*) AS c, avg(price) AS fare FROM f GROUP BY ALL),
p AS (SELECT dense_rank() OVER (ORDER BY q) AS n, * FROM g),
s AS (SELECT b.n, count(*) AS products,
             sqrt(sum(b.fare * a.c) / sum(a.fare * a.c) * sum(b.fare * b.c) / sum(a.fare * b.c)) AS step
      FROM p a JOIN p b ON b.n = a.n + 1 AND a.origin IS NOT DISTINCT FROM b.origin
        AND a.destination IS NOT DISTINCT FROM b.destination AND a.flight_type IS NOT DISTINCT FROM b.flight_type
        AND a.agency IS NOT DISTINCT FROM b.agency GROUP BY b.n),
q AS (SELECT DISTINCT n, q FROM p),
r AS (SELECT n, q, CAST(0 AS BIGINT) AS products, CAST(100 AS DOUBLE) AS i FROM q WHERE n = 1
      UNION ALL
      SELECT q.n, q.q, coalesce(s.products, 0), r.i * coalesce(s.step, 1)
      FROM r JOIN q ON q.n = r.n + 1 LEFT JOIN s ON s.n = q.n)
SELECT CAST(q // 4 AS INTEGER) AS year, CAST(q % 4 + 1 AS INTEGER) AS quarter, products, i AS fare_index FROM r"""

MISSED_FARE_SAVINGS_SQL = warehouse_sql(""",
f AS (SELECT f.*, c.Full_date AS d FROM flights_facts f JOIN time_dim c ON f.departure_date = c.Date_key
      WHERE price IS NOT NULL),
l AS (SELECT a.flights_id, any_value(a.price) AS price, any_value(a.Users_SK) AS Users_SK, min(b.price) AS low
      FROM f a JOIN f b ON a.Origin_SK = b.Origin_SK AND a.Destination_SK = b.Destination_SK
        AND a.Flight_type_SK = b.Flight_type_SK AND abs(a.d - b.d) <= 3 GROUP BY a.flights_id)
SELECT company, count(*) AS flights, CAST(sum(price) AS DECIMAL(22,2)) AS spend,
       count(*) FILTER (price > low) AS dearer_flights, CAST(sum(price - low) AS DECIMAL(22,2)) AS savings
FROM l JOIN users_dim USING (Users_SK) GROUP BY company""")
