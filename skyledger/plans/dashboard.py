"""One flat table of all flights and stays, from which a dashboard answers the business questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.lookup import lookup
from skyledger.plans.warehouse import Warehouse, warehouse_sql
from skyledger.session import COMPRESSION

PARTITIONS = ("service", "year")
COLUMNS = ("service", "fact_id", "travel_id", "user_id", "company", "name", "gender", "age", "day", "city", "amount",
           "origin", "flight_type", "agency", "hotel", "nights")


def dashboard_rows(wh: Warehouse) -> DataFrame:
    """One row per flight and per stay, with its traveller, day and place in plain text.

    Rows are gathered by year while places, flight types, agencies and hotels are
    still short keys; their texts are looked up afterwards.
    """
    users = wh.users_dim.select("Users_SK", F.col("id").alias("user_id"), "company", F.col("name_").alias("name"), "gender", "age")
    days = wh.time_dim.select(F.col("Date_key").alias("day_key"), F.col("Full_date").alias("day"))

    def by_year(facts: DataFrame) -> DataFrame:
        dated = facts.join(users, "Users_SK").join(days, "day_key").drop("Users_SK", "day_key")
        return dated.withColumn("year", F.year("day")).hint("rebalance", "year")

    flights = by_year(wh.flights_facts.select(
        F.col("flights_id").alias("fact_id"), "travel_id", "Users_SK", F.col("departure_date").alias("day_key"),
        F.col("price").alias("amount"), "Destination_SK", "Origin_SK", "Flight_type_SK", "Agency_SK"))
    for key, dim, dim_key, text, name in (
            ("Destination_SK", wh.airports_dim, "Airport_SK", "airport", "city"),
            ("Origin_SK", wh.airports_dim, "Airport_SK", "airport", "origin"),
            ("Flight_type_SK", wh.flight_type_dim, "Flight_type_SK", "flight_type", "flight_type"),
            ("Agency_SK", wh.agency_dim, "Agency_SK", "agency", "agency")):
        flights = lookup(flights, dim, key, dim_key, text, name, null_safe=False)
    hotels = wh.hotels_dim.select(F.col("Hotels_SK").alias("hotel_SK"), F.col("Place").alias("city"), F.col("name_").alias("hotel"))
    stays = by_year(wh.stays_facts.select(
        F.col("stays_id").alias("fact_id"), F.col("travels_id").alias("travel_id"), "Users_SK",
        F.col("check_in").alias("day_key"), F.col("total").alias("amount"), "hotel_SK",
        F.col("days_").alias("nights"))).join(hotels, "hotel_SK")
    none = F.lit(None).cast("string")
    flights = flights.withColumns({"service": F.lit("flight"), "hotel": none, "nights": F.lit(None).cast("int")})
    stays = stays.withColumns({"service": F.lit("stay"), "origin": none, "flight_type": none, "agency": none})
    return flights.select(*COLUMNS, "year").unionByName(stays.select(*COLUMNS, "year"))


def write_dashboard_extract(wh: Warehouse, path: str) -> DataFrame:
    """Write the flat table to ``path``, in one folder per service and year, and read it back.

    Dashboards filter on service and time, so a filter on ``service`` and ``year``
    reads only its own folders. Large years are several files.
    """
    rows = dashboard_rows(wh)
    rows.write.mode("errorifexists").partitionBy(*PARTITIONS).parquet(path, compression=COMPRESSION)
    return wh.flights_facts.sparkSession.read.schema(rows.schema).parquet(path)


# Independent formulation in DuckDB SQL.
DASHBOARD_EXTRACT_SQL = warehouse_sql(""",
u AS (SELECT Users_SK, id AS user_id, company, name_ AS name, gender, age FROM users_dim)
SELECT 'flight' AS service, f.flights_id AS fact_id, f.travel_id, u.user_id, u.company, u.name, u.gender, u.age,
       c.Full_date AS day, d.airport AS city, f.price AS amount, o.airport AS origin, t.flight_type, a.agency,
       NULL AS hotel, NULL AS nights
FROM flights_facts f JOIN u USING (Users_SK) JOIN time_dim c ON f.departure_date = c.Date_key
JOIN airports_dim d ON f.Destination_SK = d.Airport_SK JOIN airports_dim o ON f.Origin_SK = o.Airport_SK
JOIN flight_type_dim t USING (Flight_type_SK) JOIN agency_dim a USING (Agency_SK)
UNION ALL
SELECT 'stay', s.stays_id, s.travels_id, u.user_id, u.company, u.name, u.gender, u.age, c.Full_date, h.Place, s.total,
       NULL, NULL, NULL, h.name_, s.days_
FROM stays_facts s JOIN u USING (Users_SK) JOIN time_dim c ON s.check_in = c.Date_key
JOIN hotels_dim h ON s.hotel_SK = h.Hotels_SK""")
