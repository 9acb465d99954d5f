"""Where travellers spend their nights, and whether a hotel is booked for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.plans.normalize import RELATIONAL_CTES


def trip_nights(flights: DataFrame) -> DataFrame:
    """``travel_id``, ``night`` and ``city`` for every night between two flight days of a trip.

    A trip stays where its last flight of a day ends: of the day's destinations,
    one that it does not leave again that day; of several, the first by code
    point, an unnamed one last.
    """
    day = flights.where("departure_date is not null").groupBy("travel_id", "departure_date").agg(
        F.collect_set("origin").alias("from"), F.collect_set("destination").alias("to"),
        F.max(F.col("origin").isNull()).alias("from_unnamed"), F.max(F.col("destination").isNull()).alias("to_unnamed"))
    final = F.array_except("to", "from")
    stays_unnamed = F.col("to_unnamed") & ~F.col("from_unnamed")
    city = F.when((F.size(final) > 0) | stays_unnamed, F.array_min(final)).otherwise(F.array_min("to"))
    following = F.lead("departure_date").over(Window.partitionBy("travel_id").orderBy("departure_date"))
    return (day.select("travel_id", city.alias("city"), "departure_date", following.alias("next")).where("next is not null")
            .select("travel_id", "city", F.explode(F.sequence("departure_date", F.date_sub("next", 1))).alias("night")))


def nights_without_hotel(flights: DataFrame, hotels_stays: DataFrame) -> DataFrame:
    """Per city and night, the trips that stay there and those without a stay booked for that night."""
    # No night is counted after the last flight, so longer stays need not be followed further.
    last = flights.agg(F.max("departure_date")).first()[0]
    until = F.least(F.date_add("check_in", F.col("days_") - 1), F.lit(last).cast("date"))
    booked = (hotels_stays.where("check_in is not null and days_ > 0").select("travel_id", "check_in", until.alias("until"))
              .where("until >= check_in").select("travel_id", F.explode(F.sequence("check_in", "until")).alias("night"))
              .distinct().withColumn("booked", F.lit(1)))
    return trip_nights(flights).join(booked, ["travel_id", "night"], "left").groupBy("city", "night").agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("booked").isNull(), 1)).alias("without_hotel"))


# Independent formulation in DuckDB SQL: candidate cities ranked one by one, stays matched by interval.
NIGHTS_WITHOUT_HOTEL_SQL = "WITH " + RELATIONAL_CTES + """,
f AS (SELECT DISTINCT travel_id, departure_date AS d, origin, destination FROM flights WHERE departure_date IS NOT NULL),
c AS (SELECT travel_id, d, destination, EXISTS (SELECT 1 FROM f o WHERE o.travel_id = f.travel_id AND o.d = f.d
                                                AND o.origin IS NOT DISTINCT FROM f.destination) AS leaves FROM f),
p AS (SELECT travel_id, d, destination AS city,
             row_number() OVER (PARTITION BY travel_id, d ORDER BY leaves, destination NULLS LAST) AS k FROM c),
n AS (SELECT travel_id, d, city, lead(d) OVER (PARTITION BY travel_id ORDER BY d) AS nd FROM p WHERE k = 1),
g AS (SELECT travel_id, city, CAST(unnest(range(d, nd, INTERVAL 1 DAY)) AS DATE) AS night FROM n WHERE nd IS NOT NULL)
SELECT city, night, count(*) AS trips,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM hotels_stays s WHERE s.travel_id = g.travel_id
                                    AND s.check_in <= night AND night < s.check_in + s.days_)) AS without_hotel
FROM g GROUP BY city, night"""
