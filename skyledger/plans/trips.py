"""Questions about a traveller's trips over time: overlapping trips, and who keeps travelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import key_year
from skyledger.plans.warehouse import Warehouse, warehouse_sql
from skyledger.session import materialize


def overlapping_trips(wh: Warehouse) -> DataFrame:
    """Trips that share a day with another trip of the same owner, and with how many.

    A trip covers every day from its start to its end, both included. The trips
    that overlap it are those that start no later than its end, less those that
    end before its start, less the trip itself. Both numbers are running sums over
    one row per owner and day, so no two trips are ever paired, and an owner with
    very many trips has no more of these rows than the calendar has days.
    """
    trips = wh.travels_snap.select("Travels_ID", "Users_SK", "Start_Date_key", "End_Date_key")
    marks = F.array(F.struct(F.col("Start_Date_key").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                    F.struct(F.col("End_Date_key").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    days = (trips.select("Users_SK", F.inline(marks)).groupBy("Users_SK", "day")
            .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    so_far = Window.partitionBy("Users_SK").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Written, as both joins read it and a hot owner's days can then be split over tasks.
    sums = materialize(days.select("Users_SK", "day", "starts", "ends", F.sum("starts").over(so_far).alias("started"),
                                   (F.sum("ends").over(so_far) - F.col("ends")).alias("ended")), "trip-days")
    # Each join needs only the days on which a trip ends, or starts.
    started = sums.where("ends > 0").select("Users_SK", F.col("day").alias("End_Date_key"), "started")
    ended = sums.where("starts > 0").select("Users_SK", F.col("day").alias("Start_Date_key"), "ended")
    counted = (trips.join(started, ["Users_SK", "End_Date_key"]).join(ended, ["Users_SK", "Start_Date_key"])
               .withColumn("overlaps", F.col("started") - F.col("ended") - 1).where("overlaps > 0"))
    owners = wh.users_dim.select("Users_SK", F.col("id").alias("user_id"))
    return counted.join(owners, "Users_SK").select(
        "Travels_ID", "user_id", "Start_Date_key", "End_Date_key", F.col("overlaps").cast("long"))


def traveller_retention(wh: Warehouse) -> DataFrame:
    """For travellers who began in the same quarter, how many travel again in each later one.

    A trip counts in the quarter it starts in; a traveller counts once per quarter.
    ``share`` is the part of all travellers who began together.
    """
    month = (F.col("Start_Date_key") / 100).cast("int") % 100
    quarter = key_year("Start_Date_key") * 4 + ((month - 1) / 3).cast("int")
    active = wh.travels_snap.select("Users_SK", quarter.alias("quarter")).distinct()
    # A traveller has one row for each quarter at most.
    began = F.min("quarter").over(Window.partitionBy("Users_SK"))
    counts = (active.withColumn("began", began).groupBy("began", (F.col("quarter") - F.col("began")).alias("quarters_after"))
              .agg(F.count(F.lit(1)).alias("travellers")))
    everyone = F.max(F.when(F.col("quarters_after") == 0, F.col("travellers"))).over(Window.partitionBy("began"))
    return counts.select(
        (F.col("began") / 4).cast("int").alias("cohort_year"), (F.col("began") % 4 + 1).cast("int").alias("cohort_quarter"),
        F.col("quarters_after").cast("int").alias("quarters_after"), "travellers",
        (F.col("travellers") / everyone).alias("share"))


# Independent formulations in DuckDB SQL: every pair of trips, and a cohort table joined with its activity.
OVERLAPPING_TRIPS_SQL = warehouse_sql("""
SELECT a.Travels_ID, u.id AS user_id, a.Start_Date_key, a.End_Date_key, count(*) AS overlaps
FROM travels_snap a
JOIN travels_snap b ON a.Users_SK = b.Users_SK AND a.Travels_ID <> b.Travels_ID
     AND a.Start_Date_key <= b.End_Date_key AND b.Start_Date_key <= a.End_Date_key
JOIN users_dim u ON a.Users_SK = u.Users_SK
GROUP BY ALL""")

TRAVELLER_RETENTION_SQL = warehouse_sql(""",
starts AS (SELECT s.Users_SK, c.Year_ AS y, c.Quarter_ AS q FROM travels_snap s
           JOIN time_dim c ON s.Start_Date_key = c.Date_key),
firsts AS (SELECT Users_SK, min(y * 10 + q) AS first FROM starts GROUP BY Users_SK),
sizes AS (SELECT first, count(*) AS n FROM firsts GROUP BY first)
SELECT CAST(first // 10 AS INTEGER) AS cohort_year, CAST(first % 10 AS INTEGER) AS cohort_quarter,
       CAST((y - first // 10) * 4 + q - first % 10 AS INTEGER) AS quarters_after,
       count(DISTINCT Users_SK) AS travellers, count(DISTINCT Users_SK) / any_value(n) AS share
FROM starts JOIN firsts USING (Users_SK) JOIN sizes USING (first) GROUP BY 1, 2, 3""")
