"""Monthly invoices to client companies: every flight and stay once, however often it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import is_malformed, parse_mdy
from skyledger.plans.normalize import RELATIONAL_CTES
from skyledger.session import materialize

FLIGHT_SERVICE = ("travelCode", "from", "to", "flightType", "price", "time", "distance", "agency")
STAY_SERVICE = ("travelCode", "name", "place", "days", "price", "total")
LINE = ("company", "invoice_month", "service", "travel_id", "user_id", "travel_date", "amount")


def services(feed: DataFrame, service: str, columns: tuple[str, ...], amount: str) -> DataFrame:
    """Each service of one feed once, with its earliest arrival; malformed dates are left out."""
    return (feed.where(~is_malformed("date")).groupBy(*[f"`{c}`" for c in columns], parse_mdy("date").alias("travel_date"))
            .agg(F.min("received_at").alias("arrived"))
            .select(F.lit(service).alias("service"), F.col("travelCode").alias("travel_id"), "travel_date",
                    F.col(amount).cast("decimal(12,2)").alias("amount"),
                    (F.year("arrived") * 100 + F.month("arrived")).cast("int").alias("invoice_month")))


def billed_services(flight_legs: DataFrame, hotel_stays: DataFrame, travels: DataFrame, users: DataFrame) -> DataFrame:
    """Every service with its trip's owner and company, and the ``reason`` why it can't be billed, if any."""
    every = services(flight_legs, "flight", FLIGHT_SERVICE, "price").unionByName(
        services(hotel_stays, "stay", STAY_SERVICE, "total"))
    trips = travels.select(F.col("id").alias("travel_id"), "user_id")
    owners = users.select(F.col("id").alias("user_id"), "company", F.lit(True).alias("known"))
    reason = (F.when(F.col("amount").isNull(), "no amount").when(F.col("user_id").isNull(), "trip without owner")
              .when(F.col("known").isNull(), "unknown owner").when(F.col("company").isNull(), "owner without company"))
    return every.join(trips, "travel_id", "left").join(owners, "user_id", "left").select(*LINE, reason.alias("reason"))


def write_invoices(flight_legs: DataFrame, hotel_stays: DataFrame, travels: DataFrame, users: DataFrame,
                   target_dir: str) -> DataFrame:
    """Write ``invoice_lines``, ``invoice_totals`` and ``unbilled`` below ``target_dir``; returns the lines.

    A line counts in the month in which its service first arrived, so a later
    delivery of the same rows changes no invoice.
    """
    found = materialize(billed_services(flight_legs, hotel_stays, travels, users), "services")
    root = target_dir.rstrip("/")
    found.where("reason is null").select(*LINE).write.mode("errorifexists").parquet(f"{root}/invoice_lines")
    found.where("reason is not null").write.mode("errorifexists").parquet(f"{root}/unbilled")
    lines = found.sparkSession.read.parquet(f"{root}/invoice_lines")
    lines.groupBy("company", "invoice_month").agg(
        F.count(F.lit(1)).alias("services"), F.sum("amount").cast("decimal(22,2)").alias("amount")).write.mode(
        "errorifexists").parquet(f"{root}/invoice_totals")
    return lines


# Independent formulation in DuckDB SQL.
CLIENT_INVOICES_SQL = "WITH " + RELATIONAL_CTES + """,
s AS (SELECT 'flight' AS service, travelCode AS travel_id, d AS travel_date, CAST(price AS DECIMAL(12,2)) AS amount,
             min(received_at) AS arrived
      FROM fl_raw WHERE st <> 'malformed'
      GROUP BY travelCode, "from", "to", flightType, price, "time", distance, agency, d
      UNION ALL
      SELECT 'stay', travelCode, d, CAST(total AS DECIMAL(12,2)), min(received_at)
      FROM hs_raw WHERE st <> 'malformed' GROUP BY travelCode, name, place, days, price, total, d)
SELECT u.company, CAST(year(arrived) * 100 + month(arrived) AS INTEGER) AS invoice_month, service, travel_id, u.id AS user_id,
       travel_date, amount
FROM s JOIN travels t ON s.travel_id = t.id JOIN users u ON t.user_id = u.id
WHERE amount IS NOT NULL AND u.company IS NOT NULL"""
