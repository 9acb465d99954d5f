"""Forecast monthly arrivals per city from the years before.

A city's arrivals in a month are taken as its own size, times the month's share
of a year, times the yearly growth of all arrivals. Size and growth come from all
months before the forecast. A city's own pattern over the year counts by how many
arrivals it rests on; where they are few, the pattern of all cities stands in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import key_yearmo
from skyledger.plans.warehouse import Warehouse
from skyledger.session import materialize

FORECAST_FROM = 202401
# So many arrivals of a city weigh as much as the pattern of all cities.
PATTERN_WEIGHT = 20_000


def monthly_arrivals(wh: Warehouse) -> DataFrame:
    """``city``, ``yearmo`` and ``arrivals``, for months with any; flights to an unnamed city are left out."""
    counts = wh.flights_facts.groupBy("Destination_SK", key_yearmo("departure_date").alias("yearmo")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    cities = wh.airports_dim.where("airport is not null").select(
        F.col("Airport_SK").alias("Destination_SK"), F.col("airport").alias("city"))
    return counts.join(cities, "Destination_SK").select("city", "yearmo", "arrivals")


def seasonal_forecast(history: DataFrame, months: list[int], weight: float = PATTERN_WEIGHT) -> DataFrame:
    """``city``, ``yearmo`` and ``forecast`` for every city of ``history`` and every one of ``months`` (yyyyMM).

    ``history`` has ``city``, ``yearmo`` and ``arrivals``. Growth is learnt from
    months that occur in two neighbouring years; without any there is none.
    """
    # The pattern of all cities needs one number for each month of the calendar, whatever the number of flights.
    totals = {divmod(r.yearmo, 100): int(r.n) for r in history.groupBy("yearmo").agg(F.sum("arrivals").alias("n")).collect()}
    again = [(y, m) for y, m in totals if (y - 1, m) in totals]
    rate = sum(totals[y, m] for y, m in again) / sum(totals[y - 1, m] for y, m in again) if again else 1.0
    last = max((y for y, _ in totals), default=0)
    sizes = {month: [n / rate ** (y - last) for (y, m), n in totals.items() if m == month] for month in range(1, 13)}
    means = {month: sum(found) / len(found) for month, found in sizes.items() if found}
    usual = sum(means.values()) / max(1, len(means))
    share = {month: means.get(month, usual) / (12 * usual or 1) for month in range(1, 13)}
    # What a city that has one arrival a year, in the last year's terms, would have had in the months seen.
    seen = {month: sum(share[month] * rate ** (y - last) for y, m in totals if m == month) for month in range(1, 13)}

    own = (history.groupBy("city", (F.col("yearmo") % 100).alias("m")).agg(F.sum("arrivals").alias("n")).groupBy("city")
           .agg(F.map_from_entries(F.collect_list(F.struct("m", "n"))).alias("by_month"),  # 12 entries at most
                (F.sum("n") / F.lit(sum(seen.values()) or 1.0)).alias("size")))
    wanted = [F.struct(F.lit(ym).alias("yearmo"), F.lit(ym % 100).alias("m"), F.lit(seen[ym % 100]).alias("seen"),
                       F.lit(share[ym % 100]).alias("share"), F.lit(rate ** (ym // 100 - last)).alias("growth"))
              for ym in months]
    if not wanted:
        return history.select("city", "yearmo", F.lit(0.0).alias("forecast")).limit(0)
    grid = own.select("city", "size", "by_month", F.inline(F.array(*wanted)))
    # Arrivals in this calendar month against what the pattern of all cities gives, drawn towards 1.
    prior = weight * F.col("share")
    lean = ((F.coalesce(F.try_element_at("by_month", F.col("m")), F.lit(0)) + prior)
            / (F.col("size") * F.col("seen") + prior))
    return grid.select("city", "yearmo", (F.col("size") * F.col("share") * F.col("growth") * lean).alias("forecast"))


def months_before(first: int, end: int) -> list[int]:
    """All months (yyyyMM) from ``first`` up to the one before ``end``."""
    numbers = range(first // 100 * 12 + first % 100 - 1, end // 100 * 12 + end % 100 - 1)
    return [n // 12 * 100 + n % 12 + 1 for n in numbers]


def arrivals_forecast(wh: Warehouse, start: int = FORECAST_FROM) -> DataFrame:
    """Forecast and actual arrivals per city, from month ``start`` to the last complete month.

    The month of the latest departure may be incomplete and is left out. A city
    needs an arrival before ``start``; only flights before ``start`` are learnt from.
    """
    arrivals = materialize(monthly_arrivals(wh), "monthly-arrivals")
    latest = wh.flights_facts.agg(F.max("departure_date")).first()[0] or 0
    forecast = seasonal_forecast(arrivals.where(F.col("yearmo") < start), months_before(start, latest // 100))
    return forecast.join(arrivals, ["city", "yearmo"], "left").select(
        "city", F.col("yearmo").cast("int"), F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"), "forecast")
