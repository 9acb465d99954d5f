"""Relational layer to warehouse: six dimensions, two transaction facts, one snapshot.

Dimensions carry dense surrogate keys; facts swap every natural key for the
key of its dimension. A flight or stay belongs to its trip's owner, not to the
traveller named on its own row. Facts whose owner is unknown, or whose date is
missing or outside the calendar, are dropped, as are stays without a hotel.

Options:
    calendar_bounds: 'flights' spans the calendar over valid departures only
        (stays checked in after the last departure fall outside it and are
        dropped); 'all' spans departures and check-ins.
    keep_flightless: keep trips that have stays but no flight in the snapshot.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import calendar_columns
from skyledger.operators.keys import ascending, with_dense_key
from skyledger.operators.lookup import lookup
from skyledger.plans.normalize import RELATIONAL_CTES, Relational
from skyledger.session import materialize, run_concurrently

DEFAULT_LOAD_TS = "2024-11-01 00:00:00"


def load_stamp(load_ts: str | dt.datetime | None) -> F.Column:
    """The run's single load time as a zone-less timestamp literal."""
    if load_ts is None:
        load_ts = DEFAULT_LOAD_TS
    if isinstance(load_ts, dt.datetime):
        load_ts = load_ts.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(load_ts).cast("timestamp_ntz").alias("Timestamp")


def calendar(days: DataFrame, load_ts=None) -> DataFrame:
    """Gap-free daily calendar from the smallest to the largest value of column ``d``.

    The calendar's size is set by its span of days (at most a few million for
    four-digit years), not by the number of input rows.
    """
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    spine = bounds.select("lo", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    return spine.select(*calendar_columns("d", F.col("lo")), load_stamp(load_ts))


def time_dim(flights: DataFrame, load_ts=None) -> DataFrame:
    """Calendar spanning the valid departure dates."""
    return calendar(flights.select(F.col("departure_date").alias("d")), load_ts)


def time_dim_all_sources(flights: DataFrame, stays: DataFrame, load_ts=None) -> DataFrame:
    """Calendar spanning valid departures and valid check-ins together."""
    days = (flights.select(F.col("departure_date").alias("d"))
            .unionByName(stays.select(F.col("check_in").alias("d"))))
    return calendar(days, load_ts)


def hotels_dim(hotels: DataFrame, load_ts=None) -> DataFrame:
    """One row per hotel; its key equals its relational id."""
    return hotels.select(F.col("id").alias("hotels_id"), "name_", F.col("place").alias("Place"),
                         load_stamp(load_ts), F.col("id").alias("Hotels_SK"))


def users_dim(users: DataFrame, load_ts=None) -> DataFrame:
    """One row per traveller, keyed 1..N in ascending traveller id."""
    keyed = with_dense_key(users, ascending("id"), "Users_SK", "users-dim")
    return keyed.select("id", "name_", "company", "age", "gender", load_stamp(load_ts),
                        "Users_SK")


def value_dim(values: DataFrame, column: str, sk: str, load_ts=None) -> DataFrame:
    """One row per distinct value of ``column`` (null included), keyed in code-point order."""
    distinct = values.select(column).distinct()
    keyed = with_dense_key(distinct, ascending(column), sk, f"{column}-dim")
    return keyed.select(column, load_stamp(load_ts), sk)


def airports_dim(flights: DataFrame, load_ts=None) -> DataFrame:
    """Every airport seen as an origin or a destination, in one scan of FLIGHTS."""
    airports = flights.select(F.explode(F.array("origin", "destination")).alias("airport"))
    return value_dim(airports, "airport", "Airport_SK", load_ts)


def flight_type_dim(flights: DataFrame, load_ts=None) -> DataFrame:
    return value_dim(flights, "flight_type", "Flight_type_SK", load_ts)


def agency_dim(flights: DataFrame, load_ts=None) -> DataFrame:
    return value_dim(flights, "agency", "Agency_SK", load_ts)


def owner_bridge(travels: DataFrame, users: DataFrame) -> DataFrame:
    """Trip to its owner's Users_SK; trips whose owner is unknown are absent."""
    u = users.select(F.col("id").alias("__u_id"), "Users_SK")
    return (travels.join(u, travels["user_id"] == u["__u_id"])
            .select(F.col("id").alias("travel_id"), "Users_SK"))


def date_lookup(facts: DataFrame, date_col: str, cal: DataFrame, out: str) -> DataFrame:
    """Swap a date for its calendar Date_key; dates outside the calendar drop the row."""
    days = cal.select(F.col("Full_date").alias("__c_day"), F.col("Date_key").alias(out))
    return facts.join(days, facts[date_col] == days["__c_day"]).drop("__c_day")


def stays_facts(hotels_stays: DataFrame, bridge: DataFrame, hotels: DataFrame,
                cal: DataFrame, load_ts=None) -> DataFrame:
    """Stays with the keys of their dimensions; the owner comes last, as in ``flights_facts``."""
    s = hotels_stays.where(F.col("hotel_id").isNotNull())
    s = lookup(s, hotels, "hotel_id", "hotels_id", "Hotels_SK", "hotel_SK", null_safe=False)
    s = date_lookup(s, "check_in", cal, "check_in_key")
    s = s.select(F.col("id").alias("stays_id"), F.col("travel_id").alias("travels_id"), "days_",
                 "price", "total", "hotel_SK", F.col("check_in_key").alias("check_in"))
    s = s.join(bridge.withColumnRenamed("travel_id", "travels_id"), "travels_id")
    keyed = with_dense_key(s, ascending("stays_id"), "Stays_SK", "stays-facts", unique=True)
    return keyed.select("stays_id", "travels_id", "days_", "price", "total", "Users_SK",
                        "hotel_SK", "check_in", load_stamp(load_ts), "Stays_SK")


def flights_facts(flights: DataFrame, bridge: DataFrame, airports: DataFrame,
                  flight_types: DataFrame, agencies: DataFrame, cal: DataFrame,
                  load_ts=None) -> DataFrame:
    """Legs with the keys of their dimensions.

    The join with the trips' owners shuffles every leg. It comes last, when texts
    and dates have given way to short keys.
    """
    f = lookup(flights, airports, "origin", "airport", "Airport_SK", "Origin_SK")
    f = lookup(f, airports, "destination", "airport", "Airport_SK", "Destination_SK")
    f = lookup(f, flight_types, "flight_type", "flight_type", "Flight_type_SK", "Flight_type_SK")
    f = lookup(f, agencies, "agency", "agency", "Agency_SK", "Agency_SK")
    f = date_lookup(f, "departure_date", cal, "departure_key")
    f = f.select(F.col("id").alias("flights_id"), "travel_id", "price", "time_", "distance",
                 "Origin_SK", "Destination_SK", "Flight_type_SK", "Agency_SK",
                 F.col("departure_key").alias("departure_date")).join(bridge, "travel_id")
    keyed = with_dense_key(f, ascending("flights_id"), "Flights_SK", "flights-facts", unique=True)
    return keyed.select("flights_id", "travel_id", "price", "time_", "distance", "Users_SK",
                        "Origin_SK", "Destination_SK", "Flight_type_SK", "Agency_SK",
                        "departure_date", load_stamp(load_ts), "Flights_SK")


def travels_snap(flights_f: DataFrame, stays_f: DataFrame, load_ts=None,
                 keep_flightless: bool = False) -> DataFrame:
    """Per trip: owner, first and last date key, stay totals and flight totals.

    Both facts are stacked and summarised in one aggregation on the trip key,
    so each fact row is shuffled once, after map-side partial aggregation.
    """
    zero_money = F.lit(0).cast("decimal(22,2)")
    fl = flights_f.select(
        F.col("travel_id").alias("trip"), "Users_SK", F.col("departure_date").alias("day"),
        F.lit(None).cast("int").alias("days_"), F.lit(None).cast("decimal(12,2)").alias("total"),
        "price", "time_", "distance", F.lit(1).alias("is_flight"), F.lit(0).alias("is_stay"))
    st = stays_f.select(
        F.col("travels_id").alias("trip"), "Users_SK", F.col("check_in").alias("day"),
        "days_", "total", F.lit(None).cast("decimal(12,2)").alias("price"),
        F.lit(None).cast("decimal(12,2)").alias("time_"),
        F.lit(None).cast("decimal(12,2)").alias("distance"),
        F.lit(0).alias("is_flight"), F.lit(1).alias("is_stay"))
    agg = fl.unionByName(st).groupBy("trip").agg(
        F.min("Users_SK").alias("Users_SK"),
        F.min("day").alias("Start_Date_key"), F.max("day").alias("End_Date_key"),
        F.sum("is_stay").cast("long").alias("Hotels_count"),
        F.coalesce(F.sum("days_"), F.lit(0)).cast("long").alias("Hotels_days"),
        F.coalesce(F.sum("total"), zero_money).alias("Hotels_cost"),
        F.coalesce(F.sum("price"), zero_money).alias("Flights_cost"),
        F.coalesce(F.sum("time_"), zero_money).alias("Flights_time"),
        F.coalesce(F.sum("distance"), zero_money).alias("Flights_distance"),
        F.sum("is_flight").cast("long").alias("Flights_count"))
    if not keep_flightless:
        agg = agg.where(F.col("Flights_count") > 0)
    return agg.select(F.col("trip").alias("Travels_ID"), "Users_SK", "Start_Date_key",
                      "End_Date_key", "Hotels_count", "Hotels_days", "Hotels_cost",
                      "Flights_cost", "Flights_time", "Flights_distance", "Flights_count",
                      load_stamp(load_ts))


@dataclass(frozen=True)
class Warehouse:
    time_dim: DataFrame
    hotels_dim: DataFrame
    users_dim: DataFrame
    airports_dim: DataFrame
    flight_type_dim: DataFrame
    agency_dim: DataFrame
    stays_facts: DataFrame
    flights_facts: DataFrame
    travels_snap: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables in load order: dimensions before facts."""
        return {"Time_dim": self.time_dim, "Hotels_dim": self.hotels_dim,
                "Users_dim": self.users_dim, "Airports_dim": self.airports_dim,
                "Flight_type_dim": self.flight_type_dim, "Agency_dim": self.agency_dim,
                "Stays_facts": self.stays_facts, "Flights_facts": self.flights_facts,
                "Travels_snap": self.travels_snap}


def build_warehouse(rel: Relational, load_ts=None, calendar_bounds: str = "flights",
                    keep_flightless: bool = False) -> Warehouse:
    """Build all nine warehouse tables from the relational layer with one load time."""
    if calendar_bounds not in ("flights", "all"):
        raise ValueError("calendar_bounds must be 'flights' or 'all'")

    def calendar_of() -> DataFrame:
        if calendar_bounds == "flights":
            return time_dim(rel.flights, load_ts)
        return time_dim_all_sources(rel.flights, rel.hotels_stays, load_ts)

    dims = run_concurrently({
        "cal": lambda: materialize(calendar_of(), "time-dim"),
        "users": lambda: users_dim(rel.users, load_ts),
        "airports": lambda: airports_dim(rel.flights, load_ts),
        "types": lambda: flight_type_dim(rel.flights, load_ts),
        "agencies": lambda: agency_dim(rel.flights, load_ts),
    })
    cal, users = dims["cal"], dims["users"]
    airports, types, agencies = dims["airports"], dims["types"], dims["agencies"]
    hotels = hotels_dim(rel.hotels, load_ts)
    bridge = materialize(owner_bridge(rel.travels, users), "owner-bridge")
    facts = run_concurrently({
        "stays": lambda: stays_facts(rel.hotels_stays, bridge, hotels, cal, load_ts),
        "flights": lambda: flights_facts(rel.flights, bridge, airports, types, agencies, cal,
                                         load_ts),
    })
    sf, ff = facts["stays"], facts["flights"]
    snap = materialize(travels_snap(ff, sf, load_ts, keep_flightless), "travels-snap")
    return Warehouse(cal, hotels, users, airports, types, agencies, sf, ff, snap)


# Independent formulation in DuckDB SQL: the warehouse as common table
# expressions after the relational ones. The snapshot is written as separate
# per-fact aggregates joined on the trip, independent of the fused DataFrame form.
_WAREHOUSE_TEMPLATE = r"""
cal_days AS (@CALENDAR_DAYS@),
time_dim AS (
  SELECT d AS Full_date,
    CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS Date_key,
    CAST(isodow(d) AS INTEGER) AS Day_of_week,
    CAST(day(d) AS INTEGER) AS Day_num_in_month,
    CAST(d - lo + 1 AS INTEGER) AS Day_num_overall,
    dayname(d) AS Day_name, substr(dayname(d), 1, 3) AS Day_abbrev,
    CASE WHEN isodow(d) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS Weekday_flag,
    CAST(weekofyear(d) AS INTEGER) AS Week_num_in_year,
    CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS Week_begin_date,
    CAST(year(d - CAST(isodow(d) - 1 AS INTEGER)) * 10000 + month(d - CAST(isodow(d) - 1 AS INTEGER)) * 100
         + day(d - CAST(isodow(d) - 1 AS INTEGER)) AS INTEGER) AS Week_begin_date_key,
    CAST(month(d) AS INTEGER) AS Month_, monthname(d) AS Month_name,
    substr(monthname(d), 1, 3) AS Month_abbrev, CAST(quarter(d) AS INTEGER) AS Quarter_,
    CAST(year(d) AS INTEGER) AS Year_, CAST(year(d) * 100 + month(d) AS INTEGER) AS Yearmo,
    CASE WHEN d = last_day(d) THEN 'Month End' ELSE 'Not Month End' END AS Month_end_flag,
    CASE WHEN month(d) = 2 AND day(d) = 29 THEN make_date(year(d) - 1, 3, 1)
         ELSE CAST(d - INTERVAL 1 YEAR AS DATE) END AS Same_day_year_ago,
    TIMESTAMP '2024-11-01 00:00:00' AS "Timestamp"
  FROM (SELECT CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d, lo
        FROM (SELECT min(x) AS lo, max(x) AS hi FROM cal_days) WHERE lo IS NOT NULL)),
hotels_dim AS (
  SELECT id AS hotels_id, name_, place AS Place, TIMESTAMP '2024-11-01 00:00:00' AS "Timestamp",
         id AS Hotels_SK FROM hotels),
users_dim AS (
  SELECT id, name_, company, age, gender, TIMESTAMP '2024-11-01 00:00:00' AS "Timestamp",
         row_number() OVER (ORDER BY id) AS Users_SK FROM users),
airports_dim AS (
  SELECT airport, TIMESTAMP '2024-11-01 00:00:00' AS "Timestamp",
         row_number() OVER (ORDER BY airport NULLS FIRST) AS Airport_SK
  FROM (SELECT DISTINCT airport FROM (SELECT origin AS airport FROM flights
                                      UNION ALL SELECT destination FROM flights))),
flight_type_dim AS (
  SELECT flight_type, TIMESTAMP '2024-11-01 00:00:00' AS "Timestamp",
         row_number() OVER (ORDER BY flight_type NULLS FIRST) AS Flight_type_SK
  FROM (SELECT DISTINCT flight_type FROM flights)),
agency_dim AS (
  SELECT agency, TIMESTAMP '2024-11-01 00:00:00' AS "Timestamp",
         row_number() OVER (ORDER BY agency NULLS FIRST) AS Agency_SK
  FROM (SELECT DISTINCT agency FROM flights)),
bridge AS (
  SELECT t.id AS travel_id, u.Users_SK FROM travels t JOIN users_dim u ON t.user_id = u.id),
stays_facts AS (
  SELECT s.id AS stays_id, s.travel_id AS travels_id, s.days_, s.price, s.total, b.Users_SK,
         h.Hotels_SK AS hotel_SK, c.Date_key AS check_in,
         TIMESTAMP '2024-11-01 00:00:00' AS "Timestamp",
         row_number() OVER (ORDER BY s.id) AS Stays_SK
  FROM hotels_stays s JOIN bridge b ON s.travel_id = b.travel_id
  JOIN hotels_dim h ON s.hotel_id = h.hotels_id JOIN time_dim c ON s.check_in = c.Full_date),
flights_facts AS (
  SELECT f.id AS flights_id, f.travel_id, f.price, f.time_, f.distance, b.Users_SK,
         o.Airport_SK AS Origin_SK, de.Airport_SK AS Destination_SK, ft.Flight_type_SK,
         ag.Agency_SK, c.Date_key AS departure_date,
         TIMESTAMP '2024-11-01 00:00:00' AS "Timestamp",
         row_number() OVER (ORDER BY f.id) AS Flights_SK
  FROM flights f JOIN bridge b ON f.travel_id = b.travel_id
  JOIN airports_dim o ON f.origin IS NOT DISTINCT FROM o.airport
  JOIN airports_dim de ON f.destination IS NOT DISTINCT FROM de.airport
  JOIN flight_type_dim ft ON f.flight_type IS NOT DISTINCT FROM ft.flight_type
  JOIN agency_dim ag ON f.agency IS NOT DISTINCT FROM ag.agency
  JOIN time_dim c ON f.departure_date = c.Full_date),
fm AS (
  SELECT travel_id, min(Users_SK) AS u, count(*) AS n, sum(price) AS p, sum(time_) AS t,
         sum(distance) AS dist, min(departure_date) AS lo, max(departure_date) AS hi
  FROM flights_facts GROUP BY travel_id),
sm AS (
  SELECT travels_id, min(Users_SK) AS u, count(*) AS n, sum(days_) AS days, sum(total) AS cost,
         min(check_in) AS lo, max(check_in) AS hi
  FROM stays_facts GROUP BY travels_id),
travels_snap AS (
  SELECT coalesce(fm.travel_id, sm.travels_id) AS Travels_ID, coalesce(fm.u, sm.u) AS Users_SK,
         CAST(least(coalesce(fm.lo, sm.lo), coalesce(sm.lo, fm.lo)) AS INTEGER) AS Start_Date_key,
         CAST(greatest(coalesce(fm.hi, sm.hi), coalesce(sm.hi, fm.hi)) AS INTEGER) AS End_Date_key,
         CAST(coalesce(sm.n, 0) AS BIGINT) AS Hotels_count,
         CAST(coalesce(sm.days, 0) AS BIGINT) AS Hotels_days,
         CAST(coalesce(sm.cost, 0) AS DECIMAL(22,2)) AS Hotels_cost,
         CAST(coalesce(fm.p, 0) AS DECIMAL(22,2)) AS Flights_cost,
         CAST(coalesce(fm.t, 0) AS DECIMAL(22,2)) AS Flights_time,
         CAST(coalesce(fm.dist, 0) AS DECIMAL(22,2)) AS Flights_distance,
         CAST(coalesce(fm.n, 0) AS BIGINT) AS Flights_count,
         TIMESTAMP '2024-11-01 00:00:00' AS "Timestamp"
  FROM fm @SNAP_JOIN@ sm ON fm.travel_id = sm.travels_id)
"""

_FLIGHT_DAYS = "SELECT departure_date AS x FROM flights"
_ALL_DAYS = ("SELECT departure_date AS x FROM flights "
             "UNION ALL SELECT check_in AS x FROM hotels_stays")

WAREHOUSE_CTES = (_WAREHOUSE_TEMPLATE.replace("@CALENDAR_DAYS@", _FLIGHT_DAYS)
                  .replace("@SNAP_JOIN@", "LEFT JOIN"))
WAREHOUSE_ALL_SOURCES_CTES = (_WAREHOUSE_TEMPLATE.replace("@CALENDAR_DAYS@", _ALL_DAYS)
                              .replace("@SNAP_JOIN@", "FULL JOIN"))


def warehouse_sql(select: str, all_sources: bool = False) -> str:
    """A full checking query: relational and warehouse CTEs, then ``select``."""
    ctes = WAREHOUSE_ALL_SOURCES_CTES if all_sources else WAREHOUSE_CTES
    return "WITH " + RELATIONAL_CTES + "," + ctes + select

TIME_DIM_SQL = warehouse_sql(" SELECT * FROM time_dim")
TIME_DIM_ALL_SOURCES_SQL = warehouse_sql(" SELECT * FROM time_dim", all_sources=True)
HOTELS_DIM_SQL = warehouse_sql(" SELECT * FROM hotels_dim")
USERS_DIM_SQL = warehouse_sql(" SELECT * FROM users_dim")
AIRPORTS_DIM_SQL = warehouse_sql(" SELECT * FROM airports_dim")
FLIGHT_TYPE_DIM_SQL = warehouse_sql(" SELECT * FROM flight_type_dim")
AGENCY_DIM_SQL = warehouse_sql(" SELECT * FROM agency_dim")
STAYS_FACTS_SQL = warehouse_sql(" SELECT * FROM stays_facts")
FLIGHTS_FACTS_SQL = warehouse_sql(" SELECT * FROM flights_facts")
TRAVELS_SNAP_SQL = warehouse_sql(" SELECT * FROM travels_snap")
TRAVELS_SNAP_WITH_FLIGHTLESS_SQL = warehouse_sql(" SELECT * FROM travels_snap", all_sources=True)
