"""Raw feeds to the relational layer: USERS, HOTELS, TRAVELS, FLIGHTS, HOTELS_STAYS.

Rows whose date text is malformed never reach FLIGHTS or HOTELS_STAYS; they are
set aside in a quarantine table with their raw values and a reason. Row ids are
dense and follow a full ordering of each table's columns, so a rebuild from the
same input gives the same ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import is_malformed, parse_mdy
from skyledger.operators.keys import ascending, with_dense_key
from skyledger.session import run_concurrently
from skyledger.sources.raw import RawFeeds

MALFORMED_DATE = "malformed_date"

FLIGHT_ORDER = ("travel_id", "departure_date", "origin", "destination", "flight_type",
                "agency", "price", "time_", "distance")
STAY_ORDER = ("travel_id", "check_in", "hotel_id", "days_", "price", "total")


def money(c: str) -> F.Column:
    """A two-decimal amount from a raw double."""
    return F.col(c).cast("decimal(12,2)")


def norm_users(travellers: DataFrame) -> DataFrame:
    """One USERS row per traveller code; exact copies collapse, text is kept as given."""
    return (travellers.dropDuplicates(["code"])
            .select(F.col("code").alias("id"), F.col("name").alias("name_"),
                    "company", "age", "gender"))


def norm_hotels(hotel_stays: DataFrame) -> DataFrame:
    """One row per exact (name, place) pair with both parts present, numbered in that order."""
    pairs = (hotel_stays.where(F.col("name").isNotNull() & F.col("place").isNotNull())
             .select(F.col("name").alias("name_"), "place").distinct())
    return with_dense_key(pairs, ascending("name_", "place"), "id", "hotels").select(
        "id", "name_", "place")


def norm_travels(flight_legs: DataFrame, hotel_stays: DataFrame) -> DataFrame:
    """Each trip and its owner: the smallest flight booker, else the smallest stay booker."""
    events = (flight_legs.select("travelCode", "userCode", F.lit(0).alias("src"))
              .unionByName(hotel_stays.select("travelCode", "userCode", F.lit(1).alias("src"))))
    by_trip = events.groupBy("travelCode").agg(
        F.min(F.when(F.col("src") == 0, F.col("userCode"))).alias("flight_user"),
        F.min(F.when(F.col("src") == 1, F.col("userCode"))).alias("stay_user"))
    return by_trip.select(F.col("travelCode").alias("id"),
                          F.coalesce("flight_user", "stay_user").alias("user_id"))


def flight_rows(flight_legs: DataFrame) -> DataFrame:
    """Flight legs in relational shape, without ids; malformed-date rows left out."""
    return (flight_legs.where(~is_malformed("date"))
            .select(F.col("travelCode").alias("travel_id"), F.col("from").alias("origin"),
                    F.col("to").alias("destination"), F.col("flightType").alias("flight_type"),
                    "agency", parse_mdy("date").alias("departure_date"),
                    money("price").alias("price"), money("time").alias("time_"),
                    money("distance").alias("distance")))


def norm_flights(flight_legs: DataFrame) -> DataFrame:
    """FLIGHTS: one row per leg with a valid or missing date, repeats kept, ids 1..N."""
    rows = flight_rows(flight_legs)
    return with_dense_key(rows, ascending(*FLIGHT_ORDER), "id", "flights").select(
        "id", "travel_id", "origin", "destination", "flight_type", "agency", "departure_date",
        "price", "time_", "distance")


def stay_days(hotel_stays: DataFrame) -> DataFrame:
    """Check-in dates of the stays that HOTELS_STAYS keeps."""
    return hotel_stays.where(~is_malformed("date")).select(parse_mdy("date").alias("check_in"))


def stay_rows(hotel_stays: DataFrame, hotels: DataFrame) -> DataFrame:
    """Stays in relational shape, without ids, hotel text replaced by the hotel id."""
    valid = hotel_stays.where(~is_malformed("date"))
    h = hotels.select(F.col("id").alias("hotel_id"), F.col("name_").alias("__h_name"),
                      F.col("place").alias("__h_place"))
    joined = valid.join(h, (valid["name"] == h["__h_name"]) & (valid["place"] == h["__h_place"]),
                        "left")
    return joined.select(F.col("travelCode").alias("travel_id"), "hotel_id",
                         parse_mdy("date").alias("check_in"), F.col("days").alias("days_"),
                         money("price").alias("price"), money("total").alias("total"))


def norm_stays(hotel_stays: DataFrame, hotels: DataFrame) -> DataFrame:
    """HOTELS_STAYS: one row per stay with a valid or missing date, repeats kept, ids 1..N."""
    rows = stay_rows(hotel_stays, hotels)
    return with_dense_key(rows, ascending(*STAY_ORDER), "id", "stays").select(
        "id", "hotel_id", "travel_id", "check_in", "days_", "price", "total")


def malformed_rows(df: DataFrame, source: str) -> DataFrame:
    """Rows of one feed whose date text is malformed, in quarantine shape."""
    return df.where(is_malformed("date")).select(
        F.lit(source).alias("source"), "travelCode", "userCode", "date", "received_at",
        F.lit(MALFORMED_DATE).alias("reason"))


def quarantine(flight_legs: DataFrame, hotel_stays: DataFrame) -> DataFrame:
    """Service rows whose date text is malformed, with their raw values and a reason."""
    return (malformed_rows(flight_legs, "flight_legs")
            .unionByName(malformed_rows(hotel_stays, "hotel_stays")))


@dataclass(frozen=True)
class Relational:
    users: DataFrame
    hotels: DataFrame
    travels: DataFrame
    flights: DataFrame
    hotels_stays: DataFrame
    quarantine: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables in load order: parents before children."""
        return {"USERS": self.users, "HOTELS": self.hotels, "TRAVELS": self.travels,
                "FLIGHTS": self.flights, "HOTELS_STAYS": self.hotels_stays,
                "QUARANTINE": self.quarantine}


def normalize(raw: RawFeeds) -> Relational:
    """Build the relational layer from the raw feeds.

    Id numbering writes its sorted rows once, so the numbered tables are built
    as concurrent jobs; USERS, TRAVELS and QUARANTINE stay lazy.
    """
    def hotels_and_stays() -> tuple[DataFrame, DataFrame]:
        hotels = norm_hotels(raw.hotel_stays)
        return hotels, norm_stays(raw.hotel_stays, hotels)

    built = run_concurrently({
        "hotels_and_stays": hotels_and_stays,
        "flights": lambda: norm_flights(raw.flight_legs),
    })
    hotels, stays = built["hotels_and_stays"]
    return Relational(
        users=norm_users(raw.travellers),
        hotels=hotels,
        travels=norm_travels(raw.flight_legs, raw.hotel_stays),
        flights=built["flights"],
        hotels_stays=stays,
        quarantine=quarantine(raw.flight_legs, raw.hotel_stays),
    )


# Independent formulation in DuckDB SQL over the raw feeds registered as views
# ``travellers``, ``flight_legs`` and ``hotel_stays``: common table expressions
# for the relational layer, used by tests to check the DataFrame jobs.
RELATIONAL_CTES = r"""
fl_raw AS (
  SELECT *,
    CASE WHEN "date" IS NULL OR trim("date") = '' THEN 'missing'
         WHEN regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              AND try_strptime("date", '%m/%d/%Y') IS NOT NULL THEN 'valid'
         ELSE 'malformed' END AS st,
    CASE WHEN regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime("date", '%m/%d/%Y') AS DATE) END AS d
  FROM flight_legs),
hs_raw AS (
  SELECT *,
    CASE WHEN "date" IS NULL OR trim("date") = '' THEN 'missing'
         WHEN regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              AND try_strptime("date", '%m/%d/%Y') IS NOT NULL THEN 'valid'
         ELSE 'malformed' END AS st,
    CASE WHEN regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime("date", '%m/%d/%Y') AS DATE) END AS d
  FROM hotel_stays),
users AS (
  SELECT DISTINCT code AS id, name AS name_, company, age, gender FROM travellers),
hotels AS (
  SELECT row_number() OVER (ORDER BY name_, place) AS id, name_, place
  FROM (SELECT DISTINCT name AS name_, place FROM hotel_stays
        WHERE name IS NOT NULL AND place IS NOT NULL)),
travels AS (
  SELECT travelCode AS id,
         coalesce(min(userCode) FILTER (WHERE src = 0), min(userCode) FILTER (WHERE src = 1)) AS user_id
  FROM (SELECT travelCode, userCode, 0 AS src FROM flight_legs
        UNION ALL SELECT travelCode, userCode, 1 AS src FROM hotel_stays)
  GROUP BY travelCode),
flights AS (
  SELECT row_number() OVER (ORDER BY travel_id NULLS FIRST, departure_date NULLS FIRST,
           origin NULLS FIRST, destination NULLS FIRST, flight_type NULLS FIRST,
           agency NULLS FIRST, price NULLS FIRST, time_ NULLS FIRST, distance NULLS FIRST) AS id,
         travel_id, origin, destination, flight_type, agency, departure_date, price, time_, distance
  FROM (SELECT travelCode AS travel_id, "from" AS origin, "to" AS destination,
               flightType AS flight_type, agency, d AS departure_date,
               CAST(price AS DECIMAL(12,2)) AS price, CAST("time" AS DECIMAL(12,2)) AS time_,
               CAST(distance AS DECIMAL(12,2)) AS distance
        FROM fl_raw WHERE st <> 'malformed')),
hotels_stays AS (
  SELECT row_number() OVER (ORDER BY travel_id NULLS FIRST, check_in NULLS FIRST,
           hotel_id NULLS FIRST, days_ NULLS FIRST, price NULLS FIRST, total NULLS FIRST) AS id,
         hotel_id, travel_id, check_in, days_, price, total
  FROM (SELECT h.id AS hotel_id, s.travelCode AS travel_id, s.d AS check_in, s.days AS days_,
               CAST(s.price AS DECIMAL(12,2)) AS price, CAST(s.total AS DECIMAL(12,2)) AS total
        FROM hs_raw s LEFT JOIN hotels h ON s.name = h.name_ AND s.place = h.place
        WHERE s.st <> 'malformed')),
quarantine AS (
  SELECT 'flight_legs' AS source, travelCode, userCode, "date", received_at, 'malformed_date' AS reason
  FROM fl_raw WHERE st = 'malformed'
  UNION ALL
  SELECT 'hotel_stays', travelCode, userCode, "date", received_at, 'malformed_date'
  FROM hs_raw WHERE st = 'malformed')
"""

NORM_USERS_SQL = "WITH " + RELATIONAL_CTES + "SELECT * FROM users"
NORM_HOTELS_SQL = "WITH " + RELATIONAL_CTES + "SELECT * FROM hotels"
NORM_TRAVELS_SQL = "WITH " + RELATIONAL_CTES + "SELECT * FROM travels"
NORM_FLIGHTS_SQL = "WITH " + RELATIONAL_CTES + "SELECT * FROM flights"
NORM_STAYS_SQL = "WITH " + RELATIONAL_CTES + "SELECT * FROM hotels_stays"
QUARANTINE_SQL = "WITH " + RELATIONAL_CTES + "SELECT * FROM quarantine"
