"""Data-quality audits of the raw feeds and of the load.

These jobs explain what the load does with dirty rows: malformed dates,
re-delivered and copied legs, conflicting trip owners, ambiguous hotel names,
stay totals that disagree with their nightly price, and facts the warehouse
drops. Each one is a grouping or filter over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import date_status, parse_mdy
from skyledger.operators.keys import ascending, sequence_within, with_dense_key
from skyledger import schemas
from skyledger.plans.normalize import RELATIONAL_CTES, Relational
from skyledger.plans.warehouse import Warehouse, warehouse_sql

LEG_CONTENT = ("travelCode", "userCode", "from", "to", "flightType", "price", "time",
               "distance", "agency", "date")


def date_parse_audit(flight_legs: DataFrame, hotel_stays: DataFrame) -> DataFrame:
    """Every distinct raw date text of both feeds with its status and parsed date."""
    texts = (flight_legs.select(F.lit("flight_legs").alias("source"), F.col("date").alias("raw_text"))
             .unionByName(hotel_stays.select(F.lit("hotel_stays").alias("source"),
                                             F.col("date").alias("raw_text"))))
    counted = texts.groupBy("source", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("source", "raw_text", date_status("raw_text").alias("status"),
                          parse_mdy("raw_text").alias("parsed"), "rows")


def date_bounds(flight_legs: DataFrame, hotel_stays: DataFrame) -> DataFrame:
    """Earliest and latest valid departure and check-in dates, in one row."""
    dates = (flight_legs.select(parse_mdy("date").alias("dep"), F.lit(None).cast("date").alias("chk"))
             .unionByName(hotel_stays.select(F.lit(None).cast("date").alias("dep"),
                                             parse_mdy("date").alias("chk"))))
    return dates.agg(F.min("dep").alias("first_departure"), F.max("dep").alias("last_departure"),
                     F.min("chk").alias("first_check_in"), F.max("chk").alias("last_check_in"))


def dense_surrogate_keys(flight_legs: DataFrame) -> DataFrame:
    """Every raw leg with a dense key 1..N in a full ordering of its columns."""
    order = ascending("travelCode", "received_at", "date", "from", "to", "flightType", "agency",
                      "price", "time", "distance", "userCode")
    keyed = with_dense_key(flight_legs, order, "leg_sk", "leg-keys")
    return keyed.select("leg_sk", "travelCode", "userCode", "from", "to", "flightType", "price",
                        "time", "distance", "agency", "date", "received_at")


def trip_owner_conflicts(flight_legs: DataFrame, hotel_stays: DataFrame) -> DataFrame:
    """Trips whose rows name two or more travellers, with the owner the load picks."""
    pairs = (flight_legs.select("travelCode", "userCode", F.lit(0).alias("src"))
             .unionByName(hotel_stays.select("travelCode", "userCode", F.lit(1).alias("src")))
             .where(F.col("userCode").isNotNull()).distinct())
    per_trip = pairs.groupBy("travelCode").agg(
        F.count_distinct("userCode").alias("n_users"),
        F.array_sort(F.collect_set(F.when(F.col("src") == 0, F.col("userCode")))).alias("flight_users"),
        F.array_sort(F.collect_set(F.when(F.col("src") == 1, F.col("userCode")))).alias("stay_users"))
    conflicts = per_trip.where(F.col("n_users") >= 2)
    owner = F.coalesce(F.array_min("flight_users"), F.array_min("stay_users"))
    return conflicts.select("travelCode", "flight_users", "stay_users", owner.alias("owner"))


def hotel_name_conflicts(hotel_stays: DataFrame) -> DataFrame:
    """Hotel names used in two or more cities."""
    rows = hotel_stays.where(F.col("name").isNotNull() & F.col("place").isNotNull())
    per_pair = rows.groupBy("name", "place").agg(F.count(F.lit(1)).alias("n"))
    per_name = per_pair.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_places"), F.array_sort(F.collect_list("place")).alias("places"),
        F.sum("n").cast("long").alias("stays"))
    return per_name.where(F.col("n_places") >= 2).select("name", "places", "stays")


def stay_total_mismatch(hotel_stays: DataFrame) -> DataFrame:
    """Stays whose total is not the nightly price times the nights."""
    price = F.col("price").cast("decimal(12,2)")
    total = F.col("total").cast("decimal(12,2)")
    expected = (price * F.col("days").cast("decimal(10,0)")).cast("decimal(22,2)")
    rows = hotel_stays.where(F.col("price").isNotNull() & F.col("days").isNotNull()
                             & F.col("total").isNotNull())
    return rows.where(total != expected).select(
        "travelCode", "name", "place", "days", total.alias("total"),
        expected.alias("expected_total"), "received_at")


def duplicate_flight_legs(flight_legs: DataFrame) -> DataFrame:
    """Leg contents that arrive in two or more rows, with first and last arrival."""
    per = flight_legs.groupBy(*LEG_CONTENT).agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return per.where(F.col("copies") >= 2)


def dedupe_redelivered_legs(flight_legs: DataFrame) -> DataFrame:
    """One row per distinct leg content, stamped with its earliest arrival."""
    return flight_legs.groupBy(*LEG_CONTENT).agg(F.min("received_at").alias("received_at"))


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values per column, and repeated rows."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"__nulls_{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"__distinct_{i}"))
    stats = df.agg(*aggs)
    whole = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("__distinct_rows"))
    pairs = ", ".join(f"'{c}', __nulls_{i}, __distinct_{i}" for i, c in enumerate(cols))
    long = stats.selectExpr("__rows", f"stack({len(cols)}, {pairs}) as (column_name, nulls, distinct_values)")
    long = long.withColumn("__distinct_rows", F.lit(None).cast("long"))
    extra = whole.select(F.lit(None).cast("long").alias("__rows"),
                         F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("long").alias("nulls"),
                         F.lit(None).cast("long").alias("distinct_values"), "__distinct_rows")
    # The whole-row count joins the per-column rows through a window over this
    # table's dozen rows, not through a join on a constant key.
    stacked = long.unionByName(extra)
    out = stacked.withColumn("__distinct_rows", F.max("__distinct_rows").over(
        Window.partitionBy(F.lit(0)))).where(F.col("column_name").isNotNull())
    return out.select(F.lit(table).alias("table_name"), "column_name",
                      F.col("__rows").cast("long").alias("rows"),
                      F.col("nulls").cast("long").alias("nulls"),
                      F.col("distinct_values").cast("long").alias("distinct_values"),
                      (F.col("__rows") - F.col("__distinct_rows")).cast("long").alias("repeated_rows"))


def raw_profile(travellers: DataFrame, flight_legs: DataFrame, hotel_stays: DataFrame) -> DataFrame:
    return (profile_table(travellers, "travellers")
            .unionByName(profile_table(flight_legs, "flight_legs"))
            .unionByName(profile_table(hotel_stays, "hotel_stays")))


def late_arrivals(flight_legs: DataFrame, hotel_stays: DataFrame) -> DataFrame:
    """Service rows that landed one or more days after the travel date they describe."""
    def delays(df: DataFrame, source: str) -> DataFrame:
        d = parse_mdy("date")
        return df.where(d.isNotNull()).select(
            F.lit(source).alias("source"),
            F.datediff(F.to_date("received_at"), d).cast("int").alias("delay_days"))
    both = delays(flight_legs, "flight_legs").unionByName(delays(hotel_stays, "hotel_stays"))
    return both.where(F.col("delay_days") >= 1).groupBy("source", "delay_days").agg(
        F.count(F.lit(1)).alias("rows"))


def fare_anomalies(flights: DataFrame) -> DataFrame:
    """Flights priced above twice, or below half, the median of their route, type and airline.

    The exact median comes from Spark's ``percentile`` aggregate, which keeps a
    value-to-count map per group and merges it map-side, so a group holding a
    large share of the rows costs memory per distinct fare, not per row.
    """
    group = ["origin", "destination", "flight_type", "agency"]
    priced = flights.where(F.col("price").isNotNull())
    medians = priced.groupBy(*group).agg(
        F.percentile(F.col("price").cast("double"), 0.5).alias("__m"))
    medians = medians.select(*[F.col(c).alias(f"__g_{c}") for c in group],
                             F.col("__m").cast("decimal(13,3)").alias("median_price"))
    cond = [priced[c].eqNullSafe(medians[f"__g_{c}"]) for c in group]
    j = priced.join(medians, cond)
    flagged = j.where((F.col("price") > F.col("median_price") * 2)
                      | (F.col("price") < F.col("median_price") / 2))
    return flagged.select("id", *group, "price", "median_price")


def trip_event_timeline(rel: Relational) -> DataFrame:
    """Each trip's flights and stays in date order, flights first on a shared day."""
    events = (rel.flights.where(F.col("departure_date").isNotNull()).select(
        "travel_id", F.lit("flight").alias("event_type"), F.col("departure_date").alias("event_date"),
        F.lit(0).alias("__kind"))
        .unionByName(rel.hotels_stays.where(F.col("check_in").isNotNull()).select(
            "travel_id", F.lit("stay").alias("event_type"), F.col("check_in").alias("event_date"),
            F.lit(1).alias("__kind"))))
    seq = sequence_within(events, "travel_id", ascending("event_date", "__kind"), "seq",
                          "timeline")
    return seq.select("travel_id", "seq", "event_type", "event_date")


def unresolved_fact_rows(rel: Relational, wh: Warehouse) -> DataFrame:
    """Relational rows the fact tables drop, counted by the first reason that applies."""
    known = wh.users_dim.select(F.col("id").alias("__uid"), F.lit(True).alias("__known"))
    owners = rel.travels.join(known, rel.travels["user_id"] == known["__uid"], "left").select(
        F.col("id").alias("__trip"), F.coalesce("__known", F.lit(False)).alias("__owner_ok"))
    days = wh.time_dim.select(F.col("Full_date").alias("__day"), F.lit(True).alias("__in_cal"))

    def reasons(rows: DataFrame, date_col: str, fact: str, hotel: bool) -> DataFrame:
        r = rows.join(owners, rows["travel_id"] == owners["__trip"], "left")
        r = r.join(days, r[date_col] == days["__day"], "left")
        reason = F.when(~F.coalesce("__owner_ok", F.lit(False)), F.lit("unknown_owner"))
        if hotel:
            reason = reason.when(F.col("hotel_id").isNull(), F.lit("no_hotel"))
        reason = (reason.when(F.col(date_col).isNull(), F.lit("no_date"))
                  .when(F.col("__in_cal").isNull(), F.lit("outside_calendar")))
        return r.select(F.lit(fact).alias("fact"), reason.alias("reason")).where(
            F.col("reason").isNotNull())

    both = (reasons(rel.flights, "departure_date", "flights", False)
            .unionByName(reasons(rel.hotels_stays, "check_in", "stays", True)))
    return both.groupBy("fact", "reason").agg(F.count(F.lit(1)).alias("rows"))


# Independent formulations in DuckDB SQL over the raw feeds, used by tests.
_LEG_CONTENT_SQL = ", ".join(f'"{c}"' for c in LEG_CONTENT)

DATE_PARSE_AUDIT_SQL = "WITH " + RELATIONAL_CTES + """
SELECT 'flight_legs' AS source, "date" AS raw_text, st AS status, d AS parsed, count(*) AS rows
FROM fl_raw GROUP BY ALL
UNION ALL
SELECT 'hotel_stays', "date", st, d, count(*) FROM hs_raw GROUP BY ALL"""

DATE_BOUNDS_SQL = "WITH " + RELATIONAL_CTES + """
SELECT (SELECT min(d) FROM fl_raw) AS first_departure, (SELECT max(d) FROM fl_raw) AS last_departure,
       (SELECT min(d) FROM hs_raw) AS first_check_in, (SELECT max(d) FROM hs_raw) AS last_check_in"""

DENSE_SURROGATE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY travelCode NULLS FIRST, received_at NULLS FIRST, "date" NULLS FIRST,
         "from" NULLS FIRST, "to" NULLS FIRST, flightType NULLS FIRST, agency NULLS FIRST,
         price NULLS FIRST, "time" NULLS FIRST, distance NULLS FIRST, userCode NULLS FIRST) AS leg_sk,
       travelCode, userCode, "from", "to", flightType, price, "time", distance, agency, "date", received_at
FROM flight_legs"""

TRIP_OWNER_CONFLICTS_SQL = """
WITH e AS (SELECT travelCode, userCode, 0 AS src FROM flight_legs WHERE userCode IS NOT NULL
           UNION ALL SELECT travelCode, userCode, 1 FROM hotel_stays WHERE userCode IS NOT NULL)
SELECT travelCode,
       coalesce(list_sort(list(DISTINCT userCode) FILTER (WHERE src = 0)), []) AS flight_users,
       coalesce(list_sort(list(DISTINCT userCode) FILTER (WHERE src = 1)), []) AS stay_users,
       coalesce(min(userCode) FILTER (WHERE src = 0), min(userCode) FILTER (WHERE src = 1)) AS owner
FROM e GROUP BY travelCode HAVING count(DISTINCT userCode) >= 2"""

HOTEL_NAME_CONFLICTS_SQL = """
SELECT name, list_sort(list(DISTINCT place)) AS places, count(*) AS stays
FROM hotel_stays WHERE name IS NOT NULL AND place IS NOT NULL
GROUP BY name HAVING count(DISTINCT place) >= 2"""

STAY_TOTAL_MISMATCH_SQL = """
SELECT travelCode, name, place, days, CAST(total AS DECIMAL(12,2)) AS total,
       CAST(CAST(price AS DECIMAL(12,2)) * days AS DECIMAL(22,2)) AS expected_total, received_at
FROM hotel_stays
WHERE price IS NOT NULL AND days IS NOT NULL AND total IS NOT NULL
  AND CAST(total AS DECIMAL(12,2)) <> CAST(price AS DECIMAL(12,2)) * days"""

DUPLICATE_FLIGHT_LEGS_SQL = f"""
SELECT {_LEG_CONTENT_SQL}, count(*) AS copies, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM flight_legs GROUP BY ALL HAVING count(*) >= 2"""

DEDUPE_REDELIVERED_LEGS_SQL = f"""
SELECT {_LEG_CONTENT_SQL}, min(received_at) AS received_at FROM flight_legs GROUP BY ALL"""


def _profile_sql(table: str, columns: list[str]) -> str:
    repeated = f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) - count("{c}") AS nulls, count(DISTINCT "{c}") AS distinct_values,
       {repeated} AS repeated_rows FROM {table}""" for c in columns)


RAW_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, [f.name for f in s.fields]) for t, s in schemas.RAW.items())

LATE_ARRIVALS_SQL = "WITH " + RELATIONAL_CTES + """
SELECT source, delay_days, count(*) AS rows FROM (
  SELECT 'flight_legs' AS source, CAST(CAST(received_at AS DATE) - d AS INTEGER) AS delay_days FROM fl_raw WHERE d IS NOT NULL
  UNION ALL
  SELECT 'hotel_stays', CAST(CAST(received_at AS DATE) - d AS INTEGER) FROM hs_raw WHERE d IS NOT NULL)
WHERE delay_days >= 1 GROUP BY ALL"""

FARE_ANOMALIES_SQL = "WITH " + RELATIONAL_CTES + """,
m AS (SELECT origin, destination, flight_type, agency,
             CAST(median(CAST(price AS DOUBLE)) AS DECIMAL(13,3)) AS med
      FROM flights WHERE price IS NOT NULL GROUP BY ALL)
SELECT f.id, f.origin, f.destination, f.flight_type, f.agency, f.price, m.med AS median_price
FROM flights f JOIN m ON f.origin IS NOT DISTINCT FROM m.origin
  AND f.destination IS NOT DISTINCT FROM m.destination
  AND f.flight_type IS NOT DISTINCT FROM m.flight_type AND f.agency IS NOT DISTINCT FROM m.agency
WHERE f.price IS NOT NULL AND (f.price > 2 * m.med OR f.price < m.med / 2)"""

TRIP_EVENT_TIMELINE_SQL = "WITH " + RELATIONAL_CTES + """,
e AS (SELECT travel_id, 'flight' AS event_type, departure_date AS event_date, 0 AS k FROM flights
      WHERE departure_date IS NOT NULL
      UNION ALL SELECT travel_id, 'stay', check_in, 1 FROM hotels_stays WHERE check_in IS NOT NULL)
SELECT travel_id, CAST(row_number() OVER (PARTITION BY travel_id ORDER BY event_date, k) AS INTEGER) AS seq,
       event_type, event_date FROM e"""

UNRESOLVED_FACT_ROWS_SQL = warehouse_sql("""
, r AS (
  SELECT 'flights' AS fact,
         CASE WHEN u.id IS NULL THEN 'unknown_owner' WHEN f.departure_date IS NULL THEN 'no_date'
              WHEN c.Full_date IS NULL THEN 'outside_calendar' END AS reason
  FROM flights f LEFT JOIN travels t ON f.travel_id = t.id LEFT JOIN users_dim u ON t.user_id = u.id
  LEFT JOIN time_dim c ON f.departure_date = c.Full_date
  UNION ALL
  SELECT 'stays',
         CASE WHEN u.id IS NULL THEN 'unknown_owner' WHEN s.hotel_id IS NULL THEN 'no_hotel'
              WHEN s.check_in IS NULL THEN 'no_date' WHEN c.Full_date IS NULL THEN 'outside_calendar' END
  FROM hotels_stays s LEFT JOIN travels t ON s.travel_id = t.id LEFT JOIN users_dim u ON t.user_id = u.id
  LEFT JOIN time_dim c ON s.check_in = c.Full_date)
SELECT fact, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL""")


def booking_lead_time(flight_legs: DataFrame, band_days: int = 30) -> DataFrame:
    """Legs and average fare per flight type and booking lead time band.

    Lead time is the departure date minus the day the leg landed, in days;
    negative lead times are legs that landed after departure. Bands are
    ``band_days`` wide, labelled by their lower bound.
    """
    d = parse_mdy("date")
    rows = flight_legs.where(d.isNotNull()).select(
        "flightType", "price",
        F.datediff(d, F.to_date("received_at")).alias("lead"))
    band = (F.floor(F.col("lead") / band_days) * band_days).cast("int")
    return rows.groupBy(F.col("flightType").alias("flight_type"), band.alias("lead_days_from")).agg(
        F.count(F.lit(1)).alias("legs"), F.avg("price").alias("avg_price"))


BOOKING_LEAD_TIME_SQL = "WITH " + RELATIONAL_CTES + """
SELECT flightType AS flight_type, CAST(floor((d - CAST(received_at AS DATE)) / 30) * 30 AS INTEGER) AS lead_days_from,
       count(*) AS legs, avg(price) AS avg_price
FROM fl_raw WHERE d IS NOT NULL GROUP BY 1, 2"""
