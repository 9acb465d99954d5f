"""Business questions answered from the warehouse tables.

Every question aggregates the large fact tables first (with map-side partial
aggregation) and only then joins the small results to their dimensions, so no
join multiplies fact rows. Ranks are competition ranks: 1 + the number of rows
with a strictly larger value, so ties share a rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import key_to_date, key_year, key_yearmo
from skyledger.operators.ranking import competition_rank
from skyledger.plans.warehouse import Warehouse, warehouse_sql
from skyledger.session import materialize

def zero() -> F.Column:
    """Decimal zero for money sums over nothing."""
    return F.lit(0).cast("decimal(22,2)")


def _nz(c: str) -> F.Column:
    return F.coalesce(F.col(c), zero())


def _company_of(users: DataFrame) -> DataFrame:
    return users.select("Users_SK", "company")


def top_client(wh: Warehouse) -> DataFrame:
    """Companies ranked by flight spend and, separately, by hotel spend."""
    fl = wh.flights_facts.groupBy("Users_SK").agg(F.sum("price").alias("f"))
    st = wh.stays_facts.groupBy("Users_SK").agg(F.sum("total").alias("h"))
    per_user = (fl.select("Users_SK", "f", F.lit(None).cast("decimal(22,2)").alias("h"))
                .unionByName(st.select("Users_SK", F.lit(None).cast("decimal(22,2)").alias("f"), "h")))
    by_company = (per_user.join(_company_of(wh.users_dim), "Users_SK")
                  .groupBy("company")
                  .agg(F.coalesce(F.sum("f"), zero()).cast("decimal(22,2)").alias("flight_spend"),
                       F.coalesce(F.sum("h"), zero()).cast("decimal(22,2)").alias("hotel_spend")))
    # One row per company: written once, so both ranks read it instead of re-aggregating facts.
    by_company = materialize(by_company, "company-spend")
    ranked = competition_rank(by_company, "flight_spend", "flight_rank")
    ranked = competition_rank(ranked, "hotel_spend", "hotel_rank")
    return ranked.select("company", "flight_spend", "hotel_spend", "flight_rank", "hotel_rank")


def most_visited_city(wh: Warehouse) -> DataFrame:
    """Cities ranked by arriving flights, return legs included."""
    arrivals = wh.flights_facts.groupBy("Destination_SK").agg(F.count(F.lit(1)).alias("flights"))
    named = arrivals.join(wh.airports_dim, arrivals["Destination_SK"] == wh.airports_dim["Airport_SK"])
    ranked = competition_rank(named.select(F.col("airport").alias("city"), "flights"),
                              "flights", "rank")
    return ranked.select("city", "flights", "rank")


def busiest_quarter(wh: Warehouse) -> DataFrame:
    """Trips per year and quarter of their start day, ranked within the year."""
    snap = wh.travels_snap.select(key_to_date("Start_Date_key").alias("d"))
    per_q = (snap.groupBy(F.year("d").cast("int").alias("year"),
                          F.quarter("d").cast("int").alias("quarter"))
             .agg(F.count(F.lit(1)).alias("trips")))
    per_y = per_q.groupBy("year").agg(F.sum("trips").cast("long").alias("year_trips"))
    ranked = competition_rank(per_q.join(per_y, "year"), "trips", "rank", within=["year"])
    return ranked.select("year", "quarter", "trips", "year_trips", "rank")


def top_hotel_per_city(wh: Warehouse) -> DataFrame:
    """Hotels ranked by stays within their city and overall."""
    stays = wh.stays_facts.groupBy("hotel_SK").agg(F.count(F.lit(1)).alias("stays"))
    named = stays.join(wh.hotels_dim, stays["hotel_SK"] == wh.hotels_dim["Hotels_SK"]).select(
        F.col("hotels_id").alias("hotel_id"), F.col("Place").alias("city"),
        F.col("name_").alias("hotel"), "stays")
    # One row per hotel: written once, so both ranks read it instead of re-aggregating facts.
    named = materialize(named, "hotel-stays")
    ranked = competition_rank(named, "stays", "city_rank", within=["city"])
    ranked = competition_rank(ranked, "stays", "overall_rank")
    return ranked.select("hotel_id", "city", "hotel", "stays", "city_rank", "overall_rank")


def top_travellers(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k travellers with the most trips; ties broken by traveller id."""
    trips = wh.travels_snap.groupBy("Users_SK").agg(F.count(F.lit(1)).alias("trips"))
    named = trips.join(wh.users_dim, "Users_SK").select(
        F.col("id").alias("user_id"), "company", F.col("name_").alias("name"), "trips")
    return named.orderBy(F.col("trips").desc(), F.col("user_id").asc()).limit(k)


def stay_metrics(wh: Warehouse) -> DataFrame:
    """Per trip with stays: stays, nights and stay cost."""
    return wh.stays_facts.groupBy(F.col("travels_id").alias("travel_id")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.coalesce(F.sum("days_"), F.lit(0)).cast("long").alias("nights"),
        F.coalesce(F.sum("total"), zero()).alias("cost"))


def flight_metrics(wh: Warehouse) -> DataFrame:
    """Per trip with flights: flights, fare, hours and distance."""
    return wh.flights_facts.groupBy("travel_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("price"), zero()).alias("cost"),
        F.coalesce(F.sum("time_"), zero()).alias("hours"),
        F.coalesce(F.sum("distance"), zero()).alias("distance"))


def hotel_nights_by_month(wh: Warehouse) -> DataFrame:
    """Stays, nights and revenue per hotel and check-in month."""
    per = wh.stays_facts.groupBy("hotel_SK", key_yearmo("check_in").alias("yearmo")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.coalesce(F.sum("days_"), F.lit(0)).cast("long").alias("nights"),
        F.coalesce(F.sum("total"), zero()).alias("revenue"))
    h = wh.hotels_dim
    return per.join(h, per["hotel_SK"] == h["Hotels_SK"]).select(
        F.col("hotels_id").alias("hotel_id"), "yearmo", F.col("Place").alias("city"),
        F.col("name_").alias("hotel"), "stays", "nights", "revenue")


def _per_user_activity(wh: Warehouse) -> DataFrame:
    """Per Users_SK: trips, first and last day, flights, stays and both spends."""
    nulls = {"trips": "long", "first_day": "int", "last_day": "int", "flights": "long",
             "stays": "long", "f": "decimal(22,2)", "h": "decimal(22,2)"}

    def frame(df: DataFrame, **cols: F.Column) -> DataFrame:
        return df.select("Users_SK", *[
            (cols[c] if c in cols else F.lit(None)).cast(t).alias(c) for c, t in nulls.items()])

    snap = wh.travels_snap.groupBy("Users_SK").agg(
        F.count(F.lit(1)).alias("n"), F.min("Start_Date_key").alias("a"),
        F.max("End_Date_key").alias("b"))
    fl = wh.flights_facts.groupBy("Users_SK").agg(F.count(F.lit(1)).alias("n"),
                                                  F.sum("price").alias("s"))
    st = wh.stays_facts.groupBy("Users_SK").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum("total").alias("s"))
    stacked = (frame(snap, trips=F.col("n"), first_day=F.col("a"), last_day=F.col("b"))
               .unionByName(frame(fl, flights=F.col("n"), f=F.col("s")))
               .unionByName(frame(st, stays=F.col("n"), h=F.col("s"))))
    return stacked.groupBy("Users_SK").agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.coalesce(F.sum("flights"), F.lit(0)).cast("long").alias("flights"),
        F.coalesce(F.sum("stays"), F.lit(0)).cast("long").alias("stays"),
        F.coalesce(F.sum("f"), zero()).cast("decimal(22,2)").alias("flight_spend"),
        F.coalesce(F.sum("h"), zero()).cast("decimal(22,2)").alias("hotel_spend"))


def traveller_profile(wh: Warehouse) -> DataFrame:
    """Every traveller with trips, flights, stays, spend and first and last travel day."""
    act = _per_user_activity(wh)
    u = wh.users_dim
    j = u.join(act, "Users_SK", "left")
    return j.select(
        F.col("id").alias("user_id"), "company", F.col("name_").alias("name"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
        F.coalesce("stays", F.lit(0)).cast("long").alias("stays"),
        _nz("flight_spend").alias("flight_spend"), _nz("hotel_spend").alias("hotel_spend"),
        "first_day", "last_day")


def spend_by_age_band_gender(wh: Warehouse) -> DataFrame:
    """Travellers with a trip, their trips and spend, per gender and ten-year age band."""
    act = _per_user_activity(wh).where(F.col("trips") > 0)
    u = wh.users_dim.select("Users_SK", "gender",
                            (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"))
    return act.join(u, "Users_SK").groupBy("gender", "age_band").agg(
        F.count(F.lit(1)).alias("travellers"), F.sum("trips").cast("long").alias("trips"),
        F.coalesce(F.sum("flight_spend"), zero()).cast("decimal(22,2)").alias("flight_spend"),
        F.coalesce(F.sum("hotel_spend"), zero()).cast("decimal(22,2)").alias("hotel_spend"))


def weekday_weekend_departures(wh: Warehouse) -> DataFrame:
    """Flights and revenue per year, weekdays against weekends."""
    d = key_to_date("departure_date")
    kind = F.when(F.weekday(d) < 5, F.lit("Weekday")).otherwise(F.lit("Weekend"))
    return wh.flights_facts.groupBy(key_year("departure_date").alias("year"),
                                    kind.alias("day_kind")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("price").alias("revenue"))


def same_day_year_ago_comparison(wh: Warehouse) -> DataFrame:
    """Departures per calendar day against the same day a year earlier."""
    per_day = wh.flights_facts.groupBy("departure_date").agg(F.count(F.lit(1)).alias("n"))
    cal = wh.time_dim.select("Full_date", "Date_key", "Same_day_year_ago")
    now = per_day.select(F.col("departure_date").alias("__k1"), F.col("n").alias("flights"))
    ago = per_day.select(F.col("departure_date").alias("__k2"), F.col("n").alias("flights_year_ago"))
    out = (cal.join(now, cal["Date_key"] == now["__k1"], "left")
           .join(ago, F.col("__k2") == (F.year("Same_day_year_ago") * 10000
                                         + F.month("Same_day_year_ago") * 100
                                         + F.dayofmonth("Same_day_year_ago")), "left"))
    return out.select(F.col("Full_date").alias("full_date"),
                      F.col("Same_day_year_ago").alias("year_ago_date"),
                      F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
                      F.coalesce("flights_year_ago", F.lit(0)).cast("long").alias("flights_year_ago"))


def monthly_revenue(wh: Warehouse) -> DataFrame:
    """Flight and hotel revenue per calendar month, months without activity included."""
    fl = wh.flights_facts.groupBy(key_yearmo("departure_date").alias("yearmo")).agg(
        F.sum("price").alias("f"))
    st = wh.stays_facts.groupBy(key_yearmo("check_in").alias("yearmo")).agg(F.sum("total").alias("h"))
    months = wh.time_dim.select(F.col("Yearmo").alias("yearmo")).distinct()
    out = months.join(fl, "yearmo", "left").join(st, "yearmo", "left")
    f, h = _nz("f").cast("decimal(22,2)"), _nz("h").cast("decimal(22,2)")
    return out.select("yearmo", f.alias("flight_revenue"), h.alias("hotel_revenue"),
                      (f + h).cast("decimal(23,2)").alias("total_revenue"))


def city_arrivals_vs_stays(wh: Warehouse) -> DataFrame:
    """Per city: arriving flights against hotel stays there."""
    arr = wh.flights_facts.groupBy("Destination_SK").agg(F.count(F.lit(1)).alias("n"))
    arr = arr.join(wh.airports_dim, arr["Destination_SK"] == wh.airports_dim["Airport_SK"]).select(
        F.col("airport").alias("city"), F.col("n").alias("arrivals"), F.lit(0).cast("long").alias("stays"))
    st = wh.stays_facts.groupBy("hotel_SK").agg(F.count(F.lit(1)).alias("n"))
    st = st.join(wh.hotels_dim, st["hotel_SK"] == wh.hotels_dim["Hotels_SK"]).select(
        F.col("Place").alias("city"), F.lit(0).cast("long").alias("arrivals"), F.col("n").alias("stays"))
    per = (arr.unionByName(st).where(F.col("city").isNotNull()).groupBy("city")
           .agg(F.sum("arrivals").cast("long").alias("arrivals"),
                F.sum("stays").cast("long").alias("stays")))
    ratio = F.when(F.col("arrivals") > 0, 100.0 * F.col("stays") / F.col("arrivals"))
    return per.select("city", "arrivals", "stays", ratio.cast("double").alias("stays_per_100_arrivals"))


def weekly_departures(wh: Warehouse) -> DataFrame:
    """Flights and distinct travellers per Monday-based week."""
    d = key_to_date("departure_date")
    week = F.date_sub(d, F.weekday(d)).alias("week_begin_date")
    # Distinct travellers per week: de-duplicate (week, traveller) with map-side
    # combine first, then count, instead of collecting sets per week.
    pairs = wh.flights_facts.groupBy(week, "Users_SK").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("week_begin_date").agg(F.sum("n").cast("long").alias("flights"),
                                                F.count(F.lit(1)).alias("travellers"))


def fare_per_km_by_agency_type(wh: Warehouse) -> DataFrame:
    """Distance-weighted fare per kilometre for each airline and flight type."""
    f = wh.flights_facts.where(F.col("price").isNotNull() & (F.col("distance") > 0))
    per = f.groupBy("Agency_SK", "Flight_type_SK").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("price").alias("p"), F.sum("distance").alias("d"))
    per = per.join(wh.agency_dim.select("Agency_SK", "agency"), "Agency_SK")
    per = per.join(wh.flight_type_dim.select("Flight_type_SK", "flight_type"), "Flight_type_SK")
    return per.select("agency", "flight_type", "flights",
                      (F.col("p").cast("double") / F.col("d").cast("double")).alias("fare_per_km"))


def company_spend_by_year(wh: Warehouse) -> DataFrame:
    """Flight and hotel spend and counts per company and calendar year."""
    fl = wh.flights_facts.groupBy("Users_SK", key_year("departure_date").alias("year")).agg(
        F.sum("price").alias("fs"), F.count(F.lit(1)).alias("fn"))
    st = wh.stays_facts.groupBy("Users_SK", key_year("check_in").alias("year")).agg(
        F.sum("total").alias("hs"), F.count(F.lit(1)).alias("hn"))
    none_money = F.lit(None).cast("decimal(22,2)")
    none_n = F.lit(None).cast("long")
    stacked = (fl.select("Users_SK", "year", "fs", "fn", none_money.alias("hs"), none_n.alias("hn"))
               .unionByName(st.select("Users_SK", "year", none_money.alias("fs"), none_n.alias("fn"),
                                      "hs", "hn")))
    return (stacked.join(_company_of(wh.users_dim), "Users_SK").groupBy("company", "year").agg(
        F.coalesce(F.sum("fs"), zero()).cast("decimal(22,2)").alias("flight_spend"),
        F.coalesce(F.sum("fn"), F.lit(0)).cast("long").alias("flights"),
        F.coalesce(F.sum("hs"), zero()).cast("decimal(22,2)").alias("hotel_spend"),
        F.coalesce(F.sum("hn"), F.lit(0)).cast("long").alias("stays")))


def route_ranking(wh: Warehouse) -> DataFrame:
    """Directed routes ranked by flights, with revenue."""
    per = wh.flights_facts.groupBy("Origin_SK", "Destination_SK").agg(
        F.count(F.lit(1)).alias("flights"), F.coalesce(F.sum("price"), zero()).alias("revenue"))
    a = wh.airports_dim
    o = a.select(F.col("Airport_SK").alias("Origin_SK"), F.col("airport").alias("origin"))
    d = a.select(F.col("Airport_SK").alias("Destination_SK"), F.col("airport").alias("destination"))
    named = per.join(o, "Origin_SK").join(d, "Destination_SK")
    ranked = competition_rank(named.select("origin", "destination", "flights", "revenue"),
                              "flights", "rank")
    return ranked.select("origin", "destination", "flights", "revenue", "rank")


def airline_share(wh: Warehouse) -> DataFrame:
    """Each airline's flights and revenue with its shares of the totals."""
    per = wh.flights_facts.groupBy("Agency_SK").agg(F.count(F.lit(1)).alias("flights"),
                                                   F.sum("price").alias("revenue"))
    # The totals are sums over the per-airline rows: one small window, no second scan.
    everything = Window.partitionBy(F.lit(0))
    all_n = F.sum("flights").over(everything)
    all_p = F.sum("revenue").over(everything)
    rev_share = F.when(all_p != 0, F.coalesce(F.col("revenue"), zero()).cast("double")
                       / all_p.cast("double"))
    named = per.join(wh.agency_dim.select("Agency_SK", "agency"), "Agency_SK")
    return named.select("agency", "flights", "revenue",
                        (F.col("flights") / all_n).cast("double").alias("flight_share"),
                        rev_share.alias("revenue_share"))


def flight_type_mix_by_company(wh: Warehouse) -> DataFrame:
    """Share of each flight type in every company's flights."""
    per = wh.flights_facts.groupBy("Users_SK", "Flight_type_SK").agg(F.count(F.lit(1)).alias("n"))
    per = per.join(_company_of(wh.users_dim), "Users_SK").groupBy("company", "Flight_type_SK").agg(
        F.sum("n").cast("long").alias("flights"))
    per = per.join(wh.flight_type_dim.select("Flight_type_SK", "flight_type"), "Flight_type_SK")
    company_total = F.sum("flights").over(Window.partitionBy("company"))
    return per.select("company", "flight_type", "flights",
                      (F.col("flights") / company_total).cast("double").alias("share"))


def trip_length_distribution(wh: Warehouse) -> DataFrame:
    """Trips per number of calendar days from first to last event."""
    span = F.datediff(key_to_date("End_Date_key"), key_to_date("Start_Date_key")).cast("int")
    return wh.travels_snap.groupBy(span.alias("span_days")).agg(F.count(F.lit(1)).alias("trips"))



def route_monthly_load(wh: Warehouse) -> DataFrame:
    """Flights, distinct travellers and revenue per directed route and departure month."""
    per_user = wh.flights_facts.groupBy(
        "Origin_SK", "Destination_SK", key_yearmo("departure_date").alias("yearmo"), "Users_SK").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"))
    per = per_user.groupBy("Origin_SK", "Destination_SK", "yearmo").agg(
        F.sum("n").cast("long").alias("flights"), F.count(F.lit(1)).alias("travellers"),
        F.coalesce(F.sum("p"), zero()).cast("decimal(22,2)").alias("revenue"))
    a = wh.airports_dim
    o = a.select(F.col("Airport_SK").alias("Origin_SK"), F.col("airport").alias("origin"))
    d = a.select(F.col("Airport_SK").alias("Destination_SK"), F.col("airport").alias("destination"))
    return per.join(o, "Origin_SK").join(d, "Destination_SK").select(
        "origin", "destination", "yearmo", "flights", "travellers", "revenue")


def repeat_travellers_by_company(wh: Warehouse) -> DataFrame:
    """Per company: travellers with a trip, those with two or more, and their share."""
    trips = wh.travels_snap.groupBy("Users_SK").agg(F.count(F.lit(1)).alias("trips"))
    per = trips.join(_company_of(wh.users_dim), "Users_SK").groupBy("company").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.count(F.when(F.col("trips") >= 2, F.lit(1))).alias("repeat_travellers"))
    return per.select("company", "travellers", "repeat_travellers",
                      (F.col("repeat_travellers") / F.col("travellers")).cast("double")
                      .alias("repeat_share"))


# Independent formulations in DuckDB SQL over the raw feeds, used by tests.

TOP_CLIENT_SQL = warehouse_sql("""
, fs AS (SELECT u.company, sum(f.price) AS s FROM flights_facts f JOIN users_dim u USING (Users_SK) GROUP BY u.company),
  hs AS (SELECT u.company, sum(s.total) AS s FROM stays_facts s JOIN users_dim u USING (Users_SK) GROUP BY u.company),
  c AS (SELECT coalesce(fs.company, hs.company) AS company,
               CAST(coalesce(fs.s, 0) AS DECIMAL(22,2)) AS flight_spend,
               CAST(coalesce(hs.s, 0) AS DECIMAL(22,2)) AS hotel_spend
        FROM fs FULL JOIN hs ON fs.company IS NOT DISTINCT FROM hs.company)
SELECT company, flight_spend, hotel_spend,
       CAST(rank() OVER (ORDER BY flight_spend DESC) AS INTEGER) AS flight_rank,
       CAST(rank() OVER (ORDER BY hotel_spend DESC) AS INTEGER) AS hotel_rank
FROM c""")

MOST_VISITED_CITY_SQL = warehouse_sql("""
, c AS (SELECT a.airport AS city, count(*) AS flights FROM flights_facts f
        JOIN airports_dim a ON f.Destination_SK = a.Airport_SK GROUP BY a.airport)
SELECT city, flights, CAST(rank() OVER (ORDER BY flights DESC) AS INTEGER) AS rank FROM c""")

BUSIEST_QUARTER_SQL = warehouse_sql("""
, q AS (SELECT t.Year_ AS year, t.Quarter_ AS quarter, count(*) AS trips
        FROM travels_snap s JOIN time_dim t ON s.Start_Date_key = t.Date_key GROUP BY 1, 2)
SELECT year, quarter, trips, CAST(sum(trips) OVER (PARTITION BY year) AS BIGINT) AS year_trips,
       CAST(rank() OVER (PARTITION BY year ORDER BY trips DESC) AS INTEGER) AS rank FROM q""")

TOP_HOTEL_PER_CITY_SQL = warehouse_sql("""
, h AS (SELECT d.hotels_id AS hotel_id, d.Place AS city, d.name_ AS hotel, count(*) AS stays
        FROM stays_facts s JOIN hotels_dim d ON s.hotel_SK = d.Hotels_SK GROUP BY 1, 2, 3)
SELECT hotel_id, city, hotel, stays,
       CAST(rank() OVER (PARTITION BY city ORDER BY stays DESC) AS INTEGER) AS city_rank,
       CAST(rank() OVER (ORDER BY stays DESC) AS INTEGER) AS overall_rank FROM h""")

TOP_TRAVELLERS_SQL = warehouse_sql("""
SELECT u.id AS user_id, u.company, u.name_ AS name, count(*) AS trips
FROM travels_snap s JOIN users_dim u USING (Users_SK)
GROUP BY u.id, u.company, u.name_ ORDER BY trips DESC, user_id LIMIT 10""")

STAY_METRICS_SQL = warehouse_sql("""
SELECT travels_id AS travel_id, count(*) AS stays, CAST(coalesce(sum(days_), 0) AS BIGINT) AS nights,
       CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS cost
FROM stays_facts GROUP BY travels_id""")

FLIGHT_METRICS_SQL = warehouse_sql("""
SELECT travel_id, count(*) AS flights, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS cost,
       CAST(coalesce(sum(time_), 0) AS DECIMAL(22,2)) AS hours,
       CAST(coalesce(sum(distance), 0) AS DECIMAL(22,2)) AS distance
FROM flights_facts GROUP BY travel_id""")

HOTEL_NIGHTS_BY_MONTH_SQL = warehouse_sql("""
SELECT h.hotels_id AS hotel_id, t.Yearmo AS yearmo, h.Place AS city, h.name_ AS hotel,
       count(*) AS stays, CAST(coalesce(sum(s.days_), 0) AS BIGINT) AS nights,
       CAST(coalesce(sum(s.total), 0) AS DECIMAL(22,2)) AS revenue
FROM stays_facts s JOIN hotels_dim h ON s.hotel_SK = h.Hotels_SK
JOIN time_dim t ON s.check_in = t.Date_key GROUP BY 1, 2, 3, 4""")

TRAVELLER_PROFILE_SQL = warehouse_sql("""
, tr AS (SELECT Users_SK, count(*) AS n, min(Start_Date_key) AS a, max(End_Date_key) AS b FROM travels_snap GROUP BY 1),
  fl AS (SELECT Users_SK, count(*) AS n, sum(price) AS s FROM flights_facts GROUP BY 1),
  st AS (SELECT Users_SK, count(*) AS n, sum(total) AS s FROM stays_facts GROUP BY 1)
SELECT u.id AS user_id, u.company, u.name_ AS name, coalesce(tr.n, 0) AS trips,
       coalesce(fl.n, 0) AS flights, coalesce(st.n, 0) AS stays,
       CAST(coalesce(fl.s, 0) AS DECIMAL(22,2)) AS flight_spend,
       CAST(coalesce(st.s, 0) AS DECIMAL(22,2)) AS hotel_spend,
       tr.a AS first_day, tr.b AS last_day
FROM users_dim u LEFT JOIN tr USING (Users_SK) LEFT JOIN fl USING (Users_SK)
LEFT JOIN st USING (Users_SK)""")

WEEKDAY_WEEKEND_DEPARTURES_SQL = warehouse_sql("""
SELECT t.Year_ AS year, t.Weekday_flag AS day_kind, count(*) AS flights,
       CAST(sum(f.price) AS DECIMAL(22,2)) AS revenue
FROM flights_facts f JOIN time_dim t ON f.departure_date = t.Date_key GROUP BY 1, 2""")

SAME_DAY_YEAR_AGO_COMPARISON_SQL = warehouse_sql("""
, n AS (SELECT departure_date AS k, count(*) AS c FROM flights_facts GROUP BY 1)
SELECT t.Full_date AS full_date, t.Same_day_year_ago AS year_ago_date,
       coalesce(a.c, 0) AS flights, coalesce(b.c, 0) AS flights_year_ago
FROM time_dim t LEFT JOIN n a ON a.k = t.Date_key
LEFT JOIN n b ON b.k = CAST(year(t.Same_day_year_ago) * 10000 + month(t.Same_day_year_ago) * 100
                            + day(t.Same_day_year_ago) AS INTEGER)""")

MONTHLY_REVENUE_SQL = warehouse_sql("""
, m AS (SELECT DISTINCT Yearmo FROM time_dim),
  f AS (SELECT t.Yearmo, sum(price) AS s FROM flights_facts x JOIN time_dim t ON x.departure_date = t.Date_key GROUP BY 1),
  h AS (SELECT t.Yearmo, sum(total) AS s FROM stays_facts x JOIN time_dim t ON x.check_in = t.Date_key GROUP BY 1)
SELECT m.Yearmo AS yearmo, CAST(coalesce(f.s, 0) AS DECIMAL(22,2)) AS flight_revenue,
       CAST(coalesce(h.s, 0) AS DECIMAL(22,2)) AS hotel_revenue,
       CAST(coalesce(f.s, 0) + coalesce(h.s, 0) AS DECIMAL(23,2)) AS total_revenue
FROM m LEFT JOIN f USING (Yearmo) LEFT JOIN h USING (Yearmo)""")

CITY_ARRIVALS_VS_STAYS_SQL = warehouse_sql("""
, a AS (SELECT d.airport AS city, count(*) AS n FROM flights_facts f JOIN airports_dim d
        ON f.Destination_SK = d.Airport_SK WHERE d.airport IS NOT NULL GROUP BY 1),
  s AS (SELECT h.Place AS city, count(*) AS n FROM stays_facts s JOIN hotels_dim h
        ON s.hotel_SK = h.Hotels_SK WHERE h.Place IS NOT NULL GROUP BY 1)
SELECT coalesce(a.city, s.city) AS city, coalesce(a.n, 0) AS arrivals, coalesce(s.n, 0) AS stays,
       CASE WHEN coalesce(a.n, 0) > 0 THEN 100.0 * coalesce(s.n, 0) / a.n END AS stays_per_100_arrivals
FROM a FULL JOIN s ON a.city = s.city""")

WEEKLY_DEPARTURES_SQL = warehouse_sql("""
SELECT t.Week_begin_date AS week_begin_date, count(*) AS flights,
       count(DISTINCT f.Users_SK) AS travellers
FROM flights_facts f JOIN time_dim t ON f.departure_date = t.Date_key GROUP BY 1""")

SPEND_BY_AGE_BAND_GENDER_SQL = warehouse_sql("""
, tr AS (SELECT Users_SK, count(*) AS n FROM travels_snap GROUP BY 1),
  fl AS (SELECT Users_SK, sum(price) AS s FROM flights_facts GROUP BY 1),
  st AS (SELECT Users_SK, sum(total) AS s FROM stays_facts GROUP BY 1)
SELECT u.gender, CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, count(*) AS travellers,
       CAST(sum(tr.n) AS BIGINT) AS trips, CAST(coalesce(sum(fl.s), 0) AS DECIMAL(22,2)) AS flight_spend,
       CAST(coalesce(sum(st.s), 0) AS DECIMAL(22,2)) AS hotel_spend
FROM users_dim u JOIN tr USING (Users_SK) LEFT JOIN fl USING (Users_SK) LEFT JOIN st USING (Users_SK)
GROUP BY 1, 2""")

FARE_PER_KM_BY_AGENCY_TYPE_SQL = warehouse_sql("""
SELECT a.agency, t.flight_type, count(*) AS flights,
       CAST(sum(f.price) AS DOUBLE) / CAST(sum(f.distance) AS DOUBLE) AS fare_per_km
FROM flights_facts f JOIN agency_dim a USING (Agency_SK) JOIN flight_type_dim t USING (Flight_type_SK)
WHERE f.price IS NOT NULL AND f.distance > 0 GROUP BY 1, 2""")

COMPANY_SPEND_BY_YEAR_SQL = warehouse_sql("""
, f AS (SELECT u.company, t.Year_ AS year, sum(x.price) AS s, count(*) AS n FROM flights_facts x
        JOIN users_dim u USING (Users_SK) JOIN time_dim t ON x.departure_date = t.Date_key GROUP BY 1, 2),
  h AS (SELECT u.company, t.Year_ AS year, sum(x.total) AS s, count(*) AS n FROM stays_facts x
        JOIN users_dim u USING (Users_SK) JOIN time_dim t ON x.check_in = t.Date_key GROUP BY 1, 2)
SELECT coalesce(f.company, h.company) AS company, coalesce(f.year, h.year) AS year,
       CAST(coalesce(f.s, 0) AS DECIMAL(22,2)) AS flight_spend, coalesce(f.n, 0) AS flights,
       CAST(coalesce(h.s, 0) AS DECIMAL(22,2)) AS hotel_spend, coalesce(h.n, 0) AS stays
FROM f FULL JOIN h ON f.company IS NOT DISTINCT FROM h.company AND f.year = h.year""")

ROUTE_RANKING_SQL = warehouse_sql("""
, r AS (SELECT o.airport AS origin, d.airport AS destination, count(*) AS flights,
               CAST(coalesce(sum(f.price), 0) AS DECIMAL(22,2)) AS revenue
        FROM flights_facts f JOIN airports_dim o ON f.Origin_SK = o.Airport_SK
        JOIN airports_dim d ON f.Destination_SK = d.Airport_SK GROUP BY 1, 2)
SELECT origin, destination, flights, revenue,
       CAST(rank() OVER (ORDER BY flights DESC) AS INTEGER) AS rank FROM r""")

AIRLINE_SHARE_SQL = warehouse_sql("""
, a AS (SELECT g.agency, count(*) AS flights, sum(f.price) AS revenue
        FROM flights_facts f JOIN agency_dim g USING (Agency_SK) GROUP BY 1)
SELECT agency, flights, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       flights / sum(flights) OVER () AS flight_share,
       CASE WHEN sum(revenue) OVER () <> 0
            THEN CAST(coalesce(revenue, 0) AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS revenue_share
FROM a""")

FLIGHT_TYPE_MIX_BY_COMPANY_SQL = warehouse_sql("""
, c AS (SELECT u.company, t.flight_type, count(*) AS flights FROM flights_facts f
        JOIN users_dim u USING (Users_SK) JOIN flight_type_dim t USING (Flight_type_SK) GROUP BY 1, 2)
SELECT company, flight_type, flights, flights / sum(flights) OVER (PARTITION BY company) AS share
FROM c""")

TRIP_LENGTH_DISTRIBUTION_SQL = warehouse_sql("""
SELECT CAST(datediff('day', strptime(CAST(Start_Date_key AS VARCHAR), '%Y%m%d'),
                     strptime(CAST(End_Date_key AS VARCHAR), '%Y%m%d')) AS INTEGER) AS span_days,
       count(*) AS trips
FROM travels_snap GROUP BY 1""")

ROUTE_MONTHLY_LOAD_SQL = warehouse_sql("""
SELECT o.airport AS origin, d.airport AS destination, CAST(f.departure_date / 100 AS INTEGER) AS yearmo,
       count(*) AS flights, count(DISTINCT f.Users_SK) AS travellers,
       CAST(coalesce(sum(f.price), 0) AS DECIMAL(22,2)) AS revenue
FROM flights_facts f JOIN airports_dim o ON f.Origin_SK = o.Airport_SK
JOIN airports_dim d ON f.Destination_SK = d.Airport_SK GROUP BY 1, 2, 3""")

REPEAT_TRAVELLERS_BY_COMPANY_SQL = warehouse_sql("""
, t AS (SELECT Users_SK, count(*) AS trips FROM travels_snap GROUP BY 1)
SELECT u.company, count(*) AS travellers, count(*) FILTER (WHERE t.trips >= 2) AS repeat_travellers,
       (count(*) FILTER (WHERE t.trips >= 2)) / count(*) AS repeat_share
FROM t JOIN users_dim u USING (Users_SK) GROUP BY u.company""")
