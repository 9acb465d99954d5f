"""Invoices, fare index and nights without a hotel over made-up rows."""

import datetime as dt

import pytest
from hand_fixture import hand_feeds
from pyspark.sql import functions as F
from skyledger.plans.billing import write_invoices
from skyledger.plans.fares import fare_index
from skyledger.plans.normalize import norm_travels, norm_users
from skyledger.plans.rooms import nights_without_hotel
from skyledger.testing.compare import normalise

FLIGHT = "travel_id long, origin string, destination string, flight_type string, agency string, departure_date date, price int"


def test_later_deliveries_change_no_invoice(spark, tmp_path):
    raw = hand_feeds(spark)
    again = [df.unionByName(df.withColumn("received_at", F.expr("received_at + INTERVAL 40 DAYS")))
             for df in (raw.flight_legs, raw.hotel_stays)]
    results = []
    for i, feeds in enumerate(((raw.flight_legs, raw.hotel_stays), again)):
        travels, users = norm_travels(*feeds), norm_users(raw.travellers)
        lines = write_invoices(*feeds, travels, users, str(tmp_path / str(i)))
        totals = spark.read.parquet(str(tmp_path / str(i) / "invoice_totals"))
        assert totals.agg(F.sum("amount")).first()[0] == lines.agg(F.sum("amount")).first()[0]
        unbilled = spark.read.parquet(str(tmp_path / str(i) / "unbilled"))
        results.append([normalise(map(tuple, df.collect())) for df in (lines, totals, unbilled)])
    assert results[0] == results[1] and results[0][0]


def test_index_ignores_what_is_flown_and_follows_fares(spark):
    def rows(quarter_month, cheap, dear, fares):
        day = dt.date(2022, quarter_month, 5)
        return ([(1, "A", "B", "economy", None, day, fares[0])] * cheap + [(1, "A", "C", "economy", "X", day, fares[1])] * dear)

    flights = spark.createDataFrame(rows(1, 5, 1, (100, 400)) + rows(4, 1, 7, (100, 400)) + rows(10, 2, 2, (110, 440)), FLIGHT)
    got = sorted(tuple(r) for r in fare_index(flights).collect())
    assert [r[:3] for r in got] == [(2022, 1, 0), (2022, 2, 2), (2022, 4, 2)]
    assert [r[3] for r in got] == pytest.approx([100, 100, 110])
    assert fare_index(flights.limit(0)).count() == 0


def test_nights_of_a_worked_example(spark):
    d = dt.date
    flights = spark.createDataFrame([
        (1, "A", "B", None, None, d(2022, 1, 1), 1), (1, "B", "C", None, None, d(2022, 1, 1), 1),  # ends the day in C
        (1, "C", "A", None, None, d(2022, 1, 4), 1),
        (2, "A", "C", None, None, d(2022, 1, 2), 1), (2, "C", "A", None, None, d(2022, 1, 3), 1)], FLIGHT)
    stays = spark.createDataFrame([(1, d(2022, 1, 2), 1), (2, d(2022, 1, 1), 1), (2, None, 3), (1, d(2022, 1, 9), 10**9)],
                                  "travel_id long, check_in date, days_ int")
    got = {(r.city, r.night): (r.trips, r.without_hotel) for r in nights_without_hotel(flights, stays).collect()}
    assert got == {("C", d(2022, 1, 1)): (1, 1), ("C", d(2022, 1, 2)): (2, 1), ("C", d(2022, 1, 3)): (1, 1)}
    assert nights_without_hotel(flights.limit(0), stays).count() == 0
