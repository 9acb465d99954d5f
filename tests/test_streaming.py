"""Streaming jobs over landing folders that the tests fill file by file."""

import datetime as dt
import os
import tempfile

import pytest
from hand_fixture import ARRIVED, FLIGHTS, STAYS, TRAVELLERS
from skyledger import schemas
from skyledger.plans import quality
from skyledger.plans.normalize import flight_rows
from skyledger.streaming import aggregates, dedupe
from skyledger.testing.compare import normalise

DAY = dt.timedelta(days=1)


def legs_batches():
    """Three arrival batches of made-up legs: re-deliveries, exact copies and a malformed date."""
    first = [r + (ARRIVED,) for r in FLIGHTS]
    second = [FLIGHTS[0] + (ARRIVED + 5 * DAY,), FLIGHTS[1] + (ARRIVED + 6 * DAY,),
              FLIGHTS[1] + (ARRIVED + 6 * DAY,),
              (15, 3, "East", "North", "business", 400.0, 2.0, 800.0, "AirB", "31/12/2020",
               ARRIVED + 6 * DAY),
              (15, 3, "East", "West", None, None, None, None, None, None, ARRIVED + 7 * DAY)]
    third = [FLIGHTS[2] + (ARRIVED + 20 * DAY,),
             (16, 1, "West", "East", "economic", 120.0, 1.0, 300.0, "AirA", "1/5/2020",
              ARRIVED + 21 * DAY)]
    return [first, second, third]


def land(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/period={i:04d}")


def all_legs(spark):
    return spark.createDataFrame([r for b in legs_batches() for r in b], schemas.FLIGHT_LEGS)


def test_dedupe_stream_equals_batch_dedupe(spark):
    landing, target = tempfile.mkdtemp(), tempfile.mkdtemp()
    land(spark, landing, legs_batches(), schemas.FLIGHT_LEGS)
    got = normalise(tuple(r) for r in dedupe.dedupe_stream(spark, landing, target).collect())
    want = normalise(tuple(r) for r in quality.dedupe_redelivered_legs(all_legs(spark)).collect())
    assert got == want


def test_running_counts(spark):
    landing = tempfile.mkdtemp()
    land(spark, landing, legs_batches(), schemas.FLIGHT_LEGS)
    got = {r.destination: r.flights for r in
           aggregates.destination_counts(spark, landing, tempfile.mkdtemp()).collect()}
    rows = [r for b in legs_batches() for r in b if r[9] != "31/12/2020"]
    want = {}
    for r in rows:
        want[r[3]] = want.get(r[3], 0) + 1
    assert got == want
    daily = aggregates.daily_airline_revenue(spark, landing, tempfile.mkdtemp()).collect()
    assert sum(r.legs for r in daily) == sum(1 for r in rows if r[9] is not None)


def test_dedupe_stream_skips_files_without_rows(spark):
    landing = tempfile.mkdtemp()
    first, second, _ = legs_batches()
    land(spark, landing, [first, [], second], schemas.FLIGHT_LEGS)
    got = normalise(tuple(r) for r in dedupe.dedupe_stream(spark, landing, tempfile.mkdtemp()).collect())
    both = spark.createDataFrame(first + second, schemas.FLIGHT_LEGS)
    assert got == normalise(tuple(r) for r in quality.dedupe_redelivered_legs(both).collect())


def stay_batches():
    return [[r + (ARRIVED,) for r in STAYS[:2]], [r + (ARRIVED + DAY,) for r in STAYS[2:]]]


def test_only_legs_that_land_long_after_departure_are_late(spark):
    """Made-up legs: departure day, days after the first arrival at which they land."""
    def leg(day, landed):
        return (1, 1, "East", "North", "economic", 1.0, 1.0, 1.0, "AirA", day, ARRIVED + landed * DAY)

    future = (ARRIVED + 300 * DAY).strftime("%-m/%-d/%Y")
    past = (ARRIVED - 60 * DAY).strftime("%-m/%-d/%Y")
    soon = (ARRIVED + 5 * DAY).strftime("%-m/%-d/%Y")
    landing = tempfile.mkdtemp()
    land(spark, landing, [[leg(future, 0)], [leg(past, 1), leg(soon, 2)]], schemas.FLIGHT_LEGS)
    rows = aggregates.late_legs_watermark(spark, landing, tempfile.mkdtemp()).collect()
    assert sorted((r.departure_date, r.legs, r.late_legs) for r in rows) == [
        ((ARRIVED - 60 * DAY).date(), 0, 1), ((ARRIVED + 5 * DAY).date(), 1, 0), ((ARRIVED + 300 * DAY).date(), 1, 0)]


def test_late_legs_read_each_landed_batch_once(spark, monkeypatch):
    """Everything a batch appends is drawn from the written copy of its dated legs."""
    landing, files, append = tempfile.mkdtemp(), [], aggregates.Build.append
    land(spark, landing, legs_batches(), schemas.FLIGHT_LEGS)

    def seen(self, layer, name, make):
        files.append(make().inputFiles())
        return append(self, layer, name, make)

    monkeypatch.setattr(aggregates.Build, "append", seen)
    aggregates.late_legs_watermark(spark, landing, tempfile.mkdtemp())
    assert len(files) == 6 and not any(landing in f for found in files for f in found)
    assert any(files)


def test_running_totals_keep_no_state_but_their_table(spark):
    """State is kept in as many parts as a shuffle has, and each batch opens and writes all of them."""
    landing, target = tempfile.mkdtemp(), tempfile.mkdtemp()
    land(spark, landing, legs_batches(), schemas.FLIGHT_LEGS)
    aggregates.destination_counts(spark, landing, target)
    aggregates.daily_airline_revenue(spark, landing, target)
    for name in ("destinations", "daily-airline"):
        assert "offsets" in os.listdir(f"{target}/_checkpoints/{name}")
        assert "state" not in os.listdir(f"{target}/_checkpoints/{name}")


def test_only_legs_that_share_a_hash_are_gathered(spark):
    """Made-up legs; the third and fourth have the same hash, as it skips nulls, but are not the same."""
    def leg(start, end, day):
        return (1, 1, start, end, "economic", 1.0, 1.0, 1.0, "AirA", "1/5/2020", ARRIVED + day * DAY)

    rows = [leg("East", "North", 2), leg("East", "North", 1), leg("West", None, 1), leg(None, "West", 1), leg("South", "East", 3)]
    legs, seen = (spark.createDataFrame(r, schemas.FLIGHT_LEGS) for r in (rows, [leg("South", "East", 0)]))
    found = dedupe.first_copies(legs, seen)
    assert normalise(tuple(r) for r in found.collect()) == normalise(rows[1:4])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Aggregate"):]
