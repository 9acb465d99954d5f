"""Overlapping trips and retention over trips made up for the tests."""

import random
from collections import Counter
from types import SimpleNamespace

from skyledger.plans.trips import overlapping_trips, traveller_retention


def warehouse_of(spark, trips):
    """``trips`` are (trip, owner's key, start, end); an owner's id is 100 times the key."""
    owners = sorted({t[1] for t in trips})
    return SimpleNamespace(
        travels_snap=spark.createDataFrame(trips, "Travels_ID long, Users_SK long, Start_Date_key int, End_Date_key int"),
        users_dim=spark.createDataFrame([(100 * u, u) for u in owners], "id long, Users_SK long"))


def test_overlaps_equal_every_pair_compared(spark):
    rng = random.Random(2)
    trips = []
    for i in range(900):
        owner = 1 if i % 3 == 0 else rng.randint(2, 60)  # one traveller has a third of all trips
        start = rng.randint(1, 28)
        month = 20230100 + 100 * rng.randint(0, 11)
        trips.append((i, owner, month + start, month + min(28, start + rng.choice([0, 0, 1, 5]))))
    got = {r.Travels_ID: r for r in overlapping_trips(warehouse_of(spark, trips)).collect()}
    expected = Counter()
    for a in trips:
        expected[a[0]] = sum(a[1] == b[1] and a[0] != b[0] and a[2] <= b[3] and b[2] <= a[3] for b in trips)
    assert {k: r.overlaps for k, r in got.items()} == {k: n for k, n in expected.items() if n}
    assert all((r.user_id, r.Start_Date_key, r.End_Date_key) == (100 * trips[k][1], *trips[k][2:]) for k, r in got.items())


def test_trips_that_touch_on_one_day_overlap(spark):
    wh = warehouse_of(spark, [(1, 1, 20230101, 20230105), (2, 1, 20230105, 20230107), (3, 1, 20230108, 20230108),
                              (4, 2, 20230101, 20230131)])
    assert sorted((r.Travels_ID, r.overlaps) for r in overlapping_trips(wh).collect()) == [(1, 1), (2, 1)]


def test_retention_of_a_worked_example(spark):
    wh = warehouse_of(spark, [
        (1, 1, 20221115, 20221120), (2, 1, 20221201, 20221202), (3, 1, 20230310, 20230311),  # began in Q4 2022
        (4, 2, 20221001, 20221001), (5, 2, 20231231, 20240102),
        (6, 3, 20230401, 20230401)])  # began in Q2 2023
    got = sorted(tuple(r) for r in traveller_retention(wh).collect())
    assert got == [(2022, 4, 0, 2, 1.0), (2022, 4, 1, 1, 0.5), (2022, 4, 4, 1, 0.5), (2023, 2, 0, 1, 1.0)]


def test_no_trips(spark):
    wh = warehouse_of(spark, [(1, 1, 20230101, 20230101)])
    empty = SimpleNamespace(travels_snap=wh.travels_snap.limit(0), users_dim=wh.users_dim)
    assert overlapping_trips(empty).count() == 0 and traveller_retention(empty).count() == 0
