"""Load rules on the hand-made data set, with results worked out by hand."""

from decimal import Decimal as D

import pytest

from hand_fixture import hand_feeds
from skyledger.plans import questions
from skyledger.plans.normalize import normalize
from skyledger.plans.warehouse import build_warehouse


@pytest.fixture(scope="module")
def rel(spark):
    return normalize(hand_feeds(spark))


@pytest.fixture(scope="module")
def wh(rel):
    return build_warehouse(rel)


def snap_rows(df):
    return sorted(tuple(r)[:-1] for r in df.orderBy("Travels_ID").collect())


def test_relational_counts(rel):
    assert rel.users.count() == 4
    assert rel.hotels.count() == 3
    assert rel.travels.count() == 5
    assert rel.flights.count() == 5
    assert rel.hotels_stays.count() == 4
    assert rel.quarantine.count() == 0


def test_flight_owner_beats_stay_owner(rel):
    owners = {r.id: r.user_id for r in rel.travels.collect()}
    assert owners == {10: 0, 11: 1, 12: 2, 13: 2, 14: 9}


def test_unpadded_leap_day_parses(rel):
    dates = {str(r.departure_date) for r in rel.flights.where("travel_id = 11").collect()}
    assert dates == {"2020-02-29"}


def test_dimensions(wh):
    assert sorted((r.airport, r.Airport_SK) for r in wh.airports_dim.collect()) == [
        ("East", 1), ("North", 2), ("South", 3)]
    agencies = sorted(((r.agency or ""), r.Agency_SK) for r in wh.agency_dim.collect())
    assert agencies == [("", 1), ("AirA", 2), ("AirB", 3)]
    assert wh.time_dim.count() == 35
    assert [r.Users_SK for r in wh.users_dim.orderBy("id").collect()] == [1, 2, 3, 4]


def test_facts_drop_unknown_owner_and_out_of_calendar(wh):
    assert wh.flights_facts.count() == 4
    assert wh.stays_facts.count() == 3
    assert sorted(r.Flights_SK for r in wh.flights_facts.collect()) == [1, 2, 3, 4]


def test_snapshot_default(wh):
    assert snap_rows(wh.travels_snap) == [
        (10, 1, 20200227, 20200302, 1, 4, D("200.00"), D("210.00"), D("3.00"), D("1200.00"), 2),
        (11, 2, 20200229, 20200301, 1, 2, D("160.00"), D("300.00"), D("2.00"), D("800.00"), 1),
        (12, 3, 20200401, 20200401, 0, 0, D("0.00"), D("250.00"), D("1.00"), D("400.00"), 1),
    ]


def test_snapshot_keeps_flightless_trip(rel):
    wh = build_warehouse(rel, keep_flightless=True)
    rows = snap_rows(wh.travels_snap)
    assert rows[-1] == (13, 3, 20200310, 20200310, 1, 1, D("70.00"), D("0.00"), D("0.00"),
                        D("0.00"), 0)


def test_snapshot_calendar_over_all_sources(rel):
    wh = build_warehouse(rel, calendar_bounds="all")
    trip12 = [r for r in snap_rows(wh.travels_snap) if r[0] == 12]
    assert trip12 == [(12, 3, 20200401, 20200402, 1, 3, D("240.00"), D("250.00"), D("1.00"),
                       D("400.00"), 1)]


def test_questions(wh):
    q1 = {r.company: (r.flight_spend, r.hotel_spend) for r in questions.top_client(wh).collect()}
    assert q1 == {"Alpha": (D("510.00"), D("360.00")), "Beta": (D("250.00"), D("70.00"))}
    q2 = {r.city: (r.flights, r.rank) for r in questions.most_visited_city(wh).collect()}
    assert q2 == {"East": (2, 1), "North": (1, 2), "South": (1, 2)}
    q3 = {(r.year, r.quarter): (r.trips, r.year_trips, r.rank)
          for r in questions.busiest_quarter(wh).collect()}
    assert q3 == {(2020, 1): (2, 3, 1), (2020, 2): (1, 3, 2)}
    q4 = sorted((r.city, r.hotel, r.stays, r.city_rank, r.overall_rank)
                for r in questions.top_hotel_per_city(wh).collect())
    assert q4 == [("East", "Hotel A", 1, 1, 1), ("East", "Hotel B", 1, 1, 1),
                  ("South", "Hotel A", 1, 1, 1)]
    q5 = [(r.user_id, r.trips) for r in questions.top_travellers(wh).collect()]
    assert q5 == [(0, 1), (1, 1), (2, 1)]
