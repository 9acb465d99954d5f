"""Every job against its independent DuckDB SQL, on the smallest data set and on the odd copy."""

import pytest

from skyledger import jobs
from skyledger.plans import billing, dashboard, fares, normalize, quality, questions, rooms, trips, warehouse
from skyledger.testing.compare import assert_same

CASES = {
    "norm_users": normalize.NORM_USERS_SQL,
    "norm_hotels": normalize.NORM_HOTELS_SQL,
    "norm_travels": normalize.NORM_TRAVELS_SQL,
    "norm_flights": normalize.NORM_FLIGHTS_SQL,
    "norm_stays": normalize.NORM_STAYS_SQL,
    "raw_validation_quarantine": normalize.QUARANTINE_SQL,
    "time_dim": warehouse.TIME_DIM_SQL,
    "time_dim_all_sources": warehouse.TIME_DIM_ALL_SOURCES_SQL,
    "hotels_dim": warehouse.HOTELS_DIM_SQL,
    "users_dim": warehouse.USERS_DIM_SQL,
    "airports_dim": warehouse.AIRPORTS_DIM_SQL,
    "flight_type_dim": warehouse.FLIGHT_TYPE_DIM_SQL,
    "agency_dim": warehouse.AGENCY_DIM_SQL,
    "stays_facts": warehouse.STAYS_FACTS_SQL,
    "flights_facts": warehouse.FLIGHTS_FACTS_SQL,
    "travels_snap": warehouse.TRAVELS_SNAP_SQL,
    "travels_snap_with_flightless": warehouse.TRAVELS_SNAP_WITH_FLIGHTLESS_SQL,
}
for _mod in (questions, quality, trips, fares, rooms, billing, dashboard):
    for _name in dir(_mod):
        if _name.endswith("_SQL") and not _name.startswith("_"):
            CASES[_name[:-4].lower()] = getattr(_mod, _name)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_independent_sql(spark, small_dir, odd_dir, which, name):
    source = small_dir if which == "small" else odd_dir
    assert_same(getattr(jobs, name)(spark, source), CASES[name], source)
