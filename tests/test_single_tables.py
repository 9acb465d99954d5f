"""Single tables are built without the rest of the warehouse."""

import os

import pytest
from hand_fixture import hand_feeds
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.session import scratch_path

# Each job, the feeds it may read, and the tables it may write on the way.
NEEDS = {
    "norm_users": (["travellers"], set()),
    "norm_hotels": (["hotel_stays"], {"hotels"}),
    "norm_travels": (["flight_legs", "hotel_stays"], set()),
    "norm_flights": (["flight_legs"], {"quarantine-flights", "flights"}),
    "norm_stays": (["hotel_stays"], {"quarantine-stays", "hotels", "stays"}),
    "raw_validation_quarantine": (["flight_legs", "hotel_stays"], {"quarantine"}),
    "time_dim": (["flight_legs"], set()),
    "time_dim_all_sources": (["flight_legs", "hotel_stays"], set()),
    "hotels_dim": (["hotel_stays"], {"hotels"}),
    "users_dim": (["travellers"], {"users-dim"}),
    "airports_dim": (["flight_legs"], {"airport-dim"}),
    "flight_type_dim": (["flight_legs"], {"flight_type-dim"}),
    "agency_dim": (["flight_legs"], {"agency-dim"}),
}




def scratch_tables(spark) -> dict[str, str]:
    """Paths of all tables written so far, and their names."""
    scratch = os.path.dirname(scratch_path(spark, "none"))
    found = os.listdir(scratch) if os.path.isdir(scratch) else []
    return {f"{scratch}/{x}": x.rsplit("-", 1)[0] for x in found}


def write_feeds(spark, folder, names) -> None:
    """Hand-made feeds, with one more row each whose date is malformed on purpose."""
    for name in names:
        rows = getattr(hand_feeds(spark), name)
        if "date" in rows.columns:
            rows = rows.union(rows.limit(1).withColumn("date", F.lit("2022-31-12")).select(rows.columns))
        rows.write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("name", sorted(NEEDS))
def test_reads_and_writes_only_what_it_needs(spark, tmp_path, name):
    feeds, tables = NEEDS[name]
    write_feeds(spark, tmp_path, feeds)
    before = scratch_tables(spark)
    assert getattr(jobs, name)(spark, str(tmp_path)).count() > 0
    written = {path: table for path, table in scratch_tables(spark).items() if path not in before}
    assert set(written.values()) == tables
    for path, table in written.items():
        if table.startswith("quarantine"):
            rows = spark.read.parquet(path).collect()
            assert [(r.date, r.reason) for r in rows] == [("2022-31-12", "malformed_date")] * len(feeds)
