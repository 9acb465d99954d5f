"""Whole-layer builds: publish order, reruns, restarts, batches and the CSV round trip."""

import tempfile

import pytest
from skyledger.plans import builds
from skyledger.plans.normalize import NORM_FLIGHTS_SQL
from skyledger.plans.roundtrip import csv_round_trip
from skyledger.testing.compare import assert_same


def fresh_dir():
    return tempfile.mkdtemp(prefix="skyledger-build-")


def test_end_to_end_publishes_every_table_in_order(spark, small_dir):
    out = builds.end_to_end_build(spark, small_dir, fresh_dir())
    rows = out.collect()
    names = [r.table_name for r in rows]
    assert names == [*builds.RELATIONAL_TABLES, *builds.WAREHOUSE_TABLES, *builds.ANSWER_TABLES]
    assert {r.layer for r in rows} == {"relational", "warehouse", "answers"}
    assert_same(out, builds.END_TO_END_BUILD_SQL, small_dir)


def test_rerun_is_idempotent(spark, small_dir):
    rows = builds.rerun_idempotent(spark, small_dir, fresh_dir()).collect()
    assert len(rows) == 20 and all(r.same_as_first for r in rows)


def test_csv_round_trip_keeps_every_column(spark, odd_dir):
    rows = csv_round_trip(spark, odd_dir, fresh_dir()).collect()
    assert len(rows) == 25
    assert all(r.same for r in rows), [r for r in rows if not r.same]


def test_csv_round_trip_writes_compressed_files(spark, small_dir, tmp_path):
    assert all(r.same for r in csv_round_trip(spark, small_dir, str(tmp_path)).collect())
    written = [p.name for p in tmp_path.glob("*/part-*")]
    assert len(written) >= 3 and all(name.endswith(".csv.gz") for name in written)


def test_csv_reader_fails_on_malformed_number(spark, tmp_path):
    from skyledger import schemas
    from skyledger.sources.csv import read_csv
    path = tmp_path / "travellers"
    path.mkdir()
    # A made-up register with an age that is not a number.
    (path / "part.csv").write_text("code;company;name;gender;age\n1;Acme;Ana;female;thirty\n")
    with pytest.raises(Exception):
        read_csv(spark, str(path), schemas.TRAVELLERS).collect()
