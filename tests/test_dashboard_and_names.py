"""The dashboard's flat table, standard spellings, forecasts and changes between two snapshots."""

import contextlib
import io
import tempfile
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F
from skyledger import jobs
from skyledger.plans import forecast, names
from skyledger.plans.dashboard import DASHBOARD_EXTRACT_SQL, write_dashboard_extract
from skyledger.plans.normalize import normalize
from skyledger.testing.compare import assert_same, normalise


def test_dashboard_extract(spark, odd_dir):
    assert_same(jobs.dashboard_extract(spark, odd_dir), DASHBOARD_EXTRACT_SQL, odd_dir)
    table = write_dashboard_extract(jobs.warehouse(spark, odd_dir), tempfile.mkdtemp() + "/extract")
    spends = {(r.service, r.company): r.amount for r in table.groupBy("service", "company").agg(
        F.sum("amount").alias("amount")).collect()}
    for r in jobs.top_client(spark, odd_dir).collect():
        assert (spends.get(("flight", r.company)) or 0, spends.get(("stay", r.company)) or 0) == (r.flight_spend, r.hotel_spend)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        table.where("service = 'stay' and year = 2022").explain("formatted")
    assert "PartitionFilters: [isnotnull(service" in plan.getvalue()


def test_variants_share_the_commonest_spelling(spark, odd_dir):
    legs, stays = (jobs.read_one(spark, odd_dir, n) for n in ("flight_legs", "hotel_stays"))
    uses = Counter()
    for df, columns in ((legs, names.LEG_NAMES), (stays, names.STAY_NAMES)):
        for row in df.select(*[f"`{c}`" for c in columns]).collect():
            uses.update((kind, text) for kind, text in zip(columns.values(), row) if text is not None)
    groups = {}
    for (kind, text), n in uses.items():
        key = kind, unicodedata.normalize("NFC", text.strip()).lower()
        groups.setdefault(key, []).append((-n, text))
    target = tempfile.mkdtemp() + "/feeds"
    got = {(r.kind, r.spelling): r for r in names.conform_feeds(legs, stays, target).collect()}
    assert {k: r.uses for k, r in got.items()} == uses
    assert {k: r.standard for k, r in got.items()} == {
        (kind, text): min(found)[1] for (kind, _), found in groups.items() for _, text in found}
    assert any(r.spelling != r.standard for r in got.values())
    assert all(got[r.kind, r.standard].standard == r.standard for r in got.values())

    written = spark.read.parquet(f"{target}/flight_legs.parquet")
    expected = [tuple(got[names.LEG_NAMES[c], v].standard if c in names.LEG_NAMES and v is not None else v
                      for c, v in r.asDict().items()) for r in legs.collect()]
    assert written.columns == legs.columns and normalise(map(tuple, written.collect())) == normalise(expected)


def test_accents_count_but_not_how_they_are_written(spark):
    assert names.folded(" SÃO João\t") == names.folded("São joão") != names.folded("Sao Joao")


def test_forecast_follows_pattern_growth_and_size(spark):
    """Made-up cities of one pattern, all shrinking by a tenth a year; the forecast must go on with it."""
    pattern = [30, 25, 20, 15, 10, 10, 10, 10, 10, 15, 20, 25]
    rows = [(city, y * 100 + m, round(size * pattern[m - 1] * 0.9 ** (y - 2020)))
            for city, size in (("big", 1000), ("small", 100)) for y in range(2020, 2024) for m in range(1, 13)]
    history = spark.createDataFrame([*rows, ("rare", 202303, 1)], "city string, yearmo int, arrivals long")
    months = forecast.months_before(202311, 202403)
    assert months == [202311, 202312, 202401, 202402]
    got = {(r.city, r.yearmo): r.forecast for r in forecast.seasonal_forecast(history, months).collect()}
    assert len(got) == 12 and all(f >= 0 for f in got.values())
    for city, size in (("big", 1000), ("small", 100)):
        assert got[city, 202401] == pytest.approx(size * 30 * 0.9 ** 4, rel=0.01)
    assert 0 < got["rare", 202402] < 0.1
    assert forecast.seasonal_forecast(history.limit(0), months).count() == 0


def test_forecast_beats_last_years_value(spark, data_root):
    wh = jobs.warehouse(spark, f"{data_root}/sf0.01")
    rows = forecast.arrivals_forecast(wh).collect()
    known = {(r.city, r.yearmo): r.arrivals for r in forecast.monthly_arrivals(wh).collect()}
    cities = {c for c, ym in known if ym < 202401}
    last = max(ym for _, ym in known)
    assert {(r.city, r.yearmo) for r in rows} == {(c, ym) for c in cities for ym in forecast.months_before(202401, last)}
    assert all(r.arrivals == known.get((r.city, r.yearmo), 0) for r in rows)
    error = sum(abs(r.forecast - r.arrivals) for r in rows)
    assert error <= 0.85 * sum(abs(known.get((r.city, r.yearmo - 100), 0) - r.arrivals) for r in rows)
