"""Ready-to-run jobs: each takes a session and the folder holding the raw feeds.

``<source_dir>`` holds ``travellers.parquet``, ``flight_legs.parquet`` and
``hotel_stays.parquet``. Every job returns a DataFrame. Relational tables and
dimensions are built from just the feeds they need. For facts and questions, the
relational layer and the warehouse are built once per session and source folder
and kept as files in the shared checkpoint folder, so a series of questions over
the same feeds reuses one build instead of repeating it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyledger.plans import billing, fares, forecast, normalize, questions, quality, rooms, trips
from skyledger.plans import warehouse as tables
from skyledger.plans.normalize import Relational
from skyledger.plans.warehouse import DEFAULT_LOAD_TS, Warehouse, build_warehouse
from skyledger.session import materialize, run_concurrently
from skyledger.sources.raw import RawFeeds, read_one, read_raw

_RELATIONAL: dict[tuple, Relational] = {}
_WAREHOUSE: dict[tuple, Warehouse] = {}


def clear_cache() -> None:
    """Forget the builds kept for this process (their files stay where they are)."""
    _RELATIONAL.clear()
    _WAREHOUSE.clear()


def raw(spark: SparkSession, source_dir: str) -> RawFeeds:
    return read_raw(spark, source_dir)


def _input_key(spark: SparkSession, source_dir: str) -> tuple:
    """The session and the feeds' files: with a new file, the layers are built anew."""
    feeds = raw(spark, source_dir)
    files = (f for df in (feeds.travellers, feeds.flight_legs, feeds.hotel_stays) for f in df.inputFiles())
    return spark.sparkContext.applicationId, hash(frozenset(files))


def relational(spark: SparkSession, source_dir: str) -> Relational:
    """The relational layer of ``source_dir``, built once per session and set of files."""
    key = _input_key(spark, source_dir)
    if key not in _RELATIONAL:
        rel = normalize.normalize(raw(spark, source_dir))
        built = run_concurrently({
            "users": lambda: materialize(rel.users, "users"),
            "travels": lambda: materialize(rel.travels, "travels"),
        })
        rel = Relational(
            users=built["users"], hotels=rel.hotels, travels=built["travels"],
            flights=rel.flights, hotels_stays=rel.hotels_stays, quarantine=rel.quarantine)
        _RELATIONAL[key] = rel
    return _RELATIONAL[key]


def warehouse(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
              calendar_bounds: str = "flights", keep_flightless: bool = False) -> Warehouse:
    """The warehouse of ``source_dir`` with the given options, built once per session and set of files."""
    key = (*_input_key(spark, source_dir), load_ts, calendar_bounds, keep_flightless)
    if key not in _WAREHOUSE:
        _WAREHOUSE[key] = build_warehouse(relational(spark, source_dir), load_ts,
                                          calendar_bounds, keep_flightless)
    return _WAREHOUSE[key]


# Relational layer. Each table is built from the feeds it needs, and from no other.

def norm_users(spark, source_dir):
    return normalize.norm_users(read_one(spark, source_dir, "travellers"))


def norm_hotels(spark, source_dir):
    return normalize.norm_hotels(read_one(spark, source_dir, "hotel_stays"))


def norm_travels(spark, source_dir):
    return normalize.norm_travels(read_one(spark, source_dir, "flight_legs"),
                                  read_one(spark, source_dir, "hotel_stays"))


def norm_flights(spark, source_dir):
    """FLIGHTS; legs with a malformed date are written to a quarantine table."""
    legs = read_one(spark, source_dir, "flight_legs")
    materialize(normalize.malformed_rows(legs, "flight_legs"), "quarantine-flights")
    return normalize.norm_flights(legs)


def norm_stays(spark, source_dir):
    """HOTELS_STAYS; stays with a malformed date are written to a quarantine table."""
    stays = read_one(spark, source_dir, "hotel_stays")
    materialize(normalize.malformed_rows(stays, "hotel_stays"), "quarantine-stays")
    return normalize.norm_stays(stays, normalize.norm_hotels(stays))


def raw_validation_quarantine(spark, source_dir):
    """Write legs and stays with a malformed date to a quarantine table, and return it."""
    return materialize(normalize.quarantine(read_one(spark, source_dir, "flight_legs"),
                                            read_one(spark, source_dir, "hotel_stays")), "quarantine")


# Warehouse tables. Dimensions come straight from the feeds; facts need the whole warehouse.

def _flights(spark, source_dir):
    """Valid flight legs without ids, which no dimension needs."""
    return normalize.flight_rows(read_one(spark, source_dir, "flight_legs"))


def time_dim(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    return tables.time_dim(_flights(spark, source_dir), load_ts)


def time_dim_all_sources(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    stays = normalize.stay_days(read_one(spark, source_dir, "hotel_stays"))
    return tables.time_dim_all_sources(_flights(spark, source_dir), stays, load_ts)


def hotels_dim(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    return tables.hotels_dim(norm_hotels(spark, source_dir), load_ts)


def users_dim(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    return tables.users_dim(norm_users(spark, source_dir), load_ts)


def airports_dim(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    return tables.airports_dim(_flights(spark, source_dir), load_ts)


def flight_type_dim(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    return tables.flight_type_dim(_flights(spark, source_dir), load_ts)


def agency_dim(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    return tables.agency_dim(_flights(spark, source_dir), load_ts)


def stays_facts(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    return warehouse(spark, source_dir, load_ts).stays_facts


def flights_facts(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    return warehouse(spark, source_dir, load_ts).flights_facts


def travels_snap(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    return warehouse(spark, source_dir, load_ts).travels_snap


def travels_snap_with_flightless(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    return warehouse(spark, source_dir, load_ts, calendar_bounds="all",
                     keep_flightless=True).travels_snap


# Questions over the warehouse.

def _ask(question, spark, source_dir):
    return question(warehouse(spark, source_dir))


def top_client(spark, source_dir): return _ask(questions.top_client, spark, source_dir)
def most_visited_city(spark, source_dir): return _ask(questions.most_visited_city, spark, source_dir)
def busiest_quarter(spark, source_dir): return _ask(questions.busiest_quarter, spark, source_dir)
def top_hotel_per_city(spark, source_dir): return _ask(questions.top_hotel_per_city, spark, source_dir)
def top_travellers(spark, source_dir): return _ask(questions.top_travellers, spark, source_dir)
def stay_metrics(spark, source_dir): return _ask(questions.stay_metrics, spark, source_dir)
def flight_metrics(spark, source_dir): return _ask(questions.flight_metrics, spark, source_dir)
def hotel_nights_by_month(spark, source_dir): return _ask(questions.hotel_nights_by_month, spark, source_dir)
def traveller_profile(spark, source_dir): return _ask(questions.traveller_profile, spark, source_dir)
def weekday_weekend_departures(spark, source_dir): return _ask(questions.weekday_weekend_departures, spark, source_dir)
def same_day_year_ago_comparison(spark, source_dir): return _ask(questions.same_day_year_ago_comparison, spark, source_dir)
def monthly_revenue(spark, source_dir): return _ask(questions.monthly_revenue, spark, source_dir)
def city_arrivals_vs_stays(spark, source_dir): return _ask(questions.city_arrivals_vs_stays, spark, source_dir)
def weekly_departures(spark, source_dir): return _ask(questions.weekly_departures, spark, source_dir)
def spend_by_age_band_gender(spark, source_dir): return _ask(questions.spend_by_age_band_gender, spark, source_dir)
def fare_per_km_by_agency_type(spark, source_dir): return _ask(questions.fare_per_km_by_agency_type, spark, source_dir)
def company_spend_by_year(spark, source_dir): return _ask(questions.company_spend_by_year, spark, source_dir)
def route_ranking(spark, source_dir): return _ask(questions.route_ranking, spark, source_dir)
def airline_share(spark, source_dir): return _ask(questions.airline_share, spark, source_dir)
def flight_type_mix_by_company(spark, source_dir): return _ask(questions.flight_type_mix_by_company, spark, source_dir)
def trip_length_distribution(spark, source_dir): return _ask(questions.trip_length_distribution, spark, source_dir)
def route_monthly_load(spark, source_dir): return _ask(questions.route_monthly_load, spark, source_dir)
def repeat_travellers_by_company(spark, source_dir): return _ask(questions.repeat_travellers_by_company, spark, source_dir)
def overlapping_trips(spark, source_dir): return _ask(trips.overlapping_trips, spark, source_dir)
def traveller_retention(spark, source_dir): return _ask(trips.traveller_retention, spark, source_dir)
def missed_fare_savings(spark, source_dir): return _ask(fares.missed_fare_savings, spark, source_dir)
def arrivals_forecast(spark, source_dir): return _ask(forecast.arrivals_forecast, spark, source_dir)


# Audits of the raw feeds and of the load.

def date_parse_audit(spark, source_dir):
    r = raw(spark, source_dir)
    return quality.date_parse_audit(r.flight_legs, r.hotel_stays)


def date_bounds(spark, source_dir):
    r = raw(spark, source_dir)
    return quality.date_bounds(r.flight_legs, r.hotel_stays)


def dense_surrogate_keys(spark, source_dir):
    return quality.dense_surrogate_keys(raw(spark, source_dir).flight_legs)


def trip_owner_conflicts(spark, source_dir):
    r = raw(spark, source_dir)
    return quality.trip_owner_conflicts(r.flight_legs, r.hotel_stays)


def hotel_name_conflicts(spark, source_dir):
    return quality.hotel_name_conflicts(raw(spark, source_dir).hotel_stays)


def stay_total_mismatch(spark, source_dir):
    return quality.stay_total_mismatch(raw(spark, source_dir).hotel_stays)


def duplicate_flight_legs(spark, source_dir):
    return quality.duplicate_flight_legs(raw(spark, source_dir).flight_legs)


def dedupe_redelivered_legs(spark, source_dir):
    return quality.dedupe_redelivered_legs(raw(spark, source_dir).flight_legs)


def raw_profile(spark, source_dir):
    r = raw(spark, source_dir)
    return quality.raw_profile(r.travellers, r.flight_legs, r.hotel_stays)


def late_arrivals(spark, source_dir):
    r = raw(spark, source_dir)
    return quality.late_arrivals(r.flight_legs, r.hotel_stays)


def fare_anomalies(spark, source_dir):
    return quality.fare_anomalies(relational(spark, source_dir).flights)


def fare_index(spark, source_dir):
    return fares.fare_index(relational(spark, source_dir).flights)


def nights_without_hotel(spark, source_dir):
    rel = relational(spark, source_dir)
    return rooms.nights_without_hotel(rel.flights, rel.hotels_stays)


def client_invoices(spark, source_dir):
    """Write invoice lines, their totals and what can't be billed; returns the lines."""
    rel, feeds = relational(spark, source_dir), raw(spark, source_dir)
    return billing.write_invoices(feeds.flight_legs, feeds.hotel_stays, rel.travels, rel.users, _target(spark, "invoices"))


def trip_event_timeline(spark, source_dir):
    return quality.trip_event_timeline(relational(spark, source_dir))


def unresolved_fact_rows(spark, source_dir):
    return quality.unresolved_fact_rows(relational(spark, source_dir), warehouse(spark, source_dir))


# Whole-layer builds into a fresh folder under the shared checkpoint folder.

def _target(spark, name):
    from skyledger.session import scratch_path
    return scratch_path(spark, name)


def raw_to_relational(spark, source_dir):
    from skyledger.plans import builds
    return builds.raw_to_relational(spark, source_dir, _target(spark, "raw-to-relational"))


def relational_to_warehouse(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    """Publish the relational layer, then build the warehouse from those tables alone."""
    from skyledger.plans import builds
    relational_dir = _target(spark, "relational")
    builds.raw_to_relational(spark, source_dir, relational_dir)
    return builds.relational_to_warehouse(spark, relational_dir, _target(spark, "to-warehouse"), load_ts)


def end_to_end_build(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    from skyledger.plans import builds
    return builds.end_to_end_build(spark, source_dir, _target(spark, "end-to-end"), load_ts)


def rerun_idempotent(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    from skyledger.plans import builds
    return builds.rerun_idempotent(spark, source_dir, _target(spark, "rerun"), load_ts)


def incremental_refresh(spark, source_dir, cutoff=None, load_ts=DEFAULT_LOAD_TS):
    from skyledger.plans import incremental
    return incremental.incremental_refresh(spark, source_dir, _target(spark, "incremental"),
                                           cutoff or incremental.DEFAULT_CUTOFF, load_ts)


def snapshot_changes(spark, source_dir, cutoff=None):
    """Trips that rows landed from ``cutoff`` on add to, change in or remove from the trip snapshot."""
    from skyledger.operators.changes import table_changes
    from skyledger.plans.incremental import DEFAULT_CUTOFF, natural_snapshot, split_by_arrival
    early, _ = split_by_arrival(raw(spark, source_dir), cutoff or DEFAULT_CUTOFF)
    old, new = build_warehouse(normalize.normalize(early)), warehouse(spark, source_dir)
    return table_changes(*(natural_snapshot(w.travels_snap, w.users_dim) for w in (old, new)), "Travels_ID")


def dashboard_extract(spark, source_dir):
    """Write the flat table for dashboards, and return it."""
    from skyledger.plans import dashboard
    extract = dashboard.write_dashboard_extract(warehouse(spark, source_dir), _target(spark, "dashboard"))
    return extract.select(*dashboard.COLUMNS)


def conformed_names(spark, source_dir):
    """Write both service feeds with standard spellings, and return every spelling with its standard."""
    from skyledger.plans import names
    return names.conform_feeds(read_one(spark, source_dir, "flight_legs"), read_one(spark, source_dir, "hotel_stays"),
                               _target(spark, "conformed-feeds"))


def append_batch_with_ids(spark, source_dir, cutoff=None):
    from skyledger.plans import incremental
    return incremental.append_batch_with_ids(spark, source_dir, _target(spark, "append"),
                                             cutoff or incremental.DEFAULT_CUTOFF)


def csv_round_trip_scan(spark, source_dir):
    from skyledger.plans import roundtrip
    return roundtrip.csv_round_trip(spark, source_dir, _target(spark, "csv"))


def standin_most_visited_city(spark, source_dir):
    from skyledger.plans import standin
    return standin.run(spark, source_dir)


def restart_after_stop(spark, source_dir, load_ts=DEFAULT_LOAD_TS):
    from skyledger.plans import builds
    return builds.restart_after_stop(spark, source_dir, _target(spark, "restart"), load_ts)


# Approximate aggregates, the route network and models.

def approx_distinct_travellers_per_destination(spark, source_dir):
    from skyledger.plans import approximate
    return approximate.approx_distinct_travellers_per_destination(warehouse(spark, source_dir))


def approx_fare_quantiles_by_route(spark, source_dir):
    from skyledger.plans import approximate
    return approximate.approx_fare_quantiles_by_route(relational(spark, source_dir).flights)


def approx_top_routes(spark, source_dir):
    from skyledger.plans import approximate
    return approximate.approx_top_routes(relational(spark, source_dir).flights)


def route_network_components(spark, source_dir):
    from skyledger.plans import network
    return network.route_network_components(relational(spark, source_dir).flights)


def reachable_airports(spark, source_dir, start=None):
    from skyledger.plans import network
    return network.reachable_airports(relational(spark, source_dir).flights, start or network.HUB)


def fare_model(spark, source_dir):
    from skyledger.plans import models
    return models.fare_model(relational(spark, source_dir).flights)


def traveller_segments(spark, source_dir):
    from skyledger.plans import models
    return models.traveller_segments(warehouse(spark, source_dir))


def booking_lead_time(spark, source_dir):
    return quality.booking_lead_time(raw(spark, source_dir).flight_legs)
