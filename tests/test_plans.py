"""Physical plans stay JVM-side and never pair rows without a join key."""

import contextlib
import io

import pytest

from skyledger import jobs

JOBS = ["norm_flights", "norm_stays", "norm_travels", "users_dim", "airports_dim", "time_dim",
        "stays_facts", "flights_facts", "travels_snap", "top_client", "most_visited_city",
        "busiest_quarter", "top_hotel_per_city", "top_travellers", "traveller_profile",
        "same_day_year_ago_comparison", "monthly_revenue", "city_arrivals_vs_stays",
        "weekly_departures", "airline_share", "flight_type_mix_by_company", "fare_anomalies",
        "trip_event_timeline", "unresolved_fact_rows", "raw_profile", "date_parse_audit",
        "trip_owner_conflicts", "duplicate_flight_legs", "approx_top_routes",
        "approx_distinct_travellers_per_destination", "route_monthly_load", "fare_model",
        "norm_users", "norm_hotels", "raw_validation_quarantine", "hotels_dim", "flight_type_dim",
        "agency_dim", "time_dim_all_sources", "travels_snap_with_flightless", "stay_metrics",
        "flight_metrics", "hotel_nights_by_month", "weekday_weekend_departures",
        "spend_by_age_band_gender", "fare_per_km_by_agency_type", "company_spend_by_year",
        "route_ranking", "trip_length_distribution", "date_bounds", "dense_surrogate_keys",
        "hotel_name_conflicts", "stay_total_mismatch", "dedupe_redelivered_legs", "late_arrivals",
        "booking_lead_time", "repeat_travellers_by_company", "approx_fare_quantiles_by_route",
        "route_network_components", "reachable_airports", "traveller_segments",
        "standin_most_visited_city", "csv_round_trip_scan", "append_batch_with_ids",
        "incremental_refresh", "raw_to_relational"]

FORBIDDEN = ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_eval_or_cross_product(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plan contains {node}"


def test_raw_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    from pyspark.sql import functions as F
    legs = jobs.raw(spark, small_dir).flight_legs
    text = plan_text(legs.where(F.col("travelCode") > 0).groupBy("to").agg(F.sum("price")))
    assert "PushedFilters: [IsNotNull(travelCode), GreaterThan(travelCode,0)]" in text
    assert "ReadSchema: struct<travelCode:bigint,to:string,price:double>" in text
