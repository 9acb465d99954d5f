"""Large tables are shuffled without texts that a key can stand for, without rows not needed, and once."""

import re

from skyledger import jobs
from skyledger.plans import dashboard, trips, warehouse


def test_legs_meet_their_owners_without_texts(spark, monkeypatch):
    flights = spark.createDataFrame([], "id long, travel_id long, origin string, destination string, flight_type string, "
                                        "agency string, departure_date date, price int, time_ int, distance int")
    dim = lambda column, sk: spark.createDataFrame([], f"{column} string, {sk} long")
    taken = []
    monkeypatch.setattr(warehouse, "with_dense_key", lambda df, order, key, *_, **__: taken.append(df) or df.withColumn(key, df[0]))
    warehouse.flights_facts(
        flights, spark.createDataFrame([], "travel_id long, Users_SK long"), dim("airport", "Airport_SK"),
        dim("flight_type", "Flight_type_SK"), dim("agency", "Agency_SK"),
        spark.createDataFrame([], "Full_date date, Date_key int"))
    node = taken[0]._jdf.queryExecution().analyzed()
    while node.nodeName() != "Join":
        node = node.children().head()
    legs = node.children().head().output()
    types = [legs.apply(i).dataType().simpleString() for i in range(legs.size())]
    assert len(types) > 5 and "string" not in types and "date" not in types


def test_dashboard_rows_are_gathered_before_their_texts_are_looked_up(spark, small_dir):
    plan = dashboard.dashboard_rows(jobs.warehouse(spark, small_dir))._jdf.queryExecution().analyzed()
    found, nodes = [], [plan]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "RebalancePartitions":
            found.append({node.output().apply(i).name() for i in range(node.output().size())})
    assert len(found) == 2
    assert not set.union(*found) & {"city", "origin", "flight_type", "agency", "hotel", "service"}


def test_travellers_are_summed_up_once_for_all_clustering_steps(spark, small_dir):
    plan = jobs.traveller_segments(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in plan and "Aggregate" not in plan and "Join" not in plan


def test_trips_meet_only_the_days_on_which_one_starts_or_ends(spark, small_dir):
    plan = trips.overlapping_trips(jobs.warehouse(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter .*\bstarts#\d+L? > 0", plan) and re.search(r"Filter .*\bends#\d+L? > 0", plan)
