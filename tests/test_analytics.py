"""Approximate aggregates within their bounds, graph jobs against brute force, models."""

import statistics
from collections import defaultdict, deque

import numpy as np
from skyledger import jobs


def _legs(spark, source):
    return [(r.origin, r.destination, r.price, r.departure_date, r.id)
            for r in jobs.norm_flights(spark, source).collect()]


def test_approx_distinct_within_bound(spark, small_dir):
    ff = jobs.flights_facts(spark, small_dir)
    dims = {r.Airport_SK: r.airport for r in jobs.airports_dim(spark, small_dir).collect()}
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in ff.select("Destination_SK", "Users_SK").collect():
        exact[dims[r.Destination_SK]].add(r.Users_SK)
        counts[dims[r.Destination_SK]] += 1
    got = {r.city: r for r in jobs.approx_distinct_travellers_per_destination(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for city, users in exact.items():
        assert got[city].flights == counts[city]
        assert abs(got[city].travellers_estimate - len(users)) <= 0.1 * len(users)


def test_approx_quantiles_within_bound(spark, odd_dir):
    prices = defaultdict(list)
    for o, d, p, _, _ in _legs(spark, odd_dir):
        if p is not None and o is not None and d is not None:
            prices[(o, d)].append(float(p))
    got = {(r.origin, r.destination): r for r in jobs.approx_fare_quantiles_by_route(spark, odd_dir).collect()}
    assert set(got) == set(prices)
    for key, ps in prices.items():
        ps.sort()
        n = len(ps)
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90)):
            exact = next(p for i, p in enumerate(ps, start=1) if i >= q * n)
            assert abs(est - exact) <= 0.05 * exact, key
        assert got[key].flights == n


def test_heavy_routes(spark, odd_dir):
    per = defaultdict(int)
    legs = _legs(spark, odd_dir)
    for o, d, *_ in legs:
        per[(o, d)] += 1
    n = len(legs)
    got = {(r.origin, r.destination): r.flights_estimate for r in jobs.approx_top_routes(spark, odd_dir).collect()}
    for route, c in per.items():
        if c >= 0.0045 * n:
            assert route in got
        if c < 0.0035 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - per[route]) <= 0.0002 * n


def test_graph_jobs_match_brute_force(spark, odd_dir):
    legs = _legs(spark, odd_dir)
    nodes = {x for o, d, *_ in legs for x in (o, d) if x is not None}
    adj, und = defaultdict(set), defaultdict(set)
    for o, d, *_ in legs:
        if o is not None and d is not None:
            adj[o].add(d)
            und[o].add(d)
            und[d].add(o)
    comp = {}
    for n in nodes:
        if n in comp:
            continue
        seen, todo = {n}, [n]
        while todo:
            for m in und[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        label = min(seen, key=lambda s: s.encode())
        for m in seen:
            comp[m] = (label, len(seen))
    got = {r.airport: (r.component, r.size) for r in jobs.route_network_components(spark, odd_dir).collect()}
    assert got == comp
    start = "Vila Serena (VS)"
    dist, q = {start: 0}, deque([start])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r.airport: r.legs for r in jobs.reachable_airports(spark, odd_dir).collect()}
    assert got == (dist if start in nodes else {})


def test_fare_model_held_out_accuracy(spark, small_dir):
    actual = {i: float(p) for _, _, p, day, i in _legs(spark, small_dir)
              if p is not None and day is not None and day.year >= 2024}
    pred = {r.id: r.predicted_price for r in jobs.fare_model(spark, small_dir).collect()}
    assert set(pred) == set(actual)
    rel = [abs(pred[i] - p) / p for i, p in actual.items() if p]
    assert statistics.median(rel) <= 0.12
    mae = sum(abs(pred[i] - p) for i, p in actual.items()) / len(actual)
    assert mae <= 0.15 * (sum(actual.values()) / len(actual))


def test_traveller_segments_cover_travellers_with_trips(spark, small_dir):
    seg = jobs.traveller_segments(spark, small_dir).collect()
    snap_users = {r.Users_SK for r in jobs.travels_snap(spark, small_dir).select("Users_SK").collect()}
    assert len(seg) == len(snap_users)
    assert {r.segment for r in seg} == set(range(4))
    # Travellers of a segment are alike: it explains a good part of the variance of what it is made from.
    names = [c for c in seg[0].asDict() if c not in ("user_id", "segment")]
    values = np.array([[r[c] for c in names] for r in seg], float)
    values = (values - values.mean(axis=0)) / values.std(axis=0)
    segment = np.array([r.segment for r in seg])
    within = sum(((values[segment == k] - values[segment == k].mean(axis=0)) ** 2).sum() for k in range(4))
    assert within < 0.7 * (values ** 2).sum()


def test_standin_slice(spark, small_dir):
    from skyledger.plans.standin import STANDIN_MOST_VISITED_CITY_SQL
    from skyledger.testing.compare import duckdb_result, normalise
    got = normalise(tuple(r) for r in jobs.standin_most_visited_city(spark, small_dir).collect())
    ref = normalise(duckdb_result(STANDIN_MOST_VISITED_CITY_SQL, small_dir,
                                  ("lineitem", "orders", "customer", "supplier", "nation"))[1])
    assert got == ref
