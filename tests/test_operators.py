"""Dense keys and competition ranks against brute-force versions."""

import random
from skyledger.operators.keys import ascending, sequence_within, with_dense_key


def _rows():
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b", "é", "B"]), rnd.randint(0, 5))
            for _ in range(400)]
    # A hot group: a third of the rows are copies of one row.
    rows += [(2, "b", 1)] * 200
    return rows


def _order(r):
    """Ascending, nulls first, text by code point (UTF-8 byte order)."""
    return tuple((x is not None, x.encode() if isinstance(x, str) else (x if x is not None else 0))
                 for x in r)


def _brute_keys(rows):
    return list(enumerate(sorted(rows, key=_order), start=1))


def test_dense_key_matches_sorted_enumeration(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(7)
    keyed = with_dense_key(df, ascending("a", "b", "c"), "k")
    got = sorted((r.k, (r.a, r.b, r.c)) for r in keyed.collect())
    expected = _brute_keys(rows)
    assert [k for k, _ in got] == list(range(1, len(rows) + 1))
    assert [v for _, v in got] == [v for _, v in expected]


def test_dense_key_independent_of_partitioning(spark):
    rows = _rows()
    a = with_dense_key(spark.createDataFrame(rows, "a int, b string, c int").repartition(3),
                       ascending("a", "b", "c"), "k")
    b = with_dense_key(spark.createDataFrame(rows, "a int, b string, c int").coalesce(1),
                       ascending("a", "b", "c"), "k")
    def rows_of(df):
        return sorted((r.k, _order((r.a, r.b, r.c))) for r in df.collect())
    assert rows_of(a) == rows_of(b)


def test_sequence_within_groups(spark):
    rows = [(g, v) for g in (None, 1, 2) for v in range(30)] + [(1, 5)] * 50
    df = spark.createDataFrame(rows, "g int, v int").repartition(5)
    out = sequence_within(df, "g", ascending("v"), "seq")
    by_group = {}
    for r in out.collect():
        by_group.setdefault(r.g, []).append((r.seq, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [s for s, _ in items] == list(range(1, len(items) + 1)), g
        values = [v for _, v in items]
        assert values == sorted(values)


def test_components_of_a_long_path_and_single_nodes(spark):
    from skyledger.operators.graph import connected_components
    path = [f"n{i:03d}" for i in range(60)]
    nodes = spark.createDataFrame([(n,) for n in [*path, "alone", "a", "z"]], "node string")
    edges = spark.createDataFrame([*zip(path[1:], path), ("z", "a"), ("alone", "alone")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{n: "n000" for n in path}, "alone": "alone", "a": "a", "z": "a"}
