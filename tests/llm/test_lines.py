import random

import numpy as np
import pandas as pd

from skyledger.llm import lines as lines_module
from skyledger.llm.lines import (
    _candidate_sets, _deal, line_classes, line_id, links_of_lists, most_differing, shingles, signatures, similar_links,
    without_repeated_lines)

from .helpers import closure


def jaccard(a, b, size=5):
    a, b = ({x[i:i + size] for i in range(max(1, len(x) - size + 1))} for x in (a, b))
    return len(a & b) / len(a | b)


def make_lines():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgé日") for _ in range(rng.randint(2, 7)))
    lines = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60)]
    for line in lines[:25]:
        for _ in range(rng.randint(1, 8)):  # near copies
            at = rng.randrange(len(line))
            lines.append(line[:at] + rng.choice(["x", "", "yz"]) + line[at + 1:])
    return rng, [x for x in lines if x.strip()]


def test_shingles_and_links_by_brute_force():
    _, lines = make_lines()
    hashes, begins = shingles(lines, 8)
    for line, part in zip(lines, np.split(hashes, begins[1:])):
        assert len(set(part.tolist())) == len({line[i:i + 8] for i in range(max(1, len(line) - 7))})
    pairs = [(i, j) for i in range(len(lines)) for j in range(i) if jaccard(lines[i], lines[j], 8) >= 0.8]
    links = similar_links(lines, np.arange(len(lines)), 8, 0.8)
    assert closure(range(len(lines)), links) == closure(range(len(lines)), pairs)
    assert len(links) < len(lines)


def test_links_of_several_lists_and_very_long_lines():
    rng = random.Random(8)
    long = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=150_000)) for _ in range(2)]
    lists = [([5, 3], ["the same words", "the same words"]), ([1, 2, 9], [long[0], long[1], "x" + long[0]]),
             ([7, 8], ["the same words", "other text here"])]
    assert links_of_lists(lists, 5, 0.8) == [(5, 3), (1, 9)]
    assert links_of_lists([], 5, 0.8) == []


def test_many_lists_are_compared_in_as_many_steps_as_the_longest_needs(monkeypatch):
    _, lines = make_lines()
    lists = [(range(i, i + 6), lines[i:i + 6]) for i in range(0, len(lines) - 6, 3)]
    steps, ranges = [], lines_module._ranges
    monkeypatch.setattr(lines_module, "_ranges", lambda *args: steps.append(1) or ranges(*args))
    links = links_of_lists(lists, 5, 0.8)
    assert len(lists) > 30 and len(steps) <= 4 * 6
    apart = [x for one in lists for x in similar_links(one[1], one[0], 5, 0.8)]
    assert sorted(links) == sorted(apart)


def test_signatures_do_not_depend_on_the_other_lines(monkeypatch):
    _, lines = make_lines()
    keys, sketch = signatures(lines, 5, 12, 4)
    monkeypatch.setattr(lines_module, "BLOCK_HASHES", 100)
    for got, wanted in zip(signatures(lines, 5, 12, 4), (keys, sketch)):
        assert (got == wanted).all()
    assert (signatures(lines[3:4], 5, 12, 4)[0] == keys[3]).all()


def test_lines_with_many_common_keys_are_in_one_set():
    base = "The harbour office opens at nine and closes at five on every working day of the week, number "
    lines = [f"{base}{i}" for i in range(20)] + ["Not like any other line of this text."]
    keys, sketch = signatures(lines, 5, 12, 4)
    rows = _deal(np.ascontiguousarray(keys).view(np.int64), np.arange(len(lines)), sketch, {}).sort_values("key")
    parts = [rows[i:i + 7] for i in range(0, len(rows), 7)]  # keys go on from part to part
    sets = pd.concat(_candidate_sets(most_differing(48, 0.8), 8192)(iter(parts))).drop_duplicates()
    assert set(sets["line"]) == set(range(20))
    assert len(sets) < 3 * len(lines)  # twelve keys a line


def test_one_line_of_each_class_stays(spark):
    rng, lines = make_lines()
    texts = {d: "\n".join(rng.choice(lines + ["", "  "]) for _ in range(rng.randint(1, 12))) for d in range(90)}
    texts |= {100: None, 101: "", 102: "\n\n", 103: texts[5], 104: "own line\r\nlast"}
    docs = spark.createDataFrame([(d, t, "x", d) for d, t in texts.items()],
                                 "doc_id long, text string, _gone string, line long").repartition(6)
    where = {(d, i): x for d, t in texts.items() for i, x in enumerate((t or "").split("\n")) if x.strip(" \t\r\x0b\x0c")}
    distinct = sorted(set(where.values()))
    low = closure(range(len(distinct)), [(i, j) for i in range(len(distinct)) for j in range(i)
                                         if jaccard(distinct[i], distinct[j]) >= 0.8])
    first = {}
    for place in sorted(where):
        first.setdefault(low[distinct.index(where[place])], place)
    want = {place: first[low[distinct.index(x)]] for place, x in where.items()}
    for limit in (1024, 3):  # the second deals long lists into blocks
        got = {(r.doc_id, r.line): (r.class_doc_id, r.class_line) for r in line_classes(docs, list_limit=limit).collect()}
        assert got == want
    kept = without_repeated_lines(docs)
    assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    for d, t in texts.items():
        assert left[d] == (None if t is None else "\n".join(
            x for i, x in enumerate(t.split("\n")) if want.get((d, i), (d, i)) == (d, i)))
    assert line_classes(docs.limit(0)).count() == 0


def test_small_edits_in_short_lines(spark):
    lines = ["The ferry to the island leaves at nine from the old harbour.",
             "The ferry to the island leaves at nine from the cld harbour.",  # one letter
             "Every visitor gets a free map of the town and its gardens at the small office near the church.",
             "Every visitor gets a free map of the town and its gardens at the small office under the church.",  # one word
             "The ferry to the island leaves at noon, but not from the old harbour.",
             "Every visitor gets a free cup of tea at the small office near the gardens of the town."]
    docs = spark.createDataFrame([(0, "\n".join(lines))], "doc_id long, text string")
    assert {r.line: r.class_line for r in line_classes(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5}


def test_line_id_is_sparks_hash(spark):
    for text in ("", "é" * 40, "abc"):
        assert spark.sql(f"select xxhash64('{text}') h").first().h == line_id(text)


def test_sketches_of_similar_lines_are_close():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghi") for _ in range(rng.randint(2, 7)))
    pairs = []
    while len(pairs) < 2000:
        a = " ".join(word() for _ in range(rng.randint(8, 40)))
        at = rng.randrange(len(a))
        b = a[:at] + " ".join(word() for _ in range(rng.randint(1, 3))) + a[at + 3:]
        if 0.8 <= jaccard(a, b) < 0.9:
            pairs.append((a, b))
    sketches = [signatures([p[i] for p in pairs], 5, 12, 4)[1] for i in (0, 1)]
    differing = most_differing(48, 0.8)
    assert (np.bitwise_count(sketches[0] ^ sketches[1]) <= differing).mean() > 0.998
    assert (np.bitwise_count(sketches[0] ^ np.roll(sketches[1], 1)) <= differing).mean() < 0.05


def test_a_line_with_very_many_near_copies(spark):
    base = "The harbour office opens at nine and closes at five on every working day of the week, number "
    texts = [f"{base}{i}" for i in range(300)] + [f"{i} " * 20 for i in range(30)] + [base * 200, base * 200 + "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")  # so that its keys are dealt into blocks
    try:
        got = {r.doc_id: r.class_doc_id for r in line_classes(docs, sampled=1.0).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    distinct = list(range(len(texts)))
    want = closure(distinct, [(i, j) for i in distinct for j in range(i) if jaccard(texts[i], texts[j]) >= 0.8])
    assert got == want
