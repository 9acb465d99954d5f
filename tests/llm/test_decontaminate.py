import random

import numpy as np

from skyledger.llm import decontaminate
from skyledger.llm.decontaminate import align, find_leaks, without_leaks


def plain_smith_waterman(text, item):
    table = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item):
        for j, b in enumerate(text):
            table[i + 1][j + 1] = max(0, table[i][j] + (2 if a == b else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
    return max(map(max, table)) / (2 * len(item))


def test_alignment_against_plain_table():
    rng = random.Random(1)
    for _ in range(60):
        text, item = ([rng.randrange(6) for _ in range(rng.randint(1, 30))] for _ in range(2))
        assert align(np.array(text), np.array(item))[0] == plain_smith_waterman(text, item)


def corpus():
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in ("ta", "ri", "mo", "ke", "su") for b in ("n", "l", "st", "ra", "lo", "pe")]
    sentence = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {i: sentence(rng.randint(14, 50)) for i in range(8)}
    items[8] = sentence(700)
    docs, planted = {}, set()
    for d in range(120):
        words = sentence(rng.randint(30, 300))
        if d % 4 == 0:
            item = d // 4 % 9
            copy = list(items[item])
            if d % 8 == 0:  # an edited copy: words changed, left out and added
                for at in range(9, len(copy), 10):
                    copy[at] = "changed"
                del copy[4]
                copy.insert(12, "added")
            at = rng.randint(0, len(words))
            words[at:at] = copy
            planted.add((d, item))
        docs[d] = (", ".join(words).title(), None)
    return {i: " ".join(w) for i, w in items.items()}, docs, planted


def test_planted_copies_are_found_and_clean_documents_left(spark, monkeypatch):
    items, docs, planted = corpus()
    benchmark = spark.createDataFrame([*items.items(), (20, None), (21, ""), (22, "ta")], "item_id long, text string")
    texts = spark.createDataFrame([(d, *t) for d, t in docs.items()] + [(500, None, "x"), (501, "", "x")],
                                  "doc_id long, text string, item_id string")
    rows = find_leaks(texts, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == planted
    assert all(r.score == 1.0 for r in rows if r.doc_id % 8)
    exact = next(r for r in rows if r.doc_id % 8 and r.item_id != 8)
    assert docs[exact.doc_id][0].lower().split(", ")[exact.start:exact.end] == items[exact.item_id].split()
    kept = without_leaks(texts, benchmark)
    assert kept.columns == texts.columns
    assert {r.doc_id for r in kept.collect()} == set(docs) - {d for d, _ in planted} | {500, 501}
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 300)  # several blocks of items
    assert {(r.doc_id, r.item_id) for r in find_leaks(texts, benchmark).collect()} == planted
    assert find_leaks(texts.limit(0), benchmark).count() == find_leaks(texts, benchmark.limit(0)).count() == 0


def test_copies_with_every_fourth_word_changed(spark):
    rng = random.Random(5)
    items = {i: [f"w{rng.randrange(500)}" for _ in range(24)] for i in range(40)}
    edited = {i: [f"new{at}" if at % 4 == 3 else w for at, w in enumerate(words)] for i, words in items.items()}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(w + ["between"] * 9 + w)) for i, w in edited.items()],
                                 "doc_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.start) for r in find_leaks(docs, benchmark).collect())
    assert found == [(i, i, start) for i in items for start in (0, 33)]
