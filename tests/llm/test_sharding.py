import random
from collections import defaultdict

from skyledger.llm import sharding
from skyledger.llm.sharding import shard_documents, smallest_capacity


def test_capacity_is_near_the_mean():
    rng = random.Random(2)
    sizes = sorted((rng.randint(1, 1000) for _ in range(3000)), reverse=True)
    filled = [0] * 16
    for size, shard in zip(sizes, smallest_capacity(sizes, 16)):
        filled[shard] += size
    assert max(filled) <= 1.001 * sum(sizes) / 16
    assert smallest_capacity([9, 1, 1], 2) == [0, 1, 1] or smallest_capacity([9, 1, 1], 2) == [1, 0, 0]


def test_shards_are_even_and_keep_equal_texts_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 100)
    rng = random.Random(4)
    texts = ["é" * rng.randint(1, 300) + str(i) for i in range(1500)] + ["copy of one text"] * 60 + [None, "", None]
    rows = [(i, t, -1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, text_hash string")
    got = shard_documents(docs, 16).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    shards, slots, groups = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        assert r.text == texts[r.doc_id] and r.size == len((r.text or "").encode()) + 1
        shards[r.shard] += r.size
        slots[r.shard].append(r.slot)
        groups[r.text or ""].add(r.shard)
    assert set(shards) == set(range(16)) and max(shards.values()) <= 1.03 * min(shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(g) == 1 for g in groups.values())
    assert shard_documents(docs.limit(0), 16).count() == 0
