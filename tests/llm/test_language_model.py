import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import language_model
from skyledger.llm.gru import Model, Shape
from skyledger.llm.language_model import score_documents

def held_out():
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2


def corpus(n):
    rng = random.Random(8)
    tongues = [[a + b for a in ("ta", "ri", "mo", "ke") for b in ("n", "l", "st", "ra", "lo")],
               [a + b for a in ("xu", "zo", "wi", "qa") for b in ("ph", "gg", "th", "ck", "sh")]]
    out = {}
    for i in range(n):
        words = tongues[i % 2]
        at, text = 0, []
        for _ in range(rng.randint(1, 120)):
            at = (at + rng.choice([1, 1, 1, 3])) % len(words)  # the next word follows from the last
            text.append(words[at] if rng.random() < 0.9 else words[at] + str(rng.randint(0, 400)))
        out[i] = " ".join(text)
    return out


def test_probabilities_of_all_next_tokens_sum_to_one():
    shape = Shape(hidden=4, heads=2, per=3, tails=2)
    model = Model.start(shape, np.arange(1.0, 7), np.ones(2))
    docs = [np.array([3, 7, 1, 0]), np.array([5, 2, 0])]
    for rate in (None, 0.1):
        model.read(docs * 30, rate)
        prefix = np.array([4, 6, 2])
        longer = model.read([np.append(prefix, t) for t in range(8)])
        assert sum(10 ** longer) == pytest.approx(10 ** model.read([prefix])[0], rel=1e-4)


def test_gradients_match_small_changes():
    shape = Shape(hidden=3, heads=2, per=2, tails=1)
    docs = [np.array([1, 4, 2, 3, 0]), np.array([2, 0])]
    start = Model.start(shape, np.ones(4), np.ones(1))
    rng = np.random.default_rng(0)
    start.values[:start.size] = rng.normal(0, 0.5, start.size)
    steps = {}
    learner = Model(shape, start.values)
    learner._step = lambda name, grad, rate, rows=slice(None): steps.setdefault(name, (grad.copy(), rows))
    learner.read(docs, 0.1)
    for name, (grad, rows) in steps.items():
        full = np.zeros(shape.parts()[name])
        full[rows] = grad
        for place in np.ndindex(full.shape):
            losses = []
            for change in (0.01, -0.01):
                moved = Model(shape, start.values)
                moved.at[name][place] += change
                losses.append(-moved.read(docs).sum() * math.log(10) / 7)
            assert (losses[0] - losses[1]) / 0.02 == pytest.approx(full[place], abs=2e-3), (name, place)


def test_scores_by_hand_and_on_held_out_text(spark, monkeypatch):
    texts = corpus(3000) | {5000: None, 5001: "", 5002: "Unseen WORDS only here", 5003: "tan " * 3000}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()],
                                 "doc_id long, text string, n long, word string").repartition(2)
    out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    c = Counter(w for i, line in words.items() if not out(i) for w in [*line, None])
    total = sum(c.values())
    for limit in (1 << 17, 60):  # the second leaves most words to the join
        monkeypatch.setattr(language_model, "COMMON_WORDS", limit)
        got = score_documents(docs, held_out(), shape=Shape(hidden=8, heads=4, per=8, tails=4), rounds=3).collect()
        assert sorted(r.doc_id for r in got) == sorted(texts)
        for r in got:
            tokens = [*words[r.doc_id], None]
            assert (r.held_out, r.n_tokens, r.train_tokens) == (out(r.doc_id), len(tokens), total)
            assert r.n_known == sum(w in c for w in tokens)
            assert r.base_score == pytest.approx(sum(math.log10((c[w] + 1) / (total + len(c) + 1)) for w in tokens))
        held = [r for r in got if r.held_out and r.doc_id < 5000]
        assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)
    assert score_documents(docs.limit(0), held_out()).count() == 0
