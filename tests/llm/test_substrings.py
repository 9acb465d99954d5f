import random

import numpy as np

from skyledger.llm.hashing import Words, window_hashes
from skyledger.llm.substrings import remove_repeats, sliding_minimum


def brute_force(texts, window):
    words = {k: (t or "").encode().split() for k, t in texts.items()}
    lowest = {}
    for k in sorted(words):
        for i in range(len(words[k]) - window + 1):
            lowest.setdefault(tuple(words[k][i:i + window]), k)
    out = {}
    for k, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if lowest[tuple(w[i:i + window])] < k:
                gone |= set(range(i, i + window))
        out[k] = (b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone))
    return out


def test_window_hashes_depend_on_the_words_alone():
    texts = [b"a b  c", b"", b"x a b c\n d", b"  \xc3\xa9 a\tb c "]
    words = Words(texts)
    assert [int(x) for x in words.first] == [0, 3, 3, 8, 12]
    starts = words.windows(3)
    hashes = window_hashes(words.hashes(), starts, 3)
    runs = [tuple(b" ".join(texts).split()[i:i + 3]) for i in starts]
    assert len(set(zip(runs, hashes.tolist()))) == len(set(runs)) == len(set(hashes.tolist()))
    values = np.arange(20)[::-1] % 7
    assert sliding_minimum(values, 5).tolist() == [min(values[i:i + 5]) for i in range(16)]


def test_same_words_go_as_by_brute_force(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "日本"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(8, 40))] for _ in range(12)]
    texts = {}
    for k in rng.sample(range(-50, 1000), 160):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(passages)
        texts[k] = "".join(w + rng.choice([" ", "\n", " \t"]) for w in words)
    texts |= {2000: None, 2001: "", 2002: "few words", 2003: "same " * 40, 2004: "same " * 30, 2005: texts[k]}
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in texts.items()],
                                 "doc_id long, text string, anchor int, windows string").repartition(5)
    got = remove_repeats(docs).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == brute_force(texts, 13)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got)
    assert len(got) == len(texts) and remove_repeats(docs.limit(0)).count() == 0
