import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from skyledger.llm.encoding import WordEncoder, tokenizer_path
from skyledger.llm.lengths import length_histogram, token_lengths
from skyledger.llm.packing import best_fit, pack_documents

TEXTS = {1: "It's a café; DON'T 12345 stop!", 2: None, 3: "", 4: " \n\t ", 5: "naïve space and\x85next é x" * 3,
         6: "word " * 5000, 7: "a<|endoftext|>b 日本語 😀😀 ﬁ", 8: "It's a café; DON'T 12345 stop!"}


def frame(spark):
    return spark.createDataFrame([(k, v, 0) for k, v in TEXTS.items()], "doc_id long, text string, tokens int")


def whole(text):
    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_word_by_word_equals_the_whole_text():
    texts = [*TEXTS.values(), "THE <|ENDOFTEXT|> <|startoftext|>. end", "dogs' it's, O'Neil's 'll x'll. 3.5% ...",
             "ΟΔΟΣ ὈΔΥΣΣΕΎΣ. İstanbul ǅ ß ﬀ Å A\u030a Ａ １２ ½. a\u0301. é! naïve!? ª º ʰ", "\u0301 x \u200d. \u00a0y\u3000z"]
    got = WordEncoder(tokenizer_path()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [whole(text) for text in texts]


def test_best_fit_against_plain_search():
    rng = random.Random(5)
    for capacity in (7, 64, 2048):
        sizes = [rng.randint(1, capacity) for _ in range(400)]
        places, windows = best_fit(sizes, capacity)
        rooms: list[int] = []
        for size in sorted(sizes, reverse=True):
            fitting = [r for r in rooms if r >= size]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else capacity) - size)
        used = defaultdict(int)
        for size, (window, _) in zip(sizes, places):
            used[window] += size
        assert windows == len(rooms) and sorted(capacity - u for u in used.values()) == sorted(rooms)


def test_pieces_restore_every_document(spark):
    for pool in (1 << 23, 3000):
        rows = pack_documents(frame(spark), length=512, end_id=1, pool_tokens=pool).collect()
        ids, filled = defaultdict(list), defaultdict(list)
        for r in sorted(rows, key=lambda r: r.start):
            piece = np.frombuffer(r.ids, "<u4").tolist()
            assert len(piece) == r.length and r.start == len(ids[r.doc_id])
            ids[r.doc_id] += piece
            filled[r.sequence_id].append((r.offset, r.length))
        assert ids == {k: whole(v) + [1] for k, v in TEXTS.items()}
        assert all(r.doc_tokens == len(ids[r.doc_id]) for r in rows)
        for parts in filled.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= 512
    assert pack_documents(frame(spark).limit(0)).count() == 0


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 4096, 4097, 9000, 20000, 20000]
    got = length_histogram(spark.createDataFrame([(n,) for n in lengths], "tokens long")).collect()
    assert sorted(r.context_limit for r in got) == sorted(set(lengths))
    for r in got:
        limit = r.context_limit
        fitting = [n for n in lengths if n <= limit]
        assert (r.documents, r.fitting, r.longer) == (lengths.count(limit), len(fitting), len(lengths) - len(fitting))
        assert r.total_tokens == sum(fitting) and r.fitting_share == len(fitting) / len(lengths)
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert r.lost_tokens == sum(lengths) - r.truncated_tokens
    assert length_histogram(token_lengths(frame(spark).limit(0))).count() == 0
    assert {r.doc_id: r.tokens for r in token_lengths(frame(spark)).collect()} == \
        {k: len(whole(v)) for k, v in TEXTS.items()}
