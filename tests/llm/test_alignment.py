import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from skyledger.llm.alignment import align, tokenizer_files, with_link_counts
from skyledger.session import materialize

TEXTS = ["It's a café; DON'T  12345 stop!\n\n next", None, "", " ", "naïve\x85next é　x ", "a<|endoftext|>b <s> 日本語 😀😀 ﬁ",
         "a piece ▁ of its own", "word " * 5000, "unbelievable tokenization", "gap" + " " * 60_000 + "\n.", "x\x00y\t\t", "It's a café; DON'T  12345 stop!\n\n next"]


def spans(parts):
    out, at = [], 0
    for token, data in parts:
        out.append((token, at, at + len(data)))
        at += len(data)
    return out


def plain_tokens(text, a, b):
    """Tokens as (id, start, end), found one by one."""
    if not text:
        return [], []
    spell = decoders.ByteLevel()
    side_a, seen = [], ""
    ids = a.encode(" " + text, add_special_tokens=False).ids
    raw = (" " + text).encode()
    names = [a.id_to_token(i) for i in ids]
    assert spell.decode(names) == " " + text
    side_a = spans([(i, n) for i, n in zip(ids, names)])  # one letter of a name is one byte
    side_b = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        side_b.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(x for _, x in side_b) != raw:
        return [], []
    return side_a, spans(side_b)


def brute_force(texts):
    files = tokenizer_files()
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    tokens = {k: plain_tokens(t, a, b) for k, t in texts.items()}
    links = {}
    for k, (x, y) in tokens.items():
        links[k], first = [], 0
        for i, s, e in x:
            while first < len(y) and y[first][2] <= s:
                first += 1
            for j, s2, e2 in y[first:first + (e - s) + 1]:
                if s2 < e and s < e2:
                    links[k].append((i, j))
    counts = Counter(p for found in links.values() for p in found)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    out = {}
    for k, (x, y) in tokens.items():
        groups, ends = [], sorted({e for *_, e in x} & {e for *_, e in y})
        for low, high in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, s, e in side if low < e <= high) for side in (x, y))
                          if len(ends) < 500 else "")
        out[k] = (len(x), len(y), len(ends), len(links[k]), sum(counts[p] == most[p[1]] for p in links[k]),
                  sum(counts[p] for p in links[k]), ";".join(groups) if len(ends) < 500 else None)
    return out


def test_links_and_groups_equal_brute_force(spark):
    rng = random.Random(4)
    texts = dict(enumerate([*TEXTS, *("".join(rng.choices("abcdeit  '.é\n1日", k=rng.randint(1, 200))) for _ in range(60))]))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()],
                                 "doc_id long, text string, groups string, _row int").repartition(4)
    expected = brute_force(texts)
    aligned = materialize(align(docs), "aligned")
    for sent in (1 << 19, 40, 0):  # all counts are sent to the workers, some, none
        rows = with_link_counts(aligned, sent_pairs=sent).collect()
        assert len(rows) == len(texts)
        for r in rows:
            want = expected[r.doc_id]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == want[:6], texts[r.doc_id]
            assert want[6] is None or r.groups == want[6]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(materialize(align(empty), "aligned")).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [(r.n_a, r.n_links, r.count_sum, r.groups) for r in with_link_counts(materialize(align(blank), "aligned")).collect()] \
        == [(0, 0, 0, "")] * 2
