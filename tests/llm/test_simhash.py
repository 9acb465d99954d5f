import random
from itertools import combinations

import xxhash

from skyledger.llm.simhash import byte_triples, close_links, fingerprint, near_duplicates
from skyledger.operators.components import components

from .helpers import closure


def test_any_four_bytes_hold_an_indexed_triple():
    triples = [set(t) for t in byte_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, x) for x in range(900, 950)] + [(7, 7), (3, 2), (2, 3)]
    want = {k: v for k, v in closure({x for p in links for x in p}, links).items() if k != 7}
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == want
    assert got.count() == len(want)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_what_all_close_pairs_connect(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(3):
        prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in rng.sample(sorted(prints), 90)}
    centre = rng.getrandbits(64)
    prints |= {centre ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)) for _ in range(60)}
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(sorted(prints))]
    frame = spark.createDataFrame(rows, "fp long, id long")
    for bits in (3, 4):
        pairs = [(i, j) for (p, i), (q, j) in combinations(rows, 2) if ((p ^ q) & (1 << 64) - 1).bit_count() <= bits]
        want = closure(range(len(rows)), pairs)
        for limit in (4096, 5):  # the second sends the long posting lists the other way
            links = [tuple(r) for r in close_links(frame, bits, limit).collect()]
            assert closure(range(len(rows)), links) == want


def test_fingerprint_follows_its_definition():
    text = "The cat  sat\non the MAT, the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 4) & (1 << 64) - 1 == want
    assert fingerprint("Two\twords", 4) & (1 << 64) - 1 == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_documents_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(9, long, "x"), (4, long + " more", None), (8, None, "y"), (6, "", "z"), (5, "alone here", None),
            (7, "Alone   here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert {k: v[1] for k, v in got.items()} == {9: 4, 4: 4, 8: 6, 6: 6, 5: 5, 7: 5}
    assert got[8][0] == "0" * 16 and all(len(v[0]) == 16 for v in got.values())
    assert near_duplicates(docs.limit(0)).count() == 0
