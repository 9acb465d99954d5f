import random

import numpy as np
from tokenizers import Tokenizer

from skyledger.llm.bpe import PairCodec, decode_documents, encode_documents
from skyledger.llm.encoding import tokenizer_path

TEXTS = ["It's a café; DON'T 12345 stop!", None, "", " \n\t ", "naïve space and\x85next é　x" * 3,
         "a<|endoftext|>b 日本語 😀😀 ﬁ", "THE <|ENDOFTEXT|> <|startoftext|>. end <|end<|endoftext|>",
         "ΟΔΟΣ ὈΔΥΣΣΕΎΣ. İstanbul ǅ ß ﬀ Å Å Ａ １２ ½. á. ª º ʰ", "́ x ‍. y　z",
         "aaaaaaa aaaa ----- ========= \x1c\x1f a\x00b", "'S 'LL x'S", "word " * 30_000, "a" * 50_000]


def library():
    return Tokenizer.from_file(tokenizer_path())


def test_ids_and_text_equal_the_library():
    rng = random.Random(3)
    texts = [*TEXTS, *("".join(rng.choices("abcdeeeeaaaattth'-. 12\n", k=400)) for _ in range(100)),
             *("".join(chr(rng.choice([32, rng.randrange(32, 0x2ff), rng.randrange(0x300, 0xd7ff)]))
                       for _ in range(200)) for _ in range(100))]
    codec, plain = PairCodec(tokenizer_path()), library()
    encoded = codec.encode(texts)
    ids = [np.frombuffer(x, "<u4").tolist() for x in encoded]
    assert ids == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert codec.decode(encoded) == [plain.decode(x, skip_special_tokens=False) for x in ids]


def test_merging_one_place_a_round_gives_the_same_ids():
    codec = PairCodec(tokenizer_path())
    assert codec.ordered
    words = [b"aaaaaaa", b"ananananas", b"mississippi", b"thethethe", b"x"]
    lengths = np.array([len(w) for w in words])
    symbols = codec.inner[np.frombuffer(b"".join(words), np.uint8)]
    together = codec.merge(symbols.copy(), lengths)
    codec.ordered = False
    singly = codec.merge(symbols.copy(), lengths)
    assert [x.tolist() for x in together] == [x.tolist() for x in singly]


def test_documents_are_encoded_and_decoded_row_by_row(spark):
    rows = [(i, t, [i], "x") for i, t in enumerate([*TEXTS, TEXTS[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, n_tokens string").repartition(3)
    plain = library()
    got = {r.doc_id: r for r in decode_documents(encode_documents(docs)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids and got[i].n_tokens == len(ids)
        assert got[i].text == plain.decode(ids, skip_special_tokens=False)
    assert decode_documents(encode_documents(docs.limit(0))).count() == 0
