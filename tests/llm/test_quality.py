import random
import re

from skyledger.llm.quality import judge, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts_follow_their_definitions(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\x0b\f", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 50,
             "😀é #1\n\n \n😀é #1\n😀é #1 \r\n", "a\x85b c　d | <x>"]
    texts += ["".join(rng.choice("abc") + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.randint(5, 400)))
              for _ in range(40)]
    texts += [" ".join(str(rng.randint(0, 40)) for _ in range(300)) * 2]
    docs = spark.createDataFrame([(i, t, None, None, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words long")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in measure(docs).collect()}
    assert got == {i: by_hand(t) for i, t in enumerate(texts)}


def test_clean_documents_stay_and_poor_ones_go(spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    rows, poor = [], set()
    for i in range(600):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(30, 200))]
        if i % 7 == 0:
            poor.add(i)
            words = [w + "###" for w in words] if i % 2 else [w.upper() + "!!" for w in words]
        rows.append((i, "The " + " ".join(words) + ".", rng.choice(["en", "de", None]), f"s{min(i % 9, 4)}"))
    rows += [(900, None, None, None), (901, "short text", "xx", "rare"), (902, " ".join(vocabulary), "xx", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = judge(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == poor | {900, 901}
    assert {r.doc_id for r in got if r.base_failed} == {900, 901}
    assert judge(docs.limit(0)).count() == 0


def test_no_python_runs(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s")], "doc_id long, text string, lang string, source string")
    plan = measure(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
