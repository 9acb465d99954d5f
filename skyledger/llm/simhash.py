"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import components
from skyledger.session import materialize

GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
MASK = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z are lower-cased and words are split at ASCII white space. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = min(shingle_words, len(words))
    counts, total = np.zeros(64, np.int64), len(words) - n + 1
    for low in range(0, total, 1 << 16):  # bounds the memory of a very long text
        high = min(total, low + (1 << 16))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[low:high].tolist(), ends[low + n - 1:high + n - 1].tolist())], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total).view(">i8")[0])


def byte_triples() -> list[tuple[int, int, int]]:
    """Twenty triples of the 8 byte positions such that any 4 positions hold one of them."""
    out = [g for g in GROUPS if len(g) == 3]
    for i, group in enumerate(GROUPS):
        out += [(*pair, one) for pair in combinations(group, 2) for one in GROUPS[(i + 1) % 3]]
    return out


def _posting_key(fp: Column, number: int, triple: tuple[int, int, int]) -> Column:
    parts = [F.shiftleft(F.shiftrightunsigned(fp, 8 * p).bitwiseAND(F.lit(255)), 8 * i)
             for i, p in enumerate(triple)]
    return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2]).bitwiseOR(F.lit(number << 24))


def spanning_links(fps: np.ndarray, ids: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one posting list that are within ``bits`` of each other.

    Pairs are first counted by equal positional bytes; only those with at least
    ``8 - bits`` of them can be close enough and have their bits compared. An id
    that is already linked is not compared again, so few links come out.
    """
    links: list[tuple[int, int]] = []
    waiting = np.arange(len(fps))
    while len(waiting) > 1:
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            at = front.pop()
            differ = fps[waiting] ^ fps[at]
            equal = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = np.flatnonzero(equal >= 8 - bits)
            near = near[np.bitwise_count(differ[near]) <= bits]
            if len(near):
                links += [(int(ids[at]), int(ids[x])) for x in waiting[near]]
                front += waiting[near].tolist()
                waiting = np.delete(waiting, near)
    return links


def _links(bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for fps, ids in zip(batch["fps"], batch["ids"]):
                if len(fps) == 2:
                    if ((int(fps[0]) ^ int(fps[1])) & MASK).bit_count() <= bits:
                        out.append((ids[0], ids[1]))
                else:
                    out += spanning_links(np.asarray(fps, np.int64).view(np.uint64), np.asarray(ids), bits)
            yield pd.DataFrame(out, columns=["a", "b"])
    return run


def close_links(prints: DataFrame, bits: int, list_limit: int) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints (``fp``, ``id``) within ``bits``.

    The links connect exactly what all close pairs would connect; most pairs
    inside a group of near copies are not listed.
    """
    keys = F.array(*[_posting_key(F.col("fp"), i, t) for i, t in enumerate(byte_triples())])
    postings = prints.select("fp", "id", F.explode(keys).alias("key"))
    sizes = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    postings = materialize(postings.join(sizes, "key"), "postings")
    lists = (postings.where(F.col("n") <= list_limit).groupBy("key")
             .agg(F.collect_list(F.struct("fp", "id")).alias("x")).select("x.fp", "x.id").toDF("fps", "ids"))
    links = lists.mapInPandas(_links(bits), "a long, b long")
    # Two fingerprints are within the limit exactly if some value lies within half
    # of it (rounded down) of one and the rest of it of the other. At most 2,081
    # distinct fingerprints lie within 2 bits of a value, so these groups stay
    # small however long the posting list is.
    dense = postings.where(F.col("n") > list_limit).select("fp", "id").distinct()
    meet = dense.select("id", F.col("fp").alias("at"), F.lit(-1).alias("bit"), F.lit(0).alias("flips"))
    for _ in range(bits - bits // 2):
        meet = (meet.withColumn("bit", F.explode(F.sequence(F.least(F.col("bit") + 1, F.lit(64)), F.lit(64))))
                .withColumn("flips", F.col("flips") + (F.col("bit") < 64).cast("int"))
                .withColumn("at", F.when(F.col("bit") < 64, F.col("at").bitwiseXOR(
                    F.expr("shiftleft(1L, bit)"))).otherwise(F.col("at"))))
    met = (meet.groupBy("at").agg(F.collect_set("id").alias("ids"),
                                  F.min(F.when(F.col("flips") <= bits // 2, F.col("id"))).alias("a"))
           .where((F.size("ids") > 1) & F.col("a").isNotNull()).select("a", F.explode("ids").alias("b")))
    return links.union(met.where("a != b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, bits: int = 4, list_limit: int = 4096) -> DataFrame:
    """Fingerprint every document and join those within ``bits`` differing bits.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest document id reachable over any number of links.
    Null and empty texts have fingerprint zero and are linked like any other.

    Fingerprints within 4 bits share at least 4 of their 8 bytes in place, hence
    one of 20 byte triples, by which they are indexed. Posting lists over
    ``list_limit`` take another exact way, see ``close_links``.
    """
    if not 0 <= bits <= 4:
        raise ValueError("bits must lie between 0 and 4")

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fp": [fingerprint(t, shingle_words) for t in batch["text"]]})

    found = materialize(docs.select("doc_id", "text").mapInPandas(prints, "doc_id long, fp long"), "simhash")
    distinct = materialize(found.groupBy("fp").agg(F.min("doc_id").alias("id")), "fingerprints")
    sets = components(close_links(distinct, bits, list_limit))
    owner = (distinct.join(sets, distinct["id"] == sets["node"], "left")
             .select("fp", F.coalesce("component", "id").alias("component_id")))
    return found.join(owner, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
