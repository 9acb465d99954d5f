"""Remove word sequences that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.hashing import Words, chunked, mix, window_hashes

CHUNK = 2 << 20
KEPT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(words: Words, word_hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows, and each one's anchor: the least hash of its word n-grams.

    Equal windows have equal anchors, while neighbouring windows mostly share one,
    so anchors tell cheaply which windows can possibly occur elsewhere.
    """
    starts = words.windows(window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    grams = window_hashes(word_hashes, np.arange(len(words) - gram + 1), gram)
    return starts, sliding_minimum(grams, window - gram + 1)[starts]


def holders(keys: tuple[np.ndarray, ...], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per key and document: its index, if the document is the key's smallest, and if it is alone."""
    order = np.lexsort((doc, *keys))
    same = np.ones(max(0, len(order) - 1), bool)
    for key in keys:
        same &= key[order][1:] == key[order][:-1]
    again = np.concatenate(([False], same & (doc[order][1:] == doc[order][:-1])))
    order, same = order[~again], np.concatenate(([False], same))[~again]
    return order, ~same, ~same & ~np.append(same[1:], False)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _route(first: np.ndarray, key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Where to send an entry: by its key, or, if nothing is left to ask about it, anywhere."""
    return _signed(np.where(first, key, mix(doc.astype(np.uint64))))


def remove_repeats(docs: DataFrame, window: int = 13, gram: int = 5) -> DataFrame:
    """Cut every word covered by a window that also starts in a document of smaller id.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Words are split at ASCII white space and compared unchanged. Windows
    are ``window`` words of one document, judged on the input texts. Returns
    ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words``,
    ``n_removed`` and ``removed``, the cut intervals of word positions, as long as
    they go. Null and empty texts have no words; repeats inside one document stay.

    Every window has a rolling 128-bit hash, and Spark finds each hash's smallest
    document. Before that, the much fewer anchors of the windows are compared, so
    only windows that can repeat are shuffled. Each task first settles what its
    own documents share and asks once per hash, so a passage that very many
    documents hold does not fill one partition. Texts are shuffled once, compressed.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress_text = zstandard.ZstdCompressor().compress
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "packed": pd.Series([compress_text((t or "").encode()) for t in batch["text"]],
                                                    dtype=object)})

    # Both joins below need this filter; stated here, their shuffles of the texts are one and the same.
    packed = texts.mapInPandas(pack, "doc_id long, packed binary").where("doc_id is not null")

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data, ids = [(t or "").encode() for t in batch["text"]], batch["doc_id"].to_numpy(np.int64)
            for part in chunked(data, CHUNK):
                words = Words(data[part])
                starts, anchor = anchors(words, words.hashes(), window, gram)
                doc = ids[part][words.text_of_word()[starts]]
                at, first, alone = holders((anchor,), doc)
                yield pd.DataFrame({"route": _route(first, anchor[at], doc[at]), "anchor": _signed(anchor[at]),
                                    "doc_id": doc[at], "shared": ~alone})

    # In the order that compresses best: equal values side by side, then those with many zero bytes.
    asked = Window.partitionBy("route")
    found = (texts.mapInPandas(find_anchors, "route long, anchor long, doc_id long, shared boolean")
             .select("anchor", "route", "doc_id", "shared", F.min("doc_id").over(asked).alias("low"),
                     F.max("doc_id").over(asked).alias("high"))
             .where("shared or low < high").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))

    def find_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            data, ids = [unpack(t) for t in batch["packed"]], batch["doc_id"].to_numpy(np.int64)
            for part in chunked(data, CHUNK):
                words = Words(data[part])
                hashes = words.hashes()
                starts, anchor = anchors(words, hashes, window, gram)
                wanted = np.concatenate([np.asarray(a, np.int64) for a in batch["anchors"][part]])
                starts = starts[np.isin(anchor, wanted.view(np.uint64))]
                doc = ids[part][words.text_of_word()[starts]]
                one = window_hashes(hashes, starts, window)
                two = window_hashes(words.hashes(1), starts, window, 1)
                at, first, _ = holders((two, one), doc)
                yield pd.DataFrame({"route": _route(first, one[at], doc[at]), "second": np.where(first, _signed(two[at]), 0),
                                    "window": _signed(one[at]), "doc_id": doc[at], "repeated": ~first})

    asked = Window.partitionBy("route", "second")
    repeats = (packed.join(found, "doc_id")
               .mapInPandas(find_windows, "route long, second long, window long, doc_id long, repeated boolean")
               .select("second", "window", "route", "doc_id", "repeated", F.min("doc_id").over(asked).alias("low"))
               .where("repeated or low < doc_id").groupBy("doc_id").agg(F.collect_list("window").alias("windows")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["packed"], batch["windows"]):
                data = unpack(text)
                parts = data.split()
                total, spans = len(parts), []
                if found is not None:
                    words = Words([data])
                    starts = words.windows(window)
                    hashes = window_hashes(words.hashes(), starts, window)
                    starts = starts[np.isin(hashes, np.asarray(found, np.int64).view(np.uint64))]
                    depth = np.bincount(starts, minlength=total + 1) - np.bincount(starts + window, minlength=total + 1)
                    covered = np.cumsum(depth)[:total] > 0
                    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                    spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[0::2], edges[1::2])]
                    parts = list(compress(parts, ~covered))
                rows.append((doc_id, b" ".join(parts).decode(), total, total - len(parts), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_words", "n_removed", "removed"])

    return packed.join(repeats, "doc_id", "left").mapInPandas(cut, KEPT)
