"""Find benchmark items, also edited ones, inside training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from skyledger.llm.hashing import Words, chunked, window_hashes
from skyledger.session import materialize

LEAKS = "doc_id long, item_id long, start long, end long, score double"
BLOCK_BYTES = 8 << 20
PASSAGE_WORDS = 256
SLACK = 12
# Letters are compared in lower case; ASCII punctuation separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@dataclass
class Passages:
    """Benchmark passages as word hashes, and where each of their n-grams occurs."""
    item: list[int]
    words: list[np.ndarray]
    grams: np.ndarray  # distinct n-gram hashes, sorted
    places: list[tuple[np.ndarray, np.ndarray]]  # of each passage: indexes into grams, first and last positions


class GramTable:
    """Finds known n-grams among many; a bit table first turns most others away."""

    def __init__(self, grams: np.ndarray):
        self.grams = grams
        self.seen = np.zeros(1 << 20, bool)
        self.seen[grams >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known hashes, and their indexes in the table."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        if not len(at):
            return at, at
        slot = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        hit = self.grams[slot] == hashes[at]
        return at[hit], slot[hit]


def read_passages(items: list[tuple[int, str | None]], gram: int) -> Passages:
    """Cut items into passages of at most ``PASSAGE_WORDS`` words and hash their n-grams."""
    item, words, hashes = [], [], []
    for item_id, text in items:
        found = Words([(text or "").encode().translate(FOLD)])
        every = found.hashes()
        parts = max(1, -(-len(every) // PASSAGE_WORDS))
        for part in np.array_split(every, parts):
            if len(part) >= gram:
                item.append(item_id)
                words.append(part)
                hashes.append(window_hashes(part, np.arange(len(part) - gram + 1), gram))
    grams = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    places = []
    for h in hashes:
        distinct, first = np.unique(h, return_index=True)
        last = len(h) - 1 - np.unique(h[::-1], return_index=True)[1]
        again = first < last
        places.append((np.searchsorted(grams, np.concatenate((distinct, distinct[again]))),
                       np.concatenate((first, last[again]))))
    return Passages(item, words, grams, places)


def align(text: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman by words: the best local score and where it ends in ``text``.

    A match counts 2, a mismatch, an added and a left-out word -1 each; the score
    is a share of the item's own (all words matching).
    """
    steps = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        np.maximum(new[1:], row[:-1] + np.where(text == word, 2, -1), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (2 * len(item)), end


def _aligned(words: np.ndarray, low: int, high: int, item: np.ndarray,
             least: float) -> Iterator[tuple[int, int, float]]:
    """All separate places between ``low`` and ``high`` that align with ``item``."""
    spans = [(low, min(high, len(words)))]
    while spans:
        low, high = spans.pop()
        region = words[low:high]
        # No score can be above the share of the item's words that the region has.
        if np.isin(item, region).sum() < least * len(item):
            continue
        score, end = align(region, item)
        if score >= least and score:
            _, back = align(region[:end][::-1], item[::-1])
            yield low + end - back, low + end, score
            spans += [(low, low + end - back), (low + end, high)]


def _leaks_of_text(words: np.ndarray, hits: list[tuple[int, int]], passages: Passages,
                   least: float) -> Iterator[tuple[int, int, int, float]]:
    """Aligned passages of one text. ``hits``: (passage, where it would start in the text)."""
    regions: dict[int, list[list[int]]] = defaultdict(list)
    for passage, start in sorted(set(hits)):
        if regions[passage] and start - regions[passage][-1][1] < len(passages.words[passage]):
            regions[passage][-1][1] = start
        else:
            regions[passage].append([start, start])
    for passage, spans in regions.items():
        item = passages.words[passage]
        for first, last in spans:
            low, high = max(0, first - SLACK), max(0, last + len(item) + SLACK)
            for start, end, score in _aligned(words, low, high, item, least):
                yield passages.item[passage], start, end, score


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """The items in blocks of bounded size, one block at a time on the driver."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text or "") + 8
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, gram: int = 3) -> DataFrame:
    """Passages of documents that align with a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``item_id``, ``start``
    and ``end`` (word positions in the document) and ``score``, the alignment's
    share of a perfect one, from ``least`` up. Case and punctuation do not count.
    Null and empty texts, and items of fewer than ``gram`` words, match nothing;
    repeated items are each reported.

    Items are aligned with documents around every n-gram that both have, so any
    ``gram`` unchanged words in a row are enough to find a copy. Items are sent to
    the tasks in blocks of bounded size, and documents are never shuffled.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    found = spark.createDataFrame([], LEAKS)
    for block in _blocks(benchmark):
        passages = read_passages(block, gram)
        if not len(passages.grams):
            continue
        sent = spark.sparkContext.broadcast(passages)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = sent.value
            holders: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for passage, (numbers, positions) in enumerate(known.places):
                for number, position in zip(numbers.tolist(), positions.tolist()):
                    holders[number].append((passage, position))
            table = GramTable(known.grams)
            for batch in batches:
                data, ids = [(t or "").encode().translate(FOLD) for t in batch["text"]], batch["doc_id"].to_numpy()
                rows = []
                for part in chunked(data):
                    words = Words(data[part])
                    hashes, starts = words.hashes(), words.windows(gram)
                    at, numbers = table.find(window_hashes(hashes, starts, gram))
                    at = starts[at]
                    text_of = np.searchsorted(words.first, at, side="right") - 1
                    for text in np.unique(text_of):
                        low, high = words.first[text], words.first[text + 1]
                        mine = text_of == text
                        hits = [(passage, int(p - low) - position) for p, number in zip(at[mine], numbers[mine].tolist())
                                for passage, position in holders[number]]
                        rows += [(ids[part][text], *leak)
                                 for leak in _leaks_of_text(hashes[low:high], hits, known, least)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "score"])

        found = found.union(materialize(texts.mapInPandas(search, LEAKS), "leaks"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item (see ``find_leaks``), all columns kept."""
    leaked = find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
