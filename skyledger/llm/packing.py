"""Pack documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skyledger.llm.encoding import chunked_texts, encoder, tokenizer_path

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long")


class OpenWindows:
    """Windows with room left, in a segment tree over the remaining capacity."""

    def __init__(self, capacity: int):
        self.leaf = 1 << capacity.bit_length()
        self.held = [0] * (2 * self.leaf)  # windows below each node
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaf + room
        while node:
            self.held[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        if room:
            self.at[room].append(window)
            self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the window with the least room that still holds ``size``; its number and room."""
        node, held = self.leaf + size, self.held
        if not held[node]:
            while node > 1 and (node & 1 or not held[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaf:
                node = 2 * node + (not held[2 * node])
        room = node - self.leaf
        self._count(room, -1)
        return self.at[room].pop(), room


def best_fit(sizes: list[int], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """Best-fit decreasing: (window, offset) of every item, and the number of windows."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    opened, windows = OpenWindows(capacity), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        window, room = opened.take(sizes[i]) or (windows, capacity)
        windows += window == windows
        placed[i] = (window, capacity - room)
        opened.add(window, room - sizes[i])
    return placed, windows


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1,
                   pool_tokens: int = 1 << 23) -> DataFrame:
    """Encode documents, cut them to ``length`` and pack the pieces into sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document
    is its token ids and ``end_id``, so null and empty texts still have one token.
    Returns one row per piece: ``doc_id``, ``start`` (its first token's place in
    the document), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Each input split packs its own documents, in pools of about ``pool_tokens``,
    so nothing is shuffled and memory stays bounded; a pool leaves at most a few
    sequences with room. A repeated task packs its split the same way again.
    """
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(path).encode, end_id.to_bytes(4, "little")
        next_id = TaskContext.get().partitionId() << 36
        pieces: list[tuple[int, int, int, bytes, int]] = []
        held = 0

        def packed() -> pd.DataFrame:
            nonlocal next_id
            places, windows = best_fit([p[2] for p in pieces], length)
            out = pd.DataFrame([(*p, next_id + w, o) for p, (w, o) in zip(pieces, places)],
                               columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_id += windows
            return out

        for batch in batches:
            texts = batch["text"].to_list()
            encoded = (ids for part in chunked_texts(texts) for ids in encode(texts[part]))
            for doc_id, ids in zip(batch["doc_id"], encoded):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start:4 * (start + length)]
                    pieces.append((doc_id, start, len(piece) // 4, piece, total))
                held += total
                if held >= pool_tokens:
                    yield packed()
                    pieces, held = [], 0
        if pieces:
            yield packed()

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)
