"""Byte-pair encoding and decoding of whole texts, merging many words at once with numpy.

The symbols of all new words of a batch lie in one flat array. Each round looks
every neighbouring pair up by binary search among the vocabulary's sorted pair
keys and merges the lowest-ranked pair of each word, until no word has a pair
left. Words are remembered, so a batch merges only words not met before.

For tokenizer files that drop white space, join nothing across it and have no
decoder of their own. A null or empty text, or one of white space alone, has no
ids and decodes to an empty text. A special token spelled out in a text is
encoded as that token. Repeated rows are encoded row by row.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.encoding import chunked_texts, tokenizer_path

REMEMBERED_WORDS = 500_000
NO_PAIR = np.iinfo(np.int64).max
_codecs: dict[str, PairCodec] = {}


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Letters below U+0100 stand for their own byte; the others stand, in order,
    for the bytes that are left.
    """
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    own = {c: ord(c) for c in letters if ord(c) < 256}
    left = sorted(set(range(256)) - set(own.values()))
    return own | dict(zip([c for c in letters if c not in own], left))


class PairCodec:
    """Encodes and decodes with the merges of one tokenizer file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        parts = json.loads(tokenizer.to_str())
        model, steps = parts["model"], parts["pre_tokenizer"].get("pretokenizers", [{}])
        if parts["decoder"] is not None or steps[0].get("behavior") != "Removed":
            raise ValueError(f"{path}: only tokenizers that drop white space and have no decoder")
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"].encode(): t["id"] for t in parts["added_tokens"]}
        self.special_text = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")")
        self.letters = byte_of_letter()

        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner, self.final = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in self.letters.items():
            self.inner[byte], self.final[byte] = ids[letter], ids[letter + suffix]
        self.size = max(tokenizer.get_vocab().values()) + 1
        left, right, joined = (np.array(x, np.int64) for x in zip(
            *((ids[a], ids[b], ids[a + b]) for a, b in model["merges"])))
        made = np.full(self.size, -1)
        made[joined] = np.arange(len(joined))
        # True if a symbol is always made before it is used: then all places of a pair merge together.
        self.ordered = bool((np.maximum(made[left], made[right]) < np.arange(len(joined))).all()
                            and len(np.unique(joined)) == len(joined))
        keys = left * self.size + right
        self.rank = np.argsort(keys)
        self.keys, self.joined = keys[self.rank], joined

        names = [""] * self.size
        for name, i in tokenizer.get_vocab().items():
            names[i] = name + " "
        self.names = pa.array(names, pa.string())
        self.known: dict[bytes, bytes] = {}

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of ``lengths`` symbols each; returns all symbols and the new lengths."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        done_symbols, done_words = [], []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            pairs = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            found = (self.keys[at] == pairs) & (word[1:] == word[:-1])
            rank = np.r_[np.where(found, self.rank[at], NO_PAIR), NO_PAIR]
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            ended = lowest == NO_PAIR
            done_symbols.append(symbols[ended])
            done_words.append(word[ended])
            places = np.flatnonzero((rank == lowest) & ~ended)
            if self.ordered:
                # Of places that overlap, as in a row of equal letters, take every other one.
                begins = np.r_[True, np.diff(places) != 1][:len(places)]
                start = np.maximum.accumulate(np.where(begins, places, 0))
                places = places[(places - start) % 2 == 0]
            else:
                places = places[np.unique(word[places], return_index=True)[1]]
            symbols[places] = self.joined[rank[places]]
            keep = ~ended
            keep[places + 1] = False
            symbols, word = symbols[keep], word[keep]
        words = np.concatenate(done_words) if done_words else word
        order = np.argsort(words, kind="stable")
        merged = np.concatenate(done_symbols) if done_symbols else symbols
        return merged[order], np.bincount(words, minlength=len(lengths))

    def _pieces(self, word: bytes) -> list[bytes]:
        """The parts of a word that merge on their own; a special token stays whole."""
        text = word.decode()
        if text.isascii() and text.isprintable():
            return [p.encode() for p in self.pattern.findall(text.lower())]
        parts = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
        return [bytes(map(self.letters.__getitem__, part)) for part, _ in parts]

    def _learn(self, words: set[bytes]) -> None:
        split: dict[bytes, list[tuple[bytes, bool]]] = {}
        for word in words:
            runs = self.special_text.split(word) if b"<|" in word else [word]
            split[word] = [(piece, i % 2 == 1) for i, run in enumerate(runs)
                           for piece in ([run] if i % 2 else self._pieces(run))]
        pieces = list({piece for parts in split.values() for piece, special in parts if not special})
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbols, ends = self.inner[data], np.cumsum(lengths)
        symbols[ends - 1] = self.final[data[ends - 1]]
        merged, counts = self.merge(symbols, lengths)
        ids, bounds = merged.astype("<u4").tobytes(), [0, *(4 * np.cumsum(counts)).tolist()]
        coded = {piece: ids[a:b] for piece, a, b in zip(pieces, bounds, bounds[1:])}
        for word, parts in split.items():
            self.known[word] = b"".join(
                self.special[piece].to_bytes(4, "little") if special else coded[piece]
                for piece, special in parts)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Each text's ids as unsigned little-endian 32-bit numbers."""
        split = []
        for text in texts:
            data = (text or "").encode()
            # Special tokens are found before capitals are lowered.
            split.append((data if b"<|" in data else data.lower()).split())
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = words
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, line)) for line in split]

    def decode(self, ids: Sequence[bytes]) -> list[str]:
        """Each text's tokens, special ones included, with a space between them."""
        taken = pc.take(self.names, pa.array(np.frombuffer(b"".join(ids), "<u4")))
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ends = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1)[np.r_[0, np.cumsum(counts)]]
        data = taken.buffers()[2] or b""
        return [bytes(data[a:max(a, b - 1)]).decode() for a, b in zip(ends.tolist(), ends[1:].tolist())]


def codec(path: str) -> PairCodec:
    """The codec for a file, loaded once per worker process."""
    if path not in _codecs:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        _codecs[path] = PairCodec(path)
    return _codecs[path]


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (unsigned little-endian 32-bit numbers) of every text."""
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in chunked_texts(texts):
                ids = codec(path).encode(texts[part])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded``, as :func:`encode_documents` returns it, with the ``text`` its ids stand for."""
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2).to_pylist()
            for part in chunked_texts(ids):
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(codec(path).decode(ids[part]), pa.string())],
                    ["doc_id", "n_tokens", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids binary, text string")
