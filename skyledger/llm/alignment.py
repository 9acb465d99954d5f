"""Align the tokens that two tokenizers make of the same texts, by their byte ranges.

Within a batch, all tokens lie on one line of bytes. A merge_asof from each side,
keyed by document, finds the other side's token that covers each token's start;
both directions together give every pair of tokens that overlap. Places where
tokens of both sides end cut a text into groups that stand for the same bytes.

A text has no tokens on either side if it is null or empty, or if one side's
tokens do not spell it byte for byte. Texts are read whole, and repeated rows are
aligned row by row.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm.bpe import byte_of_letter
from skyledger.llm.encoding import chunked_texts
from skyledger.session import materialize

BATCH_CHARS = 1 << 20
HELD_PAIRS = 1 << 20
SENT_PAIRS = 1 << 19  # at most so many pair counts, about 9 MB, are sent to the workers
# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_GAP = re.compile(r"\s{50000}")
_aligners: dict[tuple[str, str], Aligner] = {}


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The byte-level and the word-piece tokenizer in ``folder``, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


class Aligner:
    """Side A: a byte-level tokenizer, given a space and the text. Side B: a piece model, which adds the space."""

    def __init__(self, byte_file: str, piece_file: str):
        slow = Tokenizer.from_file(byte_file)
        slow.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=piece_file)
        letters, names = byte_of_letter(), slow.get_vocab()
        special = {t["content"] for t in json.loads(slow.to_str())["added_tokens"]}
        spelled = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            spelled[i] = name.encode() if name in special else bytes(map(letters.__getitem__, name))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        fast = tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            spelled[i]: i for name, i in names.items() if name not in special})
        # The fast encoder gives the same ids, but fails on very long runs of white space.
        self.a = lambda text: (slow.encode(text, add_special_tokens=False).ids if LONG_GAP.search(text)
                               else fast.encode_ordinary(text))
        self.spelled = [pa.array(spelled, pa.binary()), pa.array(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(pieces)], pa.binary())]
        self.sizes = [np.diff(np.frombuffer(s.buffers()[1], np.int32, len(s) + 1)).astype(np.int64) for s in self.spelled]
        self.numbers = pa.array([f"{i}{end}" for i in range(max(map(len, self.spelled))) for end in ",|;"], pa.string())
        if max(map(len, self.spelled)) > 1 << 16:
            raise ValueError("a vocabulary of over 65,536 tokens")

    def tokens(self, texts: Sequence[str | None]) -> list[list[np.ndarray]]:
        """For side A and side B, each text's ids."""
        sides = [[np.array(array("H", ids), "<u2") for ids in side]
                 for side in ([self.a(" " + t) if t else [] for t in texts], self.b.encode([t or "" for t in texts], num_threads=1))]
        same, none = [bool(t) for t in texts], np.zeros(0, "<u2")
        for side, spelled in zip(sides, self.spelled):
            data, bounds = joined(spelled, side)
            same = [ok and data[a:b] == b" " + t.encode() for ok, a, b, t in zip(same, bounds, bounds[1:], texts)]
        return [[ids if ok else none for ok, ids in zip(same, side)] for side in sides]

    def ends(self, a: Sequence[np.ndarray], b: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Where each token ends, on one line of bytes for all texts."""
        return tuple(np.cumsum(size[np.concatenate(side)]) for size, side in zip(self.sizes, (a, b)))

    def groups(self, a: Sequence[np.ndarray], b: Sequence[np.ndarray]) -> tuple[np.ndarray, list[str]]:
        """The number of groups of each text, and the groups as ``a1,a2|b1;a3|b2,b3``."""
        end_a, end_b = self.ends(a, b)
        at = np.searchsorted(end_b, end_a)
        last_a = end_b[at] == end_a if len(at) else np.zeros(0, bool)
        last_b = np.zeros(len(end_b), bool)
        last_b[at[last_a]] = True
        # Each group's A ids come first, then its B ids.
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.r_[0, np.flatnonzero(last_b) + 1]
        place_a = np.arange(len(end_a)) + upto_b[np.cumsum(last_a) - last_a]
        place_b = np.arange(len(end_b)) + upto_a[np.cumsum(last_b) - last_b]
        codes = np.zeros(len(end_a) + len(end_b), np.int64)
        codes[place_a] = 3 * np.concatenate(a).astype(np.int64) + last_a
        codes[place_b] = 3 * np.concatenate(b).astype(np.int64) + 2 * last_b
        data, bounds = joined(self.numbers, np.split(codes, np.cumsum([len(x) + len(y) for x, y in zip(a, b)])[:-1]))
        counts = np.diff(np.r_[0, np.cumsum(last_a)][np.cumsum([0, *map(len, a)])])
        return counts, [data[x:max(x, y - 1)].decode() for x, y in zip(bounds, bounds[1:])]

    def links(self, a: Sequence[np.ndarray], b: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Every overlapping pair of tokens: its text's index and its ids, as ``b << 32 | a``."""
        sides = []
        for name, ends, size, ids in zip("ab", self.ends(a, b), self.sizes, (a, b)):
            flat = np.concatenate(ids)
            sides.append(pd.DataFrame({"start": ends - size[flat], "text": np.repeat(np.arange(len(ids)), list(map(len, ids))),
                                       name: flat.astype(np.int64)}))
        sides[1]["at"] = np.arange(len(sides[1]))
        covering = pd.merge_asof(sides[0], sides[1], on="start", by="text")
        # B tokens that start together with an A token are linked to it by now.
        at, met = covering["at"].to_numpy(np.int64), np.zeros(len(sides[1]), bool)
        met[at[sides[1]["start"].to_numpy()[at] == covering["start"].to_numpy()]] = True
        inside = pd.merge_asof(sides[1][~met], sides[0], on="start", by="text")
        text, of_a, of_b = (np.r_[covering[c].to_numpy(), inside[c].to_numpy()] for c in ("text", "a", "b"))
        return text, of_b << 32 | of_a


def joined(words: pa.Array, rows: Sequence[np.ndarray]) -> tuple[bytes, list[int]]:
    """The chosen words of all rows in one piece, and where each row begins and ends."""
    if not rows:
        return b"", [0]
    taken = pc.take(words, pa.array(np.concatenate(rows)))
    at = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1) if len(taken) else np.zeros(1, np.int32)
    return (taken.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), at[np.cumsum([0, *map(len, rows)])].tolist()


def aligner(files: tuple[str, str]) -> Aligner:
    """The aligner of two files, loaded once per worker process."""
    if files not in _aligners:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def align(docs: DataFrame, files: tuple[str, str] | None = None) -> DataFrame:
    """``doc_id``, both sides' ids (``a_ids``, ``b_ids``), ``n_a``, ``n_b``, ``n_groups`` and ``groups``.

    Ids are unsigned little-endian 16-bit numbers. ``groups`` holds the groups in
    order, such as ``a1,a2|b1;a3|b2,b3``.
    """
    files = files or tokenizer_files()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, tool = batch.column(1).to_pylist(), aligner(files)
            for part in chunked_texts(texts, BATCH_CHARS):
                a, b = tool.tokens(texts[part])
                counts, groups = tool.groups(a, b)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], *(pa.array([x.tobytes() for x in side], pa.binary())
                                                              for side in (a, b)),
                     *(pa.array(list(map(len, side)), pa.int64()) for side in (a, b)),
                     pa.array(counts, pa.int64()), pa.array(groups, pa.string())],
                    ["doc_id", "a_ids", "b_ids", "n_a", "n_b", "n_groups", "groups"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, a_ids binary, b_ids binary, n_a long, n_b long, n_groups long, groups string")


def _linked(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of batches that begin with ``a_ids`` and ``b_ids``, with the links of their rows."""
    for batch in batches:
        ids = [batch.column(k).to_pylist() for k in (0, 1)]
        for part in chunked_texts(ids[0], BATCH_CHARS):
            sides = [[np.frombuffer(x, "<u2") for x in side[part]] for side in ids]
            yield batch.slice(part.start, part.stop - part.start), *aligner(files).links(*sides)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, order = np.concatenate(keys), np.argsort(np.concatenate(keys), kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(every[order]) != 0][:len(every)])
    return every[order][first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else every


def pair_counts(aligned: DataFrame, files: tuple[str, str] | None = None) -> DataFrame:
    """For each pair of ids that overlap anywhere: ``pair``, ``links`` (how often) and ``best``.

    ``best`` is true for the most frequent pairs of a B id. Tasks add up their
    own links first, so what is shuffled depends on the vocabularies, not on the texts.
    """
    files = files or tokenizer_files()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for _, _, pairs in _linked(batches, files):
            found, times = np.unique(pairs, return_counts=True)
            keys, counts = [*keys, found], [*counts, times]
            if sum(map(len, keys)) > HELD_PAIRS:
                keys, counts = ([x] for x in _summed(keys, counts))
                if len(keys[0]) > HELD_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(counts[0])], ["pair", "links"])
                    keys, counts = [], []
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(keys, counts)], ["pair", "links"])

    found = aligned.select("a_ids", "b_ids").mapInArrow(run, "pair long, links long")
    # A window holds one B id's partners, of which there are no more than A has ids.
    most = F.max("links").over(Window.partitionBy(F.shiftright("pair", 32)))
    return found.groupBy("pair").agg(F.sum("links").alias("links")).select("pair", "links", (F.col("links") == most).alias("best"))


def with_link_counts(aligned: DataFrame, files: tuple[str, str] | None = None, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to each text of ``aligned`` and drop its ids.

    ``count_sum`` adds up, over the text's links, how often their pair of ids is
    linked in all texts; ``n_best`` counts the links whose pair is the most
    frequent one of its B id. The commonest ``sent_pairs`` counts are sent to the
    workers; links of rarer pairs are joined with theirs.
    """
    files = files or tokenizer_files()
    counts = materialize(pair_counts(aligned, files), "pair-counts")
    level = F.floor(F.log2("links")).cast("int")
    room, least = sent_pairs, 63
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # at most 63 rows
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    common = counts.where(F.col("links") >= F.lit(1 << least if least < 63 else (1 << 63) - 1)).toArrow().sort_by("pair")
    # Before the first pair comes one that no text has.
    sent = aligned.sparkSession.sparkContext.broadcast(
        [np.r_[none, common.column(c).to_numpy()] for c, none in (("pair", -1), ("links", 0), ("best", False))])

    kept = [f for f in aligned.schema.fields if f.name not in ("a_ids", "b_ids")]
    schema = StructType([*kept]).add("_row", "long").add("n_links", "long").add("n_best", "long").add(
        "count_sum", "long").add("_rare", ArrayType(LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = sent.value
        for rows, text, pairs in _linked(batches, files):
            order = np.argsort(text, kind="stable")
            text, pairs = text[order], pairs[order]
            at = np.searchsorted(known, pairs, "right") - 1
            hit = known[at] == pairs
            bounds = np.searchsorted(text, np.arange(rows.num_rows + 1))
            sums = [np.r_[0, np.cumsum(x)][bounds] for x in (best[at] & hit, np.where(hit, links[at], 0), ~hit)]
            rare = pa.ListArray.from_arrays(pa.array(sums[2], pa.int32()), pa.array(pairs[~hit], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[2:], *(pa.array(np.diff(x), pa.int64()) for x in (bounds, sums[0], sums[1])), rare],
                names=schema.names)

    numbered = aligned.select("a_ids", "b_ids", *[f.name for f in kept], F.monotonically_increasing_id().alias("_row"))
    scored = materialize(numbered.mapInArrow(run, schema), "common-links")
    rare = (scored.select("_row", F.explode("_rare").alias("pair")).groupBy("_row", "pair").agg(F.count(F.lit(1)).alias("n"))
            .join(counts, "pair").groupBy("_row").agg(
                F.sum(F.col("n") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("n") * F.col("links")).alias("_sum")))
    return scored.join(rare, "_row", "left").select(
        *[f.name for f in kept], "n_links", (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))
