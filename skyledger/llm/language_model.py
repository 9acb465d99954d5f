"""Log-probabilities of whole documents by a recurrent model trained on the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.gru import END, Model, Shape
from skyledger.llm.hashing import Words, chunked, mix
from skyledger.session import materialize

COMMON_WORDS = 1 << 17
MODELS_AT_ONCE = 8


def word_hashes(texts: list[bytes], tails: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, their classes by last two bytes, and how many words each text has."""
    hashes, groups, counts = [], [], []
    for part in chunked(texts):
        words = Words([t.lower() for t in texts[part]])
        last = words.data[words.ends - 1].astype(np.uint64)
        before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
        hashes.append(words.hashes().view(np.int64))
        groups.append((mix(last + (before << np.uint64(8))) % np.uint64(tails)).astype(np.int64))
        counts.append(np.diff(words.first))
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) if x else empty for x in (hashes, groups, counts))


class Vocabulary:
    """Counts of the corpus's common words, the model's own words, and totals of the rest."""

    def __init__(self, common: pd.DataFrame, rest: pd.DataFrame, shape: Shape, least: int):
        self.shape, self.least = shape, least
        common = common.sort_values(["n", "word"], ascending=[False, True])
        own = common[common["word"] != END][:shape.words - 1]
        ids = pd.concat([common[common["word"] == END], own])
        self.counts = np.zeros(shape.words)
        self.counts[0] = 0
        numbers = np.where(ids["word"] == END, 0, np.arange(len(ids)) + (0 if END in set(ids["word"]) else 1))
        self.counts[numbers] = ids["n"]
        order = np.argsort(ids["word"].to_numpy())
        self.words, self.ids = ids["word"].to_numpy(np.int64)[order], numbers[order]
        order = np.argsort(common["word"].to_numpy())
        self.common, self.n = common["word"].to_numpy(np.int64)[order], common["n"].to_numpy(np.int64)[order]
        # Tokens and distinct words of each tail class: all but the model's own words.
        self.tail_tokens, self.tail_words = np.zeros(shape.tails), np.zeros(shape.tails)
        self.tail_tokens[rest["tail"]], self.tail_words[rest["tail"]] = rest["n"], rest["words"]
        np.subtract.at(self.tail_tokens, own["tail"].to_numpy(np.int64), own["n"].to_numpy())
        np.subtract.at(self.tail_words, own["tail"].to_numpy(np.int64), 1)

    @staticmethod
    def _find(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
        return at, table[at] == hashes

    def encode(self, hashes: np.ndarray, groups: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """Each text's ids for the model, with the end token."""
        at, known = self._find(self.words, hashes)
        ids = np.where(known, self.ids[at] if len(self.ids) else 0, self.shape.words + groups)
        stops = np.cumsum(counts)
        return np.split(np.insert(ids, stops, END), (stops + np.arange(1, len(stops) + 1))[:-1])


def _average(models: DataFrame) -> np.ndarray | None:
    """The mean of the tasks' models, weighted by what they read; few are held at once."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, weight = 0.0, 0.0
        for batch in batches:
            for w, values in zip(batch["weight"], batch["model"]):
                total, weight = total + w * np.frombuffer(values, np.float32).astype(np.float64), weight + w
        if weight:
            yield pd.DataFrame({"weight": [weight], "model": [(total / weight).astype(np.float32).tobytes()]})

    models = materialize(models, "models")
    while (n := models.count()) > MODELS_AT_ONCE:
        models = materialize(models.repartition(-(-n // MODELS_AT_ONCE)).mapInPandas(add, models.schema), "models")
    rows = models.collect()
    weight = sum(r.weight for r in rows)
    return sum(r.weight / weight * np.frombuffer(r.model, np.float32) for r in rows).astype(np.float32) if rows else None


def score_documents(docs: DataFrame, held_out: Column, shape: Shape = Shape(), rounds: int = 4,
                    rate: float = 0.05) -> DataFrame:
    """Train a language model on all documents that are not ``held_out`` and score every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Letters A-Z are lower-cased; tokens are the words between ASCII white space and
    one end token, so null and empty texts have one token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and ``score``
    (log10 probability by the model).

    Word counts cover the whole training set. The model is a gated recurrent
    network with class-factored output (see ``gru``); words outside its own
    vocabulary are predicted by a class of like endings and their share in it.
    Every training document is read whole, once: in each of ``rounds`` rounds the
    tasks learn from a part of their own documents, starting from the mean of the
    last round's models. Nothing but word counts and models leaves a task.
    """
    texts = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = texts.where("not held_out")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, groups, _ = word_hashes([(t or "").encode() for t in batch["text"]], shape.tails)
            words, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pd.DataFrame({"word": np.append(words, END), "tail": np.append(groups[at], -1),
                                "n": np.append(n, len(batch))})

    counts = materialize(training.mapInPandas(count, "word long, tail long, n long").where("n > 0").groupBy("word")
                         .agg(F.min("tail").alias("tail"), F.sum("n").alias("n")), "word-counts")
    # The common words are those from a power of two upwards that leaves a bounded number.
    levels = {r.level: r.words for r in counts.groupBy(F.floor(F.log2("n")).alias("level"))
              .agg(F.count(F.lit(1)).alias("words")).collect()}
    held, least = 0, 1 << max(levels, default=0) + 1
    for level in sorted(levels, reverse=True):
        held += levels[level]
        if held > COMMON_WORDS:
            break
        least = 1 << level if level > min(levels) else 1
    rest = counts.where("tail >= 0").groupBy("tail").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
    vocabulary = Vocabulary(counts.where(F.col("n") >= least).toPandas(), rest.toPandas(), shape, least)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    context = docs.sparkSession.sparkContext
    words = context.broadcast(vocabulary)
    model = Model.start(shape, vocabulary.counts, vocabulary.tail_tokens).values

    for turn in range(rounds):
        start = context.broadcast(model)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            mine, read = Model(shape, start.value), 0
            for batch in batches:
                found = word_hashes([(t or "").encode() for t in batch["text"]], shape.tails)
                mine.read(words.value.encode(*found), rate)
                read += len(found[0]) + len(batch)
            if read:
                yield pd.DataFrame({"weight": [float(read)], "model": [mine.values.tobytes()]})

        part = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn)
        mean = _average(part.mapInPandas(learn, "weight double, model binary"))
        model = model if mean is None else mean
    trained = context.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, reader = words.value, Model(shape, trained.value)
        whole = np.log10(known.tail_tokens + known.tail_words + 1)
        ended = np.log10(known.counts[0] + 1)
        for batch in batches:
            hashes, groups, n = word_hashes([(t or "").encode() for t in batch["text"]], shape.tails)
            by_model = reader.read(known.encode(hashes, groups, n))
            at, common = known._find(known.common, hashes)
            logs = np.where(common, np.log10((known.n[at] if len(known.n) else 0) + np.ones(len(hashes))), 0.0)
            tail = ~known._find(known.words, hashes)[1]
            text = np.repeat(np.arange(len(n)), n)
            add = lambda values: np.bincount(text, values, len(n))
            edges = np.cumsum(add(~common).astype(np.int64))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": n + 1,
                "known": add(common).astype(np.int64) + int(known.counts[0] > 0), "base": add(logs) + ended,
                "model": by_model + add(np.where(tail, logs - whole[groups], 0.0)),
                "rare": np.split(hashes[~common], edges[:-1])})

    scored = materialize(texts.mapInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, known long, base double, model double, "
               "rare array<long>"), "scores")
    rare = (scored.select("doc_id", F.explode("rare").alias("word"))
            .join(counts.where(F.col("n") < least).select("word", "n"), "word")
            .groupBy("doc_id").agg(F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count(F.lit(1)).alias("more")))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + logs).alias("score"))
