"""Keep one of all lines that are equal or nearly equal, over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, combinations
from math import ceil, comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.hashing import mix
from skyledger.operators.components import components
from skyledger.session import materialize

BASE = 0x9E3779B97F4A7C15
CHUNK_CHARS = 1 << 18
BLOCK_HASHES = 1 << 16
LIST_CHARS = 1 << 17  # lists compared at once: their arrays stay in the processor's cache
MARKS = 1 << 16
FILTER_BITS = 26
JOINED_LINES = 64


def line_id(line: str) -> int:
    """Spark's ``xxhash64`` of a line."""
    value = xxhash.xxh64_intdigest(line.encode(), 42)
    return value - (1 << 64) if value >> 63 else value


def shingles(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` characters of each line, and where each line's hashes begin.

    A shorter line is one shingle. No line may be empty.
    """
    points = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4")
    values = np.zeros(len(points) + size, np.uint64)
    np.add(points, 1, out=values[:len(points)], dtype=np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(lengths)
    rolled = np.zeros(len(points), np.uint64)
    for i in range(size - 1, -1, -1):
        rolled *= np.uint64(BASE)
        rolled += values[i:i + len(points)]
    short = lengths < size
    at, whole = (ends - lengths)[short], np.zeros(np.count_nonzero(short), np.uint64)
    for i in range(size - 1, -1, -1):
        whole = whole * np.uint64(BASE) + np.where(lengths[short] > i, values[at + i], np.uint64(0))
    rolled[at] = whole
    begun = np.ones(len(points), bool)
    for i in range(1, size):  # no shingle begins at a line's last characters
        begun[(ends - i)[lengths > i]] = False
    counts = np.maximum(lengths - size + 1, 1)
    return mix(rolled[begun]), np.cumsum(counts) - counts


def signatures(lines: list[str], size: int, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """MinHash signatures of the lines' character shingles: ``bands`` keys a line, and a sketch.

    A key stands for ``rows`` MinHash values. The sketch has one bit of each of the
    first 64 values, so similar lines differ in few bits of it.
    """
    hashes, begins = shingles(lines, size)
    factors = np.random.default_rng(7).integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    # Blocks of lines whose arrays stay in the processor's cache over all factors.
    least = np.empty((len(factors), len(lines)), np.uint32)
    firsts = np.flatnonzero(np.diff(begins // BLOCK_HASHES, prepend=-1)).tolist()
    for first, end in zip(firsts, [*firsts[1:], len(lines)]):
        held = hashes[begins[first]:begins[end] if end < len(lines) else None]
        starts = begins[first:end] - begins[first]
        low, high = held.astype(np.uint32), (held >> np.uint64(32)).astype(np.uint32)
        values = np.empty_like(low)
        for i, factor in enumerate(factors):
            np.multiply(low, factor, out=values)
            values += high
            np.minimum.reduceat(values, starts, out=least[i, first:end])
    keys = np.zeros((bands, len(lines)), np.uint64)
    sketch = np.zeros(len(lines), np.uint64)
    for i, value in enumerate(least):
        keys[i // rows] = mix(keys[i // rows] ^ (value.astype(np.uint64) + np.uint64((i + 1) * BASE % (1 << 64))))
        if i < 64:
            sketch |= (value * np.uint32(0x9E3779B1) >> np.uint32(31)).astype(np.uint64) << np.uint64(i)
    return keys.T, sketch


def most_differing(values: int, least: float) -> int:
    """How many of ``values`` sketch bits may differ between lines with a similarity of ``least``.

    Each bit differs with a chance of half the dissimilarity; under one pair in
    10,000 goes beyond the result.
    """
    chance, beyond = (1 - least) / 2, 1.0
    for k in range(values + 1):
        beyond -= comb(values, k) * chance ** k * (1 - chance) ** (values - k)
        if beyond < 1e-4:
            return k
    return values


def close_sets(sketches: np.ndarray, differing: int) -> list[np.ndarray]:
    """Places of sketches joined by steps of at most ``differing`` bits, in sets of two or more."""
    sets, waiting = [], np.arange(len(sketches))
    while len(waiting) > 1:
        found, front, waiting = [waiting[:1]], [waiting[0]], waiting[1:]
        while front and len(waiting):
            near = np.bitwise_count(sketches[waiting] ^ sketches[front.pop()]) <= differing
            if near.any():
                found.append(waiting[near])
                front += waiting[near].tolist()
                waiting = waiting[~near]
        if len(found) > 1:
            sets.append(np.concatenate(found))
    return sets


def similar_links(lines: list[str], ids: np.ndarray, size: int, least: float) -> list[tuple[int, int]]:
    """Links joining all lines whose shingle sets have a Jaccard similarity of ``least`` or more."""
    return links_of_lists([(ids, lines)], size, least)


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``begin`` to ``begin + size - 1`` of several ranges, one range after another."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def links_of_lists(lists: Sequence[tuple[Sequence[int], list[str]]], size: int, least: float) -> list[tuple[int, int]]:
    """The links of ``similar_links`` inside each of several lists of ids and lines.

    In each step one line of every list is compared with the lines of its list that
    have no link yet. Their similarity is bounded at once, by marks in a small table of
    hash values; the few pairs within the bound are compared exactly. Linked lines are
    not compared again, so a group of near copies gives about one link per line.
    """
    if not lists:
        return []
    hashes, begins = shingles([x for _, held in lists for x in held], size)
    # Each line's distinct shingles in order: the line's number in the upper bits, the hash in the others.
    count, upper = len(begins), np.uint64(len(begins).bit_length())
    lower = np.uint64(64) - upper
    owner = np.arange(count + 1, dtype=np.uint64) << lower
    sets = np.sort(np.repeat(owner[:-1], np.diff(np.append(begins, len(hashes)))) | hashes >> upper)
    sets = sets[np.append(True, sets[1:] != sets[:-1])]
    bounds = np.searchsorted(sets, owner)
    begins, sizes = bounds[:-1], np.diff(bounds)

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many shingles the lines ``a`` and ``b`` of each pair share."""
        pairs = np.arange(len(a), dtype=np.uint64) << lower
        both = np.sort(np.concatenate([sets[_ranges(begins[x], sizes[x])] ^ np.repeat(owner[x] ^ pairs, sizes[x])
                                       for x in (a, b)]))
        return np.bincount((both[1:][both[1:] == both[:-1]] >> lower).astype(np.int64), minlength=len(a))

    ids = np.concatenate([np.asarray(x, np.int64) for x, _ in lists])
    left = [len(x) for x, _ in lists]
    group = np.repeat(np.arange(len(lists)), left)
    following = (np.cumsum(left) - left).tolist()
    # Every list has slots of its own in the table, as far as there is room.
    slots = (sets.astype(np.int64) + np.repeat(group * 40503, sizes)) & (MARKS - 1)
    marked = np.zeros(MARKS, np.int32)
    flags = bytearray(b"\1" * count)  # lines without a link; the array shares its memory
    waiting = np.frombuffer(flags, bool)
    fronts: list[list[int]] = [[] for _ in lists]
    current = np.zeros(len(lists), np.int64)
    links, lines, held, starts = [], np.arange(count), slots, begins
    active = range(len(lists))
    while True:
        for i in active:
            if left[i] and not fronts[i]:
                following[i] = flags.index(1, following[i])
                flags[following[i]] = 0
                fronts[i].append(following[i])
                left[i] -= 1
        active = [i for i in active if left[i]]
        if not active:
            return links
        current[active] = chosen = np.array([fronts[i].pop() for i in active])
        own = slots[_ranges(begins[chosen], sizes[chosen])]
        if 2 * np.count_nonzero(waiting) < len(lines):
            lines = np.flatnonzero(waiting)
            held, starts = slots[_ranges(begins[lines], sizes[lines])], np.cumsum(sizes[lines]) - sizes[lines]
        marked[own] = 1
        most = np.add.reduceat(marked[held], starts)
        marked[own] = 0
        one, each = current[group[lines]], sizes[lines]
        most = np.minimum(most, np.minimum(each, sizes[one]))
        near = waiting[lines] & (most >= least * (each + sizes[one] - most))
        a, b = one[near], lines[near]
        shared = common(a, b)
        similar = shared >= least * (sizes[a] + sizes[b] - shared)
        a, b = a[similar], b[similar]
        links += zip(ids[a].tolist(), ids[b].tolist())
        for i, line in zip(group[b].tolist(), b.tolist()):
            flags[line] = 0
            fronts[i].append(line)
            left[i] -= 1


def _distinct_lines(texts: pd.Series) -> Iterator[tuple[list[str], np.ndarray]]:
    """Distinct lines with a word, in blocks of bounded size, and their ids."""
    known: dict[str, None] = {}
    held = 0
    for text in texts:
        for line in (text or "").split("\n"):
            if line not in known and line.strip(" \t\r\x0b\x0c"):
                known[line] = None
                held += len(line)
                if held >= CHUNK_CHARS:
                    yield list(known), np.array([line_id(x) for x in known], np.int64)
                    known, held = {}, 0
    if known:
        yield list(known), np.array([line_id(x) for x in known], np.int64)


def _deal(keys: np.ndarray, ids: np.ndarray, sketch: np.ndarray, hot: dict[int, int]) -> pd.DataFrame:
    """One row per key and line. A hot key's lines are dealt into blocks, of which every two meet under a key."""
    table = pd.DataFrame({"key": keys.T.ravel(), "line": np.tile(ids, keys.shape[1]),
                          "sketch": np.tile(sketch.view(np.int64), keys.shape[1])})
    if not hot:
        return table
    is_hot = table["key"].isin(hot.keys())
    parts = [table[~is_hot]]
    for key, rows in table[is_hot].groupby("key"):
        blocks = hot[key]
        own = rows["line"].to_numpy() % blocks
        for other in range(blocks):
            pair = np.minimum(own, other) * blocks + np.maximum(own, other)
            parts.append(rows.assign(key=mix(np.uint64(key % (1 << 64)) + pair.astype(np.uint64)).view(np.int64)))
    return pd.concat(parts)


def _candidate_sets(differing: int, list_limit: int):
    """Sets of lines with a common key and close sketches, from rows sorted by key.

    One row per set and line. Small sets with the same first line are one set: lines
    that have several keys in common are then compared once, not once for each key.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):
            table, end = rest, rest.shape[1]
            if batch is not None:
                table = np.concatenate((rest, batch[["key", "line", "sketch"]].to_numpy(np.int64).T), axis=1)
                end = np.searchsorted(table[0], table[0, -1]) if table.shape[1] else 0  # the last key may go on
            rest, table = table[:, end:], table[:, :end]
            same = table[0, 1:] == table[0, :-1]
            table = table[:, np.append(same, False) | np.append(False, same)[:end]] if end else table
            key, line, sketch = table[:, np.lexsort((table[1], table[0]))]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (line[1:] != line[:-1])
            key, line, sketch = key[new], line[new], sketch[new].view(np.uint64)
            begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, int)
            sizes = np.diff(np.append(begins, len(key)))
            two = begins[sizes == 2]
            two = two[np.bitwise_count(sketch[two] ^ sketch[two + 1]) <= differing]
            names, found = [line[two], line[two]], [line[two], line[two + 1]]
            for begin, n in zip(begins[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                for places in close_sets(sketch[begin:begin + n], differing):
                    lines = np.sort(line[begin + places])
                    if len(lines) <= min(JOINED_LINES, list_limit):
                        names.append(np.full(len(lines), lines[0]))
                        found.append(lines)
                        continue
                    parts = np.array_split(lines, -(-len(lines) // list_limit))
                    # Every two blocks of a long set are compared.
                    for part in [lines] if len(parts) == 1 else map(np.concatenate, combinations(parts, 2)):
                        names.append(np.full(len(part), np.bitwise_xor.reduce(mix(part.view(np.uint64))).view(np.int64)))
                        found.append(part)
            yield pd.DataFrame({"list": np.concatenate(names), "line": np.concatenate(found)})
    return run


def fuzzy_links(docs: DataFrame, least: float, size: int, bands: int, rows: int, list_limit: int,
                sampled: float) -> DataFrame:
    """Links ``a``, ``b`` between the ids of different lines with a similarity of ``least`` or more."""
    spark, texts = docs.sparkSession, docs.select("text")

    def keyed(hot: dict[int, int]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lines, ids in _distinct_lines(batch["text"]):
                    keys, sketch = signatures(lines, size, bands, rows)
                    yield _deal(np.ascontiguousarray(keys).view(np.int64), ids, sketch, hot)
        return run

    # Keys with more lines than an average task are found in a sample; it decides only how rows are dealt.
    schema = "key long, line long, sketch long"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = materialize(texts.sample(sampled, seed=1).mapInPandas(keyed({}), schema).select("key"), "key-sample")
    share = max(sample.count() / tasks, 32)
    counts = sample.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share)
    hot = {r["key"]: ceil(r["n"] / share) for r in counts.collect()}  # fewer keys than tasks
    lists = materialize(
        texts.mapInPandas(keyed(hot), schema).repartition("key").sortWithinPartitions("key")
        .mapInPandas(_candidate_sets(most_differing(min(64, bands * rows), least), list_limit), "list long, line long")
        .distinct(), "line-lists")

    # A fixed-size bit table of the wanted lines, so that few others are shuffled with their text.
    bit = F.pmod(F.col("line"), F.lit(1 << FILTER_BITS))
    wanted = (lists.groupBy(F.shiftright(bit, 6).alias("word"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(line, 64) as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[wanted.column("word").to_numpy()] = wanted.column("bits").to_numpy()
    sent = spark.sparkContext.broadcast(table)

    def wanted_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lines, ids in _distinct_lines(batch["text"]):
                at = ids % (1 << FILTER_BITS)
                pick = np.flatnonzero(sent.value[at >> 6] >> (at & 63) & 1)
                # Without its type, an empty column would pass for numbers.
                yield pd.DataFrame({"line": ids[pick], "text": pd.Series([lines[i] for i in pick], dtype=object)})

    line_texts = (texts.mapInPandas(wanted_lines, "line long, text string")
                  .groupBy("line").agg(F.first("text").alias("text")))

    def links(lists: list[tuple[list[int], list[str]]]) -> pd.DataFrame:
        return pd.DataFrame(links_of_lists(lists, size, least), columns=["a", "b"])

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists: list[tuple[list[int], list[str]]] = []
        current, chars = None, 0
        for batch in batches:
            for group, line, text in zip(batch["list"], batch["line"], batch["text"]):
                if group != current:
                    if chars >= LIST_CHARS:
                        yield links(lists)
                        lists, chars = [], 0
                    current = group
                    lists.append(([], []))
                lists[-1][0].append(line)
                lists[-1][1].append(text)
                chars += len(text)
        yield links(lists)

    return (lists.join(line_texts, "line").repartition("list").sortWithinPartitions("list")
            .mapInPandas(verify, "a long, b long"))


def line_classes(docs: DataFrame, least: float = 0.8, size: int = 5, bands: int = 12, rows: int = 4,
                 list_limit: int = 8192, sampled: float = 0.01) -> DataFrame:
    """Put every line of every document in a class of equal and nearly equal lines.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Lines are
    split at newlines; lines without a word are not in the result, nor are null
    and empty texts. Returns ``doc_id``, ``line`` (its number, from 0),
    ``class_doc_id`` and ``class_line`` (the class's first line, by document id)
    and ``kept``, true for that line alone.

    Two lines are linked if the sets of their ``size``-character shingles have a
    Jaccard similarity of ``least`` or more; classes are what links connect. Short
    shingles let one changed letter pass in a line of about 50 characters.
    Candidates share one of ``bands`` keys of ``rows`` MinHash values each, which
    finds a pair at 0.8 in over 99.7 of 100 cases. Those whose sketches of one bit
    a MinHash value are close too have their texts compared exactly. Keys shared by
    very many lines are looked for in a share ``sampled`` of the documents, and
    their lines spread over tasks; the result does not depend on it.
    """
    links = fuzzy_links(docs, least, size, bands, rows, list_limit, sampled)
    classes = components(links)
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .where(F.col("content").rlike(r"[^ \t-\r]"))
             .select("doc_id", "line", F.xxhash64("content").alias("node")))
    classed = (lines.join(classes, "node", "left")
               .select("doc_id", "line", F.coalesce("component", "node").alias("class")))
    classed = materialize(classed, "line-classes")
    # Written, so that the join shuffles both sides and can split the class of a very common line.
    first = materialize(classed.groupBy("class").agg(F.min(F.struct("doc_id", "line")).alias("first")), "first-lines")
    return classed.join(first, "class").select(
        "doc_id", "line", F.col("first.doc_id").alias("class_doc_id"), F.col("first.line").alias("class_line"),
        ((F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.line") == F.col("line"))).alias("kept"))


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Cut every line that is not the first of its class (see ``line_classes``).

    All documents and columns stay; a document of which no line is left has an
    empty text.
    """
    gone = "_" + max(docs.columns, key=len)  # longer than any other name
    cut = (line_classes(docs, **options).where("not kept").groupBy("doc_id").agg(F.collect_list("line").alias(gone)))
    lines = F.split("text", "\n")
    left = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone)))
    text = F.array_join(F.transform(F.array(lines), lambda all_lines: F.array_join(
        F.transform(left, lambda i: F.get(all_lines, i)), "\n")), "")
    return (docs.join(cut, "doc_id", "left")
            .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(text)).select(docs.columns))
