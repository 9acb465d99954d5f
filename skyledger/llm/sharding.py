"""Deal documents out to shards of nearly equal size, keeping equal texts together."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialize

BUNDLES_PER_SHARD = 1024
ROWS_PER_RUN = 100_000


def fits(sizes: list[int], capacity: int, shards: int) -> list[int] | None:
    """Best-fit decreasing of sizes in falling order; each one's shard, or None if a shard too few.

    The open shards are kept in order of their remaining capacity, so the
    tightest one that still has room is found by bisection.
    """
    rooms = [(capacity, s) for s in range(shards)]
    out = []
    for size in sizes:
        i = bisect_left(rooms, (size, -1))
        if i == len(rooms):
            return None
        room, shard = rooms.pop(i)
        insort(rooms, (room - size, shard))
        out.append(shard)
    return out


def smallest_capacity(sizes: list[int], shards: int) -> list[int]:
    """Place sizes in ``shards`` shards of the least capacity that best fit decreasing can fill."""
    low = max(max(sizes), -(-sum(sizes) // shards)) if sizes else 0
    found, high = fits(sizes, low, shards), low
    while found is None:
        low, high = high + 1, high + max(1, high // 8)
        found = fits(sizes, high, shards)
    while low < high:
        middle = (low + high) // 2
        better = fits(sizes, middle, shards)
        if better is None:
            low = middle + 1
        else:
            found, high = better, middle
    return found


def shard_documents(docs: DataFrame, shards: int = 16, keep: tuple[str, ...] = ("text",)) -> DataFrame:
    """Give every document a ``shard`` (0 up) and a ``slot`` in it (gapless from 0).

    ``docs`` needs ``doc_id`` (unique) and ``text``; of its other columns, those
    named in ``keep`` are passed along. Also returns ``size``, the text's UTF-8
    bytes plus one (null text: one). Documents with equal texts are one
    indivisible group, null and empty texts alike. No documents give no rows.
    Shard sizes are as equal as the largest group allows.

    Groups above a small share of a shard are placed one by one; all others are
    first joined by hash into at most ``BUNDLES_PER_SHARD`` bundles a shard. So
    the number of items to place is bounded whatever the corpus size.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", *keep, (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                        F.md5(text.cast("binary")).alias("text_hash"))
    bundles = shards * BUNDLES_PER_SHARD
    bundle = F.pmod(F.xxhash64("text_hash"), F.lit(bundles))
    groups = materialize(sized.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")),
                         "groups")
    total, rows = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    large = F.col("bytes") > total // bundles  # at most as many groups as bundles
    item = F.when(large, F.col("text_hash")).otherwise(bundle.cast("string"))
    items = groups.groupBy(item.alias("item")).agg(F.sum("bytes").alias("bytes")).collect()
    items.sort(key=lambda r: (-r["bytes"], r["item"]))
    places = smallest_capacity([r["bytes"] for r in items], shards)
    spark = docs.sparkSession
    placed = spark.createDataFrame([(r["item"], s) for r, s in zip(items, places)], "item string, shard int")
    # Both tables have at most two rows per bundle.
    single = F.broadcast(placed.where(F.length("item") == 32).withColumnRenamed("item", "text_hash"))
    joined = F.broadcast(placed.where(F.length("item") < 32)
                         .select(F.col("item").cast("long").alias("bundle"), F.col("shard").alias("bundle_shard")))
    dealt = (sized.join(single, "text_hash", "left").withColumn("bundle", bundle).join(joined, "bundle", "left")
             .select("doc_id", *keep, "size", F.coalesce("shard", "bundle_shard").alias("shard"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(rows // ROWS_PER_RUN + 1)).alias("run")))
    runs = dealt.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "run").orderBy("doc_id")
    return (dealt.withColumn("place", F.row_number().over(inside) - 1).join(runs, ["shard", "run"])
            .select("doc_id", *keep, "size", "shard", (F.col("before") + F.col("place")).alias("slot")))
