"""Drop re-delivered flight legs as they land, passing on the first copy of each leg.

A leg's content is every column but ``received_at``. Each batch keeps the
earliest copy of each content and drops contents already passed on. Only
contents first seen within the retention window (re-deliveries land at most 30
days after the first copy) are compared; the window is a filter on the stored
arrival time, which Parquet statistics turn into skipped row groups.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans.builds import Build
from skyledger.plans.quality import LEG_CONTENT
from skyledger.session import materialize
from skyledger.sources.store import TableStore
from skyledger.streaming.common import epoch_tag, landing_stream, run_to_completion

BUILD = "leg-dedupe"
RETENTION = dt.timedelta(days=31)


def _hashed(legs: DataFrame) -> DataFrame:
    return legs.select(*LEG_CONTENT, "received_at", F.xxhash64(*LEG_CONTENT).alias("__h"))


def first_copies(legs: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The earliest copy of each content of ``legs`` that ``seen`` does not hold.

    Few legs are repeats, so all are compared by hash alone, and only those that
    share theirs are gathered and compared in full.
    """
    legs = _hashed(legs)
    known = None if seen is None else _hashed(seen)
    hashes = legs.select("__h") if known is None else legs.select("__h").unionByName(known.select("__h"))
    shared = materialize(hashes.groupBy("__h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__h"),
                         "shared-hashes")
    firsts = legs.join(shared, "__h", "left_semi").groupBy("__h", *LEG_CONTENT).agg(
        F.min("received_at").alias("received_at"))
    if known is not None:
        s = known.join(shared, "__h", "left_semi").select(
            F.col("__h").alias("__s_h"), *[F.col(c).alias(f"__s_{c}") for c in LEG_CONTENT])
        same = reduce(lambda a, c: a & firsts[c].eqNullSafe(s[f"__s_{c}"]), LEG_CONTENT, firsts["__h"] == s["__s_h"])
        firsts = firsts.join(s, same, "left_anti")
    return legs.join(shared, "__h", "left_anti").unionByName(firsts).drop("__h")


def dedupe_stream(spark: SparkSession, landing_dir: str, target_dir: str,
                  files_per_batch: int = 1) -> DataFrame:
    store = TableStore(spark, target_dir)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows, earliest = batch.agg(F.count(F.lit(1)), F.min("received_at")).first()
        if not rows:
            return
        b = Build(store, BUILD, run=epoch_tag(epoch_id))
        seen = store.read(BUILD, "LEGS") if store.has(BUILD, "LEGS") else None
        if seen is not None and earliest is not None:
            seen = seen.where(F.col("received_at") >= F.lit(earliest - RETENTION).cast("timestamp_ntz"))
        b.append("answers", "LEGS", lambda: first_copies(batch, seen))

    stream = landing_stream(spark, landing_dir, schemas.FLIGHT_LEGS, files_per_batch)
    run_to_completion(stream, handle, f"{target_dir.rstrip('/')}/_checkpoints/dedupe")
    cols = [*LEG_CONTENT, "received_at"]
    if not store.has(BUILD, "LEGS"):
        return spark.createDataFrame([], schemas.FLIGHT_LEGS).select(*cols)
    return store.read(BUILD, "LEGS").select(*cols)
