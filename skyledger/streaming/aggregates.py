"""Running aggregates over the flight-leg stream.

Counts per destination and per departure day and airline are added, batch by
batch, to the totals published last, so they survive restarts, and a late row
updates the day it belongs to. Each batch's complete result is a new version of
the output table. The totals are few, however many legs land.

The watermark job keeps the latest arrival of earlier batches in the store. Legs
that departed more than the allowed lateness before it are diverted to a
late-rows table; the rest are added to the per-day counts. A leg that lands on or
before its departure day is never late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.dates import is_malformed, parse_mdy
from skyledger.plans.builds import Build
from skyledger.session import materialize
from skyledger.sources.store import TableStore
from skyledger.streaming.common import epoch_tag, landing_stream, run_to_completion


def _add_each_batch(store: TableStore, build: str, table: str, keys: list[str], sums: list[str]):
    """Add rows in the shape of ``table`` to its latest version, and publish the new totals."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        b = Build(store, build, run=epoch_tag(epoch_id))
        if table in b.written_in_run():
            return
        earlier = store.entries(build, table)
        rows = batch.unionByName(store.open(earlier[-1])) if earlier else batch
        b.write("answers", table, rows.groupBy(*keys).agg(*[
            F.coalesce(F.sum(c), F.lit(0)).cast(batch.schema[c].dataType).alias(c) for c in sums]))
    return handle


def _latest(spark: SparkSession, store: TableStore, build: str, table: str, empty: str) -> DataFrame:
    if not store.has(build, table):
        return spark.createDataFrame([], empty)
    entry = store.latest(build)[table]
    return spark.read.parquet(entry.path)


def destination_counts(spark: SparkSession, landing_dir: str, target_dir: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Running flights per destination text (null included), malformed dates ignored."""
    store = TableStore(spark, target_dir)
    legs = landing_stream(spark, landing_dir, schemas.FLIGHT_LEGS, files_per_batch)
    arrivals = legs.where(~is_malformed("date")).select(
        F.col("to").alias("destination"), F.lit(1).cast("long").alias("flights"))
    run_to_completion(arrivals, _add_each_batch(store, "destination-counts", "destination_counts",
                                                ["destination"], ["flights"]),
                      f"{target_dir.rstrip('/')}/_checkpoints/destinations")
    return _latest(spark, store, "destination-counts", "destination_counts",
                   "destination string, flights bigint")


def daily_airline_revenue(spark: SparkSession, landing_dir: str, target_dir: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Running legs and revenue per departure day and airline, late rows included."""
    store = TableStore(spark, target_dir)
    legs = landing_stream(spark, landing_dir, schemas.FLIGHT_LEGS, files_per_batch)
    valid = legs.select(parse_mdy("date").alias("departure_date"), "agency",
                        F.lit(1).cast("long").alias("legs"),
                        F.col("price").cast("decimal(12,2)").cast("decimal(22,2)").alias("revenue")).where(
        F.col("departure_date").isNotNull())
    run_to_completion(valid, _add_each_batch(store, "daily-airline", "daily_airline_revenue",
                                             ["departure_date", "agency"], ["legs", "revenue"]),
                      f"{target_dir.rstrip('/')}/_checkpoints/daily-airline")
    return _latest(spark, store, "daily-airline", "daily_airline_revenue",
                   "departure_date date, agency string, legs bigint, revenue decimal(22,2)")


def late_legs_watermark(spark: SparkSession, landing_dir: str, target_dir: str,
                        allowed_lateness_days: int = 30, files_per_batch: int = 1) -> DataFrame:
    """Legs per departure day; legs later than the lateness bound go to LATE_LEGS.

    Returns (departure_date, legs, late_legs): counted legs and diverted legs per day.
    """
    store = TableStore(spark, target_dir)
    build = "late-legs"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        tag = epoch_tag(epoch_id)
        b = Build(store, build, run=tag)
        if "DAY_COUNTS" in b.written_in_run():
            return
        # The high-water mark of earlier batches only, also when this batch is replayed.
        marks = store.read_appended(build, "HIGH_WATER", except_run=tag)
        high = marks.agg(F.max("high_water")).collect()[0][0] if marks is not None else None
        rows = batch.select(parse_mdy("date").alias("departure_date"), "travelCode", "received_at")
        # Written, as three tables are made from it, and each would read the landed files again.
        rows = materialize(rows.where(F.col("departure_date").isNotNull()), "late-legs-batch")
        if high is None:
            late_cond = F.lit(False)
        else:
            bound = high - dt.timedelta(days=allowed_lateness_days)
            late_cond = F.coalesce((F.col("departure_date") < F.lit(bound))
                                   & (F.col("departure_date") < F.to_date("received_at")), F.lit(False))
        b.append("answers", "LATE_LEGS", lambda: rows.where(late_cond))
        on_time = rows.where(~late_cond).groupBy("departure_date").agg(
            F.count(F.lit(1)).alias("legs"))
        earlier = [e for e in store.entries(build) if e.table_name == "DAY_COUNTS" and e.run != tag]
        previous = spark.read.parquet(earlier[-1].path) if earlier else None
        merged = on_time if previous is None else previous.unionByName(on_time).groupBy(
            "departure_date").agg(F.sum("legs").cast("long").alias("legs"))
        b.append("answers", "HIGH_WATER", lambda: rows.agg(
            F.to_date(F.max("received_at")).alias("high_water")))
        b.table("answers", "DAY_COUNTS", lambda: merged)

    stream = landing_stream(spark, landing_dir, schemas.FLIGHT_LEGS, files_per_batch)
    run_to_completion(stream, handle, f"{target_dir.rstrip('/')}/_checkpoints/late-legs")
    if not store.has(build, "DAY_COUNTS"):
        return spark.createDataFrame([], "departure_date date, legs bigint, late_legs bigint")
    counts = _latest(spark, store, build, "DAY_COUNTS", "departure_date date, legs bigint")
    late = store.read(build, "LATE_LEGS").groupBy("departure_date").agg(
        F.count(F.lit(1)).alias("late_legs"))
    out = counts.join(late, "departure_date", "full")
    return out.select("departure_date", F.coalesce("legs", F.lit(0)).cast("long").alias("legs"),
                      F.coalesce("late_legs", F.lit(0)).cast("long").alias("late_legs"))
