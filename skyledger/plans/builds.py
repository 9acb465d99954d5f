"""Whole-layer builds: raw feeds to relational layer to warehouse to answers.

Each table is published to a :class:`~skyledger.sources.store.TableStore` in
load order (parents before children, dimensions before facts) and the next
table is built from the published files, which cuts lineage between layers. A
build is identified by its source folder and load time; with ``resume`` a
restarted build skips the tables it already published, otherwise a rerun
publishes new versions that replace the old ones.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.changes import same_rows
from skyledger.plans import questions
from skyledger.plans.normalize import (
    RELATIONAL_CTES, Relational, norm_flights, norm_hotels, norm_stays, norm_travels, norm_users, quarantine)
from skyledger.plans.warehouse import (
    DEFAULT_LOAD_TS, Warehouse, agency_dim, airports_dim, flight_type_dim, flights_facts,
    hotels_dim, owner_bridge, stays_facts, time_dim, travels_snap, users_dim, warehouse_sql)
from skyledger.session import materialize, run_concurrently
from skyledger.sources.agency import read_agency_files
from skyledger.sources.raw import RawFeeds, read_raw
from skyledger.sources.store import Entry, TableStore

RELATIONAL_TABLES = ("USERS", "HOTELS", "TRAVELS", "FLIGHTS", "HOTELS_STAYS", "QUARANTINE")
WAREHOUSE_TABLES = ("Time_dim", "Hotels_dim", "Users_dim", "Airports_dim", "Flight_type_dim",
                    "Agency_dim", "Stays_facts", "Flights_facts", "Travels_snap")
ANSWER_TABLES = ("top_client", "most_visited_city", "busiest_quarter", "top_hotel_per_city",
                 "top_travellers")


# Tables that grow with the trips: the column that names a row's trip, and the numbering column.
TRIP_TABLES = {"TRAVELS": ("id", None), "TRIP_OWNERS": ("travelCode", None), "FLIGHTS": ("travel_id", "id"),
               "HOTELS_STAYS": ("travel_id", "id"), "Flights_facts": ("travel_id", "Flights_SK"),
               "Stays_facts": ("travels_id", "Stays_SK"), "Travels_snap": ("Travels_ID", None)}


class UnresolvedKeys(RuntimeError):
    """A fact key has no row in its dimension."""


def build_id(source_dir: str, load_ts: str) -> str:
    return hashlib.sha1(f"{source_dir.rstrip('/')}|{load_ts}".encode()).hexdigest()[:16]


@dataclass
class Build:
    """One run of a build against a store; records what it published.

    With ``buckets``, tables that grow with the trips are kept in so many buckets
    by trip, so that a later batch can replace single ones.
    """
    store: TableStore
    build: str
    resume: bool = False
    on_published: Callable[[str], None] | None = None
    run: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    buckets: int | None = None
    report: list[tuple[str, str, int]] = field(default_factory=list)

    def __post_init__(self):
        self._done = self.store.latest(self.build) if self.resume else {}
        # Tables this very run wrote before it was stopped (a replayed stream epoch).
        self._in_run = self.store.written_in(self.build, self.run)
        self._held: list[Entry] | None = None

    def written_in_run(self) -> set[str]:
        return set(self._in_run)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Publish all tables written inside the block at its end, at once, or none if it fails."""
        if self._held is not None:  # part of a larger block
            yield
            return
        self._held = []
        try:
            yield
            held = self._held
        finally:
            self._held = None
        if held:
            self._publish(held)

    def _publish(self, entries: list[Entry]) -> None:
        self.store._record(entries)
        for entry in entries if self.on_published else []:
            self.on_published(entry.table_name)

    def append(self, layer: str, name: str, make: Callable[[], DataFrame]) -> int:
        """Append ``make()`` to ``name`` once per run; a replayed run skips it."""
        if name in self._in_run:
            return 0
        rows = self.store.append(make(), self.build, self.run, layer, name)
        self.report.append((layer, name, rows))
        return rows

    def write(self, layer: str, name: str, df: DataFrame, base: Entry | None = None,
              replaced: Sequence[int] = ()) -> Entry:
        """Write a new version of ``name``; with ``base``, only its ``replaced`` buckets are new."""
        count = base.bucket_count if base else self.buckets
        if count and name in TRIP_TABLES:
            key, top = TRIP_TABLES[name]
            entry = self.store.write_buckets(df, self.build, self.run, layer, name, key, count, top, base, replaced)
        else:
            entry = self.store.write(df, self.build, self.run, layer, name)
        if self._held is None:
            self._publish([entry])
        else:
            self._held.append(entry)
        self.report.append((layer, name, entry.rows))
        return entry

    def table(self, layer: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """Publish ``make()`` as ``name`` unless a resumed build already has it; read it back."""
        if name in self._in_run:
            return self.store.read(self.build, name)
        if name in self._done:
            entry = self._done[name]
            self.report.append((layer, name, entry.rows))
        else:
            entry = self.write(layer, name, make())
        return self.store.open(entry)

    def wave(self, layer: str, makers: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Publish tables that do not depend on each other as concurrent jobs.

        The report keeps the given order whatever order the writes finish in.
        """
        start = len(self.report)
        out = run_concurrently({name: (lambda n=name, m=make: self.table(layer, n, m))
                                for name, make in makers.items()})
        done = {row[1]: row for row in self.report[start:]}
        self.report[start:] = [done[name] for name in makers if name in done]
        return out

    def summary(self, spark: SparkSession, with_layer: bool = True) -> DataFrame:
        rows = self.report if with_layer else [(t, n) for _, t, n in self.report]
        schema = ("layer string, table_name string, rows bigint" if with_layer
                  else "table_name string, rows bigint")
        return spark.createDataFrame(rows, schema)


def relational_phase(raw: RawFeeds, b: Build) -> Relational:
    """Publish the relational layer built from checked raw feeds, parents first."""
    parents = b.wave("relational", {
        "USERS": lambda: norm_users(raw.travellers),
        "HOTELS": lambda: norm_hotels(raw.hotel_stays),
    })
    # Trips refer to users, so they are loaded after them.
    travels = b.table("relational", "TRAVELS", lambda: norm_travels(raw.flight_legs, raw.hotel_stays))
    children = b.wave("relational", {
        "FLIGHTS": lambda: norm_flights(raw.flight_legs),
        "HOTELS_STAYS": lambda: norm_stays(raw.hotel_stays, parents["HOTELS"]),
        "QUARANTINE": lambda: quarantine(raw.flight_legs, raw.hotel_stays),
    })
    return Relational(parents["USERS"], parents["HOTELS"], travels, children["FLIGHTS"],
                      children["HOTELS_STAYS"], children["QUARANTINE"])


def check_fact_keys(wh: Warehouse) -> None:
    """Raise if any fact key lacks its dimension row (left anti joins, one per key)."""
    checks = [
        (wh.flights_facts, "Users_SK", wh.users_dim, "Users_SK"),
        (wh.flights_facts, "Origin_SK", wh.airports_dim, "Airport_SK"),
        (wh.flights_facts, "Destination_SK", wh.airports_dim, "Airport_SK"),
        (wh.flights_facts, "Flight_type_SK", wh.flight_type_dim, "Flight_type_SK"),
        (wh.flights_facts, "Agency_SK", wh.agency_dim, "Agency_SK"),
        (wh.flights_facts, "departure_date", wh.time_dim, "Date_key"),
        (wh.stays_facts, "Users_SK", wh.users_dim, "Users_SK"),
        (wh.stays_facts, "hotel_SK", wh.hotels_dim, "Hotels_SK"),
        (wh.stays_facts, "check_in", wh.time_dim, "Date_key"),
        (wh.travels_snap, "Users_SK", wh.users_dim, "Users_SK"),
        (wh.travels_snap, "Start_Date_key", wh.time_dim, "Date_key"),
        (wh.travels_snap, "End_Date_key", wh.time_dim, "Date_key"),
    ]
    def check(facts: DataFrame, key: str, dim: DataFrame, dim_key: str) -> None:
        keys = facts.select(F.col(key).alias("k")).distinct()
        if not keys.join(dim.select(F.col(dim_key).alias("k")), "k", "left_anti").isEmpty():
            raise UnresolvedKeys(f"{key} has values without a {dim_key} row")

    run_concurrently({str(i): (lambda c=c: check(*c)) for i, c in enumerate(checks)})


def warehouse_phase(rel: Relational, b: Build, load_ts: str = DEFAULT_LOAD_TS) -> Warehouse:
    """Publish the six dimensions, both facts and the snapshot, all with one load time."""
    dims = b.wave("warehouse", {
        "Time_dim": lambda: time_dim(rel.flights, load_ts),
        "Hotels_dim": lambda: hotels_dim(rel.hotels, load_ts),
        "Users_dim": lambda: users_dim(rel.users, load_ts),
        "Airports_dim": lambda: airports_dim(rel.flights, load_ts),
        "Flight_type_dim": lambda: flight_type_dim(rel.flights, load_ts),
        "Agency_dim": lambda: agency_dim(rel.flights, load_ts),
    })
    cal, hotels, users = dims["Time_dim"], dims["Hotels_dim"], dims["Users_dim"]
    airports, types, agencies = dims["Airports_dim"], dims["Flight_type_dim"], dims["Agency_dim"]
    bridge_cache: list[DataFrame] = []
    bridge_lock = threading.Lock()

    def bridge() -> DataFrame:
        with bridge_lock:
            if not bridge_cache:
                bridge_cache.append(materialize(owner_bridge(rel.travels, users), "owner-bridge"))
            return bridge_cache[0]

    with b.together():  # facts are published once all their keys have been found
        facts = b.wave("warehouse", {
            "Stays_facts": lambda: stays_facts(rel.hotels_stays, bridge(), hotels, cal, load_ts),
            "Flights_facts": lambda: flights_facts(rel.flights, bridge(), airports, types, agencies,
                                                   cal, load_ts),
        })
        sf, ff = facts["Stays_facts"], facts["Flights_facts"]
        snap = b.table("warehouse", "Travels_snap", lambda: travels_snap(ff, sf, load_ts))
        wh = Warehouse(cal, hotels, users, airports, types, agencies, sf, ff, snap)
        check_fact_keys(wh)
    return wh


def answers_phase(wh: Warehouse, b: Build) -> None:
    b.wave("answers", {name: (lambda q=getattr(questions, name): q(wh)) for name in ANSWER_TABLES})


def raw_to_relational(spark: SparkSession, source_dir: str, target_dir: str,
                      resume: bool = False) -> DataFrame:
    """First phase only; returns (table_name, rows) per written table."""
    b = Build(TableStore(spark, target_dir), build_id(source_dir, "relational"), resume)
    relational_phase(read_raw(spark, source_dir), b)
    return b.summary(spark, with_layer=False)


def published_relational(store: TableStore, build: str | None = None) -> Relational:
    """The relational layer as :func:`raw_to_relational` has published it, by default the latest."""
    build = build or store.latest_build("HOTELS_STAYS")
    if not build:
        raise KeyError(f"no relational layer has been published in {store.root}")
    return Relational(*(store.read(build, name) for name in RELATIONAL_TABLES))


def relational_to_warehouse(spark: SparkSession, relational_dir: str, target_dir: str,
                            load_ts: str = DEFAULT_LOAD_TS, resume: bool = False) -> DataFrame:
    """Second phase only, from the published relational layer; (table_name, rows) of the nine tables."""
    rel = published_relational(TableStore(spark, relational_dir))
    b = Build(TableStore(spark, target_dir), build_id(relational_dir, load_ts), resume)
    warehouse_phase(rel, b, load_ts)
    return b.summary(spark, with_layer=False)


def build_from_feeds(raw: RawFeeds, b: Build, load_ts: str) -> Warehouse:
    """Raw feeds to relational layer to warehouse to the five answers, all published."""
    wh = warehouse_phase(relational_phase(raw, b), b, load_ts)
    answers_phase(wh, b)
    return wh


def end_to_end_build(spark: SparkSession, source_dir: str, target_dir: str,
                     load_ts: str = DEFAULT_LOAD_TS, resume: bool = False,
                     on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Build everything from a folder of Parquet feeds.

    Any failed write raises and stops the run; with ``resume`` a new run picks up
    after the last published table.
    """
    b = Build(TableStore(spark, target_dir), build_id(source_dir, load_ts), resume, on_published)
    build_from_feeds(read_raw(spark, source_dir), b, load_ts)
    return b.summary(spark)


def agency_csv_build(spark: SparkSession, csv_dir: str, target_dir: str,
                     load_ts: str | None = None) -> DataFrame:
    """Build everything from the agency's own files: ``users.csv``, ``flights.csv`` and ``hotels.csv``.

    A file with a missing or renamed column stops the build before it writes a
    table. ``load_ts`` is by default the local time at which the run begins, in
    whole seconds. Returns ``layer``, ``table_name``, ``rows`` and the ``load_ts``
    found in the table's rows, null for tables that carry none.
    """
    load_ts = load_ts or dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    b = Build(TableStore(spark, target_dir), build_id(csv_dir, load_ts))
    wh = build_from_feeds(read_agency_files(spark, csv_dir), b, load_ts)
    stamps = None
    for name, table in wh.tables().items():
        found = table.agg(F.min("Timestamp").alias("load_ts"), F.max("Timestamp").alias("last")).select(
            F.lit(name).alias("table_name"), F.when(F.col("load_ts") == F.col("last"), F.col("load_ts")).alias("load_ts"))
        stamps = found if stamps is None else stamps.unionByName(found)
    return b.summary(spark).join(stamps, "table_name", "left").select("layer", "table_name", "rows", "load_ts")


def rerun_idempotent(spark: SparkSession, source_dir: str, target_dir: str,
                     load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Run the full build twice and compare every table of the second run with the first."""
    store = TableStore(spark, target_dir)
    bid = build_id(source_dir, load_ts)
    end_to_end_build(spark, source_dir, target_dir, load_ts)
    first = store.latest(bid)
    end_to_end_build(spark, source_dir, target_dir, load_ts)
    second = store.latest(bid)
    def compare(name: str) -> bool:
        a, c = store.open(first[name]), store.open(second[name])
        rewritten = second[name].path != first[name].path
        return rewritten and same_rows(a, c)

    same = run_concurrently({name: (lambda n=name: compare(n)) for name in second})
    out = [(name, entry.rows, same[name]) for name, entry in second.items()]
    return spark.createDataFrame(out, "table_name string, rows bigint, same_as_first boolean")


def published_tables(spark: SparkSession, target_dir: str, source_dir: str,
                     load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """(table_name, rows) of the latest published version of every table of a build."""
    latest = TableStore(spark, target_dir).latest(build_id(source_dir, load_ts))
    return spark.createDataFrame([(n, e.rows) for n, e in latest.items()],
                                 "table_name string, rows bigint")


class BuildInterrupted(RuntimeError):
    """Raised to stop a build part-way."""


def restart_after_stop(spark: SparkSession, source_dir: str, target_dir: str,
                       load_ts: str = DEFAULT_LOAD_TS, stop_after: int = 7) -> DataFrame:
    """Restart drill: stop a full build after ``stop_after`` published tables, resume it.

    The stopped run leaves its published tables and possibly an unpublished,
    half-written folder; the resumed run skips the published tables, ignores
    the unpublished folder and publishes the rest. Returns (table_name, rows)
    of every table once the resumed run ends.
    """
    published = []

    def stop(name: str) -> None:
        published.append(name)
        if len(published) >= stop_after:
            raise BuildInterrupted(f"stopped after {name}")

    try:
        end_to_end_build(spark, source_dir, target_dir, load_ts, on_published=stop)
    except BuildInterrupted:
        pass
    end_to_end_build(spark, source_dir, target_dir, load_ts, resume=True)
    return published_tables(spark, target_dir, source_dir, load_ts)


# Independent row counts in DuckDB SQL, used by tests.
RAW_TO_RELATIONAL_SQL = "WITH " + RELATIONAL_CTES + """
SELECT 'USERS' AS table_name, count(*) AS rows FROM users
UNION ALL SELECT 'HOTELS', count(*) FROM hotels
UNION ALL SELECT 'TRAVELS', count(*) FROM travels
UNION ALL SELECT 'FLIGHTS', count(*) FROM flights
UNION ALL SELECT 'HOTELS_STAYS', count(*) FROM hotels_stays
UNION ALL SELECT 'QUARANTINE', count(*) FROM quarantine"""

RELATIONAL_TO_WAREHOUSE_SQL = warehouse_sql("""
SELECT 'Time_dim' AS table_name, count(*) AS rows FROM time_dim
UNION ALL SELECT 'Hotels_dim', count(*) FROM hotels_dim
UNION ALL SELECT 'Users_dim', count(*) FROM users_dim
UNION ALL SELECT 'Airports_dim', count(*) FROM airports_dim
UNION ALL SELECT 'Flight_type_dim', count(*) FROM flight_type_dim
UNION ALL SELECT 'Agency_dim', count(*) FROM agency_dim
UNION ALL SELECT 'Stays_facts', count(*) FROM stays_facts
UNION ALL SELECT 'Flights_facts', count(*) FROM flights_facts
UNION ALL SELECT 'Travels_snap', count(*) FROM travels_snap""")

END_TO_END_BUILD_SQL = (
    "SELECT 'relational' AS layer, table_name, rows FROM (" + RAW_TO_RELATIONAL_SQL + ")"
    + " UNION ALL SELECT 'warehouse', table_name, rows FROM (" + RELATIONAL_TO_WAREHOUSE_SQL + ")"
    + "".join(f" UNION ALL SELECT 'answers', '{name}', count(*) FROM ("
              + getattr(questions, name.upper() + "_SQL") + ")" for name in ANSWER_TABLES))

RESTART_AFTER_STOP_SQL = "SELECT table_name, rows FROM (" + END_TO_END_BUILD_SQL + ")"

RERUN_IDEMPOTENT_SQL = "SELECT table_name, rows, true AS same_as_first FROM (" + END_TO_END_BUILD_SQL + ")"
