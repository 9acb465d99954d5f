"""The three files as the agency exports them: semicolon-delimited text with a header line.

``users.csv``, ``flights.csv`` and ``hotels.csv`` are each one file or a folder of
part files. They hold the columns of the raw feeds but for the arrival time,
which is null after reading. Empty text comes back as null.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.csv import CSV_OPTIONS, read_csv
from skyledger.sources.raw import RawFeeds, SchemaMismatch

FILES = {"travellers": "users.csv", "flight_legs": "flights.csv", "hotel_stays": "hotels.csv"}
ARRIVAL = "received_at"


def file_schema(feed: str) -> StructType:
    return StructType([f for f in schemas.RAW[feed].fields if f.name != ARRIVAL])


def inspect(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Check the header of every file under ``path``; true if a field spans several lines.

    One pass over the lines, in parallel: each file must hold the declared header
    as a line, and a line with an odd number of quotes opens or closes a field
    with a line break.
    """
    bare = F.replace("value", F.lit('"'), F.lit(""))
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), (F.rtrim(bare) == CSV_OPTIONS["sep"].join(schema.names)).alias("header"),
        ((F.length("value") - F.length(bare)) % 2 == 1).alias("open"))
    files = lines.groupBy("file").agg(F.max("header").alias("header"), F.max("open").alias("open"))
    seen = files.agg(F.count(F.lit(1)).alias("files"), F.max("open").alias("open"),
                     F.min(F.when(~F.col("header"), F.col("file"))).alias("wrong")).first()
    if not seen.files or seen.wrong:
        found = spark.read.options(**CSV_OPTIONS).csv(seen.wrong).columns if seen.wrong else []
        raise SchemaMismatch(f"{seen.wrong or path}: expected the header {schema.names}, found {found}")
    return bool(seen.open)


def read_agency_files(spark: SparkSession, folder: str) -> RawFeeds:
    """The three files as raw feeds; a wrong header in any of them raises at once.

    Files are read in splits of one file by several tasks, unless a field holds a
    line break: only then is each file one task.
    """
    paths = {feed: f"{folder.rstrip('/')}/{name}" for feed, name in FILES.items()}
    whole = {feed: inspect(spark, path, file_schema(feed)) for feed, path in paths.items()}
    feeds = {}
    for feed, path in paths.items():
        df = read_csv(spark, path, file_schema(feed), multiLine=str(whole[feed]).lower())
        missing = [f for f in schemas.RAW[feed].fields if f.name == ARRIVAL]
        feeds[feed] = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    return RawFeeds(**feeds)
