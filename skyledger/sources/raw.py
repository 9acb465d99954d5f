"""Read the three raw feeds with their declared schemas.

A feed whose files lack a declared column, or carry it under another type, is
rejected before any job reads a row, so a renamed column can never turn into a
silent column of nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas


class SchemaMismatch(ValueError):
    """A raw feed does not carry the declared columns."""


def check_columns(found: StructType, declared: StructType, table: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"{table}: missing columns {missing}; found {sorted(have)}")
    wrong = [f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}"
             for f in declared.fields if have[f.name] != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{table}: {'; '.join(wrong)}")


def read_feed(spark: SparkSession, path: str, declared: StructType, table: str) -> DataFrame:
    """Read one Parquet feed, check it against ``declared`` and project it in order."""
    df = spark.read.parquet(path)
    check_columns(df.schema, declared, table)
    return df.select(*[df[f.name] for f in declared.fields])


@dataclass(frozen=True)
class RawFeeds:
    travellers: DataFrame
    flight_legs: DataFrame
    hotel_stays: DataFrame


def read_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One feed from ``<source_dir>/<name>.parquet``; the others need not exist."""
    return read_feed(spark, f"{source_dir.rstrip('/')}/{name}.parquet", schemas.RAW[name], name)


def read_raw(spark: SparkSession, source_dir: str) -> RawFeeds:
    """The three feeds from ``<source_dir>/<table>.parquet``."""
    return RawFeeds(**{name: read_one(spark, source_dir, name) for name in schemas.RAW})
