"""Load tables into an external relational database and read them back in parallel.

Writes use Spark's JDBC writer with batched inserts from every partition;
reads split an integer key range into ``partitions`` parallel queries. The
database and its driver jar are supplied by the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10_000, mode: str = "overwrite") -> None:
    (df.write.mode(mode).option("batchsize", batch_size)
     .option("truncate", "true").jdbc(url, table, properties=properties))


def read_table(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str],
               partitions: int = 32) -> DataFrame:
    """Read ``table`` with ``partitions`` parallel range queries on integer column ``key``."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=properties).collect()[0]
    if bounds.lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds.lo),
                           upperBound=int(bounds.hi) + 1, numPartitions=partitions,
                           properties=properties)
