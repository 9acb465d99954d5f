"""Write the raw feeds as the agency's CSV files and read them back, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.session import materialize
from skyledger.sources.agency import inspect
from skyledger.sources.csv import read_csv, write_csv
from skyledger.sources.raw import read_raw


def csv_round_trip(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """(table_name, column_name, rows, same) for every column of the three raw feeds.

    Each row carries a row id through the files, so the comparison is a
    key join rather than a positional one; an empty string read back as null
    counts as equal, as the CSV format cannot tell them apart.
    """
    raw = read_raw(spark, source_dir)
    out = None
    for name, declared in schemas.RAW.items():
        df = getattr(raw, name)
        # Any row id will do to pair the rows again, once it is written.
        keyed = materialize(df.withColumn("__row", F.monotonically_increasing_id()), f"csv-{name}")
        path = f"{target_dir.rstrip('/')}/{name}"
        write_csv(keyed, path, compression="gzip")
        back_schema = schemas.struct(", ".join(
            f"{f.name} {f.dataType.simpleString().upper()}" for f in declared.fields) + ", __row BIGINT")
        back = read_csv(spark, path, back_schema, multiLine=str(inspect(spark, path, back_schema)).lower())
        a, b = keyed.alias("a"), back.alias("b")
        j = a.join(b, F.col("a.__row") == F.col("b.__row"), "full")
        checks = []
        for f in declared.fields:
            x, y = F.col(f"a.`{f.name}`"), F.col(f"b.`{f.name}`")
            if f.dataType.simpleString() == "string":
                x = F.when(x == "", F.lit(None)).otherwise(x)
            checks.append(F.count(F.when(~x.eqNullSafe(y), 1)).alias(f.name))
        stats = j.agg(F.count(F.col("b.__row")).alias("__rows"), *checks)
        pairs = ", ".join(f"'{f.name}', `{f.name}`" for f in declared.fields)
        long = stats.selectExpr("__rows", f"stack({len(declared.fields)}, {pairs}) as (column_name, bad)")
        part = long.select(F.lit(name).alias("table_name"), "column_name",
                           F.col("__rows").cast("long").alias("rows"),
                           (F.col("bad") == 0).alias("same"))
        out = part if out is None else out.unionByName(part)
    return out
