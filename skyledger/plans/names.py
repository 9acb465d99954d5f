"""One standard spelling for every city, airline and hotel of the service feeds.

Two spellings are variants of each other if they differ only in upper and lower
case, in white space at the ends, or in composed and decomposed accents. The
commonest variant is the standard; of equally common ones, the first by code point.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from skyledger.session import materialize

CITY, AIRLINE, HOTEL = "city", "airline", "hotel"
LEG_NAMES = {"from": CITY, "to": CITY, "agency": AIRLINE}
STAY_NAMES = {"place": CITY, "name": HOTEL}


def folded(text: str) -> str:
    """What all variants of a spelling have in common."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", text.strip()).lower())


@pandas_udf(StringType())
def fold(spelling: pd.Series) -> pd.Series:
    return spelling.map(folded)


def _spellings(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Each column's spellings with their number of uses; one scan, counted before the shuffle."""
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"`{c}`").alias("spelling")) for c, kind in names.items()])
    return (df.select(F.inline(pairs)).where("spelling is not null").groupBy("kind", "spelling")
            .agg(F.count(F.lit(1)).alias("uses")))


def conformed_names(flight_legs: DataFrame, hotel_stays: DataFrame) -> DataFrame:
    """``kind``, ``spelling``, ``standard`` and ``uses`` for every distinct spelling of both feeds.

    Only distinct spellings are folded, in Python; the feeds' rows never leave the JVM.
    """
    uses = (_spellings(flight_legs, LEG_NAMES).unionByName(_spellings(hotel_stays, STAY_NAMES))
            .groupBy("kind", "spelling").agg(F.sum("uses").alias("uses")))
    uses = materialize(uses.withColumn("folded", fold("spelling")), "spellings")
    standards = uses.groupBy("kind", "folded").agg(F.min(F.struct(-F.col("uses"), F.col("spelling").alias("standard"))).alias("best"))
    return (uses.join(standards, ["kind", "folded"])
            .select("kind", "spelling", F.col("best.standard").alias("standard"), "uses"))


def with_standard_names(df: DataFrame, names: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with the standard spelling in each of ``columns`` (column to kind), all else unchanged.

    Only spellings that change are joined, which are few; their size decides the join.
    """
    changes = names.where("spelling <> standard")
    out = df
    for column, kind in columns.items():
        change = changes.where(F.col("kind") == kind).select(F.col("spelling").alias("__spelling"), F.col("standard").alias("__standard"))
        out = (out.join(change, F.col(f"`{column}`") == F.col("__spelling"), "left")
               .withColumn(column, F.coalesce("__standard", F.col(f"`{column}`"))).drop("__spelling", "__standard"))
    return out.select(*[f"`{c}`" for c in df.columns])


def conform_feeds(flight_legs: DataFrame, hotel_stays: DataFrame, target_dir: str) -> DataFrame:
    """Write both feeds with standard spellings below ``target_dir``; returns the spellings."""
    names = materialize(conformed_names(flight_legs, hotel_stays), "conformed-names")
    for name, df, columns in (("flight_legs", flight_legs, LEG_NAMES), ("hotel_stays", hotel_stays, STAY_NAMES)):
        with_standard_names(df, names, columns).write.mode("errorifexists").parquet(f"{target_dir.rstrip('/')}/{name}.parquet")
    return names
