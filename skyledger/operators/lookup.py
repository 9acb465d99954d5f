"""Dimension lookups: swap a natural key for a surrogate key.

Text keys match exactly and a null matches a null (pandas ``merge`` semantics),
so a lookup never drops a fact whose key is null. Spark chooses the join by the
dimension's size in bytes, and may change it once that size is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, sk: str,
           alias: str, null_safe: bool = True, how: str = "inner") -> DataFrame:
    """Add ``dim[sk]`` to ``facts`` as ``alias``, matching ``facts[fact_key]`` to ``dim[dim_key]``.

    With ``null_safe`` a null key matches a null dimension value. The fact key
    column is kept; drop it afterwards if the natural key is no longer needed.
    """
    right = dim.select(F.col(dim_key).alias("__lk_key"), F.col(sk).alias(alias))
    left_key = facts[fact_key]
    cond = left_key.eqNullSafe(right["__lk_key"]) if null_safe else left_key == right["__lk_key"]
    return facts.join(right, cond, how).drop("__lk_key")
