"""Dense, repeatable surrogate keys over a whole table.

A global ``row_number()`` without a partition puts every row into one task, and
``monotonically_increasing_id()`` is neither dense nor stable. Instead the rows
are range-partitioned and sorted on the key order (Spark samples the keys to
pick balanced ranges), each row records its partition and position, the sorted
rows are written once to the shared scratch folder, and a per-partition offset
table is added to the position. The offset table has one row per partition, so
broadcasting it is bounded by the shuffle width, not by the data.

Rows that tie on every ordering column get a tie-break taken from their scan
position, which changes every 4,096 rows and so adds little to the shuffle. That lets
Spark split a block of identical rows (for example a third of the table made of
copies of one row) over many range partitions instead of sending it to one task. Tied rows are interchangeable, so the numbering of the
output does not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialize

_POS_BITS = 33
_TIE_BITS = 12
_TIE = "__dk_tie"
_POS = "__dk_pos"
_PART = "__dk_part"
_OFFSET = "__dk_offset"


def ascending(*cols: str | Column) -> list[Column]:
    """Ascending, nulls-first sort expressions. Strings compare by code point."""
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.asc_nulls_first())
    return out


def with_dense_key(df: DataFrame, order: Sequence[Column], key: str,
                   stage_name: str = "dense-key", unique: bool = False) -> DataFrame:
    """Add ``key`` numbering the rows 1..N in ``order`` (a list of sort expressions).

    The result keeps every input column. The same input always gets the same
    numbering, whatever its partitioning. With ``unique``, no two rows are expected
    to tie, and no tie-break is shuffled with them.
    """
    ordered = (df.orderBy(*order) if unique else
               df.withColumn(_TIE, F.shiftright(F.monotonically_increasing_id(), _TIE_BITS)).orderBy(*order, F.col(_TIE).asc()).drop(_TIE))
    staged = materialize(ordered.withColumn(_POS, F.monotonically_increasing_id()), stage_name)
    part = F.shiftright(F.col(_POS), _POS_BITS)
    # One row per range partition: a bounded table, safe to broadcast.
    counts = staged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__dk_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("__dk_n").over(before), F.lit(0)).alias(_OFFSET))
    local = F.col(_POS).bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return (staged.withColumn(_PART, part)
            .join(F.broadcast(offsets), _PART)
            .withColumn(key, (F.col(_OFFSET) + local + 1).cast("long"))
            .drop(_PART, _OFFSET, _POS))


def sequence_within(df: DataFrame, group: str, order: Sequence[Column], seq: str,
                    stage_name: str = "sequence") -> DataFrame:
    """Number rows 1..n within each ``group`` value in ``order``.

    Built on one global dense numbering ordered by the group first, minus each
    group's first number, so a group holding a large share of the rows is still
    numbered by many tasks rather than by one window partition.
    """
    numbered = with_dense_key(df, [F.col(group).asc_nulls_first(), *order], "__seq_global",
                              stage_name)
    firsts = numbered.groupBy(group).agg(F.min("__seq_global").alias("__seq_first"))
    return (numbered.join(firsts, numbered[group].eqNullSafe(firsts[group]))
            .select(numbered["*"], "__seq_first")
            .withColumn(seq, (F.col("__seq_global") - F.col("__seq_first") + 1).cast("int"))
            .drop("__seq_global", "__seq_first"))
