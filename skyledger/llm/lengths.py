"""Exact token counts of a corpus for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.encoding import chunked_texts, encoder, tokenizer_path

BLOCK = 256


def token_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``tokens``, the encoded length of its whole text (null text: 0)."""
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        for batch in batches:
            texts = batch["text"].to_list()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "tokens": [
                len(ids) // 4 for part in chunked_texts(texts) for ids in encode(texts[part])]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct value of ``tokens``, taken as a context limit.

    Columns: ``context_limit``, ``documents`` of just that length, ``fitting``
    and ``longer`` documents, ``fitting_share`` (the quantile at that length),
    ``total_tokens`` of the fitting documents, ``truncated_tokens`` (all
    documents cut at the limit) and ``lost_tokens`` (what the cut removes). A
    limit between two rows loses, above the next row's loss, one token per longer
    document and step. No documents give no rows.

    Sums run from the longest length down, inside blocks of lengths and then over
    the blocks, so that no task sorts the whole histogram.
    """
    block = F.floor(F.col("tokens") / BLOCK)
    bars = (lengths.groupBy("tokens").agg(F.count(F.lit(1)).alias("documents"))
            .select("tokens", "documents", block.alias("block")))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lengths.groupBy(block.alias("block")).agg(F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("longer_blocks"),
                      F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
                      F.sum("n").over(Window.partitionBy()).alias("all_documents"),
                      F.sum("t").over(Window.partitionBy()).alias("all_tokens")))
    inside = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("longer_blocks") + F.coalesce(F.sum("documents").over(inside), F.lit(0))
    over = F.col("tokens_above") + F.coalesce(F.sum(F.col("documents") * F.col("tokens")).over(inside), F.lit(0))
    return (bars.join(blocks, "block").withColumn("longer", longer).withColumn("over", over)
            .select(F.col("tokens").alias("context_limit"), "documents",
                    (F.col("all_documents") - F.col("longer")).alias("fitting"), "longer",
                    ((F.col("all_documents") - F.col("longer")) / F.col("all_documents")).alias("fitting_share"),
                    (F.col("all_tokens") - F.col("over")).alias("total_tokens"),
                    (F.col("all_tokens") - F.col("over") + F.col("longer") * F.col("tokens"))
                    .alias("truncated_tokens"),
                    (F.col("over") - F.col("longer") * F.col("tokens")).alias("lost_tokens")))
