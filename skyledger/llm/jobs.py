"""Ready-to-run jobs over the corpus tables of a folder: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    alignment, bpe, decontaminate, language_model, lengths, lines, main_text, packing, quality, sharding, simhash, substrings,
    whitening)
from skyledger.session import materialize


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, source_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints lie within 4 bits, joined into groups."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, bits=4)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, source_dir, "documents"), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and tokens that fit, or are lost, at every context limit."""
    # Written, as the histogram reads the lengths more than once.
    found = lengths.token_lengths(_table(spark, source_dir, "documents")).select("tokens")
    return lengths.length_histogram(materialize(found, "token-lengths"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes, equal texts together."""
    docs = _table(spark, source_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return sharding.shard_documents(docs, shards=16, keep=("text_crc32",)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 13-word sequences of earlier ones: word counts and a checksum."""
    kept = substrings.remove_repeats(_table(spark, source_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, also an edited one."""
    return decontaminate.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return quality.judge(_table(spark, source_dir, "documents"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of every document with its class of near copies, and whether it is the one to keep."""
    return lines.line_classes(_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document; about a seventh of them is held out of the training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return language_model.score_documents(_table(spark, source_dir, "documents"), held_out)


def encoded_and_decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as a count and two checksums."""
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, source_dir, "documents")))
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual its pairs of tokens are."""
    aligned = alignment.align(_table(spark, source_dir, "documents")).withColumn(
        "groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
    # Written, as encoding costs far more than reading the ids twice.
    return alignment.with_link_counts(materialize(aligned, "aligned-tokens")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding vector."""
    return whitening.whiten(_table(spark, source_dir, "embeddings"), components=16).withColumn(
        "deviation", F.col("deviation").try_cast("long"))  # null beyond 64 bits
