"""Queries that run the corpus operators with standard parameters on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, greatest, length, lit, sha2, size

from tallyhouse.llm.conversations import repair_conversations
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.documents import load_corpus_table, text_or_empty
from tallyhouse.llm.fingerprints import fingerprint_documents
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_dedup import deduplicate_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.sharding import SlotMapStore
from tallyhouse.llm.substring_dedup import MIN_PASSAGE_WORDS, remove_repeated_substrings
from tallyhouse.llm.token_counts import UnigramModel, count_tokens
from tallyhouse.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from tallyhouse.workspace import scratch_path

NUM_SHARDS = 16
NUM_FOLDS = 5


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line."""
    return deduplicate_lines(_load_documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document stats on 400-byte substring dedup and repeated passages over 50 words."""
    docs = _load_documents(spark, data_dir)
    n_removed = col("n_bytes") - length("kept")
    return remove_repeated_substrings(docs, passage_words=MIN_PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        ((n_removed > 0) | (col("n_passage_words") > 0)).alias("has_repeat"),
        "n_passage_words",
        (n_removed / greatest("n_bytes", lit(1))).alias("removed_share"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_components(_load_documents(spark, data_dir), count_links=False)


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return jaccard_components(_load_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return pack_documents(_load_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_score",
    )


def paragraph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an invertible sketch of each document's paragraphs."""
    return fingerprint_documents(_load_documents(spark, data_dir))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    return count_tokens(
        _load_documents(spark, data_dir), UnigramModel.from_sentencepiece()
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with numbers and names changed."""
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_load_documents(spark, data_dir), benchmark)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of roughly equal byte size."""
    docs = _load_documents(spark, data_dir)
    slot_map = SlotMapStore(spark, scratch_path(spark, "slot-map")).rebalance(
        docs, NUM_SHARDS
    )
    return slot_map.assign(
        docs, "doc_id", crc32(text_or_empty()).alias("text_crc32")
    ).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _load_documents(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~_is_held_out())))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices found in each document and their positions."""
    return scan_licenses(_load_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = _load_documents(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels")
    return score_quality(docs, labels.filter(~_is_held_out())).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        col("passes").cast("int").alias("predicted"),
        "strength",
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair conversations with the minimum-cost edits that make their roles alternate."""
    return repair_conversations(
        load_corpus_table(spark, data_dir, "conversations")
    ).conversations()
