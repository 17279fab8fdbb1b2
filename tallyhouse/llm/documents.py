"""Corpus table loading and the document key used to join results back to corpus rows.

A document is identified by ``doc_id`` and ``text``. Rows with the same id but different texts are
distinct documents, and rows that match on both get the same result. Null text is treated as empty.
Documents are ordered by id, nulls last, and then by text hash.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallyhouse.sources.tables import table_path

DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
_MAX_DOC_ID = 2**63 - 1


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a non-null composite key for joining and sorting documents."""
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc`` (the key), ``doc_id`` and ``text`` to avoid column name collisions."""
    return docs.select(
        document_key().alias("doc"),
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc`` (the key) and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))
