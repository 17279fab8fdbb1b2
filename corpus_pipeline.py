"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, repeated lines, near duplicates and benchmark-contaminated documents, then
packs the remainder. Each stage reads the materialized output of the previous stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.decontamination import remove_contaminated
from tallyhouse.llm.documents import load_corpus_table
from tallyhouse.llm.jaccard_join import remove_near_duplicates
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.toxicity import fit_toxicity, remove_toxic
from tallyhouse.workspace import materialize, working_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled data in ``sf_dir`` and drop documents scoring >= 0.5.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    training_tables = (
        load_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return remove_toxic(docs, fit_toxicity(*training_tables))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated lines and any documents left empty, and recompute ``n_chars`` if present.

    Null and blank texts are unchanged. Duplicate rows count as one document.
    """
    deduped_df = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (the lowest id) and all documents without words."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Empty texts are kept."""
    return remove_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return chunks of token ids with their sequence positions. Empty text yields one EOS token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]

# Deduplicating lines first can push a near duplicate below the similarity threshold, or strip a
# benchmark question so its answer goes undetected. This order runs document filters on intact text.
DOCUMENT_FILTERS_FIRST_ORDER = (
    "toxicity",
    "decontamination",
    "jaccard_join",
    "line_dedup",
    "packing",
)


def run(
    spark: SparkSession, sf_dir: str, order: Sequence[str] | None = None
) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet.

    ``order`` lists the names of the stages to run, overriding the default order in ``STAGES``.

    Columns other than ``doc_id`` and ``text`` pass through until packing, regardless of their names
    or null values. Every stage returns an empty result for empty input.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    stages = STAGES if order is None else [(name, dict(STAGES)[name]) for name in order]
    *filters, (last_name, last_stage) = stages
    with working_tables(spark, "corpus") as write_intermediate:
        for name, stage in filters:
            docs = write_intermediate(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
