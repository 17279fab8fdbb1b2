"""Measure how much an edit changes each document, using unrelated documents as a baseline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode_outer,
    lead,
    length,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sha2,
    size,
)

from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.llm.expressions import binary_search_max
from tallyhouse.llm.fingerprints import compare_versions
from tallyhouse.workspace import shuffle_partitions


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in id order, wrapping around at the end.

    Ids are split into at most one range per shuffle partition, each starting at an existing id.
    Documents with a boundary id are also replicated to the end of the previous range.
    """
    texts = select_keyed_texts(docs)
    key = col("doc.id")
    n_ranges = shuffle_partitions(docs.sparkSession)
    percentiles = [i / n_ranges for i in range(n_ranges)]
    min_id, split_points = texts.agg(
        F.min(key), percentile_approx(key, percentiles)
    ).first()
    boundary_ids = (
        texts.filter(key.isin([min_id, *(split_points or [])]))
        .agg(collect_set(key))
        .first()[0]
    )
    lower_bounds = array(*map(lit, sorted(boundary_ids) or [0])).cast("array<long>")

    range_idx = (
        binary_search_max(size(lower_bounds), lambda n: lower_bounds[n - 1] <= key) - 1
    )
    replica_offsets = sequence(lit(0), (lower_bounds[col("own")] == key).cast("int"))
    range_window = Window.partitionBy("range").orderBy("visit", "doc")
    return (
        texts.withColumn("own", range_idx)
        .withColumn("visit", explode_outer(replica_offsets))
        .withColumn("range", pmod(col("own") - col("visit"), size(lower_bounds)))
        .withColumn("next_text", lead("text").over(range_window))
        .filter(col("visit") == 0)
        .select("doc_id", "text", "next_text")
    )


def measure_edit_impact(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compare each row's fingerprint with those of ``edit_fn(text, next_text)`` and the next row.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, the similarities
    ``near_edited`` and ``near_next``, the counts of removed and added paragraphs, and the number of
    cells needed to recover them. Null text is treated as empty, and texts may have any length. Null
    ids sort last, ties on id are broken by text hash, and duplicate rows are adjacent. Other
    columns are ignored, and empty input returns no rows.
    """
    versions = with_next_text(docs).withColumn(
        "edited", edit_fn(col("text"), col("next_text"))
    )
    compared = compare_versions(versions, "text", "edited", into="edit")
    return compare_versions(compared, "text", "next_text", into="next").select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        col("edit.old_fingerprint").alias("fingerprint"),
        col("edit.new_fingerprint").alias("edited_fingerprint"),
        col("edit.likeness").alias("near_edited"),
        col("next.likeness").alias("near_next"),
        size("edit.removed").alias("paragraphs_removed"),
        size("edit.added").alias("paragraphs_added"),
        col("edit.cells").alias("cells_needed"),
    )
