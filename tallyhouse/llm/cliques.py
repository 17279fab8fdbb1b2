"""Detect large cliques of similar sets without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so sets within half the distance threshold of
a common centre are all linked. Each member's link count follows from the size of the clique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    size,
    struct,
    when,
)

from tallyhouse.llm.totals import join_totals
from tallyhouse.workspace import Materializer


def _compute_clique_centres(
    sets: DataFrame, buckets: DataFrame, hot_buckets: DataFrame
) -> DataFrame:
    """Map ``kin`` buckets to the ``centre`` to compare their sets with, identified by ``clique``.

    A hot bucket's centre contains the shingles found in most of its sets, so it is less than twice
    their mean size. Among the centres containing its ``kin`` shingle, each bucket uses the one from
    the largest bucket. This recovers near duplicates that an edit has moved to another bucket.
    """
    majority_shingles = (
        sets.join(hot_buckets, "kin")
        .select(col("kin").alias("clique"), "sets", explode("shared").alias("shingle"))
        .groupBy("clique", "sets", "shingle")
        .count()
        .filter(2 * col("count") > col("sets"))
    )
    centres = majority_shingles.groupBy("clique").agg(
        collect_list("shingle").alias("centre")
    )
    assignments = majority_shingles.groupBy(col("shingle").alias("kin")).agg(
        max_by("clique", struct("sets", "clique")).alias("clique")
    )
    return assignments.join(buckets, "kin", "left_semi").join(centres, "clique")


def label_cliques(
    sets: DataFrame, threshold_pct: int, max_bucket_size: int, store: Materializer
) -> DataFrame:
    """Add a ``clique`` label such that sets sharing it are at least ``threshold_pct``% similar.

    Each set has a ``size``, the shingles ``shared`` with any other set, and a bucket key ``kin``,
    a shared shingle that near duplicates usually agree on. Centres are built for buckets with more
    than ``max_bucket_size`` sets, and the added ``crowd`` column identifies the centre each set was
    compared with. A null ``clique`` implies nothing about similarity.
    """
    buckets = store(sets.groupBy("kin").agg(count("*").alias("sets")), "kins")
    hot_buckets = buckets.filter(col("sets") > max_bucket_size)
    if hot_buckets.isEmpty():
        return sets.withColumns(
            dict.fromkeys(["crowd", "clique"], lit(None).cast("long"))
        )
    centres = store(
        _compute_clique_centres(sets, buckets, store(hot_buckets, "crowded")), "centres"
    )
    centre = col("centre")
    overlap = size(array_intersect("shared", centre)).cast("long")
    is_close = 200 * overlap >= (100 + threshold_pct) * (
        col("size") + size(centre) - overlap
    )
    return (
        sets.join(centres, "kin", "left")
        .withColumn("crowd", col("clique"))
        .withColumn("clique", when(centre.isNotNull() & is_close, col("clique")))
        .drop("centre")
    )


def build_clique_links(members: DataFrame) -> DataFrame:
    """Return each ``set_id``, its clique's minimum id as ``root``, and its in-clique ``links``.

    ``members`` has ``clique``, ``set_id`` and ``copies``, the number of documents with that set.
    """
    totals = members.groupBy("clique").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("documents")
    )
    link_count = (col("documents") - col("copies")).alias("links")
    return join_totals(members, totals, "clique").select("set_id", "root", link_count)
