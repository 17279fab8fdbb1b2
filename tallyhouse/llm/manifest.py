"""A Merkle tree over a corpus, providing an inclusion proof for any document.

Each source has a subtree of its documents, and the subtree roots are the leaves of a top-level
tree. Documents are ranked globally in that order, and each node stores the interval of ranks it
covers instead of pointers to other nodes. A leaf's ancestors are the nodes whose intervals contain
its rank, and its siblings at each level are that ancestor's children that do not contain the rank.

Hashes are SHA-256 in lower-case hex. A parent hashes the concatenated hex digests of its children.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.columns import as_column
from tallyhouse.llm.totals import join_totals
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources import files
from tallyhouse.workspace import (
    Materializer,
    materialize,
    shuffle_partitions,
    working_tables,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 16

# The range join only compares intervals that overlap the same bucket of this many ranks. Wide nodes
# are replicated to all their buckets in two stages, so no single task has to explode the root.
_BUCKET_RANKS = 256
_BUCKETS_PER_STRETCH = 4096
_NODE_SCHEMA = """level int, start long, stop long, hash string, joins_sources boolean,
    children array<struct<start: long, stop: long, hash: string>>"""
_LEAF_SCHEMA = "doc_id long, source string, leaf string, rank long, run long"
_MANIFEST_FILE = "manifest.json"


def _hash_concat(*parts: Column | str) -> Column:
    """Concatenate strings and string arrays and return the SHA-256 hash."""
    return sha2(concat_ws("", *parts), 256)


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<value>``, or ``-`` if null."""
    values = [as_column(name).cast("string") for name in fields]
    length_prefixed = [concat(octet_length(value), lit(":"), value) for value in values]
    return _hash_concat(*(coalesce(value, lit("-")) for value in length_prefixed))


def _hash_rows(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), "source", leaf_hash(fields).alias("leaf")
    )


def _build_tree_levels(
    nodes: DataFrame, widest: int, first_level: int, arity: int, store: Materializer
) -> list[DataFrame]:
    """Build the levels above ``nodes`` until every tree is reduced to a single root.

    Each node has a ``tree`` key, a ``position`` among the ``width`` nodes on its level of that
    tree, a rank interval ``[start, stop)`` and a ``hash``. ``widest`` is the maximum input width.
    """
    levels = []
    interval = F.min("start").alias("start"), F.max("stop").alias("stop")
    children = sort_array(collect_list(struct("start", "stop", "hash")))
    while widest > 1:
        parents = (
            nodes.filter(col("width") > 1)
            .withColumn("position", expr(f"position div {arity}"))
            .withColumn("width", expr(f"(width - 1) div {arity} + 1"))
            .groupBy("tree", "position", "width")
            .agg(*interval, children.alias("children"))
            .withColumn("hash", _hash_concat("children.hash"))
            .withColumn("level", lit(first_level + len(levels)))
        )
        nodes = store(parents, "level")
        widest = -(-widest // arity)
        levels.append(nodes)
    return levels


def _build_document_nodes(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Build the leaf level of each source's subtree. ``through`` is its exclusive end rank."""
    numbered = with_running_totals(
        rows, [], ["source", "doc_id", "leaf"], {"stop": lit(1)}
    )
    ranked = join_summary(
        numbered, sources.select("source", "size", "through"), ["source"]
    )
    return ranked.selectExpr(
        "doc_id",
        "source AS tree",
        "stop - 1 - (through - size) AS position",
        "size AS width",
        "stop - 1 AS start",
        "stop",
        "leaf AS hash",
    )


def _build_source_nodes(levels: Sequence[DataFrame], sources: DataFrame) -> DataFrame:
    """Build the leaf level of the top-level tree from the roots of the source subtrees."""
    node_cols = "start", "stop", "hash"
    subroots = union_all(
        level.filter(col("width") == 1).select(*node_cols) for level in levels
    )
    return subroots.join(sources, col("stop") == col("through")).selectExpr(
        "'' AS tree", "number - 1 AS position", "number_total AS width", *node_cols
    )


def _bucket(rank: str) -> Column:
    return expr(f"({rank}) div {_BUCKET_RANKS}")


def _explode_to_buckets(nodes: DataFrame) -> DataFrame:
    """Replicate each node to every ``bucket`` that its interval overlaps."""
    first = _bucket("start")
    last = _bucket("stop - 1")
    stride = lit(_BUCKETS_PER_STRETCH)
    block_start = col("stretch")
    buckets = sequence(
        greatest(first, block_start), least(last, block_start + stride - 1)
    )
    return (
        nodes.withColumn(
            "stretch", explode(sequence(first - first % stride, last, stride))
        )
        .repartition(
            shuffle_partitions(nodes.sparkSession), "level", "start", "stretch"
        )
        .withColumn("bucket", explode(buckets))
    )


def _proof_step(ancestor: Column) -> Column:
    """Return the sibling hashes to the left and right of the child that contains ``rank``."""
    rank = col("rank")
    children = ancestor["children"]
    return struct(
        F.filter(children, lambda child: child["stop"] <= rank)["hash"].alias("left"),
        F.filter(children, lambda child: child["start"] > rank)["hash"].alias("right"),
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf hash and its inclusion proof."""
    return aggregate(
        proof, leaf, lambda acc, step: _hash_concat(step.left, acc, step.right)
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling hashes in a proof, level by level and from left to right."""
    return _hash_concat(
        flatten(transform(proof, lambda step: concat(step.left, step.right)))
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle tree of a corpus: its ``leaves`` and ``n_levels`` levels of internal ``nodes``.

    Each leaf has a global ``rank`` and a ``run``, the first rank in its sibling group.
    """

    leaves: DataFrame
    nodes: DataFrame
    n_levels: int
    fields: tuple[str, ...] = LEAF_FIELDS

    def root(self) -> str | None:
        """Return the root hash, or None for an empty corpus."""
        top_level = self.nodes.filter(col("level") == self.n_levels).select("hash")
        root_row = (top_level if self.n_levels else self.leaves.select("leaf")).first()
        return root_row[0] if root_row else None

    def save(self, folder: str) -> None:
        """Write both tables as Parquet to a new folder, then a metadata file with the root hash."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.nodes.write.parquet(f"{folder}/nodes")
        metadata = {
            "root": self.root(),
            "n_levels": self.n_levels,
            "fields": self.fields,
        }
        spark = self.leaves.sparkSession
        files.write_text(spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        metadata = json.loads(files.read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
        manifest = cls(
            spark.read.schema(_LEAF_SCHEMA).parquet(f"{folder}/leaves"),
            spark.read.schema(_NODE_SCHEMA).parquet(f"{folder}/nodes"),
            metadata["n_levels"],
            tuple(metadata["fields"]),
        )
        if manifest.root() != metadata["root"]:
            raise ValueError(
                f"the tree in {folder} doesn't have the root that it was saved with"
            )
        return manifest

    def _ancestors(self, runs: DataFrame) -> DataFrame:
        """Return the ancestors shared by the leaves of each ``run``, lowest level first."""
        levels = sequence(lit(1), lit(max(self.n_levels, 1)))
        probes = runs.distinct().withColumns(
            {"bucket": _bucket("run"), "level": explode(levels)}
        )
        ancestor = struct("level", "hash", "joins_sources", "children")
        return (
            probes.join(
                _explode_to_buckets(self.nodes).hint("merge"), ["level", "bucket"]
            )
            .filter("start <= run AND run < stop")
            .groupBy("run")
            .agg(sort_array(collect_list(ancestor)).alias("ancestors"))
        )

    def prove(self, leaves: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to the given ``leaves`` (all leaves by default).

        A proof lists the ``left`` and ``right`` siblings at each level from the leaf to the root.
        """
        leaves = self.leaves if leaves is None else leaves
        ancestors = coalesce("ancestors", array())

        def get_top_hash(nodes: Column) -> Column:
            return coalesce(try_element_at(nodes["hash"], lit(-1)), "leaf")

        ancestors_by_run = self._ancestors(leaves.select("run"))
        return leaves.join(ancestors_by_run.hint("merge"), "run", "left").select(
            *leaves.columns,
            get_top_hash(
                F.filter(ancestors, lambda node: ~node["joins_sources"])
            ).alias("subroot"),
            get_top_hash(ancestors).alias("root"),
            transform(ancestors, _proof_step).alias("proof"),
        )

    def _locate(self, docs: DataFrame) -> DataFrame:
        """Match each distinct row to a leaf, with its ``presented`` hash and ``copies`` count."""
        row_hashes = (
            _hash_rows(docs, self.fields)
            .groupBy("doc_id", col("leaf").alias("presented"))
            .agg(count("*").alias("copies"))
        )
        first = F.min(struct("rank", "run", "leaf"))
        by_hash = self.leaves.groupBy(col("leaf").alias("presented")).agg(
            first.alias("equal")
        )
        # Wrap the id in a struct to make the join null-safe.
        join_key = struct("doc_id").alias("owner")
        by_id = self.leaves.groupBy(join_key).agg(first.alias("namesake"))
        matched = row_hashes.join(by_hash, "presented", "left").select("*", join_key)
        return (
            join_totals(matched, by_id, "owner", "left")
            .withColumn("claim", coalesce("equal", "namesake"))
            .select("doc_id", "presented", "copies", "claim.*")
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs`` by recomputing the root from its hash and its leaf's proof.

        Returns ``doc_id``, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``, the
        recomputed ``folded_root`` and a ``verified`` flag. A row matches the first leaf with the
        same hash, falling back to the first with the same id. Unmatched rows get nulls and fail
        verification.
        """
        # Joins inside this block handle skew by splitting ids that many rows share.
        with working_tables(docs.sparkSession, "claims"):
            matches = materialize(self._locate(docs), "claims")
        proofs = self.prove(matches.filter(col("run").isNotNull()))
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof("presented", "proof")
        )
        return (
            recomputed.unionByName(
                matches.filter(col("run").isNull()), allowMissingColumns=True
            )
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .withColumn("verified", expr("folded_root = root IS TRUE"))
            .select(
                "doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"
            )
        )

    def missing_from(self, docs: DataFrame) -> DataFrame:
        """Return the leaves with no matching hash in ``docs``: removed or changed documents."""
        row_hashes = _hash_rows(docs, self.fields).select("leaf").distinct()
        return join_totals(self.leaves, row_hashes, "leaf", "left_anti").select(
            self.leaves.columns
        )

    def subroots(self) -> DataFrame:
        """Return ``n_documents`` and the subtree root hash (``subroot``) for each ``source``."""
        first = F.min(struct("rank", "run", "leaf")).alias("first")
        sources = self.leaves.groupBy("source").agg(
            count("*").alias("n_documents"), first
        )
        first_leaves = materialize(
            sources.select("source", "n_documents", "first.*"), "sources"
        )
        return self.prove(first_leaves).select("source", "n_documents", "subroot")

    def changes_since(self, older: Manifest) -> DataFrame:
        """Diff two corpus versions using only hashes, returning one row per changed ``doc_id``.

        ``n_added`` and ``n_removed`` are row counts, including duplicates. ``change`` is "added",
        "removed" or, if both, "changed". Null ids are grouped together. Sources with matching
        subroots are skipped, and identical or empty corpora produce no rows.
        """
        if self.fields != older.fields:
            raise ValueError(
                f"leaves of {self.fields} and of {older.fields} can't be compared"
            )

        def diff_counts(new: DataFrame, old: DataFrame, *keys: str) -> DataFrame:
            signed = new.withColumn("sign", lit(1)).unionByName(
                old.withColumn("sign", lit(-1))
            )
            return (
                signed.groupBy(*keys)
                .agg(F.sum("sign").alias("more"))
                .filter("more != 0")
            )

        sources = diff_counts(self.subroots(), older.subroots(), "source", "subroot")
        sources = materialize(sources.select("source").distinct(), "changed-sources")
        leaves = (
            join_summary(version.leaves, sources, ["source"])
            for version in (self, older)
        )
        counts = (
            diff_counts(*leaves, "doc_id", "leaf")
            .groupBy("doc_id")
            .agg(
                expr("sum(greatest(more, 0)) AS n_added"),
                expr("sum(greatest(-more, 0)) AS n_removed"),
            )
        )
        change = when(col("n_removed") == 0, "added").when(
            col("n_added") == 0, "removed"
        )
        return counts.withColumn("change", change.otherwise("changed"))


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, arity: int = ARITY
) -> Manifest:
    """Hash each row's ``fields`` and build a Merkle tree, grouping ``arity`` consecutive nodes.

    Leaves are sorted by ``source``, ``doc_id`` and hash, ascending with nulls first. The last
    parent on a level may have fewer children, even one, but a single-node tree is its own root and
    is not rehashed. Nulls and empty strings hash differently, each duplicate row gets its own leaf,
    and text length is unlimited. Other columns are ignored, and empty input produces no leaves.
    """
    spark = docs.sparkSession
    with working_tables(spark, "manifest") as store:
        rows = store(_hash_rows(docs, fields), "rows")
        sizes = store(rows.groupBy("source").agg(count("*").alias("size")), "sizes")
        sum_exprs = {"number": lit(1), "through": col("size")}
        sources = store(
            with_running_totals(sizes, [], ["source"], sum_exprs), "sources"
        )
        max_size, n_sources = sources.agg(
            coalesce(F.max("size"), lit(0)), count("*")
        ).first()

        doc_nodes = store(_build_document_nodes(rows, sources), "bottom")
        subtree_levels = _build_tree_levels(doc_nodes, max_size, 1, arity, store)
        subroots = _build_source_nodes([doc_nodes, *subtree_levels], sources)
        levels = subtree_levels + _build_tree_levels(
            subroots, n_sources, len(subtree_levels) + 1, arity, store
        )

        nodes = spark.createDataFrame([], _NODE_SCHEMA)
        if levels:
            flagged = union_all(levels).withColumn(
                "joins_sources", col("level") > len(subtree_levels)
            )
            nodes = materialize(flagged.select(nodes.columns), "nodes")
        leaves = doc_nodes.selectExpr(
            "doc_id",
            "tree AS source",
            "hash AS leaf",
            "start AS rank",
            f"start - position % {arity} AS run",
        )
        return Manifest(
            materialize(leaves, "leaves"), nodes, len(levels), tuple(fields)
        )
