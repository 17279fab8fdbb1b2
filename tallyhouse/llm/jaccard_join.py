"""An exact self-join of documents by the Jaccard similarity of their word shingles.

The algorithm is prefix filtering with the two skipping techniques from "Leveraging set relations in
exact set similarity join" (Wang, Qin, Lin, Zhang and Chang, 2017):

1. Identical sets are deduplicated. Shingle frequencies are counted one hash range at a time, and a
   set is pruned as soon as too many of its shingles are known to be unique to it.
2. Shingles are ordered from rare to common, so that boilerplate stays out of the prefixes.
3. Sets of equal size that differ only in their unique shingles are equivalent and collapse to one
   representative. Other highly similar sets are grouped into families, each indexed as one unit.
   In a cluster of near-duplicates, the sets close to its centre form a clique, whose links are
   counted without a search. Unless link counts are requested, a looser cluster is first connected
   through a subset of its links, and each connected component is then skipped like a clique.
4. Posting lists are split into blocks by set size and sorted by position. A probe skips whole
   blocks, and the rest of a block from the first position that leaves too few shingles.
5. Candidate families derive their members' overlaps from those of a pivot. Tasks emit only counts
   and a spanning forest, never the pairs.

Shingles are compared as 57-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    floor,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import batches
from tallyhouse.llm.cliques import build_clique_links, label_cliques
from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.documents import DOC_KEY_TYPE, select_keyed_rows, select_keyed_texts
from tallyhouse.llm.expressions import bit_length, binary_search_max
from tallyhouse.llm.set_families import FAMILY_TYPE, SetFamily, link_families
from tallyhouse.llm.totals import join_totals
from tallyhouse.operators.reshape import union_all
from tallyhouse.workspace import Materializer, materialize, working_tables

# Larger families and posting lists are split to bound memory per task.
FAMILY_SETS = 512
MAX_FAMILY_SHINGLES = 1 << 19
BLOCK_ENTRIES = 1024

# The six bits above a shingle's hash are reserved for its frequency bucket.
_HASH_BITS = 57
# The first hash range is wider by this margin than the allowed fraction of unique shingles.
_SCREEN_MARGIN = 0.05
# Maximum ratio between set sizes within one block of a posting list.
_SIZE_BAND_RATIO = 1.1
_NUM_GROUPING_ROUNDS = 2
_SETS_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, doc_id long, digest binary, size long, shingles array<long>"
)
_FAMILIES_SCHEMA = f"""family_id long, clique long, members int, family {FAMILY_TYPE},
    postings array<struct<shingle: long, size: long, reach: long>>"""


@dataclass(frozen=True)
class SimilarityRule:
    """Shingle width in ``words`` and minimum Jaccard similarity in ``percent`` for a link."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words must be positive and percent must lie between 1 and 100"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap for a match, which is also the minimum size of a match."""
        return -(-self.percent * size // 100)

    def hash_ranges(self, shingles: np.ndarray) -> list[np.ndarray]:
        """Split a sorted set into three hash ranges, using the same boundaries for all sets."""
        width = int((1 - self.percent / 100 + _SCREEN_MARGIN) * 2**_HASH_BITS)
        first_end, second_end = shingles.searchsorted([width, 2 * width])
        return [
            shingles[:first_end],
            shingles[first_end:second_end],
            shingles[second_end:],
        ]

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = batches.EncodedWords.of(pc.ascii_lower(texts))
        hashes = batches.hash_strings(words.spellings)[words.codes]

        def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
            return (
                batches.hash_windows(word_hashes, width) >> np.uint64(64 - _HASH_BITS)
            ).view(np.int64)

        def sorted_unique(values: np.ndarray) -> np.ndarray:
            values = np.sort(values)
            return values[np.concatenate([[True], values[1:] != values[:-1]])]

        all_shingles = hash_shingles(hashes, self.words)
        starts = batches.lengths_to_offsets(words.counts)
        return [
            (
                sorted_unique(all_shingles[start : start + count - self.words + 1])
                if count >= self.words
                else hash_shingles(hashes[start : start + count], max(count, 1))
            )
            for start, count in zip(starts.tolist(), words.counts.tolist())
        ]


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return batches.to_list_array(
        np.concatenate(sets), [len(shingles) for shingles in sets]
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityRule) -> DataFrame:
    """Compute each document's set size, set digest and ``shingles`` in the first hash range."""

    def shingle_batch(batch: pa.RecordBatch) -> batches.Columns:
        sets = similarity.shingle_sets(batch["text"])
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        first_range = _sets_to_list_array(
            [similarity.hash_ranges(shingles)[0] for shingles in sets]
        )
        return [
            batch["doc"],
            batch["doc_id"],
            digests,
            list(map(len, sets)),
            first_range,
        ]

    return batches.map_batches(texts, shingle_batch, _SETS_SCHEMA)


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with an id, first document and copy count."""
    return (
        doc_sets.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("doc").alias("doc"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            first("shingles").alias("shingles"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )


def _prune_sets(
    sets: DataFrame, range_shingles: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Update each set's ``shared`` list and unique-shingle count (``own``) from one hash range.

    Sets that can no longer reach the threshold are dropped. Shared shingles are tagged with their
    frequency bucket.
    """
    exploded = range_shingles.select("set_id", explode("shingles").alias("shingle"))
    frequencies = exploded.groupBy("shingle").agg(F.count("*").alias("holders"))
    rank = shiftleft(bit_length(col("holders")).cast("long"), _HASH_BITS) + col(
        "shingle"
    )
    shared_shingles = (
        join_totals(exploded, frequencies.filter(col("holders") > 1), "shingle")
        .select("set_id", rank.alias("rank"))
        .repartition("set_id")
        .groupBy("set_id")
        .agg(collect_list("rank").alias("found"))
    )
    return (
        sets.join(
            range_shingles.select("set_id", F.size("shingles").alias("in_range")),
            "set_id",
        )
        .join(shared_shingles, "set_id", "left")
        .withColumn("found", coalesce("found", array()))
        .withColumn("own", col("own") + col("in_range") - F.size("found"))
        .filter(100 * col("own") <= (100 - similarity.percent) * col("size"))
        .withColumn("shared", sort_array(concat("shared", "found")))
        .select(sets.columns)
    )


def _find_linkable_sets(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityRule, store: Materializer
) -> DataFrame:
    """Return the sets with enough ``shared`` shingles to link, listing those rarest first."""
    remaining = sets.selectExpr(
        "set_id", "doc", "size", "copies", "0L AS own", "array() AS shared"
    )
    remaining = store(_prune_sets(remaining, sets, similarity), "screened")

    def compute_later_ranges(batch: pa.RecordBatch) -> batches.Columns:
        _, *ranges = zip(
            *map(similarity.hash_ranges, similarity.shingle_sets(batch["text"]))
        )
        return [batch["set_id"], *map(_sets_to_list_array, ranges)]

    remaining_texts = (
        texts.join(remaining, "doc").dropDuplicates(["doc"]).select("set_id", "text")
    )
    schema = "set_id long, second array<long>, third array<long>"
    later_ranges = store(
        batches.map_batches(remaining_texts, compute_later_ranges, schema), "shingles"
    )
    second = later_ranges.withColumnRenamed("second", "shingles")
    remaining = store(
        _prune_sets(remaining.drop("doc"), second, similarity), "screened"
    )
    third = later_ranges.select("set_id", col("third").alias("shingles"))
    return _prune_sets(
        remaining,
        store(third.join(remaining, "set_id", "left_semi"), "shingles"),
        similarity,
    )


def _equivalence_key() -> Column:
    """Build a 128-bit key that is equal for sets with the same size and shared shingles."""
    return struct(xxhash64("size", "shared"), xxhash64("shared", "size"))


def _collapse_equivalent_sets(linkable: DataFrame) -> DataFrame:
    """Keep the lowest ``set_id`` per equivalence key (``twin``) and sum the copy counts."""
    return linkable.groupBy("twin", "size", "own").agg(
        F.min("set_id").alias("set_id"),
        F.sum("copies").alias("copies"),
        first("shared").alias("shared"),
    )


def _postings(
    sets: list[np.ndarray], sizes: np.ndarray, similarity: SimilarityRule
) -> pa.ListArray:
    """Build a family's postings: the minimum set ``size`` and maximum ``reach`` per prefix shingle.

    The ``reach`` of a position is the size of the largest set that the shingles from there on
    could still match. It decreases as the position increases.
    """
    n_shared = np.array([len(shared) for shared in sets])
    prefix_lengths = n_shared - similarity.least_overlap(sizes) + 1
    shingles = np.concatenate(
        [shared[:length] for shared, length in zip(sets, prefix_lengths)]
    )
    order = shingles.argsort()
    remaining = -batches.concat_ranges(-n_shared, prefix_lengths)[order]
    size = sizes.repeat(prefix_lengths)[order]
    max_match_size = remaining * (100 + similarity.percent) // similarity.percent - size
    distinct, starts = np.unique(shingles[order], return_index=True)
    fields = (
        distinct,
        np.minimum.reduceat(size, starts),
        np.maximum.reduceat(max_match_size, starts),
    )
    postings = pa.StructArray.from_arrays(fields, ["shingle", "size", "reach"])
    return batches.to_list_array(postings, [len(postings)])


def _with_blocking_key(sets: DataFrame, similarity: SimilarityRule) -> DataFrame:
    """Add the blocking key ``kin``: the first shingle of the prefix's highest frequency bucket.

    This is a min-hash that ignores edits unique to a set, so near-duplicates usually share it.
    """
    shared, size = col("shared"), col("size")
    prefix_end = shared[
        (F.size(shared) - ceil(similarity.percent * size / 100)).cast("int")
    ]
    bucket_start = shiftleft(shiftright(prefix_end, _HASH_BITS), _HASH_BITS)
    n_rarer = binary_search_max(F.size(shared), lambda n: shared[n - 1] < bucket_start)
    return sets.withColumn("kin", shared[n_rarer])


def _families(sets: DataFrame, similarity: SimilarityRule, deal: int = 0) -> DataFrame:
    """Group sets into bounded-size families by clique, or by blocking key if they have no clique.

    ``deal`` is a hash salt: each value splits oversized groups differently.
    """
    # Shingles are non-negative, so a clique id's complement cannot collide with a blocking key.
    keyed = sets.withColumn("kin", coalesce(bitwise_not("clique"), "kin"))
    load_factor = greatest(
        F.count("*") / FAMILY_SETS, F.sum("size") / MAX_FAMILY_SHINGLES
    )
    splits = keyed.groupBy("kin").agg(ceil(load_factor).alias("splits"))
    salted_key = xxhash64("kin", pmod(xxhash64("set_id", lit(deal)), "splits"))

    def encode_family(members: pa.RecordBatch) -> batches.Columns:
        set_ids, sizes, copies = (
            members[name].to_numpy() for name in ("set_id", "size", "copies")
        )
        shared = [row.values.to_numpy() for row in members["shared"]]
        family = SetFamily.of(set_ids, sizes, copies, shared)
        postings = _postings(shared, sizes, similarity)
        return [
            [set_ids.min()],
            members["clique"][:1],
            [len(shared)],
            [vars(family)],
            postings,
        ]

    salted = join_totals(keyed, splits, "kin").withColumn("part", salted_key)
    return batches.map_groups(salted, "part", encode_family, _FAMILIES_SCHEMA)


def _find_candidate_pairs(families: DataFrame, store: Materializer) -> DataFrame:
    """Return candidate family pairs with ``left_id <= right_id``, excluding same-clique pairs."""
    postings = families.select("family_id", "clique", inline("postings"))
    posting_counts = postings.groupBy("shingle").count().filter(col("count") > 1)
    postings = store(join_totals(postings, posting_counts, "shingle"), "postings")
    n_parts = ceil(col("count") / BLOCK_ENTRIES)
    by_position = sort_array(
        collect_list(struct("reach", "size", "family_id")), asc=False
    )
    blocks = (
        postings.withColumn("part", pmod(xxhash64("family_id"), n_parts))
        .groupBy("shingle", "part", "clique", floor(log(_SIZE_BAND_RATIO, "size")))
        .agg(F.min("size").alias("least_size"), by_position.alias("entries"))
        .withColumnRenamed("clique", "block_clique")
    )

    entries = col("entries")
    size = col("size")
    max_match_size = col("reach")
    n_eligible = binary_search_max(
        F.size(entries), lambda n: entries[n - 1]["reach"] >= size
    )

    def is_candidate(entry: Column) -> Column:
        return (entry["size"] <= max_match_size) & (
            entry["family_id"] < col("family_id")
        )

    candidate_ids = F.filter(F.slice(entries, 1, n_eligible), is_candidate)["family_id"]
    cross_pairs = (
        postings.withColumn("part", explode(sequence(lit(0), n_parts - 1)))
        .join(blocks, ["shingle", "part"])
        .filter("(clique = block_clique) IS NOT TRUE")
        .filter((col("least_size") <= max_match_size) & (entries[0]["reach"] >= size))
        .select(
            explode(candidate_ids).alias("left_id"), col("family_id").alias("right_id")
        )
    )
    self_pairs = families.filter("members > 1 AND clique IS NULL").select(
        "family_id", "family_id"
    )
    return cross_pairs.union(self_pairs).distinct()


def _verify(pairs: DataFrame, similarity: SimilarityRule) -> DataFrame:
    """Run :func:`link_families` on each pair of ``left`` and ``right`` families."""

    def verify_batch(batch: pa.RecordBatch) -> batches.Columns:
        links = [
            link_families(
                SetFamily.from_arrow(left),
                SetFamily.from_arrow(right),
                similarity.percent,
            )
            for left, right in zip(batch["left"], batch["right"])
        ]
        return list(np.hstack(links))

    return batches.map_batches(
        pairs, verify_batch, "set_id long, root long, links long"
    )


def _links(
    families: DataFrame, candidates: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Verify all candidates and return their links, repartitioning by pair to spread the work."""

    def select_side(side: str) -> DataFrame:
        return families.select(
            col("family_id").alias(f"{side}_id"), col("family").alias(side)
        )

    pairs = candidates.join(select_side("left"), "left_id").join(
        select_side("right"), "right_id"
    )
    return _verify(pairs.repartition("left_id", "right_id"), similarity)


def _get_clique_members(families: DataFrame) -> DataFrame:
    members = inline(arrays_zip("family.set_ids", "family.copies")).alias(
        "set_id", "copies"
    )
    return families.filter("clique IS NOT NULL").select("clique", members)


def _connect_large_blocks(
    sets: DataFrame, similarity: SimilarityRule, store: Materializer
) -> DataFrame:
    """Assign a ``clique`` label to each large connected component of a loose cluster (``crowd``).

    The cluster is split into families with several salts, and sets are compared only within a
    family, so the cost is linear in the cluster size. Further links inside a component cannot
    change connectivity.
    """
    loose_clusters = (
        sets.filter("crowd IS NOT NULL AND clique IS NULL").groupBy("crowd").count()
    )
    loose_clusters = store(loose_clusters.filter(col("count") > FAMILY_SETS), "loose")
    if loose_clusters.isEmpty():
        return sets
    members = sets.join(loose_clusters, "crowd", "left_semi").withColumn(
        "clique", col("crowd")
    )
    members = store(members, "members")
    families = union_all(
        _families(members, similarity, salt) for salt in range(_NUM_GROUPING_ROUNDS)
    )
    links = _verify(
        families.selectExpr("family AS left", "family AS right"), similarity
    )
    components = find_component_roots(links.select("set_id", "root"), store).toDF(
        "set_id", "part"
    )
    large_components = store(
        components.groupBy("part").count().filter(2 * col("count") > FAMILY_SETS),
        "parts",
    )
    labels = components.join(large_components, "part", "left_semi").union(
        large_components.select("part", "part")
    )
    labelled = sets.join(labels, "set_id", "left")
    return store(
        labelled.withColumn("clique", coalesce("part", "clique")).drop("part"), "sets"
    )


def _link_similar_sets(
    linkable: DataFrame,
    similarity: SimilarityRule,
    count_links: bool,
    store: Materializer,
) -> DataFrame:
    """Return ``set_id``, its ``links`` to documents with other sets, and its component ``root``.

    Without ``count_links``, ``links`` is not an exact count and only indicates that links exist.
    """
    representatives = store(
        _with_blocking_key(_collapse_equivalent_sets(linkable), similarity), "leaders"
    )
    labelled = label_cliques(representatives, similarity.percent, FAMILY_SETS, store)
    if not count_links:
        labelled = _connect_large_blocks(labelled, similarity, store)
    families = store(_families(labelled, similarity), "families")
    verified_links = _links(
        families, _find_candidate_pairs(families, store), similarity
    )
    links = store(
        verified_links.union(build_clique_links(_get_clique_members(families))), "links"
    )
    roots = find_component_roots(links.select("set_id", "root"), store).toDF(
        "set_id", "root"
    )
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    representative_links = (
        representatives.drop("shared")
        .join(degrees, "set_id", "left")
        .join(roots, "set_id", "left")
        .withColumnsRenamed({"set_id": "leader", "copies": "with_twins"})
    )
    size, n_unique = col("size"), col("own")
    equivalents_match = 100 * (size - n_unique) >= similarity.percent * (
        size + n_unique
    )
    n_equivalent_links = when(
        equivalents_match, col("with_twins") - col("copies")
    ).otherwise(0)
    return (
        linkable.select("set_id", "copies", "twin")
        .join(representative_links, "twin")
        .withColumn("links", coalesce("links", lit(0)) + n_equivalent_links)
        .filter(col("links") > 0)
        .select("set_id", "links", coalesce("root", "leader").alias("root"))
    )


def _compute_components(
    docs: DataFrame, similarity: SimilarityRule, count_links: bool = False
) -> DataFrame:
    """Compute :func:`jaccard_components`, plus each ``doc`` and its component's ``first`` key."""
    texts = select_keyed_texts(docs)
    with working_tables(docs.sparkSession, "jaccard-join") as store:
        doc_sets = store(_build_shingle_sets(texts, similarity), "described")
        sets = store(_deduplicate_sets(doc_sets), "sets")
        linkable = _find_linkable_sets(texts, sets, similarity, store).withColumn(
            "twin", _equivalence_key()
        )
        linked = _link_similar_sets(
            store(linkable, "linkable"), similarity, count_links, store
        )
        members = (
            sets.join(linked, "set_id", "left")
            .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
            .filter(col("n_links") > 0)
            .withColumn("root", coalesce("root", "set_id"))
        )
        members = store(
            members.select("digest", "doc", "doc_id", "n_links", "root"), "grouped"
        )
        representatives = members.groupBy("root").agg(
            F.min("doc").alias("first"), F.min("doc_id").alias("component_id")
        )
        labels = join_totals(members.drop("doc", "doc_id"), representatives, "root")
        result = doc_sets.join(labels, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            "doc",
            coalesce("first", "doc").alias("first"),
        )
        return materialize(result, "components")


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityRule = SimilarityRule(),
    *,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer words than
    the shingle width yields one shingle; a null or blank text yields none and has no links. The
    threshold is inclusive. ``component_id`` is the smallest id in the connected component, and is
    null only if all of its ids are. ``n_links`` counts the other directly linked rows, including
    duplicate rows. Other columns are ignored, and empty input returns no rows.

    Exact counts require an all-pairs comparison within each loose cluster of near-duplicates.
    Without ``count_links``, ``n_links`` is omitted and the same components are found at a cost
    linear in the cluster size.
    """
    components = _compute_components(docs, similarity, count_links).drop("doc", "first")
    return components if count_links else components.drop("n_links")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep only the first row of each component, ordered by id, with all columns unchanged.

    Ties on id and text are broken arbitrarily. Rows without words have no links and are all kept.
    """
    linked = (
        _compute_components(docs, similarity)
        .filter("n_links > 0")
        .groupBy("doc", "first")
        .count()
    )
    duplicate_keys = materialize(
        linked.filter("doc != first OR count > 1").select("doc"), "thinned"
    )
    repeated_first_keys = materialize(
        linked.filter("doc = first AND count > 1").select("doc"), "repeated"
    )
    rows = select_keyed_rows(docs)
    deduplicated = rows.join(duplicate_keys, "doc", "left_anti")
    if not repeated_first_keys.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(repeated_first_keys, "doc", "left_semi").dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")
