"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with a partition-based similarity join (Pass-Join; Li, Deng, Wang and
Feng, 2011). Given ``k + 1`` disjoint segments of a line, ``k`` edits leave at least one unchanged.
Each line is therefore indexed by its segments, and probes the index with the substrings that could
match an earlier line's segment. Lines of similar length share a segment width, so one probe covers
all of those lengths. Everything is a native DataFrame expression; no rows are processed in Python.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    avg,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    floor,
    forall,
    greatest,
    inline,
    inline_outer,
    left,
    lit,
    min_by,
    pmod,
    posexplode,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import select_keyed_rows, select_keyed_texts
from tallyhouse.llm.expressions import (
    banded_edit_distance,
    bit_length,
    let,
    binary_search_max,
    power_of_two,
)
from tallyhouse.llm.template_cuts import choose_split_points, divide_at_cuts
from tallyhouse.llm.totals import join_totals
from tallyhouse.operators.reshape import union_all
from tallyhouse.workspace import Materializer, materialize, working_tables

# Buckets with more lines than this are oversized and are split further before lines are compared.
CROWDED_LINES = 32
# Approximate limit on the indexed lines from one bucket that a single task holds.
LINES_PER_SALT = 2048
# Lines sampled to find a bucket's common prefix and suffix, so a few outliers can't mask them.
_AFFIX_SAMPLE_SIZE = 5
_MIN_MATCH_FRACTION = 0.75
# Maximum rounds of splitting a bucket by field. Buckets that remain oversized are compared in full.
_MAX_SPLIT_ROUNDS = 3


@dataclass(frozen=True)
class LineDedupRule:
    """Lines are duplicates if equal, or if both reach ``min_length`` and are within ``max_edits``."""

    max_edits: int = 2
    min_length: int = 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_length:
            raise ValueError("max_edits must be at least 0 and less than min_length")

    def segment_width(self, length: Column) -> Column:
        """Return the length divided by the segment count, rounded down to three significant bits."""
        base_width = floor(
            greatest(length, lit(self.min_length)) / (self.max_edits + 1)
        )
        step = power_of_two(greatest(bit_length(base_width) - 3, lit(0)))
        return (base_width - base_width % step).cast("int")

    def _keys(
        self, line: Column, length: Column, width: Column, shifted: bool
    ) -> Column:
        """Hash the segments of the given width, at every possible offset if ``shifted`` is set.

        At least one unchanged segment has no more edits than segments before it, and likewise after
        it. Anchoring each segment to the nearer end of the line keeps the number of shifts small.
        """
        keys = []
        for n_before in range(self.max_edits + 1):
            n_after = self.max_edits - n_before
            start = (
                n_before * width
                if n_before <= n_after
                else length - (n_after + 1) * width
            )
            max_shift = min(n_before, n_after) if shifted else 0
            keys += [
                xxhash64(
                    lit(n_before), width, substring(line, start + shift + 1, width)
                )
                for shift in range(-max_shift, max_shift + 1)
            ]
        return array(*keys)

    def index_keys(self, line: Column, length: Column) -> Column:
        return self._keys(line, length, self.segment_width(length), shifted=False)

    def probe_keys(self, line: Column, length: Column) -> Column:
        """Return keys covering all the line's index keys and at least one of each near duplicate's."""
        lengths = array(length - self.max_edits, length, length + self.max_edits)
        widths = array_distinct(transform(lengths, lambda n: self.segment_width(n)))
        keys = transform(
            widths, lambda width: self._keys(line, length, width, shifted=True)
        )
        return array_distinct(flatten(keys))


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _find_first_occurrences(texts: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return ``doc``, ``line_no`` and ``probes`` for the first occurrence of each distinct line.

    Lines are grouped by hash to avoid shuffling their text.
    """
    line, length = col("line"), col("length")
    lines = (
        texts.select("doc", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(~_is_blank(line))
        .withColumn("length", F.length(line))
    )
    probes = when(length >= rule.min_length, rule.probe_keys(line, length))
    hashed_lines = lines.select(
        xxhash64(line).alias("digest"),
        xxhash64(length, line).alias("second_digest"),
        struct("doc", "line_no", probes.alias("probes")).alias("occurrence"),
    )
    first_occurrence = F.min("occurrence").alias("first")
    return (
        hashed_lines.groupBy("digest", "second_digest")
        .agg(first_occurrence)
        .select("first.*")
    )


def _char_parity_mask(line: Column) -> Column:
    """Return a bitmask of character classes with odd counts. One edit flips at most two bits."""
    zero, one = (lit(number).cast("bigint") for number in (0, 1))

    def toggle_bit(mask: Column, character: Column) -> Column:
        return mask.bitwiseXOR(call_function("shiftleft", one, F.ascii(character)))

    return aggregate(split(line, ""), zero, toggle_bit)


def _find_candidate_lines(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return lines that share a key with another line, with their text and shared ``buckets``.

    Each line appears once, even if its document has duplicate rows.
    """
    probes = first_occurrences.select("doc", "line_no", explode("probes").alias("key"))
    shared_keys = (
        probes.groupBy("key").agg(count("*").alias("lines")).filter(col("lines") > 1)
    )
    candidates_by_doc = (
        join_totals(probes, shared_keys, "key")
        .groupBy("doc", "line_no")
        .agg(collect_list(struct("key", "lines")).alias("buckets"))
        .groupBy("doc")
        .agg(collect_list(struct("line_no", "buckets")).alias("wanted"))
    )
    candidates_with_text = let(
        split("text", "\n"),
        lambda lines: transform(
            "wanted", lambda x: x.withField("line", lines[x["line_no"]])
        ),
    )
    return (
        join_totals(texts, candidates_by_doc, "doc")
        .select("doc", candidates_with_text.alias("fetched"))
        .dropDuplicates(["doc"])
        .select("doc", inline_outer("fetched"))
        .select(
            struct("doc", "line_no").alias("place"),
            "line",
            F.length("line").alias("length"),
            _char_parity_mask(col("line")).alias("parities"),
            "buckets",
        )
    )


def _build_bucket_entries(suspects: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Replace ``buckets`` with ``entries``, each holding a ``key`` and an ``indexed`` flag.

    Oversized buckets are split by applying the pigeonhole principle again. The alphabet is
    partitioned into ``2k + 1`` classes. An edit affects at most two, so near duplicates have
    identical projections onto at least one class.
    """
    n_classes = 2 * rule.max_edits + 1
    line = col("line")
    projections = let(
        transform(split(line, ""), lambda character: F.ascii(character)),
        lambda codes: transform(
            sequence(lit(0), lit(n_classes - 1)),
            lambda class_id: xxhash64(
                class_id, F.filter(codes, lambda code: code % n_classes == class_id)
            ),
        ),
    )

    def is_oversized(bucket: Column) -> Column:
        return bucket["lines"] > CROWDED_LINES

    def build_entries(bucket: Column) -> Column:
        is_indexed = array_contains("index_keys", bucket["key"]).alias("indexed")
        subkeys = when(is_oversized(bucket), col("projections")).otherwise(
            array(lit(0))
        )
        return transform(
            subkeys,
            lambda subkey: struct(
                xxhash64(bucket["key"], subkey).alias("key"), is_indexed
            ),
        )

    return (
        suspects.withColumn("index_keys", rule.index_keys(line, col("length")))
        .withColumn("projections", when(exists("buckets", is_oversized), projections))
        .withColumn("entries", flatten(transform("buckets", build_entries)))
        .drop("buckets")
    )


def _filter_candidate_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that could match another, adding their key's ``lines`` and ``salts`` counts."""
    bucket_stats = entries.groupBy("key").agg(
        count("*").alias("lines"),
        ceil(count_if("indexed") / LINES_PER_SALT).alias("salts"),
        bool_or("probing").alias("is_probed"),
    )
    candidate_buckets = bucket_stats.filter(
        "lines > 1 AND salts > 0 AND is_probed"
    ).drop("is_probed")
    return join_totals(entries, candidate_buckets, "key")


def _split_buckets_by_fields(
    entries: DataFrame, lines: DataFrame, rule: LineDedupRule, store: Materializer
) -> DataFrame:
    """Iteratively split oversized buckets whose lines vary in several fields."""
    current = entries
    finalized = []
    is_oversized = col("lines") > CROWDED_LINES
    for _ in range(_MAX_SPLIT_ROUNDS):
        oversized = current.filter(is_oversized)
        split_points = store(
            choose_split_points(oversized.filter("indexed"), rule.max_edits), "cuts"
        )
        if split_points.isEmpty():
            break
        oversized = store(oversized.join(split_points, "key", "left"), "crowded")
        finalized += [
            current.filter(~is_oversized),
            oversized.filter("cuts IS NULL").drop("cuts"),
        ]
        split_entries = store(
            divide_at_cuts(oversized.filter("cuts IS NOT NULL"), rule.max_edits),
            "parts",
        )
        candidates = _filter_candidate_entries(
            split_entries.withColumn("probing", lit(True))
        )
        current = store(candidates.join(lines, "place"), "entries")
    return union_all([*finalized, current])


def _find_common_affixes(entries: DataFrame) -> DataFrame:
    """Return the common prefix (``head``) and suffix (``tail``) of oversized, templated buckets."""
    samples = [
        min_by("line", xxhash64("place", lit(n))) for n in range(_AFFIX_SAMPLE_SIZE)
    ]
    lines = col("witnesses")
    first = col("witnesses")[0]
    min_length = col("shortest")
    prefix_length = binary_search_max(
        min_length,
        lambda n: forall(lines, lambda line: line.startswith(left(first, n))),
    )
    suffix_length = binary_search_max(
        min_length - F.length("head"),
        lambda n: forall(lines, lambda line: line.endswith(right(first, n))),
    )
    return (
        entries.filter(col("lines") > CROWDED_LINES)
        .groupBy("key")
        .agg(array(*samples).alias("witnesses"))
        .withColumn("shortest", array_min(transform(lines, F.length)))
        .withColumn("head", left(first, prefix_length))
        .withColumn("tail", right(first, suffix_length))
        .filter(3 * (F.length("head") + F.length("tail")) >= min_length)
        .select("key", "head", "tail")
    )


def _segmented_again(framed: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Rekey entries by segmenting the text between their bucket's common prefix and suffix.

    Stripping the same prefix and suffix from two lines preserves their edit distance. Lines where
    ``fits`` is false are compared with all others through two extra join keys, one per direction.
    """
    infix_rule = replace(rule, min_length=rule.max_edits + 1)
    has_affixes = col("fits")
    indexed = col("indexed")
    infix = col("filling")

    def build_entry(subkey: Column, is_indexed: Column, is_probing: Column) -> Column:
        flags = is_indexed.alias("indexed"), is_probing.alias("probing")
        return struct(xxhash64("key", subkey).alias("key"), *flags)

    def build_segment_entry(subkey: Column) -> Column:
        return build_entry(
            subkey, indexed & array_contains("segments", subkey), lit(True)
        )

    infix_length = col("length") - F.length("head") - F.length("tail")
    subkeys = when(has_affixes, infix_rule.probe_keys(infix, infix_length)).otherwise(
        array()
    )
    fallback_entries = array(
        build_entry(lit(0), indexed & has_affixes, ~has_affixes),
        build_entry(lit(1), indexed & ~has_affixes, lit(True)),
    )
    entries = concat(transform(subkeys, build_segment_entry), fallback_entries)
    return (
        framed.withColumn(
            "filling", substring("line", F.length("head") + 1, infix_length)
        )
        .withColumn("segments", infix_rule.index_keys(infix, infix_length))
        .select("place", "line", "length", "parities", inline(entries))
    )


def _final_entries(
    suspects: DataFrame, rule: LineDedupRule, store: Materializer
) -> DataFrame:
    """Return an entry for each line and join key, with its ``indexed`` and ``probing`` flags.

    Buckets that are still oversized mostly hold templated lines with a few variable characters.
    They are split on those characters if the variation spans several fields, or if most lines
    share a prefix and suffix around it.
    """
    lines = suspects.select("place", "line", "length", "parities")
    entries = suspects.select(*lines.columns, inline("entries"))
    entries = store(
        _filter_candidate_entries(entries.withColumn("probing", lit(True))), "entries"
    )
    entries = _split_buckets_by_fields(entries, lines, rule, store)
    line = col("line")
    is_long_enough = (
        col("length") - F.length("head") - F.length("tail") > rule.max_edits
    )
    has_affixes = (
        is_long_enough & line.startswith(col("head")) & line.endswith(col("tail"))
    )
    affixes = (
        entries.join(store(_find_common_affixes(entries), "frames"), "key")
        .groupBy("key", "head", "tail")
        .agg(avg(has_affixes.cast("int")).alias("fitting"))
    )
    affixes = store(affixes.filter(col("fitting") >= _MIN_MATCH_FRACTION), "frames")
    if affixes.isEmpty():
        return entries
    split_entries = _segmented_again(
        entries.join(affixes, "key").withColumn("fits", has_affixes), rule
    )
    split_entries = store(_filter_candidate_entries(split_entries), "entries")
    return entries.join(affixes, "key", "left_anti").unionByName(split_entries)


def _near_repeats(
    suspects: DataFrame, rule: LineDedupRule, store: Materializer
) -> DataFrame:
    """Return ``doc`` and ``line_no`` for lines within ``max_edits`` of an earlier line.

    The semi join stops at each line's first match and never materializes the matching pairs.
    """
    entries = _final_entries(suspects, rule, store)
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    probe = entries.filter("probing").withColumn("salt", all_salts)
    index = entries.filter("indexed").withColumn(
        "salt", pmod(xxhash64("place"), "salts")
    )
    max_edits = rule.max_edits
    join_condition = (
        expr("probe.key = index.key AND probe.salt = index.salt")
        & (expr("abs(probe.length - index.length)") <= max_edits)
        & (expr("bit_count(probe.parities ^ index.parities)") <= 2 * max_edits)
        & expr("index.place < probe.place")
        & (
            banded_edit_distance(col("probe.line"), col("index.line"), max_edits)
            <= max_edits
        )
    )
    return (
        probe.alias("probe")
        .join(index.alias("index"), join_condition, "left_semi")
        .select("place.*")
    )


def _find_retained_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the first-occurrence count and retained line numbers (``kept``) for each ``doc``."""
    texts = select_keyed_texts(docs)
    with working_tables(docs.sparkSession, "line-dedup") as store:
        first_occurrences = store(_find_first_occurrences(texts, rule), "firsts")
        candidates = store(
            _build_bucket_entries(
                _find_candidate_lines(texts, first_occurrences), rule
            ),
            "suspects",
        )
        near_duplicates = _near_repeats(candidates, rule, store).withColumnRenamed(
            "line_no", "near_line_no"
        )
        retained_indices = array_except(
            collect_list("line_no"), collect_set("near_line_no")
        )
        retained_by_doc = (
            first_occurrences.select("doc", "line_no")
            .unionByName(near_duplicates, allowMissingColumns=True)
            .groupBy("doc")
            .agg(count("line_no").alias("n_first"), retained_indices.alias("kept"))
        )
        return materialize(retained_by_doc, "line-verdicts")


def _rewrite_texts(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return every input ``row`` with its deduplicated ``text`` and line counts."""
    lines = col("lines")
    retained_indices = col("kept")
    blank_indices = col("blank")
    line_indices = sequence(lit(0), size(lines) - 1)
    output_lines = transform(
        sort_array(concat(retained_indices, blank_indices)), lambda i: lines[i]
    )
    return (
        select_keyed_rows(docs)
        .join(_find_retained_lines(docs, rule), "doc", "left")
        .select(
            "row",
            split(coalesce("row.text", lit("")), "\n").alias("lines"),
            coalesce("n_first", lit(0)).alias("n_first"),
            coalesce(retained_indices, array()).alias("kept"),
        )
        .withColumn("blank", F.filter(line_indices, lambda i: _is_blank(lines[i])))
        .select(
            "row",
            when(col("row.text").isNotNull(), array_join(output_lines, "\n")).alias(
                "text"
            ),
            (size(lines) - size(blank_indices)).cast("bigint").alias("n_lines"),
            "n_first",
            size(retained_indices).cast("bigint").alias("n_kept"),
        )
    )


def deduplicate_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove lines that duplicate an earlier line, returning one row per input row.

    Columns: ``doc_id``, ``text``, ``n_lines`` (non-blank), ``n_exact_repeats``, ``n_near_repeats``.
    Lines are split on line feeds and can be any length. "Earlier" is ordered by document, then by
    position, and includes lines that are themselves removed. Blank lines are preserved, so null and
    empty texts are unchanged. Rows with the same id and text are treated as one document and get
    the same result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _rewrite_texts(docs, rule).select(
        "row.doc_id",
        "text",
        "n_lines",
        (col("n_lines") - col("n_first")).alias("n_exact_repeats"),
        (col("n_first") - col("n_kept")).alias("n_near_repeats"),
    )


def remove_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Deduplicate texts as in :func:`deduplicate_lines`, dropping rows with every line removed.

    All other columns pass through unchanged, regardless of their names.
    """
    return (
        _rewrite_texts(docs, rule)
        .filter((col("n_kept") > 0) | _is_blank(coalesce("row.text", lit(""))))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )
