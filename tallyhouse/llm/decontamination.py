"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Numbers, names and units are replaced with typed placeholders, and windows (n-grams) of the
resulting templates are hash-joined between documents and items. Windows with the same alignment
form a match. A match is valid only if its slots are filled consistently: values repeated in the
item are repeated in the document, and distinct names in the item stay distinct in the document.
Verbatim windows are also joined and are always valid, so a copy is detected regardless of its
surrounding text or of case changes, which break name detection.

Boilerplate shared by many items, such as an instruction, is not evidence of contamination.
Candidate document-item pairs are generated only from an item's rarer windows; its common windows
are then looked up for those candidates.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_overlap,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    least,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import batches
from tallyhouse.llm.documents import (
    DOC_KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from tallyhouse.llm.totals import join_totals
from tallyhouse.workspace import Materializer, materialize, working_tables

log = logging.getLogger(__name__)

WORD, NUMBER, NAME, UNIT = range(4)

# Numbers written in digits, with an optional currency symbol, degree sign or ordinal suffix.
NUMERAL_PATTERN = r"^\p{Sc}?\p{Nd}[\p{Nd}.,:/-]*(\p{Sc}|°|st|nd|rd|th)?$"
# Scripts written without spaces between words. Each character is treated as one word.
UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
)
# English number words. They may be hyphenated, as in "twenty-five".
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, money and others. Each may also take a plural "s".
UNIT_WORDS = (
    """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre
    kilometre inch inches foot feet ft yard mile mph mg g kg milligram gram kilogram ton tonne ounce
    oz pound lb ml l milliliter liter millilitre litre gallon quart pint cup second minute hour day
    week month year cent dollar euro yen rupee percent degree volt watt joule calorie acre
    hectare °c °f km/h m/s kph h hr min sec""".split()
)

# Size of the Bloom filter that drops most windows before the join, regardless of benchmark size.
_FILTER_BITS = 1 << 26
_WINDOWS_SCHEMA = (
    "window long, position int, n_words int, kinds array<tinyint>, words array<long>"
)
_MATCHES_SCHEMA = f"doc {DOC_KEY_TYPE}, item {DOC_KEY_TYPE}, n_words int, covered array<int>, changed_slots int"

_UNSPACED_CHAR_CLASS = "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS)
# Punctuation used by these scripts: the CJK block and the full-width forms of ASCII punctuation.
_FULLWIDTH_PUNCTUATION = "\u3000-\u303f！-／：-＠［-｀｛-･"
_NUMBER_WITH_UNIT_PATTERN = r"(^[\p{P}\p{S}]*\p{Nd}[\p{Nd}.,]*)-?(°?\pL)"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A word is item-specific if no window containing it occurs verbatim in more than ``max_sharers``
    items. Verbatim windows and consistent matches must cover ``min_words`` item-specific words, or
    all of them if there are fewer. With fewer than ``min_item_words`` such words, the whole item
    must be covered. A match is consistent if at least a ``min_consistency`` fraction of its slots
    follow one mapping. Items shorter than ``window`` are matched in full. Items shorter than
    ``min_item_words`` are too generic to indicate a leak; see :func:`find_unsearchable_items`.

    A template window is expanded until it has ``min_literals`` non-placeholder words. An item with
    fewer is matched on its full template, provided that has at least ``min_words`` words and is not
    all placeholders. Weaker templates would match ordinary text, so those items must match verbatim.
    """

    window: int = 8
    min_words: int = 13
    min_literals: int = 4
    min_consistency: float = 0.9
    min_item_words: int = 5
    max_sharers: int = 2


def _words(texts: pa.Array) -> batches.EncodedWords:
    """Tokenize on whitespace, around unspaced-script characters, and between numbers and units."""
    words = batches.EncodedWords.of(texts)
    if pc.any(
        pc.match_substring_regex(
            words.spellings, f"[{_UNSPACED_CHAR_CLASS}{_FULLWIDTH_PUNCTUATION}]"
        )
    ).as_py():
        cleaned = pc.replace_substring_regex(
            words.spellings, f"[{_FULLWIDTH_PUNCTUATION}]", " "
        )
        words = words.split_as(
            pc.replace_substring_regex(cleaned, f"([{_UNSPACED_CHAR_CLASS}])", r" \1 ")
        )
    has_suffix = pc.match_substring_regex(words.spellings, _NUMBER_WITH_UNIT_PATTERN)
    suffixed = words.spellings.filter(has_suffix)
    if not len(suffixed):
        return words
    separated = pc.replace_substring_regex(
        suffixed, _NUMBER_WITH_UNIT_PATTERN, r"\1 \2"
    )
    is_ordinal = pc.match_substring_regex(
        suffixed, r"^\PL*\d(st|nd|rd|th)\PL*$", ignore_case=True
    )
    replacements = pc.if_else(is_ordinal, suffixed, separated)
    return words.split_as(
        pc.replace_with_mask(words.spellings, has_suffix, replacements)
    )


def _classify_slots(stripped: pa.Array, lowercased: pa.Array) -> np.ndarray:
    """Classify each token as NUMBER, UNIT, NAME or WORD. Any capitalised word may be a name."""
    units = pa.array([unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")])
    number_word = f"({'|'.join(NUMBER_WORDS)})"
    masks = (
        pc.match_substring_regex(
            lowercased, f"{NUMERAL_PATTERN}|^{number_word}(-{number_word})*$"
        ),
        pc.is_in(lowercased, units),
        pc.match_substring_regex(stripped, r"^\p{Lu}(['’]\p{Lu})?\p{Ll}"),
    )
    masks = [mask.to_numpy(zero_copy_only=False) for mask in masks]
    return np.select(masks, [NUMBER, UNIT, NAME], WORD).astype(np.int8)


def _expand_windows(
    rows: np.ndarray, is_literal: np.ndarray, rule: ContaminationRule
) -> np.ndarray:
    """Return the bounds of windows with too few literals, expanded to the right and to the left."""
    prefix_sums = batches.lengths_to_offsets(is_literal)
    literal_idx = np.flatnonzero(is_literal)
    starts = np.flatnonzero(
        prefix_sums[rule.window :] - prefix_sums[: -rule.window] < rule.min_literals
    )
    last = prefix_sums[starts] + rule.min_literals - 1
    first = prefix_sums[starts + rule.window] - rule.min_literals
    right, left = last < len(literal_idx), first >= 0
    bounds = np.hstack(
        [
            [starts[right], literal_idx[last[right]] + 1],
            [literal_idx[first[left]], starts[left] + rule.window],
        ]
    )
    return bounds[:, rows[bounds[0]] == rows[bounds[1] - 1]]


def _iter_template_spans(
    rows: np.ndarray,
    is_literal: np.ndarray,
    rule: ContaminationRule,
    widths: list[int] | None,
) -> Iterator[np.ndarray]:
    """Yield the bounds of long spans with at least one literal but fewer than ``min_literals``.

    Considers every span of the given ``widths``, or only full texts if ``widths`` is None.
    """
    prefix_sums = batches.lengths_to_offsets(is_literal)
    starts = np.flatnonzero(
        prefix_sums[rule.min_words :] - prefix_sums[: -rule.min_words]
        < rule.min_literals
    )
    if widths is None:
        starts = starts[rows.searchsorted(rows[starts]) == starts]
    text_ends = rows.searchsorted(rows[starts], "right")
    for stops in (
        [text_ends] if widths is None else (starts + width for width in widths)
    ):
        bounds = np.array([starts, stops])[
            :, (starts + rule.min_words <= stops) & (stops <= text_ends)
        ]
        n_literals = prefix_sums[bounds[1]] - prefix_sums[bounds[0]]
        yield bounds[:, (0 < n_literals) & (n_literals < rule.min_literals)]


def _extract_windows(
    batch: pa.RecordBatch,
    rule: ContaminationRule,
    widths: list[int],
    bloom_filter: np.ndarray | None = None,
) -> batches.Columns:
    """Return ``owner``, a ``verbatim`` flag and the ``_WINDOWS_SCHEMA`` columns for each window.

    For documents, emit the windows of the given ``widths`` that pass ``bloom_filter``. For items
    (no filter), emit every window of width ``rule.window``, or the full item if it is shorter, plus
    the wider windows that replace those with too few literals.
    """
    tokens = _words(batch["text"])
    stripped = tokens.bare()
    lowercased = pc.utf8_lower(stripped)
    is_word = (pc.binary_length(stripped).to_numpy() > 0)[tokens.codes]
    codes = tokens.codes[is_word]
    rows = tokens.rows[is_word]
    word_hashes = batches.hash_strings(lowercased)[codes]
    kinds = _classify_slots(stripped, lowercased)[codes]
    placeholders = batches.mix64(np.arange(UNIT + 1, dtype=np.uint64))
    template = np.where(kinds == WORD, word_hashes, placeholders[kinds])
    word_counts = np.bincount(rows, minlength=len(batch))
    offsets = batches.lengths_to_offsets(word_counts)
    literals_before = batches.lengths_to_offsets(kinds == WORD)

    def passes_filter(hashes: np.ndarray) -> np.ndarray:
        bits = hashes & (_FILTER_BITS - 1)
        return (bloom_filter[bits >> 6] >> (bits & 63) & 1).astype(bool)

    results = []
    is_item = bloom_filter is None
    hash_spans = batches.make_span_hasher(template)
    for starts, stops in chain(
        [_expand_windows(rows, kinds == WORD, rule)],
        _iter_template_spans(rows, kinds == WORD, rule, None if is_item else widths),
    ):
        hashes, lengths = hash_spans(starts, stops).view(np.int64), stops - starts
        selected = (
            slice(None) if is_item else passes_filter(hashes) & np.isin(lengths, widths)
        )
        results.append(
            [
                starts[selected],
                hashes[selected],
                lengths[selected],
                np.zeros_like(starts[selected]),
            ]
        )
    for width in (width for width in widths if width <= rule.window):
        for sequence in (word_hashes, template):
            hashes = batches.hash_windows(sequence, width).view(np.int64)
            if is_item:
                starts = np.flatnonzero(
                    np.minimum(word_counts, rule.window)[rows[: len(hashes)]] == width
                )
            else:
                starts = np.flatnonzero(passes_filter(hashes))
            starts = starts[rows[starts] == rows[starts + width - 1]]
            if sequence is template:
                n_literals = literals_before[starts + width] - literals_before[starts]
                starts = starts[
                    (rule.min_literals <= n_literals) & (n_literals < width)
                ]
            is_verbatim = np.full(len(starts), sequence is word_hashes)
            results.append(
                [starts, hashes[starts], np.full(len(starts), width), is_verbatim]
            )
    starts, hashes, lengths, is_verbatim = np.hstack(results)
    word_idx = batches.concat_ranges(starts, lengths)
    return [
        batch["owner"].take(rows[starts]),
        is_verbatim.astype(bool),
        hashes,
        starts - offsets[rows[starts]],
        word_counts[rows[starts]],
        batches.to_list_array(kinds[word_idx], lengths),
        batches.to_list_array(word_hashes[word_idx].view(np.int64), lengths),
    ]


def _broadcast_window_filter(item_windows: DataFrame) -> Broadcast:
    """Broadcast a fixed-size Bloom filter that sets one bit per benchmark window."""
    bit = col("window").bitwiseAND(_FILTER_BITS - 1)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
    blocks = item_windows.groupBy(shiftright(bit, 6)).agg(bit_or(mask)).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return item_windows.sparkSession.sparkContext.broadcast(bitmap)


def slot_consistency(slots: list[tuple[int, int, int]]) -> float:
    """Return the fraction of ``(kind, item value, document value)`` slots that follow one mapping.

    The mapping is built greedily, most frequent pairs first. Each item value maps to one document
    value. Distinct names must map to distinct values; numbers and units need not.
    """
    seen_item_values = set()
    seen_doc_values = set()
    n_consistent = 0
    for (kind, item_value, doc_value), count in Counter(slots).most_common():
        if item_value not in seen_item_values and not (
            kind == NAME and doc_value in seen_doc_values
        ):
            seen_item_values.add(item_value)
            seen_doc_values.add(doc_value)
            n_consistent += count
    return n_consistent / len(slots) if slots else 1.0


def _align_words(windows: list[dict]) -> dict[int, tuple[int, int, int]]:
    """Map each item position covered by the windows to ``(kind, item word, document word)``."""
    return {
        position: word
        for window in windows
        for position, word in enumerate(
            zip(window["kinds"], window["words"], window["found"]), window["position"]
        )
    }


def _evaluate_matches(
    matches: pa.RecordBatch, rule: ContaminationRule
) -> batches.Columns:
    """Reduce each match's ``windows`` to its validated item positions and changed-slot count.

    When a match starts or ends mid-item, changed slots at that boundary may just be the document
    text surrounding an excerpt, so an inconsistent match is rechecked with them trimmed. If it is
    still inconsistent, fall back to its verbatim windows.
    """

    def evaluate_match(windows: list[dict], n_words: int) -> tuple[list[int], int]:
        aligned = _align_words(windows)
        positions = sorted(aligned)
        unchanged = [
            index
            for index, pos in enumerate(positions)
            if aligned[pos][1] == aligned[pos][2]
        ]
        start = unchanged[0] if unchanged and positions[0] > 0 else None
        stop = unchanged[-1] + 1 if unchanged and positions[-1] < n_words - 1 else None
        for covered in (positions, positions[start:stop]):
            slots = [aligned[pos] for pos in covered if aligned[pos][0] != WORD]
            if slot_consistency(slots) >= rule.min_consistency:
                return covered, sum(old != new for _, old, new in slots)
        verbatim = [window for window in windows if window["words"] == window["found"]]
        return sorted(_align_words(verbatim)), 0

    match_windows = (windows.as_py() for windows in matches["windows"])
    results = map(
        list, zip(*map(evaluate_match, match_windows, matches["n_words"].to_pylist()))
    )
    return [matches["doc"], matches["item"], matches["n_words"], *results]


def _item_key() -> Column:
    return struct(col("item_id").alias("id"), xxhash64("text").alias("text_hash"))


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    min_id = F.min(col("item_id").cast("long")).alias("item_id")
    return benchmark.groupBy(text_or_empty().alias("text")).agg(min_id)


def _build_item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    widths = list(range(min(rule.min_item_words, rule.window), rule.window + 1))
    return batches.map_batches(
        _deduplicate_items(benchmark).select(_item_key().alias("owner"), "text"),
        lambda batch: _extract_windows(batch, rule, widths),
        f"item {DOC_KEY_TYPE}, verbatim boolean, {_WINDOWS_SCHEMA}",
    )


def _find_items_without_windows(
    benchmark: DataFrame, item_windows: DataFrame
) -> DataFrame:
    indexed_items = item_windows.select("item").distinct()
    missing_items = _deduplicate_items(benchmark).join(
        indexed_items, _item_key() == col("item"), "left_anti"
    )
    return missing_items.select("item_id", "text")


def find_unsearchable_items(
    benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``item_id`` and ``text`` of items too short to distinguish a leak from coincidence."""
    return _find_items_without_windows(benchmark, _build_item_windows(benchmark, rule))


def _window_positions() -> Column:
    return F.sequence("position", col("position") + size("words") - 1)


def _compute_match_requirements(
    windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Compute each item's ``evidence`` positions and how many of them are ``required`` to match.

    ``anchors`` holds the evidence positions minus the ``required - 1`` most widely shared ones
    (prefix filtering), so every leak covers at least one anchor.
    """
    max_verbatim_freq = F.max(when(col("verbatim"), col("sharers")))
    word_stats = (
        windows.withColumn("at", explode(_window_positions()))
        .groupBy("item", "at")
        .agg(
            avg("sharers").alias("sharing"),
            (max_verbatim_freq <= rule.max_sharers).alias("is_own"),
        )
        .groupBy("item")
        .agg(sort_array(collect_list(struct("sharing", "at", "is_own"))).alias("all"))
    )
    specific_words = F.filter("all", lambda word: word["is_own"])
    is_distinctive = size(specific_words) >= rule.min_item_words
    required = when(
        is_distinctive, least(size(specific_words), lit(rule.min_words))
    ).otherwise(size("all"))
    return word_stats.select(
        "item",
        when(is_distinctive, specific_words)
        .otherwise(col("all"))["at"]
        .alias("evidence"),
        required.alias("required"),
    ).withColumn(
        "anchors", F.slice("evidence", 1, size("evidence") - col("required") + 1)
    )


def _hits(
    doc_windows: DataFrame, item_windows: DataFrame, store: Materializer
) -> DataFrame:
    """Join document and item windows on their hash, for pairs that share a ``telling`` window."""
    candidate_hits = store(
        doc_windows.join(item_windows.filter("telling"), "window"), "hits"
    )
    common_hits = (
        candidate_hits.select("doc", "item")
        .distinct()
        .join(item_windows.filter("NOT telling"), "item")
        .join(doc_windows, ["doc", "window"])
    )
    return candidate_hits.unionByName(common_hits)


def _index_items(
    benchmark: DataFrame, rule: ContaminationRule, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return item windows, flagged ``telling`` if they generate candidates, and match requirements."""
    windows = store(_build_item_windows(benchmark, rule), "items")
    if n_skipped := _find_items_without_windows(benchmark, windows).count():
        log.warning(
            "%d items have under %d words and can't be found",
            n_skipped,
            rule.min_item_words,
        )
    item_counts = windows.groupBy("window").agg(count_distinct("item").alias("sharers"))
    windows = store(join_totals(windows, item_counts, "window"), "items")
    requirements = store(_compute_match_requirements(windows, rule), "requirements")
    is_blocking_key = (col("sharers") <= rule.max_sharers) | arrays_overlap(
        _window_positions(), "anchors"
    )
    flagged_windows = windows.join(requirements, "item").select(
        *windows.columns, is_blocking_key.alias("telling")
    )
    return store(flagged_windows, "items"), requirements


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``doc``, ``item_id``, ``coverage`` and ``changed_slots`` per document-item match."""
    with working_tables(docs.sparkSession, "decontamination") as store:
        item_windows, requirements = _index_items(benchmark, rule, store)
        widths = item_windows.agg(collect_set(size("words"))).first()[0] or [
            rule.window
        ]
        bloom_filter = _broadcast_window_filter(item_windows)
        doc_windows = batches.map_batches(
            select_keyed_texts(docs).select(col("doc").alias("owner"), "text"),
            lambda batch: _extract_windows(batch, rule, widths, bloom_filter.value),
            f"doc {DOC_KEY_TYPE}, verbatim boolean, {_WINDOWS_SCHEMA}",
        ).select(
            "doc", "window", col("position").alias("at"), col("words").alias("found")
        )

        alignment = (col("at") - col("position")).alias("alignment")
        matches = (
            _hits(store(doc_windows, "windows"), item_windows, store)
            .groupBy("doc", "item", "n_words", alignment)
            .agg(
                collect_set(struct("position", "kinds", "words", "found")).alias(
                    "windows"
                )
            )
        )
        covered = array_distinct(flatten(collect_set("covered")))
        sort_key = struct(size("covered"), -col("changed_slots"))
        leaks = (
            batches.map_batches(
                matches, lambda batch: _evaluate_matches(batch, rule), _MATCHES_SCHEMA
            )
            .groupBy("doc", "item", "n_words")
            .agg(
                covered.alias("covered"),
                max_by("changed_slots", sort_key).alias("changed"),
            )
            .join(requirements, "item")
            .filter(size(array_intersect("covered", "evidence")) >= col("required"))
            .select("doc", "item.id", size("covered") / col("n_words"), "changed")
        )
        return materialize(
            leaks.toDF("doc", "item_id", "coverage", "changed_slots"), "leaks"
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the match count ``n_items`` per input row.

    ``benchmark`` needs an integer ``item_id`` and a ``text``; items are deduplicated by text,
    keeping the smallest id. Each row also reports ``item_id``, ``coverage`` and ``changed_slots``
    (0 for a verbatim copy) for the item with the highest coverage, breaking ties by smallest id.
    Texts are never truncated; null or empty texts on either side match nothing. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    ranked_match = struct(
        (-col("coverage")).alias("rank"), "item_id", "coverage", "changed_slots"
    )
    doc_summary = (
        _find_leaks(docs, benchmark, rule)
        .groupBy("doc")
        .agg(F.count("*").alias("n_items"), F.min(ranked_match).alias("best"))
    )
    return join_totals(select_keyed_texts(docs), doc_summary, "doc", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        "best.changed_slots",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags, preserving all columns."""
    return (
        select_keyed_rows(docs)
        .join(_find_leaks(docs, benchmark, rule), "doc", "left_anti")
        .select("row.*")
    )
