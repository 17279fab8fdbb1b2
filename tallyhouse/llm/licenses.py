"""Detect licence notices using dictionary compression against known licence templates.

Each block of text containing a licence keyword is compressed once per template, using the template
as a raw Zstandard dictionary. The templates that save the most bytes become candidates, and only
those are diffed against the block word by word to confirm at most one match. The text on either
side of a match is searched again, so a block can contain any number of notices. Each identifier in
an SPDX expression, and each name in a multi-licence notice, is treated as a separate block and
must match in full. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, sort_array

from tallyhouse.llm import batches
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.llm.license_templates import (
    NOTICE_OPENINGS,
    SPDX_TAG,
    TEMPLATES,
    LicenseTemplate,
)

# A sentence is a candidate block if it contains one of these keywords.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]e|rights\s+reserved|permission|redistribution|public\s+domain|cc\s+by|cc0|gplv"
# Words that negate a notice when they precede it in the same clause.
NEGATIONS = frozenset("not no never neither nor none nothing".split())
# Words that make a notice historical or conditional, unless a comma separates them from it.
HEDGES = frozenset("formerly previously if unless whether would".split())
# Words that negate a notice or extend it to other versions when they follow it in the same clause.
QUALIFIERS = frozenset("not never later".split())
# Words that change which licence is meant or whether it is granted. Words with digits also count.
DISTINGUISHING_WORDS = NEGATIONS | frozenset(
    "lesser library affero only later nc nd sa noncommercial noderivatives sharealike".split()
)
# Number of top templates, ranked by bytes saved, to diff against a block. The versions and opening
# phrases of one licence score almost the same, and a GNU licence has sixteen such variants.
MAX_TEMPLATE_CANDIDATES = 24
# Allow one differing word per this many template words. Distinguishing words must always match.
WORDS_PER_DIFFERENCE = 10

_LICENSE_KEYWORD_RE = re.compile(LICENSE_KEYWORD_PATTERN)
_WORD_RE = re.compile(r"(?i)\w+(?:(?<=n)['’]t\b|(?:\.\d+)*)")
_IDENTIFIER_PATTERN = r"\w(?:[\w.:-]*\w)?(?: \d\.\d)?\+?"
_OPERAND_PATTERN = rf"(?:\( *)*{_IDENTIFIER_PATTERN}(?: *\))*"
_LICENSE_TAG_RE = re.compile(
    rf"""(?i)(?:(?P<formal>{SPDX_TAG})|\blicen[cs]e["']? ?[:=])[ \t"']*"""
    rf"(?P<expression>{_OPERAND_PATTERN}(?: +(?:AND|OR|WITH)\b *{_OPERAND_PATTERN})*)"
)
# Patterns for the start, name separators and end of a multi-licence notice.
_LIST_START_RE = re.compile(
    r"(?i)\b(?:licen[cs]ed|released|distributed)\s+under\s+"
    r"(?:(?:the\s+terms\s+of|either(?:\s+of)?|both)\s+)*"
)
_NEXT_NAME_RE = re.compile(
    r"(?i)(?:,?\s+(?:and/or|and|or)\W+(?:at\s+your\s+option\W+)?|,\s+)(?:under\s+)?"
    r"(?=(?:the|a|cc0?|[al]?gplv\d)\b)"
)
_LIST_END_RE = re.compile(r"(?i),(?!\s*(?:v|or\b))|at\s+your\s+option(?!\W+any\b)|\Z")
# Clause boundaries: punctuation, a sentence on a new line, or a conjunction starting a new clause.
_CLAUSE_BREAK_RE = re.compile(
    r"[;!?–—]|\.(?!\d)|\n\W*(?=[A-Z][a-z])"
    r"|(?i:\b(?:but|however|although|though|while|instead|so|and(?=\s+(?:is|are|it|may|can)\b))\b)"
)
_SENTENCE_END_RE = re.compile(r"(?<=[.!?])\s+(?=[^\d\sa-z])|\n[^\S\n]*\n")
_COMPRESSION_PARAMS = zstandard.ZstdCompressionParameters.from_level(
    19, source_size=1024, min_match=3, write_content_size=False, write_dict_id=False
)
_FINDINGS_SCHEMA = """doc_id long, findings array<struct<start: long, end: long, license: string,
    confirmed: boolean, saved_bytes: int, missing_words: array<string>,
    added_words: array<string>, expression: string>>"""


class MatchResult(NamedTuple):
    license: str
    confirmed: bool
    saved_bytes: int
    missing_words: list[str]
    added_words: list[str]
    expression: str | None = None


class LicenseNotice(NamedTuple):
    start: int
    end: int
    verdict: MatchResult


def _words(text: str) -> list[str]:
    words = (
        word.lower().replace("licence", "license") for word in _WORD_RE.findall(text)
    )
    return ["not" if word.endswith(("'t", "’t", "cannot")) else word for word in words]


def _encode_with_padding(words: list[str]) -> bytes:
    """Encode words with trailing padding, as Zstandard skips matching in the last input bytes."""
    return f" {' '.join(words)} ".encode() + bytes(range(16))


def compare_wording(
    template: list[str], block: list[str]
) -> tuple[int, int, list[str], list[str]]:
    """Return the template's span in the block, its missing words, and words inserted within it."""
    opcodes = SequenceMatcher(None, template, block, autojunk=False).get_opcodes()
    matched_spans = [(j1, j2) for op, _, _, j1, j2 in opcodes if op == "equal"] or [
        (0, 0)
    ]
    missing, added = [], []
    for op, i1, i2, j1, j2 in opcodes:
        if op != "equal":
            missing += template[i1:i2]
            added += block[j1:j2] if i1 > 0 and i2 < len(template) else []
    return matched_spans[0][0], matched_spans[-1][1], missing, added


def _find_negations_and_qualifiers(before: str, notice: str, after: str) -> list[str]:
    """Return tokens in a notice's clause that negate or qualify it, e.g. "not", "?" or "-like"."""
    breaks = _CLAUSE_BREAK_RE.finditer(before + notice)
    prefix = before[
        max((sep.end() for sep in breaks if sep.end() <= len(before)), default=0) :
    ]
    # A single comma before the notice ends the clause, while a pair only encloses a parenthetical.
    if prefix.rstrip().endswith(",") and prefix.count(",") % 2:
        prefix = ""
    suffix = re.split(r"[,:](?!\s*or\b)", _CLAUSE_BREAK_RE.split(after)[0])[0]
    prefix = re.sub(r"(?i)\bnot\s+only\b", "", prefix)
    modifiers = [word for word in _words(prefix) if word in NEGATIONS]
    modifiers += [word for word in _words(prefix.rpartition(",")[2]) if word in HEDGES]
    attached = re.findall(r"\A-(\w+)", after) + re.findall(
        r"\A\?", after[len(suffix) :]
    )
    return (
        modifiers + attached + [word for word in _words(suffix) if word in QUALIFIERS]
    )


class _TemplateMatcher:
    """Ranks templates against a block by using each one as a compression dictionary."""

    def __init__(self, templates: Sequence[LicenseTemplate], top_k: int) -> None:
        self._entries = [
            (template.license, _words(template.wording)) for template in templates
        ]
        self._n_winners = top_k
        self._unaided = zstandard.ZstdCompressor(compression_params=_COMPRESSION_PARAMS)
        self._aided = [
            zstandard.ZstdCompressor(
                compression_params=_COMPRESSION_PARAMS,
                dict_data=zstandard.ZstdCompressionDict(
                    _encode_with_padding(words),
                    dict_type=zstandard.DICT_TYPE_RAWCONTENT,
                ),
            )
            for _, words in self._entries
        ]

    def winners(self, words: list[str]) -> list[tuple[str, list[str], int]]:
        """Return (licence, wording, bytes saved) for the top templates with positive savings."""
        encoded = _encode_with_padding(words)
        baseline_size = len(self._unaided.compress(encoded))
        savings = [
            baseline_size - len(compressor.compress(encoded))
            for compressor in self._aided
        ]
        top_indices = sorted(range(len(savings)), key=lambda i: -savings[i])[
            : self._n_winners
        ]
        return [(*self._entries[i], savings[i]) for i in top_indices if savings[i] > 0]


class LicenseScanner:
    """Scans one text at a time for licence notices."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], top_k: int = MAX_TEMPLATE_CANDIDATES
    ) -> None:
        spdx_templates = [
            template for template in templates if template.wording.startswith(SPDX_TAG)
        ]
        self._tags = _TemplateMatcher(spdx_templates, top_k)
        self._sentences = _TemplateMatcher(
            [t for t in templates if t not in spdx_templates], top_k
        )
        self._reach = 2 * max(len(template.wording) for template in templates)
        self.notices = lru_cache(maxsize=4096)(self._notices)
        self._identify_tag = lru_cache(maxsize=4096)(self._judge_identifier)

    def _judge_identifier(self, identifier: str) -> MatchResult:
        """Resolve an SPDX identifier. Without a full match, report it verbatim as unconfirmed."""
        words = _words(f"{SPDX_TAG} {identifier.replace('+', '-or-later')}")
        candidates = self._tags.winners(words)
        for name, wording, saved_bytes in candidates:
            if wording == words:
                return MatchResult(name, True, saved_bytes, [], [])
        _, nearest, saved_bytes = candidates[0] if candidates else (None, [], 0)
        missing = [word for word in nearest if word not in words]
        return MatchResult(
            identifier,
            False,
            saved_bytes,
            missing,
            [w for w in words if w not in nearest],
        )

    def _tagged(self, text: str) -> Iterator[LicenseNotice]:
        """Yield a notice per licence in each SPDX expression.

        An informal "License:" tag only counts if all of its identifiers are known.
        """
        for tag in _LICENSE_TAG_RE.finditer(text):
            licenses = re.sub(
                rf"(?i) WITH +{_IDENTIFIER_PATTERN}| (?:AND|OR)\b",
                " ",
                tag["expression"],
            )
            results = list(
                map(self._identify_tag, re.findall(_IDENTIFIER_PATTERN, licenses))
            )
            trailing_text = re.match(r" +\w", text[tag.end() : tag.end() + 2])
            if (
                tag["formal"]
                or not trailing_text
                and all(result.confirmed for result in results)
            ):
                for result in results:
                    yield LicenseNotice(
                        *tag.span(), result._replace(expression=tag["expression"])
                    )

    def _best_notice(self, words: list[str]) -> LicenseNotice | None:
        """Return the best confirmed match, or else the best one covering over half its template."""
        scored_notices, unique_words = [], set(words)
        for name, wording, saved_bytes in self._sentences.winners(words):
            if 2 * len(unique_words.intersection(wording)) <= len(set(wording)):
                continue
            start, end, missing, added = compare_wording(wording, words)
            diff_words = missing + added
            confirmed = len(diff_words) <= len(wording) // WORDS_PER_DIFFERENCE and all(
                word.isalpha() and word not in DISTINGUISHING_WORDS
                for word in diff_words
            )
            if (
                confirmed
                or 2 * len(missing) < len(wording)
                and len(added) <= len(wording)
            ):
                score = confirmed, len(wording) - len(missing) - len(diff_words)
                result = MatchResult(name, confirmed, saved_bytes, missing, added)
                scored_notices.append((score, LicenseNotice(start, end, result)))
        return (
            max(scored_notices, key=lambda item: item[0])[1] if scored_notices else None
        )

    def _listed(self, block: str, prefix_match: re.Match) -> Iterator[LicenseNotice]:
        """Yield a notice for each name in a licence list, stopping at the first unconfirmed one."""
        prefix, start = _words(NOTICE_OPENINGS[0]), prefix_match.end()
        separators = [sep.span() for sep in _NEXT_NAME_RE.finditer(block, start)]
        for end, next_start in [*separators, (len(block), None)] if separators else []:
            end = _LIST_END_RE.search(block, start, end).start()
            word_matches = list(_WORD_RE.finditer(block, start, end))
            notice = self._best_notice(prefix + _words(block[start:end]))
            if not (
                notice
                and notice.verdict.confirmed
                and notice.start < len(prefix) < notice.end
            ):
                return
            notice_start = (
                prefix_match.start() if start == prefix_match.end() else start
            )
            yield LicenseNotice(
                notice_start,
                word_matches[notice.end - len(prefix) - 1].end(),
                notice.verdict,
            )
            if notice.end < len(prefix) + len(word_matches):
                return
            start = next_start

    def _notices(self, block: str) -> tuple[LicenseNotice, ...]:
        """Return a block's notices with code point spans: licence lists, then best match first."""
        words = _words(block)
        word_spans = [word.span() for word in _WORD_RE.finditer(block)]
        notices, list_starts, pending_ranges, cursor = [], {}, [], 0
        for prefix_match in _LIST_START_RE.finditer(block):
            if list_notices := list(self._listed(block, prefix_match)):
                notices += list_notices
                list_starts |= {
                    notice.start: prefix_match.start() for notice in list_notices
                }
                pending_ranges.append(
                    (cursor, bisect_left(word_spans, (prefix_match.start(),)))
                )
                cursor = bisect_left(word_spans, (list_notices[-1].end,))
        pending_ranges.append((cursor, len(words)))
        while pending_ranges:
            low, high = pending_ranges.pop()
            if notices and not _LICENSE_KEYWORD_RE.search(" ".join(words[low:high])):
                continue
            if notice := self._best_notice(words[low:high]):
                start_idx = low + notice.start
                end_idx = low + notice.end
                notices.append(
                    LicenseNotice(
                        word_spans[start_idx][0],
                        word_spans[end_idx - 1][1],
                        notice.verdict,
                    )
                )
                pending_ranges += [(low, start_idx), (end_idx, high)]

        def apply_modifiers(start: int, end: int, result: MatchResult) -> LicenseNotice:
            span_start = list_starts.get(start, start)
            left = max(
                (other.end for other in notices if other.end <= span_start), default=0
            )
            right = min(
                (other.start for other in notices if other.start >= end), default=None
            )
            if modifiers := _find_negations_and_qualifiers(
                block[left:span_start], block[span_start:end], block[end:right]
            ):
                added = result.added_words + modifiers
                result = result._replace(confirmed=False, added_words=added)
            return LicenseNotice(start, end, result)

        return tuple(apply_modifiers(*notice) for notice in notices)

    def identify(self, block: str) -> MatchResult | None:
        """Return the match result for the block's best notice, or None if it has no notices."""
        return next((notice.verdict for notice in self.notices(block)), None)

    def blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield each keyword's sentence span, capped at twice the longest template per side."""
        for keyword in _LICENSE_KEYWORD_RE.finditer(text):
            start = max(keyword.start() - self._reach, 0)
            end = min(keyword.end() + self._reach, len(text))
            for boundary in _SENTENCE_END_RE.finditer(text, start, end):
                if boundary.end() <= keyword.start():
                    start = boundary.end()
                elif boundary.start() >= keyword.end():
                    end = boundary.start()
                    break
            yield start, end

    def findings(self, text: str) -> list[tuple]:
        """Return the span and match result of each notice.

        Overlapping blocks are deduplicated by licence and confirmation status. A block boundary can
        truncate a notice, so each notice is taken from the block of its nearest keyword.
        """
        tag_notices = list(self._tagged(text))
        candidates = []
        tag_spans = {notice[:2] for notice in tag_notices}
        if tag_notices:
            text = _LICENSE_TAG_RE.sub(
                lambda m: "\n" * len(m[0]) if m.span() in tag_spans else m[0], text
            )
        for keyword, (start, end) in zip(
            _LICENSE_KEYWORD_RE.finditer(text), self.blocks(text)
        ):
            for notice_start, notice_end, result in self.notices(text[start:end]):
                distance = max(
                    start + notice_start - keyword.start(),
                    keyword.end() - start - notice_end,
                    0,
                )
                candidates.append(
                    (
                        distance,
                        start + notice_start,
                        start + notice_end,
                        start,
                        end,
                        result,
                    )
                )
        candidates.sort(
            key=lambda candidate: (candidate[0], not candidate[-1].confirmed)
        )
        selected = [(notice.start, *notice) for notice in tag_notices]
        covered_offsets = set()
        for _, notice_start, notice_end, *finding in candidates:
            if covered_offsets.isdisjoint(range(notice_start, notice_end)):
                covered_offsets.update(range(notice_start, notice_end))
                selected.append((notice_start, *finding))
        deduplicated, last_end_by_key = [], {}
        for _, start, end, result in sorted(selected, key=lambda finding: finding[0]):
            dedup_key = result.license, result.confirmed
            if start >= last_end_by_key.get(dedup_key, 0):
                deduplicated.append((start, end, *result))
            last_end_by_key[dedup_key] = end
        return deduplicated


@lru_cache(maxsize=1)
def _get_scanner(templates: tuple[LicenseTemplate, ...]) -> LicenseScanner:
    return LicenseScanner(templates)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, the sorted confirmed ``licenses`` and all ``findings`` per input row.

    Each finding holds the code point span of the notice's block, the best-matching template, the
    bytes it saved, the differing words, and the enclosing SPDX ``expression``, if any. Findings
    that aren't ``confirmed`` should be reviewed: the notice is negated or hedged, has an unknown
    identifier, or only partially matches a licence. Ties on match score and bytes saved go to the
    earlier template. Texts are scanned in full regardless of length, and null or empty texts have
    no findings. Null ids and duplicate rows pass through, other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    templates = tuple(templates)
    if not templates or not all(
        _LICENSE_KEYWORD_RE.search(template.wording) for template in templates
    ):
        raise ValueError(
            f"templates are needed, and each must match {LICENSE_KEYWORD_PATTERN}"
        )

    def scan_batch(batch: pa.RecordBatch) -> batches.Columns:
        scanner = _get_scanner(templates)
        candidate_texts = pc.if_else(
            pc.match_substring_regex(batch["text"], LICENSE_KEYWORD_PATTERN),
            batch["text"],
            "",
        )
        return [
            batch["doc_id"],
            [scanner.findings(text) for text in candidate_texts.to_pylist()],
        ]

    confirmed_licenses = F.filter("findings", lambda finding: finding["confirmed"])[
        "license"
    ]
    return batches.map_batches(
        select_keyed_texts(docs).drop("doc"), scan_batch, _FINDINGS_SCHEMA
    ).select(
        "doc_id",
        sort_array(array_distinct(confirmed_licenses)).alias("licenses"),
        "findings",
    )
