"""Language-agnostic quality signals that distinguish prose from low-quality text.

Each signal is scaled to roughly [0, 1], so one regularization penalty suits all weights, and is 0
for empty text. A text's signals are independent of the other texts in its batch.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import batches

# ASCII character classes. All other bytes are classified as ``control`` or ``beyond_ascii``.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\r",
    "line_break": "\n",
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!",
    "question": "?",
    "quote": "\"'`",
    "bracket": "()[]",
    "markup": "{}<>=\\",
    "joiner": "-_/@+",
    "bar": "|",
    "symbol": "#$%&*^~",
}
_BYTE_CLASSES = (*_CHARACTER_CLASSES, "control", "beyond_ascii")
_BYTE_TO_CLASS = np.repeat([len(_CHARACTER_CLASSES), len(_CHARACTER_CLASSES) + 1], 128)
for _kind, _characters in enumerate(_CHARACTER_CLASSES.values()):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind

_REPEAT_WIDTHS = (1, 2, 5)
_HASH_BITS = np.uint64(40)

Signals = dict[str, np.ndarray]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_hashes_per_row(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and count of each distinct (row, hash) pair."""
    pairs = rows.astype(np.uint64) << _HASH_BITS | hashes >> (
        np.uint64(64) - _HASH_BITS
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return (pairs >> _HASH_BITS).astype(np.int64), counts


def _duplicate_fraction(
    rows: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    hash_rows, counts = _count_hashes_per_row(rows, hashes)
    return _safe_ratio(
        np.bincount(hash_rows, counts - 1, n_texts),
        np.bincount(rows, minlength=n_texts),
    )


def _compute_character_signals(texts: pa.Array) -> Signals:
    """Compute log size and byte-class fractions, taking square roots to spread out small values."""
    data, offsets = batches.get_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES)
    bins = (np.arange(len(texts)) * n_classes).repeat(sizes) + _BYTE_TO_CLASS[data]
    counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)
    signals = {
        f"{name}_bytes": np.sqrt(_safe_ratio(n, sizes))
        for name, n in zip(_BYTE_CLASSES, counts.T)
    }
    return {"log_bytes": np.log1p(sizes) / 12, **signals}


def _compute_word_signals(texts: pa.Array) -> Signals:
    words = batches.EncodedWords.of(texts)
    stripped = words.bare()
    lengths = pc.utf8_length(stripped).to_numpy()
    masks = {
        "letterless": lengths == 0,
        "short": (lengths > 0) & (lengths <= 3),
        "medium": (lengths > 3) & (lengths <= 5),
        "long": (lengths > 5) & (lengths <= 20),
        "overlong": lengths > 20,
        "alphabetic": pc.utf8_is_alpha(stripped),
        "capitalised": pc.utf8_is_title(stripped),
        "shouted": np.asarray(pc.utf8_is_upper(stripped)) & (lengths > 1),
        "decorated": pc.utf8_length(words.spellings).to_numpy() > lengths + 1,
    }
    signals = {
        f"{name}_words": _safe_ratio(
            words.total_per_text(np.asarray(mask)), words.counts
        )
        for name, mask in masks.items()
    }
    hashes = batches.hash_strings(words.spellings)[words.codes]
    for width in _REPEAT_WIDTHS:
        ngram_hashes = batches.hash_windows(hashes, width)
        rows = words.rows[width - 1 :]
        in_same_text = rows == words.rows[: len(rows)]
        signals[f"repeated_{width}_grams"] = _duplicate_fraction(
            rows[in_same_text], ngram_hashes[in_same_text], len(texts)
        )
    max_frequency = np.ones(len(texts), np.int64)
    np.maximum.at(max_frequency, *_count_hashes_per_row(words.rows, hashes))
    return {**signals, "commonest_word": _safe_ratio(max_frequency - 1, words.counts)}


def _compute_line_signals(texts: pa.Array) -> Signals:
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    non_empty = pc.greater(pc.binary_length(lines), 0)
    lines = lines.filter(non_empty)
    rows = split.value_parent_indices().filter(non_empty).to_numpy()
    data, offsets = batches.get_bytes_and_offsets(lines)
    masks = {
        "finished": np.isin(data[offsets[1:] - 1], list(b'.!?"')),
        "short": np.diff(offsets) < 30,
    }
    n_lines = np.bincount(rows, minlength=len(texts))
    signals = {
        f"{name}_lines": _safe_ratio(np.bincount(rows, mask, len(texts)), n_lines)
        for name, mask in masks.items()
    }
    repeated_fraction = _duplicate_fraction(
        rows, batches.hash_strings(lines), len(texts)
    )
    return {**signals, "repeated_lines": repeated_fraction}


def compute_signals(texts: pa.Array) -> Signals:
    """Compute all character, word and line signals over each full text, keyed by signal name."""
    return {
        **_compute_character_signals(texts),
        **_compute_word_signals(texts),
        **_compute_line_signals(texts),
    }


SIGNALS = tuple(compute_signals(pa.array([""])))
