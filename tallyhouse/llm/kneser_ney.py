"""Two byte-level Kneser-Ney language models, one per class, with shared backoff counts.

Each byte of a word, and the end-of-word marker, is predicted from the preceding seven bytes, so
inflected and compound forms benefit from the counts of their stem. An n-gram is packed into a
64-bit integer with the predicted byte least significant. Per-class counts are kept only for
discriminative n-grams. All others, including all rare ones, are pooled in one interpolated
Kneser-Ney model (Chen and Goodman, 1998) to which both classes back off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm import batches

NGRAM_ORDER = 8
DISCOUNT = 0.75

_BITS_PER_BYTE = np.uint64(8)
_ALPHABET_SIZE = 256
# Mask n selects the last n bytes of an n-gram.
_SUFFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(NGRAM_ORDER + 1)], np.uint64)


def word_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all words' n-grams, concatenated, and the count per word. A space ends each word."""
    data, offsets = batches.get_bytes_and_offsets(words)
    lengths = np.diff(offsets) + 1
    terminated = np.insert(data, offsets[1:], ord(" "))
    padded = np.concatenate([np.zeros(NGRAM_ORDER, np.uint8), terminated])
    ngrams = np.ndarray(len(terminated), ">u8", padded, offset=1, strides=(1,)).astype(
        np.uint64
    )
    orders = np.minimum(
        batches.concat_ranges(np.ones_like(lengths), lengths), NGRAM_ORDER
    )
    return ngrams & _SUFFIX_MASKS[orders], lengths


def _rows(contexts: np.ndarray, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a matrix of next-byte counts with one row per context. ``ngrams`` must be sorted."""
    starts, ends = (
        np.searchsorted(ngrams >> _BITS_PER_BYTE, contexts, side)
        for side in ("left", "right")
    )
    indices = batches.concat_ranges(starts, ends - starts)
    matrix = np.zeros((len(contexts), _ALPHABET_SIZE), np.float32)
    rows = np.arange(len(contexts)).repeat(ends - starts)
    matrix[rows, ngrams[indices].astype(np.uint8)] = counts[indices]
    return matrix


def _interpolate(
    counts: np.ndarray, totals: np.ndarray, backoff: np.ndarray
) -> np.ndarray:
    """Discount ``counts`` and redistribute each row's remaining mass according to ``backoff``."""
    discounted = np.maximum(counts - DISCOUNT, 0)
    totals = np.maximum(totals, 1)[:, None]
    backoff_mass = np.maximum(totals - discounted.sum(axis=1, keepdims=True), DISCOUNT)
    return (discounted + backoff_mass * backoff) / totals


def pooled_backoff(
    contexts: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the pooled model's next-byte distribution for each context.

    Lower orders use continuation counts: the number of distinct bytes seen before an n-gram.
    """
    tables = [(ngrams, counts)]
    for order in range(NGRAM_ORDER - 1, 0, -1):
        tables.append(
            np.unique(tables[-1][0] & _SUFFIX_MASKS[order], return_counts=True)
        )
    probabilities = np.full(
        (len(contexts), _ALPHABET_SIZE), 1 / _ALPHABET_SIZE, np.float32
    )
    for context_bytes, table in enumerate(reversed(tables)):
        byte_counts = _rows(contexts & _SUFFIX_MASKS[context_bytes], *table)
        probabilities = _interpolate(
            byte_counts, byte_counts.sum(axis=1), probabilities
        )
    return probabilities


def evidence(doc_counts: np.ndarray) -> np.ndarray:
    """Return the G statistic of each n-gram's document counts against the class proportions."""
    class_proportions = doc_counts.sum(axis=0) / max(doc_counts.sum(), 1)
    expected = doc_counts.sum(axis=1, keepdims=True) * class_proportions
    ratios = np.divide(
        doc_counts, expected, out=np.ones(doc_counts.shape), where=doc_counts > 0
    )
    return 2 * (doc_counts * np.log(ratios)).sum(axis=1)


def class_distributions(
    ngrams: np.ndarray, counts: np.ndarray, is_discriminative: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the contexts of discriminative n-grams and their per-class next-byte distributions.

    ``counts`` has one column per class. For any other context, both classes use the pooled model.
    """
    contexts = np.unique(ngrams[is_discriminative] >> _BITS_PER_BYTE)
    backoff = pooled_backoff(
        contexts, ngrams, np.where(is_discriminative, 1, counts.sum(axis=1))
    )
    return contexts, [
        _interpolate(
            _rows(contexts, ngrams[is_discriminative], class_counts[is_discriminative]),
            _rows(contexts, ngrams, class_counts).sum(axis=1),
            backoff,
        )
        for class_counts in counts.T
    ]


@dataclass(frozen=True)
class LogLikelihoodRatio:
    """log P(byte | context, class 1) - log P(byte | context, class 0), stored where non-zero."""

    contexts: np.ndarray
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, ngrams: np.ndarray, counts: np.ndarray, is_discriminative: np.ndarray
    ) -> LogLikelihoodRatio:
        contexts, (class0_probs, class1_probs) = class_distributions(
            ngrams, counts, is_discriminative
        )
        return cls(contexts, np.log(class1_probs) - np.log(class0_probs))

    def per_word(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood ratio per word, or 0 if it has no words."""
        if not len(self.contexts):
            return np.zeros(len(texts))
        words = batches.EncodedWords.of(texts).terms()
        ngrams, lengths = word_ngrams(words.spellings)
        rows = np.minimum(
            np.searchsorted(self.contexts, ngrams >> _BITS_PER_BYTE),
            len(self.contexts) - 1,
        )
        matched = np.flatnonzero(self.contexts[rows] == ngrams >> _BITS_PER_BYTE)
        ratios = self.log_ratios[rows[matched], ngrams[matched].astype(np.uint8)]
        term_ids = np.arange(len(lengths)).repeat(lengths)[matched]
        term_scores = np.bincount(term_ids, ratios, minlength=len(lengths))
        return words.total_per_text(term_scores) / np.maximum(words.counts, 1)
