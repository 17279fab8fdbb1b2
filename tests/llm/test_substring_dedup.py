from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import substring_dedup
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.corpora import corpus, make_edge_case_documents, prose
from tests.support import assert_rows


def brute_force(documents, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    starts = [range(len(text) - window + 1) for _, text in texts]
    window_counts = Counter(
        hash(text[i : i + window])
        for (_, text), offsets in zip(texts, starts)
        for i in offsets
    )
    for (doc_id, text), offsets in zip(texts, starts):
        mask = bytearray(len(text))
        for start in offsets:
            if window_counts[hash(text[start : start + window])] > 1:
                mask[start : start + window] = b"x" * window
        spans = [
            {"low": match.start(), "high": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, mask) if not masked
        )


def passage_words(documents, width):
    """Count the words in each document covered by a repeated n-gram of ``width`` words."""
    tokenized = [(text or "").encode().split() for _, text in documents]
    doc_ngrams = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    repeat_starts = [
        [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in doc_ngrams
    ]
    return [
        len({i + offset for i in starts for offset in range(width)})
        for starts in repeat_starts
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 9))
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats):
    text = [*pattern * repeats, 0]
    symbols = np.array(text, np.int16)
    suffixes = sorted(text[start:] for start in range(len(text)))
    order = suffix_array(symbols)
    assert [text[start:] for start in order] == suffixes
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert permuted_lcp_array(symbols, order)[order].tolist() == [0, *lcp_lengths]


def make_shard(texts, copies):
    return pa.record_batch(
        {"digest": range(len(texts)), "copies": copies, "text": texts}
    )


@settings(max_examples=200, deadline=None)
@given(st.randoms(use_true_random=False))
def test_shard_repeats_match_brute_force(rng):
    parts = ["a" * 9, "ab" * 4, *("".join(rng.choices("abc", k=11)) for _ in range(3))]
    texts = ["".join(rng.choices(parts, k=rng.randint(3, 6))) for _ in range(6)]
    copies = rng.choices([1, 1, 3], k=len(texts))
    rows, starts, ends = substring_dedup._find_shard_repeats(
        make_shard(texts, copies), 24
    )
    actual = {
        (row, offset)
        for row, *bounds in zip(rows.to_pylist(), starts, ends)
        for offset in range(*bounds)
    }
    documents = [
        (row, text) for row, text in enumerate(texts) for _ in range(copies[row])
    ]
    spans = [
        (row, span)
        for row, _, removed, _ in brute_force(documents, 24)
        for span in removed
    ]
    assert actual == {
        (row, offset)
        for row, span in spans
        for offset in range(span["low"], span["high"])
    }


def test_fragments_sharing_only_a_short_line_are_not_candidates():
    rng = random.Random(5)
    line = prose(rng, 60)[:200]
    passage = prose(rng, 120)[:400]
    texts = [
        f"{prose(rng, 40)}{common}{prose(rng, 40)}" for common in [line, passage] * 2
    ]
    is_candidate = substring_dedup._flag_candidate_fragments(
        make_shard(texts, [1] * 4), 400
    )
    assert is_candidate.tolist() == [False, True, False, True]


def test_removes_only_repeats_of_at_least_400_bytes(spark):
    rng = random.Random(1)
    passage, short_passage = (
        "".join(rng.choices("abcdef", k=size)) for size in (400, 399)
    )
    intra_doc_repeat = prose(rng, 90)
    documents = [
        (1, f"1{passage}2{short_passage}3"),
        (2, f"4{short_passage}5{passage}"),
        (3, passage[:200]),
        (4, passage[200:]),
        (5, f"{intra_doc_repeat}é{prose(rng, 9)}{intra_doc_repeat}è"),
        (6, f"({'ab' * 201})"),
        (7, f"({'cd' * 200})"),
        *make_edge_case_documents(),
    ]
    expected = list(brute_force(documents, 400))
    assert [len(spans) for _, _, spans, _ in expected[:7]] == [1, 1, 0, 0, 2, 1, 0]
    assert_rows(remove_repeated_substrings(corpus(spark, documents)), expected)


def test_counts_repeated_passages_over_50_words_regardless_of_byte_length(spark):
    rng = random.Random(3)
    passage, short_passage = (
        " ".join(rng.choices("abcdef", k=size)) for size in (51, 50)
    )
    documents = [
        (1, f"one {passage} two {short_passage} three"),
        (2, f"four {short_passage} five {passage}".replace(" a", "\n a")),
        (3, "again " * 60),
        *make_edge_case_documents(),
    ]
    counts = passage_words(documents, 51)
    assert counts[:3] == [51, 51, 60]
    assert_rows(
        remove_repeated_substrings(corpus(spark, documents), passage_words=51),
        [(*row, count) for row, count in zip(brute_force(documents, 400), counts)],
    )


def test_splitting_skewed_anchors_finds_all_repeats(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED_FRAGMENTS", 2)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 2000)
    rng = random.Random(2)
    common = "".join(rng.choices("abcdef", k=46))
    documents = [
        (doc_id, common.join("".join(rng.choices("01", k=30)) for _ in range(3)))
        for doc_id in range(60)
    ]
    deduped_df = remove_repeated_substrings(corpus(spark, documents), 50)
    assert_rows(deduped_df, brute_force(documents, 50))


def test_rejects_minimum_repeat_length_below_8(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_substrings(corpus(spark, []), 7)
