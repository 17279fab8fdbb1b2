from __future__ import annotations

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.token_counts import WORD_START, UnigramModel, count_tokens
from tests.llm.corpora import corpus, make_edge_case_documents
from tests.support import assert_rows

PIECE_SCORES = {
    "a": -3.1,
    "b": -3.37,
    "ab": -4.03,
    "ba": -7.9,
    "aab": -5.53,
    "bbab": -6.171,
    "éa": -9.0,
}
UNKNOWN_TOKEN_SCORE = -19.0


def segmentations(word):
    """Yield the score and token count for every segmentation of a word."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        if (piece := word[:end]) in PIECE_SCORES or end == 1:
            n_tokens = 1 if piece in PIECE_SCORES else len(piece.encode())
            for score, count in segmentations(word[end:]):
                yield PIECE_SCORES.get(
                    piece, UNKNOWN_TOKEN_SCORE
                ) + score, n_tokens + count


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece()


@given(st.lists(st.text("abé", min_size=1, max_size=9), max_size=12).map(sorted))
def test_walk_trie_finds_optimal_segmentation_with_shared_prefixes(pretokens):
    results = UnigramModel.of(PIECE_SCORES).walk_trie(pretokens)
    for word, (count, score) in zip(pretokens, results, strict=True):
        assert (score, count) == pytest.approx(max(segmentations(word)))


def test_piece_probabilities_sum_to_one_and_common_words_are_single_tokens(model):
    assert sum(map(math.exp, model.endings.values())) == pytest.approx(1)
    results = model.walk_trie(WORD_START + word for word in ("house", "the", "there"))
    assert [count for count, _ in results] == [1, 1, 1]


def test_token_counts_match_per_word_scoring(spark, model):
    expected = []
    for doc_id, text in make_edge_case_documents():
        pretokens = [
            WORD_START + word.decode() for word in (text or "").encode().split()
        ]
        word_results = [next(model.walk_trie([pretoken])) for pretoken in pretokens]
        n_tokens, score = sum(count for count, _ in word_results), math.fsum(
            score for _, score in word_results
        )
        expected.append((doc_id, len(pretokens), n_tokens, score))
    assert_rows(
        count_tokens(corpus(spark, make_edge_case_documents()), model), expected
    )


def test_score_ties_are_broken_by_longest_last_piece():
    tied_model = UnigramModel.of({"a": -1.0, "b": -2.0, "ab": -3.0})
    assert list(tied_model.walk_trie(["ab", "abab"])) == [(1, -3.0), (2, -6.0)]
