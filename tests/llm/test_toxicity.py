"""Tests for toxicity scoring. All toxic words used here are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.kneser_ney import (
    DISCOUNT,
    LogLikelihoodRatio,
    class_distributions,
    pooled_backoff,
    word_ngrams,
)
from tallyhouse.llm.toxicity import Training, fit_toxicity, remove_toxic, score_toxicity
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    prose,
    with_extra_columns,
    words,
)
from tests.support import assert_rows, make_df, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def abuse(chance, count):
    tokens = words(chance, count) + [
        f"grok{suffix}" for suffix in words(chance, count // 20)
    ]
    return " ".join(chance.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    documents = [(n, (prose if n % 5 else abuse)(rng, 80)) for n in range(500)]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (0, 0),
        (None, 1),
        (9000, 0),
        (7, None),
    ]
    docs = corpus(spark, documents + make_edge_case_documents())
    return fit_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, labels), Training(sample_bytes=80_000)
    )


def test_remove_toxic_generalizes_to_unseen_word_forms(spark, model):
    rng = random.Random(2)
    lengths = (40, 100, 300, 20_000)
    non_toxic = [
        (1, prose(rng, length)) for length in lengths
    ] + make_edge_case_documents()
    toxic = [(1, abuse(rng, length).upper()) for length in lengths]
    assert_rows(
        remove_toxic(corpus(spark, non_toxic + toxic), model),
        with_extra_columns(non_toxic),
    )


def test_scores_are_independent_of_length_and_id(spark, model):
    text = prose(random.Random(3), 50) + " grokba "
    documents = [(1, text), (None, text * 500), (3, None), (4, "")]
    scores = dict(collect_rows(score_toxicity(corpus(spark, documents), model)))
    assert scores[1] == pytest.approx(scores[None])
    assert 0 <= scores[3] == scores[4] < scores[1] <= 1


def test_removes_nothing_when_trained_without_toxic_examples(spark):
    docs = corpus(spark, make_edge_case_documents())
    model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, [(9003, 0), (9005, None)]))
    assert remove_toxic(docs, model).count() == len(make_edge_case_documents())


def test_pooled_backoff_matches_reference_kneser_ney():
    tokens = words(random.Random(4), 300)
    padded = [bytes(7) + word.encode() + b" " for word in tokens]
    observed = [word[i : i + 8] for word in padded for i in range(len(word) - 7)]

    def probability(context, byte):
        backoff = probability(context[1:], byte) if context else 1 / 256
        events = (
            observed
            if len(context) == 7
            else {gram[-len(context) - 2 :] for gram in observed}
        )
        next_bytes = [gram[-1] for gram in events if gram[:-1].endswith(context)]
        discounted = max(next_bytes.count(byte) - DISCOUNT, 0)
        return (
            (discounted + DISCOUNT * len(set(next_bytes)) * backoff) / len(next_bytes)
            if next_bytes
            else backoff
        )

    contexts = [bytes(7), bytes(5) + b"ba", bytes(2) + b"xyzmi"]
    packed = np.array(
        [int.from_bytes(context, "big") for context in contexts], np.uint64
    )
    ngrams, counts = np.unique(word_ngrams(pa.array(tokens))[0], return_counts=True)
    expected = [
        [probability(context, byte) for byte in b"bd q"] for context in contexts
    ]
    assert np.allclose(
        pooled_backoff(packed, ngrams, counts)[:, list(b"bd q")], expected, atol=0
    )

    class_counts = np.column_stack([counts // 3, counts - counts // 3])
    for distribution in class_distributions(ngrams, class_counts, counts > 5)[1]:
        assert distribution.min() > 0 and np.allclose(distribution.sum(axis=1), 1)


def test_log_likelihood_ratio_matches_reference_class_models():
    def extract_ngrams(text):
        padded = [bytes(7) + word.encode() + b" " for word in text.split()]
        return [word[i : i + 8] for word in padded for i in range(len(word) - 7)]

    rng = random.Random(5)
    class_counts = [
        Counter(extract_ngrams(make_text(rng, 200))) for make_text in (prose, abuse)
    ]
    observed = sorted(class_counts[0] + class_counts[1])
    informative = {
        gram
        for gram in observed
        if abs(class_counts[0][gram] - class_counts[1][gram]) > 4
    }
    pooled = {
        gram: (
            1 if gram in informative else class_counts[0][gram] + class_counts[1][gram]
        )
        for gram in observed
    }

    def interpolate(byte_counts, total, byte, backoff):
        discounted = {
            next_byte: max(count - DISCOUNT, 0)
            for next_byte, count in byte_counts.items()
        }
        backoff_mass = total - sum(discounted.values())
        return (
            (discounted.get(byte, 0) + backoff_mass * backoff) / total
            if total
            else backoff
        )

    def pooled_probability(context, byte):
        backoff = pooled_probability(context[1:], byte) if context else 1 / 256
        events = (
            pooled
            if len(context) == 7
            else {gram[-len(context) - 2 :]: 1 for gram in observed}
        )
        byte_counts = Counter()
        for gram, count in events.items():
            byte_counts[gram[-1]] += count * gram[:-1].endswith(context)
        return interpolate(byte_counts, byte_counts.total(), byte, backoff)

    def log_probability(counts, gram):
        matches = {other: n for other, n in counts.items() if other[:7] == gram[:7]}
        byte_counts = {
            other[-1]: n for other, n in matches.items() if other in informative
        }
        return math.log(
            interpolate(
                byte_counts,
                sum(matches.values()),
                gram[7],
                pooled_probability(gram[:7], gram[7]),
            )
        )

    texts = [prose(rng, 20), abuse(rng, 20), "grok grox"]
    expected = [
        sum(
            log_probability(class_counts[1], g) - log_probability(class_counts[0], g)
            for g in extract_ngrams(text)
        )
        / len(text.split())
        for text in texts
    ]
    ratio = LogLikelihoodRatio.fit(
        np.array([int.from_bytes(gram, "big") for gram in observed], np.uint64),
        np.array([[counts[gram] for counts in class_counts] for gram in observed]),
        np.array([gram in informative for gram in observed]),
    )
    assert ratio.per_word(pa.array(texts)) == pytest.approx(expected, abs=1e-4)
    assert expected[0] < expected[1] < expected[2]


def test_exceeding_max_ngrams_raises_instead_of_truncating(spark):
    rng = random.Random(6)
    documents = [(n, (prose if n % 2 else abuse)(rng, 40)) for n in range(80)]
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(80)])
    with pytest.raises(ValueError, match="raise max_ngrams"):
        fit_toxicity(corpus(spark, documents), labels, Training(max_ngrams=1))
