from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.quality import (
    PASS_THRESHOLD,
    RIDGE_PENALTY,
    QualityRanker,
    fit_ranker,
    compute_quality_signals,
    preferences_from_labels,
    remove_low_quality,
    score_by_quantile,
    score_quality,
)
from tallyhouse.llm.text_signals import SIGNALS, compute_signals
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    prose,
    with_extra_columns,
    words,
)
from tests.support import assert_rows, make_df, collect_rows

LABELS = "doc_id long, quality int"
PAIRS = "winner_id long, loser_id long"


def make_junk_text(rng):
    """Generate synthetic low-quality text."""
    tokens = words(rng, rng.randint(20, 90))
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:2] * 30),
            "### ".join(tokens),
        ]
    )


def make_sentences(rng):
    return " ".join(f"{prose(rng, 9).capitalize()}." for _ in range(rng.randint(2, 12)))


def make_mixed_documents(count):
    rng = random.Random(count)
    return [
        (n, make_sentences(rng) if n % 4 else make_junk_text(rng)) for n in range(count)
    ]


def build_feature_matrix(texts):
    return np.column_stack(list(compute_signals(pa.array(texts)).values()))


def test_signals_match_hand_computed_values():
    signals = {
        name: values[0]
        for name, values in compute_signals(pa.array(["NO!! go | go |\n\nOk."])).items()
    }
    assert signals["bar_bytes"] == pytest.approx((2 / 19) ** 0.5)
    assert signals["letterless_words"] == signals["repeated_1_grams"] == 2 / 6
    assert (
        signals["shouted_words"]
        == signals["decorated_words"]
        == signals["commonest_word"]
        == 1 / 6
    )
    assert (signals["repeated_2_grams"], signals["repeated_5_grams"]) == (1 / 5, 0)
    assert (
        signals["finished_lines"],
        signals["short_lines"],
        signals["repeated_lines"],
    ) == (0.5, 1, 0)


def test_signals_use_full_text_and_are_independent_of_batch():
    texts = [
        text or "" for _, text in make_edge_case_documents() + make_mixed_documents(8)
    ]
    assert (
        build_feature_matrix(texts)
        == np.vstack([build_feature_matrix([text]) for text in texts])
    ).all()
    assert not build_feature_matrix([""]).any()
    longest = max(texts, key=len)
    assert (
        build_feature_matrix([longest + "a"]) != build_feature_matrix([longest + "#"])
    ).any()


def test_preferences_pair_each_document_with_opposite_class(spark):
    labels = [(n, int(n >= 3)) for n in range(200)] + [
        (None, 0),
        (300, None),
        (0, 1),
        (5, 1),
    ]
    pairs = collect_rows(
        preferences_from_labels(make_df(spark, LABELS, labels), opponents=3)
    )
    assert len(pairs) == 3 * 200 and all(
        loser < 3 <= winner < 200 for winner, loser in pairs
    )
    assert min(Counter(winner for winner, _ in pairs).values()) == 3
    assert (
        preferences_from_labels(make_df(spark, LABELS, labels[3:200])).collect() == []
    )


def test_fit_ranker_minimizes_pairwise_loss(spark):
    documents = make_mixed_documents(60)
    rng = random.Random(1)
    signals = build_feature_matrix([text for _, text in documents]).astype(np.float32)
    true_scores = signals @ [
        {"full_stop_bytes": 8, "bar_bytes": -1}.get(name, 0) for name in SIGNALS
    ]
    sampled_pairs = [rng.sample(range(60), 2) for _ in range(900)]
    pairs = [
        (a, b) if true_scores[a] - true_scores[b] > rng.gauss(0, 1) else (b, a)
        for a, b in sampled_pairs
    ]
    preferences = make_df(spark, PAIRS, [*pairs, (None, 1), (1, 999), (2, 2)])
    ranker = fit_ranker(compute_quality_signals(corpus(spark, documents)), preferences)

    differences = np.array([signals[a] - signals[b] for a, b in pairs], np.float64)
    weights = np.zeros(len(SIGNALS))
    step_size = 1 / (np.linalg.norm(differences, 2) ** 2 / 4 + RIDGE_PENALTY)
    for _ in range(30_000):
        weights += step_size * (
            1 / (1 + np.exp(differences @ weights)) @ differences
            - RIDGE_PENALTY * weights
        )
    assert differences @ ranker.weights == pytest.approx(
        differences @ weights, abs=0.01
    )


def test_threshold_is_global_quantile_and_ties_pass(spark):
    strengths = make_df(
        spark, "strength double", [(s,) for s in (-900, 1, 2, 2, 2, 3, 4, 5, 900)]
    )
    for quantile, n_passing in [(0, 9), (0.2, 7), (0.5, 7), (0.55, 4), (1, 1)]:
        _, scores, passes = zip(
            *sorted(collect_rows(score_by_quantile(strengths, quantile)))
        )
        assert sum(passes) == n_passing and passes == tuple(
            s >= PASS_THRESHOLD for s in scores
        )
        assert list(scores) == sorted(scores) and 0 <= scores[0] and scores[-1] <= 1


def test_rejects_unlabelled_junk_and_scores_edge_cases(spark):
    documents = make_mixed_documents(400)
    # Low-quality documents are twice as frequent in the labels as in the corpus.
    labels = make_df(
        spark, LABELS, [(n, int(n % 4 > 0)) for n in range(200) if n % 4 < 2]
    )
    scored = score_quality(
        corpus(spark, documents + make_edge_case_documents()), labels
    ).collect()
    assert len(scored) == len(documents + make_edge_case_documents())
    assert all(0 <= row.score <= 1 for row in scored)
    held_out = [row for row in scored if row.doc_id in range(200, 400)]
    assert sum(row.passes == (row.doc_id % 4 > 0) for row in held_out) >= 198
    for ids in ({9000, 9001}, {9003}):
        assert len({row.score for row in scored if row.doc_id in ids}) == 1


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(0, 0)], [(0, None), (None, 0), (1, 1)]]
)
def test_all_documents_pass_when_a_label_class_is_missing(spark, labels):
    scored = score_quality(
        corpus(spark, make_mixed_documents(5)), make_df(spark, LABELS, labels)
    )
    assert_rows(scored, [(n, 0.0, PASS_THRESHOLD, True) for n in range(5)])


def test_removes_lowest_scoring_rows_and_preserves_columns(spark):
    length_ranker = QualityRanker(tuple(float(name == "log_bytes") for name in SIGNALS))
    documents = [
        (1, None),
        (2, "ab"),
        (2, "a"),
        (None, "abc"),
        (4, "abcd"),
        (4, "abcd"),
    ]
    filtered_df = remove_low_quality(corpus(spark, documents), length_ranker, 1 / 3)
    assert_rows(filtered_df, with_extra_columns([documents[1], *documents[3:]]))
    assert remove_low_quality(corpus(spark, []), length_ranker, 0.5).collect() == []


def test_agreement_counts_ties_as_half_and_ignores_unknown_ids(spark):
    length_ranker = QualityRanker(tuple(float(name == "log_bytes") for name in SIGNALS))
    signals_df = compute_quality_signals(
        corpus(spark, [(1, None), (2, "ab"), (3, "cd"), (4, "abcd")])
    )
    unmatched_pairs = [(None, 1), (4, 99)]
    pairs = [(4, 1), (2, 1), (2, 3), (3, 4), *unmatched_pairs]
    assert length_ranker.agreement(signals_df, make_df(spark, PAIRS, pairs)) == 2.5 / 4
    assert (
        length_ranker.agreement(signals_df, make_df(spark, PAIRS, unmatched_pairs))
        is None
    )


def test_ranker_round_trips_and_rejects_mismatched_signals(spark, tmp_path):
    ranker = QualityRanker(tuple(n / 7 - 1 for n in range(len(SIGNALS))))
    path = tmp_path / "ranker.json"
    ranker.save(spark, str(path))
    assert QualityRanker.load(spark, str(path)) == ranker
    path.write_text(path.read_text().replace('"log_bytes"', '"pages"'))
    with pytest.raises(ValueError, match="other signals: log_bytes, pages"):
        QualityRanker.load(spark, str(path))
