from __future__ import annotations

import random

import numpy as np
import pytest

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.jaccard_join import (
    SimilarityRule,
    jaccard_components,
    remove_near_duplicates,
)
from tallyhouse.llm.set_families import SetFamily
from tallyhouse.workspace import materialize
from tests.llm.corpora import (
    corpus,
    edited,
    make_edge_case_documents,
    prose,
    with_extra_columns,
    words,
)
from tests.support import assert_rows, make_df


def brute_force(documents, similarity):
    shingle_size, shingle_sets = similarity.words, []
    for _, text in documents:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
        shingle_sets.append({tuple(tokens[i : i + shingle_size]) for i in starts})
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= similarity.percent * len(a | b)
        ]
        for a in shingle_sets
    ]
    for i, (doc_id, _) in enumerate(documents):
        component = [i]
        for member in component:
            component += set(neighbors[member]) - set(component)
        ids = [
            documents[member][0]
            for member in component
            if documents[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), max(
            len(neighbors[i]) - 1, 0
        )


def make_near_duplicates(rng):
    """Generate star and chain clusters near the similarity threshold, plus texts sharing a passage."""
    vocabulary, passage, texts = words(rng, 6), words(rng, 40), []
    for length in (3, 6, 14, 30, 60, 60, 120, 200):
        original = variant = words(rng, length)
        for _ in range(7):
            variant = edited(rng, variant, 1, vocabulary)
            texts += [variant, edited(rng, original, rng.randrange(4), vocabulary)]
        texts += [original + passage, original + words(rng, length // 6), passage]
    # Variants with unique suffixes that link directly, only through their original, or not at all.
    for suffix_length, include_original in [(2, False), (8, True), (8, False)]:
        original = words(rng, 44)
        suffixes = [[f"{rng.random()}" for _ in range(suffix_length)] for _ in range(3)]
        texts += [
            original + suffix
            for suffix in [*suffixes, suffixes[0], *[[]] * include_original]
        ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts, 10)]


@pytest.mark.parametrize(
    ("similarity", "split"), [(SimilarityRule(), 512), (SimilarityRule(2, 55), 3)]
)
def test_links_and_components_match_brute_force(spark, monkeypatch, similarity, split):
    monkeypatch.setattr(jaccard_join, "FAMILY_SETS", split)
    monkeypatch.setattr(jaccard_join, "BLOCK_ENTRIES", split)
    boundary_cases = [
        (1, "a b c d e f g h"),
        (2, "A b\tc\nd e f g h i"),
        (3, "É"),
        (4, "é"),
    ]
    documents = [
        *boundary_cases,
        *make_near_duplicates(random.Random(split)),
        *make_edge_case_documents(),
    ]
    expected = list(brute_force(documents, similarity))
    assert [row[2] for row in expected[:4]] == [1, 1, 3, 4]
    assert_rows(jaccard_components(corpus(spark, documents), similarity), expected)


def test_keeps_one_row_per_component(spark):
    text = prose(random.Random(1), 99)
    edge_cases = make_edge_case_documents()
    duplicates = [
        (None, text),
        (5, f"{text} more"),
        (6, text.upper().lower()),
        (9001, ""),
    ]
    assert_rows(
        remove_near_duplicates(corpus(spark, edge_cases + duplicates)),
        with_extra_columns([*set(edge_cases), (5, f"{text} more"), (9001, "")]),
    )


def test_templated_documents_are_linked_without_pairwise_comparison(spark, monkeypatch):
    template = prose(random.Random(2), 60)
    set_counts = []
    original_families = jaccard_join._families

    def spy_families(sets, similarity):
        set_counts.append(sets.count())
        return original_families(sets, similarity)

    monkeypatch.setattr(jaccard_join, "_families", spy_families)
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id) AS text"
    )
    groups = jaccard_components(docs).groupBy("component_id", "n_links").count()
    assert_rows(groups, [(0, 19_999, 20_000)])
    assert set_counts == [1]


def test_overlaps_derived_from_pivot_are_exact():
    rng = np.random.default_rng(1)
    left, right = (
        [np.flatnonzero(rng.random(6000) < 0.6) for _ in range(n)] for n in (4, 5)
    )
    left_family, right_family = (
        SetFamily.of(*[np.arange(len(sets))] * 3, sets) for sets in (left, right)
    )
    expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert left_family.overlaps(right_family).tolist() == expected


def test_long_path_forms_single_component(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = make_df(spark, "a long, b long", [*zip(path, path[1:]), (51, 50), (60, 60)])
    expected = [(51, 50), *((node, 0) for node in range(1, 40))]
    assert_rows(find_component_roots(edges, materialize), expected)


def make_near_duplicate_cluster(rng, n_copies, edit_counts):
    """Generate variants of one text, substituting words from a small vocabulary so edits overlap."""
    original = words(rng, 260)
    vocabulary = words(rng, 2)
    documents = []
    for doc_id in range(n_copies):
        tokens = list(original)
        for i in rng.sample(range(len(tokens)), rng.choice(edit_counts)):
            tokens[i] = rng.choice(vocabulary)
        documents.append((doc_id, " ".join(tokens)))
    return documents


def test_tight_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links = jaccard_join._links

    def spy_links(families, candidates, similarity):
        candidate_counts.append(candidates.count())
        return original_links(families, candidates, similarity)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    docs = corpus(spark, make_near_duplicate_cluster(random.Random(3), 3000, [2]))
    groups = jaccard_components(docs).groupBy("component_id", "n_links").count()
    assert_rows(groups, [(0, 2999, 3000)])
    assert candidate_counts == [0]


def test_links_match_brute_force_for_cluster_with_outliers(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FAMILY_SETS", 16)
    cluster = make_near_duplicate_cluster(random.Random(4), 200, range(9))
    documents = cluster + cluster[:20]
    expected = list(brute_force(documents, SimilarityRule()))
    assert len({row[3] for row in expected}) > 20
    assert_rows(jaccard_components(corpus(spark, documents)), expected)


def test_loose_cluster_components_match_brute_force_without_link_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "FAMILY_SETS", 16)
    documents = (
        make_near_duplicate_cluster(random.Random(5), 300, range(2, 9))
        + make_edge_case_documents()
    )
    expected = [row[:3] for row in brute_force(documents, SimilarityRule())]
    assert 30 < len({row[2] for row in expected}) < 200
    assert_rows(
        jaccard_components(corpus(spark, documents), count_links=False), expected
    )


def test_comparisons_scale_linearly_with_loose_cluster_size(spark, monkeypatch):
    comparison_counts = []
    original_verify = jaccard_join._verify

    def spy_verify(pairs, similarity):
        count_df = pairs.selectExpr("sum(size(left.sizes) * size(right.sizes))")
        comparison_counts[-1] += count_df.first()[0] or 0
        return original_verify(pairs, similarity)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    for n_copies in (2000, 4000):
        comparison_counts.append(0)
        docs = corpus(
            spark, make_near_duplicate_cluster(random.Random(6), n_copies, [4])
        )
        groups = (
            jaccard_components(docs, count_links=False).groupBy("component_id").count()
        )
        assert_rows(groups, [(0, n_copies)])
    assert comparison_counts[1] <= 2.5 * comparison_counts[0]
