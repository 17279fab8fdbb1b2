from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import manifest as manifests
from tallyhouse.llm.manifest import (
    Manifest,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
)
from tests.llm.corpora import make_edge_case_documents, prose
from tests.support import NO_COALESCING, assert_rows, make_df, collect_rows, settings

COLLIDING_COLUMNS = (
    "leaf rank run hash start stop level size proof root presented copies".split()
)
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def table(spark, rows):
    extra_schema = ", ".join(f"{name} int" for name in COLLIDING_COLUMNS)
    extended_rows = [(*row, *[1] * len(COLLIDING_COLUMNS)) for row in rows]
    return make_df(spark, f"{SCHEMA}, {extra_schema}", extended_rows).repartition(3)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(hashes, arity):
    """Return the Merkle root and each leaf's proof path of (left, right) siblings per level."""
    paths, positions = [[] for _ in hashes], range(len(hashes))
    while len(hashes) > 1:
        for path, pos in zip(paths, positions):
            group_start = pos - pos % arity
            path.append(
                (hashes[group_start:pos], hashes[pos + 1 : group_start + arity])
            )
        hashes = [
            digest(*hashes[pos : pos + arity]) for pos in range(0, len(hashes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return hashes[0], paths


def brute_force(rows, arity=16):
    """Return (row, leaf hash, subroot, root, proof path) for each row, in leaf order."""

    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group)), arity) for group in source_groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, leaf_of(row), subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(
            source_groups, subtrees, subroot_paths
        )
        for row, path in zip(group, paths)
    ]


def siblings_digest(path):
    return digest(*(sibling for left, right in path for sibling in left + right))


def fold(node_hash, path):
    for left, right in path:
        node_hash = digest(*left, node_hash, *right)
    return node_hash


def documents(sizes):
    rng = random.Random(len(sizes))
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rng.shuffle(sources)
    return [
        (3 * n - 40, source, "en", n, prose(rng, 3)) for n, source in enumerate(sources)
    ]


def assert_proofs(manifest, rows, arity):
    expected = brute_force(rows, arity)
    proof_columns = proof_digest("proof"), compute_root_from_proof("leaf", "proof")
    assert_rows(
        manifest.prove().select(
            "rank", "doc_id", "leaf", "subroot", "root", *proof_columns
        ),
        [
            (rank, row[0], leaf, subroot, root, siblings_digest(path), root)
            for rank, (row, leaf, subroot, root, path) in enumerate(expected)
        ],
    )
    assert manifest.root() == expected[0][3]


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 1},
        {"a": 17},
        {"a": 1, "b": 1},
        {None: 16, "": 1, "Z": 257, "🙂": 33, "￮": 2},
    ],
    ids=str,
)
def test_proofs_match_in_memory_merkle_tree(spark, sizes):
    rows = documents(sizes)
    assert_proofs(build_manifest(table(spark, rows)), rows, 16)


def test_proofs_handle_skewed_sources_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(manifests, "_BUCKET_RANKS", 8)
    monkeypatch.setattr(manifests, "_BUCKETS_PER_STRETCH", 5)
    rows = documents({"hot": 300, **{f"s{n}": 1 + n % 4 for n in range(60)}})
    rows += [
        (doc_id, None, None, None, text) for doc_id, text in make_edge_case_documents()
    ]
    with settings(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_proofs(build_manifest(table(spark, rows), arity=3), rows, 3)


def test_saved_manifest_detects_changed_added_and_removed_rows(spark, tmp_path):
    rows = documents({"a": 40, "b": 3}) + [
        (None, "b", None, 0, ""),
        (7, "a", "fr", 1, "x"),
    ]
    rows += [rows[0], (7, "b", "fr", 1, "y")]
    build_manifest(table(spark, rows)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert manifest.verify(table(spark, rows)).filter("verified").count() == len(rows)

    # Deliberately corrupted rows: changed text, changed source, empty text set to null, unknown ID.
    changed = [
        (*rows[1][:4], "fake"),
        (rows[2][0], "c", *rows[2][2:]),
        (None, "b", None, 0, None),
    ]
    rows_to_verify = [*changed, (12345, "a", "en", 1, "new"), *rows[4:43], *rows[44:]]
    paths = {row[0]: path for row, *_, path in brute_force(rows)}
    assert_rows(
        manifest.verify(table(spark, rows_to_verify)).filter(~col("verified"))[
            "doc_id", "folded_root"
        ],
        [(row[0], fold(leaf_of(row), paths[row[0]])) for row in changed]
        + [(12345, None)],
    )
    missing = manifest.missing_from(table(spark, rows_to_verify)).select("doc_id")
    assert_rows(missing, [(row[0],) for row in rows[1:4]] + [(None,)])


def test_load_rejects_mismatched_root(spark, tmp_path):
    build_manifest(table(spark, documents({"a": 2}))).save(str(tmp_path))
    metadata_path = tmp_path / "manifest.json"
    metadata_path.write_text(
        metadata_path.read_text().replace('"root": "', '"root": "0')
    )
    with pytest.raises(ValueError, match="root"):
        Manifest.load(spark, str(tmp_path))


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(table(spark, []))
    assert manifest.root() is None and manifest.prove().collect() == []
    result = manifest.verify(table(spark, documents({"a": 1})))
    assert collect_rows(result) == [(-40, None, None, None, None, None, False)]


def expected_diff(old_rows, new_rows):
    added, removed = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((new_rows, old_rows), (old_rows, new_rows))
    )
    for doc_id in added | removed:
        change = (
            "removed"
            if not added[doc_id]
            else "changed" if removed[doc_id] else "added"
        )
        yield doc_id, added[doc_id], removed[doc_id], change


def test_manifest_diff_matches_row_diff(spark):
    unchanged = documents({"same": 20, "lone": 1})
    edge_cases = [
        (doc_id, None, None, None, text) for doc_id, text in make_edge_case_documents()
    ]
    old_rows = [
        *unchanged,
        *edge_cases,
        (501, "gone", "en", 1, "x"),
        (502, "gone", "en", 1, "y"),
    ]
    # Synthetic changes: null to empty text, dropped null-ID and duplicate rows, changed source, new row.
    new_rows = [
        *unchanged,
        (9000, None, None, None, ""),
        *edge_cases[1:3],
        *edge_cases[4:6],
        *edge_cases[7:],
    ]
    new_rows += [(502, "fresh", "en", 1, "y"), *[(503, "fresh", "en", 1, "z")] * 2]
    old_manifest, new_manifest, empty_manifest = (
        build_manifest(table(spark, rows)) for rows in (old_rows, new_rows, [])
    )

    subroot_counts = Counter(
        (row[1], subroot) for row, _, subroot, *_ in brute_force(new_rows)
    )
    assert_rows(
        new_manifest.subroots(),
        [(source, n, subroot) for (source, subroot), n in subroot_counts.items()],
    )
    expected = list(expected_diff(old_rows, new_rows))
    assert Counter(row[-1] for row in expected) == {
        "added": 1,
        "changed": 2,
        "removed": 3,
    }
    assert_rows(new_manifest.changes_since(old_manifest), expected)
    assert_rows(empty_manifest.changes_since(old_manifest), expected_diff(old_rows, []))
    assert old_manifest.changes_since(old_manifest).collect() == []


def test_diff_rejects_manifests_with_different_fields(spark):
    empty_df = make_df(spark, "doc_id long", [])
    with pytest.raises(ValueError, match="can't be compared"):
        Manifest(empty_df, empty_df, 0).changes_since(
            Manifest(empty_df, empty_df, 0, ("text",))
        )
