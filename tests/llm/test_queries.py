from __future__ import annotations

import hashlib
import inspect
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries, sql
from tallyhouse.llm.documents import get_tokenizer_path
from tallyhouse.sources.tables import table_path
from tests.llm.test_substring_dedup import brute_force, passage_words
from tests.support import assert_rows, collect_rows

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


def read(data_dir, name, *columns):
    return collect_rows(
        pq.read_table(table_path(data_dir, name), columns=list(columns))
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.near_duplicate_links, sql.NEAR_DUPLICATE_LINKS_SQL),
    ],
    ids=["groups", "links"],
)
def test_near_duplicates_match_sql(spark, plain_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(plain_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(statement).fetchall()
    assert_rows(query(spark, plain_dir), expected)


def test_repeated_substrings_match_brute_force(spark, small_dir):
    documents = read(small_dir, "documents", "doc_id", "text")
    reference = zip(brute_force(documents, 400), passage_words(documents, 51))
    assert_rows(
        queries.repeated_substrings(spark, small_dir),
        [
            (
                doc_id,
                size,
                size - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
            + (
                bool(spans or n_repeated_words),
                n_repeated_words,
                (size - len(deduped)) / max(size, 1),
            )
            for (doc_id, size, spans, deduped), n_repeated_words in reference
        ],
    )


def test_packed_pieces_cover_every_document_with_minimal_padding(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    documents = read(small_dir, "documents", "doc_id", "text")
    remaining = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in documents
    }
    n_tokens = sum(map(len, remaining.values()))
    pieces = sorted(queries.packed_pieces(spark, small_dir).collect())
    for piece in pieces:
        assert piece.start == piece.doc_tokens - len(remaining[piece.doc_id])
        token_ids, remaining[piece.doc_id] = np.split(
            remaining[piece.doc_id], [piece.length]
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids)
    assert not any(map(len, remaining.values()))
    assert len({piece.sequence_id for piece in pieces}) == -(-n_tokens // 2048)


def test_contamination_flags_all_verbatim_benchmark_matches(spark, plain_dir):
    items = [item for (item,) in read(plain_dir, "benchmark", "text")]
    documents = read(plain_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in documents if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_contamination(spark, plain_dir).filter(
        "contaminated"
    )
    flagged_ids = {row.doc_id for row in flagged_df.collect()}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_shards_are_balanced_by_size(spark, plain_dir):
    texts = dict(read(plain_dir, "documents", "doc_id", "text"))
    shard_sizes = [0] * queries.NUM_SHARDS
    for row in queries.balanced_shards(spark, plain_dir).collect():
        assert row.text_crc32 == zlib.crc32(texts.pop(row.doc_id).encode())
        shard_sizes[row.shard] += row.size
    assert not texts and max(shard_sizes) < 1.01 * min(shard_sizes)


def test_toxicity_predictions_are_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read(data_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    outcomes = [
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    ]
    assert outcomes.count((1, 1)) > 4 * outcomes.count((1, 0))
    assert outcomes.count((0, 0)) > 99 * outcomes.count((0, 1))


def test_quality_predictions_are_accurate_on_held_out_documents(spark, plain_dir):
    labels = dict(read(plain_dir, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, plain_dir).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    outcomes = [
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    ]
    assert outcomes.count((0, 0)) > 9 * outcomes.count((0, 1))
    assert outcomes.count((1, 1)) > 49 * outcomes.count((1, 0))
