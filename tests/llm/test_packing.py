from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.batches import EncodedWords
from tallyhouse.llm.byte_pairs import BytePairEncoder, split_before_whitespace
from tallyhouse.llm.documents import get_tokenizer_path
from tallyhouse.llm.packing import Bm25Index, assemble_sequences, pack_documents
from tests import support
from tests.llm.corpora import corpus, make_edge_case_documents, prose
from tests.support import assert_rows, make_df

SNIPPETS = st.sampled_from(
    [" ", "  ", "\n", "\r", "\u00a0", "\u2003", "\x1c", "\x85", "'s", "'"]
)
SNIPPETS |= st.sampled_from([" the", " é", "à", "Ж", "12", ".", "<|endoftext|>"])
SNIPPETS |= st.text(max_size=3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(st.lists(SNIPPETS, max_size=20).map("".join), min_size=1, max_size=4)
)
def test_token_ids_match_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(split_before_whitespace(pa.array(texts)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level BPE"):
        BytePairEncoder(Path(get_tokenizer_path("word_bpe_49k.json")).read_text())


def test_scores_match_bm25_formula():
    texts = pa.array(["Fox, alone", "fox fox hen owl", "cat hen", "elk"])
    scores = Bm25Index(EncodedWords.of(texts)).scores(0)
    length_norm = 1.2 * (0.25 + 0.75 * 4 / 2.25)
    assert scores[1:] == pytest.approx(
        [math.log(2) * 2 * 2.2 / (2 + length_norm), 0, 0]
    )


def test_scores_use_all_terms_of_long_seed_document():
    rng = random.Random(2)
    texts = [prose(rng, 200) for _ in range(40)]
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {term: math.log1p((40.5 - n) / (n + 0.5)) for term, n in doc_freqs.items()}
    expected = [
        sum(idf[term] * tf[term] * 2.2 / (tf[term] + 1.2) for term in term_freqs[0])
        for tf in term_freqs[1:]
    ]
    assert Bm25Index(EncodedWords.of(pa.array(texts))).scores(0)[1:] == pytest.approx(
        expected
    )


def test_tokens_are_packed_once_and_only_last_sequence_per_shard_is_partial(
    spark, tokenizer
):
    rng = random.Random(1)
    documents = [
        (n, prose(rng, rng.randrange(99))) for n in range(80)
    ] + make_edge_case_documents()
    chunks = pack_documents(
        corpus(spark, documents), window=128, shard_bytes=60_000
    ).collect()

    sequence_lengths, reassembled = Counter(), []
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        if chunk.start == 0:
            reassembled.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.offset, chunk.start) == (
            sequence_lengths[chunk.sequence_id],
            len(reassembled[-1][2]),
        )
        reassembled[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
        sequence_lengths[chunk.sequence_id] += chunk.length
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in documents
    ]
    assert sorted(map(repr, reassembled)) == sorted(
        repr((n, len(ids), ids)) for n, ids in encoded
    )
    last_by_shard = {seq_id >> 32: seq_id for seq_id in sorted(sequence_lengths)}
    assert len(last_by_shard) > 1 and max(sequence_lengths.values()) == 128
    assert {
        seq_id for seq_id in sequence_lengths if sequence_lengths[seq_id] < 128
    } <= set(last_by_shard.values())


def test_seed_is_followed_by_same_topic_documents(spark):
    topics = ["cat dog horse", "iron gold silver", "red green blue"]
    documents = [(doc_id, topics[doc_id % 3]) for doc_id in range(12)]
    sequences = defaultdict(list)
    for chunk in (
        pack_documents(corpus(spark, documents), window=16).orderBy("offset").collect()
    ):
        sequences[chunk.sequence_id].append(chunk.doc_id)
    assert sequences == {0: [0, 3, 6, 9], 1: [1, 4, 7, 10], 2: [2, 5, 8, 11]}


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def serialize_ids(*values):
        return np.array(values, "<u4").tobytes()

    chunks = make_df(
        spark,
        "sequence_id long, offset long, length long, doc_id long, ids binary",
        [
            (0, 2, 1, 8, serialize_ids(1)),
            (0, 0, 2, 9, serialize_ids(5, 1)),
            (1, 0, 2, 7, serialize_ids(6, 1)),
        ],
    )
    assert_rows(
        assemble_sequences(chunks, window=5, pad_id=3),
        [
            (0, 3, [9, 8], serialize_ids(5, 1, 1, 3, 3)),
            (1, 2, [7], serialize_ids(6, 1)),
        ],
    )


def test_duplicate_rows_are_all_packed_without_shard_skew(spark):
    documents = [(n, "cat dog") for n in range(2000)] + [
        (None, "red green"),
        (-1, "a b"),
    ] * 1001
    chunks = pack_documents(
        corpus(spark, documents), window=63, shard_bytes=60_000
    ).collect()
    assert Counter(chunk.doc_id for chunk in chunks) == Counter(n for n, _ in documents)
    shard_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert max(shard_sizes.values()) < 2 * len(documents) / len(shard_sizes) < 1001


def test_same_topic_documents_share_a_shard(spark):
    rng = random.Random(3)
    documents = [(n, f"topic{n % 100} " * 6 + prose(rng, 10)) for n in range(400)]
    shards_by_topic = defaultdict(set)
    for chunk in pack_documents(corpus(spark, documents), shard_bytes=20_000).collect():
        shards_by_topic[chunk.doc_id % 100].add(chunk.sequence_id >> 32)
    n_shards = len(set.union(*shards_by_topic.values()))
    assert (
        n_shards > 5
        and sum(len(shard_ids) > 1 for shard_ids in shards_by_topic.values()) < n_shards
    )


def test_rarer_term_determines_shard(spark):
    documents = [(n, f"pair{n // 2} trio{n % 2000}") for n in range(6000)]
    shards_by_pair = defaultdict(set)
    for chunk in pack_documents(
        corpus(spark, documents), shard_bytes=300_000
    ).collect():
        shards_by_pair[chunk.doc_id // 2].add(chunk.sequence_id >> 32)
    # A pair is split only at a shard boundary or when its term has a hash collision.
    assert len(set.union(*shards_by_pair.values())) == 6
    assert (
        sum(len(shard_ids) > 1 for shard_ids in shards_by_pair.values())
        < len(shards_by_pair) / 100
    )


def test_equal_size_documents_are_distributed_evenly_across_shards(spark):
    documents = [(n, f"word{n:04d} topic{n % 70:02d}") for n in range(3000)]
    chunks = pack_documents(corpus(spark, documents), shard_bytes=200_000).filter(
        "start = 0"
    )
    assert (
        list(Counter(row.sequence_id >> 32 for row in chunks.collect()).values())
        == [600] * 5
    )


def test_idf_counts_duplicate_documents(spark):
    rows = [("cat dog cat", 40), ("Dog", 1), ("hen", 2), ("", 7)]
    idf = packing._broadcast_idf(
        make_df(spark, "text string, copies long", rows), 50
    ).value
    expected = [math.log(51 / (doc_freq + 0.5)) for doc_freq in (41, 40, 2, 0)]
    assert np.sort(idf)[:4] == pytest.approx(expected)


def greedy_fill(texts, lengths, window):
    """Yield (document index, start, length) for each chunk in order, using brute-force BM25 scoring."""
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = np.mean([tf.total() for tf in term_freqs])

    def bm25(seed, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        idf = {
            t: math.log1p((len(term_freqs) + 0.5 - doc_freqs[t]) / (doc_freqs[t] + 0.5))
            for t in seed
        }
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm) for term in seed
        )

    unused, capacity, seed = list(range(len(texts))), window, Counter()
    while unused:
        doc_index = max(
            unused,
            key=lambda i: capacity < window and round(bm25(seed, term_freqs[i]), 9),
        )
        unused.remove(doc_index)
        start = 0
        while start < lengths[doc_index]:
            seed = term_freqs[doc_index] if capacity == window else seed
            length = min(capacity, lengths[doc_index] - start)
            yield doc_index, start, length
            start, capacity = start + length, capacity - length or window


def test_packing_matches_greedy_reference(spark, tokenizer):
    rng = random.Random(4)
    texts = [prose(rng, rng.randrange(40)).replace(" ba", "\nba") for _ in range(120)]
    lengths = [len(tokenizer.encode(text).ids) + 1 for text in texts]
    chunks = pack_documents(corpus(spark, enumerate(texts)), window=200)
    sorted_chunks = chunks.orderBy("sequence_id", "offset").select(
        "doc_id", "start", "length"
    )
    assert support.collect_rows(sorted_chunks) == list(greedy_fill(texts, lengths, 200))


def test_sharding_is_independent_of_batch_size_with_more_shards_than_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_RANGES", 2)
    rng = random.Random(5)
    docs = corpus(spark, [(n, prose(rng, 5)) for n in range(600)])
    chunks = pack_documents(docs, shard_bytes=6000).collect()
    shard_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert sorted(chunk.doc_id for chunk in chunks) == list(range(600))
    assert len(shard_sizes) > 15 and max(shard_sizes.values()) < 35
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert sorted(pack_documents(docs, shard_bytes=6000).collect()) == sorted(
            chunks
        )
