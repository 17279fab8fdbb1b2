"""Pack documents into training sequences so that related documents share a context window.

The corpus is sorted by content and split into shards of bounded size, each with its own BM25 index.
A sequence starts with a seed document, followed by its highest-scoring unused neighbours until the
window is full, as in "Structured packing in LLM training improves long context utilization"
(Staniszewski et al., 2023). A document that overflows is split and its remainder seeds the next
sequence, so only the last sequence of a shard needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import batches
from tallyhouse.llm.byte_pairs import split_before_whitespace, encoder_for
from tallyhouse.llm.documents import select_keyed_texts, get_tokenizer_path
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.workspace import materialize, ship_library, working_tables

SHARD_BYTES = 8 << 20
# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

# Terms that occur in at least 1/N of the documents get a dense weight row, which is faster to sum.
_COMMON_TERM_DIVISOR = 8
_ROW_OVERHEAD_BYTES = 256
# Heavily duplicated rows are shuffled in chunks, sized so that this many fill a shard.
_CHUNKS_PER_SHARD = 16
# The sorted corpus is partitioned into ranges of equal byte size. Each range is one shard unless
# that would exceed this limit. Oversized ranges are split as they are read.
MAX_RANGES = 1 << 15
_SHARD_SLACK = 1.5
# Number of hash buckets for the IDF values used to sort the corpus, regardless of vocabulary size.
_NUM_TERM_BUCKETS = 1 << 21
_KEY_BITS = 21
# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps everything else to zero.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte * (byte > 127 or chr(byte).isalnum()) for byte in range(256)
).lower()
_SEQUENCES_PER_SHARD = 1 << 32
_PIECES_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    seed_score double, ids binary"""


class Bm25Index:
    """An inverted index over one shard, using the shard's own documents as queries."""

    def __init__(self, words: batches.EncodedWords) -> None:
        words, self.size = words.terms(), len(words.counts)
        pairs = words.codes.astype(np.int64) * self.size + words.rows
        pairs, term_freqs = np.unique(pairs, return_counts=True)
        terms, doc_indices = np.divmod(pairs, self.size)
        doc_freqs = np.bincount(terms, minlength=len(words.spellings))

        idf = np.log1p((self.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = words.counts / max(words.counts.mean(), 1e-9)
        norms = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
        weights = (
            idf[terms]
            * term_freqs
            * (SATURATION + 1)
            / (term_freqs + norms[doc_indices])
        )

        shared = np.flatnonzero(doc_freqs[terms] > 1)
        shared_docs = doc_indices[shared].astype(np.min_scalar_type(self.size))
        self._own_terms = terms[shared[shared_docs.argsort(kind="stable")]]
        self._own_starts = batches.lengths_to_offsets(
            np.bincount(shared_docs, minlength=self.size)
        )

        self._is_common = doc_freqs * _COMMON_TERM_DIVISOR >= self.size
        self._common_rows = self._is_common.cumsum() - 1
        dense_weights = np.zeros((self._is_common.sum(), self.size))
        dense = np.flatnonzero(self._is_common[terms])
        dense_weights[self._common_rows[terms[dense]], doc_indices[dense]] = weights[
            dense
        ]
        self._common = list(dense_weights)

        # Store posting lists as bytes so a query can concatenate them with a plain memory copy.
        self._posting = np.dtype(
            [("holder", shared_docs.dtype), ("weight", np.float64)]
        )
        sparse = shared[~self._is_common[terms[shared]]]
        entries = np.rec.fromarrays(
            [doc_indices[sparse], weights[sparse]], self._posting
        ).tobytes()
        lengths = (
            np.bincount(terms[sparse], minlength=len(doc_freqs))
            * self._posting.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(batches.lengths_to_offsets(lengths)),
            pa.py_buffer(entries),
        ]
        self._postings = batches.as_bytes(
            pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        )

    def scores(self, seed: int) -> np.ndarray:
        """Score every document against the seed's terms that also occur in another document."""
        query = self._own_terms[self._own_starts[seed] : self._own_starts[seed + 1]]
        is_common = self._is_common[query]
        posting_lists = self._postings[query[~is_common]].tolist()
        postings = np.frombuffer(b"".join(posting_lists), self._posting)
        scores = np.bincount(postings["holder"], postings["weight"], self.size).astype(
            np.float64
        )
        for row in self._common_rows[query[is_common]].tolist():
            scores += self._common[row]
        return scores


def _fill_windows(
    index: Bm25Index, lengths: list[int], window: int
) -> Iterator[tuple[int, int, int, int, float | None]]:
    """Yield (document index, start, length, shard position, score) per piece, in packing order."""
    unused = np.ones(len(lengths), bool)
    position, seed, scores = 0, None, None
    for _ in lengths:
        if position % window == 0:
            doc_index = int(unused.argmax())
        else:
            if scores is None:
                scores = np.where(unused, index.scores(seed), -1.0)
            doc_index = int(scores.argmax())
            score, scores[doc_index] = float(scores[doc_index]), -1.0
        unused[doc_index], start = False, 0
        while start < lengths[doc_index]:
            if position % window == 0:
                seed, scores, score = doc_index, None, None
            length = min(lengths[doc_index] - start, window - position % window)
            yield doc_index, start, length, position, score
            start = start + length
            position = position + length


def _pack_shard(
    shard: pa.RecordBatch, number: int, tokenizer_json: str, window: int, eos_id: int
) -> batches.Columns:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    if (copies := shard["copies"].to_numpy()).max() > 1:
        shard = shard.take(np.arange(len(shard)).repeat(copies))
    words = split_before_whitespace(shard["text"])
    ids, offsets = encoder_for(tokenizer_json).encode(words)
    ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
    offsets = offsets + np.arange(len(offsets))
    doc_tokens = np.diff(offsets)

    index = Bm25Index(words.split_as(words.spellings))
    *int_columns, scores = zip(*_fill_windows(index, doc_tokens.tolist(), window))
    rows, starts, lengths, positions = map(np.array, int_columns)
    return [
        shard["doc_id"].take(rows),
        starts,
        lengths,
        doc_tokens[rows],
        number * _SEQUENCES_PER_SHARD + positions // window,
        positions % window,
        list(scores),
        [
            ids[pos : pos + length].tobytes()
            for pos, length in zip(offsets[rows] + starts, lengths)
        ],
    ]


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and frequency of each distinct term per text, ordered by row.

    These terms are only used to sort the corpus, so they are read directly from the bytes, which is
    several times faster than building strings. A term is a run of alphanumeric or non-ASCII bytes,
    hashed by its first and last eight bytes.
    """
    data, offsets = batches.get_bytes_and_offsets(texts)
    normalized = data.tobytes().translate(_BYTE_NORMALIZATION_TABLE) + bytes(8)
    in_term = np.frombuffer(normalized, np.uint8) > 0
    is_continuation = in_term & np.roll(in_term, 1)
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_term & ~is_continuation)
    stops = np.flatnonzero(in_term[:-1] & ~is_continuation[1:]) + 1

    uint64_view = np.ndarray(len(data), "<u8", normalized, strides=1)
    widths = np.minimum(stops - starts, 8)
    excess_bits = (64 - 8 * widths).view(np.uint64)
    heads = uint64_view[starts] << excess_bits
    tails = uint64_view[stops - widths] << excess_bits
    hashes = batches.mix64(heads + (tails >> np.uint64(1))).view(np.int64) & 0xFFFFFFFF
    rows = np.arange(len(texts)).repeat(np.diff(starts.searchsorted(offsets)))
    pairs, term_freqs = np.unique(rows << 32 | hashes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, term_freqs


def _count_document_frequencies(
    parts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies per term bucket in one partition, including duplicate rows."""
    doc_freqs = np.zeros(_NUM_TERM_BUCKETS, np.int64)
    for batch in parts:
        for chunks in (
            batch[rows] for rows in batches.slices_by_text_bytes(batch["text"])
        ):
            rows, terms, _ = _count_terms(chunks["text"])
            np.add.at(
                doc_freqs,
                terms & (_NUM_TERM_BUCKETS - 1),
                chunks["copies"].to_numpy()[rows],
            )
    buckets = np.flatnonzero(doc_freqs).astype(np.int32)
    yield pa.record_batch({"cell": buckets, "holders": doc_freqs[buckets]})


def _broadcast_idf(chunks: DataFrame, n_documents: int) -> Broadcast:
    """Compute and broadcast the corpus-wide inverse document frequency of each term bucket."""
    ship_library(chunks.sparkSession)
    counts = chunks.select("text", "copies").mapInArrow(
        _count_document_frequencies, "cell int, holders long"
    )
    # Each task emits a bucket at most once, so map-side aggregation would gain nothing.
    totals = counts.repartition("cell").groupBy("cell").agg(F.sum("holders")).toArrow()
    doc_freqs = np.full(_NUM_TERM_BUCKETS, 0.5, np.float32)
    doc_freqs[totals[0].to_numpy()] += totals[1].to_numpy()
    return chunks.sparkSession.sparkContext.broadcast(
        np.log((n_documents + 1) / doc_freqs)
    )


def _compute_sort_keys(chunks: pa.RecordBatch, idf: np.ndarray) -> np.ndarray:
    """Compute a sort key from each text's top TF-IDF term, minimum term hash and ``salt``.

    Texts on the same topic tend to share the top term, and near duplicates also share the MinHash.
    The salt allows a large group that shares both to be split at any point.
    """
    rows, terms, term_freqs = _count_terms(chunks["text"])
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    tf_idf = term_freqs * idf[terms & (_NUM_TERM_BUCKETS - 1)]
    max_tf_idf = np.maximum.reduceat(tf_idf, starts).repeat(
        np.diff(starts, append=len(rows))
    )
    mask = (1 << _KEY_BITS) - 1
    top_terms = np.maximum.reduceat(
        np.where(tf_idf == max_tf_idf, terms & mask, 0), starts
    )
    min_hashes = np.minimum.reduceat(terms, starts) & mask
    sort_keys = chunks["salt"].to_numpy() & mask
    sort_keys[rows[starts]] |= (top_terms << _KEY_BITS | min_hashes) << _KEY_BITS
    return sort_keys


def _assign_content_ranges(
    chunks: DataFrame, n_documents: int, range_bytes: float
) -> DataFrame:
    """Add each chunk's sort key (``place``) and ``range`` (preceding bytes // ``range_bytes``)."""
    idf = _broadcast_idf(chunks, n_documents)

    def compute_batch_keys(batch: pa.RecordBatch) -> batches.Columns:
        return [batch["salt"], _compute_sort_keys(batch, idf.value), batch["size"]]

    sort_keys = (
        batches.map_batches(
            chunks, compute_batch_keys, "salt long, place long, size long"
        )
        .groupBy("salt")
        .agg(F.min("place").alias("place"), F.sum("size").alias("size"))
    )
    size = col("size")
    with working_tables(chunks.sparkSession, "packing") as store:
        totals = with_running_totals(
            store(sort_keys, "places"), [], ["place", "salt"], {"filled": size}
        )
        range_id = floor((col("filled") - size) / range_bytes).alias("range")
        ranges = materialize(totals.select("salt", "place", range_id), "ranges")
    return chunks.join(ranges, "salt")


def _partition_by_content(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Return ``doc_id``, ``text``, ``copies`` and their total ``size``, with range and sort keys.

    A row's content determines its shard. To avoid skew, heavily duplicated rows are collapsed to a
    count instead of being shuffled individually, then split into chunks of bounded size.
    """
    size = octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
    copies = col("copies")
    chunk_bytes = shard_bytes // _CHUNKS_PER_SHARD
    totals = (
        texts.select("doc", size.alias("size"))
        .groupBy("doc")
        .agg(count("*").alias("copies"), F.sum("size").alias("size"))
    )
    is_hot_key = (copies > 1) & (col("size") > chunk_bytes)
    corpus_stats = totals.agg(F.sum(copies), F.sum("size"), count_if(is_hot_key))
    n_documents, n_bytes, n_hot_keys = corpus_stats.first()

    chunks = texts.selectExpr("*", "1L AS copies", "0L AS dealt")
    if n_hot_keys:
        hot_keys = materialize(totals.filter(is_hot_key).select("doc"), "crowds")
        copies_per_chunk = greatest(floor(chunk_bytes / size), lit(1))
        hot_chunks = (
            texts.join(hot_keys, "doc", "left_semi")
            .groupBy(*texts.columns)
            .agg(count("*").alias("copies"))
            .withColumn(
                "dealt", explode(sequence(lit(0), copies - 1, copies_per_chunk))
            )
            .withColumn("copies", least(copies - col("dealt"), copies_per_chunk))
        )
        chunks = chunks.join(hot_keys, "doc", "left_anti").unionByName(hot_chunks)
    n_shards = (n_bytes or 0) // shard_bytes + 1
    salt = xxhash64("doc", "dealt").alias("salt")
    chunks = chunks.select(
        "doc_id", "text", "copies", (size * copies).alias("size"), salt
    )
    if n_shards == 1:
        return chunks.selectExpr("*", "0L AS place", "0L AS range")
    return _assign_content_ranges(
        chunks, n_documents, n_bytes / min(n_shards, MAX_RANGES)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    window: int = 2048,
    eos_id: int = 1,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and pack the ids into sequences of ``window`` tokens.

    Returns one row per document piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id``, ``offset`` within that sequence, the BM25 ``seed_score``
    (null for the seed) and ``ids`` as little-endian 32-bit integers. Sequence ids have gaps.

    A null or empty text yields only ``eos_id``, and a long text spans consecutive sequences. Score
    ties are broken by ascending id, nulls last. Every duplicate row is packed, across several
    shards if there are many. Other columns are ignored, and empty input produces no rows. The
    tokenizer file is read on the driver.
    """
    path = Path(tokenizer_path or get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def pack(shard: pa.RecordBatch, range_id: int, split_id: int) -> batches.Columns:
        return _pack_shard(
            shard,
            split_id * MAX_RANGES + range_id,
            tokenizer_json.value,
            window,
            eos_id,
        )

    chunks = _partition_by_content(select_keyed_texts(docs), shard_bytes)
    max_bytes = int(_SHARD_SLACK * shard_bytes)
    return batches.map_group_chunks(
        chunks, ["range", "place", "salt"], max_bytes, pack, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``doc_ids`` and padded ``ids``.

    A sequence is padded to ``window`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        padded.alias("ids"),
    )
