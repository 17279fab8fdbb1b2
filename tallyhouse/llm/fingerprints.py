"""Document fingerprints that support paragraph-level diffs between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraph digests. Subtracting two tables cancels shared paragraphs, regardless of text
length, and peeling decodes the rest (Eppstein, Goodrich, Uyeda and Varghese, 2011). A paragraph is
a non-blank line with surrounding whitespace trimmed; duplicates count, and order is ignored.

To keep a small edit from invalidating a whole long paragraph, content-defined chunking splits it at
sentence ends and, within long sentences, at hash-based boundaries. Each chunk counts as a paragraph.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.functions.columns import as_column
from tallyhouse.llm import batches
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.workspace import ship_library

DEFAULT_NUM_CELLS = 24
COMPARISON_SCHEMA = """old_fingerprint string, new_fingerprint string, removed array<long>,
    added array<long>, likeness double, cells int"""

_NUM_HASH_TABLES = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("checksum", "<u4"), ("digest", "<u8")])
_SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")
_LONG_SENTENCE_BYTES = 160
_BYTES_PER_CUT = 64
_CUT_CONTEXT_BYTES = 8


class ParagraphDigests(NamedTuple):
    """Paragraph digests, each paired with the row index of its source text."""

    rows: np.ndarray
    values: np.ndarray

    def of_rows(self, selected_rows: np.ndarray) -> ParagraphDigests:
        """Return the digests of the selected rows, reindexing those rows from zero."""
        mask = np.isin(self.rows, selected_rows)
        return ParagraphDigests(
            selected_rows.searchsorted(self.rows[mask]), self.values[mask]
        )


def _chunk_by_content(sentences: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks and the chunk count per sentence. Only long sentences are split."""
    data, offsets = batches.get_bytes_and_offsets(sentences)
    lengths = np.diff(offsets)
    scan_lengths = np.where(
        lengths > _LONG_SENTENCE_BYTES, lengths - _CUT_CONTEXT_BYTES, 0
    )
    starts = batches.concat_ranges(offsets[:-1], scan_lengths)
    contexts = np.ndarray(
        max(len(data) - _CUT_CONTEXT_BYTES, 0), "<u8", data, strides=1
    )[starts]
    cut_points = (
        starts[batches.mix64(contexts) % _BYTES_PER_CUT == 1] + _CUT_CONTEXT_BYTES
    )
    boundaries = np.sort(np.concatenate([offsets, cut_points]))
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return chunks, np.diff(boundaries.searchsorted(offsets))


def digest_paragraphs(texts: pa.Array) -> ParagraphDigests:
    """Compute a 63-bit digest per paragraph, salted with its occurrence number within the text."""
    texts = texts.fill_null("")
    for terminator in _SENTENCE_ENDS:
        texts = pc.replace_substring(texts, terminator, f"{terminator}\n")
    lines = pc.split_pattern(texts, "\n")
    sentences = pc.utf8_trim_whitespace(lines.flatten())
    is_nonempty = pc.greater(pc.binary_length(sentences), 0)
    chunks, chunk_counts = _chunk_by_content(sentences.filter(is_nonempty))
    rows = (
        lines.value_parent_indices().filter(is_nonempty).to_numpy().repeat(chunk_counts)
    )
    hashes = batches.hash_strings(chunks)

    order = hashes.argsort(kind="stable")
    positions = np.arange(len(hashes))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(hashes[order]) != 0) | (np.diff(rows[order]) != 0)
    hashes[order] += (positions - np.maximum.accumulate(positions * is_first)).astype(
        np.uint64
    )
    return ParagraphDigests(rows, batches.mix64(hashes) >> np.uint64(1))


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return batches.mix64(~digests).astype(np.uint32)


@dataclass(frozen=True)
class Sketches:
    """One IBLT per text. Each cell stores a count and the XORs of its digests and checksums."""

    cells: np.ndarray

    @classmethod
    def of(
        cls, digests: ParagraphDigests, n_texts: int, n_cells: int = DEFAULT_NUM_CELLS
    ) -> Sketches:
        if n_cells <= 0 or n_cells % _NUM_HASH_TABLES:
            raise ValueError(
                f"the number of cells must be a positive multiple of {_NUM_HASH_TABLES}"
            )
        sketches = cls(np.zeros((n_texts, n_cells), _CELL_DTYPE))
        sketches._add(digests, np.int32(1))
        return sketches

    @classmethod
    def decode(cls, fingerprints: Iterable[str]) -> Sketches:
        return cls(
            np.stack(
                [
                    np.frombuffer(base64.b64decode(fp), _CELL_DTYPE)
                    for fp in fingerprints
                ]
            )
        )

    def encode(self) -> list[str]:
        return [base64.b64encode(row.tobytes()).decode() for row in self.cells]

    def _add(self, digests: ParagraphDigests, signs: np.ndarray) -> None:
        flat_cells = self.cells.reshape(-1)
        width = self.cells.shape[1] // _NUM_HASH_TABLES
        checksums = _compute_checksums(digests.values)
        for table in range(_NUM_HASH_TABLES):
            buckets = batches.mix64(digests.values + np.uint64(table)) % np.uint64(
                width
            )
            cell_idx = (digests.rows * _NUM_HASH_TABLES + table) * width + buckets.view(
                np.int64
            )
            np.add.at(flat_cells["count"], cell_idx, signs)
            np.bitwise_xor.at(flat_cells["digest"], cell_idx, digests.values)
            np.bitwise_xor.at(flat_cells["checksum"], cell_idx, checksums)

    def difference(
        self, other: Sketches
    ) -> tuple[ParagraphDigests, np.ndarray, np.ndarray]:
        """Decode the row-wise symmetric difference with ``other``, peeling all rows at once.

        Returns the differing digests, their signs (1 if only in ``self``, -1 if only in ``other``)
        and the rows with too many differences to decode. Those rows contribute no digests.
        """
        residual = Sketches(self.cells.copy())
        residual.cells["count"] -= other.cells["count"]
        for field in ("digest", "checksum"):
            residual.cells[field] ^= other.cells[field]
        peeled = []
        while not peeled or len(peeled[-1][0]):
            rows, cell_idx = np.nonzero(np.abs(residual.cells["count"]) == 1)
            candidates = residual.cells[rows, cell_idx]
            pure = np.flatnonzero(
                _compute_checksums(candidates["digest"]) == candidates["checksum"]
            )
            # Deduplicate, since the same digest may appear in several pure cells.
            dedup_keys = candidates["digest"][pure] + rows[pure].view(np.uint64)
            pure = pure[np.unique(dedup_keys, return_index=True)[1]]
            decoded = ParagraphDigests(rows[pure], candidates["digest"][pure])
            signs = candidates["count"][pure]
            residual._add(decoded, -signs)
            peeled.append((*decoded, signs))
        rows, values, signs = map(np.concatenate, zip(*peeled))
        failed = residual.cells["count"].any(axis=1) | residual.cells["digest"].any(
            axis=1
        )
        valid = ~failed[rows]
        return (
            ParagraphDigests(rows[valid], values[valid]),
            signs[valid],
            np.flatnonzero(failed),
        )


def _compare_texts(
    old_texts: pa.Array, new_texts: pa.Array, n_cells: int
) -> batches.Columns:
    """Compute the ``COMPARISON_SCHEMA`` fields, doubling the IBLT size until each diff decodes."""
    n_texts = len(old_texts)
    versions = [*map(digest_paragraphs, (old_texts, new_texts))]
    fingerprints = [
        Sketches.of(digests, n_texts, n_cells).encode() for digests in versions
    ]
    pending_rows, cells_needed, diffs = (
        np.arange(n_texts),
        np.zeros(n_texts, np.int32),
        [],
    )
    while len(pending_rows):
        old, new = (
            Sketches.of(digests.of_rows(pending_rows), len(pending_rows), n_cells)
            for digests in versions
        )
        changed, signs, failed = old.difference(new)
        diffs.append((pending_rows[changed.rows], changed.values.view(np.int64), signs))
        cells_needed[pending_rows] = n_cells
        pending_rows, n_cells = pending_rows[failed], 2 * n_cells
    rows, values, signs = map(np.concatenate, zip(*diffs))
    order = np.lexsort((values, rows))
    idx_by_sign = [order[signs[order] == sign] for sign in (1, -1)]
    n_removed, n_added = sizes = [
        np.bincount(rows[idx], minlength=n_texts) for idx in idx_by_sign
    ]
    n_old = np.bincount(versions[0].rows, minlength=n_texts)
    n_union = n_old + n_added
    similarity = np.divide(
        n_old - n_removed, n_union, out=np.ones(n_texts), where=n_union > 0
    )
    digest_lists = [
        batches.to_list_array(values[idx], lengths)
        for idx, lengths in zip(idx_by_sign, sizes)
    ]
    return [*fingerprints, *digest_lists, similarity, cells_needed]


def fingerprint_documents(
    docs: DataFrame, n_cells: int = DEFAULT_NUM_CELLS
) -> DataFrame:
    """Return ``doc_id`` and a fixed-size ``fingerprint`` for each row, regardless of text length.

    Identical texts have identical fingerprints; null and blank texts get the empty fingerprint. Null
    ids and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> batches.Columns:
        sketches = Sketches.of(digest_paragraphs(batch["text"]), len(batch), n_cells)
        return [batch["doc_id"], sketches.encode()]

    texts = select_keyed_texts(docs).drop("doc")
    return batches.map_batches(
        texts, fingerprint_batch, "doc_id long, fingerprint string"
    )


def compare_versions(
    versions: DataFrame,
    old_col: Column | str,
    new_col: Column | str,
    into: str,
    n_cells: int = DEFAULT_NUM_CELLS,
) -> DataFrame:
    """Add a struct column ``into`` with the diff between the texts in ``old_col`` and ``new_col``.

    The struct holds both fingerprints, the ``removed`` and ``added`` paragraph digests, ``likeness``
    (Jaccard similarity of the paragraphs; 1 if neither text has any) and the number of ``cells``
    needed to decode the diff. Null text is treated as empty. Rows are compared independently and
    none are dropped. An existing column named ``into`` is replaced.
    """
    ship_library(versions.sparkSession)
    schema = batches.arrow_schema(COMPARISON_SCHEMA)

    @arrow_udf(COMPARISON_SCHEMA)
    def compare(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        sizes = sum(
            pc.binary_length(t).fill_null(0).to_numpy() for t in (old_texts, new_texts)
        )
        result_batches = [
            pa.record_batch(
                _compare_texts(old_texts[rows], new_texts[rows], n_cells), schema
            )
            for rows in batches.slices_by_size(sizes)
        ]
        return pa.concat_batches(result_batches).to_struct_array()

    return versions.withColumn(into, compare(as_column(old_col), as_column(new_col)))
