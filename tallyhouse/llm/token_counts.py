"""Token counts for documents under a unigram model, computed per batch instead of per document.

A unigram tokenizer (Kudo, 2018) splits each pre-token into the pieces with the highest total log
probability. The best score of a prefix doesn't depend on what follows it, so the distinct
pre-tokens of a batch are inserted into a trie and each node is scored once. Each pre-token's
terminal node stores its token count, and these are summed per document. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tallyhouse.llm import batches
from tallyhouse.llm.documents import select_keyed_texts, get_tokenizer_path

WORD_START = "▁"
# Log-probability penalty for an unknown character, relative to the rarest piece (as SentencePiece).
UNKNOWN_PENALTY = 10.0

_TRIE_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer's vocabulary and log probabilities.

    ``endings`` maps each piece to its log probability, and every other suffix of a piece to minus
    infinity. This lets a backward search from the end of a prefix stop once no piece can match.
    """

    endings: dict[str, float]
    unknown_score: float

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> UnigramModel:
        suffixes = {
            piece[start:]: -math.inf
            for piece in pieces
            for start in range(1, len(piece))
        }
        return cls(suffixes | dict(pieces), min(pieces.values()) - UNKNOWN_PENALTY)

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file, which is read on the driver.

        BPE models store ranks instead of probabilities, so these are derived using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(
            model_file=path or get_tokenizer_path("piece_bpe_32k.model")
        )
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * normalizer)
                for rank, piece in enumerate(scores, 1)
            }
        return cls.of(scores)

    def walk_trie(self, pretokens: Iterable[str]) -> Iterator[tuple[int, float]]:
        """Yield the token count and score at the terminal node of each pre-token.

        Sorted input traverses the trie depth first, so only the nodes on the path from the root
        are kept in memory. Ties are broken in favor of the longer last piece.
        """
        lookup, neg_inf = self.endings.get, -math.inf
        path, scores, counts = "", [0.0], [0]
        for pretoken in pretokens:
            prefix_len = 0
            for prev_char, char in zip(path, pretoken):
                if prev_char != char:
                    break
                prefix_len += 1
            del scores[prefix_len + 1 :], counts[prefix_len + 1 :]
            for pos in range(prefix_len, len(pretoken)):
                score = lookup(pretoken[pos], neg_inf)
                n_tokens = 1
                if score == neg_inf:
                    score = self.unknown_score
                    n_tokens = len(pretoken[pos].encode())
                best_score = scores[pos] + score
                best_count = counts[pos] + n_tokens
                start, end = pos - 1, pos + 1
                while start >= 0 and (score := lookup(pretoken[start:end])) is not None:
                    if scores[start] + score >= best_score:
                        best_score = scores[start] + score
                        best_count = counts[start] + 1
                    start -= 1
                scores.append(best_score)
                counts.append(best_count)
            path = pretoken
            yield counts[-1], scores[-1]


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each input row.

    Pre-tokens are split on ASCII whitespace, prefixed with the word-start marker, and may have any
    length. An out-of-vocabulary character counts as one token per UTF-8 byte. Null and blank texts
    count as 0. Null ids and duplicate rows pass through, other columns are ignored, and empty input
    returns no rows. Only the vocabulary is broadcast.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_batch(batch: pa.RecordBatch) -> batches.Columns:
        words = batches.EncodedWords.of(batch["text"])
        order = pc.sort_indices(words.spellings).to_numpy()
        sorted_words = batches.as_bytes(words.spellings.take(order))
        results = broadcast_model.value.walk_trie(
            WORD_START + word.decode() for word in sorted_words
        )
        word_stats = np.empty((len(order), 2))
        word_stats[order] = np.fromiter(results, np.dtype((float, 2)), len(order))
        token_counts, scores = (words.total_per_text(column) for column in word_stats.T)
        return [
            batch["doc_id"],
            words.counts,
            token_counts.astype(np.int64),
            scores.astype(float),
        ]

    schema = "doc_id long, n_pretokens long, n_tokens long, log_probability double"
    return batches.map_batches(
        select_keyed_texts(docs).drop("doc"), count_batch, schema, _TRIE_BATCH_BYTES
    )
