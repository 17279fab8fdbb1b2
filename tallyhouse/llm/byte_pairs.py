"""Token ids of a byte-level BPE tokenizer, computed once per distinct word of a batch."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tallyhouse.llm import batches

# Split pattern of the byte-level pre-tokenizer. The group is matched without backtracking.
_PRETOKENIZER_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# A space followed by Latin or Cyrillic text with no trailing whitespace. Regex engines agree on
# these characters regardless of Unicode version, and such words don't merge when concatenated.
_SIMPLE_WORD_PATTERN = r"^ [\n -~¡-ɏЀ-џ]*[!-~¡-ɏЀ-џ]$"
# Limit word length because tiktoken's merge step takes quadratic time.
_MAX_SIMPLE_WORD_BYTES = 256
# Lookup table of the bytes that can end a UTF-8 whitespace character.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def _build_char_to_byte_map() -> dict[int, int]:
    """Map the vocabulary's placeholder characters (from U+0100) back to unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(unprintable)}


def _validate_byte_level_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves the text as it is"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError(
            "the tokenizer must number its tokens in the order of its merges"
        )


def split_before_whitespace(texts: pa.Array) -> batches.EncodedWords:
    """Split texts into words, keeping leading whitespace so that the split is lossless."""
    data, offsets = batches.get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary[spaces] = ~_IS_WHITESPACE_END_BYTE[data[spaces - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *buffers
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(boundaries, offsets))
    rows = np.arange(len(texts)).repeat(counts)
    return batches.EncodedWords(
        words.dictionary, words.indices.to_numpy(), rows, counts
    )


class BytePairEncoder:
    """Encode text using a ``tokenizers`` definition, without adding special tokens.

    No token spans a word and the following space, so texts are split there and each distinct word
    is encoded once. Simple words use ``tiktoken``, which is several times faster on the same
    vocabulary; all other words fall back to ``tokenizers``.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _validate_byte_level_tokenizer(config)
        self._tokenizer = Tokenizer.from_str(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        char_to_byte = _build_char_to_byte_map()
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self._added
        }
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        data, offsets = batches.get_bytes_and_offsets(words)
        ids = self._merger.encode_to_numpy(data.tobytes().decode())
        boundaries = np.searchsorted(
            batches.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return batches.to_list_array(ids, np.diff(boundaries))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN)
        is_simple = pc.and_(
            is_simple, pc.less(pc.binary_length(words), _MAX_SIMPLE_WORD_BYTES)
        )
        for token in self._added:
            is_simple = pc.and_not(is_simple, pc.match_substring(words, token))
        fallback_ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.filter(pc.invert(is_simple)).to_pylist()
        ]
        id_arrays = [
            pa.array(fallback_ids, pa.list_(pa.uint32())),
            self._encode_plain(words.filter(is_simple)),
        ]
        original_indices = is_simple.to_numpy(zero_copy_only=False).argsort(
            kind="stable"
        )
        return pa.concat_arrays(id_arrays).take(original_indices.argsort(kind="stable"))

    def encode(self, words: batches.EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets for words from :func:`split_before_whitespace`."""
        ids = self._encode_words(words.spellings).take(words.codes)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[batches.lengths_to_offsets(words.counts)],
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> BytePairEncoder:
    """Return the encoder for a tokenizer definition, cached per process."""
    return BytePairEncoder(definition)
