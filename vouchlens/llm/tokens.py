"""Bulk tokenization using a Hugging Face `tokenizers` definition file."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from vouchlens.llm import hashing
from vouchlens.llm.hashing import RaggedArray

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Number of strings per tokenizer call.
_ENCODE_BATCH_SIZE = 256

# Concatenate up to this many words into one sequence to amortize the tokenizer's per-string overhead.
_WORDS_PER_SEQUENCE = 64


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level BPE in `TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class BulkTokenizer:
    """Tokenizer that matches `encode(text, add_special_tokens=False)` but encodes each distinct word only once.

    A byte-level tokenizer always starts a new token at a space followed by a non-whitespace character, so texts can
    safely be split there. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._cuts_at_spaces = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and tokenizer.normalizer is None
            and not any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens
            )
        )
        self._token_bytes = _token_bytes(tokenizer) if self._cuts_at_spaces else None

    def encode(self, batches: Sequence[pa.Array]) -> Iterator[RaggedArray]:
        """Yield the token ids for each batch of non-null texts. Words are deduplicated across all batches in a call."""
        split_batches = [self._words(texts) for texts in batches]
        encoded = (
            pa.chunked_array([words for words, _ in split_batches], pa.string())
            .dictionary_encode()
            .combine_chunks()
        )
        word_tokens = self._encode_words(encoded.dictionary)
        word_indices = encoded.indices.to_numpy()
        token_counts, offset = word_tokens.sizes, 0
        for words, text_bounds in split_batches:
            indices = word_indices[offset : offset + len(words)]
            offset += len(words)
            ids = word_tokens.values[
                hashing.concat_ranges(
                    word_tokens.bounds[indices], token_counts[indices]
                )
            ]
            yield RaggedArray(
                ids, hashing.sizes_to_bounds(token_counts[indices])[text_bounds]
            )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable words, and return them with the index of each text's first word."""
        data, bounds = hashing.text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        if self._cuts_at_spaces:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[
                spaces[
                    ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
                    & ~is_boundary[spaces + 1]
                ]
            ] = True
        offsets = np.flatnonzero(is_boundary)
        return _build_string_array(data, offsets), np.searchsorted(offsets, bounds)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word, concatenating words into longer sequences where possible.

        Words are only joined where `_words` would split them again. Token byte lengths map the ids back to words.
        """
        if self._token_bytes is None or not len(words):
            return self._encode_each(words)
        data, bounds = hashing.text_bytes(words)
        second_bytes = data[np.minimum(bounds[:-1] + 1, bounds[1:] - 1)]
        is_joined = (data[bounds[:-1]] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
            second_bytes
        ]
        is_joined[::_WORDS_PER_SEQUENCE] = False
        ids = self._encode_each(
            _build_string_array(data, bounds[np.append(~is_joined, True)])
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(hashing.sizes_to_bounds(self._token_bytes[ids]), bounds),
        )

    def _encode_each(self, strings: pa.Array) -> RaggedArray:
        values, sizes = [np.zeros(0, "<u4")], []
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            values.append(np.fromiter(chain.from_iterable(ids), "<u4"))
            sizes += map(len, ids)
        return RaggedArray(np.concatenate(values), hashing.sizes_to_bounds(sizes))


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each byte-level token by id, or None if tokens may not reproduce the input exactly."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_lossless = (
        isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and not tokenizer.pre_tokenizer.add_prefix_space
        and all(byte in vocabulary for byte in pre_tokenizers.ByteLevel.alphabet())
        and all(
            token.content.isascii()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not is_lossless:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes
