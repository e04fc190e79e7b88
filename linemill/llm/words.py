"""Tokenize a batch of texts into flat word arrays and compute 64-bit n-gram hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from linemill.llm.arrays import (
    as_list,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    ranges,
)

# The two sets of word separator bytes. Non-ASCII characters are never separators.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

LOWER_CASE = bytes(range(256)).lower()
# An odd multiplier without regular bit patterns: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words:
    """The words in a batch of texts, ASCII-lowercased and indexed across the whole batch.

    Word `i` is `vocabulary[codes[i]]`. Text `t` has `counts[t]` words, starting at `offsets[t]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, self._text_offsets = flatten_bytes(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[self._text_offsets] = False
        self._starts = np.flatnonzero(in_word > continues_word[:-1])
        self._ends = np.flatnonzero(in_word > continues_word[1:]) + 1

        self._data, self._separators = data, separators
        self.offsets = np.searchsorted(self._starts, self._text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def vocabulary(self) -> pa.Array:
        """The distinct words in the batch."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        word_bytes = self._data.translate(LOWER_CASE, self._separators)
        return binary_array(
            word_bytes, lengths_to_offsets(self._ends - self._starts)
        ).dictionary_encode()

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.counts)

    def start_bytes(self, word_indices: np.ndarray) -> np.ndarray:
        """Return each given word's start offset within its text, in UTF-8 bytes."""
        return (
            self._starts[word_indices] - self._text_offsets[self.text_of[word_indices]]
        ).astype(np.int32)

    def end_bytes(self, word_indices: np.ndarray) -> np.ndarray:
        """Return each given word's exclusive end offset within its text, in UTF-8 bytes."""
        return (
            self._ends[word_indices] - self._text_offsets[self.text_of[word_indices]]
        ).astype(np.int32)

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that fits within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word, truncated at its text's end."""
        prefix_sums, inverse_powers = self._polynomial
        return mix_hash(
            (prefix_sums[self.run_stops(length)] - prefix_sums[:-1]) * inverse_powers
        )

    def run_stops(self, length: int) -> np.ndarray:
        """Return the exclusive end index of the n-gram at each word, capped at its text's end."""
        text_ends = np.repeat(self.offsets[1:], self.counts)
        return np.minimum(
            np.arange(length, len(self.codes) + length), text_ends, out=text_ends
        )

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """The hash of each distinct word, deterministic across processes."""
        hashes = map(xxhash.xxh3_64_intdigest, as_list(self.vocabulary))
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """The prefix sums and inverse powers for a polynomial rolling hash over the word hashes."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.codes), base, np.uint64))
            for base in (HASH_MULTIPLIER, pow(HASH_MULTIPLIER, -1, 2**64))
        )
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self.vocabulary_hashes[self.codes] * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seed-dependent pseudo-random permutation to unsigned 64-bit integers."""
    values = values + np.uint64(seed * HASH_MULTIPLIER % 2**64)
    values ^= values >> np.uint64(32)
    values *= np.uint64(HASH_MULTIPLIER)
    values ^= values >> np.uint64(29)
    return values
