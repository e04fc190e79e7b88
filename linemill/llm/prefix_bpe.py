"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is a valid
encoding of its own bytes (Berglund and van der Merwe, 2023). Each prefix of a byte string therefore
has exactly one valid last token: the one compatible with the last token of the preceding prefix.
Storing those tokens gives linear-time encoding, and appending bytes never invalidates an entry.
"""

import base64
from array import array
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import regex

from linemill.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from linemill.llm.pieces import SPLIT_PATTERN, PieceCache, safe_split_mask

PAIR_CACHE_SIZE = 1 << 19


class Vocabulary:
    """A BPE vocabulary loaded from a rank file with one base64 token and its rank (id) per line."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        # Sentinel id used as the last token of the empty prefix.
        self.start = max(self.ranks.values()) + 1
        self.tokens: list[bytes | None] = [None] * self.start + [b""]
        self.endings = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.longest = max(map(len, self.ranks))

        self._token_bytes = pa.array(self.tokens[:-1], pa.large_binary())
        self._pairs: dict[int, bool] = {}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._memory = PieceCache()

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids. Pre-tokenized pieces found in the vocabulary skip BPE."""
        ids = []
        for piece in map(str.encode, self._split(text)):
            token_id = self.ranks.get(piece)
            ids += PrefixTable(self, piece).ids() if token_id is None else [token_id]
        return ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, treating nulls as empty strings."""
        return self._memory.encode(texts, self._encode_pieces)

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes. Null lists are treated as empty; unknown ids raise."""
        tokens = self._token_bytes.take(id_lists.flatten())
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return binary_array(data, offsets[list_offsets]).cast(pa.binary())

    def splice(
        self, ids: Sequence[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the token ids after replacing characters `start:end` of the decoded text.

        Only the words affected by the edit are re-encoded.
        """
        tokens = [self.tokens[rank] for rank in ids]
        data = b"".join(tokens)
        text = data.decode()
        start, end = (len(text[:index].encode()) for index in (start, max(start, end)))
        split_points = np.flatnonzero(safe_split_mask(data))
        # A split point remains safe if the characters on both sides are unchanged.
        span_start = split_points[split_points < start].max(initial=0)
        span_end = split_points[split_points > end].min(initial=len(data))
        edited = (
            data[span_start:start].decode() + replacement + data[end:span_end].decode()
        )
        first, last = np.searchsorted(
            lengths_to_offsets(list(map(len, tokens))), [span_start, span_end]
        )
        return [*ids[:first], *self.encode(edited), *ids[last:]]

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as that same pair."""
        key = left * self.start + right
        is_valid = self._pairs.get(key)
        if is_valid is None:
            if len(self._pairs) >= PAIR_CACHE_SIZE:
                self._pairs.clear()
            pair = [token for token in (self.tokens[left], self.tokens[right]) if token]
            is_valid = self._pairs[key] = self._merge(b"".join(pair)) == pair
        return is_valid

    def _merge(self, data: bytes) -> list[bytes]:
        parts = [data[index : index + 1] for index in range(len(data))]

        def get_pair_rank(index: int) -> int:
            return self.ranks.get(parts[index] + parts[index + 1], self.start)

        ranks = list(map(get_pair_rank, range(len(parts) - 1)))
        while (min_rank := min(ranks, default=self.start)) < self.start:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            for neighbor in range(max(index - 1, 0), min(index + 1, len(ranks))):
                ranks[neighbor] = get_pair_rank(neighbor)
        return parts

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        return [array("i", self.encode(piece.decode())).tobytes() for piece in pieces]


class PrefixTable:
    """Incremental BPE table for a byte string: `last[n]` is the last token of `data[:n]`."""

    __slots__ = ("vocabulary", "data", "last")

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = bytearray()
        self.last = [vocabulary.start]
        self.append(data)

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first `length` bytes, or for all bytes by default."""
        ids, tokens = [], self.vocabulary.tokens
        length = len(self.data) if length is None else length
        while length:
            ids.append(token := self.last[length])
            length -= len(tokens[token])
        return ids[::-1]

    def append(self, data: bytes) -> None:
        """Append bytes. The cost depends only on the number of bytes appended."""
        self.data += data
        for _ in self._fill():
            pass

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replace bytes `start:end` and return the number of recomputed entries.

        An entry depends only on preceding entries within the maximum token length. Once that many
        consecutive entries match the old table, the remainder can be reused.
        """
        old_last = self.last
        shift = len(data) - (end - start)
        self.data[start:end], self.last = data, old_last[: start + 1]
        num_unchanged, length = 0, start
        for length in self._fill():
            is_unchanged = (
                length > end + shift and self.last[length] == old_last[length - shift]
            )
            num_unchanged = num_unchanged + 1 if is_unchanged else 0
            if num_unchanged == self.vocabulary.longest:
                self.last += old_last[length - shift + 1 :]
                break
        return length - start

    def _fill(self) -> Iterator[int]:
        """Compute the missing entries in order, yielding the length of each prefix."""
        vocabulary, last = self.vocabulary, self.last
        length = len(last)
        offset = max(0, length - vocabulary.longest)
        for end, (token, size) in vocabulary.endings.iter(
            self.data[offset:].decode("latin-1")
        ):
            if offset + end + 1 == length and vocabulary.may_follow(
                last[length - size], token
            ):
                last.append(token)
                yield length
                length += 1
