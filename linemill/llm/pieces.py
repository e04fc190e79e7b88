"""Cache token ids so that each distinct word is tokenized once.

Byte-level tokenizers pre-tokenize text with `SPLIT_PATTERN`. No match extends from a
non-whitespace character into the whitespace after it, so text can be split at those boundaries
into *pieces* whose token ids are context-independent. Most pieces in a corpus are repeats.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from linemill.llm.arrays import as_list, binary_array, flatten_bytes, list_array

# The pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace: 0xC2 for two-byte sequences, the rest for three-byte.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

ID_TYPE = np.dtype("<i4")
MAX_CACHE_BYTES = 64 << 20
ENTRY_OVERHEAD = 150

# Returns each piece's token ids, packed as `ID_TYPE` bytes.
PieceEncoder = Callable[[list[bytes]], list[bytes]]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory, name))


def safe_split_mask(data: bytes) -> np.ndarray:
    """Flag the offsets, from 0 to `len(data)`, where ASCII whitespace follows non-whitespace."""
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    mask = np.zeros(len(data) + 1, bool)
    np.greater(is_whitespace[1:], is_whitespace[:-1], out=mask[1:-1])
    mask[2:-1] &= byte_values[:-2] != WHITESPACE_LEAD_BYTES[0]
    mask[3:-1] &= (byte_values[:-3] < WHITESPACE_LEAD_BYTES[1]) | (
        byte_values[:-3] > WHITESPACE_LEAD_BYTES[-1]
    )
    return mask


class PieceCache:
    """Caches token ids per piece, up to `MAX_CACHE_BYTES`.

    There is no eviction: frequent pieces appear early, before the cache fills up.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}
        self._room = MAX_CACHE_BYTES

    def encode(self, texts: pa.Array, encode_pieces: PieceEncoder) -> pa.Array:
        """Return the list of token ids for each text. A null text yields an empty list."""
        data, text_offsets = flatten_bytes(texts)
        split_mask = safe_split_mask(data)
        split_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        encoded = self._look_up(as_list(pieces.dictionary), encode_pieces)
        ids, id_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        list_offsets = (
            id_offsets[np.searchsorted(piece_offsets, text_offsets)] // ID_TYPE.itemsize
        )
        return list_array(np.frombuffer(ids, ID_TYPE), list_offsets)

    def _look_up(self, pieces: list[bytes], encode_pieces: PieceEncoder) -> list[bytes]:
        encoded = list(map(self._known.get, pieces))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        uncached_pieces = [pieces[index] for index in miss_indices]
        for index, piece, ids in zip(
            miss_indices, uncached_pieces, encode_pieces(uncached_pieces)
        ):
            encoded[index] = ids
            if self._room > 0:
                self._known[piece] = ids
                self._room -= ENTRY_OVERHEAD + len(piece) + len(ids)
        return encoded
