"""Token files in Zstandard's public seekable format.

    frame of document 0 | frame of document 1 | ... | directory | seek table

Each document frame stores token ids as little-endian unsigned integers. The directory is a
skippable frame containing an Arrow stream of document ids. The seek table, also skippable, records
each frame's compressed size, uncompressed size and checksum. Any Zstandard tool can decompress a
file to the raw token ids.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from linemill.llm.arrays import lengths_to_offsets, slices_by_weight, run_offsets

# Magic numbers and layouts defined by the Zstandard format specifications.
DIRECTORY_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")

READ_BYTES = 4 << 20


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or corrupt."""


class FrameWriter:
    """Writes documents to a binary stream. Call `finish` to finalize the file."""

    def __init__(self, stream, id_type: str, level: int):
        self.documents = self.tokens = self.size = 0
        self._stream = stream
        self._id_type = np.dtype(id_type)
        self._compressor = zstandard.ZstdCompressor(level)
        self._doc_ids: list[int | None] = []
        self._entries = bytearray()

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        uncompressed = ids.astype(self._id_type).tobytes()
        self._write(self._compressor.compress(uncompressed), uncompressed)
        self._doc_ids.append(doc_id)
        self.documents += 1
        self.tokens += len(ids)

    def finish(self) -> None:
        """Write the directory and the seek table."""
        schema = pa.schema({"doc_id": pa.int64()}, {"id_type": self._id_type.str})
        directory = pa.BufferOutputStream()
        with pa.ipc.new_stream(directory, schema) as writer:
            writer.write(pa.record_batch([self._doc_ids], schema=schema))
        self._write(
            _build_skippable_frame(DIRECTORY_MAGIC, directory.getvalue().to_pybytes()),
            b"",
        )
        footer = FOOTER.pack(self.documents + 1, HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += ENTRY.pack(
            len(frame), len(uncompressed), _checksum(uncompressed)
        )
        self.size += len(frame)


class FrameReader:
    """Random-access document reader. Loads `doc_ids` and token `counts` from the file trailer."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() - FOOTER.size
        if footer_start < 0:
            raise CorruptFileError("the file is too short for a seek table")
        num_frames, flags, magic = FOOTER.unpack(
            file.read_at(FOOTER.size, footer_start)
        )
        table_start = footer_start - num_frames * ENTRY.size
        if (magic, flags) != (
            SEEKABLE_MAGIC,
            HAS_CHECKSUMS,
        ) or not 0 < table_start < footer_start:
            raise CorruptFileError("the file does not end in a seek table")
        table = np.frombuffer(file.read_at(num_frames * ENTRY.size, table_start), "<u4")
        self._sizes, uncompressed_sizes, self._checksums = (
            table.reshape(-1, 3).astype(np.int64).T
        )
        self._offsets = lengths_to_offsets(self._sizes)
        if self._offsets[-1] + SKIPPABLE_HEADER.size != table_start:
            raise CorruptFileError("the seek table does not match the size of the file")

        last_frame = self._bytes(num_frames - 1, num_frames)
        directory = pa.ipc.open_stream(last_frame[SKIPPABLE_HEADER.size :]).read_all()
        self.doc_ids: pa.Array = directory["doc_id"].combine_chunks()
        self._id_type = np.dtype(directory.schema.metadata[b"id_type"].decode())
        self.counts: np.ndarray = uncompressed_sizes[:-1] // self._id_type.itemsize
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, frames: np.ndarray) -> Iterator[np.ndarray]:
        """Yield token ids from only the requested frames, coalescing reads of adjacent frames."""
        range_offsets = run_offsets(frames - np.arange(len(frames)))
        for frame_range in np.split(frames, range_offsets[1:-1]):
            for chunk_slice in slices_by_weight(self._sizes[frame_range], READ_BYTES):
                chunk_frames = frame_range[chunk_slice]
                data = memoryview(self._bytes(chunk_frames[0], chunk_frames[-1] + 1))
                for frame, size in zip(
                    chunk_frames.tolist(), self._sizes[chunk_frames].tolist()
                ):
                    yield self._unpack(frame, data[:size])
                    data = data[size:]

    def _bytes(self, start_frame: int, stop_frame: int) -> bytes:
        start = int(self._offsets[start_frame])
        return self._file.read_at(int(self._offsets[stop_frame]) - start, start)

    def _unpack(self, frame: int, data: memoryview) -> np.ndarray:
        try:
            uncompressed = self._decompressor.decompress(data)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame} cannot be decompressed") from error
        if _checksum(uncompressed) != self._checksums[frame]:
            raise CorruptFileError(f"frame {frame} does not match its checksum")
        return np.frombuffer(uncompressed, self._id_type)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(uncompressed: bytes) -> int:
    return xxhash.xxh64_intdigest(uncompressed) & 0xFFFFFFFF
