"""Store a corpus as compressed token ids with random access to individual documents.

A dataset is a folder with data files in `shards/` and a Parquet table `manifest/` that lists them.
Each task attempt writes uniquely named files, and only those from successful attempts reach the
manifest. Lost executors and speculative tasks can therefore leave orphan files, but cannot corrupt
the dataset. Executors access the folder through `pyarrow.fs`: a mounted path, HDFS, S3 or GCS.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from linemill.llm import arrays
from linemill.llm.pieces import ID_TYPE, PieceCache, safe_split_mask
from linemill.llm.seekable import FrameReader, FrameWriter
from linemill.llm.tables import stage
from linemill.llm.tasks import CHUNK_BYTES, Batches, rebatch_by_text_size, map_batches
from linemill.operators.ordering import with_running_totals
from linemill.operators.rows import get_shuffle_partitions
from linemill.storage import files

MAX_FILE_BYTES = 256 << 20
MAX_DOCUMENTS_PER_FILE = 1 << 20
COMPRESSION_LEVEL = 1
BYTES_PER_CALL = 1 << 13


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Tokenize each text, append `end_id`, and write the documents in ascending `doc_id` order.

    `tokenizer_file` is a `tokenizers` JSON file. Special tokens are neither added nor recognized
    in the text. Null text is treated as empty. Rows are not deduplicated; null ids sort first, and
    ties are broken by a hash of the text. `folder` must not already exist.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be between 0 and 2**31 - 1")
    spark = docs_df.sparkSession
    files.require_absent(spark, folder)
    shards_uri = _shard_folder(spark, folder)
    broadcast_encoder = spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def encode_documents(batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in rebatch_by_text_size(batches, "text"):
            id_lists = broadcast_encoder.value.encode(batch["text"])
            end_offsets = id_lists.offsets.to_numpy()[1:]
            ids = np.insert(id_lists.values.to_numpy(), end_offsets, end_id)
            ids_per_doc = np.split(
                ids, end_offsets[:-1] + np.arange(1, len(end_offsets))
            )
            yield from zip(batch["doc_id"].to_pylist(), ids_per_doc)

    def write_partition(batches: Batches) -> Batches:
        file_system, root = FileSystem.from_uri(shards_uri)
        partition_id = TaskContext.get().partitionId()
        documents = encode_documents(batches)
        for file_index, first_doc in enumerate(documents):
            file_system.create_dir(root)
            file_name = (
                f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
            )
            id_type = (
                "<u2"
                if max(broadcast_encoder.value.largest_id, end_id) < 2**16
                else "<u4"
            )
            with file_system.open_output_stream(
                f"{root}/{file_name}", None, CHUNK_BYTES
            ) as stream:
                writer = FrameWriter(stream, id_type, COMPRESSION_LEVEL)
                for last_doc in chain([first_doc], documents):
                    writer.add(*last_doc)
                    if (
                        writer.size >= file_bytes
                        or writer.documents == MAX_DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            metadata = {
                "task": partition_id,
                "number": file_index,
                "first_id": first_doc[0],
                "last_id": last_doc[0],
            }
            metadata |= {"documents": writer.documents, "tokens": writer.tokens}
            columns = {
                key: pa.array([value], pa.int64()) for key, value in metadata.items()
            }
            yield pa.record_batch({"file": [file_name], **columns})

    texts_df = docs_df.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    schema = "file string, task long, number long, first_id long, last_id long"
    shards_df = stage(
        map_batches(
            sorted_df, write_partition, f"{schema}, documents long, tokens long"
        )
    ).df
    offsets_df = with_running_totals(
        shards_df, [], ["task", "number"], end=col("tokens"), place=lit(1)
    )
    manifest_df = offsets_df.withColumn("start", col("end") - col("tokens"))
    manifest_df.drop("task", "number", "end").write.parquet(f"{folder}/manifest")


def read_tokens(
    spark: SparkSession,
    folder: str,
    doc_ids: Iterable[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for all documents, or only those in `doc_ids`.

    `start` is the document's global token offset. `ids` is an array, or the raw bytes of
    little-endian 32-bit integers if `packed` is set. Only the requested frames are fetched and
    decompressed, and a checksum mismatch fails the job. Unknown document ids are ignored.
    """
    shards_uri = _shard_folder(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Batches) -> Batches:
        file_system, root = FileSystem.from_uri(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                    yield from _read_document_batches(
                        FrameReader(file), entry["start"], requested_ids, packed
                    )

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    repartitioned_df = manifest_df.repartitionById(
        get_shuffle_partitions(manifest_df), col("place").cast("int")
    )
    id_type = "binary" if packed else "array<int>"
    return map_batches(
        repartitioned_df,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {id_type}",
    )


class Encoder:
    """Wrapper for a `tokenizers` tokenizer, serialized as JSON and built once per process."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_pieces = _is_standard_byte_level_bpe(json.loads(tokenizer_json))
        self._memory = PieceCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Null is treated as empty."""
        if self._by_pieces:
            return self._memory.encode(texts, self._encode_pieces)
        id_lists = [self._ids(text or "") for text in arrays.as_list(texts)]
        return pa.array(id_lists, pa.list_(pa.int32()))

    @property
    def largest_id(self) -> int:
        return len(self._token_sizes) - 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Token lengths indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces, batching those joined at safe split points to amortize call overhead."""
        data = b"".join(pieces)
        offsets = arrays.lengths_to_offsets(list(map(len, pieces)))
        is_batch_start = ~safe_split_mask(data)[offsets]
        is_batch_start[1:] |= np.diff(offsets // BYTES_PER_CALL) > 0
        batch_ranges = pairwise(offsets[is_batch_start].tolist())
        id_batches = [
            self._ids(data[start:end].decode()) for start, end in batch_ranges
        ]
        ids = np.concatenate([np.empty(0, ID_TYPE), *id_batches])
        token_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_sizes[ids]), offsets
        )
        return arrays.as_list(
            arrays.binary_array(ids.tobytes(), token_offsets * ID_TYPE.itemsize)
        )


def _is_standard_byte_level_bpe(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE with the standard pre-tokenizer regex."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    nonstandard_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(map(model.get, nonstandard_options))
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _shard_folder(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3[an]:", "s3:", files.qualify_path(spark, f"{folder}/shards"))


def _may_contain_ids(entry: dict, requested_ids: np.ndarray) -> bool:
    """Check whether any requested id falls within the file's id range.

    Nulls sort first, so a null `first_id` means the range has no lower bound.
    """
    if entry["last_id"] is None:
        return False
    start_index = (
        0
        if entry["first_id"] is None
        else np.searchsorted(requested_ids, entry["first_id"])
    )
    return start_index < np.searchsorted(requested_ids, entry["last_id"], "right")


def _read_document_batches(
    reader: FrameReader,
    base_offset: int,
    requested_ids: np.ndarray | None,
    packed: bool,
) -> Batches:
    doc_starts = base_offset + arrays.lengths_to_offsets(reader.counts)
    frames = np.arange(len(reader.counts))
    if requested_ids is not None:
        frames = np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(requested_ids)))
    for chunk in arrays.slices_by_weight(reader.counts[frames], CHUNK_BYTES):
        chunk_frames = frames[chunk]
        ids = np.concatenate(list(reader.read(chunk_frames))).astype(ID_TYPE)
        offsets = arrays.lengths_to_offsets(reader.counts[chunk_frames])
        if packed:
            ids_column = arrays.binary_array(ids.data, offsets * ID_TYPE.itemsize).cast(
                pa.binary()
            )
        else:
            ids_column = arrays.list_array(ids, offsets)
        columns = [
            reader.doc_ids.take(chunk_frames),
            doc_starts[chunk_frames],
            reader.counts[chunk_frames],
            ids_column,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
