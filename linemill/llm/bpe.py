"""Byte-level BPE column functions. Rows are processed independently, with no shuffle."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, udf

from linemill.llm.arrays import slices_by_weight, struct_array
from linemill.llm.prefix_bpe import Vocabulary
from linemill.llm.tasks import CHUNK_BYTES, ship_library, make_text_udf


class ByteBpe:
    """A byte-level BPE tokenizer using the ranks in a `.tiktoken` file, without special tokens.

    The file is read once and broadcast, so executors need no local copy. Null texts and null
    token ID arrays are treated as empty.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        ship_library(spark)
        self._spark = spark
        self._ranks = spark.sparkContext.broadcast(
            _RankFile(Path(rank_file).read_bytes())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token IDs."""
        ranks = self._ranks

        def encode(texts: pa.Array) -> pa.Array:
            return ranks.value.vocabulary.encode_all(texts)

        return make_text_udf(self._spark, encode, "array<int>")(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token IDs to bytes. An unknown ID fails the job."""
        ranks = self._ranks

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                lengths = id_lists.value_lengths().fill_null(0).to_numpy()
                for row_slice in slices_by_weight(lengths, CHUNK_BYTES):
                    yield ranks.value.vocabulary.decode_all(id_lists[row_slice])

        return arrow_udf(decode, "binary")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of `ids` and `decoded` bytes."""
        ranks = self._ranks

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            vocabulary = ranks.value.vocabulary
            token_ids = vocabulary.encode_all(texts)
            return struct_array(ids=token_ids, decoded=vocabulary.decode_all(token_ids))

        return make_text_udf(
            self._spark, encode_and_decode, "struct<ids: array<int>, decoded: binary>"
        )(text)

    def splice(
        self, token_ids: Column | str, start: Column, end: Column, replacement: Column
    ) -> Column:
        """Return the token IDs after replacing characters `start:end` (zero-based) of the text.

        Only words near the edit are re-encoded, but the result matches a full re-encoding. A null
        position or one past the end means the end of the text, so this can also append.
        """
        ranks = self._ranks

        def splice(
            old_ids: list[int] | None,
            start: int | None,
            end: int | None,
            new_text: str | None,
        ):
            start, end = (
                2**31 if offset is None else max(offset, 0) for offset in (start, end)
            )
            return ranks.value.vocabulary.splice(
                old_ids or [], start, end, new_text or ""
            )

        return udf(splice, "array<int>", useArrow=True)(
            token_ids, start, end, replacement
        )


class _RankFile:
    """A rank file broadcast as raw bytes. Each worker process builds the lookup tables once."""

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.content)
