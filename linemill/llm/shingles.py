"""Word shingle sets, ordered by estimated corpus frequency with the rarest shingles first."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from linemill.llm.arrays import lengths_to_offsets, ranges, sorted_distinct
from linemill.llm.tasks import Batches, rebatch_by_text_size, map_batches
from linemill.llm.words import Words

# Number of hash counters for words, and likewise for shingles. Each is broadcast as one byte.
NUM_COUNTERS = 1 << 21
COUNTERS_PER_SLICE = 1 << 16
# A token stores the shingle's rank in its top byte. Ranks for frequent shingles start here.
FREQUENT_RANK = 88
MAX_RANK = 127


def find_shingle_starts(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's starting word index and each text's offset into the shingles.

    A non-empty text with fewer than `width` words counts as a single shingle.
    """
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return ranges(words.offsets[:-1], counts), lengths_to_offsets(counts)


def build_shingle_sets(
    texts: pa.Array, width: int, order: "ShingleOrder | None" = None
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted tokens (optional rank plus a 56-bit hash)."""
    words = Words(texts)
    starts, offsets = find_shingle_starts(words, width)
    hashes = words.run_hashes(width)
    tokens = (hashes >> np.uint64(8)).view(np.int64)
    if order:
        tokens |= order.ranks(words, hashes, width) << 56
    return [
        sorted_distinct(text_tokens)
        for text_tokens in np.split(tokens[starts], offsets[1:-1])
    ]


@dataclass(frozen=True)
class ShingleOrder:
    """A frequency ordering estimated from hash counters over all words and shingles in a corpus.

    Shingles with counts well above the hash collision noise are ranked by count. All others sort
    before them, ranked by word frequency. The ordering never affects a join's result; a good one
    only reduces the number of candidate pairs.
    """

    word_ranks: np.ndarray
    shingle_ranks: np.ndarray

    @staticmethod
    def fit(
        docs: DataFrame, width: int, num_counters: int = NUM_COUNTERS
    ) -> "ShingleOrder":
        """Estimate word and shingle frequency ranks in a single pass over the documents."""
        word_counts, shingle_counts = np.split(
            _count_frequencies(docs, width, num_counters), 2
        )
        q1, median, q3 = np.quantile(shingle_counts, [0.25, 0.5, 0.75])
        excess = np.maximum(shingle_counts - median, 1)
        is_frequent = excess > 3 * (q3 - q1) + 4
        return ShingleOrder(
            np.minimum(2 * np.log2(1 + word_counts), FREQUENT_RANK - 1).astype(
                np.uint8
            ),
            (
                is_frequent * np.minimum(FREQUENT_RANK + np.log2(excess), MAX_RANK)
            ).astype(np.uint8),
        )

    def ranks(self, words: Words, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return the rank of the shingle starting at each word."""
        num_counters = len(self.word_ranks)
        prefix_sums = lengths_to_offsets(
            self.word_ranks[
                _get_counter_indices(words.vocabulary_hashes, num_counters)
            ][words.codes]
        )
        mean_word_ranks = (
            prefix_sums[words.run_stops(width)] - prefix_sums[:-1]
        ) // width
        return np.maximum(
            mean_word_ranks,
            self.shingle_ranks[_get_counter_indices(hashes, num_counters)],
        )


def _get_counter_indices(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(num_counters) >> np.uint64(32)).view(
        np.int64
    )


def _count_frequencies(docs: DataFrame, width: int, num_counters: int) -> np.ndarray:
    """Return word counters followed by shingle counters. Each slice is summed in a single task."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(2 * num_counters, np.int64)
        for batch in rebatch_by_text_size(batches, "text"):
            words = Words(batch["text"])
            shingles = words.run_hashes(width)[find_shingle_starts(words, width)[0]]
            np.add.at(
                counts,
                _get_counter_indices(words.vocabulary_hashes, num_counters),
                np.bincount(words.codes),
            )
            np.add.at(
                counts, num_counters + _get_counter_indices(shingles, num_counters), 1
            )
        for start in range(0, len(counts), COUNTERS_PER_SLICE):
            if (slice_counts := counts[start : start + COUNTERS_PER_SLICE]).any():
                yield _compress_counts(start, slice_counts)

    def merge_counts(batches: Batches) -> Batches:
        totals = defaultdict(int)
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["start"]] += _decompress_counts(row["counts"])
        for start, counts in totals.items():
            yield _compress_counts(start, counts)

    schema = "start long, counts binary"
    partial_counts = map_batches(docs.select("text"), count_partition, schema)
    counts = np.zeros(2 * num_counters, np.int64)
    for start, compressed in map_batches(
        partial_counts.repartition("start"), merge_counts, schema
    ).collect():
        counts[start : start + COUNTERS_PER_SLICE] = _decompress_counts(compressed)
    return counts


def _compress_counts(start: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "counts": [zstandard.compress(counts.tobytes(), 1)]}
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.int64)
