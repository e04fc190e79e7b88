"""Exact similarity join on runs (sliding word windows), prefix-filtered on their rarest shingles.

Consecutive runs are grouped into a *strip*, an excerpt with a bitmask holding one bit per run.
A run needs only one earlier match, so it is first compared with the top candidates that share its
prefix tokens, falling back to the remaining candidates only if none match. Candidate strip pairs
are prefiltered on short shingle hash codes, so a shared phrase alone does not shuffle any text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from linemill.llm import arrays
from linemill.llm.compact_windows import (
    first_occurrence_mask,
    can_reach_threshold,
    match_shingles,
)
from linemill.llm.repeated_keys import map_duplicate_key_rows
from linemill.llm.shingles import ShingleOrder
from linemill.llm.tables import stage
from linemill.llm.tasks import Batches, rebatch_by_text_size, map_batches
from linemill.llm.words import Words
from linemill.operators.joins import (
    skew_aware_join,
    join_with_group_totals,
    lookup_each_key,
    many_to_many_join,
)
from linemill.storage.scratch import ScratchTable

RUNS_PER_STRIP = 63
STRIPS_PER_BATCH = 128
PAIRS_PER_BATCH = 512
# Number of distinct shingle hash codes. Also added to a code to flag a repeat within its strip.
NUM_CODES = 1 << 12
# Prevents floating-point error from rounding up a product that should be an integer.
EPSILON = 1e-9
STRIP_SCHEMA = "doc_id long, version long, left int, open long, text binary"
POSTING_SCHEMA = """
    token long, position int, is_tail boolean, is_small boolean,
    open long, strip long, doc_id long"""
MATCH_SCHEMA = """
    strip long, doc_id long, version long, source long, run long, left int, right int,
    source_left int, source_right int, similarity double"""


@dataclass(frozen=True)
class RunJoin:
    """Joins `length`-word runs with Jaccard similarity >= `threshold` on `width`-word shingles."""

    length: int
    width: int
    threshold: float

    def strips(
        self, batch: pa.RecordBatch, words: Words, runs, is_open
    ) -> pa.RecordBatch:
        """Group sorted `runs` into strips. Any run can be a source; open runs probe for a match."""
        indices = np.arange(len(runs))
        lengths = np.diff(arrays.run_offsets(words.text_of[runs], runs - indices))
        bits = arrays.ranges(np.zeros_like(lengths), lengths) % RUNS_PER_STRIP
        starts = np.flatnonzero(bits == 0)
        first = runs[starts]
        last = np.maximum.reduceat(runs, starts)
        left = words.start_bytes(first)
        doc_idx = words.text_of[first]
        sizes = words.end_bytes(last + self.length - 1) - left
        data, offsets = arrays.flatten_bytes(batch["text"])
        texts = [
            data[start : start + size]
            for start, size in zip(offsets[doc_idx] + left, sizes)
        ]
        return pa.record_batch(
            {
                **{name: batch[name].take(doc_idx) for name in ("doc_id", "version")},
                "left": left,
                "open": np.bitwise_or.reduceat(
                    is_open.astype(np.int64) << bits, starts
                ),
                "text": pa.array(texts, pa.binary()),
            }
        )

    def matches(self, strips: DataFrame) -> DataFrame:
        """Return one row per open run that matches a run in a document with a smaller id."""
        keyed_strips = strips.withColumn("strip", xxhash64("doc_id", "version", "left"))
        staged_strips = stage(keyed_strips)
        postings = self._shared_postings(staged_strips.df)
        candidate_strips = skew_aware_join(
            staged_strips.df, stage(postings.df.select("strip").distinct()), ["strip"]
        )
        schema = f"{STRIP_SCHEMA}, strip long, codes binary"
        deduplicated = candidate_strips.dropDuplicates(["strip"]).select(
            keyed_strips.columns
        )
        excerpts = stage(map_batches(deduplicated, self._with_codes, schema))
        staged_strips.discard()

        probes = _assign_join_lanes(postings.df.filter("open != 0"), 1)
        sources = _assign_join_lanes(postings.df, -1).select(
            "token", "lane", "position", col("doc_id").alias("source"), "strip"
        )
        earliest_aggs = F.min("source").alias("source"), min_by(
            "strip", "source"
        ).alias("strip")
        earliest_sources = stage(
            sources.groupBy("token", "lane", "position").agg(*earliest_aggs)
        )
        initial_pairs = stage(_pairs(probes, earliest_sources.df))
        matches_df = self._compared(initial_pairs.df, excerpts)

        matched_masks = stage(
            matches_df.groupBy("strip").agg(bit_or("run").alias("done"))
        )
        flagged_probes = skew_aware_join(probes, matched_masks, ["strip"], "left")
        unmatched = stage(flagged_probes.filter("(open & ~coalesce(done, 0)) != 0"))
        fallback_pairs = stage(
            _pairs(unmatched.df, sources).join(
                initial_pairs.df, ["our", "their"], "left_anti"
            )
        )
        matches_df = matches_df.unionByName(self._compared(fallback_pairs.df, excerpts))
        for table in (
            postings,
            excerpts,
            earliest_sources,
            initial_pairs,
            matched_masks,
            unmatched,
            fallback_pairs,
        ):
            table.discard()

        best = F.min(
            struct("source", "source_left", "source_right", "similarity")
        ).alias("best")
        run_keys = ["doc_id", "version", "left", "right"]
        return matches_df.groupBy(*run_keys).agg(best).select(*run_keys, "best.*")

    @property
    def _shingles(self) -> int:
        return self.length - self.width + 1

    def _shared_postings(self, strips: DataFrame) -> ScratchTable:
        """Stage the postings for tokens that an open run shares with an earlier document."""
        order = strips.sparkSession.sparkContext.broadcast(
            ShingleOrder.fit(strips, self.width)
        )

        def build_postings(batches: Batches) -> Batches:
            for batch in rebatch_by_text_size(batches, "text"):
                for start in range(0, len(batch), STRIPS_PER_BATCH):
                    yield self._postings(
                        batch[start : start + STRIPS_PER_BATCH], order.value
                    )

        postings = stage(
            map_duplicate_key_rows(
                strips, build_postings, POSTING_SCHEMA, "token", "doc_id"
            )
        )
        token_stats = postings.df.groupBy("token").agg(
            F.min("doc_id").alias("first"),
            F.max(when(col("open") != 0, col("doc_id"))).alias("last"),
            count("*").alias("crowd"),
        )
        token_counts = stage(
            token_stats.filter("first < last").select("token", "crowd")
        )
        shared = stage(
            join_with_group_totals(
                postings.df, token_counts, ["token"], "crowd"
            ).distinct()
        )
        postings.discard()
        token_counts.discard()
        return shared

    def _postings(self, batch: pa.RecordBatch, order: ShingleOrder) -> pa.RecordBatch:
        """Return each strip's prefix tokens, with a mask of open runs whose prefix contains them.

        The rarest token shared by two similar sets is in the *head* of the smaller set's prefix,
        and in both heads if the sets are the same size. `is_small` marks runs that repeat a shingle.
        """
        words = Words(batch["text"])
        hashes = words.run_hashes(self.width)
        ranks = order.ranks(words, hashes, self.width)
        tokens = (hashes >> np.uint64(8)).view(np.int64) | ranks << 56
        runs = words.run_starts(self.length)
        sorted_tokens = np.sort(
            sliding_window_view(tokens, self._shingles)[runs], axis=1
        )
        is_duplicate = sorted_tokens[:, 1:] == sorted_tokens[:, :-1]
        set_size = self._shingles - np.count_nonzero(is_duplicate, axis=1)
        is_small = set_size < self._shingles
        sorted_tokens[:, 1:][is_duplicate] = np.iinfo(np.int64).max
        sorted_tokens[is_small] = np.sort(sorted_tokens[is_small], axis=1)
        prefix_len, head_len = (
            set_size
            - np.ceil(overlap_ratio * set_size * (1 - EPSILON)).astype(np.int64)
            + 1
            for overlap_ratio in (
                self.threshold,
                2 * self.threshold / (1 + self.threshold),
            )
        )

        run, position = arrays.segment_ids(prefix_len), arrays.ranges(
            np.zeros_like(prefix_len), prefix_len
        )
        token, strip = sorted_tokens[run, position], words.text_of[runs]
        group_id = 2 * strip[run] + (position >= head_len[run])
        sort_idx = np.argsort(token ^ group_id)
        run, position, token, group_id = (
            arr[sort_idx] for arr in (run, position, token, group_id)
        )
        starts = arrays.run_offsets(token, group_id)[:-1]
        open_bits = batch["open"].to_numpy()[strip] & _get_run_bits(words, runs)
        return pa.record_batch(
            {
                "token": token[starts],
                "position": np.minimum.reduceat(position, starts).astype(np.int32),
                "is_tail": group_id[starts] % 2 == 1,
                "is_small": np.logical_or.reduceat(is_small[run], starts),
                "open": np.bitwise_or.reduceat(open_bits[run], starts),
                **{
                    name: batch[name].take(group_id[starts] // 2)
                    for name in ("strip", "doc_id")
                },
            }
        )

    def _with_codes(self, batches: Batches) -> Batches:
        """Append a `codes` column with a two-byte hash code for each shingle in the strip."""
        for batch in rebatch_by_text_size(batches, "text"):
            words = Words(batch["text"])
            hashes = words.run_hashes(self.width)[words.run_starts(self.width)]
            codes = (hashes % np.uint64(NUM_CODES)).astype("<u2")
            codes[~first_occurrence_mask(words, self.width)] += NUM_CODES
            offsets = 2 * arrays.lengths_to_offsets(words.counts - self.width + 1)
            column = arrays.binary_array(codes.tobytes(), offsets).cast(pa.binary())
            yield batch.append_column("codes", column)

    def _hopeful_pairs(self, pairs: DataFrame, excerpts: ScratchTable) -> DataFrame:
        """Keep pairs whose source strip shares enough hash codes with an open probe run."""
        codes_df = excerpts.df.select("strip", struct("open", "codes").alias("row"))
        joined_df = lookup_each_key(
            pairs, excerpts.part(codes_df), ["our", "their"]
        ).selectExpr("our", "their", "our_row.*", "their_row.codes AS source_codes")

        def filter_candidates(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, len(batch), PAIRS_PER_BATCH):
                    chunk = batch[start : start + PAIRS_PER_BATCH]
                    yield chunk.select(["our", "their"]).take(self._hopeful_rows(chunk))

        return map_batches(joined_df, filter_candidates, "our long, their long")

    def _hopeful_rows(self, pairs: pa.RecordBatch) -> np.ndarray:
        probe_codes, probe_sizes = _decode_codes(pairs["codes"])
        source_codes, source_sizes = _decode_codes(pairs["source_codes"])
        source_rows = arrays.segment_ids(source_sizes)
        in_source = np.zeros(len(pairs) * NUM_CODES, bool)
        in_source[source_rows * NUM_CODES + source_codes % NUM_CODES] = True
        is_missing = (probe_codes < NUM_CODES) & ~in_source[
            arrays.segment_ids(probe_sizes) * NUM_CODES + probe_codes % NUM_CODES
        ]
        repeat_counts = np.bincount(
            source_rows[source_codes >= NUM_CODES], minlength=len(pairs)
        )
        pair_idx, bit = np.nonzero(
            pairs["open"].to_numpy()[:, None] >> np.arange(RUNS_PER_STRIP) & 1
        )
        runs = arrays.lengths_to_offsets(probe_sizes)[pair_idx] + bit
        is_candidate = can_reach_threshold(
            is_missing, runs, self._shingles, self.threshold, repeat_counts[pair_idx]
        )
        return np.unique(pair_idx[is_candidate])

    def _compared(
        self, candidate_pairs: DataFrame, excerpts: ScratchTable
    ) -> DataFrame:
        """Verify candidate strip pairs and return their matching runs."""
        pairs = stage(self._hopeful_pairs(candidate_pairs, excerpts))
        texts_df = excerpts.df.drop("codes")
        lookup = excerpts.part(texts_df.select("strip", struct("*").alias("row")))
        joined_df = lookup_each_key(pairs.df, lookup, ["our", "their"]).selectExpr(
            "our_row.*",
            "their_row.doc_id AS source",
            "their_row.left AS source_left",
            "their_row.text AS source_text",
        )
        matches = stage(map_batches(joined_df, self._verify, MATCH_SCHEMA))
        pairs.discard()
        return matches.df

    def _verify(self, batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, "text", "source_text"):
            probe = Words(batch["text"])
            source = Words(batch["source_text"])
            runs = self._hopeful_runs(probe, source, batch["open"].to_numpy())
            source_runs, similarity = self._best_partners(probe, source, runs)
            is_match = similarity >= self.threshold
            runs = runs[is_match]
            source_runs = source_runs[is_match]
            rows = batch.drop_columns(["text", "source_text"]).take(probe.text_of[runs])
            probe_base = rows["left"].to_numpy()
            source_base = rows["source_left"].to_numpy()
            yield pa.record_batch(
                {
                    **{
                        name: rows[name]
                        for name in ("strip", "doc_id", "version", "source")
                    },
                    "run": _get_run_bits(probe, runs),
                    "left": probe_base + probe.start_bytes(runs),
                    "right": probe_base + probe.end_bytes(runs + self.length - 1),
                    "source_left": source_base + source.start_bytes(source_runs),
                    "source_right": source_base
                    + source.end_bytes(source_runs + self.length - 1),
                    "similarity": similarity[is_match],
                }
            )

    def _hopeful_runs(
        self, probe: Words, source: Words, open_masks: np.ndarray
    ) -> np.ndarray:
        """Return open probe runs, pruning those with too many shingles missing from the source."""
        runs = probe.run_starts(self.length)
        strip = probe.text_of[runs]
        is_open = (open_masks[strip] & _get_run_bits(probe, runs)) != 0
        _, is_missing = match_shingles(probe, source, self.width)
        return runs[
            is_open
            & can_reach_threshold(is_missing, runs, self._shingles, self.threshold)
        ]

    def _best_partners(
        self, probe: Words, source: Words, runs
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the most similar source run and its Jaccard similarity for each probe run."""
        best_runs = np.zeros(len(runs), np.int64)
        similarity = np.zeros(len(runs))
        probe_hashes = probe.run_hashes(self.width)
        source_hashes = source.run_hashes(self.width)
        for strip in np.unique(probe.text_of[runs]):
            (start, stop), (source_start, source_stop) = (
                w.offsets[strip : strip + 2] for w in (probe, source)
            )
            rows = slice(*np.searchsorted(runs, [start, stop]))
            hashes = np.append(
                probe_hashes[start:stop], source_hashes[source_start:source_stop]
            )
            tokens, codes = np.unique(hashes, return_inverse=True)
            source_runs = np.arange(stop - start, len(codes) - self.length + 1)
            positions = np.append(runs[rows] - start, source_runs)[:, None] + np.arange(
                self._shingles
            )
            membership = np.zeros((len(positions), len(tokens)))
            np.put_along_axis(membership, codes[positions], 1, axis=1)
            probe_sets, source_sets = np.split(membership, [-len(source_runs)])
            overlap = probe_sets @ source_sets.T
            jaccard = overlap / (
                probe_sets.sum(axis=1)[:, None] + source_sets.sum(axis=1) - overlap
            )
            best_runs[rows], similarity[rows] = source_start + jaccard.argmax(
                axis=1
            ), jaccard.max(axis=1)
        return best_runs, similarity


def _pairs(probes: DataFrame, sources: DataFrame) -> DataFrame:
    """Join probe strips (`our`) to strips of earlier documents (`their`) on token and lane."""
    join_keys = ["token", "lane"]
    joined_df = many_to_many_join(
        probes.select(*join_keys, "doc_id", col("strip").alias("our")),
        sources.select(*join_keys, "source", col("strip").alias("their")),
        join_keys,
    )
    return joined_df.filter("source < doc_id").select("our", "their").distinct()


def _decode_codes(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hash codes and the number of codes per strip."""
    data, offsets = arrays.flatten_bytes(codes)
    return np.frombuffer(data, "<u2"), np.diff(offsets) // 2


def _get_run_bits(strips: Words, runs: np.ndarray) -> np.ndarray:
    """Return the single-bit mask that identifies each run within its strip."""
    return 1 << (runs - strips.offsets[strips.text_of[runs]])


def _assign_join_lanes(postings: DataFrame, side: int) -> DataFrame:
    """Add the `lane` join key: 0 joins heads; other lanes join tails to opposite-side small heads."""
    head_lanes = when(col("is_small"), lit([0, -side])).otherwise(lit([0]))
    lanes = when(col("is_tail"), lit([side])).otherwise(head_lanes)
    return postings.withColumn("lane", explode(lanes))
