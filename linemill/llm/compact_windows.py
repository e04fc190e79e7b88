"""Compact windows of token sequences (Peng, Wang and Deng, 2023) and candidate verification."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linemill.llm.arrays import first_indices, lengths_to_offsets
from linemill.llm.words import HASH_MULTIPLIER, Words, mix_hash

LOW_32_MASK = np.uint64(2**32 - 1)
MIX_MULTIPLIER = HASH_MULTIPLIER >> 32
RUN_BATCH_SIZE = 1 << 13


def cartesian_windows(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_length: int
) -> np.ndarray:
    """Return all compact windows as the array rows `left`, `centre` and `stop`, sorted by centre.

    A sequence's Cartesian tree has its minimum hash as the root and the two sides as subtrees.
    Every subsequence of `left:stop` that includes `centre` therefore has the min-hash
    `hashes[centre]`, and each subsequence of at least `min_length` tokens belongs to exactly one
    window. The trees of all `start:stop` sequences are built together, one level at a time.
    """
    # Break hash ties by a scrambled position to keep the trees shallow for repeated tokens.
    positions = np.arange(len(hashes) + 1, dtype=np.uint64)
    keys = positions * np.uint64(MIX_MULTIPLIER) & LOW_32_MASK
    keys[:-1] |= hashes & ~LOW_32_MASK
    mod_inverse = np.uint64(pow(MIX_MULTIPLIER, -1, 2**32))

    levels = [np.empty((3, 0), np.int64)]
    spans = np.column_stack([starts, stops])
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= min_length]):
        min_keys = np.minimum.reduceat(keys[: spans[-1, 1] + 1], spans.ravel())[::2]
        centre = (min_keys * mod_inverse & LOW_32_MASK).astype(np.int64)
        left, stop = spans.T
        levels.append(np.stack([left, centre, stop]))
        spans = np.column_stack([left, centre, centre + 1, stop]).reshape(-1, 2)
    windows = np.hstack(levels)
    return windows[:, np.argsort(windows[1])]


def find_similar_runs(
    query: Words, target: Words, run_length: int, shingle_size: int, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Match each `run_length`-word run in a query text against the target text at the same index.

    A run with no exact match is aligned on its first and on its last matching shingle, and scored
    by the exact Jaccard similarity of the two sets of `shingle_size`-word shingles. For runs that
    reach `threshold`, returns the query start positions, target start positions, similarities and
    exact-match flags.
    """
    run_starts = query.run_starts(run_length)
    match_starts = find_exact_runs(query, target, run_length)[run_starts]
    is_exact = match_starts >= 0
    similarity = is_exact.astype(np.float64)

    n_shingles = run_length - shingle_size + 1
    shingle_matches, missing_mask = match_shingles(query, target, shingle_size)
    anchors = np.flatnonzero(shingle_matches >= 0)
    anchor_offsets = lengths_to_offsets(shingle_matches >= 0)
    anchor_start = anchor_offsets[run_starts]
    anchor_stop = anchor_offsets[run_starts + n_shingles]
    text_idx = query.text_of[run_starts]
    is_candidate = (anchor_start < anchor_stop) & (
        target.counts[text_idx] >= run_length
    )
    is_candidate &= can_reach_threshold(missing_mask, run_starts, n_shingles, threshold)
    query_hashes = query.run_hashes(shingle_size)
    target_hashes = target.run_hashes(shingle_size)
    for anchor_idx in (anchor_start, anchor_stop - 1):
        candidates = np.flatnonzero(is_candidate & (similarity < threshold))
        anchor = anchors[anchor_idx[candidates]]
        min_start = target.offsets[text_idx[candidates]]
        max_start = target.offsets[text_idx[candidates] + 1] - run_length
        aligned_starts = np.clip(
            run_starts[candidates] + shingle_matches[anchor] - anchor,
            min_start,
            max_start,
        )
        is_new = aligned_starts != match_starts[candidates]
        candidates = candidates[is_new]
        match_starts[candidates] = aligned_starts[is_new]
        for start in range(0, len(candidates), RUN_BATCH_SIZE):
            batch = candidates[start : start + RUN_BATCH_SIZE]
            similarity[batch] = _jaccard(
                sliding_window_view(query_hashes, n_shingles)[run_starts[batch]],
                sliding_window_view(target_hashes, n_shingles)[match_starts[batch]],
            )
    is_match = similarity >= threshold
    return (
        run_starts[is_match],
        match_starts[is_match],
        similarity[is_match],
        is_exact[is_match],
    )


def find_exact_runs(query: Words, target: Words, run_length: int) -> np.ndarray:
    """Return where the run at each query position first occurs in its target text, or -1."""
    query_starts, query_keys = _hash_runs(query, run_length)
    target_starts, target_keys = _hash_runs(target, run_length)
    positions = np.full(len(query.codes), -1)
    positions[query_starts] = np.append(target_starts, -1)[
        first_indices(query_keys, target_keys)
    ]
    return positions


def match_shingles(
    query: Words, target: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle match positions, as in `find_exact_runs`, and a mask of missing shingles.

    The mask flags the first occurrence of each query shingle that is absent from its target text.
    """
    query_starts, query_keys = _hash_runs(query, shingle_size)
    target_starts, target_keys = _hash_runs(target, shingle_size)
    match_idx = first_indices(query_keys, target_keys)
    positions = np.full(len(query.codes), -1)
    missing_mask = np.zeros(len(query.codes), bool)
    positions[query_starts] = np.append(target_starts, -1)[match_idx]
    missing_keys = query_keys[match_idx < 0]
    missing_mask[query_starts[match_idx < 0]] = first_indices(
        missing_keys, missing_keys
    ) == np.arange(len(missing_keys))
    return positions, missing_mask


def first_occurrence_mask(words: Words, shingle_size: int) -> np.ndarray:
    """Return a mask that flags the first occurrence of each shingle within its text."""
    _, keys = _hash_runs(words, shingle_size)
    return first_indices(keys, keys) == np.arange(len(keys))


def can_reach_threshold(
    missing_mask, run_starts, n_shingles: int, threshold: float, max_duplicates=np.inf
) -> np.ndarray:
    """Return whether each run has few enough missing shingles to still reach `threshold`.

    The bound is tighter if the matching run is known to have at most `max_duplicates` duplicate
    shingles.
    """
    prefix_sums = lengths_to_offsets(missing_mask)
    n_missing = prefix_sums[run_starts + n_shingles] - prefix_sums[run_starts]
    return (n_shingles - n_missing) / (
        n_shingles + np.maximum(n_missing - max_duplicates, 0)
    ) >= threshold


def _hash_runs(words: Words, run_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's start position and a hash of its words, salted with its text index."""
    starts = words.run_starts(run_length)
    salts = mix_hash(np.arange(len(words.counts), dtype=np.uint64))
    return (
        starts,
        (words.run_hashes(run_length) ^ np.repeat(salts, words.counts))[starts],
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Jaccard similarity of two matrices, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        sorted_rows = np.sort(rows, axis=1)
        return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)

    union_size = count_distinct(np.hstack([left, right]))
    return (count_distinct(left) + count_distinct(right) - union_size) / union_size
