"""Word-level suffix array over one shard of documents."""

from typing import NamedTuple

import numpy as np

from linemill.llm.arrays import first_indices, segment_ids, slices_by_weight, ranges
from linemill.llm.words import Words

OCCURRENCES_PER_BATCH = 1 << 20
NO_WORD = -1


class Matches(NamedTuple):
    """Maximal exact word matches between documents and test items."""

    document: np.ndarray
    doc_start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_start: np.ndarray


class Shard:
    """Suffix array over concatenated documents, each terminated by a unique sentinel token."""

    def __init__(self, words: Words):
        self.vocabulary = words.vocabulary
        sentinels = len(words.vocabulary) + np.arange(len(words.counts))
        self.tokens, self.starts = _concat_with_sentinels(
            words.codes, words.offsets, sentinels
        )
        self.suffixes = build_suffix_array(self.tokens)

    def matches(self, items: Words, window: int) -> Matches:
        """Return all maximal matches of at least `window` words, ordered by document and position.

        Items shorter than `window` must match in full.
        """
        codes = first_indices(items.vocabulary, self.vocabulary)[items.codes]
        query_tokens, item_starts = _concat_with_sentinels(
            codes, items.offsets, NO_WORD
        )
        window_sizes = np.minimum(items.counts, window)
        suffix_counts = np.where(window_sizes > 0, items.counts - window_sizes + 1, 0)
        query_starts = ranges(item_starts, suffix_counts)
        query_lengths = np.repeat(window_sizes, suffix_counts)
        low, high = self._search(query_tokens, query_starts, query_lengths)

        # Overlapping occurrences form one match. Keep only its start and end, paired up below.
        match_starts = [np.empty((2, 0), np.int64)]
        match_ends = [np.empty((2, 0), np.int64)]
        for chunk in slices_by_weight(high - low, OCCURRENCES_PER_BATCH):
            counts = high[chunk] - low[chunk]
            query_indices = chunk.start + segment_ids(counts)
            start = np.stack(
                [self.suffixes[ranges(low[chunk], counts)], query_starts[query_indices]]
            )
            end = start + query_lengths[query_indices]
            match_starts.append(
                start[:, self.tokens[start[0] - 1] != query_tokens[start[1] - 1]]
            )
            match_ends.append(end[:, self.tokens[end[0]] != query_tokens[end[1]]])
        (shard_pos, query_pos), (end, _) = _sort_by_diagonal(
            match_starts
        ), _sort_by_diagonal(match_ends)

        order = np.lexsort((query_pos, shard_pos))
        shard_pos = shard_pos[order]
        query_pos = query_pos[order]
        end = end[order]
        document = np.searchsorted(self.starts, shard_pos, "right") - 1
        item = np.searchsorted(item_starts, query_pos, "right") - 1
        doc_start = shard_pos - self.starts[document]
        item_start = query_pos - item_starts[item]
        return Matches(document, doc_start, end - shard_pos, item, item_start)

    def _search(
        self,
        query_tokens: np.ndarray,
        query_starts: np.ndarray,
        query_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes that start with each query n-gram."""
        low = np.zeros(len(query_starts), np.int64)
        high = np.full(len(query_starts), len(self.tokens))
        for depth in range(query_lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < query_lengths))
            target = query_tokens[query_starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, target)
            high[active] = self._bisect(low[active], high[active], depth, target + 1)
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ):
        """Find the first suffix in each range whose token at `depth` is at least `target`."""
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.suffixes[middle] + depth] < target[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative tokens. The last token must be unique.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are
    still tied, by the rank of the suffix that follows their common prefix.
    """
    num_tokens = len(tokens)
    bits_per_token = int(tokens.max(initial=1)).bit_length()
    depth = 63 // bits_per_token
    sort_key = np.zeros(num_tokens, np.int64)
    for shift in range(min(depth, num_tokens)):
        sort_key <<= bits_per_token
        sort_key[: num_tokens - shift] |= tokens[shift:]

    suffixes = np.empty(num_tokens, np.int64)
    ranks = np.empty(num_tokens, np.int64)
    slots = tied_suffixes = np.arange(num_tokens)
    while len(slots):
        order = np.argsort(sort_key)
        tied_suffixes = tied_suffixes[order]
        sort_key = sort_key[order]
        is_boundary = np.concatenate([[True], sort_key[1:] != sort_key[:-1], [True]])
        suffixes[slots] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        sort_key = ranks[tied_suffixes] * num_tokens + ranks[tied_suffixes + depth]
        depth *= 2
    return suffixes


def _concat_with_sentinels(
    codes: np.ndarray, offsets: np.ndarray, sentinels
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a sentinel after each text and return the tokens and the new start offsets."""
    tokens = np.insert(codes.astype(np.int64), offsets[1:], sentinels)
    return tokens, offsets[:-1] + np.arange(len(offsets) - 1)


def _sort_by_diagonal(chunks: list[np.ndarray]) -> np.ndarray:
    positions = np.concatenate(chunks, axis=1)
    return positions[:, np.lexsort((positions[0], positions[0] - positions[1]))]
