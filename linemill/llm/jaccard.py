"""An exact similarity self-join on word shingles: the grouped prefix join (Bouros et al., 2012).

1. Sort shingles by ascending frequency. Two similar sets must share a token among their first few
   shingles, called the *prefix*.
2. Collapse documents with the same prefix and set size into one *group*.
3. Generate candidate pairs of groups that share a prefix token, then filter by size and position.
4. Expand the remaining groups into their distinct sets and verify the exact similarity.

Pairs are only counted within *tiles* of bounded size and are never materialized as rows, so a hot
token or a large cluster of near duplicates is spread over many tasks. For verification, each group
is assigned a *home* bucket, keyed by its most frequent prefix token. Near duplicates usually share
a bucket, and a group is sent to a bucket once regardless of how many candidates it has there, so
few texts are shuffled twice. Each bucket compares its own sets (*hosts*) with the probe sets sent
to it (*guests*). Shingles and sets are compared by hash.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linemill.graph.components import weak_components
from linemill.llm import arrays
from linemill.llm.shingles import NUM_COUNTERS, ShingleOrder, build_shingle_sets
from linemill.llm.tables import stage
from linemill.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    byte_lengths,
    map_groups,
    make_text_udf,
)
from linemill.operators.joins import skew_aware_join, join_with_group_totals
from linemill.storage.scratch import ScratchTable

PAIR_BATCH_SIZE = 1 << 19
CELL_BATCH_SIZE = 1 << 22
# When sizing tiles, a set counts as one extra member per this many shingles.
SHINGLES_PER_MEMBER = 1000


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `width`-word shingles meet a Jaccard similarity `threshold`.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than `width` words
    yields one shingle. A null text or one without words has no shingles and is never linked.
    `tile_side` is the approximate maximum number of groups or sets on each side of a tile.
    """

    width: int = 5
    threshold: float = 0.8
    tile_side: int = 512
    counters: int = NUM_COUNTERS

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for every row of `docs`.

        `component_id` is the smallest id in the connected component, and `n_links` counts directly
        linked rows. Every row is treated as a document, so duplicate rows link to each other.
        `component_id` is null only if all ids in the component are null.
        """
        return self._classified(docs).drop("row_key")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each component, preserving all columns.

        Ties are broken by a hash of the text. Of rows with the same id and text, only one is kept.
        """
        classified = self._classified(docs, "family")
        min_id_rows = classified.filter(
            F.col("doc_id").eqNullSafe(F.col("component_id"))
        )
        canonical_keys = min_id_rows.groupBy("family").agg(
            F.min("row_key").alias("row_key")
        )
        keyed_docs = docs.select(_row_key(), struct("*").alias("row")).dropDuplicates(
            ["row_key"]
        )
        return keyed_docs.join(stage(canonical_keys).df, "row_key", "left_semi").select(
            "row.*"
        )

    def _classified(self, docs: DataFrame, *extra_columns: str) -> DataFrame:
        profiles = stage(self._profiles(docs)).df
        non_empty = profiles.filter("size > 0")
        sets = stage(
            non_empty.groupBy("set_id", "group", "size").agg(
                count("*").alias("copies"),
                F.min("doc_id").alias("first_id"),
                F.min("row_key").alias("row_key"),
            )
        )
        verified = stage(self._verify(docs, sets.df, self._filter_groups(non_empty)))
        summary = _summarize_duplicate_sets(sets.df, verified.df)
        linked = join_with_group_totals(
            non_empty.drop("prefix", "group"), summary, ["set_id"], "copies"
        )
        empty_docs = profiles.filter("size = 0").withColumns(
            {
                "component_id": F.col("doc_id"),
                "n_links": lit(0),
                "family": F.col("row_key"),
            }
        )
        columns = [
            "doc_id",
            F.col("size").alias("n_shingles"),
            "component_id",
            "n_links",
        ]
        columns += ["row_key", *extra_columns]
        return linked.select(columns).unionByName(empty_docs.select(columns))

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors for pairs at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _is_enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        numer, denom = self._ratio
        return denom * overlap >= numer * (size_sum - overlap)

    def _profiles(self, docs: DataFrame) -> DataFrame:
        """Compute each row's shingle set `size`, `prefix`, and `set_id` and `group` hashes."""
        spark = docs.sparkSession
        order = spark.sparkContext.broadcast(
            ShingleOrder.fit(docs, self.width, self.counters)
        )
        numer, denom = self._ratio

        def build_profiles(texts: pa.Array) -> pa.Array:
            sets = build_shingle_sets(texts, self.width, order.value)
            sizes = [len(tokens) for tokens in sets]
            prefixes = [
                tokens[: len(tokens) * (denom - numer) // denom + 1] for tokens in sets
            ]
            offsets = arrays.lengths_to_offsets([len(prefix) for prefix in prefixes])
            return arrays.struct_array(
                size=np.array(sizes, np.int64),
                set_id=_fingerprints(sets, sizes),
                group=_fingerprints(prefixes, sizes),
                prefix=arrays.list_array(np.concatenate(prefixes), offsets),
            )

        schema = "struct<size: long, set_id: long, group: long, prefix: array<long>>"
        profile_col = make_text_udf(spark, build_profiles, schema)("text").alias(
            "profile"
        )
        return docs.select("doc_id", _row_key(), profile_col).select(
            "doc_id", "row_key", "profile.*"
        )

    def _filter_groups(self, profiles: DataFrame) -> ScratchTable:
        """Return each candidate `group` with the `home` buckets to verify it in and its roles."""
        has_multiple_sets = (F.min("set_id") < F.max("set_id")).alias("several")
        groups = stage(
            profiles.groupBy("group", "size").agg(
                F.first("prefix").alias("prefix"), has_multiple_sets
            )
        )
        postings = groups.df.select(
            "group", "size", "several", posexplode("prefix").alias("position", "token")
        )
        # Count a group with multiple sets twice, since its sets may match each other.
        frequency = F.sum(F.col("several").cast("int") + 1).alias("crowd")
        token_counts = stage(
            postings.groupBy("token").agg(frequency).filter("crowd > 1")
        )
        top_token = F.max(struct("crowd", "token")).over(Window.partitionBy("group"))
        shared = join_with_group_totals(
            postings, token_counts, ["token"], "crowd"
        ).withColumn("home", top_token)

        num_blocks = ceil(F.col("crowd") / self.tile_side)
        block = pmod("group", num_blocks)
        tiled = shared.withColumn(
            "other", explode(sequence(lit(0), num_blocks - 1))
        ).select(
            xxhash64("token", least(block, "other"), greatest(block, "other")).alias(
                "tile"
            ),
            signum(block - F.col("other")).cast("byte").alias("side"),
            F.col("home.crowd").alias("home_crowd"),
            F.col("home.token").alias("home"),
            *("group", "size", "several", "position"),
        )
        schema = "group long, home long, is_host boolean, is_local boolean"
        assignments = stage(
            map_groups(tiled, "tile", self._filter_tiles, schema).distinct()
        )
        groups.discard()
        return assignments

    def _filter_tiles(self, batch: pa.RecordBatch) -> Batches:
        tile, side, frequency, bucket, group, size, has_multiple_sets, position = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        offsets = arrays.run_offsets(tile)
        pair_counts = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(tile)) - 1
        )
        buckets, bucket_index = np.unique(bucket, return_inverse=True)
        is_host = has_multiple_sets.copy()
        is_local = has_multiple_sets.copy()
        remaining = size - position
        for chunk in arrays.slices_by_weight(pair_counts, PAIR_BATCH_SIZE):
            left = chunk.start + arrays.segment_ids(pair_counts[chunk])
            right = arrays.ranges(
                np.arange(chunk.start, chunk.stop) + 1, pair_counts[chunk]
            )
            # If this is the pair's first common token, the shorter suffix bounds their overlap.
            max_overlap = np.minimum(remaining[left], remaining[right])
            is_candidate = self._is_enough(max_overlap, size[left] + size[right]) & (
                side[left] == -side[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]

            same_bucket = bucket[left] == bucket[right]
            is_local[left[same_bucket]] = is_local[right[same_bucket]] = True
            left = left[~same_bucket]
            right = right[~same_bucket]
            left_is_host = np.where(
                frequency[left] == frequency[right],
                bucket[left] > bucket[right],
                frequency[left] > frequency[right],
            )
            host = np.where(left_is_host, left, right)
            guest = np.where(left_is_host, right, left)
            is_host[host] = True
            assignments = arrays.sorted_distinct(
                guest * len(buckets) + bucket_index[host]
            )
            yield _group_assignment_batch(
                group[assignments // len(buckets)],
                buckets[assignments % len(buckets)],
                False,
                False,
            )
        yield _group_assignment_batch(
            group[is_host | is_local], bucket[is_host | is_local], True, True
        )
        yield _group_assignment_batch(group[is_local], bucket[is_local], False, True)

    def _verify(
        self, docs: DataFrame, sets: DataFrame, assignments: ScratchTable
    ) -> DataFrame:
        """Return the matched row count (`links`) and component `label` per tile and linked set."""
        members = stage(skew_aware_join(sets, assignments, ["group"])).df
        load = (1 + F.col("size") / SHINGLES_PER_MEMBER) / self.tile_side
        is_host = F.col("is_host")
        bucket_stats = members.groupBy("home").agg(
            count("*").alias("members"),
            ceil(F.sum(when(is_host, load))).alias("host_blocks"),
            ceil(F.sum(when(~is_host, load))).alias("guest_blocks"),
        )

        def explode_blocks(count_col: str, is_same_side: Column) -> Column:
            all_blocks = sequence(lit(0), F.col(count_col) - 1)
            return explode(
                when(is_same_side, array(pmod("set_id", count_col))).otherwise(
                    all_blocks
                )
            )

        texts = docs.select(_row_key(), "text").dropDuplicates(["row_key"])
        members_with_stats = stage(
            join_with_group_totals(members, stage(bucket_stats), ["home"], "members")
        ).df
        tiled = (
            members_with_stats.join(texts, "row_key")
            .withColumn("host_block", explode_blocks("host_blocks", is_host))
            .withColumn("guest_block", explode_blocks("guest_blocks", ~is_host))
            .withColumn("tile", xxhash64("home", "host_block", "guest_block"))
            .select("tile", "set_id", "copies", "is_host", "is_local", "text")
        )
        return map_groups(
            tiled, "tile", self._verify_tiles, "set_id long, links long, label long"
        )

    def _verify_tiles(self, batch: pa.RecordBatch) -> Batches:
        tile, *member_cols = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[:-1]
        )
        offsets = arrays.run_offsets(tile)
        tile_bytes = np.add.reduceat(byte_lengths(batch["text"]), offsets[:-1])
        for chunk in arrays.slices_by_weight(tile_bytes, CHUNK_BYTES):
            first, last = offsets[chunk.start], offsets[chunk.stop]
            sets = build_shingle_sets(batch["text"][first:last], self.width)
            tile_results = [
                self._links(
                    sets[start - first : stop - first],
                    *(col[start:stop] for col in member_cols),
                )
                for start, stop in pairwise(offsets[chunk.start : chunk.stop + 1])
            ]
            yield pa.record_batch(
                list(np.hstack(tile_results)), ["set_id", "links", "label"]
            )

    def _links(self, sets, set_id, copies, is_host, is_local) -> np.ndarray:
        """Compute the `set_id`, `links` and `label` columns for one tile."""
        hosts = np.flatnonzero(is_host)
        guests = np.flatnonzero(~is_host)
        sizes = np.array([len(tokens) for tokens in sets])
        linked = self._is_enough(
            _intersection_sizes(sets, is_host), sizes[hosts, None] + sizes[guests]
        )
        # Sets with the same home bucket appear on both sides, so count each pair only once.
        linked &= ~is_local[guests] | (set_id[hosts, None] < set_id[guests])
        link_counts = np.zeros(len(sets), np.int64)
        link_counts[hosts], link_counts[guests] = (
            linked @ copies[guests],
            copies[hosts] @ linked,
        )

        ids, node = np.unique(set_id, return_inverse=True)
        host, guest = np.nonzero(linked)
        labels = ids[
            _min_connected_nodes(len(ids), node[hosts[host]], node[guests[guest]])
        ]
        return np.stack([set_id, link_counts, labels[node]])[:, link_counts > 0]


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _fingerprints(token_lists: list[np.ndarray], sizes: list[int]) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, token_lists, sizes)
    return np.fromiter(digests, np.uint64, len(sizes)).view(np.int64)


def _group_assignment_batch(
    group: np.ndarray, bucket: np.ndarray, is_host: bool, is_local: bool
) -> pa.RecordBatch:
    roles = {
        "is_host": np.full(len(group), is_host),
        "is_local": np.full(len(group), is_local),
    }
    return pa.record_batch({"group": group, "home": bucket, **roles})


def _intersection_sizes(sets: list[np.ndarray], is_host: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every host-guest pair by multiplying indicator matrices."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    set_index = arrays.segment_ids([len(shingles) for shingles in sets])[order]
    offsets = arrays.run_offsets(tokens[order])
    counts = np.diff(offsets)
    host_counts = np.diff(arrays.lengths_to_offsets(is_host[set_index])[offsets])
    on_both_sides = (host_counts > 0) & (host_counts < counts)
    starts = offsets[:-1][on_both_sides]
    counts = counts[on_both_sides]

    overlaps = np.zeros((is_host.sum(), (~is_host).sum()), np.int64)
    for chunk in arrays.slices_by_weight(
        np.full(len(starts), len(sets)), CELL_BATCH_SIZE
    ):
        indicator = np.zeros((len(sets), chunk.stop - chunk.start), np.float32)
        indicator[
            set_index[arrays.ranges(starts[chunk], counts[chunk])],
            arrays.segment_ids(counts[chunk]),
        ] = 1
        overlaps += (indicator[is_host] @ indicator[~is_host].T).astype(np.int64)
    return overlaps


def _min_connected_nodes(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges `src[i]`-`dst[i]`."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_labels := labels[labels]) != labels).any():
            labels = next_labels
    return labels


def _summarize_duplicate_sets(sets: DataFrame, verified: DataFrame) -> ScratchTable:
    """Return `copies`, `n_links`, `component_id` and a non-null `family` key for each `set_id`."""
    link_counts = verified.groupBy("set_id").agg(F.sum("links").alias("links"))
    edges = verified.select(F.col("set_id").alias("src"), F.col("label").alias("dst"))
    components = weak_components(
        link_counts.select(F.col("set_id").alias("node")), edges
    )
    set_components = components.select(
        F.col("node").alias("set_id"), F.col("component").alias("family")
    )
    linked = stage(sets.join(set_components, "set_id").join(link_counts, "set_id")).df
    component_ids = linked.groupBy("family").agg(
        F.min("first_id").alias("name"), count("*").alias("n")
    )
    labeled = join_with_group_totals(
        linked.select("set_id", "family", "links"),
        stage(component_ids),
        ["family"],
        "n",
    )
    return stage(
        sets.join(labeled, "set_id", "left").select(
            "set_id",
            "copies",
            (F.col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("family", "set_id").alias("family"),
            coalesce("name", "first_id").alias("component_id"),
        )
    )
