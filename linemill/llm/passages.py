"""Finding and removing passages that repeat, exactly or nearly, across documents.

1. Under each of a few hash functions, a Cartesian tree over a text's shingles groups all its runs
   of words into compact windows, whose runs share one min-hash.
2. A window *collides* with the earliest window of the same min-hash in the corpus. So a passage
   that n documents share makes n collisions and no pairs, however large n is.
3. An interval join over the collisions of two documents finds the runs on which enough of the hash
   functions agree. Only those excerpts are moved and verified on their shingle sets.
4. A run whose min-hashes are led by several different documents may have too few votes for any of
   them. Such runs are matched by a fingerprint instead, so no verbatim repeat is ever missed.
5. A run that collides and still has no source is joined exactly with all runs that share any
   min-hash with another document. Unrelated holders of its shingles thus hide no near copy.

Intervals are UTF-8 byte offsets. The runs of an interval begin in `left:stop` and end by `right`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    min_by,
    shiftleft,
    shiftright,
    sort_array,
    stack,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from linemill.llm.arrays import first_indices, segment_ids, run_offsets
from linemill.llm.compact_windows import cartesian_windows, find_similar_runs
from linemill.llm.expressions import let
from linemill.llm.repeated_keys import map_duplicate_key_rows
from linemill.llm.run_join import STRIP_SCHEMA, RunJoin
from linemill.llm.tables import stage, get_unique_column_name, replace_text
from linemill.llm.tasks import Batches, rebatch_by_text_size, map_batches, map_groups
from linemill.llm.words import Words, mix_hash
from linemill.operators.joins import HotKeys, skew_aware_join, join_with_group_totals
from linemill.storage.scratch import ScratchTable

WINDOW_SCHEMA = (
    "signature long, is_first boolean, left int, stop int, right int, doc_id long"
)
VERIFIED_SCHEMA = """
    doc_id long, version long, source long, left int, stop int, right int,
    source_left int, source_right int, similarity double, verbatim boolean"""
# What is known of a run: it shares a min-hash, does so with an earlier document, or has a source.
SHARED, FOLLOWING, ALTERED, VERBATIM = range(4)
SOURCE_EXTENT = {"source_left": np.minimum, "source_right": np.maximum}


@dataclass(frozen=True)
class PassageSearch:
    """Finds runs of `min_words` words that resemble a run in a document with a smaller id.

    Runs resemble each other if their sets of `width`-word shingles reach the Jaccard `threshold`.
    Words are separated by ASCII white space, with A to Z lower-cased. Every reported run is
    verified, and every verbatim one is found. An altered run is found if any of its `hashes`
    min-hashes agrees with its source's, whatever other documents hold. With the defaults, the
    chance that none does is 0.16% on the threshold, and less above it. `votes` decides which runs
    are tried against their earliest holder before the exact join.

    Null, empty and shorter texts have no passages, nor have rows without an id. Rows that share an
    id are not compared with each other, and equal rows are reported once.
    """

    min_words: int = 50
    width: int = 5
    threshold: float = 0.8
    hashes: int = 4
    votes: int = 2

    def __post_init__(self) -> None:
        if not (1 <= self.width <= self.min_words and 1 <= self.votes <= self.hashes):
            raise ValueError("need 1 <= width <= min_words and 1 <= votes <= hashes")
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def find(self, docs: DataFrame) -> DataFrame:
        """One row per passage, a stretch of overlapping runs that one earlier document has too.

        The columns are `doc_id`, `start_byte`, `end_byte`, the same three of the source, and the
        least `similarity` among the runs.
        """
        passages = _sweep_intervals(
            self._repeats(docs),
            ["doc_id", "version", "source"],
            **SOURCE_EXTENT,
            similarity=np.minimum,
        )
        return passages.select(
            "doc_id",
            col("left").alias("start_byte"),
            col("right").alias("end_byte"),
            col("source").alias("source_doc_id"),
            col("source_left").alias("source_start_byte"),
            col("source_right").alias("source_end_byte"),
            "similarity",
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """All rows and columns of `docs`, with the passages cut out. The earliest copy stays."""
        key = ["doc_id", "version"]
        in_order = sort_array(collect_list(struct("left", "right"))).alias("cuts")
        per_text = (
            _sweep_intervals(self._repeats(docs), key).groupBy(*key).agg(in_order)
        )
        packed = docs.select("doc_id", _text_version(), struct("*").alias("row"))
        name = get_unique_column_name(docs, "cuts")
        joined = skew_aware_join(packed, stage(per_text), key, "left")
        marked = joined.select("row.*", col("cuts").alias(name))
        return replace_text(marked, _remove_byte_ranges(col("text"), col(name))).drop(
            name
        )

    def _repeats(self, docs: DataFrame) -> DataFrame:
        """Verified intervals whose `stop` is their `right`, so that they merge where words do."""
        texts = docs.select(col("doc_id").cast("long"), "text").dropna()
        collisions = _find_signature_collisions(texts, self._windows, WINDOW_SCHEMA)
        across = collisions.df.filter("source < doc_id")
        voted = _sweep_intervals(across, ["doc_id", "source"], **SOURCE_EXTENT)
        candidates = stage(voted.filter(col("peak") >= self.votes))
        pairs = _attach_excerpt_pairs(candidates.df, texts)
        verified = stage(map_batches(pairs, self._verify, VERIFIED_SCHEMA)).df

        # If the earliest copy of a run leads too few min-hashes to be verified, it follows in all
        # the others, and so do the later copies. Runs already found verbatim are left out.
        settled = verified.filter("verbatim").withColumn("weight", lit(-self.hashes))
        following = (
            collisions.df.filter("NOT leads").drop("leads").withColumn("weight", lit(1))
        )
        intervals = following.unionByName(settled.select(following.columns))
        divided = stage(
            _sweep_intervals(intervals, ["doc_id"], floor=self.hashes - self.votes + 1)
        )
        schema = f"{WINDOW_SCHEMA}, version long"
        exact = _find_signature_collisions(
            _attach_excerpts(divided.df, texts), self._fingerprints, schema
        )
        rest = exact.df.filter("source < doc_id").withColumn("similarity", lit(1.0))
        found = verified.unionByName(
            rest.drop("leads").withColumn("verbatim", lit(True))
        )

        strips = map_batches(
            _attach_intervals(texts, collisions.df, found), self._strips, STRIP_SCHEMA
        )
        altered = self._join.matches(strips)
        collisions.discard()
        repeats = found.drop("verbatim", "stop").unionByName(altered)
        return repeats.withColumn("stop", col("right"))

    @property
    def _join(self) -> RunJoin:
        return RunJoin(self.min_words, self.width, self.threshold)

    def _strips(self, batches: Batches) -> Batches:
        """The runs that share a min-hash. Of verbatim copies, the earliest stands for all."""
        for batch in rebatch_by_text_size(batches, "text"):
            words = Words(batch["text"])
            runs = words.run_starts(self.min_words)
            places = (words.text_of[runs] << 32) + words.start_bytes(runs)
            shared, following, altered, verbatim = (
                _is_covered(batch, state, places)
                for state in (SHARED, FOLLOWING, ALTERED, VERBATIM)
            )
            if (kept := (shared | following) & ~verbatim).any():
                yield self._join.strips(
                    batch, words, runs[kept], (following & ~altered)[kept]
                )

    def _windows(self, batches: Batches) -> Batches:
        """Compact windows, narrowed to their shortest runs; a longer run consists of such."""
        shingles = self.min_words - self.width + 1
        for batch in rebatch_by_text_size(batches, "text"):
            words = Words(batch["text"])
            tokens = words.run_hashes(self.width)
            starts = words.offsets[:-1]
            stops = words.offsets[1:] - self.width + 1
            for seed in range(1, self.hashes + 1):
                hashes = mix_hash(tokens, seed)
                left, centre, stop = cartesian_windows(hashes, starts, stops, shingles)
                first = np.maximum(left, centre - shingles + 1)
                last = np.minimum(centre, stop - shingles)
                columns = self._intervals(words, hashes[centre], first, last)
                owner = batch["doc_id"].take(words.text_of[first])
                yield pa.record_batch({**columns, "doc_id": owner})

    def _fingerprints(self, batches: Batches) -> Batches:
        """Every run that begins in an excerpt's interval, as a window of its own."""
        for batch in rebatch_by_text_size(batches, "excerpt"):
            words = Words(batch["excerpt"])
            runs = words.run_starts(self.min_words)
            base, stop = (
                batch[name].to_numpy()[words.text_of[runs]] for name in ("left", "stop")
            )
            wanted = base + words.start_bytes(runs) < stop
            runs, base = runs[wanted], base[wanted]
            signatures = words.run_hashes(self.min_words)[runs]
            columns = self._intervals(words, signatures, runs, runs, base)
            owner = {
                name: batch[name].take(words.text_of[runs])
                for name in ("doc_id", "version")
            }
            yield pa.record_batch({**columns, **owner})

    def _intervals(
        self, words: Words, signatures, first, last, base=0
    ) -> dict[str, np.ndarray]:
        """The runs that begin at the words `first` to `last`, as columns of a window."""
        in_text = signatures ^ mix_hash(words.text_of[first].astype(np.uint64))
        return {
            "signature": signatures.view(np.int64),
            "is_first": first_indices(in_text, in_text) == np.arange(len(first)),
            **self._extent(words, first, last, base),
        }

    def _extent(self, words: Words, first, last, base) -> dict[str, np.ndarray]:
        next_start = (
            words.start_bytes(last + 1) if self.min_words > 1 else words.end_bytes(last)
        )
        return {
            "left": base + words.start_bytes(first),
            "stop": base + next_start,
            "right": base + words.end_bytes(last + self.min_words - 1),
        }

    def _verify(self, batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, "ours", "theirs"):
            ours = Words(batch["ours"])
            theirs = Words(batch["theirs"])
            runs, partners, similarity, verbatim = find_similar_runs(
                ours, theirs, self.min_words, self.width, self.threshold
            )
            steps = np.arange(len(runs))
            offsets = run_offsets(
                ours.text_of[runs], runs - steps, partners - steps, verbatim
            )
            first, last = offsets[:-1], offsets[1:] - 1
            rows = batch.drop_columns(["ours", "theirs"]).take(
                ours.text_of[runs[first]]
            )
            base = rows["left"].to_numpy()
            source_base = rows["source_left"].to_numpy()
            source = self._extent(theirs, partners[first], partners[last], source_base)
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in ("doc_id", "version", "source")},
                    **self._extent(ours, runs[first], runs[last], base),
                    "source_left": source["left"],
                    "source_right": source["right"],
                    "similarity": np.minimum.reduceat(similarity, first),
                    "verbatim": verbatim[first],
                }
            )


def _find_signature_collisions(
    texts: DataFrame, windows: Callable[[Batches], Batches], schema: str
) -> ScratchTable:
    """The windows of signatures that several documents have. The earliest of each `leads`."""
    stored = stage(
        map_duplicate_key_rows(texts, windows, schema, "signature", "doc_id")
    )
    # As one number, the extent keeps this a hash aggregate.
    extent = shiftleft(col("left").cast("long"), 32) + col("right")
    signatures = stored.df.groupBy("signature").agg(
        F.min("doc_id").alias("source"),
        min_by(extent, when(col("is_first"), col("doc_id"))).alias("extent"),
        F.max("doc_id").alias("latest"),
        count("*").alias("windows"),
    )
    leaders = stage(signatures.filter("source < latest").drop("latest"))
    rows = stored.df.drop("is_first")
    leads = (col("doc_id") == col("source")) & (extent == col("extent"))
    shared = join_with_group_totals(rows, leaders, ["signature"], "windows")
    collisions = stage(
        shared.select(
            *rows.drop("signature").columns,
            leads.alias("leads"),
            "source",
            shiftright("extent", 32).cast("int").alias("source_left"),
            col("extent").bitwiseAND(2**32 - 1).cast("int").alias("source_right"),
        )
    )
    stored.discard()
    leaders.discard()
    return collisions


def _attach_intervals(
    texts: DataFrame, collisions: DataFrame, found: DataFrame
) -> DataFrame:
    """The texts that collide, each with its `version` and lists of its intervals and states."""
    interval = ["doc_id", "left", "stop", "right"]
    role = (
        when(col("source") < col("doc_id"), FOLLOWING).otherwise(SHARED).alias("state")
    )
    result = when(col("verbatim"), VERBATIM).otherwise(ALTERED).alias("state")
    marks = collisions.select(*interval, role, lit(0).alias("version")).unionByName(
        found.select(*interval, result, "version")
    )
    listed = collect_list(struct("left", "stop", "state", "version")).alias("marks")
    per_id = (
        _sweep_intervals(marks, ["doc_id", "state", "version"])
        .groupBy("doc_id")
        .agg(listed)
    )
    # Arrays of plain numbers are measured exactly, which lets more of these tables be broadcast.
    fields = (f"marks.{name}" for name in ("left", "stop", "state"))
    stored = stage(
        per_id.select("doc_id", *fields, col("marks.version").alias("versions"))
    )
    return skew_aware_join(texts, stored, ["doc_id"]).select("*", _text_version())


def _is_covered(batch: pa.RecordBatch, state: int, places: np.ndarray) -> np.ndarray:
    """Whether an interval of `state` covers each place: a row's number, then 32 bits of offset."""
    rows = pc.list_parent_indices(batch["state"])
    wanted = pc.equal(batch["state"].flatten(), state)
    # Collisions hold for every text of an id, sources only for the one that was verified.
    if state in (ALTERED, VERBATIM):
        wanted = pc.and_(
            wanted, pc.equal(batch["versions"].flatten(), batch["version"].take(rows))
        )
    base = rows.filter(wanted).to_numpy() << 32
    opened, closed = (
        np.sort(base + batch[end].flatten().filter(wanted).to_numpy()).searchsorted(
            places, "right"
        )
        for end in ("left", "stop")
    )
    return opened > closed


def _sweep_intervals(
    intervals: DataFrame, keys: Sequence[str], floor: int = 1, **summaries: np.ufunc
) -> DataFrame:
    """Sweep each key's intervals for the stretches in which at least `floor` of them overlap.

    An interval counts as its `weight`, if there is such a column. The result is intervals again,
    each with its `peak` overlap and the columns in `summaries`, reduced by their functions. The
    keys include `doc_id`, and a text's length bounds its rows.
    """
    weight = col("weight") if "weight" in intervals.columns else lit(1)
    rows = intervals.select(
        *keys, "left", "stop", "right", weight.alias("peak"), *summaries
    )

    def sweep(batch: pa.RecordBatch) -> Batches:
        own = {name: batch[name].to_numpy() for name in batch.schema.names}
        by_key = np.lexsort([own[key] for key in reversed(keys)])
        base = np.empty(len(batch), np.int64)
        base[by_key] = (
            segment_ids(np.diff(run_offsets(*(own[key][by_key] for key in keys)))) << 32
        )
        ends = np.append(base + own["left"], base + own["stop"])
        order = np.argsort(ends)
        ends, row = ends[order], order % len(batch)
        points = run_offsets(ends)
        depth = np.cumsum(np.append(own["peak"], -own["peak"])[order])[points[1:] - 1]
        # Stretches open and close in turn, since each key's last point has depth 0.
        turns = np.flatnonzero(np.diff(depth >= floor, prepend=False))
        bounds = points[turns]
        first, beyond = bounds[::2], bounds[1::2]
        reach = np.maximum.accumulate((base + own["right"])[row])
        yield pa.record_batch(
            {
                **{key: own[key][row[first]] for key in keys},
                "left": ends[first].astype(np.int32),
                "stop": ends[beyond].astype(np.int32),
                "right": reach[beyond - 1].astype(np.int32),
                "peak": np.maximum.reduceat(depth, turns)[::2].astype(np.int32),
                **{
                    name: f.reduceat(own[name][row], bounds)[::2]
                    for name, f in summaries.items()
                },
            }
        )

    return map_groups(rows, "doc_id", sweep, rows.schema.simpleString())


def _text_version() -> Column:
    """Tells apart different texts that share an id."""
    return xxhash64("text").alias("version")


def _attach_excerpts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `excerpt`, the bytes `left:right` of the text `doc_id`, and that text's `version`."""
    hot_keys = HotKeys(requests, ["doc_id"], work=F.sum(col("right") - col("left")))
    excerpt = _slice_bytes(col("text").cast("binary"), col("left"), col("right"))
    joined = hot_keys.join(hot_keys.split(requests), texts)
    return joined.select(*requests.columns, _text_version(), excerpt.alias("excerpt"))


def _attach_excerpt_pairs(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Each candidate with both its excerpts, `ours` and `theirs`, from one pass over the texts."""
    ours = (lit(True), "doc_id", "left", "right")
    theirs = (lit(False), "source", "source_left", "source_right")
    requests = candidates.select(
        struct("doc_id", "source", "left", "source_left").alias("candidate"),
        stack(lit(2), *ours, *theirs).alias("is_ours", "doc_id", "left", "right"),
    )
    is_ours = col("is_ours")
    per_candidate = _attach_excerpts(requests, texts).groupBy("candidate")
    both = per_candidate.agg(
        collect_list(when(is_ours, struct("version", "excerpt"))).alias("versions"),
        F.max(when(~is_ours, col("excerpt"))).alias("theirs"),
    )
    versions = inline(array_distinct("versions")).alias("version", "ours")
    return both.select("candidate.*", "theirs", versions)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _remove_byte_ranges(text: Column, cuts: Column) -> Column:
    """`text` without the sorted, disjoint byte ranges `cuts`, which may be null."""

    def remainder(data: Column) -> Column:
        starts = array_prepend(cuts["right"], 0)
        ends = array_append(cuts["left"], length(data))
        kept = zip_with(starts, ends, lambda start, end: _slice_bytes(data, start, end))
        return array_join(kept.cast("array<string>"), "")

    return when(cuts.isNull(), text).otherwise(let(text.cast("binary"), remainder))
