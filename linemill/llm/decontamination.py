"""Find and remove training documents that overlap with a benchmark.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it
for every benchmark suffix. The corpus is never shuffled, so duplicates and frequent passages cannot
cause skew.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased.
Each row is checked independently on its text, regardless of its id or any duplicates. Null and
empty texts have no words and never match, on either side. Benchmark rows are deduplicated.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from linemill.llm.arrays import list_array, struct_array
from linemill.llm.suffix_array import Shard
from linemill.llm.tables import stage
from linemill.llm.tasks import make_text_udf
from linemill.llm.words import NOT_ALPHANUMERIC, Words
from linemill.operators.ordering import with_running_totals

WINDOW_WORDS = 10
# Maximum bytes of benchmark text to broadcast at once. A larger benchmark takes one pass per block.
BLOCK_BYTES = 8 << 20

Search = Callable[[Column | str], Column]


def find_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` for every row of `docs_df`.

    A match is a maximal run of words shared with a benchmark item, given as `doc_start`, `length`,
    `item_id` and `item_start`, with zero-based word offsets. It spans at least `window` words, or
    the whole of a shorter item.
    """

    def add_matches(df: DataFrame, search: Search) -> DataFrame:
        existing_cols = ["matches"] if "matches" in df.columns else []
        return df.withColumn("found", search("text")).select(
            "doc_id",
            "text",
            "found.n_words",
            concat(*existing_cols, "found.matches").alias("matches"),
        )

    searches = _build_block_searches(benchmark_df, window, block_bytes)
    matches_df = _apply_per_block(
        docs_df.select("doc_id", "text"), searches, add_matches
    )
    return matches_df.select(
        "doc_id", "n_words", sort_array("matches").alias("matches")
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs_df` that have no benchmark match, keeping all columns."""

    def drop_contaminated(df: DataFrame, search: Search) -> DataFrame:
        return df.filter(size(search("text")["matches"]) == 0)

    return _apply_per_block(
        docs_df,
        _build_block_searches(benchmark_df, window, block_bytes),
        drop_contaminated,
    )


def leaked_items(matches_df: DataFrame) -> DataFrame:
    """Aggregate the output of `find_matches` into `n_matches` and the longest match per `item_id`.

    Ties on length are broken by the smallest `doc_id`, then by the earliest position.
    """
    location_cols = ("doc_id", "doc_start", "item_start")
    longest_match = F.min(struct(-col("length"), *location_cols, "length")).alias(
        "longest"
    )
    by_item = matches_df.select("doc_id", inline("matches")).groupBy("item_id")
    return by_item.agg(count("*").alias("n_matches"), longest_match).select(
        "item_id",
        "n_matches",
        *(col("longest")[name].alias(name) for name in ("length", *location_cols)),
    )


def count_matched_words(matches: Column) -> Column:
    """Count a document's words covered by at least one match. `matches` must be sorted."""

    def add_coverage(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["doc_start"] + match["length"])
        new_words = max_end - greatest(acc["reach"], match["doc_start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("reach")), add_coverage
    )["words"]


def _apply_per_block(
    df: DataFrame,
    searches: Iterator[Search],
    transform: Callable[[DataFrame, Search], DataFrame],
) -> DataFrame:
    """Apply `transform` once per block, staging between passes so a task holds only one block."""
    df, previous = transform(df, next(searches)), None
    for search in searches:
        staged = stage(df)
        if previous:
            previous.discard()
        df = transform(staged.df, search)
        previous = staged
    return df


def _build_block_searches(
    benchmark_df: DataFrame, window: int, block_bytes: int
) -> Iterator[Search]:
    """Yield one search UDF per benchmark block. Always yields at least one."""
    if window < 1:
        raise ValueError("window must be at least 1")
    items = stage(
        benchmark_df.select("item_id", "text").filter(col("text") != "").distinct()
    )
    if items.size <= block_bytes:
        yield _build_search(items.df, window)
        return
    offsets_df = with_running_totals(
        items.df, [], ["item_id", "text"], end=octet_length("text")
    )
    block_col = floor(col("end") / block_bytes)
    blocks = stage(offsets_df, last=F.max(block_col))
    for block_id in range(blocks.metrics["last"] + 1):
        yield _build_search(blocks.df.filter(block_col == block_id), window)


def _build_search(block_df: DataFrame, window: int) -> Search:
    spark = block_df.sparkSession
    table = block_df.toArrow()
    item_ids, item_texts = (
        table[name].combine_chunks() for name in ("item_id", "text")
    )
    broadcast_items = spark.sparkContext.broadcast(
        (item_ids, Words(item_texts, NOT_ALPHANUMERIC))
    )

    def search(texts: pa.Array) -> pa.Array:
        ids, item_words = broadcast_items.value
        doc_words = Words(texts, NOT_ALPHANUMERIC)
        shard_matches = Shard(doc_words).matches(item_words, window)
        matches = struct_array(
            doc_start=shard_matches.doc_start,
            length=shard_matches.length,
            item_id=ids.take(shard_matches.item),
            item_start=shard_matches.item_start,
        )
        match_offsets = np.searchsorted(
            shard_matches.document, np.arange(len(texts) + 1)
        )
        return struct_array(
            n_words=doc_words.counts, matches=list_array(matches, match_offsets)
        )

    id_type = block_df.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<doc_start: long, length: long, item_id: {id_type}, item_start: long>"
    )
    return make_text_udf(
        spark, search, f"struct<n_words: long, matches: array<{match_type}>>"
    )
