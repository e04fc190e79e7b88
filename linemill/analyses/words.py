"""Word statistics for lines and documents, tokenized with `linemill.functions.text.words`."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    try_divide,
)

from linemill.functions.numbers import sum_or_zero
from linemill.functions.text import words
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import with_running_totals
from linemill.operators.rows import (
    compute_once,
    ensure_min_parallelism,
    create_single_row_df,
)
from linemill.storage.scratch import store

# 2^14 registers give distinct counts a standard error of 0.8%.
VOCABULARY_PRECISION = 14
# A frequent-items sketch with k counters is off by at most 3.5 / k of the total word count.
COUNTERS_PER_FREQUENT_WORD = 10
SKETCHES_PER_MERGE = 512


def word_counts(lines: DataFrame) -> DataFrame:
    """Return each `word` and its `count`. Also supports streaming DataFrames."""
    return lines.select(explode(words("line")).alias("word")).groupBy("word").count()


def document_word_counts(documents: DataFrame) -> DataFrame:
    """Return the occurrence `count` and document frequency (`documents`) per `lang` and `word`.

    A word's first occurrence in each document is detected within the row, by sorting its words,
    so document IDs do not need to be shuffled.
    """
    sorted_words = compute_once(
        ensure_min_parallelism(documents), "words", sort_array(words("text"))
    )
    position = col("position")
    is_first = ~get("words", position - 1).eqNullSafe(col("word"))
    return (
        sorted_words.select(
            "lang", "words", posexplode("words").alias("position", "word")
        )
        .groupBy("lang", "word")
        .agg(count("*").alias("count"), count_if(is_first).alias("documents"))
    )


def word_ranks(lines: DataFrame) -> DataFrame:
    """Return each `word` with its `count`, frequency `rank` and cumulative text `coverage`."""
    counts = store(word_counts(lines), words=sum_or_zero("count"))
    ranked = with_running_totals(
        counts.df, [], [desc("count"), "word"], rank=lit(1), covered=col("count")
    )
    coverage = try_divide("covered", lit(counts.metrics["words"]))
    return ranked.select("word", "count", "rank", coverage.alias("coverage"))


def word_pair_counts(lines: DataFrame) -> DataFrame:
    """Count bigrams within lines: `word`, `next_word`, `count` and `share` of `word`'s bigrams."""
    multiword_lines = compute_once(lines, "words", words("line")).filter(
        size("words") > 1
    )
    pair_count = size("words") - 1
    bigrams = arrays_zip(
        F.slice("words", 1, pair_count).alias("word"),
        F.slice("words", 2, pair_count).alias("next_word"),
    )
    pairs = store(
        multiword_lines.select(inline(bigrams)).groupBy("word", "next_word").count()
    ).df
    totals = pairs.groupBy("word").agg(F.sum("count").alias("total"))
    share = (col("count") / col("total")).alias("share")
    return skew_aware_join(pairs, totals, ["word"]).select(
        "word", "next_word", "count", share
    )


def vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Return exact `words` and approximate `distinct_words` counts per `file_name`.

    The grand total row has a null `file_name`. Only one HyperLogLog sketch per file and task is
    shuffled, never the vocabulary.
    """
    per_file = (
        lines.select("file_name", explode_outer(words("line")).alias("word"))
        .groupBy("file_name")
        .agg(
            count("word").alias("words"),
            hll_sketch_agg("word", VOCABULARY_PRECISION).alias("sketch"),
        )
    )
    # Unlike a rollup, this produces a grand total row even for empty input.
    expanded = per_file.withColumn("file_name", explode(array("file_name", lit(None))))
    seeded = expanded.unionByName(
        create_single_row_df(lines.sparkSession, words=0), allowMissingColumns=True
    )
    return seeded.groupBy("file_name").agg(
        F.sum("words").alias("words"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
    )


def frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find words that make up at least `min_share` of the text, in one pass with bounded memory.

    Returns `word`, `estimated_count` and `total_words`. Every word that reaches the threshold is
    included, none below half the threshold is, and the estimation error is under half of it.
    """
    max_candidates = math.ceil(2 / min_share)
    num_counters = lit(math.ceil(COUNTERS_PER_FREQUENT_WORD / min_share))
    # Merge sketches in two levels so that no task receives one from every input split.
    merge_group = floor(spark_partition_id() / SKETCHES_PER_MERGE).alias("merge_group")
    partial_sketches = (
        lines.select(merge_group, "line")
        .select("merge_group", explode(words("line")).alias("word"))
        .groupBy("merge_group")
        .agg(
            count("*").alias("words"),
            call_function("approx_top_k_accumulate", col("word"), num_counters).alias(
                "sketch"
            ),
        )
    )
    # Combining zero sketches raises an error. Group by a constant so empty input yields no group.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("words").alias("total_words"),
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    estimates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(max_candidates)
    )
    candidates = merged.select(
        inline(estimates).alias("word", "estimated_count"), "total_words"
    )
    return candidates.filter(col("estimated_count") / col("total_words") >= min_share)
