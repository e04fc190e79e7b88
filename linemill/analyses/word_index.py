"""A positional inverted index that maps each word to its files and positions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
)

from linemill.functions.numbers import integer_divide, sum_or_zero
from linemill.functions.text import words
from linemill.operators.ordering import with_running_totals
from linemill.operators.rows import create_single_row_df, estimate_task_count

INDEX_KEY = ("word", "file_name", "piece")
POSITIONS_PER_PIECE = 1_000
# Limits each task to about a million words, each of which takes about 100 bytes to sort.
TEXT_BYTES_PER_TASK = 2 << 20


def build_index(
    lines: DataFrame, path: str, piece_size: int = POSITIONS_PER_PIECE
) -> DataFrame:
    """Write and return the index: `word`, `file_name`, `piece` and sorted, 1-based `positions`.

    Numbering is distributed across tasks even for long files and frequent words, and the task
    count scales with the input size. The table is sorted by word, so a lookup reads only the
    Parquet files and row groups that contain that word.
    """
    text_bytes = lines.agg(sum_or_zero(octet_length("line") + 1)).first()[0]
    num_tasks = estimate_task_count(lines, text_bytes, TEXT_BYTES_PER_TASK)
    tokenized = lines.select("file_name", "line_id", words("line").alias("words"))
    with_offsets = with_running_totals(
        tokenized, ["file_name"], ["line_id"], num_tasks, end=size("words")
    )
    exploded = with_offsets.select("*", posexplode("words").alias("offset", "word"))
    position = col("end") - size("words") + col("offset") + 1
    postings = exploded.select("word", "file_name", position.alias("position"))
    numbered = with_running_totals(
        postings, ["word", "file_name"], ["position"], num_tasks, number=lit(1)
    )
    piece = integer_divide(col("number") - 1, piece_size).cast("int")
    # A single range shuffle serves both the aggregation and the output sort order.
    partitioned = numbered.withColumn("piece", piece).repartitionByRange(
        num_tasks, *INDEX_KEY
    )
    positions = sort_array(collect_list("position")).alias("positions")
    index = partitioned.groupBy(*INDEX_KEY).agg(positions)
    index.sortWithinPartitions(*INDEX_KEY).write.parquet(path)
    return lines.sparkSession.read.schema(index.schema).parquet(path)


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Return the `file_name` and starting word `position` of every occurrence of `phrase`."""
    terms = (
        create_single_row_df(index.sparkSession, phrase=phrase)
        .select(words("phrase"))
        .first()[0]
    )
    term_offsets = posexplode(lit(terms).cast("array<string>")).alias(
        "offset", "expected"
    )
    entries = (
        index.filter(col("word").isin(terms))
        .select("*", term_offsets)
        .filter("word = expected")
    )
    postings = entries.withColumn("place", explode("positions"))
    by_start = postings.groupBy(
        "file_name", (col("place") - col("offset")).alias("position")
    )
    return by_start.count().filter(col("count") == len(terms)).drop("count")
