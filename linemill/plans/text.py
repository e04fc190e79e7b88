"""Queries over text data."""

from pyspark.sql import DataFrame, SparkSession

from linemill.analyses import words
from linemill.analyses.word_index import build_index
from linemill.plans.parsed_sql import LINE_WORDS_CTE, WORD_PATTERN
from linemill.sources import warehouse
from linemill.storage.scratch import new_scratch_path
from linemill.streaming.words import WordCountStream


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each word, ignoring case and punctuation."""
    return words.word_counts(warehouse.text(spark, folder))


WORD_COUNT_SQL = (
    f"WITH {LINE_WORDS_CTE} SELECT word, count(*) AS count FROM words GROUP BY word"
)


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the streaming word count over all text and return the final counts."""
    job = WordCountStream(spark, new_scratch_path(spark, "words"))
    return job.backfill(warehouse.path(folder, "text_lines"))


STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's occurrence count and document frequency per language."""
    return words.document_word_counts(warehouse.table(spark, folder, "documents"))


DOCUMENT_WORD_COUNT_SQL = f"""
SELECT lang, word, count(*) AS count, count(DISTINCT doc_id) AS documents
FROM (SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), {WORD_PATTERN})) AS word FROM documents)
GROUP BY lang, word"""


def word_rank_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative coverage of the text."""
    return words.word_ranks(warehouse.text(spark, folder))


WORD_RANK_COVERAGE_SQL = f"""
SELECT word, count, row_number() OVER ranking AS rank,
    sum(count) OVER ranking / sum(count) OVER () AS coverage
FROM ({WORD_COUNT_SQL})
WINDOW ranking AS (ORDER BY count DESC, word)"""


def word_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count bigrams (adjacent word pairs) to find common phrases."""
    return words.word_pair_counts(warehouse.text(spark, folder))


WORD_PAIR_COUNT_SQL = f"""
WITH {LINE_WORDS_CTE},
pairs AS (SELECT unnest(words) AS word, unnest(words[2:]) AS next_word FROM line_words)
SELECT word, next_word, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM pairs WHERE next_word IS NOT NULL GROUP BY word, next_word"""


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct words per file and across all files."""
    return words.vocabulary_sizes(warehouse.text(spark, folder))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words that make up at least 0.1% of the text, using bounded memory."""
    return words.frequent_words(warehouse.text(spark, folder))


def word_index(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    """Build an inverted index of all word positions per file and write it as a table."""
    return build_index(
        warehouse.text(spark, folder), keep or new_scratch_path(spark, "word-index")
    )


WORD_INDEX_SQL = f"""
WITH {LINE_WORDS_CTE},
uses AS (
    SELECT word, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id, i) AS place
    FROM (SELECT *, unnest(words) AS word, unnest(range(len(words))) AS i FROM line_words)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY word, file_name ORDER BY place) - 1 AS n FROM uses
)
SELECT word, file_name, CAST(n // 1000 AS INTEGER) AS piece, list(place ORDER BY place) AS positions
FROM numbered GROUP BY ALL"""
