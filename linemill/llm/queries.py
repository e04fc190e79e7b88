"""Predefined queries that apply each operator to a full warehouse table.

Each `<QUERY>_SQL` constant holds the equivalent DuckDB statement for the query's leading columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from linemill.llm.bpe import ByteBpe
from linemill.llm.chat import format_conversations
from linemill.llm.decontamination import find_matches, count_matched_words
from linemill.llm.extraction import extract_articles
from linemill.llm.jaccard import JaccardJoin
from linemill.llm.passages import PassageSearch
from linemill.llm.pieces import tokenizer_file
from linemill.llm.pii import default_detector
from linemill.llm.pii_candidates import BASE_KINDS, KINDS
from linemill.llm.tables import table
from linemill.llm.token_files import read_tokens, write_tokens
from linemill.llm.toxicity import fit_toxicity
from linemill.operators.rows import limit_output_files
from linemill.storage.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
END_ID = 0
NUM_FOLDS = 5


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: matched words, items and longest match."""
    matches_df = find_matches(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
    item_ids = array_compact(col("matches.item_id").cast("array<string>"))
    items_df = matches_df.withColumn("items", sort_array(array_distinct(item_ids)))
    return items_df.select(
        "doc_id",
        "n_words",
        count_matched_words(col("matches")).alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
placed AS (
    SELECT is_item, id, number, least(len(words), 10) AS own_width,
           unnest(words) AS word, unnest(range(len(words))) AS start
    FROM texts),
onward AS (
    SELECT *, list(word) OVER (
        PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed),
runs AS (
    SELECT is_item, id, width, start, ahead[:width] AS run
    FROM onward, (SELECT DISTINCT own_width AS width FROM placed WHERE is_item)
    WHERE len(ahead) >= width AND (NOT is_item OR width = own_width)),
hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM runs d JOIN runs b ON d.run = b.run AND b.is_item AND NOT d.is_item),
totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item"""


def training_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as text, with the spans to use as training targets."""
    return format_conversations(table(spark, sf_dir, "conversations"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: base span counts by kind, a base span digest, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            rank = array_position(lit(list(KINDS)), span["kind"])
            entry = concat_ws(":", span["kind"], span["start"], span["end"])
            return struct(
                rank.alias("rank"), span["start"].alias("start"), entry.alias("entry")
            )

        return array_join(sort_array(transform(spans, to_sortable_entry))["entry"], ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    spans = default_detector(spark).spans(col("text"))
    spans_df = table(spark, sf_dir, "documents").select("doc_id", spans.alias("found"))
    base_spans = F.filter("found", lambda span: span["base"])
    return spans_df.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("found")).alias("spans"),
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(table(spark, sf_dir, "pages"))


DOCUMENT_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY start)),
repeated AS (SELECT * FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all passages of at least 50 words that a document shares with an earlier document."""
    return limit_output_files(PassageSearch().find(table(spark, sf_dir, "documents")))


def token_file_index(
    spark: SparkSession,
    sf_dir: str,
    keep: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files to `keep` or a scratch path, then read back an index."""
    output_dir = keep or new_scratch_path(spark, "tokens")
    docs = table(spark, sf_dir, "documents")
    write_tokens(docs, output_dir, tokenizer_file(TOKENIZER, tokenizer_dir), END_ID)
    tokens_df = read_tokens(spark, output_dir, packed=True)
    index_df = tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
    return limit_output_files(index_df, source=docs)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a near-duplicate component (Jaccard >= 0.9 on 3-word shingles)."""
    join = JaccardJoin(width=3, threshold=0.9)
    return limit_output_files(join.components(table(spark, sf_dir, "documents")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the document ids from training."""
    docs = table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = fit_toxicity(docs, table(spark, sf_dir, "labels").filter(~held_out))
    score = model.score(spark, "text").alias("score")
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    return encode_documents(table(spark, sf_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_tokens`, digests of the ids and decoded bytes, and `ids` for each row."""
    bpe = ByteBpe(docs.sparkSession, tokenizer_file(RANKS, tokenizer_dir))
    serialized_ids = array_join(col("coded.ids").cast("array<string>"), " ")
    return docs.select("doc_id", bpe.round_trip("text").alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )
