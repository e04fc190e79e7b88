"""Synthetic text and edge-case rows for testing the corpus operators."""

import random
import string

import duckdb
import pyarrow.parquet as pq

from linemill.llm.tables import SCHEMAS
from tests.support import make_arrow_table, assert_same_rows, make_df

STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that")
# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "row_key",
        "found",
        "matches",
        "cuts",
        "version",
        "content",
        "profile",
    ),
    *(
        "common",
        "kept",
        "size",
        "left",
        "tie",
        "part",
        "host",
        "wrapper",
        "_salt",
        "toxic",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "one",
    "ÄÖ 😀 漢字\x00 end",
    "x" * 100_000,
    "la " * 30_000,
)


def generate_words(seed, count: int) -> list[str]:
    """Generate random words: about 40% are stop words and the rest are almost always unique."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.4
            else "".join(
                rng.choices(string.ascii_lowercase + "éß", k=rng.randint(4, 8))
            )
        )
        for _ in range(count)
    ]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def mutate_words(words: list[str], positions) -> list[str]:
    return [f"{word}{i}" if i in positions else word for i, word in enumerate(words)]


def make_document_rows(texts, ids=None) -> list[tuple]:
    ids = range(len(texts)) if ids is None else ids
    lengths = [None if text is None else len(text) for text in texts]
    return [
        (doc_id, text, "en", "web", length)
        for doc_id, text, length in zip(ids, texts, lengths)
    ]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, texts, ids=None):
    """Build a three-partition documents DataFrame with extra columns to test name collisions."""
    df = make_df(spark, make_document_rows(texts, ids), SCHEMAS["documents"])
    return with_conflicting_columns(df.repartition(3))


def write_corpus(warehouse_dir, **tables) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)


def assert_leading_columns_match_sql(df, sql: str, warehouse_dir) -> None:
    """Assert that the leading columns match the result of a DuckDB query on the corpus tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{warehouse_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert df.columns[: len(expected.columns)] == list(expected.columns)
        assert_same_rows(df.select(*expected.columns), expected.fetchall())
