"""Warehouse corpus tables and helpers for intermediate tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length

from linemill.sources import warehouse
from linemill.storage.scratch import ScratchTable, store

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, which has at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(warehouse.path(folder, name))


def stage(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Materialize `df` as a shared scratch table, then clean up its shuffle files.

    This limits a job's peak disk usage to that of its largest step instead of the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(RELEASE_SHUFFLES)
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        return store(df, **metrics)
    finally:
        conf.set(RELEASE_SHUFFLES, previous_value)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replace_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if it is present."""
    updated_df = docs_df.withColumn("text", text)
    if "n_chars" not in docs_df.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", length("text").cast(docs_df.schema["n_chars"].dataType)
    )
