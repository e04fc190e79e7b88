"""Load server logs into the web request table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linemill.functions.times import log_time
from linemill.sources.access_log import parse_access_log
from linemill.sources.external import REQUEST_SCHEMA
from linemill.sources.lines import (
    REJECT_SCHEMA,
    get_accepted_rows,
    get_rejected_rows,
    drop_accepted_raw_text,
)
from linemill.storage.keyed import KeyedTable
from linemill.storage.scratch import store


class RequestTable:
    """One row per `request_id` in `folder/requests`, and rejected lines in `folder/quarantine`.

    A load writes roughly as many rows as its input contains, regardless of the table's size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.requests = KeyedTable(
            spark, f"{folder}/requests", REQUEST_SCHEMA, ["request_id"]
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", REJECT_SCHEMA, ["line_id"]
        )

    def start_from(self, history: DataFrame) -> None:
        """Seed the table with historical requests unless it is already initialized."""
        self.requests.start_from(history)

    def load(self, log_lines: DataFrame) -> None:
        """Upsert requests keyed by line id. Reloading the same lines is idempotent.

        An incoming row replaces the existing row entirely. Invalid timestamps become null.
        """
        parsed = store(drop_accepted_raw_text(parse_access_log(log_lines)).distinct())
        requests = get_accepted_rows(parsed.df).withColumns(
            {"request_id": col("line_id"), "datetime": log_time(col("datetime"))}
        )
        self.requests.upsert(requests)
        self.quarantine.upsert(get_rejected_rows(parsed.df))
        parsed.discard()
