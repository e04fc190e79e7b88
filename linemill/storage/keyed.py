"""An LSM-style table with one row per key and write cost roughly proportional to the update size.

Each upsert adds a *run* containing only the changed rows. Rows in newer runs supersede rows with
the same key in older runs. Runs of similar size are compacted, so a table of n rows has about
log n runs and each row is rewritten about log n times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, struct

from linemill.operators.joins import fits_broadcast, join_on, push_down_key_filter
from linemill.storage.scratch import Sized, store
from linemill.storage.table import Table

# A run is compacted with newer runs unless its row count exceeds their total times this ratio.
RUN_RATIO = 2


class KeyedTable:
    """A keyed table stored at `path`. Key matching is null-safe. See `Table` for versioning."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.runs = Table(spark, path, f"{schema}, _run bigint", col("_run"))
        self.columns = self.runs.schema.names[:-1]
        self.keys = list(keys)

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return self.runs.version()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`."""
        return self._newest(
            [self._run(run, before) for run in sorted(self.runs.listing(before))]
        )

    def lookup(self, lookup_keys: Sized, before: int | None = None) -> DataFrame:
        """Return the latest row for each key in `lookup_keys`, filtering before deduplication."""
        keys_df = lookup_keys.df.select(self.keys)
        join_keys_df = (
            broadcast(keys_df) if fits_broadcast(lookup_keys) else keys_df.distinct()
        )
        scan_df = push_down_key_filter(
            self.runs.read(before=before), lookup_keys, self.keys[0]
        )
        matched_df = join_on(
            scan_df, join_keys_df, self.keys, "left_semi", null_safe=True
        )
        latest_row = max_by(struct(*self.columns), "_run").alias("_newest")
        return matched_df.groupBy(self.keys).agg(latest_row).select("_newest.*")

    def start_from(self, df: DataFrame) -> None:
        """Load the initial rows without a shuffle. No-op if the table already has a version."""
        self.runs.append(df.withColumn("_run", lit(0)), version=0, grouped=True)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. `df` must have unique keys and is evaluated only once."""
        updates = store(df.select(self.columns))
        if updates.rows:
            latest = self.version()
            version = (
                (0 if latest is None else latest + 1) if version is None else version
            )
            runs_to_compact, total_rows = [], updates.rows
            for run in sorted(self.runs.listing(), reverse=True):
                if (run_rows := self._run(run).count()) > RUN_RATIO * total_rows:
                    break
                runs_to_compact = [run, *runs_to_compact]
                total_rows = total_rows + run_rows
            merged_df = self._newest([*map(self._run, runs_to_compact), updates.df])
            run_df = merged_df.sortWithinPartitions(self.keys).withColumn(
                "_run", lit(version)
            )
            self.runs.replace(run_df, runs_to_compact, version, grouped=True)
        updates.discard()

    def _run(self, run: int, before: int | None = None) -> DataFrame:
        return self.runs.read([run], before).select(self.columns)

    def _newest(self, run_dfs: list[DataFrame]) -> DataFrame:
        """Return the latest row per key from `run_dfs`, which are ordered oldest to newest."""
        if not run_dfs:
            return self.runs.read([]).select(self.columns)
        merged = newer = run_dfs[-1]
        for run in reversed(run_dfs[:-1]):
            visible = join_on(
                run, newer.select(self.keys), self.keys, "left_anti", null_safe=True
            )
            merged = merged.unionByName(visible)
            newer = newer.unionByName(run)
        return merged
