"""A partitioned Parquet table with atomic commits for batch loads and streaming jobs.

Overwriting Parquet in place deletes before it writes, so a failure in between loses data.
Instead, each update writes the affected partitions to a new directory and then commits a small
manifest (the listing) that maps every partition to its current directories:

    <path>/versions/0000000007.json
    <path>/data/<id>/part=<partition>/*.parquet

An update that fails before its manifest is written has no effect. Concurrent writers are not
supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    pmod,
    shiftright,
    unix_date,
)
from pyspark.sql.types import StructType

from linemill.operators.rows import create_empty_df
from linemill.storage import files
from linemill.storage.scratch import store

PARTITION_COLUMN = "part"
ID_RANGE_BITS = 32
ID_PARTITIONS = 4_096

PartitionListing = dict[int, list[str]]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def partition_by_id_range(id_col: str) -> Column:
    """Partition monotonically increasing IDs by range so new rows affect few partitions."""
    return pmod(shiftright(id_col, ID_RANGE_BITS), lit(ID_PARTITIONS))


def partition_by_period(date: Column, days: int) -> Column:
    """Partition by intervals of `days` days since the Unix epoch. Null dates go to partition 0."""
    return coalesce(floor(unix_date(date.cast("date")) / days), lit(0))


class Table:
    """A versioned table at `path`. `partition_expr` must evaluate to a non-null integer.

    Each update commits the next version, or an explicitly given one. The update is skipped if the
    table has already reached that version, so passing a streaming batch ID as the version makes
    writes idempotent when a batch is replayed after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partitioned = partition_expr is not None
        self.partition = partition_expr if self.partitioned else lit(0)
        self._written: set[str] = set()

    def version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below `before`, if given), or None."""
        names = files.iter_names_descending(
            self.spark, f"{self.path}/versions/[0-9]*.json"
        )
        versions = (int(name.removesuffix(".json")) for name in names)
        return next(
            (version for version in versions if before is None or version < before),
            None,
        )

    def listing(self, before: int | None = None) -> PartitionListing:
        """Return each partition's directories in the latest version (below `before`, if given)."""
        version = self.version(before)
        if version is None:
            return {}
        manifest = json.loads(files.read_text(self.spark, self._listing_path(version)))
        return {int(partition): paths for partition, paths in manifest.items()}

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions of the latest version (below `before`, if given)."""
        manifest = self.listing(before)
        selected = manifest if partitions is None else partitions
        paths = [
            f"{self.path}/data/{name}"
            for part in selected
            for name in manifest.get(part, [])
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(
        self, df: DataFrame, version: int | None = None, grouped: bool = False
    ) -> None:
        """Append rows without rewriting existing data.

        Set `grouped` to skip the shuffle if `df` is already clustered by partition.
        """
        self.replace(df, (), version, grouped)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int],
        version: int | None = None,
        grouped: bool = False,
    ) -> None:
        """Drop `partitions` and append `df` in one atomic commit."""
        self._commit(
            self._placed(df) if grouped else self._grouped(df), partitions, version
        )

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self.replace(df, self.listing(), version)

    def merge(
        self, df: DataFrame, merge_fn: MergeFunction, version: int | None = None
    ) -> None:
        """Replace the partitions affected by `df` with `merge_fn(existing_df, df)`.

        `df` is evaluated exactly once, as required for a stateful streaming micro-batch.
        """
        updates = store(
            df.select(*self.schema.names), partitions=collect_set(self.partition)
        )
        partitions = updates.metrics["partitions"]
        if partitions:
            self.replace(
                merge_fn(self.read(partitions), updates.df), partitions, version
            )
        updates.discard()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by `keys`. The keys must determine the partition."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
                updates_df
            )

        self.merge(df, apply_updates)

    def add_up(self, df: DataFrame, keys: Sequence[str], version: int) -> None:
        """Increment the stored totals for each key by the non-key columns of `df`."""
        sums = [
            F.sum(name).alias(name) for name in self.schema.names if name not in keys
        ]

        def sum_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.unionByName(updates_df).groupBy(*keys).agg(*sums)

        self.merge(df, sum_by_key, version)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest version, for retention cleanup."""
        active = {path for paths in self.listing().values() for path in paths}
        active_commit_ids, unused = {path.split("/")[0] for path in active}, []
        for name in files.list_names(self.spark, f"{self.path}/data"):
            if name in active_commit_ids:
                children = files.list_names(self.spark, f"{self.path}/data/{name}")
                unused += sorted(
                    {f"{name}/{child}" for child in children if "=" in child} - active
                )
            else:
                unused.append(name)
        return [f"{self.path}/data/{name}" for name in unused]

    def free_superseded(self) -> list[str]:
        """Delete only the unreferenced directories this instance wrote, and return their paths."""
        stale_paths = sorted(self._written.intersection(self.unused_folders()))
        for path in stale_paths:
            files.remove_owned_folder(self.spark, path)
        return stale_paths

    def _placed(self, df: DataFrame) -> DataFrame:
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        return typed_df.withColumn(PARTITION_COLUMN, self.partition)

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance, coalescing small partitions and splitting large ones, for few, even files."""
        output_df = self._placed(df)
        if not self.partitioned:
            return output_df
        return output_df.hint("rebalance", PARTITION_COLUMN)

    def _commit(
        self, df: DataFrame, dropped: Collection[int], version: int | None
    ) -> None:
        latest_version = self.version()
        next_version = 0 if latest_version is None else latest_version + 1
        version = next_version if version is None else version
        if version < next_version:
            return
        commit_id = uuid.uuid4().hex
        df.write.partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/data/{commit_id}")
        self._written.add(f"{self.path}/data/{commit_id}")

        manifest = {
            part: paths for part, paths in self.listing().items() if part not in dropped
        }
        for child in files.list_names(self.spark, f"{self.path}/data/{commit_id}"):
            column, _, value = child.partition("=")
            if column == PARTITION_COLUMN:
                manifest.setdefault(int(value), []).append(f"{commit_id}/{child}")
                self._written.add(f"{self.path}/data/{commit_id}/{child}")
        files.create_text(self.spark, self._listing_path(version), json.dumps(manifest))

    def _listing_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"
