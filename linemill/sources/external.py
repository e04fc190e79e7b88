"""Read tables from an external store by keyspace and table name."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

REQUEST_SCHEMA = (
    "request_id bigint, host string, datetime timestamp_ntz, path string, bytes bigint"
)
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


@dataclass(frozen=True)
class ExternalStore:
    """A data source type (`kind`) and the reader options used to connect to it.

    * `cassandra` requires the Spark Cassandra Connector on the classpath, and the hosts in
      `spark.cassandra.connection.host`, set as a reader option or in the session config.
    * `jdbc` uses the keyspace as the database schema. It requires the `url` option, and reads in
      parallel when `partitionColumn`, `lowerBound`, `upperBound` and `numPartitions` are set.
    * `catalog` reads `keyspace.table` from the session catalog.
    * Any other kind is a file format. The keyspace is a directory containing `<table>.<kind>`.
    """

    kind: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, keyspace: str, table: str) -> DataFrame:
        """Read a table as a DataFrame. Spark pushes column pruning down to the source."""
        reader = spark.read.options(**self.options)
        if self.kind == "cassandra":
            return reader.load(format=CASSANDRA_FORMAT, keyspace=keyspace, table=table)
        if self.kind == "jdbc":
            return reader.load(format="jdbc", dbtable=f"{keyspace}.{table}")
        if self.kind == "catalog":
            return reader.table(f"{keyspace}.{table}")
        return reader.load(f"{keyspace}/{table}.{self.kind}", format=self.kind)
