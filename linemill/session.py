"""SparkSession setup for the command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only when neither the cluster nor the caller has set a value.
DEFAULT_SPARK_CONFIG = {
    # Use RocksDB because streaming state (one entry per word or host) outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism are left to `spark-submit`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(config or {}))
        .getOrCreate()
    )
    for key, value in DEFAULT_SPARK_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
