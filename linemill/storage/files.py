"""File utilities for Hadoop-compatible file systems: HDFS, object stores and local disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Writer options that force the _SUCCESS marker for `is_complete`, even if the cluster disables it.
MARK_COMPLETION = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with `FileExistsError` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield names matching a glob in descending order, fetching each lazily from the JVM."""
    file_system, hadoop_path = resolve(spark, pattern)
    for status in reversed(file_system.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if `target` exists."""
    require_absent(spark, target)
    file_system, target_path = resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    create(spark, path, text.encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a staging path and renaming it."""
    staging_path = _hidden_sibling_path(path, "draft")
    file_system, hadoop_path = resolve(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, staging_path, path)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`, which the caller must have named and created in this run."""
    file_system, hadoop_path = resolve(spark, folder)
    file_system.delete(hadoop_path, True)


def move_to_backup(spark: SparkSession, folder: str) -> None:
    """Move `folder`, if it exists, to a sibling backup named `_<name>.previous-<id>`.

    Nothing is deleted, so a mistyped output path cannot cause data loss.
    """
    if exists(spark, folder):
        rename(spark, folder, _hidden_sibling_path(folder, "previous"))


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path whose contents replace `folder` if the block succeeds."""
    staging_path = _hidden_sibling_path(folder, "draft")
    yield staging_path
    move_to_backup(spark, folder)
    rename(spark, staging_path, folder)


def _hidden_sibling_path(path: str, label: str) -> str:
    """Return a unique sibling of `path`, prefixed with an underscore so Spark readers skip it."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # Replace "=" because Spark would otherwise still treat the name as a partition directory.
    return (
        f"{parent}{separator}_{name.replace('=', '-')}.{label}-{uuid.uuid4().hex[:12]}"
    )
