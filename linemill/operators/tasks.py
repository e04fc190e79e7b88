"""Helpers for running this library's NumPy and Arrow code inside Spark tasks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linemill.storage import files, scratch

Batches = Iterable[pa.RecordBatch]

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those added later."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was loaded from an archive that Spark already distributes.
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = (
        f"{scratch.get_shared_folder(spark)}/linemill/library-{uuid.uuid4().hex}.zip"
    )
    files.create(spark, archive_path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, archive_path))
    _contexts_with_library.add(context)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply `function` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)
