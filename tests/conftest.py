import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linemill.storage import files, scratch
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # These four settings only reduce per-query overhead, which dominates on tiny datasets.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a zone with daylight saving time to expose results that depend on the time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch.scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the warehouses sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    for key, value in LARGE_DATA_SETTINGS.items():
        settings(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test on both the small-table (broadcast) and large-table (shuffle) join paths."""
    if request.param == "shuffle":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject and expect a failure just before a block's n-th table commit (zero-based)."""

    @contextmanager
    def inject_failure(commit_index):
        original_create_text = files.create_text
        commit_counter = itertools.count()

        def commit_or_fail(*args):
            if next(commit_counter) == commit_index:
                raise RuntimeError("stopped")
            original_create_text(*args)

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(files, "create_text", commit_or_fail)
            yield

    return inject_failure


@pytest.fixture
def stop_after_each_commit(monkeypatch):
    """Inject a failure immediately after every table commit within a block."""

    @contextmanager
    def inject_failure():
        original_create_text = files.create_text

        def commit_and_fail(*args):
            original_create_text(*args)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(files, "create_text", commit_and_fail)
            yield

    return inject_failure
