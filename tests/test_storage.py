from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, raise_error, udf

from linemill.storage import files, scratch, sinks
from linemill.storage.table import Table
from tests.support import assert_same_rows, make_df, read_output_lines

SCHEMA = "id bigint, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    """Return an empty table partitioned by id range, with ten ids per partition."""
    return Table(spark, str(tmp_path / "table"), SCHEMA, floor(col("id") / 10))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.scope(spark):
        stored = scratch.store(spark.range(5), total=F.sum("id"))
        assert (stored.rows, stored.metrics) == (5, {"total": 10})
        part_file = stored.df.inputFiles()[0]
        assert scratch.get_shared_folder(spark).removeprefix("file:") in part_file
        assert files.exists(spark, part_file)
    assert not files.exists(spark, part_file)
    assert files.exists(spark, scratch.get_shared_folder(spark))


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_text_output_is_ordered_across_part_files(spark, tmp_path, as_if_large):
    sinks.write_tsv(
        spark.range(500).repartition(5), str(tmp_path / "out"), [desc("id")]
    )
    assert len(list(tmp_path.glob("out/part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == [str(i) for i in reversed(range(500))]


def test_existing_output_is_backed_up_and_survives_failed_write(spark, tmp_path):
    output = tmp_path / "out"
    output.mkdir()
    (output / "precious.txt").write_text("old")
    sinks.replace_csv(
        make_df(spark, [(' a,"b" ', 1)], "name string, n int"), str(output)
    )
    assert read_output_lines(output) == ['" a,""b"" ",1']
    assert [
        path.read_text() for path in tmp_path.glob("_out.previous-*/precious.txt")
    ] == ["old"]

    with pytest.raises(Exception, match="broken"):
        sinks.replace_csv(
            spark.range(1).select(raise_error("broken").cast("int")), str(output)
        )
    assert read_output_lines(output) == ['" a,""b"" ",1']


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("id", "bigint"), ("amount", "bigint")]
    assert table.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.upsert(make_df(spark, [(1, 1), (2, 2), (11, 11)], SCHEMA), ["id"])
    partitions_before = table.listing()
    table.upsert(make_df(spark, [(2, None), (21, 21)], SCHEMA), ["id"])
    assert_same_rows(table.read(), [(1, 1), (2, None), (11, 11), (21, 21)])
    assert table.listing()[1] == partitions_before[1]
    assert_same_rows(table.read([0], before=1), [(1, 1), (2, 2)])


@pytest.mark.parametrize("task_size, file_count", [("64m", 1), ("20k", 4)])
def test_append_evaluates_rows_once_and_splits_only_large_partitions(
    spark, table, settings, task_size, file_count
):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", task_size)
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def make_skewed_id(amount):
        udf_calls.add(1)
        return 0 if amount % 1000 else 10

    amounts_df = spark.range(40_000, numPartitions=4).toDF("amount")
    table.append(
        amounts_df.withColumn("id", make_skewed_id.asNondeterministic()("amount"))
    )
    assert udf_calls.value == table.read().count() == 40_000
    assert len(table.read([0]).inputFiles()) == file_count


def test_each_version_is_applied_once(spark, table):
    for version in (0, 0, 1, 1, 0):
        table.add_up(make_df(spark, [(1, 5), (1, 1)], SCHEMA), ["id"], version)
    assert_same_rows(table.read(), [(1, 12)])


def test_uncommitted_update_has_no_effect(spark, table, monkeypatch):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    table.append(make_df(spark, [(1, 1)], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "rename", raise_interrupt)
        table.overwrite(make_df(spark, [(2, 2)], SCHEMA))
    assert_same_rows(table.read(), [(1, 1)])
    (orphaned_dir,) = table.unused_folders()
    assert Path(orphaned_dir).is_dir()

    table.overwrite(make_df(spark, [(33, 3)], SCHEMA))
    assert_same_rows(table.read(), [(33, 3)])
