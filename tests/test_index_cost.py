"""Per-task data volume and edge cases for building the word index, on synthetic text."""

import pyarrow.parquet as pq
import pytest

from linemill.analyses import word_index
from linemill.operators import ordering
from linemill.sources.lines import LINE_SCHEMA
from linemill.storage.scratch import store
from tests.support import assert_same_rows, make_df, make_lines_df


def test_task_count_scales_with_input_size(spark, settings, monkeypatch, tmp_path):
    settings("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(word_index, "TEXT_BYTES_PER_TASK", 4_000, raising=False)
    block_sizes = []

    def spy_store(*args, **metrics):
        blocks = store(*args, **metrics)
        block_sizes.extend(
            size for _, size in blocks.df.groupBy(ordering.BLOCK).count().collect()
        )
        return blocks

    monkeypatch.setattr(ordering, "store", spy_store)
    lines_df = make_lines_df(spark, [f"the {n % 1_000:03}" for n in range(10_000)])
    word_index.build_index(lines_df, str(tmp_path / "index"), piece_size=100)
    assert max(block_sizes) < 2_000

    parts = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("index/part-*"))
    ]
    assert max(sum(len(row["positions"]) for row in part) for part in parts) < 2_000
    actual = [
        (row["word"], row["piece"], row["positions"]) for part in parts for row in part
    ]
    rare_rows = [
        (f"{n:03}", 0, list(range(2 * n + 2, 20_001, 2_000))) for n in range(1_000)
    ]
    frequent_rows = [
        ("the", n, list(range(200 * n + 1, 200 * n + 200, 2))) for n in range(100)
    ]
    assert actual == rare_rows + frequent_rows


def test_handles_null_and_duplicate_lines(spark, tmp_path):
    rows = [
        (1, "a", "x y"),
        (2, "a", None),
        (3, "a", " ?! "),
        (4, "a", "X"),
        (4, "a", "X"),
    ]
    rows += [(5, None, "y"), (None, None, "z y"), (6, "wordless", "")]
    index_df = word_index.build_index(
        make_df(spark, rows, LINE_SCHEMA), str(tmp_path / "index"), 2
    )
    named_file_rows = [("x", "a", 0, [1, 3]), ("x", "a", 1, [4]), ("y", "a", 0, [2])]
    assert_same_rows(
        index_df, [*named_file_rows, ("z", None, 0, [1]), ("y", None, 0, [2, 3])]
    )


@pytest.mark.parametrize("lines", [[], [None], ["", "..."]])
def test_text_without_words_produces_empty_index(spark, tmp_path, lines):
    assert word_index.build_index(
        make_lines_df(spark, lines), str(tmp_path / "index")
    ).isEmpty()
