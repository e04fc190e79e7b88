"""Tests for the `linemill.llm` CLI. All texts are synthetic."""

import pytest

from linemill.llm.__main__ import QUERIES, main
from linemill.llm.token_files import read_tokens
from tests.llm import corpus
from tests.support import assert_same_rows


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    warehouse_dir = corpus.write_corpus(tmp_path, conversations=[(1, 0, "user", "hi")])
    argv = ["training_chats", warehouse_dir, output_dir := str(tmp_path / "chats")]
    main(argv)
    with pytest.raises(FileExistsError):
        main(argv)
    expected = [(1, "<|im_start|>user<|im_sep|>hi<|im_end|>\n")]
    assert_same_rows(spark.read.parquet(output_dir).select("conv_id", "text"), expected)


def test_token_files_persist_after_command_finishes(spark, tmp_path):
    warehouse_dir = corpus.write_corpus(
        tmp_path, documents=corpus.make_document_rows(["Hello world", None])
    )
    main(
        [
            "token_file_index",
            warehouse_dir,
            str(tmp_path / "index"),
            str(tmp_path / "tokens"),
        ]
    )
    tokens_df = read_tokens(spark, str(tmp_path / "tokens"))
    assert_same_rows(tokens_df, [(0, 0, 3, [15496, 995, 0]), (1, 3, 1, [0])])
