import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm import queries
from linemill.llm.decontamination import decontaminate, find_matches, leaked_items
from linemill.llm.suffix_array import Shard, build_suffix_array
from linemill.llm.tables import SCHEMAS
from linemill.llm.words import Words
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, text_of
from tests.support import make_df, collect_rows

WORD_LISTS = st.lists(st.lists(st.sampled_from("abc"), max_size=14), max_size=4)
ITEM = generate_words("item", 30)
BENCHMARK = [
    *[(10, text_of(ITEM))] * 2,
    (9, text_of(ITEM[5:20])),
    (2, "Short, ÄB question?"),
    (3, "la " * 40),
    (None, text_of(generate_words("nameless", 12))),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    text_of(generate_words(0, 7), ITEM, generate_words(1, 5)),
    "-".join(ITEM[3:13]).replace("a", "A"),
    text_of(ITEM[:9], ["break"], ITEM[21:]),
    "a SHORT Äb question",
    "a short äb question",
    text_of(generate_words("nameless", 12)),
    *EDGE_CASE_TEXTS,
]


@given(st.lists(st.integers(0, 2), max_size=200))
def test_suffix_array_matches_naive_sort(values):
    tokens = [*values, 3]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(WORD_LISTS.filter(len), WORD_LISTS, st.integers(1, 4))
def test_shard_finds_exactly_the_maximal_matches(docs, items, window):
    expected = set()
    for doc_index, doc in enumerate(docs):
        for item_index, item in enumerate(items):
            for i, j in np.ndindex(len(doc), len(item)):
                match_mask = [a == b for a, b in zip(doc[i:], item[j:])]
                length = [*match_mask, False].index(False)
                extends_left = i and j and doc[i - 1] == item[j - 1]
                if length >= min(window, len(item)) and not extends_left:
                    expected.add((doc_index, i, length, item_index, j))
    doc_words, item_words = (
        Words(pa.array(map(" ".join, texts), pa.string())) for texts in (docs, items)
    )
    assert sorted(zip(*Shard(doc_words).matches(item_words, window))) == sorted(
        expected
    )


def test_query_matches_sql_on_edge_cases(spark, tmp_path):
    rows = corpus.make_document_rows(TEXTS)
    warehouse_dir = corpus.write_corpus(tmp_path, documents=rows, benchmark=BENCHMARK)
    overlap_df = queries.benchmark_overlap(spark, warehouse_dir)
    corpus.assert_leading_columns_match_sql(
        overlap_df, queries.BENCHMARK_OVERLAP_SQL, warehouse_dir
    )


def test_query_matches_sql_on_sample_data(spark, data_dir):
    warehouse_dir = str(data_dir / "sf0.001")
    overlap_df = queries.benchmark_overlap(spark, warehouse_dir)
    corpus.assert_leading_columns_match_sql(
        overlap_df, queries.BENCHMARK_OVERLAP_SQL, warehouse_dir
    )


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_locates_matches_and_removes_contaminated_documents(spark, block_bytes):
    texts = [*TEXTS, TEXTS[0], TEXTS[2]]
    ids = [*range(len(TEXTS)), 0, None]
    docs_df = documents(spark, texts, ids)
    benchmark_df = make_df(spark, BENCHMARK, SCHEMAS["benchmark"])
    leaks_df = leaked_items(
        find_matches(docs_df, benchmark_df, block_bytes=block_bytes)
    )
    assert {(10, 3, 30, 0, 7, 0), (9, 2, 15, 0, 12, 0), (2, 1, 3, 3, 1, 0)} <= set(
        collect_rows(leaks_df)
    )

    clean_df = decontaminate(docs_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == docs_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {
        2,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        None,
    }


def test_empty_tables(spark):
    benchmark_df = make_df(spark, BENCHMARK, SCHEMAS["benchmark"])
    assert decontaminate(documents(spark, TEXTS), benchmark_df.limit(0)).count() == len(
        TEXTS
    )
    assert find_matches(documents(spark, []), benchmark_df).count() == 0
