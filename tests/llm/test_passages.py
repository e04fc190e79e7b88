import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from linemill.llm import queries, tables
from linemill.llm.compact_windows import cartesian_windows
from linemill.llm.passages import PassageSearch
from linemill.llm.repeated_keys import map_duplicate_key_rows
from linemill.llm.tables import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    make_document_rows,
    documents,
    generate_words,
    text_of,
)
from tests.support import assert_same_rows, collect_rows, shuffle_writes


@given(st.lists(st.integers(0, 6), max_size=40), st.integers(0, 40), st.integers(1, 6))
def test_each_long_subsequence_is_in_exactly_one_window(values, boundary, min_length):
    boundary = min(boundary, len(values))
    starts = [0, boundary]
    stops = [boundary, len(values)]
    hashes = np.array(values, np.uint64) << np.uint64(40)
    windows = cartesian_windows(hashes, starts, stops, min_length)
    covered = [
        (i, j, values[centre])
        for left, centre, stop in windows.T
        for i in range(left, centre + 1)
        for j in range(max(centre + 1, i + min_length), stop + 1)
    ]
    assert sorted(covered) == [
        (i, j, min(values[i:j]))
        for start, stop in zip(starts, stops)
        for i in range(start, stop)
        for j in range(i + min_length, stop + 1)
    ]


def find_duplicate_words(texts: dict, near: bool) -> set:
    """Return (doc_id, word index) pairs in 50-word windows that match an earlier document.

    Matches must be exact, or have a Jaccard similarity of at least 0.8 if `near` is set.
    """
    duplicates = set()
    inverted_index = defaultdict(set)
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().lower().split()
        width = 5 if near else 50
        shingles = [
            hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)
        ]
        windows = [
            frozenset(shingles[i : i + 51 - width]) for i in range(len(words) - 49)
        ]
        for start, window in enumerate(windows):
            candidates = set().union(
                *(inverted_index[shingle] for shingle in sorted(window)[:10])
            )
            if any(
                5 * len(window & other) >= 4 * len(window | other)
                for other in candidates
            ):
                duplicates |= {
                    (doc_id, word_index) for word_index in range(start, start + 50)
                }
        for window in windows:
            for shingle in sorted(window)[:10]:
                inverted_index[shingle].add(window)
    return duplicates


def get_reported_words(passages: list, texts: dict) -> set:
    return {
        (row.doc_id, word_index)
        for row in passages
        for word_index, word in enumerate(
            re.finditer(rb"\S+", texts[row.doc_id].encode())
        )
        if row.start_byte <= word.start() < row.end_byte
    }


def test_finds_all_exact_duplicates_and_most_near_duplicates(spark):
    rng, texts = random.Random(0), []
    lines = [generate_words(f"line {i}", 9) for i in range(40)]
    texts += [
        text_of(generate_words(f"a{n}", 45), line, generate_words(f"b{n}", 45))
        for n, line in enumerate(lines)
    ]
    for i in range(30):
        # Each line of this passage first appears in a different earlier document.
        composite = [word for line in rng.sample(lines, 6) for word in line][:50]
        passage = generate_words(f"passage {i}", rng.randint(50, 150))
        mutated = mutate_words(passage, range(rng.randrange(45), 150, 55))
        for variant, words in enumerate(
            (composite, composite, passage, mutated, passage[:40])
        ):
            texts.append(
                text_of(generate_words(f"c{i} {variant}", rng.randint(0, 40)), words)
            )
    texts = dict(enumerate(texts))
    matches = PassageSearch().find(documents(spark, list(texts.values()))).collect()
    reported = get_reported_words(matches, texts)
    near_duplicates = find_duplicate_words(texts, near=True)
    assert find_duplicate_words(texts, near=False) <= reported <= near_duplicates
    assert len(reported) >= 0.95 * len(near_duplicates)
    assert all(
        row.source_doc_id < row.doc_id and row.similarity >= 0.8 for row in matches
    )


def test_finds_near_duplicates_composed_of_frequent_lines(spark):
    # Synthetic data: every line appears in earlier documents, and each copy has one word changed.
    rng = random.Random(1)
    lines = [generate_words(f"line {i}", 20) for i in range(40)]
    texts = [
        text_of(generate_words(f"a{n}", 20), lines[n % 40], generate_words(f"b{n}", 20))
        for n in range(200)
    ]
    for _ in range(40):
        passage = [word for line in rng.sample(lines, 4) for word in line]
        texts += [text_of(passage), text_of(mutate_words(passage, [40]))]
    for i in range(10):
        # The earliest documents win the candidate vote but fall below the similarity threshold.
        passage = generate_words(f"passage {i}", 80)
        texts += [
            text_of(mutate_words(passage, positions))
            for positions in ([31, 46], [33, 48], [], [40])
        ]
    texts = dict(enumerate(texts))
    matches = PassageSearch().find(documents(spark, list(texts.values()))).collect()
    reported = get_reported_words(matches, texts)
    near_duplicates = find_duplicate_words(texts, near=True)
    assert len(reported) == len(near_duplicates) and reported == near_duplicates


def test_query_finds_all_exact_duplicates_in_sample_data(spark, data_dir, as_if_large):
    corpus_dir = str(data_dir / "sf0.01")
    texts = dict(
        collect_rows(table(spark, corpus_dir, "documents").select("doc_id", "text"))
    )
    reported = get_reported_words(
        queries.repeated_passages(spark, corpus_dir).collect(), texts
    )
    assert set() < find_duplicate_words(texts, near=False) <= reported


def test_removes_later_duplicates_and_preserves_edge_case_rows(spark):
    shared = text_of(generate_words("shared", 70))
    unique = text_of(generate_words("own", 60))
    rows = [
        (1, shared),
        *[(2, f"{shared}\n")] * 2,
        (2, unique),
        (None, shared),
        (3, f" {shared}"),
    ]
    rows += enumerate([*EDGE_CASE_TEXTS, "la " * 20_000], 10)
    ids, texts = zip(*rows)
    docs = documents(spark, texts, ids)
    cleaned_df = PassageSearch().remove(docs)
    assert cleaned_df.columns == docs.columns
    expected_texts = [shared, "\n", "\n", unique, shared, " ", *EDGE_CASE_TEXTS, " "]
    expected_rows = [(*row, "mine") for row in make_document_rows(expected_texts, ids)]
    assert_same_rows(cleaned_df.select(*docs.columns[:5], "cuts"), expected_rows)


def test_empty_table(spark):
    assert PassageSearch().remove(documents(spark, [])).count() == 0


def test_prunes_unique_windows_and_candidates_that_only_share_lines(spark, monkeypatch):
    # Synthetic data: every document concatenates frequent lines, but no passage is duplicated.
    lines = [generate_words(f"line {i}", 18) for i in range(13)]
    texts = [
        text_of(
            *(lines[(start + n * step) % 13] for n in (0, 1, 3)),
            generate_words(f"{start} {step}", 400),
        )
        for start in range(13)
        for step in range(1, 7)
    ]
    stored, original_store = [], tables.store
    monkeypatch.setattr(
        tables, "store", lambda df: stored.append(original_store(df)) or stored[-1]
    )
    assert PassageSearch().find(documents(spark, texts)).count() == 0
    num_windows = next(entry.rows for entry in stored if "is_first" in entry.df.columns)
    assert 0 < num_windows < 20 * len(texts)
    num_candidates, num_compared = [
        entry.rows for entry in stored if entry.df.columns == ["our", "their"]
    ][:2]
    assert num_candidates > 50 and num_compared == 0


def test_keeps_duplicate_key_rows_across_batches_and_tasks(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 9000 THEN id % 6000 ELSE id END AS key"
    )
    df = spark.range(30_000, numPartitions=7).selectExpr(
        key_expr, "id", "id % 2 = 0 AS even"
    )
    result_df = map_duplicate_key_rows(
        df, iter, "key long, id long, even boolean", "key"
    )
    duplicate_keys_df = df.groupBy("key").count().filter("count > 1")
    assert sorted(result_df.collect()) == sorted(
        df.join(duplicate_keys_df, "key", "left_semi").collect()
    )


def test_small_input_shuffle_record_count_is_independent_of_partition_count(
    spark, settings
):
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key"
    )
    record_counts = []
    for partitions in ("16", "200"):
        settings("spark.sql.shuffle.partitions", partitions)
        with shuffle_writes(spark) as metrics:
            assert (
                len(map_duplicate_key_rows(df, iter, "key long", "key").collect())
                == 15_000
            )
        record_counts.append(metrics["rows"])
    assert record_counts[0] == record_counts[1]


def test_drops_duplicate_keys_with_a_single_owner(spark):
    # Three partitions of four rows. Key 3 has owners 7 and 8 in one partition, and 7 in another.
    keys = [1, 1, 2, 2, 3, 3, 2, 4, 3, 4, 5, 6]
    owners = [7, 7, 7, 7, 7, 8, 8, 9, 7, 9, 7, 7]
    df = spark.range(12, numPartitions=3).selectExpr(
        f"array{tuple(keys)}[id] + 0L AS key", f"array{tuple(owners)}[id] + 0L AS owner"
    )
    result_df = map_duplicate_key_rows(df, iter, "key long, owner long", "key", "owner")
    assert_same_rows(result_df, [row for row in zip(keys, owners) if row[0] in (2, 3)])
