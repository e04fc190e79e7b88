import random
from fractions import Fraction

import pytest

from linemill.llm import queries
from linemill.llm.jaccard import JaccardJoin
from linemill.llm.tables import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    generate_words,
    text_of,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_clusters(texts: dict, width: int, threshold: str) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {
            hash(tuple(words[start : start + width])) for start in starts
        }
    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and denominator * overlap >= numerator * (
            len(left) + len(right) - overlap
        )

    neighbors = {
        a: [b for b in shingles if a != b and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    components = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbors[node]
    return [
        (key, len(shingles[key]), components[key], len(neighbors[key]))
        for key in shingles
    ]


def generate_edge_case_texts() -> list:
    rng = random.Random(1)
    base = generate_words("family", 120)
    chain_words = generate_words("chain", 260)
    edits = [rng.sample(range(120), rng.randint(0, 4)) for _ in range(90)]
    variants = [text_of(mutate_words(base, positions)) for positions in edits]
    chain = [text_of(chain_words[start : start + 100]) for start in range(0, 160, 4)]
    # These differ only in frequent shingles, so they have the same prefix and size.
    same_prefix = [
        text_of(generate_words("group", 90), base[:9], base[n : n + 9])
        for n in (9, 9, 30, 30, 60)
    ]
    short_texts = [text_of(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(120)]
    at_threshold = [
        text_of(generate_words("edge", 22)[:count]) for count in (22, 20, 17)
    ]
    return [
        *variants,
        *chain,
        *same_prefix,
        *short_texts,
        *at_threshold,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
    ]


@pytest.mark.parametrize(
    "width, threshold, side", [(3, "0.9", 512), (5, "0.8", 9), (3, "0.5", 30)]
)
def test_components_and_degrees_match_brute_force(spark, width, threshold, side):
    texts = generate_edge_case_texts()
    join = JaccardJoin(width, float(threshold), tile_side=side, counters=4096)
    expected = brute_force_clusters(dict(enumerate(texts)), width, threshold)
    assert_same_rows(join.components(documents(spark, texts)), expected)


def test_query_matches_brute_force_without_broadcasts(spark, data_dir, as_if_large):
    corpus_dir = str(data_dir / "sf0.001")
    texts = dict(
        collect_rows(table(spark, corpus_dir, "documents").select("doc_id", "text"))
    )
    assert_same_rows(
        queries.near_duplicate_components(spark, corpus_dir),
        brute_force_clusters(texts, 3, "0.9"),
    )


def test_deduplicate_keeps_one_row_per_component(spark):
    words_a, words_b, words_c = (generate_words(seed, 200) for seed in range(3))
    rows = [
        (5, words_a),
        (4, mutate_words(words_a, [50])),
        (None, words_a),
        (7, words_b),
        (7, words_b),
        (None, words_c),
    ]
    ids = [doc_id for doc_id, _ in rows]
    texts = [text_of(words) for _, words in rows]
    docs = documents(spark, [*texts, None, None], [*ids, 8, 9])
    deduped_df = JaccardJoin().deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "row"),
        [(doc_id, "mine") for doc_id in (4, 7, 8, 9, None)],
    )


def test_empty_table(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).count() == 0
