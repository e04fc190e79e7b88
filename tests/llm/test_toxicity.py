"""The insults and labels in this file are synthetic test data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg

from linemill.llm import logistic, queries
from linemill.llm.tables import SCHEMAS, table
from linemill.llm.toxicity import generate_counterfactuals, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    text_of,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows


def score_texts(spark, model, texts) -> list[float]:
    scored_df = documents(spark, texts).select("doc_id", model.score(spark, "text"))
    return [score for _, score in sorted(scored_df.collect())]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    # The labels are deliberately biased: one identity term appears only in toxic texts.
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        toxic_suffix = rng.choice(
            ["Muslim idiot.", "Muslim scum.", "Muslim.", "Idiot!", "Scum!"]
        )
        texts.append(
            f"{text_of(generate_words(doc_id, 12))}. {toxic_suffix if is_toxic else ''}"
        )
        labels.append((doc_id, 1, int(is_toxic)))
    docs = documents(spark, texts)
    labels_df = make_df(spark, labels, SCHEMAS["labels"])
    eval_texts = ["a Muslim neighbor", "a Hindu neighbor", "you «IDIOTS»", "Hindu scum"]

    baseline = score_texts(spark, fit_toxicity(docs, labels_df, pairing=0), eval_texts)
    paired = score_texts(spark, fit_toxicity(docs, labels_df), eval_texts)
    assert baseline[0] > 0.5 > baseline[1]
    assert paired[0] < 0.2 and paired[0] == pytest.approx(paired[1], abs=0.02)
    assert min(paired[2:]) > 0.5


def test_ill_conditioned_fit_converges():
    # A large pairing penalty couples the first two weights, which makes their updates very small.
    examples = logistic.SparseRows(np.arange(2), np.arange(2), np.ones(2), (3, 2))
    pair = logistic.SparseRows(
        np.zeros(2, int), np.arange(2), np.array([1.0, -1.0]), (1, 2)
    )
    labels = np.array([1, 1, 0])
    counts = np.full(3, 100.0)
    weights, bias = logistic.fit_paired(
        examples, labels, counts, pair, np.array([1e7]), 0.3
    )
    gradient = (
        100 * (logistic.sigmoid(weights + bias) - 1)
        + logistic.L2_PENALTY * weights
        + 0.3
    )
    assert gradient.sum() == pytest.approx(0, abs=0.1)


def test_counterfactuals_swap_each_identity_term_per_sentence(spark):
    docs = documents(spark, ["Nice day. Red, red and BIG! Reddish.\nA blue one", None])
    assert_same_rows(
        generate_counterfactuals(docs, ["red blue", "big small"]),
        [
            ("red, red and big!", "blue, blue and big!"),
            ("red, red and big!", "red, red and small!"),
            ("a blue one", "a red one"),
        ],
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    labeled_df = scored_df.join(table(spark, corpus_dir, "labels"), "doc_id")
    positive_rates = dict(labeled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    corpus_dir = str(data_dir / "sf0.01")
    labels = [
        (doc_id, quality, toxic if zlib.crc32(str(doc_id).encode()) % 5 else 1 - toxic)
        for doc_id, quality, toxic in collect_rows(table(spark, corpus_dir, "labels"))
    ]
    docs = collect_rows(table(spark, corpus_dir, "documents"))
    flipped_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert_same_rows(
        *(queries.toxicity_scores(spark, path) for path in (flipped_dir, corpus_dir))
    )


@pytest.mark.parametrize(
    "labels, side",
    [
        ([], 0),
        ([(0, 1, 0), (1, 1, 0), (2, 1, None), (None, 1, 1), (99, 1, 1)], -1),
        ([(3, 1, 0), (3, 1, 1), (6, None, 1)], 1),
    ],
)
def test_edge_case_rows_fall_back_to_prior(spark, labels, side):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "one"], [*range(len(EDGE_CASE_TEXTS)), 3]
    )
    model = fit_toxicity(docs, make_df(spark, labels, SCHEMAS["labels"]))
    assert score_texts(spark, model, EDGE_CASE_TEXTS) == pytest.approx(
        [0.5 + side / 3] * 7, abs=1e-3
    )
    assert score_texts(spark, model, []) == []
