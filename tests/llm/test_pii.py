"""All addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from linemill.llm import queries
from linemill.llm.boosting import BoostedTrees
from linemill.llm.pii import default_detector, fit_detector
from linemill.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, get_physical_plan

BASELINE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTIONS = {
    "😀 write to a.b@c.example, or 10.0.0.255.": "😀 write to [EMAIL], or [IP].",
    "+1 (555) 555-0100 4111111111111111": "[PHONE] [CARD]",
    "4111111111111111@mail.example!": "[EMAIL]!",
    "then kim [at] mail [dot] example wrote": "then [EMAIL] wrote",
    "Call (212) 555-0147 today": "Call [PHONE] today",
    "my SSN is 219-09-9999.": "my SSN is [NATIONAL_ID].",
    "pay DE00 1234 5678 9012 3456 78 now": "pay [BANK_ACCOUNT] now",
    "reach 2001:db8::8a2e:370 soon": "reach [IP] soon",
    f'set token = "{"9f8e7d6c5b" * 4}" here': 'set token = "[SECRET]" here',
    "use password=d740e3fe3fb13dfd73 here": "use password=[SECRET] here",
}
NON_PII_TEXTS = (
    f"see commit {'9f8e7d6c5b' * 4} for that",
    "your order 212-555-0147 has shipped",
    "about 4111111111111112 grains, 1700000000 seconds",
    "Version 2.0 of 2024-03-05 at 12:30:45, build 10.0.1904.256",
)


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def find_baseline_spans(text: str) -> list[str]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in BASELINE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_baseline_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@.. -+(_\n😀a0",
        "25",
        "256",
        "007",
        "1.2.",
        "3.4",
        "a@b.c",
        "+49 30",
        "4111 1111",
    ]
    fragments += ["4111111111111111", "4222222222222", "555-0100"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)),
    ]
    pii_df = queries.personal_data(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(pii_df))
    for row, text in zip(sorted(pii_df.collect()), texts, strict=True):
        spans = find_baseline_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in BASELINE_PATTERNS
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ), text
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_redacts_pii_and_preserves_other_text(spark, detector):
    long_texts = (
        "7" * 200_000,
        "1 " * 100_000,
        "x" * 200_000 + "@",
        "+1" + "(" * 100_000,
    )
    expected = REDACTIONS | {
        text: text for text in (*NON_PII_TEXTS, *EDGE_CASE_TEXTS, *long_texts)
    }
    expected["a@b.example " * 20_000] = "[EMAIL] " * 20_000
    expected["a@b" + ".c" * 50_000] = "[EMAIL]"
    docs = documents(spark, list(expected), [None] * len(expected))
    redacted_df = detector.redact(docs)
    assert redacted_df.columns == docs.columns
    expected_rows = [
        (text, None if text is None else len(text)) for text in expected.values()
    ]
    assert_same_rows(redacted_df.select("text", "n_chars"), expected_rows)
    assert detector.redact(docs.limit(0)).count() == 0


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(spark, 9500).exceptAll(
        generate_synthetic_examples(spark)
    )
    rows = held_out_df.select(
        "spans", detector.spans(col("text")).alias("found")
    ).collect()
    expected, predicted = (
        {
            (n, span.kind, span.start, span.end)
            for n, row in enumerate(rows)
            for span in row[name]
        }
        for name in ("spans", "found")
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (300, 4))
    labels = ((features[:, 0] > 2) ^ (features[:, 2] > 1)).astype(int)
    model = BoostedTrees.fit(features, labels, np.ones(len(features)), trees=10)
    assert ((model.margins(features) > 0) == labels).all()
    features_df = make_df(
        spark, [(row,) for row in features.tolist()], "features array<int>"
    )
    margins = [
        row[0] for row in features_df.select(model.margin(col("features"))).collect()
    ]
    assert margins == pytest.approx(model.margins(features))


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_detector(generate_synthetic_examples(spark, 0))
