"""Detect and redact PII using only built-in column expressions.

Generators produce candidate spans, which may overlap. Base spans, which match a strict format, are
always accepted. The rest are scored by gradient-boosted trees on format and context features, then
filtered by a calibrated threshold per kind. Rows are processed independently with no shuffle, so
ids, duplicate rows and other columns have no effect. A null text has no spans and stays null.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    exp,
    explode_outer,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from linemill.llm.boosting import BoostedTrees, platt_scaling
from linemill.llm.expressions import nested_literal, let, prefix_scan
from linemill.llm.logistic import sigmoid
from linemill.llm.pii_candidates import KINDS, find_candidate_spans, features
from linemill.llm.pii_examples import generate_synthetic_examples
from linemill.llm.tables import stage, replace_text

# One in this many texts is held out from training to calibrate the scores and thresholds.
CALIBRATION_SHARE = 4
# Candidate thresholds, ordered by distance from 0.5.
THRESHOLDS = sorted(
    (step / 20 for step in range(1, 20)), key=lambda value: abs(value - 0.5)
)


@dataclass(frozen=True)
class Detector:
    """A PII model: boosted trees, Platt scaling parameters and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans (`start`, `end`, `kind`, `base`, `probability`), sorted by start.

        Offsets are in code points and ends are exclusive. All base spans are returned, even if they
        overlap. Any other span is dropped if an earlier one contains it; among spans with the same
        offsets, the most probable is kept.
        """
        thresholds = nested_literal(self.thresholds, "map<string, double>")

        def score_candidate(candidate: Column) -> Column:
            margin = let(features(candidate), self.trees.margin)
            probability = 1 / (1 + exp(-self.slope * margin - self.intercept))
            # Field order sets the sort order: for each start, the longest, most probable span is first.
            return struct(
                candidate["start"].alias("start"),
                (-candidate["end"]).alias("minus_end"),
                (~candidate["base"]).alias("added"),
                when(candidate["base"], 0.0).otherwise(1 - probability).alias("doubt"),
                candidate["kind"].alias("kind"),
            )

        def to_output_span(span: Column) -> Column:
            return struct(
                span["start"].alias("start"),
                (-span["minus_end"]).alias("end"),
                span["kind"].alias("kind"),
                (~span["added"]).alias("base"),
                (1 - span["doubt"]).alias("probability"),
            )

        def drop_contained_spans(spans: Column) -> Column:
            return let(
                _preceding_max_ends(spans),
                lambda max_ends: F.filter(
                    spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
                ),
            )

        scored = transform(find_candidate_spans(text), score_candidate)
        selected = F.filter(
            scored, lambda span: 1 - span["doubt"] >= thresholds[span["kind"]]
        )
        return let(
            transform(sort_array(selected), to_output_span), drop_contained_spans
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

        Overlapping spans merge into one placeholder with the first span's kind. All rows and
        columns are preserved, and `n_chars` is updated.
        """
        text = col("text")
        return replace_text(
            docs, let(self.spans(text), lambda spans: _redact_spans(text, spans))
        )


def fit_detector(
    labelled_docs: DataFrame, max_rows: int = 20_000, miss_cost: float = 2.0
) -> Detector:
    """Train a detector on `text` and its ground-truth `spans` (`kind`, `start`, `end`).

    At most `max_rows` texts are used, sampled by hash. Each kind's threshold minimizes the error
    cost on held-out texts, where a false negative costs as much as `miss_cost` false positives.
    """
    sample = (
        labelled_docs.select("text", "spans")
        .orderBy(xxhash64("text"), "text")
        .limit(max_rows)
    )
    candidates = stage(sample).df.select(
        "*", explode_outer(find_candidate_spans(col("text"))).alias("own")
    )
    candidate = col("own")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_offsets & (span["kind"] == candidate["kind"])

    examples = candidates.filter(~candidate["base"]).select(
        features(candidate).alias("features"),
        coalesce(exists("spans", matches_candidate), lit(False))
        .cast("int")
        .alias("label"),
        candidate["kind"].alias("kind"),
        (pmod(F.hash("text"), lit(CALIBRATION_SHARE)) == 0).alias("held_out"),
    )
    example_counts = sorted(examples.groupBy(examples.columns).count().collect())
    if len({row["held_out"] for row in example_counts}) < 2:
        raise ValueError(
            "too few candidates in the labelled texts to both train and calibrate"
        )
    feature_matrix, labels, kinds, held_out, counts = map(
        np.array, zip(*example_counts)
    )
    trees = BoostedTrees.fit(
        feature_matrix[~held_out], labels[~held_out], counts[~held_out]
    )

    margins = trees.margins(feature_matrix)
    counts = counts * held_out
    slope, intercept = platt_scaling(margins, labels, counts).tolist()
    probabilities = sigmoid(slope * margins + intercept)
    cutoffs = np.array(THRESHOLDS)[:, None]
    costs = counts * np.where(
        labels == 1, miss_cost * (probabilities < cutoffs), probabilities >= cutoffs
    )
    thresholds = {
        kind: THRESHOLDS[costs[:, kinds == kind].sum(1).argmin()] for kind in KINDS
    }
    return Detector(trees, slope, intercept, thresholds)


def default_detector(spark: SparkSession) -> Detector:
    """Train a detector on synthetic sentences. The result is deterministic."""
    return fit_detector(generate_synthetic_examples(spark))


def _preceding_max_ends(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            # `slice` and `substring` would each scan the whole text for every span.
            selected = transform(
                sequence(start, end - 1), lambda index: characters[index]
            )
            return when(start < end, array_join(selected, "")).otherwise("")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            preceding_text = slice_text(max_ends[i], span["start"])
            return when(
                span["start"] >= max_ends[i], concat(preceding_text, placeholder)
            )

        tail = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    inputs = struct(
        split(text, "").alias("characters"), _preceding_max_ends(spans).alias("reach")
    )
    return when(size(spans) > 0, let(inputs, build_redacted_text)).otherwise(text)
