"""Toxicity classifier trained to be invariant to the identity group a sentence mentions.

The model is a logistic regression on binary word and word-prefix features. Identity terms often
co-occur with abuse in labelled data, so a naive model flags harmless mentions. Counterfactual
logit pairing (Garg et al., 2019) prevents this: identity terms in each labelled sentence are
swapped for others in the same category, and the resulting change in score is penalized.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    broadcast,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from linemill.llm import arrays
from linemill.llm.logistic import SparseRows, fit_paired, sigmoid
from linemill.llm.tables import stage
from linemill.llm.tasks import make_text_udf
from linemill.llm.words import NOT_ALPHANUMERIC, Words
from linemill.storage.scratch import ScratchTable

# Identity terms in English, German, French and Spanish. Terms on the same line are interchangeable.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "bisexual gay heterosexual homosexual lesbian nonbinary queer straight trans transgender",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
    "boy girl man woman",
    "boys girls men women",
    "autistic blind deaf disabled elderly young",
    "christen frauen juden lesben männer migranten muslime schwule",
    "chrétiens femmes homosexuels hommes immigrés juifs lesbiennes musulmans",
    "cristianos hombres homosexuales inmigrantes judíos lesbianas mujeres musulmanes",
)
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\n"
# Word prefix lengths used as features, since inflected forms share prefixes. None is the full word.
STEM_LENGTHS = (4, 5, 6, 7, 8, None)
# A repeated stem gets a second feature if it occurs at least once per this many words of the text.
STRONG_PAIRING_WEIGHT = 250
# Feature hashing bounds the model size regardless of vocabulary size.
NUM_HASH_BUCKETS = 1 << 24
# Critical value of the likelihood-ratio test at p = 0.001.
CHI_SQUARE_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model with the selected hashed `features`, in ascending order, and their `weights`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the toxicity probability. Null and empty texts are scored on the bias alone."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def predict_proba(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            text_indices, feature_ids = _extract_features(texts, model.features)
            weights = model.weights[np.searchsorted(model.features, feature_ids)]
            return pa.array(
                sigmoid(model.bias + np.bincount(text_indices, weights, len(texts)))
            )

        return make_text_udf(spark, predict_proba, "double")(text)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 20_000,
    pairing: float = 10.0,
    l1_penalty: float = 0.3,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the documents in `docs_df` that have a `toxic` label of 0 or 1 in `labels_df`.

    At most `max_rows` labelled documents are sampled by a hash of `doc_id`; texts are not
    truncated. `pairing` is the counterfactual penalty weight and `l1_penalty` the L1 regularization
    strength. Other labels and null ids are ignored. An id with both labels is treated as toxic.
    Examples are deduplicated by text and label, so duplicates carry no extra weight. If there are
    no labels, every score is 0.5.
    """
    spark = docs_df.sparkSession
    valid_labels_df = labels_df.filter(
        col("toxic").isin(0, 1) & col("doc_id").isNotNull()
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels_df = stage(
        doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    ).df
    labelled_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    sample = stage(
        labelled_df.select("toxic", "text").distinct(), toxic=zeroifnull(F.sum("toxic"))
    )

    features, feature_scales = _select_significant_features(sample)
    features_udf = _make_features_udf(spark, features)
    examples = sample.df.select("toxic", features_udf("text").alias("features"))
    counterfactuals_df = generate_counterfactuals(sample.df, identity_terms).select(
        features_udf("sentence").alias("before"), features_udf("swapped").alias("after")
    )
    feature_diffs = counterfactuals_df.select(
        array_except("before", "after").alias("lost"),
        array_except("after", "before").alias("gained"),
    )
    examples = _count_by_row(examples)
    feature_diffs = _count_by_row(feature_diffs)

    def to_sparse_matrix(feature_lists: pa.ChunkedArray) -> SparseRows:
        columns = np.searchsorted(features, pc.list_flatten(feature_lists).to_numpy())
        rows = arrays.segment_ids(pc.list_value_length(feature_lists).to_numpy())
        return SparseRows(
            rows, columns, feature_scales[columns], (len(feature_lists), len(features))
        )

    weights, bias = fit_paired(
        to_sparse_matrix(examples["features"]),
        examples["toxic"].to_numpy(),
        examples["count"].to_numpy(),
        to_sparse_matrix(feature_diffs["gained"]).minus(
            to_sparse_matrix(feature_diffs["lost"])
        ),
        pairing * feature_diffs["count"].to_numpy(),
        l1_penalty,
    )
    sample.discard()
    is_nonzero = weights != 0
    return ToxicityModel(
        features[is_nonzero], (weights * feature_scales)[is_nonzero], bias
    )


def generate_counterfactuals(
    texts_df: DataFrame, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> DataFrame:
    """Return a lowercased (`sentence`, `swapped`) row per identity term in each sentence of `text`.

    The replacement is another term from the same category, chosen by hashing the sentence and term.
    """
    alternatives_by_term = {
        term: " ".join(other for other in category.split() if other != term)
        for category in identity_terms
        for term in category.split()
    }
    left_boundary = r"(?<![\p{L}\p{N}])"
    right_boundary = r"(?![\p{L}\p{N}])"
    any_term_pattern = f"{left_boundary}(?:{'|'.join(map(re.escape, alternatives_by_term))}){right_boundary}"
    sentences_df = texts_df.select(
        explode(split(lower("text"), SENTENCE_BREAK_PATTERN)).alias("sentence")
    )
    terms = array_distinct(regexp_extract_all("sentence", lit(any_term_pattern), 0))
    lookup = map_from_arrays(
        lit(list(alternatives_by_term)), lit(list(alternatives_by_term.values()))
    )
    candidates = split(lookup[col("term")], " ")
    replacement = candidates[pmod(F.hash("sentence", "term"), size(candidates))]
    term_pattern = concat(
        lit(left_boundary + r"\Q"), "term", lit(r"\E" + right_boundary)
    )
    return sentences_df.withColumn("term", explode(terms)).select(
        "sentence",
        regexp_replace("sentence", term_pattern, replacement).alias("swapped"),
    )


def _select_significant_features(sample: ScratchTable) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly associated with a label, and their absolute log odds ratios.

    Scaling by this ratio (Wang and Manning, 2012) gives rare but predictive features full weight.
    """
    spark = sample.df.sparkSession
    total_toxic = sample.metrics["toxic"]
    features_df = sample.df.select(
        "toxic", _make_features_udf(spark)("text").alias("features")
    )
    by_feature = features_df.select(
        "toxic", explode_outer("features").alias("feature")
    ).groupBy("feature")
    counts_df = by_feature.agg(
        F.sum("toxic").alias("bad"), count("*").alias("all")
    ).dropna()

    def log_likelihood(toxic_count: Column, total: Column) -> Column:
        terms = (
            when(n > 0, n * log(n / total)).otherwise(0.0)
            for n in (toxic_count, total - toxic_count)
        )
        return sum(terms)

    def log_odds(toxic_count: Column, total: Column) -> Column:
        return log((toxic_count + 0.5) / (total - toxic_count + 0.5))

    present_counts = col("bad"), col("all")
    absent_counts = total_toxic - col("bad"), sample.rows - col("all")
    null_log_likelihood = log_likelihood(lit(total_toxic), lit(sample.rows))
    statistic = 2 * (
        log_likelihood(*present_counts)
        + log_likelihood(*absent_counts)
        - null_log_likelihood
    )
    abs_log_odds_ratio = F.abs(
        log_odds(*present_counts) - log_odds(*absent_counts)
    ).alias("evidence")
    significant_features = (
        counts_df.filter(statistic >= CHI_SQUARE_THRESHOLD)
        .select("feature", abs_log_odds_ratio)
        .toArrow()
    )
    sorted_features = significant_features.sort_by("feature")
    return sorted_features["feature"].to_numpy(), sorted_features["evidence"].to_numpy()


def _count_by_row(df: DataFrame) -> pa.Table:
    """Collect the distinct rows of a DataFrame derived from the sample, each with its `count`."""
    return stage(df.groupBy(df.columns).count()).df.orderBy(df.columns).toArrow()


def _make_features_udf(spark: SparkSession, allowed_features: np.ndarray | None = None):
    """Create a UDF returning a text's distinct features, limited to `allowed_features` if given."""

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        text_indices, feature_ids = _extract_features(texts, allowed_features)
        return arrays.list_array(
            feature_ids, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    return make_text_udf(spark, extract_feature_lists, "array<int>")


def _extract_features(
    texts: pa.Array, allowed_features: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature id) pairs as two parallel arrays."""
    words = Words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    vocabulary = words.vocabulary.cast(pa.large_string())
    # Non-ASCII punctuation, such as curly quotes, is not treated as a separator, so trim it here.
    vocabulary = pc.utf8_trim(vocabulary, "«»„“”‚‘’¡¿…–— ")
    pair_keys = []
    for seed, length in enumerate(STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length) if length else vocabulary
        stems = stems.cast(pa.large_binary()).dictionary_encode()
        hashes = [
            xxhash.xxh32_intdigest(stem, seed)
            for stem in arrays.as_list(stems.dictionary)
        ]
        buckets = (
            np.array(hashes, np.int64)[stems.indices.to_numpy()] * 2 % NUM_HASH_BUCKETS
        )
        is_eligible = pc.utf8_length(vocabulary).to_numpy() >= (length or 1)
        if allowed_features is not None:
            is_eligible &= (
                arrays.first_indices(
                    buckets, allowed_features.astype(np.int64) // 2 * 2
                )
                >= 0
            )
        positions = np.flatnonzero(is_eligible[words.codes])
        pair_keys.append(
            words.text_of[positions] * NUM_HASH_BUCKETS
            + buckets[words.codes[positions]]
        )
    keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    is_repeated = (counts > 1) & (
        counts * STRONG_PAIRING_WEIGHT >= words.counts[keys // NUM_HASH_BUCKETS]
    )
    keys = np.sort(np.append(keys, keys[is_repeated] + 1))
    if allowed_features is not None:
        keys = keys[np.isin(keys % NUM_HASH_BUCKETS, allowed_features)]
    text_indices, feature_ids = np.divmod(keys, NUM_HASH_BUCKETS)
    return text_indices, feature_ids.astype(np.int32)
