"""Latent Dirichlet allocation by variational Bayes (Hoffman, Blei and Bach, 2010).

A document is an array `slots` of word hash buckets. In each pass, tasks infer topic mixtures and
Spark sums the expected counts per topic and bucket. Several random restarts share each pass.

This replaces `pyspark.ml.clustering.LDA`, whose likelihood scans the whole vocabulary for every
document. Here the cost of a document depends only on the words it contains.
"""

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, size, transform

from linemill.operators.tasks import Batches, map_batches, ship_library

# A document has converged when its per-topic word counts change by less than this on average, or
# less than this fraction of its words is reassigned. Long documents need the latter due to rounding.
TOLERANCE = 1e-3
WORDS_PER_BATCH = 1 << 14
# Clip log probabilities to this floor so that products do not underflow in single precision.
MIN_LOG_PROB = -30
# Document-level sums are aggregated along with the word-level sums, in two extra buckets.
LOG_MIX, BOUND = -2, -1


class TopicModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds `mix`, the topic mixture of the words in `telling`, or all zeros if there are none."""

    prior = Param(Params._dummy(), "prior", "each topic's weight in the prior of a mix")
    chances = Param(
        Params._dummy(), "chances", "per slot and topic, as floats in Base64"
    )

    @property
    def topics(self) -> int:
        """The number of topics."""
        return len(self.getOrDefault(self.prior))

    def _transform(self, docs: DataFrame) -> DataFrame:
        num_topics = self.topics
        prior = np.array(self.getOrDefault(self.prior))[:, None]
        word_probs = np.frombuffer(
            base64.b64decode(self.getOrDefault(self.chances)), "<f4"
        )
        broadcast_probs = docs.sparkSession.sparkContext.broadcast(
            word_probs.reshape(-1, num_topics, 1)
        )

        def infer_mixtures(buckets: pa.Array) -> pa.Array:
            mixtures = np.zeros((len(buckets), num_topics))
            for rows, word_ids in _iter_padded_batches(buckets):
                posteriors = _infer_topic_posteriors(
                    _gather_word_probs(broadcast_probs.value, word_ids),
                    prior.repeat(len(rows), axis=1),
                )
                mixtures[rows] = (posteriors / posteriors.sum(axis=0)).T
            return _to_list_array(mixtures)

        ship_library(docs.sparkSession)
        buckets = hash_words("telling", len(word_probs) // num_topics)
        return docs.withColumn(
            "mix", arrow_udf(infer_mixtures, "array<double>")(buckets)
        )


def hash_words(words_col: str, num_buckets: int) -> Column:
    """Map each word to its hash bucket."""
    return transform(words_col, lambda word: pmod(F.hash(word), lit(num_buckets)))


def fit_topics(
    docs: DataFrame,
    num_buckets: int,
    num_topics: int,
    num_passes: int,
    num_restarts: int,
    seed: int,
) -> TopicModel:
    """Fit `num_restarts` models in `num_passes` passes and return the best by likelihood bound."""
    rngs = (np.random.default_rng(seed + restart) for restart in range(num_restarts))
    weights = np.dstack(
        [rng.gamma(100, 0.01, (num_buckets, num_topics)).astype("f4") for rng in rngs]
    )
    prior = np.full((num_topics, num_restarts), 1 / num_topics)
    num_docs = docs.filter(size("slots") > 0).count()
    for iteration in range(num_passes):
        stats, learning_rate = (
            _compute_sufficient_stats(
                docs, _compute_relative_word_probs(weights), prior
            ),
            (iteration + 2) ** -0.51,
        )
        weights += learning_rate * (stats[:num_buckets] + 1 / num_topics - weights)
        updated_prior = prior + learning_rate * _newton_update_prior(
            prior, stats[LOG_MIX] / num_docs
        )
        prior = np.where((updated_prior > 0).all(axis=0), updated_prior, prior)

    word_probs = _compute_relative_word_probs(weights)
    stats = _compute_sufficient_stats(docs, word_probs, prior)
    topic_bounds = [
        _topic_bound(weights[..., n], stats[:num_buckets, :, n])
        for n in range(num_restarts)
    ]
    best_restart = np.argmax(stats[BOUND].sum(axis=0) + topic_bounds)
    model = TopicModel()
    model.set(model.prior, prior[:, best_restart].tolist())
    model.set(
        model.chances,
        base64.b64encode(
            word_probs[..., best_restart].astype("<f4").tobytes()
        ).decode(),
    )
    return model


def _compute_sufficient_stats(
    docs: DataFrame, word_probs: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return one pass's expected counts by bucket, topic and restart, then `LOG_MIX` and `BOUND`."""
    num_buckets, num_topics, num_restarts = word_probs.shape
    broadcast_probs = docs.sparkSession.sparkContext.broadcast(word_probs)

    def run_e_step(batches: Batches) -> Batches:
        stats = np.zeros((num_topics, num_restarts, num_buckets + 2), np.float32)
        for rows, word_ids in (
            chunk for batch in batches for chunk in _iter_padded_batches(batch["slots"])
        ):
            probs = _gather_word_probs(broadcast_probs.value, word_ids)
            priors = prior.repeat(len(rows), axis=1)
            posteriors = _infer_topic_posteriors(probs, priors)
            log_mix = _dirichlet_expectation(posteriors)
            probs *= np.exp(np.maximum(log_mix, MIN_LOG_PROB))
            normalizers = probs.sum(axis=1)
            normalizers[normalizers == 0] = 1
            expected_counts = (probs / normalizers[:, None]).reshape(
                len(word_ids), num_topics, num_restarts, -1
            )
            for topic, restart in np.ndindex(num_topics, num_restarts):
                np.add.at(
                    stats[topic, restart],
                    word_ids.ravel(),
                    expected_counts[:, topic, restart].ravel(),
                )
            bounds = np.log(normalizers).sum(axis=0) - _dirichlet_kl_divergence(
                posteriors, priors
            )
            stats[..., LOG_MIX] += log_mix.reshape(num_topics, num_restarts, -1).sum(
                axis=2
            )
            stats[0, :, BOUND] += bounds.reshape(num_restarts, -1).sum(axis=1)
        nonzero_buckets = np.flatnonzero(stats.any(axis=(0, 1)))
        for chunk in np.array_split(
            nonzero_buckets, len(nonzero_buckets) // WORDS_PER_BATCH + 1
        ):
            rows = stats.reshape(prior.size, -1)[:, chunk].T
            yield pa.record_batch({"slot": chunk, "sums": _to_list_array(rows)})

    elementwise_sum = F.array(*(F.sum(col("sums")[n]) for n in range(prior.size))).cast(
        "array<float>"
    )
    partial_stats = map_batches(docs, run_e_step, "slot long, sums array<float>")
    stats = np.zeros((num_buckets + 2, num_topics, num_restarts), np.float32)
    for batch in (
        partial_stats.groupBy("slot")
        .agg(elementwise_sum.alias("sums"))
        .toArrow()
        .to_batches()
    ):
        stats[batch["slot"].to_numpy()] = np.reshape(
            batch["sums"].flatten(), (-1, num_topics, num_restarts)
        )
    broadcast_probs.destroy()
    return stats


def _iter_padded_batches(docs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and word ids of similar-length documents, a column each, padded with -1."""
    buckets = docs.flatten().to_numpy()
    lengths = docs.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    size_classes = np.ceil(2 * np.log2(lengths + 1))
    for size_class in np.unique(size_classes[lengths > 0]):
        class_rows = np.flatnonzero(size_classes == size_class)
        positions = np.arange(lengths[class_rows].max())[:, None]
        batch_size = max(WORDS_PER_BATCH // len(positions), 1)
        for rows in np.split(
            class_rows, range(batch_size, len(class_rows), batch_size)
        ):
            word_ids = buckets.take(offsets[rows] + positions, mode="clip")
            yield rows, np.where(positions < lengths[rows], word_ids, -1)


def _gather_word_probs(word_probs: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Look up probabilities by word and topic, with one column per restart and document."""
    probs = word_probs[word_ids]
    probs[word_ids < 0] = 0
    return np.ascontiguousarray(np.moveaxis(probs, 1, 3)).reshape(
        len(word_ids), word_probs.shape[1], -1
    )


def _infer_topic_posteriors(word_probs: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Iterate each column's posterior (prior plus expected words per topic) to convergence."""
    priors = priors.astype(np.float32)
    posteriors, result = np.ones_like(priors), np.empty_like(priors)
    columns = np.arange(priors.shape[1])
    tolerances = TOLERANCE * np.maximum(
        np.count_nonzero(word_probs[:, 0], axis=0), len(priors)
    )
    while len(columns):
        topic_weights = np.exp(np.maximum(_digamma(posteriors), MIN_LOG_PROB))
        scales = 1 / (np.einsum("wtc,tc->wc", word_probs, topic_weights) + 1e-30)
        posteriors, previous = (
            priors + topic_weights * np.einsum("wtc,wc->tc", word_probs, scales),
            posteriors,
        )
        converged = np.flatnonzero(
            np.abs(posteriors - previous).sum(axis=0) <= tolerances
        )
        result[:, columns[converged]], tolerances[converged] = (
            posteriors[:, converged],
            -1,
        )
        if 3 * len(active := np.flatnonzero(tolerances > 0)) <= 2 * len(columns):
            word_probs, priors, posteriors, columns, tolerances = (
                array.take(active, axis=-1)
                for array in (word_probs, priors, posteriors, columns, tolerances)
            )
    return result


def _compute_relative_word_probs(weights: np.ndarray) -> np.ndarray:
    """Return each bucket's probability per topic, relative to its maximum across topics."""
    log_probs = np.dstack(
        [
            _dirichlet_expectation(restart_weights)
            for restart_weights in np.moveaxis(weights, 2, 0)
        ]
    )
    return np.exp(
        np.maximum(log_probs - log_probs.max(axis=1, keepdims=True), MIN_LOG_PROB)
    )


def _topic_bound(weights: np.ndarray, expected_counts: np.ndarray) -> float:
    """Return the topic term of one restart's likelihood bound.

    Includes a correction for the scaling applied by `_compute_relative_word_probs`.
    """
    scale_correction = expected_counts.sum(
        axis=1, dtype=float
    ) @ _dirichlet_expectation(weights).max(axis=1)
    prior = np.full(len(weights), 1 / weights.shape[1])
    return scale_correction - sum(
        _dirichlet_kl_divergence(topic, prior) for topic in weights.T
    )


def _newton_update_prior(prior: np.ndarray, log_mix: np.ndarray) -> np.ndarray:
    """Return a Newton step toward the prior with expected log mixture `log_mix` (Minka, 2000)."""

    def trigamma(x: np.ndarray) -> np.ndarray:
        return (_digamma(1.0001 * x) - _digamma(0.9999 * x)) / (0.0002 * x)

    gradient = log_mix - _dirichlet_expectation(prior)
    inverse_diagonal = 1 / trigamma(prior)
    correction = (gradient * inverse_diagonal).sum(axis=0) / (
        inverse_diagonal.sum(axis=0) - 1 / trigamma(prior.sum(axis=0))
    )
    return (gradient - correction) * inverse_diagonal


def _dirichlet_kl_divergence(posteriors: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Return the KL divergence of each column's Dirichlet distribution from its prior."""
    posteriors = posteriors.astype(float)
    posterior_log_beta, prior_log_beta = (
        _log_gamma(x).sum(axis=0) - _log_gamma(x.sum(axis=0))
        for x in (posteriors, priors)
    )
    return (
        prior_log_beta
        - posterior_log_beta
        + ((posteriors - priors) * _dirichlet_expectation(posteriors)).sum(axis=0)
    )


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    return _digamma(alpha) - _digamma(alpha.sum(axis=0, dtype=float)).astype(
        alpha.dtype
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to four digits using three recurrence steps and an asymptotic series."""
    square = (x + 2.5) ** 2
    series = np.log(x + 2.5) + (1 / 24 - 7 / 960 / square) / square
    return series - 1 / x - 1 / (x + 1) - 1 / (x + 2)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma using three recurrence steps and Stirling's series."""
    y = x + 3
    series = (
        (y - 0.5) * np.log(y)
        - y
        + math.log(2 * math.pi) / 2
        + (1 / 12 - 1 / 360 / y**2) / y
    )
    return series - np.log(x * (x + 1) * (x + 2))


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())
