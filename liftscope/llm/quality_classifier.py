"""Document quality scoring from text features and site-level priors.

A logistic model produces a likelihood ratio for each text, which updates a prior from a hierarchical
beta-binomial model over the corpus, its hosts and each host's paths. Each level is shrunk towards its
parent, with a prior strength estimated from the between-site variance at that level. Ambiguous texts
therefore score close to their site's rate, and sparse sites stay close to the corpus rate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from liftscope.functions.sql import derive, double, aliased_columns
from liftscope.llm.batches import as_bytes, sizes_to_offsets, map_text_batches
from liftscope.llm.documents import filter_by_keys, row_key, training_sample
from liftscope.llm.logistic import fit_logistic, logit
from liftscope.llm.text_statistics import (
    RATIOS,
    EncodedSegments,
    byte_counts,
    count_all,
)
from liftscope.runtime import join_summary, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

WORD_BUCKETS = 256
ASCII_SIZE = 128
# Intercept, length, ratios, ASCII character frequencies and hashed bag of words.
N_FEATURES = 2 + len(RATIOS) + ASCII_SIZE + WORD_BUCKETS

# Word features can overfit a single mislabelled document, so they are regularised more strongly.
WORD_PENALTY_FACTOR = 20

# Bounds on prior strength: the pseudo-count of documents that a parent level adds to a site's estimate.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e9

# Clip site priors away from 0 and 1 so that text evidence always affects the score.
MIN_PRIOR = 0.01

# Minimum weight of a text score, as a fraction of one observation.
MIN_EFFECTIVE_WEIGHT = 0.05


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression weights and the fraction of good documents in the training sample."""

    weights: np.ndarray
    base_rate: float

    def evidence(self, text: Column | str) -> Column:
        """Return the log likelihood ratio of good to bad quality for the full text."""
        weights = self.weights
        prior_log_odds = float(logit(self.base_rate))
        return map_text_batches(
            lambda texts: pa.array(_extract_features(texts) @ weights - prior_log_odds),
            text,
            "DOUBLE",
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 10_000,
    penalty: float = 0.05,
) -> QualityClassifier:
    """Fit the text model on a random sample of at most ``max_training_rows`` labelled documents (1 is good).

    Without labels the model is uninformative, and every document is kept.
    """

    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(np.full(len(texts), N_FEATURES))
        return pa.ListArray.from_arrays(
            offsets, _extract_features(texts).astype(np.float32).ravel()
        )

    features = map_text_batches(extract_feature_vectors, "text", "ARRAY<FLOAT>")
    matrix, targets = training_sample(docs, labels, label, features, max_training_rows)
    base_rate = (targets.sum() + 1) / (len(targets) + 2)
    prior_weights = np.zeros(N_FEATURES)
    prior_weights[0] = logit(base_rate)
    penalties = np.full(N_FEATURES, float(penalty))
    penalties[-WORD_BUCKETS:] *= WORD_PENALTY_FACTOR
    return QualityClassifier(
        fit_logistic(matrix.reshape(-1, N_FEATURES), targets, prior_weights, penalties),
        float(base_rate),
    )


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the :func:`apply_site_priors` columns and ``kept`` (``score >= threshold``) for each row.

    Each text is read once, without truncation; null text is treated as empty. A null host or path forms
    its own group. Duplicate rows and rows with null ids are scored and counted like any other row, and
    empty input returns an empty result.
    """
    scored_df = _score_documents(docs, classifier, host, path, threshold)
    return scored_df.select("key.doc_id", *scored_df.columns[1:])


def filter_by_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the input rows that :func:`score_quality` marks as ``kept``, unchanged."""
    rejected_df = _score_documents(docs, classifier, host, path, threshold).filter(
        "NOT kept"
    )
    return filter_by_keys(
        docs, row_key("text", host, path), rejected_df, "left_anti"
    ).select("row.*")


def apply_site_priors(df: DataFrame, base_rate: float) -> DataFrame:
    """Add quality probabilities to a materialised DataFrame with ``host``, ``path`` and ``evidence`` columns.

    ``text_score`` uses only the text. ``host_posterior`` and ``path_posterior`` are leave-one-out estimates
    from the site's other text scores, so no document contributes to its own prior. ``score`` is the path
    posterior updated with the evidence. Site totals are aggregated map-side, so hot keys add no extra cost.

    A text score is less informative than a label because it is shrunk towards the base rate. To correct
    for this, each document is weighted as the corresponding fraction of an observation.
    """
    df = derive(df, text_score=_posterior_sql(double(base_rate)))
    mean_variance = df.selectExpr(
        "coalesce(avg(text_score * (1 - text_score)), 0D)"
    ).first()[0]
    effective_weight = max(
        1 - mean_variance / (base_rate * (1 - base_rate)), MIN_EFFECTIVE_WEIGHT
    )
    doc_n = double(effective_weight)
    doc_good = f"(text_score - {double((1 - effective_weight) * base_rate)})"

    aggregates = aliased_columns(n=f"count(*) * {doc_n}", good=f"sum({doc_good})")
    path_stats = materialize(
        df.groupBy(struct("host").alias("host_key"), "path").agg(*aggregates)
    )
    host_stats = materialize(path_stats.groupBy("host_key").agg(*_pooled_sums()))
    corpus_stats = host_stats.agg(*_pooled_sums())
    corpus_rate = double(
        corpus_stats.selectExpr(f"(good + {double(base_rate)}) / (n + 1)").first()[0]
    )
    host_strength = double(_estimate_prior_strength(corpus_stats))
    path_strength = double(_estimate_prior_strength(host_stats))
    site_stats = join_summary(
        path_stats,
        host_stats.selectExpr("host_key", "n AS host_n", "good AS host_good"),
        ["host_key"],
    )
    site_stats = site_stats.selectExpr(
        "struct(host_key.host, path) AS site", "n", "good", "host_n", "host_good"
    )

    def smoothed_rate_sql(n_good: str, n: str, prior_rate: str, strength: str) -> str:
        return _clip_prior(
            f"({n_good} + {strength} * {prior_rate}) / ({n} + {strength})"
        )

    return derive(
        join_summary(derive(df, site="struct(host, path)"), site_stats, ["site"]),
        host_posterior=smoothed_rate_sql(
            f"host_good - {doc_good}", f"host_n - {doc_n}", corpus_rate, host_strength
        ),
        other_paths=smoothed_rate_sql(
            "host_good - good", "host_n - n", corpus_rate, host_strength
        ),
        # The variance of the host estimate and the between-path variance are additive.
        strength=f"1 / (1 / (host_n - n + {host_strength}) + 1 / {path_strength})",
        path_posterior=smoothed_rate_sql(
            f"good - {doc_good}", f"n - {doc_n}", "other_paths", "strength"
        ),
        score=_posterior_sql("path_posterior"),
    ).select(*df.columns, "host_posterior", "path_posterior", "score")


def _score_documents(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float,
) -> DataFrame:
    key = row_key("text", host, path).alias("key")
    evidence = classifier.evidence("text").alias("evidence")
    evidence_df = materialize(
        docs.select(key, host.alias("host"), path.alias("path"), evidence)
    )
    return apply_site_priors(evidence_df, classifier.base_rate).withColumn(
        "kept", col("score") >= threshold
    )


def _posterior_sql(prior: str) -> str:
    return f"1 / (1 + exp(-evidence) * (1 - {prior}) / {prior})"


def _clip_prior(rate: str) -> str:
    return f"least(greatest({rate}, {double(MIN_PRIOR)}), {double(1 - MIN_PRIOR)})"


def _pooled_sums() -> list[Column]:
    """Return aggregates that roll sites up to their parent, including sums of squares for between-site variance."""
    return aliased_columns(
        n="sum(n)",
        good="sum(good)",
        sites="count(*)",
        n_squared="sum(pow(n, 2))",
        good_squared="sum(good * good / n)",
    )


def _estimate_prior_strength(parent_stats: DataFrame) -> float:
    """Estimate the beta prior's strength from the variance of site rates around their parents (Kleinman 1973)."""
    variance = "{0} * (1 - {0})".format(_clip_prior("good / n"))
    excess, scale = parent_stats.selectExpr(
        f"sum(good_squared - good * good / n - {variance} * (sites - 1))",
        f"sum({variance} * (n - n_squared / n - (sites - 1)))",
    ).first()
    if scale is None or min(scale, excess) <= 0:
        return MAX_STRENGTH
    return min(max(scale / excess - 1, MIN_STRENGTH), MAX_STRENGTH)


def _extract_features(texts: pa.Array) -> np.ndarray:
    words = EncodedSegments.words(texts)
    byte_histogram = byte_counts(texts)
    counts = count_all(texts, words, byte_histogram)
    buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, as_bytes(words.dictionary)), np.int64)
        % WORD_BUCKETS
    )
    bucket_counts = np.bincount(
        words.text * WORD_BUCKETS + buckets[words.code],
        minlength=len(texts) * WORD_BUCKETS,
    )

    def sqrt_normalize(histogram: np.ndarray) -> np.ndarray:
        return np.sqrt(histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1))

    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log10(1 + counts["n_words"]),
            *(
                np.log2(1 + counts[numer] / np.maximum(counts[denom], 1))
                for numer, denom in RATIOS.values()
            ),
            sqrt_normalize(byte_histogram)[:, :ASCII_SIZE],
            sqrt_normalize(bucket_counts.reshape(-1, WORD_BUCKETS)),
        ]
    )
