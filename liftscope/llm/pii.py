"""PII detection and redaction using weak supervision (data programming, Ratner et al. 2016).

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
A single pass counts each combination of votes in the corpus. From those counts, expectation-maximisation
estimates each labeler's accuracy per PII kind (Dawid and Skene 1979). The resulting soft labels train
a logistic span classifier that also uses surface features.

Text is processed entirely in Spark SQL and is never shuffled. The size of the count table is bounded
by the number of vote and surface feature combinations, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, struct

from liftscope.functions.sql import array, double, text
from liftscope.llm.logistic import fit_logistic, logit, sigmoid
from liftscope.llm.pii_labelers import (
    DIGITS,
    PII_KINDS,
    PRIOR_ACCURACY,
    PatternMatcher,
    PiiKind,
)
from liftscope.llm.spans import DELIMITER, let, find_matches, outermost_spans, running

# Weight of a labeler's prior accuracy, as a pseudo-count of votes.
PRIOR_VOTES = 20
_PRIOR = np.array(list(PRIOR_ACCURACY.values()))

# Set above 0.5 so that spans with no votes or tied votes are not classified as PII.
MIN_SCORE = 0.6
MAX_EM_ITERATIONS = 500
PENALTY = 1.0

# Span length, digit ratio and uppercase ratio, each bucketed from 0 to 4.
SURFACE_FEATURES = (
    "least(length(m.value) DIV 8, 4)",
    f"4 * length({DIGITS}) DIV length(m.value)",
    "4 * length(regexp_replace(m.value, '[^A-Z]', '')) DIV length(m.value)",
)


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and logistic weights (intercept, votes, surface features) per PII kind."""

    accuracies: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, np.ndarray]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on the votes for all candidate spans. Kinds with no candidates keep the prior accuracies."""
    candidates_sql = _bind_content(f"flatten({array(map(_candidates_sql, PII_KINDS))})")
    candidates_df = docs.select("text").selectExpr(f"inline({candidates_sql})")
    feature_counts = sorted(candidates_df.groupBy("kind", "features").count().collect())
    accuracies, weights = {}, {}
    for kind in PII_KINDS:
        kind_rows = [
            (count, 1, *features)
            for name, features, count in feature_counts
            if name == kind.name
        ]
        kind_rows = np.array(kind_rows, np.float64).reshape(
            -1, 2 + len(PRIOR_ACCURACY) + len(SURFACE_FEATURES)
        )
        counts, features = kind_rows[:, 0], kind_rows[:, 1:]
        accuracy = estimate_labeler_accuracies(
            features[:, 1 : 1 + len(PRIOR_ACCURACY)], counts
        )
        vote_weights, prior_weights = (
            np.pad(logit(p), (1, len(SURFACE_FEATURES))) for p in (accuracy, _PRIOR)
        )
        accuracies[kind.name] = dict(zip(PRIOR_ACCURACY, accuracy.tolist()))
        weights[kind.name] = fit_logistic(
            features, sigmoid(features @ vote_weights), prior_weights, PENALTY, counts
        )
    return SpanClassifier(accuracies, weights)


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy with EM, given vote combinations and their counts.

    The class prior is fixed at 0.5, so accuracies depend only on agreement between labelers. With a
    learned class prior, the rare positive votes for a kind could all be explained away as errors.
    """
    accuracy = _PRIOR
    for _ in range(MAX_EM_ITERATIONS):
        pii_prob = sigmoid(votes @ logit(accuracy))
        prev_accuracy = accuracy
        expected_correct = (counts * pii_prob) @ (votes > 0) + (
            counts * (1 - pii_prob)
        ) @ (votes < 0)
        accuracy = np.maximum(
            (expected_correct + PRIOR_VOTES * _PRIOR)
            / (counts @ np.abs(votes) + PRIOR_VOTES),
            0.5,
        )
        if np.abs(accuracy - prev_accuracy).max() < 1e-9:
            break
    return accuracy


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``stop``, ``base``, ``score``) for each row.

    Spans are sorted by start; offsets are in code points and stop is exclusive. Base spans (well-formed
    email and IPv4 addresses, card numbers and international phone numbers) are always included. Other
    candidates are included if they score above :data:`MIN_SCORE` and are not contained in another span.

    Texts are never truncated; null or empty text has no spans. Duplicate rows and rows with null ids
    are preserved, and empty input returns an empty result.
    """
    return docs.select("doc_id", "text").selectExpr(
        "doc_id", f"explode(array({_spans_sql(classifier)})) AS spans"
    )


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. ``n_chars``, if present, is recomputed
    for redacted rows. Rows without spans, including those with null text, are returned unchanged.
    """

    def substring_sql(start: str, stop: str) -> str:
        # Fixed-width UTF-32 allows slicing without a scan. Prepend a BOM so that a leading BOM in the slice survives.
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({stop} - {start}))), 'UTF-32')"

    prev_stop = "coalesce(get(reach, i - 1), 0)"
    segment_sql = f"IF(s.start < {prev_stop}, '', concat({substring_sql(prev_stop, 's.start')}, '[', upper(s.kind), ']'))"
    suffix_sql = substring_sql("element_at(reach, -1)", "length(row.text)")
    redacted_sql = let(
        f"array_join(transform(spans, (s, i) -> {segment_sql}), '') || {suffix_sql}",
        wide="encode(row.text, 'UTF-32')",
        reach=running("spans.stop", "greatest({}, {})"),
    )
    input_df = docs.select("text", struct("*").alias("row"))
    spans_df = input_df.selectExpr(
        "row", f"explode(array({_spans_sql(classifier)})) AS spans"
    )
    redacted_df = spans_df.selectExpr(
        "row", f"explode(array(IF(size(spans) > 0, {redacted_sql}, NULL))) AS redacted"
    )
    updates = {"text": col("redacted"), "n_chars": length("redacted")}
    original = {name: col("row")[name] for name in docs.columns}
    return redacted_df.select(
        *(
            (coalesce(updates[c], original[c]) if c in updates else original[c]).alias(
                c
            )
            for c in original
        )
    )


def _bind_content(body: str) -> str:
    return let(
        body,
        content=f"replace(coalesce(text, ''), {DELIMITER}, {text('\x01')})",
        has_digit="content RLIKE '[0-9]'",
    )


def _finder_spans_sql(kind: PiiKind, matcher: PatternMatcher, fields: str) -> str:
    matches_sql = f"filter({find_matches('content', text(matcher.pattern))}, m -> {matcher.accepts})"
    span_sql = f"named_struct('kind', '{kind.name}', 'start', m.start, 'stop', m.stop, {fields})"
    return f"IF({matcher.gate}, transform({matches_sql}, m -> {span_sql}), array())"


def _candidates_sql(kind: PiiKind) -> str:
    votes = kind.votes()
    features = array(
        [*(votes[labeler] for labeler in PRIOR_ACCURACY), *SURFACE_FEATURES]
    )
    return f"flatten({array(_finder_spans_sql(kind, matcher, f"'features', {features}") for matcher in kind.proposers)})"


def _spans_sql(classifier: SpanClassifier) -> str:
    span_exprs = [
        _finder_spans_sql(kind, kind.base, "'base', true, 'score', 1D")
        for kind in PII_KINDS
        if kind.base
    ]
    for kind in PII_KINDS:
        intercept, *weights = map(double, classifier.weights[kind.name])
        log_odds = " + ".join(
            [
                intercept,
                *(f"{weight} * c.features[{i}]" for i, weight in enumerate(weights)),
            ]
        )
        scored_sql = f"""named_struct('kind', c.kind, 'start', c.start, 'stop', c.stop, 'base', false,
            'score', 1 / (1 + exp(-({log_odds}))))"""
        span_exprs.append(
            f"filter(transform({_candidates_sql(kind)}, c -> {scored_sql}), c -> c.score > {MIN_SCORE})"
        )
    return _bind_content(
        outermost_spans(
            f"flatten({array(span_exprs)})",
            "IF(span.base, -2, -span.score)",
            "span.base",
        )
    )
