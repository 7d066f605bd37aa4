"""Tests for the quality classifier, learned rules and their underlying text statistics."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from liftscope.llm.documents import filter_by_keys, row_key, training_sample
from liftscope.llm.quality_classifier import (
    apply_site_priors,
    filter_by_quality,
    fit_quality_classifier,
    score_quality,
)
from liftscope.llm.quality_rules import (
    STATISTICS,
    DecisionList,
    fit_decision_list,
    filter_by_rules,
    evaluate_rules,
    learn_rules,
)
from liftscope.llm.queries import site_columns
from liftscope.runtime import local_table
from tests.llm.texts import (
    collect_row_counts,
    corrupted_prose,
    edge_case_documents,
    prose,
)
from tests.support import to_pandas, get_physical_plan, setting, values

QUALITY_LABELS = [i % 4 > 0 for i in range(900)]


@pytest.fixture(scope="module")
def corpus(spark) -> DataFrame:
    rows = [
        (
            i,
            prose(i, 30 + i % 7 * 200) if is_good else corrupted_prose(i),
            "en",
            f"s{i % 7}",
        )
        for i, is_good in enumerate(QUALITY_LABELS)
    ]
    return local_table(
        spark, rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"
    )


@pytest.fixture(scope="module")
def labels(spark) -> DataFrame:
    """Return labels for the first two thirds of the corpus with 2% flipped, plus invalid and conflicting rows."""
    rows = [
        (i, int(is_good != (i % 50 == 1)))
        for i, is_good in enumerate(QUALITY_LABELS[:600])
    ]
    invalid_rows = [(None, 1), (700, None), (701, 5), (702, 0), (702, 1)]
    return local_table(spark, rows + invalid_rows, "doc_id BIGINT, quality INT")


def plain_counts(text: str) -> tuple[int, ...]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        max(Counter(words).values(), default=0),
    )


def test_text_counts_match_reference(documents):
    parts = ["a ", "a ", "a ", "é|\n", "a\n", "\r\n", "\xa0😀\t"]
    texts = [
        "".join(random.Random(seed).choices(parts, k=seed % 90)) for seed in range(300)
    ]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_top_word",
    )
    evaluated_df = evaluate_rules(documents(texts), DecisionList())
    assert values(evaluated_df, *count_columns, by="doc_id") == list(
        map(plain_counts, texts)
    )


def test_sequential_covering_recovers_known_rules_without_fitting_noise():
    rng = np.random.default_rng(0)
    statistics = rng.random((6000, len(STATISTICS)))
    noise = rng.random(6000) < 0.03
    is_bad = (statistics[:, 1] > 0.9) | (
        (statistics[:, 2] <= 0.3) & (statistics[:, 3] > 0.6)
    )
    rules = fit_decision_list(
        statistics[:4000], (is_bad ^ noise)[:4000], max_conditions=4
    ).rules
    rejected = np.any(
        [
            np.all([cond.holds(statistics[4000:]) for cond in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (
        sorted(map(len, rules)) == [1, 2] and (rejected == is_bad[4000:]).mean() > 0.995
    )
    assert not fit_decision_list(statistics, noise, max_conditions=4).rules


def test_rules_handle_unlabelled_and_edge_case_documents(table, corpus, labels):
    rules = learn_rules(corpus, labels)
    evaluated_df = evaluate_rules(corpus.where("doc_id >= 600"), rules)
    assert (
        np.mean(
            np.equal(values(evaluated_df, "kept", by="doc_id"), QUALITY_LABELS[600:])
        )
        >= 0.99
    )
    docs = edge_case_documents(table)
    filtered_df = filter_by_rules(docs, rules)
    assert (filtered_counts := collect_row_counts(filtered_df)) <= collect_row_counts(
        docs
    )
    assert Counter(doc_id for doc_id, *_ in filtered_counts.elements()) == {
        1: 2,
        None: 1,
        6: 1,
    }
    assert (
        "Exchange" not in (plan := get_physical_plan(filtered_df))
        and plan.count(") ArrowEvalPython") == 1
    )
    assert not filter_by_rules(
        docs.limit(0), learn_rules(docs.limit(0), labels)
    ).collect()


def test_classifier_handles_unlabelled_and_edge_case_documents(table, corpus, labels):
    classifier = fit_quality_classifier(corpus, labels)
    scored_df = score_quality(
        corpus.where("doc_id >= 600"), classifier, **site_columns()
    )
    assert values(scored_df, "kept", by="doc_id") == QUALITY_LABELS[600:]
    docs = edge_case_documents(table)
    filtered_counts = collect_row_counts(
        filter_by_quality(docs, classifier, **site_columns())
    )
    assert filtered_counts <= collect_row_counts(docs)
    assert Counter(
        doc_id for doc_id, *_ in filtered_counts.elements() if doc_id not in (3, 4, 5)
    ) == {1: 2, None: 1, 6: 1}
    assert not filter_by_quality(docs.limit(0), classifier, **site_columns()).collect()


def test_classifier_keeps_all_documents_without_labels(table, labels):
    docs = edge_case_documents(table)
    assert (
        score_quality(
            docs, fit_quality_classifier(docs, labels.limit(0)), **site_columns()
        )
        .where("kept")
        .count()
        == 9
    )


def test_training_sample_is_bounded_and_ignores_duplicates_and_order(corpus, labels):
    def sample_ids(docs: DataFrame) -> list:
        return training_sample(docs, labels, "quality", array("doc_id"), 50)[0].tolist()

    assert len(baseline := sample_ids(corpus)) == 50 and baseline == sample_ids(
        corpus.union(corpus).repartition(3)
    )


def test_site_priors_improve_accuracy_and_sparse_sites_shrink_to_parent(spark):
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(
        {"host": rng.integers(40, size=20_000), "path": rng.integers(5, size=20_000)}
    )
    is_good = rng.random(len(rows)) < np.where(
        (rows.host % 2 == 0) != (rows.path == 0), 0.9, 0.1
    )
    rows["evidence"] = rng.normal(np.where(is_good, 1.125, -1.125), 1.5)
    unseen_sites = pd.DataFrame({"host": [0, 1, 99], "path": 9, "evidence": 0.0})
    scored = to_pandas(
        apply_site_priors(
            spark.createDataFrame(
                pd.concat([rows.assign(truth=1.0 * is_good), unseen_sites])
            ),
            0.5,
        )
    )

    labelled = scored[scored.path != 9]
    text_accuracy, combined_accuracy = (
        ((labelled[column] > 0.5) == labelled.truth).mean()
        for column in ("text_score", "score")
    )
    assert combined_accuracy > text_accuracy + 0.08
    good_host_score, bad_host_score, new_host_score = (
        scored[scored.path == 9].sort_values("host").score
    )
    assert good_host_score > 0.55 and bad_host_score < 0.45
    assert new_host_score == pytest.approx(is_good.mean(), abs=0.01)


def test_posteriors_match_leave_one_out_reference(spark):
    rng, base_rate = np.random.default_rng(1), 0.6
    rows = pd.DataFrame(
        {"host": rng.integers(12, size=400), "path": rng.integers(3, size=400)}
    )
    rows["evidence"] = rng.normal(
        rows.host % 4 - 1.5 + 2 * (rows.path == rows.host % 3), 1.5
    )
    scored = to_pandas(apply_site_priors(spark.createDataFrame(rows), base_rate))

    def compute_posterior(prior: float, evidence: float) -> float:
        return prior * np.exp(evidence) / (prior * np.exp(evidence) + 1 - prior)

    def estimate_prior_strength(parents: list[pd.DataFrame], site_column: str) -> float:
        excess_variance = scale = 0
        for parent in parents:
            children = parent.groupby(site_column).sum()
            n = parent.n.sum()
            rate = parent.good.sum() / parent.n.sum()
            variance = max(rate * (1 - rate), 0.01 * 0.99)
            excess_variance += (
                children.n * (children.good / children.n - rate) ** 2
            ).sum() - variance * (len(children) - 1)
            scale += variance * (n - (children.n**2).sum() / n - (len(children) - 1))
        return max(scale / excess_variance - 1, 1)

    def shrink_rate(observations: pd.DataFrame, prior: float, strength: float) -> float:
        return np.clip(
            (observations.good.sum() + strength * prior)
            / (observations.n.sum() + strength),
            0.01,
            0.99,
        )

    text_scores = compute_posterior(base_rate, scored.evidence)
    reliability = 1 - (text_scores * (1 - text_scores)).mean() / (
        base_rate * (1 - base_rate)
    )
    soft_counts = scored.assign(
        n=reliability, good=text_scores - (1 - reliability) * base_rate
    )
    global_rate = (soft_counts.good.sum() + base_rate) / (soft_counts.n.sum() + 1)
    host_strength = estimate_prior_strength([soft_counts], "host")
    path_strength = estimate_prior_strength(
        [host_rows for _, host_rows in soft_counts.groupby("host")], "path"
    )
    for row in soft_counts[::7].itertuples():
        host_rows = soft_counts[soft_counts.host == row.host].drop(row.Index)
        same_path = host_rows[host_rows.path == row.path]
        other_paths = host_rows[host_rows.path != row.path]
        prior = shrink_rate(
            same_path,
            shrink_rate(other_paths, global_rate, host_strength),
            1 / (1 / (other_paths.n.sum() + host_strength) + 1 / path_strength),
        )
        expected = (
            shrink_rate(host_rows, global_rate, host_strength),
            prior,
            compute_posterior(prior, row.evidence),
        )
        assert (row.host_posterior, row.path_posterior, row.score) == pytest.approx(
            expected
        )


def test_anti_join_distributes_skewed_key_across_partitions(spark, nothing_is_small):
    docs = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "'some text' AS text"
    )
    rejected_keys_df = docs.where("doc_id % 10 = 1").select(
        row_key("text").alias("key")
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = filter_by_keys(docs, row_key("text"), rejected_keys_df, "left_anti")
        filtered = to_pandas(
            joined_df.selectExpr("row.*", "spark_partition_id() AS task")
        )
    assert (
        len(filtered) == 5600
        and filtered.task[filtered.doc_id == 0].value_counts().max() < 1000
    )
