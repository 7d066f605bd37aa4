import hashlib
import math
import re
import zlib
from collections import Counter
from collections.abc import Sequence

import pytest

from liftscope.llm.resampling import (
    sample_documents,
    hashed_features,
    importance_weights,
    resample_corpus,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    edge_case_documents,
    prose,
)
from tests.support import to_pandas, get_physical_plan

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_hash_buckets(
    text: str | None, max_words: int, n_buckets: int = 10_000
) -> list[int]:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    ngrams = (
        words[start : start + size]
        for size in range(1, max_words + 1)
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]


def reference_resampling(
    docs: Sequence[tuple],
    target: Sequence[str],
    max_words: int,
    percent: int,
    seed: int,
    with_text: bool = False,
) -> Counter:
    features = [reference_hash_buckets(text, max_words) for _, text in docs]
    corpus_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket for text in target for bucket in reference_hash_buckets(text, max_words)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * corpus_total
                / ((corpus_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in corpus_counts
    }
    eligible, too_short = [], []
    for (doc_id, text), doc_features in zip(docs, features):
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(log_ratios[bucket] for bucket in doc_features)
        row = (
            doc_id,
            len(doc_features),
            weight,
            weight + gumbel_noise,
            *[text] * with_text,
        )
        (eligible if len(reference_hash_buckets(text, 1)) >= 20 else too_short).append(
            row
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    sample_size = percent * len(eligible) // 100
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + too_short, 1)
    )


@pytest.mark.parametrize("max_words", [1, 3])
def test_hashed_features_match_reference_ngram_hashing(documents, max_words):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "a a a A|a",
        "in-ter in inter Ärger à\xa0b \x85 z",
        f"one {'long' * 9000} two",
        prose(0),
    ]
    features_df = (
        documents(texts)
        .coalesce(1)
        .select("text", hashed_features("text", max_words, 99_991))
    )
    for text, actual in features_df.collect():
        expected = reference_hash_buckets(text, max_words, 99_991)
        assert dict(zip(actual.buckets, actual.counts)) == Counter(expected)
        assert (actual.n_words, actual.n_features) == (
            len(reference_hash_buckets(text, 1)),
            len(expected),
        )


@pytest.mark.parametrize("target", [[prose(1), prose(40), None], []])
def test_resampling_matches_reference_on_edge_cases(table, documents, target):
    docs = edge_case_documents(table).unionByName(
        documents(map(prose, range(10, 50))), allowMissingColumns=True
    )
    sampled_df = sample_documents(
        importance_weights(docs, documents(target)), percent=60, seed=7
    )
    expected = reference_resampling(
        docs.select("doc_id", "text").collect(), target, 2, 60, 7
    )
    assert collect_row_counts(
        sampled_df.select(*COLUMNS)
    ) == expected and "SinglePartition" not in get_physical_plan(sampled_df)


def test_resampling_preserves_text_and_columns(table, documents):
    docs = edge_case_documents(table).unionByName(
        documents(map(prose, range(10, 50))), allowMissingColumns=True
    )
    target = [prose(1), prose(40)]
    rows = docs.collect()
    ranks = reference_resampling(
        [(row.doc_id, row.text) for row in rows], target, 1, 40, 7, with_text=True
    )
    sampled_keys = {(doc_id, text) for doc_id, *_, text, rank in ranks if rank}
    expected = [row for row in rows if (row.doc_id, row.text) in sampled_keys]
    sampled_df = resample_corpus(
        docs, documents(target), percent=40, seed=7, max_words=1
    )
    assert (
        sampled_df.columns == docs.columns
        and Counter(sampled_df.collect()) == Counter(expected)
        and expected
    )


def test_keeps_only_sampled_text_for_duplicate_ids(table, documents, nothing_is_small):
    target_text = "alpha beta " * 15
    other_text = "gamma delta " * 15
    docs = table(
        [(doc_id, text) for doc_id in (None, 1) for text in (target_text, other_text)],
        "doc_id BIGINT, text STRING",
    )
    assert set(
        resample_corpus(docs, documents([target_text * 9]), percent=50).collect()
    ) == {(None, target_text), (1, target_text)}


def test_handles_empty_input_and_no_eligible_rows(documents):
    assert not resample_corpus(documents([]), documents([])).collect()
    assert not sample_documents(
        importance_weights(documents([]), documents([prose(0)]))
    ).collect()
    (row,) = sample_documents(
        importance_weights(documents([None]), documents([prose(0)])), percent=100
    ).collect()
    assert (row.n_features, row.weight, row["rank"]) == (0, 0, None)


def test_sampling_follows_weights_and_breaks_ties_by_lowest_id(spark):
    triple_odds_expr = "id % 2 * 1099 AS weight"
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "20 AS n_words", "20 AS n_features", triple_odds_expr
    )
    sampled = to_pandas(
        sample_documents(weighted_df, percent=3).where("rank IS NOT NULL")
    ).sort_values("rank")
    assert sampled["rank"].tolist() == list(range(1, 1801)) and (
        sampled.doc_id % 2
    ).mean() == pytest.approx(0.75, abs=0.03)
    assert sampled.score.duplicated().any()
    assert sampled.equals(
        sampled.sort_values(["score", "doc_id"], ascending=[False, True])
    )
