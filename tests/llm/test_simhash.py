import random

import numpy as np
import pytest
import xxhash

from liftscope.llm.components import component_roots
from liftscope.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    near_duplicate_groups,
)
from tests.llm.texts import collect_row_counts, edge_case_documents, prose
from tests.support import setting, values


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: np.ndarray, max_distance: int
) -> list[int]:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = min_labels[min_labels]
    return labels.tolist()


def test_groups_match_brute_force_pairwise_comparison(documents):
    near_duplicates = [
        f"{prose(seed % 6, 500)} {prose(seed, seed % 9)}" for seed in range(120)
    ]
    texts = [
        *near_duplicates,
        None,
        "",
        "\x0b",
        "Two Words",
        "two\twords",
        "É a b",
        "é a b",
        "a\xa0b c d",
        "w x y z",
    ]
    fingerprints = np.array(list(map(plain_simhash, texts)), np.uint64)
    actual = values(
        near_duplicate_groups(documents(texts)),
        "fingerprint",
        "component_id",
        by="doc_id",
    )
    assert actual == [
        (f"{fp:016x}", root)
        for fp, root in zip(
            fingerprints, reference_connected_components(fingerprints, 3)
        )
    ]
    assert len({root for _, root in actual}) < len(set(fingerprints)) / 2


@pytest.mark.parametrize(("max_distance", "block_rows"), [(3, 4096), (3, 20), (6, 100)])
def test_similarity_edges_preserve_connectivity_in_dense_clusters(
    spark, table, max_distance, block_rows
):
    rng = random.Random(max_distance)
    fingerprints = {rng.getrandbits(64) for _ in range(3)}
    while len(fingerprints) < 1200:
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"):
        edges = build_similarity_edges(
            table(list(zip(signed)), "fingerprint BIGINT"), max_distance, block_rows
        ).collect()
    labels = dict(zip(signed.tolist(), signed.tolist()))
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    assert (
        list(labels.values())
        == signed[
            reference_connected_components(signed.view(np.uint64), max_distance)
        ].tolist()
    )


def test_component_roots_of_long_chain_and_star_graph(table):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (-1, -1),
    ]
    roots = dict(component_roots(table(edges, "node BIGINT, other BIGINT")).collect())
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )


def test_deduplication_keeps_one_unchanged_row_per_group_on_edge_cases(table):
    docs_df = edge_case_documents(table)
    deduplicated_counts = collect_row_counts(drop_near_duplicates(docs_df))
    assert deduplicated_counts <= collect_row_counts(docs_df)
    assert sorted(str(doc_id) for doc_id, *_ in deduplicated_counts.elements()) == [
        "1",
        "1",
        "3",
        "6",
        "None",
        "None",
    ]
    assert not drop_near_duplicates(docs_df.limit(0)).collect()


def test_deduplication_matches_with_and_without_broadcast(table, request):
    docs_df = edge_case_documents(table)
    broadcast_counts = collect_row_counts(drop_near_duplicates(docs_df))
    request.getfixturevalue("nothing_is_small")
    assert collect_row_counts(drop_near_duplicates(docs_df)) == broadcast_counts
