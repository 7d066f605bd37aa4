import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from liftscope.llm.packing import best_fit, pack_documents, pack_tokens
from tests.llm.texts import collect_row_counts
from tests.support import to_pandas

ITEM_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, source STRING, cluster BIGINT"


def brute_force_packing(
    pieces: list[tuple], capacity: int, max_per_source: int | None
) -> list[tuple]:
    bins, placements = [], []
    for length, source, cluster in pieces:
        candidates = [
            (-sum(member[0] for member in members), bin_id)
            for bin_id, members in enumerate([*bins, []])
            if sum(member[0] for member in members) + length <= capacity
            and (cluster is None or all(member[2] != cluster for member in members))
            and (
                None in (source, max_per_source)
                or sum(member[1] == source for member in members) < max_per_source
            )
        ]
        negated_load, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id] = [*bins[bin_id], (length, source, cluster)]
        placements.append((bin_id, -negated_load))
    return placements


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 9),
            st.sampled_from([*"abc", None]),
            st.none() | st.integers(0, 9),
        ),
        min_size=1,
    ),
    st.sampled_from([1, 2, 3, None]),
)
def test_best_fit_matches_brute_force(pieces, max_per_source):
    assert list(best_fit(*zip(*pieces), 20, max_per_source)) == brute_force_packing(
        pieces, 20, max_per_source
    )


def test_packs_every_token_once_with_skewed_source_and_cluster(table):
    rng = random.Random(0)
    items = [
        (i, int(rng.lognormvariate(4, 1)) + 1, f"s{i % 3 and i % 20}", i % 5 and i)
        for i in range(4000)
    ]
    packed_df = pack_documents(
        table(items, ITEM_SCHEMA), capacity=256, max_per_source=2, shard_pieces=1000
    )
    pieces = to_pandas(packed_df).sort_values(["bin_id", "offset"])
    by_bin = pieces.groupby("bin_id")
    by_document = pieces.sort_values("start").groupby("doc_id")
    assert by_document.length.sum().tolist() == [n_tokens for _, n_tokens, *_ in items]
    assert by_document.size().tolist() == [
        -(-n_tokens // 256) for _, n_tokens, *_ in items
    ]
    assert (by_document.length.cumsum() - pieces.length - pieces.start == 0).all()
    assert (by_bin.length.cumsum() - pieces.length == pieces.offset).all()
    assert by_bin.length.sum().max() == 256 and by_bin.length.sum().mean() > 0.98 * 256
    assert pieces.groupby(["bin_id", "source"]).size().max() == 2
    assert not pieces.duplicated(["bin_id", "cluster"]).any()

    reordered_df = pack_documents(
        table(items[::-1], ITEM_SCHEMA).repartition(3), 256, 2, 1000
    )
    assert set(reordered_df.collect()) == set(pieces.itertuples(index=False))


def test_handles_edge_case_rows(table):
    items = [
        (1, 4, "a", 7),
        (1, 4, "a", 7),
        (None, 12, None, None),
        (2, None, "a", 8),
        (3, 0, "b", 8),
        (4, -1, "b", 9),
    ]
    docs = table(items, ITEM_SCHEMA).selectExpr(
        "*", "'x' AS count", "'y' AS shard", "1 AS length"
    )
    assert set(
        collect_row_counts(pack_documents(docs, capacity=10).drop("source", "cluster"))
    ) == {
        (1, 0, 0, 4, 0, 0),
        (None, 0, 10, 2, 0, 4),
        (1, 1, 0, 4, 1, 0),
        (None, 0, 0, 10, 2, 0),
        *((doc_id, 0, 0, 0, None, None) for doc_id in (2, 3, 4)),
    }
    assert not pack_documents(docs.limit(0)).collect()


def test_packed_sequences_round_trip_with_null_and_duplicate_ids(table):
    rng = random.Random(0)
    encoded = [
        (i % 90 or None, rng.choices(range(999), k=rng.randrange(40)))
        for i in range(200)
    ]
    encoded += [(5, [1, 2, 3])] * 100 + [(6, None), (7, []), (8, list(range(5000)))]
    docs = table(encoded, "doc_id BIGINT, ids ARRAY<INT>")
    docs = docs.selectExpr(
        "*",
        "STRING(doc_id % 3) AS source",
        "doc_id AS cluster",
        "1 AS key",
        "2 AS start",
    )
    unpacked = Counter()
    for _, ids, pieces in pack_tokens(docs, capacity=16, shard_pieces=300).collect():
        assert len(ids) == sum(piece.length for piece in pieces) <= 16
        unpacked.update(
            (doc_id, start, *ids[offset : offset + length])
            for offset, length, doc_id, start in pieces
        )
    expected = (
        (doc_id, start, *ids[start : start + 16])
        for doc_id, ids in encoded
        for start in range(0, len(ids or ()), 16)
    )
    assert unpacked == Counter(expected)
    assert not pack_tokens(docs.limit(0)).collect()
