import random
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from liftscope.llm import tokenizer_pair
from liftscope.llm.alignment import (
    align_spans,
    align_tokens,
    project_token_values,
    align_token_boundaries,
    pair_counts,
    score_links,
)
from liftscope.llm.pieces import resolve_tokenizer_path
from liftscope.llm.tokenizer_pair import (
    DEFAULT_BYTE_LEVEL,
    PairEncoder,
    load_tokenizer_pair,
)
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_documents, prose

COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level = Tokenizer.from_file(
        str(resolve_tokenizer_path(None, DEFAULT_BYTE_LEVEL))
    )
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(None))
    )


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the full text with both tokenizers and group the token IDs at shared byte boundaries.

    A byte-level token has one character per byte.
    """
    if not text or "▁" in text:
        return []
    byte_level, sp_model = libraries()
    a, b = byte_level.encode(" " + text, add_special_tokens=False), sp_model.encode(
        text
    )
    b_byte_lengths = (
        (
            1
            if sp_model.is_byte(token_id)
            else len(sp_model.id_to_piece(token_id).replace("▁", " ").encode())
        )
        for token_id in b
    )
    a_index_by_offset, b_index_by_offset = (
        {offset: index for index, offset in enumerate(accumulate(lengths, initial=0))}
        for lengths in (map(len, a.tokens), b_byte_lengths)
    )
    boundaries, a = sorted(a_index_by_offset.keys() & b_index_by_offset.keys()), a.ids
    return [
        (
            a[a_index_by_offset[start] : a_index_by_offset[stop]],
            b[b_index_by_offset[start] : b_index_by_offset[stop]],
        )
        for start, stop in zip(boundaries, boundaries[1:])
    ]


def reference_alignment(texts: Sequence[str | None]) -> Iterator[tuple]:
    groups_by_doc = list(map(plain_groups, texts))
    links_by_doc = [Counter() for _ in texts]
    for groups, link_counts in zip(groups_by_doc, links_by_doc):
        for a, b in groups:
            link_counts.update(
                {
                    (i, j): m * n
                    for (i, m), (j, n) in product(
                        Counter(a).items(), Counter(b).items()
                    )
                }
            )
    doc_freq = Counter(pair for link_counts in links_by_doc for pair in link_counts)
    max_doc_freq = Counter()
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    for groups, link_counts in zip(groups_by_doc, links_by_doc):
        yield (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            link_counts.total(),
            sum(
                n_links
                for pair, n_links in link_counts.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(n_links * doc_freq[pair] for pair, n_links in link_counts.items()),
            ";".join(
                "|".join(",".join(map(str, token_ids)) for token_ids in group)
                for group in groups
            ),
        )


@pytest.fixture(scope="module")
def tokenizers():
    return load_tokenizer_pair()


def test_boundary_alignment_is_independent_of_segment_lengths():
    a_ends = np.array([2, 3, 5, 6, 8, 12])
    b_ends = np.array([3, 4, 5, 6, 7, 9, 12])
    expected = [[0, 1, 0, 0], [2, 2, 1, 2], [3, 3, 3, 3], [4, 5, 4, 6]]
    for segment_offsets in ([0, 12], [0, 5, 6, 12], [0, 0, 3, 3, 12]):
        assert (
            align_token_boundaries(a_ends, b_ends, np.array(segment_offsets)).T.tolist()
            == expected
        )


@pytest.mark.parametrize("max_broadcast_pairs", [0, 10**6])
def test_edge_cases_match_reference_alignment(
    table, documents, tokenizers, max_broadcast_pairs
):
    fragments = [
        *" \n\t\x1c\x85\xa0 　᠎'.0é한",
        "  ",
        "s",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(random.Random(seed).choices(fragments, k=30)) for seed in range(200)
    ]
    docs_df = edge_case_documents(table).unionByName(
        documents([*EDGE_CASE_TEXTS, "a ▁ mark", *random_texts]),
        allowMissingColumns=True,
    )
    aligned_df = align_tokens(docs_df, tokenizers, keep=["text", "row", "serial"])
    rows = (
        score_links(aligned_df, max_broadcast_pairs).select("text", *COLUMNS).collect()
    )
    assert len(rows) == 210 + len(EDGE_CASE_TEXTS)
    assert [row[1:] for row in rows] == list(
        reference_alignment([row.text for row in rows])
    )


def test_spans_split_both_encodings_and_text_into_matching_groups(
    table, documents, tokenizers
):
    docs_df = edge_case_documents(table).unionByName(
        documents([*EDGE_CASE_TEXTS, "a ▁ mark", None]), allowMissingColumns=True
    )
    rows = align_spans(docs_df.coalesce(2), tokenizers, keep=["text", "row"]).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        sequences = (
            (row.a_ids, row.a_cuts),
            (row.b_ids, row.b_cuts),
            (f" {row.text}".encode(), row.byte_cuts),
        )
        a_groups, b_groups, byte_groups = (
            [sequence[start:stop] for start, stop in pairwise(boundaries)]
            for sequence, boundaries in sequences
        )
        assert list(zip(a_groups, b_groups)) == plain_groups(row.text)
        assert (row.a_cuts[-1], row.b_cuts[-1]) == (len(row.a_ids), len(row.b_ids))
        for groups, token_bytes in zip((a_groups, b_groups), tokenizers.spellings):
            assert [
                b"".join(token_bytes[token_id] for token_id in group)
                for group in groups
            ] == byte_groups


def test_token_values_are_projected_per_group(table):
    boundaries = [0, 2, 3], [0, 1, 5]
    cases = [
        ([1.0, 2.0, -8.0], *boundaries, [3.0, -2.0, -2.0, -2.0, -2.0]),
        ([1.0, None, 4.0], *boundaries, [None, 1.0, 1.0, 1.0, 1.0]),
        ([1.0, 2.0], *boundaries, None),
        (None, *boundaries, None),
        ([], [0], [0], []),
    ]
    df = table(
        cases,
        "losses ARRAY<DOUBLE>, a_cuts ARRAY<INT>, b_cuts ARRAY<INT>, expected ARRAY<DOUBLE>",
    )
    actual, expected = zip(
        *df.select(project_token_values("losses"), "expected").collect()
    )
    assert actual == expected


def test_projection_preserves_long_text_total_in_both_directions(documents, tokenizers):
    spans_df = align_spans(documents([prose(0) * 300]), tokenizers)
    for source, target in ("ab", "ba"):
        ones_df = spans_df.selectExpr(
            "*", f"array_repeat(1, size({source}_ids)) AS ones"
        )
        row = ones_df.select(
            "*",
            project_token_values("ones", f"{source}_cuts", f"{target}_cuts").alias(
                "carried"
            ),
        ).first()
        assert len(row.carried) == len(row[f"{target}_ids"]) and sum(
            row.carried
        ) == pytest.approx(len(row.ones))


def test_misaligned_token_runs_are_counted_without_materializing_links(
    documents, tokenizers
):
    texts = [
        prefix + unit * 20_000 for prefix in ("", "x") for unit in ("a", "er", "=", "_")
    ]
    rows = (
        score_links(align_tokens(documents(texts), tokenizers))
        .orderBy("doc_id")
        .select(*COLUMNS)
        .collect()
    )
    assert (
        list(map(tuple, rows)) == list(reference_alignment(texts))
        and max(row.n_links for row in rows) > 10**7
    )


def test_pair_counts_deduplicate_per_document_and_mark_all_ties_as_best(
    documents, tokenizers
):
    ((a_ids, b_ids),) = plain_groups("42")
    counts_df = pair_counts(align_tokens(documents(["42 42", "42", None]), tokenizers))
    assert {row[1:] for row in counts_df.collect()} == {
        (*a_ids, b_id, 2, True) for b_id in b_ids
    } and len(b_ids) == 3


def test_handles_empty_input_null_text_and_invalid_utf8(spark, documents, tokenizers):
    assert not score_links(align_tokens(documents([]), tokenizers)).collect()
    assert not align_spans(documents([]), tokenizers).collect()
    assert align_spans(documents([None]), tokenizers).first()[1:] == (
        [],
        [],
        [0],
        [0],
        [0],
    )
    # The text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text"
    )
    assert score_links(align_tokens(invalid_utf8_df, tokenizers)).select(
        *COLUMNS
    ).first() == (0, 0, 0, 0, 0, 0, "")


def test_word_cache_eviction_preserves_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "MAX_REMEMBERED_WORDS", 150)
    encoder = PairEncoder(tokenizers)
    for text in map(prose, range(6)):
        for side, tokens in enumerate(encoder.encode(pa.array([f" {text}"]))[:2]):
            assert tokens.ids.tolist() == [
                token_id for group in plain_groups(text) for token_id in group[side]
            ]
