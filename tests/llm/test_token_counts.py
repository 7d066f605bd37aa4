import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from liftscope.llm import count_transducer
from liftscope.llm.count_transducer import CountTransducer, load_merge_rules
from liftscope.llm.pieces import resolve_tokenizer_path
from liftscope.llm.token_counts import compose_prefixes, count_tokens, prefix_counts
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_documents, prose
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def rules():
    return load_merge_rules()


@pytest.fixture(scope="module")
def length():
    processor = SentencePieceProcessor(model_file=str(resolve_tokenizer_path(None)))
    return lambda text: len(processor.encode(text or ""))


@pytest.mark.parametrize("chunk_chars", [1, 4, 13])
def test_prefix_counts_match_sentencepiece(rules, length, chunk_chars):
    rng = random.Random(chunk_chars)
    joined_pieces = (
        "".join(rng.choices(rules.pieces, k=8)).replace("▁", rng.choice(["", " ", "▁"]))
        for _ in range(400)
    )
    merge_ties = ("".join(rng.choices("ab -=.", k=40)) for _ in range(200))
    texts = [
        *joined_pieces,
        *merge_ties,
        "",
        "b" + "a" * 200,
        "x" + " " * 100,
        "😀𠜎\0é",
    ]
    counts, offsets = prefix_counts(
        CountTransducer(rules), pa.array(texts), chunk_chars
    )
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        chunk_ends = range(chunk_chars, len(text) + chunk_chars, chunk_chars)
        assert counts[start:stop].tolist() == [length(text[:end]) for end in chunk_ends]


def test_prefix_scan_matches_sequential_composition():
    transitions, emitted = np.random.default_rng(0).integers(3, size=(2, 50, 3))
    positions = np.concatenate([np.arange(size) for size in (37, 1, 12)])
    composed, totals = compose_prefixes(transitions, emitted, positions)
    for chunk in range(50):
        if positions[chunk] == 0:
            states, total = np.arange(3), 0
        states, total = transitions[chunk, states], total + emitted[chunk, states]
        assert (composed[chunk] == states).all() and (totals[chunk] == total).all()


def test_transducer_resets_at_transition_limit_without_changing_counts(
    rules, length, monkeypatch
):
    monkeypatch.setattr(count_transducer, "MAX_TRANSITIONS", 100)
    transducer = CountTransducer(rules)
    for text in map(prose, range(5)):
        assert prefix_counts(transducer, pa.array([text]), 50)[0][-1] == length(text)
    assert transducer.start() == 1 and len(transducer._states) == 2


def test_count_tokens_handles_edge_cases_without_shuffle(
    table, documents, rules, length
):
    docs_df = edge_case_documents(table).unionByName(
        documents(EDGE_CASE_TEXTS), allowMissingColumns=True
    )
    counts_df = count_tokens(docs_df, rules, limit=300, keep=["text", "row"])
    rows = counts_df.collect()
    assert len(rows) == 9 + len(
        EDGE_CASE_TEXTS
    ) and "Exchange" not in get_physical_plan(counts_df)
    for row in rows:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            length(text),
            length(text) > 300,
        )
        assert length(text[: row.fitting_chars]) <= 300
        assert (
            length(text[: row.fitting_chars + 251]) > 300
            if row.over_limit
            else row.fitting_chars == len(text)
        )
    assert not count_tokens(docs_df.limit(0), rules).collect()


def test_count_tokens_handles_all_null_and_invalid_utf8_text(
    spark, documents, rules, length
):
    assert count_tokens(documents([None]), rules).first()[1:] == (0, 0, False, 0)
    # The text deliberately contains an invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(invalid_df, rules).first()[1:3] == (3, length("a�b"))
