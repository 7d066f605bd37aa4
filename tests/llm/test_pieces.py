import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor

from liftscope.llm import pieces
from liftscope.llm.pieces import (
    count_pieces,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
    sample_pieces,
)
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_documents, prose
from tests.support import setting, values


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)


def test_sampled_encoding_round_trips(table, documents, vocabulary, processor):
    docs = edge_case_documents(table).unionByName(
        documents([*EDGE_CASE_TEXTS, "the ▁ mark"]), allowMissingColumns=True
    )
    encoded_df = sample_pieces(docs, vocabulary, keep=["text"])
    rows = encoded_df.select("text", "ids", decode_pieces("ids", vocabulary)).collect()
    assert len(rows) == 17
    for text, ids, decoded in rows:
        assert decoded == text
        assert ids is None if text is None else processor.decode(ids) == text
    assert not sample_pieces(docs.limit(0), vocabulary).collect()


@pytest.mark.parametrize(("alpha", "window"), [(0.0, 1024), (0.2, 1024), (0.2, 2)])
def test_sampled_segmentations_follow_expected_distribution(
    documents, vocabulary, processor, alpha, window, monkeypatch
):
    monkeypatch.setattr(pieces, "MAX_WORD_BYTES", window)

    def iter_segmentations(suffix: str) -> Iterator[tuple[int, ...]]:
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:end]):
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[end:])
                )

    weights = {
        ids: math.exp(alpha * sum(vocabulary.log_probabilities[[*ids]]))
        for ids in iter_segmentations("▁été▁to")
    }
    sampled_df = sample_pieces(documents(["été to"] * 20_000), vocabulary, alpha)
    observed = Counter(
        {
            tuple(ids): count
            for ids, count in sampled_df.groupBy("ids").count().collect()
        }
    )
    assert observed.keys() <= weights.keys() and len(weights) > 20
    for ids, weight in weights.items():
        expected = 20_000 * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 4 * math.sqrt(expected) + 2


def test_sampling_is_deterministic_per_key_and_seed(spark, documents, vocabulary):
    docs = documents([prose(i % 20) for i in range(60)])
    baseline = values(sample_pieces(docs, vocabulary), "ids", by="doc_id")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert (
            values(sample_pieces(docs.repartition(3), vocabulary), "ids", by="doc_id")
            == baseline
        )
    assert (
        len(
            set(
                map(
                    tuple,
                    baseline
                    + values(
                        sample_pieces(docs, vocabulary, seed=1), "ids", by="doc_id"
                    ),
                )
            )
        )
        == 120
    )


def test_decode_skips_control_and_invalid_ids_and_replaces_invalid_utf8(
    table, vocabulary, processor
):
    ids = [
        1,
        *processor.encode("Hi"),
        None,
        -5,
        10**6,
        processor.piece_to_id("<0xFF>"),
        2,
    ]
    assert (
        table([(ids,)], "ids ARRAY<INT>")
        .select(decode_pieces("ids", vocabulary))
        .first()[0]
        == "Hi\ufffd"
    )


def test_counts_match_default_encoding(documents, vocabulary, processor):
    texts = [*EDGE_CASE_TEXTS[:-1], prose(0), prose(0), None]
    counts_df = documents(texts).select(
        "doc_id", count_pieces("text", vocabulary).alias("n")
    )
    assert values(counts_df, "n", by="doc_id") == [
        len(processor.encode(text or "")) for text in texts
    ]


def test_long_text_without_spaces_has_no_forced_token_boundary(documents, vocabulary):
    docs = documents(["thequickbrown" * 100 + "梦7𠜎" * 200] * 200)
    sampled_ids = values(sample_pieces(docs, vocabulary), "ids", by="doc_id")
    piece_lengths = list(map(len, vocabulary.spellings.to_pylist()))
    boundaries = Counter(
        end
        for ids in sampled_ids
        for end in accumulate(piece_lengths[piece_id] for piece_id in ids)
    )
    assert all(
        abs(boundaries[end] - boundaries[end - 13]) < 45 for end in range(1018, 1031)
    )
    assert boundaries[1024] < 150 and boundaries[1301 + 8 * 200] == 200


def test_default_encoding_matches_sentencepiece_and_round_trips(
    documents, vocabulary, processor
):
    texts = [*EDGE_CASE_TEXTS, prose(0), None]
    encoded_df = documents([*texts, "▁a▁▁b ▁ c"]).withColumn(
        "ids", encode_pieces("text", vocabulary)
    )
    assert values(encoded_df, "ids", by="doc_id")[:-1] == [
        processor.encode(text or "") for text in texts
    ]
    assert encoded_df.filter(
        decode_pieces("ids", vocabulary) != encoded_df.text
    ).isEmpty()
