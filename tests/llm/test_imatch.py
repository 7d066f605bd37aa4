import math
import re
from collections import Counter

import pytest
import xxhash

from liftscope.llm.imatch import Lexicon, build_lexicon, likeness, with_fingerprint
from liftscope.runtime import local_table
from tests.llm.texts import collect_row_counts, edge_case_documents, prose
from tests.support import to_pandas, values

TEXTS = [prose(seed, 400) for seed in range(300)]


def terms(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


DOCUMENT_FREQUENCIES = Counter(term for text in TEXTS for term in terms(text))
IDF_LEXICON = {
    term
    for term, n in DOCUMENT_FREQUENCIES.items()
    if n > 1 and 2.3 <= math.log(len(TEXTS) / n) <= 4.7
}


@pytest.fixture(scope="module")
def lexicon(spark) -> Lexicon:
    return build_lexicon(local_table(spark, zip(TEXTS), "text STRING"), max_idf=4.7)


def test_lexicon_contains_terms_within_idf_range(lexicon):
    actual = {
        term_hash % 2**64 for term_hash in values(lexicon.terms, "term", by="term")
    }
    assert actual == {xxhash.xxh3_64_intdigest(term) for term in IDF_LEXICON}


def reference_fingerprint(text: str, min_terms: int) -> str:
    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        for shift, factor in [
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ]:
            value = (value ^ value >> shift) * factor % 2**64
        return value

    use_all_terms = len(terms(text) & IDF_LEXICON) < min_terms
    hashes = map(
        xxhash.xxh3_64_intdigest,
        terms(text) if use_all_terms else terms(text) & IDF_LEXICON,
    )
    hash_states = {
        term.to_bytes(8, "little"): term
        for term in sorted(hashes, key=lambda term: term ^ 2**63)
    }
    signatures = [
        "*" * use_all_terms + xxhash.xxh3_128_hexdigest(b"".join(hash_states))
    ]
    for _ in range(8):
        hash_states = {term: splitmix64(value) for term, value in hash_states.items()}
        for subset in range(1, 14):
            members = [
                term
                for term, value in hash_states.items()
                if min((value & -value).bit_length(), 13) == subset
            ]
            signatures.append(
                xxhash.xxh32_hexdigest(b"".join(members)) if members else ""
            )
    return "-".join(signatures)


@pytest.mark.parametrize("min_terms", [0, 5])
def test_fingerprints_match_reference_across_text_lengths(
    documents, lexicon, min_terms
):
    texts = [prose(size, size) for size in [*range(60), 400, 5000]]
    actual = values(
        with_fingerprint(documents(texts), lexicon, min_terms=min_terms),
        "fingerprint",
        by="doc_id",
    )
    assert actual == [reference_fingerprint(text, min_terms) for text in texts]


def test_fingerprint_ignores_order_case_stop_words_and_typos(documents, lexicon):
    reworded = " ".join(sorted(terms(TEXTS[0]) - {"an"})).upper() + " tyypo"
    with_extra_term = f"{TEXTS[0]} {min(IDF_LEXICON - terms(TEXTS[0]))}"
    result_df = with_fingerprint(
        documents([TEXTS[0], reworded, with_extra_term, "an be", "co da"]), lexicon
    )
    original, equivalent, edited, short, other_short = (
        fp.split("-") for fp in values(result_df, "fingerprint", by="doc_id")
    )
    assert original == equivalent and short[0] != other_short[0]
    assert sum(left != right for left, right in zip(original, edited)) == 9


def test_likeness_estimates_jaccard_similarity_of_lexicon_terms(table, lexicon):
    splits = [(text, i % 11 * len(text) // 10) for i, text in enumerate(TEXTS)]
    pairs = [
        (text, text[:offset] + other[offset:])
        for (text, offset), other in zip(splits, TEXTS[1:])
    ] + [(None, "")]
    pairs_df = with_fingerprint(
        with_fingerprint(table(pairs, "text STRING, b STRING"), lexicon),
        lexicon,
        "b",
        "other",
    )
    *estimates, empty_similarity = to_pandas(
        pairs_df.select(likeness("fingerprint", "other").alias("likeness"))
    ).likeness
    expected = [
        len(terms(a) & terms(b) & IDF_LEXICON)
        / len((terms(a) | terms(b)) & IDF_LEXICON)
        for a, b in pairs[:-1]
    ]
    assert (
        sum(abs(estimate - exact) for estimate, exact in zip(estimates, expected))
        / len(expected)
        < 0.08
    )
    assert min(estimates) == 0 and max(estimates) == empty_similarity == 1


def test_broadcast_and_joined_lexicons_agree_on_edge_cases(table, lexicon):
    docs = edge_case_documents(table)
    broadcast_df, joined_df = (
        with_fingerprint(docs, variant)
        for variant in (lexicon, Lexicon(lexicon.terms, None))
    )
    assert broadcast_df.columns == joined_df.columns == docs.columns
    assert (row_counts := collect_row_counts(broadcast_df)) == collect_row_counts(
        joined_df
    ) and row_counts.total() == 9


def test_handles_empty_corpus(documents):
    assert not with_fingerprint(
        documents([]), empty_lexicon := build_lexicon(documents([]))
    ).collect()
    assert (
        len(
            set(
                values(
                    with_fingerprint(documents(["a", "b", "A"]), empty_lexicon),
                    "fingerprint",
                    by="doc_id",
                )
            )
        )
        == 2
    )
