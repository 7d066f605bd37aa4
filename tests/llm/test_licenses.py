import random
import re

import pytest

from liftscope.llm.license_signatures import SIGNATURES, Signature
from liftscope.llm.licenses import scan_licenses
from tests.llm.texts import edge_case_documents
from tests.support import get_physical_plan, values

NOTICES = {
    "Released UNDER the\nMIT-License.": ["mit"],
    "Licensed under the Apache License, Version 2.0 (http://www.apache.org/licenses/LICENSE-2.0)": [
        "apache-2"
    ],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc", "cc-by-nc-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2"
    ],
    "the GNU General Public License.": ["gpl"],
    "SPDX-License-Identifier: BSD-3-Clause OR LGPL-2.1-or-later OR GPLv3": [
        "bsd-3-clause",
        "gpl-3",
        "lgpl-2.1",
    ],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Zug. Apache license version 25, thunder the mit licenseé, cc by nc2": [
        "apache"
    ],
    "Send it cc by mail": [],
    "“Apache License, Version 2.0” applies": ["apache-2"],
    "«CC\xa0BY–NC–SA»": ["cc-by-nc-sa"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": [
        "ofl-1.1"
    ],
}


def test_notices_get_their_most_specific_label(documents):
    scanned_df = scan_licenses(documents(NOTICES))
    assert values(scanned_df, "labels", by="doc_id") == list(NOTICES.values())
    assert not [
        node
        for node in ("Exchange", "Python", "Arrow")
        if node in get_physical_plan(scanned_df)
    ]


def test_defines_hundreds_of_distinct_valid_signatures():
    assert len({re.compile(signature.regex) for signature in SIGNATURES}) > 300
    with pytest.raises(ValueError, match="keyword"):
        Signature("mit", "mit license", 0.5)


def brute_force_resolve_matches(text: str, signatures: list[Signature]) -> list[tuple]:
    spans = [
        (text[: match.start()].count(" "), text[: match.end()].count(" ") + 1, priority)
        for priority, signature in enumerate(signatures)
        for match in re.finditer(signature.regex, text)
    ]

    def is_subsumed_by(span: tuple, other: tuple) -> bool:
        return (
            other[0] <= span[0]
            and span[1] <= other[1]
            and (span[:2] != other[:2] or other[2] < span[2])
        )

    maximal = [
        span
        for span in spans
        if not any(is_subsumed_by(span, other) for other in spans)
    ]
    return sorted(
        a
        for a in maximal
        if not any(b[2] < a[2] and b[0] < a[1] and a[0] < b[1] for b in maximal)
    )


def test_overlap_resolution_matches_brute_force(documents):
    patterns = ["A b", "B c d", "C", "a B", "D a(?: a)*", "c ... E", "E e e"]
    signatures = [
        Signature(f"rule-{i}", pattern, 0.5) for i, pattern in enumerate(patterns)
    ]
    texts = [
        " ".join(random.Random(seed).choices("aabbccdde", k=seed)) for seed in range(80)
    ]
    actual = values(
        scan_licenses(documents(texts), signatures), "detections", by="doc_id"
    )
    for text, detections in zip(texts, actual):
        assert [
            (match.start, match.stop, match.priority) for match in detections
        ] == brute_force_resolve_matches(text, signatures)


def example(signature: Signature, rng: random.Random) -> str:
    """Generate a phrase matching the signature's pattern, choosing among alternatives at random."""

    def choose_alternative(match: re.Match) -> str:
        return rng.choice(match[1].split("|") + [""] * (match[2] == "?"))

    phrase = (
        signature.pattern.lower()
        .replace("...", "and so on")
        .replace("(?! [1-9](?![^ ]))", "")
    )
    phrase = re.sub(r"\[\^ \]\+?", "é", phrase).replace(".", " ")
    phrase = re.sub(
        r"\[(.+?)\]", lambda match: rng.choice(match[1].replace("-", "")), phrase
    )
    phrase = re.sub(r"([\w ])(\?)", choose_alternative, phrase)
    for _ in range(phrase.count("(")):
        phrase = re.sub(r"\(\?:([^()]*)\)([?+]?)", choose_alternative, phrase)
    return phrase


def test_every_signature_has_examples_and_keyword_prefilter_drops_no_matches(documents):
    rng = random.Random(0)
    examples = [
        (signature, example(signature, rng))
        for signature in SIGNATURES
        for _ in range(6)
    ]
    for signature, phrase in examples:
        assert (
            re.fullmatch(signature.regex, phrase)
            and signature.keyword in phrase.split()
        ), (signature, phrase)
    phrases = sorted({phrase for _, phrase in examples})
    texts = phrases + [" ".join(rng.sample(phrases, 5)) for _ in range(200)]
    actual = values(scan_licenses(documents(texts)), "detections", by="doc_id")
    for text, detections in zip(texts, actual):
        assert [
            (match.start, match.stop, match.priority) for match in detections
        ] == brute_force_resolve_matches(text, SIGNATURES)
    labels = {
        text: {match.label for match in detections}
        for text, detections in zip(texts, actual)
    }
    assert not [
        phrase
        for signature, phrase in examples
        if signature.label not in labels[phrase]
    ]


def test_handles_edge_cases_and_many_notices_in_one_text(table, documents):
    docs = edge_case_documents(table).unionByName(
        documents(["CC\0BY\0NC, " * 20_000]), allowMissingColumns=True
    )
    actual = (
        scan_licenses(docs)
        .selectExpr("doc_id", "n_words", "size(base_matches)", "score")
        .collect()
    )
    assert len(actual) == 10
    assert {
        (0, 60_000, 20_000, 0.9),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
        (None, 150, 0, 0),
        (6, 60_000, 0, 0),
    } < set(actual)
    assert not scan_licenses(docs.limit(0)).collect()
