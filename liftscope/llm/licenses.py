"""Licence detection using prioritised signature rules, in pure Spark SQL with no shuffle.

Each text's words are checked against the rule keywords once, and a rule's regex is evaluated only if its
keyword is present. Rules are embedded as a literal, so adding rules does not add nodes to the query plan.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftscope.functions.sql import text
from liftscope.llm.license_signatures import SIGNATURES, Signature
from liftscope.llm.spans import let, find_matches, outermost_spans

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_ASCII_SEPARATOR_PATTERN = r"[[^\x00-\x7F\x{FFFD}]&&[\p{P}\p{S}\p{Z}]]"
RULE_SCHEMA = "STRUCT<priority: INT, label: STRING, regex: STRING, confidence: DOUBLE, base: BOOLEAN>"

# The only non-ASCII character that lower-cases to an ASCII letter.
KELVIN_SIGN = "\N{KELVIN SIGN}"
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Detect licences in each document, returning one row per input row.

    The output columns are ``doc_id``, ``n_words``, ``detections``, ``base_matches``, ``labels`` and ``score``.

    Words are sequences of digits, letters and non-ASCII characters, compared in lower case. Each match has
    a ``label``, a ``confidence``, its rule's ``priority``, and ``start`` and ``stop`` (exclusive) word offsets.
    ``detections`` holds the matches left after overlap resolution: matches contained in another are dropped,
    then remaining overlaps are resolved in favour of the earlier rule. ``base_matches`` holds all matches
    of base signatures. ``labels`` holds the sorted, distinct labels from both, and ``score`` is their highest
    confidence, or 0 if there are none. For ``detections`` and their offsets, non-ASCII punctuation (such as
    curly quotes), symbols and whitespace also act as word separators.

    Texts are never truncated; null or empty text has no words and no matches. Duplicate rows and rows
    with null ids are preserved, and empty input returns an empty result.
    """
    rules_by_keyword = defaultdict(list)
    for priority, rule in enumerate(signatures):
        fields = {
            "label": rule.label,
            "regex": rule.regex,
            "confidence": rule.confidence,
            "base": rule.base,
        }
        rules_by_keyword[rule.keyword].append({"priority": priority, **fields})
    rules_expr = f"from_json({text(json.dumps(rules_by_keyword))}, 'MAP<STRING, ARRAY<{RULE_SCHEMA}>>')"

    word_spans_expr = find_matches(
        "joined",
        "rule.regex",
        width="octet_length({0}) - octet_length(replace({0}, ' ', ''))",
    )
    match_struct_expr = """named_struct('label', rule.label, 'confidence', rule.confidence, 'priority', rule.priority,
        'base', rule.base, 'start', m.start, 'stop', m.stop + 1)"""

    def build_matches_expr(words_expr: str) -> str:
        return let(
            f"flatten(transform(due, rule -> transform({word_spans_expr}, m -> {match_struct_expr})))",
            due=f"flatten(transform(array_intersect({words_expr}, map_keys({rules_expr})), keyword -> {rules_expr}[keyword]))",
            joined=f"IF(size(due) > 0, array_join({words_expr}, ' '), '')",
        )

    unicode_matches_expr = let(
        build_matches_expr("parts"),
        parts=f"regexp_extract_all(parted, {text(WORD_PATTERN)}, 0)",
    )
    scan_expr = let(
        f"""named_struct('n_words', CAST(size(words) AS BIGINT), 'detections', {_resolve_overlaps('found_in_parts')},
            'base_matches', filter(found, m -> m.base))""",
        lowered=f"lower(replace(text, {text(KELVIN_SIGN)}, {text(REPLACEMENT_CHAR)}))",
        words=f"regexp_extract_all(lowered, {text(WORD_PATTERN)}, 0)",
        found=build_matches_expr("words"),
        parted=f"IF(length(text) = octet_length(text), lowered, regexp_replace(lowered, {text(NON_ASCII_SEPARATOR_PATTERN)}, ' '))",
        found_in_parts=f"IF(parted = lowered, found, {unicode_matches_expr})",
    )
    scanned_docs = docs.selectExpr("doc_id", "coalesce(text, '') AS text").selectExpr(
        "doc_id", f"inline(array({scan_expr}))"
    )
    return scanned_docs.selectExpr(
        "*",
        "sort_array(array_union(detections.label, base_matches.label)) AS labels",
        "coalesce(array_max(concat(detections.confidence, base_matches.confidence)), 0D) AS score",
    )


def _resolve_overlaps(matches_expr: str) -> str:
    """Build a SQL expression that drops nested matches, then those overlapping an earlier rule's match.

    Once nested spans are removed, a span of n words can overlap only its n neighbours on either side.
    """
    neighbours_expr = "transform(sequence(i - m.stop + m.start, i + m.stop - m.start), j -> get(spans, j))"
    is_suppressed_expr = f"exists({neighbours_expr}, n -> (n.priority < m.priority AND n.start < m.stop AND m.start < n.stop) IS TRUE)"
    return let(
        f"filter(spans, (m, i) -> NOT {is_suppressed_expr})",
        spans=outermost_spans(matches_expr, rank="span.priority"),
    )
