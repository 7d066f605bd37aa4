"""I-Match document fingerprints with randomised lexicons (Chowdhury et al. 2002; Kołcz et al. 2004).

The lexicon holds the terms that are neither common nor rare in the corpus. A text's first signature is
the hash of its sorted, distinct lexicon terms, so word order, stop words and typos do not change it.
Any other edit does, so additional signatures are computed over random subsets of the lexicon.
The subsets range from half of the lexicon to a few ten-thousandths of it. Larger edits leave only the
smaller subsets unaffected, which makes the number of matching signatures a measure of similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    split,
    struct,
)

from liftscope.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    map_text_batches,
    owners,
    splitmix64,
    text_batch_slices,
)
from liftscope.runtime import materialize, salted_join, register_pickle_by_value

register_pickle_by_value(__name__)

# Each draw randomly partitions the lexicon into subsets of 1/2, 1/4, 1/8 and so on.
DRAWS = 8
SUBSETS_PER_DRAW = 13

MIN_TERMS = 5

# Prefix of a fingerprint computed from all of a text's terms rather than just its lexicon terms.
ALL_TERMS_MARK = "*"

# 32 MB at eight bytes per term.
MAX_BROADCAST_TERMS = 4_000_000
TERMS_PER_BATCH = 1 << 21

_ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ALNUM_TO_SPACES = bytes.maketrans(_ASCII_NON_ALNUM, b" " * len(_ASCII_NON_ALNUM))


@dataclass(frozen=True)
class Lexicon:
    """Materialized 64-bit hashes of the lexicon terms, plus a broadcast copy if the lexicon is small enough."""

    terms: DataFrame
    shared: Broadcast | None


def build_lexicon(
    docs: DataFrame,
    min_idf: float = 2.3,
    max_idf: float = 10.0,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> Lexicon:
    """Build a lexicon of terms that occur in at least two documents and have an IDF in ``[min_idf, max_idf]``.

    IDF is ``ln(documents / documents with the term)``. Texts are lower-cased and split on non-alphanumeric
    ASCII characters, without sampling or truncation; duplicate rows count separately. Regardless of corpus
    size, the IDF range limits the lexicon to ``exp(max_idf)`` times the average number of distinct terms
    per document.
    """
    n_docs = docs.count()
    min_doc_freq = max(2.0, n_docs * math.exp(-max_idf))
    max_doc_freq = n_docs * math.exp(-min_idf)
    partial_counts = docs.selectExpr("coalesce(text, '') AS text").mapInArrow(
        _count_terms, "term BIGINT, docs BIGINT"
    )
    doc_freqs = partial_counts.groupBy("term").agg(F.sum("docs").alias("docs"))
    terms = materialize(
        doc_freqs.where(col("docs").between(min_doc_freq, max_doc_freq)).select("term")
    )
    if terms.count() > max_broadcast_terms:
        return Lexicon(terms, None)
    return Lexicon(
        terms,
        docs.sparkSession.sparkContext.broadcast(
            pd.Index(terms.toArrow()["term"].to_numpy())
        ),
    )


def with_fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
    min_terms: int = MIN_TERMS,
) -> DataFrame:
    """Add the fingerprint of each full text as ``output_col``, replacing any existing column of that name.

    A fingerprint is a hyphen-separated list of hexadecimal signatures. A signature is empty if its subset
    contains none of the text's terms. Identical texts have identical fingerprints, and null text is treated
    as empty. All rows are preserved regardless of id, and empty input returns an empty result. A lexicon
    too large to broadcast is joined instead, with the same result.

    Unrelated texts with very few lexicon terms would collide, so a text with fewer than ``min_terms`` is
    hashed using all of its terms and its fingerprint is prefixed with ``*``. Set ``min_terms`` to 0 to
    disable this fallback.
    """
    broadcast_terms = lexicon.shared
    if broadcast_terms is None:
        return _with_fingerprint_via_join(
            docs, lexicon.terms, text_col, output_col, min_terms
        )

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        terms, sizes = _sorted_term_hashes(texts)
        return _compute_fingerprints(
            terms, sizes, broadcast_terms.value.get_indexer(terms) >= 0, min_terms
        )

    return docs.withColumn(
        output_col, map_text_batches(fingerprint_batch, text_col, "STRING")
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms; identical fingerprints score 1.

    A set of terms occupies about ``log2(size + 1)`` subsets of each draw (Flajolet and Martin 1985).
    The size of the union is estimated from the subsets that are non-empty in either fingerprint, and the
    size of the symmetric difference from those whose signatures differ.
    """
    pairs = arrays_zip(split(left, "-").alias("one"), split(right, "-").alias("other"))
    n_non_empty = array_size(
        F.filter(pairs, lambda pair: (pair["one"] != "") | (pair["other"] != ""))
    )
    n_mismatched = array_size(
        F.filter(pairs, lambda pair: pair["one"] != pair["other"])
    )
    return 1 - (F.pow(2, n_mismatched / DRAWS) - 1) / (
        F.pow(2, n_non_empty / DRAWS) - 1
    )


def _with_fingerprint_via_join(
    docs: DataFrame, lexicon: DataFrame, text_col: str, output_col: str, min_terms: int
) -> DataFrame:
    def hash_terms(texts: pa.Array) -> pa.Array:
        terms, sizes = _sorted_term_hashes(texts)
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), terms)

    def fingerprint_term_lists(term_lists: pa.Array) -> pa.Array:
        terms, in_lexicon = (
            field.to_numpy(zero_copy_only=False)
            for field in term_lists.flatten().flatten()
        )
        return _compute_fingerprints(
            terms,
            term_lists.value_lengths().fill_null(0).to_numpy(),
            in_lexicon,
            min_terms,
        )

    rows = materialize(
        docs.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    terms = rows.select(
        "serial",
        explode(
            map_text_batches(hash_terms, rows["row"][text_col], "ARRAY<BIGINT>")
        ).alias("term"),
    )
    flagged_terms = salted_join(
        materialize(terms),
        lexicon.withColumn("known", lit(True)),
        ["term"],
        "left",
        "serial",
    )
    term_lists = flagged_terms.groupBy("serial").agg(
        expr("sort_array(collect_list(struct(term, known IS NOT NULL))) AS terms")
    )
    fingerprinted_row = col("row").withField(
        output_col, arrow_udf(fingerprint_term_lists, "STRING")("terms")
    )
    return (
        rows.join(term_lists, "serial", "left")
        .select(fingerprinted_row.alias("row"))
        .select("row.*")
    )


def _sorted_term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct term hashes, and the number of hashes per text."""
    hashes_per_text = []
    for content in as_bytes(texts):
        lowered = (
            content.lower()
            if content.isascii()
            else content.decode(errors="replace").lower().encode()
        )
        terms = set(lowered.translate(_NON_ALNUM_TO_SPACES).split())
        hashes_per_text.append(
            np.sort(
                np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64).view(
                    np.int64
                )
            )
        )
    return np.concatenate(hashes_per_text), np.array(
        [len(hashes) for hashes in hashes_per_text]
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies within a task to avoid emitting a row per term occurrence."""

    def aggregate_counts(term_hashes: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(term_hashes), return_counts=True)),
            ["term", "docs"],
        )

    buffer = []
    for batch in batches:
        for batch_slice in text_batch_slices(batch["text"]):
            buffer.append(_sorted_term_hashes(batch["text"][batch_slice])[0])
            if sum(map(len, buffer)) >= TERMS_PER_BATCH:
                yield aggregate_counts(buffer)
                buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _compute_fingerprints(
    terms: np.ndarray, sizes: np.ndarray, in_lexicon: np.ndarray, min_terms: int
) -> pa.Array:
    text_idx = owners(sizes)
    use_all_terms = np.bincount(text_idx[in_lexicon], minlength=len(sizes)) < min_terms
    term_mask = in_lexicon | use_all_terms[text_idx]
    terms = terms[term_mask].view(np.uint64)
    text_idx = text_idx[term_mask]
    signatures = np.full((1 + DRAWS * SUBSETS_PER_DRAW, len(sizes)), "", object)
    signatures[0] = list(
        map(
            xxhash.xxh3_128_hexdigest,
            _pack_terms_by_text(terms, np.bincount(text_idx, minlength=len(sizes))),
        )
    )
    signatures[0, use_all_terms] = ALL_TERMS_MARK + signatures[0, use_all_terms]
    draw_hashes = terms
    for draw_signatures in signatures[1:].reshape(DRAWS, -1):
        draw_hashes = splitmix64(draw_hashes)
        subset = (
            np.minimum(
                np.bitwise_count(draw_hashes ^ (draw_hashes - np.uint64(1))),
                SUBSETS_PER_DRAW,
            )
            - 1
        )
        subset_sizes = np.bincount(subset.astype(np.int64) * len(sizes) + text_idx)
        non_empty = np.flatnonzero(subset_sizes)
        draw_signatures[non_empty] = list(
            map(
                xxhash.xxh32_hexdigest,
                _pack_terms_by_text(
                    terms[subset.argsort(stable=True)], subset_sizes[non_empty]
                ),
            )
        )
    return pa.array(list(map("-".join, signatures.T.tolist())), pa.string())


def _pack_terms_by_text(terms: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    packed = terms.tobytes()
    byte_offsets = (8 * sizes_to_offsets(sizes)).tolist()
    return [packed[start:stop] for start, stop in zip(byte_offsets, byte_offsets[1:])]
