"""Select documents that resemble a target corpus using importance resampling (Xie et al. 2023).

Both corpora are represented as distributions of hashed word n-grams. A document's weight is the
log-likelihood ratio of its features under the target and source distributions. Adding Gumbel noise and
taking the top scores (the Gumbel top-k trick) samples by those weights without replacement.

Buckets are computed with an Aho-Corasick automaton of the distinct words, each wrapped in delimiters and
stored with its CRC and length as the payload. One scan emits the payloads in text order, and n-gram CRCs are
combined from adjacent payloads, which avoids rehashing words or building n-gram strings.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, from_json, lit, struct, zip_with

from liftscope.functions.sql import derive, aliased_columns
from liftscope.llm.batches import as_bytes, map_text_batches
from liftscope.llm.documents import filter_by_keys, row_key
from liftscope.operators.ordering import running_totals
from liftscope.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    register_pickle_by_value,
)
from liftscope.settings import require
from liftscope.sources.outputs import Folder

register_pickle_by_value(__name__)

# Log ratios, weights and scores are natural logarithms in fixed point (integer thousandths), so sums are exact.
SCALE = 1000

# Map non-alphanumeric ASCII to the space delimiter and lowercase A-Z. This frees "|" to mark the end of a text.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_END_OF_TEXT = "|"

# Lookup table for advancing a CRC register by one zero byte, indexed by the register's low byte.
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.int64
)


def hashed_features(
    text: Column | str, max_words: int = 2, buckets: int = 10_000
) -> Column:
    """Return a struct of the full text's ``n_words``, ``n_features``, ascending ``buckets`` and per-bucket ``counts``.

    Words are split on non-alphanumeric ASCII characters, with A-Z lowercased. Features are space-joined n-grams
    of up to ``max_words`` words, bucketed by CRC-32. A null text is treated as empty.
    """
    require(
        max_words >= 1 and 1 <= buckets < 1 << 31,
        "max_words and buckets must be positive",
    )

    def compute_features(texts: pa.Array) -> pa.Array:
        crcs, lengths, text_idx = _scan_words(texts)
        ngram_crcs, keys = crcs, [text_idx * buckets + crcs % buckets]
        for offset in range(1, max_words):
            ngram_crcs = _combine_crcs(ngram_crcs[:-1], crcs[offset:], lengths[offset:])
            keys.append(
                (text_idx[offset:] * buckets + ngram_crcs % buckets)[
                    text_idx[offset:] == text_idx[:-offset]
                ]
            )
        keys = np.concatenate(keys)
        sizes = [
            np.bincount(indices, minlength=len(texts))
            for indices in (text_idx, keys // buckets)
        ]
        keys, counts = np.unique(keys, return_counts=True)
        list_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * buckets)
        lists = [
            pa.ListArray.from_arrays(list_offsets, values.astype(np.int32))
            for values in (keys % buckets, counts)
        ]
        return pa.StructArray.from_arrays(
            [*sizes, *lists], ["n_words", "n_features", "buckets", "counts"]
        )

    return map_text_batches(
        compute_features,
        text,
        "STRUCT<n_words BIGINT, n_features BIGINT, buckets ARRAY<INT>, counts ARRAY<INT>>",
    )


def resample_corpus(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    **feature_options: int,
) -> DataFrame:
    """Return the sampled documents with all their columns, passing ``feature_options`` to :func:`importance_weights`.

    Only compact row keys are ranked; they distinguish texts even when ids are null or duplicated. Rows with the
    same id and text are kept or dropped together. The result is empty if no row has at least ``min_words`` words.
    """
    key = row_key("text")
    weighted_df = importance_weights(
        docs.select("doc_id", "text", key.alias("key")),
        target,
        keep=["key"],
        **feature_options,
    )
    sampled_df = sample_documents(
        weighted_df, percent, min_words, seed, keep=["key"]
    ).filter("rank IS NOT NULL")
    return filter_by_keys(docs, key, sampled_df, "left_semi").select("row.*")


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    max_words: int = 2,
    buckets: int = 10_000,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep`` columns, ``n_words``, ``n_features`` and ``weight`` (sum of log ratios).

    Every text in both tables is counted in full, including duplicates. The corpus is scanned once and only its
    bucket counts are stored; the driver collects only per-bucket totals. A null or empty text has weight 0.
    An empty target is treated as a uniform distribution, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    features = hashed_features("text", max_words, buckets).alias("found")
    features_df = docs.select(struct("doc_id", *keep).alias("row"), features).select(
        "row", "found.*"
    )
    corpus_df = Folder(spark, new_scratch_path(spark, "features")).write_table(
        "rows", features_df
    )
    target_df = target.select(features).select("found.*")
    totals = run_concurrently(
        spark,
        [
            lambda: _bucket_totals(corpus_df, buckets),
            lambda: _bucket_totals(target_df, buckets),
        ],
    )
    log_ratios = from_json(lit(str(bucket_log_ratios(*totals))), "ARRAY<BIGINT>")
    terms = zip_with(
        "buckets", "counts", lambda bucket, count: log_ratios[bucket] * count
    )
    weight = aggregate(terms, lit(0).cast("bigint"), lambda acc, term: acc + term)
    return corpus_df.select("row.*", "n_words", "n_features", weight.alias("weight"))


def bucket_log_ratios(
    corpus_counts: Sequence[int], target_counts: Sequence[int]
) -> list[int]:
    """Return each bucket's scaled log ratio of target to corpus frequency, with add-one (Laplace) smoothing."""
    n_corpus, n_target = (
        sum(counts) + len(counts) for counts in (corpus_counts, target_counts)
    )
    return [
        math.floor(SCALE * math.log((t + 1) * n_corpus / ((s + 1) * n_target)))
        for s, t in zip(corpus_counts, target_counts)
    ]


def sample_documents(
    weighted_df: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` to :func:`importance_weights` rows, and a 1-based ``rank`` to those sampled.

    Selects the top ``percent`` by score of the rows with at least ``min_words`` words, rounding the count down.
    The noise depends only on ``seed`` and the id, with a null id treated as an empty string. Ties are broken by
    ascending id, nulls last, and duplicate rows get consecutive ranks. The ranking is partitioned, so no single
    task sorts all rows.
    """
    require(0 <= percent <= 100, "percent must lie between 0 and 100")
    hash_prefix = (
        f"left(sha2(concat('{int(seed)}:', coalesce(STRING(doc_id), '')), 256), 8)"
    )
    uniform = f"(BIGINT(conv({hash_prefix}, 16, 10)) + 0.5D) / 4294967296D"
    row = struct("doc_id", *keep, "n_words", "n_features", "weight").alias("row")
    scored_df = materialize(
        weighted_df.select(
            row,
            *aliased_columns(score=f"weight + floor(-{SCALE} * ln(-ln({uniform})))"),
        )
    )
    sort_keys = {
        "descending": "-score",
        "unnamed": "row.doc_id IS NULL",
        "id": "row.doc_id",
        "words": "row.n_words",
    }
    is_eligible = col("row.n_words") >= min_words
    ranked_df = running_totals(
        derive(scored_df.filter(is_eligible), **sort_keys),
        [],
        list(sort_keys),
        {"place": "1L"},
    )
    sampled_df = ranked_df.selectExpr(
        *scored_df.columns,
        f"IF(100 * place <= {percent} * place_total, place, NULL) AS rank",
    )
    return sampled_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    ).select("row.*", "score", "rank")


def _bucket_totals(features_df: DataFrame, buckets: int) -> list[int]:
    exploded_df = features_df.selectExpr("inline(arrays_zip(buckets, counts))")
    totals = dict(exploded_df.groupBy("buckets").sum("counts").collect())
    return [totals.get(bucket, 0) for bucket in range(buckets)]


def _scan_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's CRC, byte length and text index, in text order. The automaton reads bytes as Latin-1."""
    terminator = f" {_END_OF_TEXT} "
    content = " " + "".join(
        text.translate(_NORMALISATION_TABLE).decode("latin-1") + terminator
        for text in as_bytes(texts)
    )
    automaton = ahocorasick.Automaton()
    for word in set(content.split(" ")) - {""}:
        automaton.add_word(
            f" {word} ", len(word) << 32 | zlib.crc32(word.encode("latin-1"))
        )
    automaton.add_word(terminator, 0)
    automaton.make_automaton()
    payloads = np.fromiter(map(itemgetter(1), automaton.iter(content)), np.int64)
    is_word = payloads > 0
    return (
        payloads[is_word] & 0xFFFFFFFF,
        payloads[is_word] >> 32,
        np.cumsum(~is_word)[is_word],
    )


def _combine_crcs(
    left_crcs: np.ndarray, right_crcs: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC of two space-joined strings. CRCs are linear, so the left is shifted and XORed with the right."""
    return (
        _moved(_crc_shift_byte(left_crcs) ^ zlib.crc32(b" "), right_lengths)
        ^ right_crcs
    )


def _crc_shift_byte(registers: np.ndarray) -> np.ndarray:
    return registers >> 8 ^ _CRC_TABLE[registers & 0xFF]


def _moved(registers: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Advance each CRC register by ``n_bytes`` zero bytes, using repeated squaring of the per-byte lookup tables."""

    def apply_tables(values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [
                table[values >> 8 * byte_idx & 0xFF]
                for byte_idx, table in enumerate(tables)
            ]
        )

    tables = _crc_shift_byte(np.arange(256) << 8 * np.arange(4)[:, None])
    for bit in range(int(n_bytes.max(initial=0)).bit_length()):
        registers, tables = np.where(
            n_bytes >> bit & 1, apply_tables(registers), registers
        ), apply_tables(tables)
    return registers
