"""Token alignment between two tokenizers, for transferring labels, losses or embeddings across vocabularies.

The text is split at every byte offset where both an A token and a B token end. The tokens between two such
boundaries form a group, in which every A token is linked to every B token. Boundaries are found by a two-pointer
merge of the sorted end offsets. The merge is vectorized across all documents in a batch using one NumPy array of
pointers, from which finished segments are dropped. Texts and tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    coalesce,
    col,
    element_at,
    flatten,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zip_with,
)

from liftscope.functions.sql import aliased_columns
from liftscope.llm.batches import (
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    places,
    text_batch_slices,
)
from liftscope.llm.pieces import with_leading_space
from liftscope.llm.tokenizer_pair import PairEncoder, TokenizerPair, Tokens
from liftscope.runtime import (
    materialize,
    salted_join,
    new_scratch_path,
    register_pickle_by_value,
)
from liftscope.sources.outputs import Folder

register_pickle_by_value(__name__)

# Bits per token id in a packed pair: A id high, B id low. Within a batch, the document index is packed above both.
ID_BITS = 21

# Words per merge segment. Long documents are split so that a single one cannot dominate the iteration count.
LANE_WORDS = 64

# Groups with more links are counted by distinct id, since long repetitive text may have no shared boundary.
MAX_LISTED_LINKS = 1024

# 34 MB at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 2_000_000

# Delimiters in the serialized groups: between ids on one side, between the A and B ids, and between groups.
SEPARATORS = ",|;"

_ALIGNMENT_SCHEMA = "STRUCT<n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups STRING, pairs ARRAY<BIGINT>, times ARRAY<BIGINT>>"
_SPANS_SCHEMA = "STRUCT<a_ids ARRAY<INT>, b_ids ARRAY<INT>, a_cuts ARRAY<INT>, b_cuts ARRAY<INT>, byte_cuts ARRAY<INT>>"

# Maps a batch of texts to one struct per text.
AlignmentFunction = Callable[[PairEncoder, pa.Array], pa.StructArray]


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, keep: Sequence[str] = ()
) -> DataFrame:
    """Align each row's full ``text``, prefixed with a space, passing through ``doc_id`` and the ``keep`` columns.

    ``groups`` serializes all ``n_a`` and ``n_b`` token ids as ``n_groups`` groups, e.g. ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` holds the document's distinct linked id pairs in ascending order, and ``times`` their link counts.

    Special tokens are never added, and their strings are treated as plain text. A text that is null, empty,
    or does not round-trip through both tokenizers has no tokens and yields zeros, ``''`` and empty arrays.
    Every row is aligned regardless of its id or length. Empty input returns an empty DataFrame.
    """
    vocab_size = max(map(len, tokenizers.spellings))

    def make_align_fn() -> AlignmentFunction:
        numerals = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(vocab_size)
                for separator in SEPARATORS
            ]
        )
        return partial(_align_texts, numerals=numerals)

    return _map_texts(docs, tokenizers, keep, make_align_fn, _ALIGNMENT_SCHEMA)


def align_spans(
    docs: DataFrame, tokenizers: TokenizerPair, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the groups from :func:`align_tokens` as training arrays: both encodings and their group boundaries.

    Group ``g`` holds ``a_ids[a_cuts[g]:a_cuts[g + 1]]`` and ``b_ids[b_cuts[g]:b_cuts[g + 1]]``. Both decode to
    bytes ``byte_cuts[g]:byte_cuts[g + 1]`` of the space-prefixed ``text``. Edge cases are handled as in
    :func:`align_tokens`; a row without tokens has empty id arrays and a single boundary at 0.
    """
    return _map_texts(docs, tokenizers, keep, lambda: _compute_spans, _SPANS_SCHEMA)


def project_token_values(
    values: Column | str,
    from_cuts: Column | str = "a_cuts",
    to_cuts: Column | str = "b_cuts",
) -> Column:
    """Project per-token values, such as a teacher model's log probabilities, from one tokenizer onto the other.

    Each group's sum is split evenly across its target tokens, preserving group and text totals. A null value
    makes its whole group null. The result is null unless there is exactly one value per source token.
    """

    def to_spans(cuts: Column | str) -> Column:
        starts, stops = (F.slice(cuts, first, array_size(cuts) - 1) for first in (1, 2))
        return zip_with(
            starts,
            stops,
            lambda start, stop: struct(start.alias("at"), (stop - start).alias("size")),
        )

    def distribute_sum(source: Column, target: Column) -> Column:
        total = aggregate(
            F.slice(values, source.at + 1, source.size),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        return array_repeat(total / target.size, target.size)

    projected = flatten(
        zip_with(to_spans(from_cuts), to_spans(to_cuts), distribute_sum)
    )
    return when(array_size(values) == element_at(from_cuts, -1), projected)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Build the vocabulary mapping: each linked ``pair`` of ``a_id`` and ``b_id`` with its ``documents`` count.

    ``is_best`` flags the most frequent pair for each A id, including ties. Duplicate rows are counted separately.
    Counts are pre-aggregated map-side, and each A id's window partition has at most one row per B id.
    """
    counts = (
        aligned.selectExpr("explode(pairs) AS pair")
        .groupBy("pair")
        .agg(*aliased_columns(documents="count(*)"))
    )
    unpacked = counts.selectExpr(
        "pair",
        f"pair >> {ID_BITS} AS a_id",
        f"pair % {1 << ID_BITS} AS b_id",
        "documents",
    )
    return unpacked.selectExpr(
        "*", "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
    )


def score_links(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``pairs`` and ``times`` in each aligned row with link frequency statistics.

    ``n_links`` counts the row's links, ``n_best`` counts those flagged ``is_best``, and ``count_sum`` sums their
    document frequencies; all are 0 without tokens. The input is written to scratch storage once, so drop ``groups``
    first if it is not needed. Falls back to an equivalent salted join when there are too many pairs to broadcast.
    """
    passthrough = struct("*").dropFields("pairs", "times").alias("row")
    with_row_id = aligned.select(
        passthrough, "pairs", "times", monotonically_increasing_id().alias("serial")
    )
    staged = Folder(
        aligned.sparkSession, new_scratch_path(aligned.sparkSession, "aligned")
    ).write_table("rows", with_row_id)
    counts = materialize(pair_counts(staged).select("pair", "documents", "is_best"))
    links = staged.selectExpr(
        "serial", "inline(arrays_zip(pairs, times)) AS (pair, links)"
    )
    if counts.count() <= max_broadcast_pairs:
        links = links.join(F.broadcast(counts), "pair")
    else:
        links = salted_join(links, counts, ["pair"], "inner", spread_by="serial")
    aggs = {
        "n_links": "sum(links)",
        "n_best": "sum(IF(is_best, links, 0))",
        "count_sum": "sum(links * documents)",
    }
    scored = staged.select("serial", "row").join(
        links.groupBy("serial").agg(*aliased_columns(**aggs)), "serial", "left"
    )
    row = col("row")
    for name in aggs:
        row = row.withField(name, coalesce(name, lit(0)))
    return scored.select(row.alias("row")).select("row.*")


def align_token_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    """Return the aligned groups in order, as a 4-row array of first A, last A, first B and last B token indices.

    ``segment_offsets`` are byte offsets known to be boundaries in both tokenizations. Each iteration compares
    the current A and B tokens of every segment. If they end at the same offset, it emits the completed group
    and advances both pointers; otherwise it advances only the pointer whose token ends first.
    """
    a, b = (
        np.searchsorted(ends, segment_offsets, side="right")
        for ends in (a_ends, b_ends)
    )
    state = np.array([a[:-1], a[:-1], b[:-1], b[:-1], a[1:]])
    emitted = [state[:4, :0]]
    while (state := state.compress(state[1] < state[4], axis=1)).size:
        first_a, pos_a, first_b, pos_b, _ = state
        end_diff = a_ends[pos_a] - b_ends[pos_b]
        matched = np.flatnonzero(end_diff == 0)
        emitted.append(state[:4].take(matched, axis=1))
        pos_a += end_diff <= 0
        pos_b += end_diff >= 0
        first_a[matched], first_b[matched] = pos_a[matched], pos_b[matched]
    groups = np.hstack(emitted)
    group_by_first_a = np.full(len(a_ends), -1)
    group_by_first_a[groups[0]] = np.arange(groups.shape[1])
    return groups.take(group_by_first_a[group_by_first_a >= 0], axis=1)


def _map_texts(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    keep: Sequence[str],
    make_align_fn: Callable[[], AlignmentFunction],
    ddl: str,
) -> DataFrame:
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"tokenizers": tuple(tokenizers)}
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so cache the loaded tokenizers there.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = PairEncoder(
                TokenizerPair(*broadcast.value["tokenizers"])
            )
        align_fn = make_align_fn()
        for batch in batches:
            for chunk in (
                batch[batch_slice] for batch_slice in text_batch_slices(batch["text"])
            ):
                yield pa.record_batch(
                    {
                        "row": chunk["row"],
                        "aligned": align_fn(broadcast.value["encoder"], chunk["text"]),
                    }
                )

    text_bytes = with_leading_space(coalesce("text", lit(""))).cast("binary")
    rows = docs.select(struct("doc_id", *keep).alias("row"), text_bytes.alias("text"))
    schema = rows.selectExpr("row", f"CAST(NULL AS {ddl}) AS aligned").schema
    return rows.mapInArrow(align_partition, schema).select("row.*", "aligned.*")


def _tokenize_and_align(
    encoder: PairEncoder, texts: pa.Array
) -> tuple[Tokens, Tokens, np.ndarray, np.ndarray]:
    """Return the A tokens, the B tokens, their aligned groups and the byte offsets of the texts."""
    a, b, word_offsets, text_offsets = encoder.encode(texts)
    return (
        a,
        b,
        align_token_boundaries(
            a.ends, b.ends, np.union1d(text_offsets, word_offsets[::LANE_WORDS])
        ),
        text_offsets,
    )


def _compute_spans(encoder: PairEncoder, texts: pa.Array) -> pa.StructArray:
    a, b, (_, last_a, _, last_b), text_offsets = _tokenize_and_align(encoder, texts)
    a_offsets, b_offsets, group_offsets = (
        np.searchsorted(ends, text_offsets, side="right")
        for ends in (a.ends, b.ends, a.ends[last_a])
    )

    def build_boundaries(stops: np.ndarray, offsets: np.ndarray) -> pa.Array:
        relative_offsets = np.insert(
            stops - offsets[:-1].repeat(np.diff(group_offsets)), group_offsets[:-1], 0
        )
        return pa.ListArray.from_arrays(
            group_offsets + np.arange(len(group_offsets)),
            relative_offsets.astype(np.int32),
        )

    ids = [
        pa.ListArray.from_arrays(a_offsets, a.ids),
        pa.ListArray.from_arrays(b_offsets, b.ids),
    ]
    cuts = [
        build_boundaries(last_a + 1, a_offsets),
        build_boundaries(last_b + 1, b_offsets),
        build_boundaries(a.ends[last_a], text_offsets),
    ]
    return pa.StructArray.from_arrays(
        [*ids, *cuts], ["a_ids", "b_ids", "a_cuts", "b_cuts", "byte_cuts"]
    )


def _align_texts(
    encoder: PairEncoder, texts: pa.Array, numerals: pa.Array
) -> pa.StructArray:
    a, b, groups, text_offsets = _tokenize_and_align(encoder, texts)
    n_a, n_b, n_groups = (
        np.diff(np.searchsorted(ends, text_offsets, side="right"))
        for ends in (a.ends, b.ends, a.ends[groups[1]])
    )
    packed_a = (
        np.arange(len(texts)).repeat(n_a) << 2 * ID_BITS
        | a.ids.astype(np.int64) << ID_BITS
    )
    links, counts = _count_links(packed_a, b.ids, groups)
    offsets = np.searchsorted(links, np.arange(len(texts) + 1) << 2 * ID_BITS)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (links & (1 << 2 * ID_BITS) - 1, counts)
    ]
    serialized_groups = _format_groups(a.ids, b.ids, groups, n_a + n_b, numerals)
    names = ["n_a", "n_b", "n_groups", "groups", "pairs", "times"]
    return pa.StructArray.from_arrays(
        [n_a, n_b, n_groups, serialized_groups, *list_arrays], names
    )


def _count_links(
    a: np.ndarray, b: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct packed keys (A value + B value) of all links within groups, and their counts."""
    first_a, last_a, first_b, last_b = groups
    size_a = last_a - first_a + 1
    size_b = last_b - first_b + 1
    is_large = size_a * size_b > MAX_LISTED_LINKS
    fanout = np.where(is_large, 0, size_b).repeat(size_a)
    small_group_links = (
        a.repeat(fanout) + b[first_b.repeat(size_a).repeat(fanout) + places(fanout)]
    )
    links, counts = np.unique(small_group_links, return_counts=True)
    if not is_large.any():
        return links, counts
    partials = [(links, counts)]
    for from_a, to_a, from_b, to_b in groups[:, is_large].T:
        uniq_a = np.unique_counts(a[from_a : to_a + 1])
        uniq_b = np.unique_counts(b[from_b : to_b + 1])
        partials.append(
            (
                np.add.outer(uniq_a.values, uniq_b.values).ravel(),
                np.outer(uniq_a.counts, uniq_b.counts).ravel(),
            )
        )
    links, counts = map(np.concatenate, zip(*partials))
    totals = pd.Series(counts).groupby(links).sum()
    return totals.index.to_numpy(), totals.to_numpy()


def _format_groups(
    a: np.ndarray,
    b: np.ndarray,
    groups: np.ndarray,
    token_counts: np.ndarray,
    numerals: pa.Array,
) -> pa.Array:
    """Serialize each document's groups to a string. ``token_counts`` is the total of A and B tokens per document."""
    first_a, last_a, first_b, last_b = groups
    lookup_indices = np.empty(len(a) + len(b), np.int32)
    lookup_indices[np.arange(len(a)) + first_b.repeat(last_a - first_a + 1)] = (
        len(SEPARATORS) * a
    )
    lookup_indices[np.arange(len(b)) + (last_a + 1).repeat(last_b - first_b + 1)] = (
        len(SEPARATORS) * b
    )
    lookup_indices[last_a + first_b] += SEPARATORS.index("|")
    lookup_indices[last_a + last_b + 1] += SEPARATORS.index(";")
    data, offsets = flatten_bytes(numerals.take(lookup_indices))
    return pc.ascii_rtrim(
        unflatten_bytes(data, offsets[sizes_to_offsets(token_counts)]).cast(
            pa.string()
        ),
        ";",
    )
