"""SentencePiece segmentation sampling and lossless decoding (subword regularisation, Kudo 2018).

The possible segmentations of a word form a lattice. Forward filtering computes, for each position, the
probabilities of the pieces that can end there; backward sampling then draws one path from the end of
the word. Random numbers are derived from a hash of the row key and the offset in its text, so the ids
are deterministic across task retries, partitioning and batch sizes.

Lattices are built once per distinct word in a batch, and each occurrence is sampled independently.
Long words are split only at boundaries that no piece can cross, which preserves the distribution.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import batched, chain
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from liftscope.llm.batches import (
    MAX_BATCH_BYTES,
    as_bytes,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    map_text_batches,
    owners,
    runs,
    splitmix64,
    text_batch_slices,
)
from liftscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
SPACE = ord(" ")
NO_PIECE = -1

# Words up to this size are sampled in vectorised batches. Longer words are sampled singly, in windows of this size.
MAX_WORD_BYTES = 1024
MAX_REMEMBERED_WORDS = 500_000
MAX_CACHED_ENCODINGS = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model with byte fallback, stored as arrays indexed by id and a byte-level trie of the pieces.

    Node 0 is the trie root; ``branches`` holds the key ``256 * parent + byte`` for each node from 1 onwards.
    """

    model: bytes
    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    branches: pd.Index
    piece_at_node: np.ndarray

    @cached_property
    def longest(self) -> int:
        return pc.max(pc.binary_length(self.spellings)).as_py()

    @cached_property
    def neighbours(self) -> np.ndarray:
        """Byte adjacency matrix: ``[a, b]`` is true if byte ``b`` directly follows byte ``a`` in any piece."""
        data, offsets = flatten_bytes(self.spellings)
        interior = np.setdiff1d(np.arange(len(data)), offsets)
        adjacency = np.zeros((256, 256), bool)
        adjacency[data[interior - 1], data[interior]] = True
        return adjacency


def resolve_tokenizer_path(path: str | None, default: str = DEFAULT_MODEL) -> Path:
    """Return ``path`` if given, otherwise the ``default`` file under ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default))


def require_identity_normalization(processor: SentencePieceProcessor) -> None:
    """Raise if the model normalises case, whitespace or Unicode forms, or does not add a leading space."""
    probe = " A  ﬁ\t"
    if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
        raise ValueError("The model must add a leading space and normalise nothing")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a local ``.model`` file, by default from ``TOKENIZER_DIR``. The file is not needed on executors.

    Unigram model scores are log probabilities. BPE model scores are only ranks, so their pieces are
    assigned probabilities using Zipf's law.
    """
    model = resolve_tokenizer_path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    spellings = []
    byte_ids = {}
    branches = {}
    piece_at_node = {}
    for piece_id in range(len(processor)):
        piece_bytes = (
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()
        )
        if processor.is_byte(piece_id):
            piece_bytes = bytes([int(piece_bytes[1:-1], 16)])
            byte_ids[piece_bytes[0]] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            piece_bytes = b""
        elif not processor.is_unused(piece_id):
            node = 0
            for byte in piece_bytes:
                node = branches.setdefault(256 * node + byte, len(branches) + 1)
            piece_at_node[node] = piece_id
        spellings.append(piece_bytes)
    if len(byte_ids) < 256:
        raise ValueError("Lossless encoding needs a model with byte fallback")

    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(processor))]
    )
    if (scores == scores.round()).all():
        zipf = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(zipf / zipf.sum())
    return Vocabulary(
        model,
        pa.array(spellings, pa.large_binary()),
        scores,
        np.array([byte_ids[byte] for byte in range(256)], np.int32),
        pd.Index(list(branches)),
        np.array(
            [piece_at_node.get(node, NO_PIECE) for node in range(len(branches) + 1)],
            np.int32,
        ),
    )


def sample_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample one segmentation of ``text`` per row and return ``doc_id``, the ``keep`` columns and ``ids``.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    ``alpha``, from 0 (uniform) to 1. Change ``seed`` to draw a new sample, e.g. for each epoch.

    Texts are neither truncated nor normalised. Out-of-vocabulary characters fall back to bytes, and
    strings such as ``</s>`` are treated as plain text. Empty text yields no ids and null text yields null.
    Rows with the same ``doc_id`` (including null) and text get the same ids. Empty input returns no rows.
    """
    if not 0 <= alpha <= 1:
        raise ValueError("alpha must be between 0 and 1")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary = Vocabulary(**broadcast_vocabulary.value)
        weights = np.append(np.exp(alpha * local_vocabulary.log_probabilities), 0.0)
        for batch in batches:
            for chunk in (
                batch[batch_slice] for batch_slice in text_batch_slices(batch["text"])
            ):
                ids = _sample_texts(
                    local_vocabulary,
                    weights,
                    chunk["text"],
                    chunk["seed"].to_numpy().view(np.uint64),
                )
                yield pa.record_batch({"row": chunk["row"], "ids": ids})

    row_seed = xxhash64(lit(seed), col("doc_id").cast("string")).alias("seed")
    input_df = docs.select(
        struct("doc_id", *keep).alias("row"),
        row_seed,
        with_leading_space("text").alias("text"),
    )
    schema = input_df.selectExpr("row", "CAST(NULL AS ARRAY<INT>) AS ids").schema
    return input_df.mapInArrow(encode, schema).select("row.*", "ids")


def decode_pieces(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to text. Sampled ids round-trip exactly, and a null array returns null.

    Control ids, null elements and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    spellings = pa.concat_arrays(
        [vocabulary.spellings, pa.array([b""], pa.large_binary())]
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        empty_id = len(spellings) - 1
        for batch in batches:
            sizes = batch.value_lengths().fill_null(0).to_numpy()
            for batch_slice in runs(sizes, MAX_BATCH_BYTES):
                piece_ids = np.minimum(
                    batch[batch_slice]
                    .flatten()
                    .fill_null(empty_id)
                    .to_numpy()
                    .astype(np.uint64),
                    empty_id,
                )
                data, offsets = flatten_bytes(spellings.take(piece_ids))
                texts = unflatten_bytes(
                    data, offsets[sizes_to_offsets(sizes[batch_slice])]
                ).cast(pa.binary())
                texts = pc.if_else(
                    pc.starts_with(texts, " "),
                    pc.binary_replace_slice(texts, 0, 1, ""),
                    texts,
                )
                yield pc.if_else(batch[batch_slice].is_valid(), texts, None)

    return make_valid_utf8(arrow_udf(decode, "BINARY")(ids).cast("string"))


def count_pieces(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the pieces in the deterministic encoding of the full text; 0 for null. Counts are cached per word."""
    processor = SentencePieceProcessor(model_proto=vocabulary.model)
    cache = {}

    def count_batch(texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        dict_encoded = unflatten_bytes(data, word_offsets).dictionary_encode()
        words = as_bytes(dict_encoded.dictionary)
        if len(cache) > MAX_REMEMBERED_WORDS:
            cache.clear()
        uncached = [word for word in words if word not in cache]
        # The processor adds the leading space back, except when the word is just that space.
        encoded = processor.encode([word[1:] for word in uncached], num_threads=1)
        cache.update(zip(uncached, (len(ids) or 1 for ids in encoded)))
        piece_counts = np.fromiter(map(cache.get, words), np.int64)[
            dict_encoded.indices.to_numpy()
        ]
        return pa.array(
            np.diff(
                sizes_to_offsets(piece_counts)[
                    np.searchsorted(word_offsets, text_offsets)
                ]
            )
        )

    return map_text_batches(count_batch, with_leading_space(text), "BIGINT")


def encode_pieces(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text to ids without sampling; null returns an empty array. Encodings are cached per word.

    The encoding is lossless: U+2581, which the model would treat as a space, is encoded with byte fallback.
    """
    processor = SentencePieceProcessor(model_proto=vocabulary.model)
    cache = {}
    space_id = processor.piece_to_id(SPACE_MARKER)
    marker_ids = vocabulary.byte_ids[list(SPACE_MARKER.encode())].tolist()
    # No piece contains a NUL, so text after a NUL prefix is encoded independently of what precedes it.
    prefix_len = len(processor.encode("\0"))

    def encode_with_markers(word: bytes) -> list[int]:
        first, *rest = (
            processor.encode(b"\0" + part)[prefix_len:]
            for part in word.split(SPACE_MARKER.encode())
        )
        return [*first, *chain.from_iterable(marker_ids + ids for ids in rest)]

    def encode_batch(texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        dict_encoded = unflatten_bytes(data, word_offsets).dictionary_encode()
        words = as_bytes(dict_encoded.dictionary)
        if len(cache) > MAX_CACHED_ENCODINGS:
            cache.clear()
        for uncached in batched((word for word in words if word not in cache), 1000):
            for word, ids in zip(
                uncached,
                processor.encode([word[1:] for word in uncached], num_threads=1),
            ):
                ids = (
                    encode_with_markers(word) if SPACE_MARKER.encode() in word else ids
                )
                cache[word] = array("i", ids or [space_id]).tobytes()
        packed, offsets = flatten_bytes(
            pa.array(map(cache.get, words), pa.large_binary()).take(
                dict_encoded.indices
            )
        )
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
            packed.view(np.int32),
        )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pa.default_memory_pool().release_unused()
            yield from (
                encode_batch(texts[batch_slice])
                for batch_slice in text_batch_slices(texts)
            )
        cache.clear()

    return arrow_udf(encode, "ARRAY<INT>")(with_leading_space(coalesce(text, lit(""))))


def with_leading_space(text: Column | str) -> Column:
    """Prepend a space to non-empty text so that its first word is encoded like any other."""
    return concat(when(octet_length(text) > 0, " ").otherwise(""), text)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word boundary offsets. A word includes its leading spaces, and no piece crosses a boundary."""
    is_space = data == SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_long_words(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Split long words between characters that are never adjacent in a piece, as every segmentation splits there."""
    sizes = np.diff(offsets)
    if sizes.max(initial=0) <= MAX_WORD_BYTES:
        return offsets
    candidates = np.flatnonzero(
        (sizes > MAX_WORD_BYTES).repeat(sizes) & ~_is_continuation_byte(data)
    )
    return np.union1d(
        offsets,
        candidates[~vocabulary.neighbours[data[candidates - 1], data[candidates]]],
    )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _sample_texts(
    vocabulary: Vocabulary, weights: np.ndarray, texts: pa.Array, seeds: np.ndarray
) -> pa.Array:
    data, text_offsets = flatten_bytes(texts.fill_null(""))
    word_offsets = _split_long_words(vocabulary, data, _word_bounds(data, text_offsets))
    first_words = np.searchsorted(word_offsets, text_offsets)
    text_idx = owners(np.diff(first_words))
    word_seeds = splitmix64(
        seeds[text_idx] + (word_offsets[:-1] - text_offsets[text_idx]).astype(np.uint64)
    )
    words = unflatten_bytes(data, word_offsets)
    ids = [np.empty(0, np.int32)]
    sizes = np.empty(len(words), np.int64)
    is_long = np.diff(word_offsets) > MAX_WORD_BYTES
    for batch_slice in runs(
        np.where(is_long, MAX_BATCH_BYTES, np.diff(word_offsets)), MAX_BATCH_BYTES
    ):
        if is_long[batch_slice.start]:
            word_bytes = data[
                word_offsets[batch_slice.start] : word_offsets[batch_slice.stop]
            ]
            ids.append(
                _sample_long_word(
                    vocabulary, weights, word_bytes, int(word_seeds[batch_slice.start])
                )
            )
            sizes[batch_slice] = len(ids[-1])
            continue
        dict_encoded = words[batch_slice].dictionary_encode()
        word_bytes, offsets = flatten_bytes(dict_encoded.dictionary)
        lattice = _build_lattice(vocabulary, word_bytes, offsets)
        cdf = _filter_forward(lattice, offsets, weights)
        codes = dict_encoded.indices.to_numpy()
        sampled_ids, sizes[batch_slice] = _sample_backward(
            lattice,
            cdf,
            offsets[codes],
            offsets[codes + 1] - 1,
            word_seeds[batch_slice],
        )
        ids.append(sampled_ids)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes)[first_words], np.concatenate(ids), mask=texts.is_null()
    )


def _sample_long_word(
    vocabulary: Vocabulary, weights: np.ndarray, data: np.ndarray, seed: int
) -> np.ndarray:
    """Sample a segmentation of an arbitrarily long word, storing only the forward log weight of each position."""

    @lru_cache(maxsize=1)
    def build_window(window_idx: int) -> list[list[tuple[int, int, float]]]:
        """Return the size, id and log weight of the pieces ending at each position. Margins cover boundary pieces."""
        start = window_idx * MAX_WORD_BYTES
        margin = min(start, vocabulary.longest + 3)
        padded = data[start - margin : start + MAX_WORD_BYTES + 3]
        lattice = _build_lattice(vocabulary, padded, np.array([0, len(padded)]))[
            margin:
        ].tolist()
        return [
            [
                (k, piece_id, math.log(weights[piece_id]))
                for k, piece_id in enumerate(row, 1)
                if piece_id != NO_PIECE
            ]
            for row in lattice
        ]

    def score_incoming_edges(
        end: int,
    ) -> tuple[list[tuple[int, int, float]], float, list[float]]:
        """Return the pieces ending at offset ``end``, their maximum forward log weight and weights relative to it."""
        pieces = build_window((end - 1) // MAX_WORD_BYTES)[(end - 1) % MAX_WORD_BYTES]
        log_weights = [
            forward[end - size] + log_weight for size, _, log_weight in pieces
        ]
        max_log_weight = max(log_weights, default=0.0)
        return (
            pieces,
            max_log_weight,
            [math.exp(log_weight - max_log_weight) for log_weight in log_weights],
        )

    forward = array("d", [0.0])
    sampled_ids = array("i")
    rng = Random(seed)
    for end in range(1, len(data) + 1):
        _, max_log_weight, relative_weights = score_incoming_edges(end)
        forward.append(
            max_log_weight + math.log(sum(relative_weights))
            if relative_weights
            else -math.inf
        )
    end = len(data)
    while end:
        pieces, _, relative_weights = score_incoming_edges(end)
        ((size, piece_id, _),) = rng.choices(pieces, relative_weights)
        sampled_ids.append(piece_id)
        end -= size
    return np.array(sampled_ids[::-1], np.int32)


def _build_lattice(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build the lattice, where ``[position, k]`` is the id of the ``k + 1``-byte piece ending at that position."""
    is_interior = np.ones(len(data) + 1, bool)
    is_interior[offsets] = False
    positions = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    matches = []
    while len(positions):
        nodes = vocabulary.branches.get_indexer(256 * nodes + data[positions]) + 1
        matches.append((positions, vocabulary.piece_at_node[nodes]))
        active = np.flatnonzero((nodes > 0) & is_interior[positions + 1])
        positions = positions[active] + 1
        nodes = nodes[active]
    lattice = np.full((len(data), len(matches)), NO_PIECE, np.int32)
    for k, (positions, piece_ids) in enumerate(matches):
        lattice[positions, k] = piece_ids

    char_offsets = np.flatnonzero(
        ~(is_interior & np.append(_is_continuation_byte(data), False))
    )
    char_sizes = np.diff(char_offsets)
    char_piece_ids = lattice[
        char_offsets[1:] - 1, np.minimum(char_sizes, len(matches)) - 1
    ]
    needs_fallback = np.repeat(
        (char_piece_ids == NO_PIECE) | (char_sizes > len(matches)), char_sizes
    )
    lattice[needs_fallback, 0] = vocabulary.byte_ids[data[needs_fallback]]
    return lattice


def _filter_forward(
    lattice: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the CDF over the pieces ending at each position, conditional on a piece ending there.

    Vectorised across words, sorted longest first. ``forward`` holds the total path weight for the last
    few positions and is rescaled at each step to avoid underflow in long words.
    """
    sizes = np.diff(offsets)
    starts = offsets[np.argsort(-sizes, kind="stable")]
    forward = np.zeros((len(sizes), lattice.shape[1]))
    forward[:, 0] = 1
    cdf = np.empty(lattice.shape, np.float32)
    for step, n_active in enumerate(len(sizes) - np.cumsum(np.bincount(sizes))[:-1]):
        positions = starts[:n_active] + step
        forward = forward[:n_active]
        mass = np.cumsum(
            forward * weights.take(lattice.take(positions, axis=0)), axis=1
        )
        is_reachable = mass[:, -1] > 0
        total = np.where(is_reachable, mass[:, -1], 1)[:, None]
        cdf[positions] = mass / total
        forward[:, 1:] = np.minimum(forward / total, 1e250)[:, :-1]
        forward[:, 0] = is_reachable
    return cdf


def _sample_backward(
    lattice: np.ndarray,
    cdf: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    random: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a path from each ``last`` position back to ``first``. Return the ids in text order and path lengths."""
    word_idx = np.arange(len(first))
    path_lengths = np.zeros(len(first), np.int64)
    steps = []
    while len(word_idx):
        random = splitmix64(random)
        uniform = (random >> 40).astype(np.float32) / (1 << 24)
        k = (cdf.take(last, axis=0) > uniform[:, None]).argmax(axis=1)
        steps.append((word_idx, lattice[last, k]))
        path_lengths[word_idx] = len(steps)
        last = last - k - 1
        active = np.flatnonzero(last >= first)
        word_idx = word_idx[active]
        first = first[active]
        last = last[active]
        random = random[active]
    ends = np.cumsum(path_lengths)
    ids = np.empty(ends[-1], np.int32)
    for offset_from_end, (word_idx, piece_ids) in enumerate(steps, 1):
        ids[ends[word_idx] - offset_from_end] = piece_ids
    return ids, path_lengths
