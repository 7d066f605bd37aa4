"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Texts are split into words at boundaries shared by both tokenizers, and each distinct word is encoded once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from liftscope.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
)
from liftscope.llm.pieces import (
    SPACE,
    SPACE_MARKER,
    load_vocabulary,
    require_identity_normalization,
    resolve_tokenizer_path,
)
from liftscope.runtime import register_pickle_by_value
from liftscope.settings import require

register_pickle_by_value(__name__)

DEFAULT_BYTE_LEVEL = "byte_bpe_50k.json"
MAX_REMEMBERED_WORDS = 300_000

# Pre-tokenisation regex that a byte-level tokenizer applies before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class TokenizerPair(NamedTuple):
    """Token bytes by id for A and B, plus B's serialised model. A's token ids are its merge ranks."""

    spellings: tuple[list[bytes], list[bytes]]
    piece_model: bytes


class Tokens(NamedTuple):
    """One tokenizer's token ``ids`` for concatenated texts, with each token's end byte offset in ``ends``."""

    ids: np.ndarray
    ends: np.ndarray


def load_tokenizer_pair(
    bpe_path: str | None = None, sentencepiece_path: str | None = None
) -> TokenizerPair:
    """Load the tokenizers from local ``.json`` and ``.model`` files, by default in ``TOKENIZER_DIR``.

    The files are not needed on executors. Neither tokenizer may normalise text or have tokens that span words.
    """
    config = json.loads(
        resolve_tokenizer_path(bpe_path, DEFAULT_BYTE_LEVEL).read_bytes()
    )
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    require(
        is_supported,
        "The first tokenizer must be byte-level, with the usual splitting and no normaliser.",
    )
    model = config["model"]
    merged_tokens = ("".join(parts).replace(" ", "") for parts in model["merges"])
    tokens = [
        *sorted(
            (token for token in model["vocab"] if len(token) == 1),
            key=model["vocab"].get,
        ),
        *merged_tokens,
    ]
    ids_match_ranks = all(
        model["vocab"][token] == rank for rank, token in enumerate(tokens)
    )
    require(
        ids_match_ranks,
        "The first tokenizer must number its bytes and then its merges, in order.",
    )

    # Byte-level vocabularies map printable bytes to themselves and all others to code points starting at 256.
    byte_decoder = dict(
        enumerate(
            (
                byte
                for byte in range(256)
                if byte == SPACE or not chr(byte).isprintable()
            ),
            256,
        )
    )
    token_bytes_a = [
        token.translate(byte_decoder).encode("latin-1") for token in tokens
    ]

    vocabulary = load_vocabulary(sentencepiece_path)
    token_bytes_b = as_bytes(vocabulary.spellings)
    require_identity_normalization(SentencePieceProcessor(model_proto=vocabulary.model))
    require(
        not any(b" " in piece.lstrip(b" ") for piece in token_bytes_b),
        "No piece may span two words.",
    )
    return TokenizerPair((token_bytes_a, token_bytes_b), vocabulary.model)


class PairEncoder:
    """Task-local encoder that runs both tokenizers and caches the token ids of recently seen words."""

    def __init__(self, pair: TokenizerPair):
        ranks = {token: rank for rank, token in enumerate(pair.spellings[0])}
        self._a = Encoding(
            "a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._b = SentencePieceProcessor(model_proto=pair.piece_model)
        self._spellings = [
            pa.array(token_bytes, pa.large_binary()) for token_bytes in pair.spellings
        ]
        self._widths = [
            np.fromiter(map(len, token_bytes), np.int32)
            for token_bytes in pair.spellings
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray, np.ndarray]:
        """Return the tokens from A and B, followed by the byte offsets of the words and of the texts.

        Texts must start with a space. A text that does not round-trip exactly through both tokenizers is
        skipped and contributes no tokens or bytes.
        """
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _shared_boundaries(data, text_offsets)
        dict_encoded = unflatten_bytes(data, word_offsets).dictionary_encode()
        cache_idx = self._word_numbers(as_bytes(dict_encoded.dictionary))[
            dict_encoded.indices.to_numpy()
        ]
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        is_lossless = (
            np.diff(sizes_to_offsets(self._misspelled[cache_idx])[first_word_idx]) == 0
        )
        word_mask = is_lossless.repeat(np.diff(first_word_idx))
        token_ids = (
            id_lists.take(cache_idx[word_mask]).flatten().to_numpy()
            for id_lists in self._ids
        )
        tokens_a, tokens_b = (
            Tokens(ids, lengths[ids].cumsum(dtype=np.int64))
            for ids, lengths in zip(token_ids, self._widths)
        )
        return (
            tokens_a,
            tokens_b,
            sizes_to_offsets(np.diff(word_offsets)[word_mask]),
            sizes_to_offsets(np.diff(text_offsets) * is_lossless),
        )

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids = [pa.array([], pa.large_list(pa.int32()))] * 2
        self._misspelled = np.zeros(0, bool)

    def _word_numbers(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding any cache misses.

        The cache limit also considers the token count, to account for very long words.
        """
        if (
            max(len(self._numbers), len(self._ids[0].values) // 8)
            > MAX_REMEMBERED_WORDS
        ):
            self._forget()
        n_cached = len(self._numbers)
        get_or_insert = self._numbers.setdefault
        cache_idx = np.array(
            [get_or_insert(word, len(self._numbers)) for word in words], np.int64
        )
        new_words = [words[i] for i in np.flatnonzero(cache_idx >= n_cached).tolist()]
        decoded_words = [word.decode(errors="replace") for word in new_words]
        is_lossy = np.zeros(len(new_words), bool)
        for tokenizer_idx, encode in enumerate((self._encode_a, self._encode_b)):
            id_lists = _as_lists(encode(decoded_words))
            data, offsets = flatten_bytes(
                self._spellings[tokenizer_idx].take(id_lists.values)
            )
            is_lossy |= np.array(
                as_bytes(unflatten_bytes(data, offsets[id_lists.offsets])), object
            ) != np.array(new_words, object)
            self._ids[tokenizer_idx] = pa.concat_arrays(
                [self._ids[tokenizer_idx], id_lists]
            )
        self._misspelled = np.append(self._misspelled, is_lossy)
        return cache_idx

    def _encode_a(self, words: Sequence[str]) -> list[list[int]]:
        return list(map(self._a.encode_ordinary, words))

    def _encode_b(self, words: Sequence[str]) -> list[list[int]]:
        """Encode words without their leading space, which SentencePiece adds back unless the rest is empty."""
        encoded = self._b.encode([word[1:] for word in words], num_threads=1)
        return [ids or [self._b.piece_to_id(SPACE_MARKER)] for ids in encoded]


def _as_lists(encoded: Sequence[Sequence[int]]) -> pa.Array:
    lengths = np.fromiter(map(len, encoded), np.int64)
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(lengths), np.fromiter(chain.from_iterable(encoded), np.int32)
    )


def _shared_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where both tokenizers split: text boundaries and spaces not preceded by whitespace.

    Non-ASCII whitespace has UTF-8 lead byte C2, E1, E2 or E3, so a space after any character with one of
    those lead bytes is not treated as a boundary.
    """
    space_offsets = np.flatnonzero(data[3:] == SPACE) + 3
    prev1, prev2, prev3 = (data[space_offsets - lag] for lag in (1, 2, 3))
    may_follow_whitespace = (
        (prev1 <= SPACE) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~may_follow_whitespace]] = is_boundary[text_offsets] = (
        True
    )
    return np.flatnonzero(is_boundary)
