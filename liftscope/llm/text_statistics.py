"""Document-level text counts and ratios, used as features by the quality rules and the quality classifier.

Words are split on ASCII whitespace and compared without normalisation. Characters are Unicode code points.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from liftscope.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    map_text_batches,
    owners,
)
from liftscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 8
SHORT_WORD_CHARS = 3

# Count distinct words per segment, because the type-token ratio of a full text decreases with its length.
SEGMENT_WORDS = 100

# Byte values included in each count. Non-ASCII characters are counted by their UTF-8 lead byte.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
BYTE_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _UTF8_LEAD_BYTES,
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_sentence_marks": b".!?",
}
COUNTS = (
    "n_words",
    *BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_short_words",
)
# (numerator, denominator) pairs. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "mean_line_words": ("n_words", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "symbol_share": ("n_symbols", "word_chars"),
    "sentence_mark_share": ("n_sentence_marks", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
}


def text_counts(text: Column | str) -> Column:
    """Return a struct of all :data:`COUNTS`, which are 0 for a null or empty text.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words in any eight-word window that occurs more than once in the text.
    ``n_top_word`` is the number of occurrences of the most frequent word.
    """

    def compute_counts(texts: pa.Array) -> pa.Array:
        counts = count_all(texts, EncodedSegments.words(texts), byte_counts(texts))
        return pa.StructArray.from_arrays(
            [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
        )

    return map_text_batches(
        compute_counts,
        text,
        f"STRUCT<{', '.join(f'{name}: BIGINT' for name in COUNTS)}>",
    )


@dataclass(frozen=True)
class EncodedSegments:
    """The words or lines of a batch of texts, in order, each stored as a text index and a shared dictionary code."""

    text: np.ndarray
    code: np.ndarray
    dictionary: pa.Array

    @staticmethod
    def words(texts: pa.Array) -> EncodedSegments:
        return EncodedSegments._not_blank(pc.ascii_split_whitespace(texts))

    @staticmethod
    def lines(texts: pa.Array) -> EncodedSegments:
        return EncodedSegments._not_blank(pc.split_pattern(texts, "\n"))

    @staticmethod
    def _not_blank(lists: pa.Array) -> EncodedSegments:
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[codes]
        return EncodedSegments(
            owners(lists.value_lengths().to_numpy())[non_blank],
            codes[non_blank],
            encoded.dictionary,
        )

    def within_texts(self) -> tuple[np.ndarray, np.ndarray]:
        """Re-encode with one code per distinct (text, value) pair; return the codes and each code's text index."""
        dictionary_size = max(1, len(self.dictionary))
        codes, distinct_keys = _dictionary_encode(
            self.text * dictionary_size + self.code
        )
        return codes, distinct_keys // dictionary_size


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Return a histogram of byte values for each text."""
    data, offsets = flatten_bytes(texts)
    bin_idx = np.repeat(256 * np.arange(len(texts)), np.diff(offsets))
    bin_idx += data
    return np.bincount(bin_idx, minlength=256 * len(texts)).reshape(-1, 256)


def count_all(
    texts: pa.Array, words: EncodedSegments, byte_histograms: np.ndarray
) -> dict[str, np.ndarray]:
    def count_per_text(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(texts))

    lines = EncodedSegments.lines(texts)
    word_codes, text_idx_by_code = words.within_texts()
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_idx_by_code, np.bincount(word_codes))
    n_words = count_per_text(words.text)
    segment_idx = (
        np.arange(len(word_codes)) - sizes_to_offsets(n_words)[words.text]
    ) // SEGMENT_WORDS
    distinct_in_segment = _dictionary_encode(
        segment_idx * len(word_codes) + word_codes
    )[1] % len(word_codes)
    is_short = pc.utf8_length(words.dictionary).to_numpy() <= SHORT_WORD_CHARS
    return {
        **{
            name: byte_histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in BYTE_CLASSES.items()
        },
        "n_words": n_words,
        "n_lines": count_per_text(lines.text),
        "n_dup_lines": count_per_text(lines.text)
        - count_per_text(lines.within_texts()[1]),
        "n_repeat_words": count_per_text(words.text[_in_repeated_window(word_codes)]),
        "n_distinct_words": count_per_text(text_idx_by_code[distinct_in_segment]),
        "n_top_word": top_word_counts,
        "n_short_words": count_per_text(words.text[is_short[words.code]]),
    }


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Flag words inside a repeated window, using prefix doubling: a window can repeat only if both halves do.

    Codes are not shared between texts, so a window that crosses a text boundary never repeats.
    """
    starts = np.flatnonzero(np.bincount(word_codes)[word_codes] > 1)
    window_codes, width = word_codes[starts], 1
    while width < WINDOW_WORDS:
        mergeable = np.flatnonzero(starts[width:] - starts[:-width] == width)
        window_codes = _dictionary_encode(
            window_codes[mergeable] * len(word_codes) + window_codes[mergeable + width]
        )[0]
        is_repeated = np.bincount(window_codes)[window_codes] > 1
        starts = starts[mergeable][is_repeated]
        window_codes = window_codes[is_repeated]
        width = 2 * width
    covered = np.zeros(len(word_codes), bool)
    for offset in range(WINDOW_WORDS):
        covered[starts + offset] = True
    return covered


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()
