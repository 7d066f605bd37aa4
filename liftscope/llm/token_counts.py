"""Exact token counts without tokenising, using a finite-state transducer vectorised over all chunks of all texts.

A chunk's entry state depends on the preceding text. Each chunk is therefore run from every candidate exit
state of the previous chunk, producing a map from entry state to exit state and emitted token count.
Map composition is associative, so a prefix scan computes the count at the end of every chunk in a number of
steps logarithmic in the text length (Mytkowicz, Musuvathi and Schulte 2014). No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, make_valid_utf8, struct

from liftscope.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    map_text_batches,
    owners,
    places,
)
from liftscope.llm.count_transducer import NOTHING, CountTransducer, MergeRules
from liftscope.runtime import register_pickle_by_value
from liftscope.settings import require

register_pickle_by_value(__name__)

# Prime, so that chunks of a long repeating pattern start at every phase of it and discover each other's states.
CHUNK_CHARS = 251

# Number of preceding characters used to predict a chunk's entry state. A misprediction only affects performance.
WARMUP_CHARS = 16


def count_tokens(
    docs: DataFrame,
    rules: MergeRules,
    limit: int = 4096,
    keep: Sequence[str] = (),
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Count the tokens in each document.

    Returns ``doc_id``, the ``keep`` columns, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars``.

    ``n_tokens`` is the length of the model's standard encoding of the full ``text``, excluding BOS and EOS
    tokens; strings such as ``</s>`` are treated as plain text. The first ``fitting_chars`` characters encode to
    at most ``limit`` tokens and cover either the full text or as many complete chunks as fit.

    Null text is treated as empty and has no tokens. Invalid UTF-8 bytes count as U+FFFD. Texts are never
    truncated, every row is counted regardless of its id, and empty input produces empty output.
    """
    require(
        limit >= 0 and chunk_chars >= 1,
        "limit must not be negative, and chunk_chars must be positive",
    )
    rules_broadcast = docs.sparkSession.sparkContext.broadcast({"rules": vars(rules)})

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcasts across tasks, so caching the transducer here preserves its compiled transitions.
        if "transducer" not in rules_broadcast.value:
            rules_broadcast.value["transducer"] = CountTransducer(
                MergeRules(**rules_broadcast.value["rules"])
            )
        lengths = pc.utf8_length(texts).to_numpy()
        counts, offsets = prefix_counts(
            rules_broadcast.value["transducer"], texts, chunk_chars
        )
        n_chunks, (totals, fitting_chars) = np.diff(offsets), np.zeros(
            (2, len(texts)), np.int64
        )
        totals[lengths > 0] = counts[offsets[1:][lengths > 0] - 1]
        np.maximum.at(
            fitting_chars,
            owners(n_chunks),
            (counts <= limit) * (places(n_chunks) + 1) * chunk_chars,
        )
        return pa.StructArray.from_arrays(
            [totals, np.minimum(fitting_chars, lengths)], ["n_tokens", "fitting_chars"]
        )

    counts_df = docs.select(
        struct("doc_id", *keep).alias("row"),
        expr("BIGINT(coalesce(octet_length(text), 0)) AS n_bytes"),
        map_text_batches(
            count_batch_tokens,
            make_valid_utf8("text"),
            "STRUCT<n_tokens BIGINT, fitting_chars BIGINT>",
        ).alias("found"),
    )
    over_limit_expr = f"found.n_tokens > {limit} AS over_limit"
    return counts_df.selectExpr(
        "row.*", "n_bytes", "found.n_tokens", over_limit_expr, "found.fitting_chars"
    )


def prefix_counts(
    transducer: CountTransducer, texts: pa.Array, chunk_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of the text prefix ending at each chunk, and each text's offsets into the chunks."""
    symbols, offsets = _split_into_chunks(transducer, texts, chunk_chars)
    if not offsets[-1]:
        return np.zeros(0, np.int64), offsets
    positions = places(np.diff(offsets))
    next_entry, emitted, exit_states = _state_maps(
        transducer, symbols, opens_text=positions == 0
    )
    next_entry, emitted = compose_prefixes(next_entry, emitted, positions)
    entry_idx = np.where(positions == 0, 0, np.roll(next_entry[:, 0], 1))
    return (
        emitted[:, 0]
        + transducer.owed(exit_states[np.arange(len(entry_idx)), entry_idx]),
        offsets,
    )


def compose_prefixes(
    next_entry: np.ndarray, emitted: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the chunks' state maps with a segmented inclusive prefix scan (Hillis and Steele 1986).

    ``positions`` is each chunk's index within its text. Entry ``i`` of a chunk emits ``emitted[chunk, i]``
    tokens and transitions to entry ``next_entry[chunk, i]`` of the next chunk.
    """
    next_entry = next_entry.copy()
    emitted = emitted.copy()
    stride = 1
    while len(active := np.flatnonzero(positions >= stride)):
        gather_idx = active[:, None], next_entry[active - stride]
        emitted[active], next_entry[active] = (
            emitted[active - stride] + emitted[gather_idx],
            next_entry[gather_idx],
        )
        stride *= 2
    return next_entry, emitted


def _split_into_chunks(
    transducer: CountTransducer, texts: pa.Array, chunk_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text to whole chunks and return the ``(characters, chunks)`` symbol matrix and per-text offsets."""
    lengths = pc.utf8_length(texts).to_numpy()
    offsets = sizes_to_offsets(-(-lengths // chunk_chars))
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    is_text = np.tile([True, False], len(lengths)).repeat(
        np.column_stack([lengths, -lengths % chunk_chars]).ravel()
    )
    symbols = np.full(len(is_text), NOTHING, transducer.symbols.dtype)
    symbols[is_text] = transducer.symbols[code_points]
    return symbols.reshape(-1, chunk_chars).T.copy(), offsets


def _state_maps(
    transducer: CountTransducer, symbols: np.ndarray, opens_text: np.ndarray
) -> np.ndarray:
    """Return the next chunk's entry index, the emitted token count and the exit state for each chunk and entry.

    Entry 0 is the start state or a predicted state. Any exit state missing from the next chunk's entries is
    added to them until a fixed point is reached, so the maps include each text's actual state sequence.
    """
    n_chunks = len(opens_text)
    start_state = transducer.start()
    predicted_states, _ = _run_transducer(
        transducer, np.full(n_chunks, start_state), symbols[-WARMUP_CHARS:]
    )
    has_next = ~np.roll(opens_text, -1)
    pending_keys = np.where(
        opens_text, start_state, np.roll(predicted_states, 1)
    ) * n_chunks + np.arange(n_chunks)
    entry_keys = exit_states = emitted = np.zeros(0, np.int64)
    while len(pending_keys):
        states, chunk_idx = np.divmod(pending_keys, n_chunks)
        states, counts = _run_transducer(
            transducer, states, symbols.take(chunk_idx, axis=1)
        )
        entry_keys = np.append(entry_keys, pending_keys)
        exit_states = np.append(exit_states, states)
        emitted = np.append(emitted, counts)
        pending_keys = np.setdiff1d(
            (states * n_chunks + chunk_idx + 1)[has_next[chunk_idx]], entry_keys
        )

    chunk_idx = entry_keys % n_chunks
    entry_idx = pd.Series(chunk_idx).groupby(chunk_idx).cumcount().to_numpy()
    next_entry = (
        entry_idx[
            pd.Index(entry_keys).get_indexer(exit_states * n_chunks + chunk_idx + 1)
        ]
        * has_next[chunk_idx]
    )
    maps = np.zeros((3, n_chunks, entry_idx.max() + 1), np.int64)
    maps[:, chunk_idx, entry_idx] = next_entry, emitted, exit_states
    return maps


def _run_transducer(
    transducer: CountTransducer, states: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    token_counts = np.zeros(len(states), np.int64)
    for step_symbols in symbols:
        states, emitted = transducer.step(states, step_symbols)
        token_counts += emitted
    return states, token_counts
