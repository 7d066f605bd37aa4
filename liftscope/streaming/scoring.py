"""Streaming jobs that score and encode incoming requests.

Both jobs are stateless and reuse the batch transformation unchanged, so late rows need no
watermark and the result does not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from liftscope.learning.level_scores import has_large_tables
from liftscope.operators.preprocessing import Preprocessor
from liftscope.plans.bundle import Bundle
from liftscope.plans.score import score_rows
from liftscope.sources.outputs import Folder
from liftscope.streaming.files import append_exactly_once


def score_stream(
    requests: DataFrame,
    bundle_path: str,
    output: str,
    checkpoint_dir: str,
    *,
    keep: Sequence[str] = (),
    models: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Score requests with a saved bundle and append them to ``output``. A model promotion takes effect on restart."""
    bundle = Bundle.load(requests.sparkSession, bundle_path)
    has_large_joins = any(
        has_large_tables(bundle.model(name).predictor) for name in bundle.chosen(models)
    )
    score = partial(score_rows, bundle, keep=keep, models=models)
    return append_exactly_once(
        requests,
        score,
        output,
        checkpoint_dir,
        interval,
        by_batch=has_large_joins or _has_large_code_table(bundle.preprocessor),
    )


def encode_stream(
    requests: DataFrame,
    preprocessor_path: str,
    output: str,
    checkpoint_dir: str,
    *,
    keep: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Encode requests with a saved preprocessor and append the model-ready rows to ``output``."""
    preprocessor = Preprocessor.load(Folder(requests.sparkSession, preprocessor_path))
    encode = partial(preprocessor.transform, keep=keep)
    return append_exactly_once(
        requests,
        encode,
        output,
        checkpoint_dir,
        interval,
        by_batch=_has_large_code_table(preprocessor),
    )


def _has_large_code_table(preprocessor: Preprocessor | None) -> bool:
    return preprocessor is not None and not preprocessor.codes.isLocal()
