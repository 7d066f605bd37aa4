"""Helpers for building document keys, filtering by key and sampling labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnull, struct, xxhash64

from liftscope.runtime import hold, join_materialized


def row_key(*content_cols: Column | str) -> Column:
    """Build a compact row key from ``doc_id`` and a content hash, usable even with null or duplicate ids.

    Keys sort by id, nulls last.
    """
    digest = xxhash64(
        *(part for column in content_cols for part in (isnull(column), column))
    )
    return struct(
        isnull("doc_id").alias("unnamed"), col("doc_id"), digest.alias("digest")
    )


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join documents against ``keys`` on ``key``, returning ``key`` and the full document as ``row``.

    Texts are not shuffled if the keys are small enough to broadcast. Otherwise the join is salted
    to spread heavily duplicated rows across all tasks.
    """
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    return join_materialized(keyed, hold(keys.select("key").distinct()), ["key"], how)


def clean_labels(labels: DataFrame, label: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null ids, non-binary values and conflicting labels."""
    numeric = labels.select("doc_id", col(label).cast("double").alias("label"))
    averaged = (
        numeric.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    return averaged.filter("label IN (0, 1)")


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, features: Column, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and labels for up to ``max_rows`` labelled documents, in deterministic hash order.

    ``features`` is a fixed-length array derived from ``text``. Ids are sampled first, so features are computed
    only for sampled documents and no text is shuffled. The sample is deduplicated by id.
    """
    sample_key = xxhash64("doc_id").alias("draw")
    matched_labels = clean_labels(labels, label).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_ids = (
        matched_labels.select("doc_id", "label", sample_key)
        .orderBy("draw")
        .limit(max_rows)
    )
    with_features = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .withColumn("features", features)
    )
    sample = (
        with_features.groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    if not sample.num_rows:
        return np.empty((0, 0)), np.empty(0)
    matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sample.num_rows, -1)
    )
    return matrix.astype(np.float64), sample["label"].to_numpy()
