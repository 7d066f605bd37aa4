"""Recover the order of rows within their source files, which Spark does not preserve."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftscope.functions.sql import derive, aliased_columns, cumulative_over
from liftscope.runtime import join_summary, materialize

# Identifies the input split a row was read from, within a file or a directory of part files.
FILE_BLOCK = "struct(_metadata.file_path, _metadata.file_block_start)"


def number_in_file_order(
    scan_df: DataFrame, file_key: str, output_col: str
) -> DataFrame:
    """Assign zero-based row numbers within each file, without shuffling the rows into file order.

    ``scan_df`` must come directly from a file scan and include ``FILE_BLOCK`` as ``_block``. Tasks read
    each split in order, so only cumulative row counts per split are needed. The rows are checkpointed
    first because a second scan might split the files differently.
    """
    indexed_df = materialize(derive(scan_df, _stamp="monotonically_increasing_id()"))
    split_keys = [file_key, "_block"]
    split_stats_df = indexed_df.groupBy(*split_keys).agg(
        *aliased_columns(n="count(*)", first_stamp="min(_stamp)")
    )
    offsets_df = split_stats_df.select(
        *split_keys,
        *aliased_columns(
            _offset=f"sum(n) {cumulative_over([file_key], ['_block'])} - n - first_stamp"
        ),
    )
    return derive(
        join_summary(indexed_df, offsets_df, split_keys),
        **{output_col: "_stamp + _offset"},
    ).drop("_block", "_stamp", "_offset")
