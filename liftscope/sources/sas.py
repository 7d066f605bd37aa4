"""Distributed reader for ``sas7bdat`` files.

The format is not splittable, so each file is read by one task, in chunks rather than fully into memory.
SAS pads strings to the longest value, so files compress well. Files ending in ``.gz``, ``.bz2``,
``.lz4`` or ``.zst`` are decompressed on the fly, without a temporary copy on disk.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from liftscope.functions.sql import aliased_columns
from liftscope.operators.schema import common_schema
from liftscope.runtime import local_table, register_pickle_by_value
from liftscope.sources import storage

register_pickle_by_value(__name__)

# SAS has only numeric and character types; numerics with a date format are read as timestamps.
_SPARK_TYPES_BY_DTYPE_KIND = {
    "f": DoubleType(),
    "M": TimestampNTZType(),
    "O": StringType(),
}


def read_sas(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str = "utf-8",
    chunk_rows: int = 20_000,
) -> DataFrame:
    """Read SAS files and union them by column name, adding ``file_index`` and a per-file ``record_no``."""
    uris = (storage.qualify_path(spark, path) for path in paths)
    paths_df = local_table(spark, enumerate(uris), "file_index INT, path STRING")
    files_df = paths_df.repartitionById(max(len(paths), 1), "file_index")
    schema = StructType(
        [
            *StructType.fromDDL("file_index INT, record_no BIGINT"),
            *_infer_merged_schema(files_df, encoding),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            for chunk in _read_chunks(file["path"], encoding, chunk_rows):
                indexed_chunk = chunk.rename(columns=str.lower).assign(
                    file_index=file["file_index"], record_no=chunk.index
                )
                yield from _align_to_schema(indexed_chunk, arrow_schema).to_batches()

    return files_df.mapInArrow(read_files, schema)


def _align_to_schema(chunk: pd.DataFrame, schema: pa.Schema) -> pa.Table:
    """Cast a chunk with lower-case column names to the merged schema, filling missing columns with nulls."""
    table = pa.Table.from_pandas(chunk, preserve_index=False)
    columns = (
        table[name] if name in chunk else pa.nulls(len(chunk))
        for name in map(str.lower, schema.names)
    )
    return pa.table(
        [column.cast(data_type) for column, data_type in zip(columns, schema.types)],
        schema=schema,
    )


def _infer_merged_schema(files_df: DataFrame, encoding: str) -> StructType:
    """Infer each file's schema from its first record and merge the results."""

    def read_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file in (file for batch in batches for file in batch.itertuples()):
            dtypes = next(_read_chunks(file.path, encoding, 1), pd.DataFrame()).dtypes
            header = [
                (file.file_index, i, name, dtype.kind)
                for i, (name, dtype) in enumerate(dtypes.items())
            ]
            yield pd.DataFrame(
                header, columns=["file_index", "position", "name", "kind"]
            )

    headers_df = files_df.mapInPandas(
        read_headers, "file_index INT, position INT, name STRING, kind STRING"
    )
    grouped_fields = headers_df.where(
        "lower(name) NOT IN ('file_index', 'record_no')"
    ).groupBy("name", "kind")
    ordered_fields = (
        grouped_fields.agg(*aliased_columns(place="min(struct(file_index, position))"))
        .orderBy("place")
        .collect()
    )
    return common_schema(
        [
            StructType([StructField(row.name, _SPARK_TYPES_BY_DTYPE_KIND[row.kind])])
            for row in ordered_fields
        ]
    )


def _read_chunks(path: str, encoding: str, chunk_rows: int) -> Iterator[pd.DataFrame]:
    file_system, fs_path = FileSystem.from_uri(path)
    with (
        file_system.open_input_stream(fs_path, compression="detect") as stream,
        pd.read_sas(
            _ForwardOnlyStream(stream),
            format="sas7bdat",
            encoding=encoding,
            chunksize=chunk_rows,
        ) as reader,
    ):
        yield from reader


class _ForwardOnlyStream:
    """Adapt a non-seekable stream for pandas, which seeks to the start before reading sequentially."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.position = stream, 0

    def read(self, size: int) -> bytes:
        content = self.stream.read(size)
        self.position += len(content)
        return content

    def seek(self, position: int) -> None:
        if position != self.position:
            raise io.UnsupportedOperation("A SAS file is read from front to back.")
