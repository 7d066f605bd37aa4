"""Read CSV, Parquet and SAS files as DataFrames with a stable ``row_id``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.sql import derive, quoted
from liftscope.operators.schema import common_schema, conform, find_field
from liftscope.runtime import join_summary, run_concurrently, local_table
from liftscope.settings import Settings, require
from liftscope.sources import storage
from liftscope.sources.delimited import UNNAMED_PREFIX
from liftscope.sources.positions import FILE_BLOCK, number_in_file_order
from liftscope.sources.records import (
    quote_state_transitions,
    parse_records,
    read_records,
)
from liftscope.sources.sas import read_sas

FORMATS_BY_SUFFIX = {
    ".csv": "csv",
    ".parquet": "parquet",
    ".pq": "parquet",
    ".sas7bdat": "sas",
}

# A multi-file row_id stores the file index above this many bits of row position within the file.
POSITION_BITS = 42

# In these encodings a line feed byte may be part of another character, so files are not splittable.
WIDE_ENCODINGS = ("utf-16", "utf-32")


@dataclass(frozen=True)
class ReadOptions(Settings):
    """Options for reading input files. Setting ``csv_schema`` (DDL) skips the schema inference pass.

    A record that does not match its header or schema fails the read, unless ``lenient`` fills it with nulls.

    Quoted fields may contain line breaks. If ``multi_line`` is unset, they are detected by scanning for unclosed
    quotes. Multi-line files are read with one task per file, which is cheapest for files of moderate size.
    ``split_files`` splits each file across tasks instead, at the cost of a shuffle and two checkpoints. It
    also rejects files that end inside quotes and preserves CRLF within the fields of a CRLF file.
    """

    delimiter: str = ","
    encoding: str = "utf-8"
    csv_schema: str | None = None
    lenient: bool = False
    multi_line: bool | None = None
    split_files: bool = False


def detect_file_format(path: str) -> str:
    """Infer the file format from the path suffix; a folder without a suffix is treated as a Parquet table."""
    suffix = PurePosixPath(path).suffix.lower() or ".parquet"
    require(
        suffix in FORMATS_BY_SUFFIX,
        f"Cannot read {path}: the suffix must be one of {sorted(FORMATS_BY_SUFFIX)}",
    )
    return FORMATS_BY_SUFFIX[suffix]


def scan(
    spark: SparkSession, path: str, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read a file or a folder of part files. An unnamed first CSV column becomes ``row_id``."""
    return _scan_file_group(spark, [path], options).drop("_block")


def read_table(
    spark: SparkSession, path: str, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read a table, deriving a missing ``row_id`` from row position so that separate files can be joined on it."""
    df = _scan_file_group(spark, [path], options)
    if find_field(df.schema, "row_id"):
        return df.drop("_block")
    numbered_df = number_in_file_order(derive(df, _file="0"), "_file", "row_id")
    return numbered_df.select("row_id", *map(quoted, df.drop("_block").columns))


def read_sources(
    spark: SparkSession,
    paths: Sequence[str],
    options: ReadOptions = ReadOptions(),
    required: Sequence[str] = (),
) -> DataFrame:
    """Union files by column name, adding ``file_index`` and a ``row_id`` that follows the input order.

    Column names are case-insensitive. Every file must have the ``required`` columns. Other missing columns
    are filled with nulls, and columns with conflicting types are cast to string. Files with the same header
    or schema share one scan, so the number of jobs does not grow with the number of files.
    """
    require(paths, "No input files are given.")
    file_groups: dict[tuple, dict[int, str]] = {}
    for index, group_key in enumerate(
        run_concurrently(
            spark, [partial(_get_scan_group_key, spark, path) for path in paths]
        )
    ):
        file_groups.setdefault(group_key, {})[index] = paths[index]
    group_dfs = run_concurrently(
        spark,
        [
            partial(_scan_with_file_index, spark, files, options, required)
            for files in file_groups.values()
        ],
    )
    schema = common_schema([df.drop("_file", "_block").schema for df in group_dfs])
    union_df = reduce(
        DataFrame.union, (conform(df, schema, ["_file", "_block"]) for df in group_dfs)
    )
    return number_in_file_order(union_df, "_file", "_position").selectExpr(
        f"shiftleft(BIGINT(_file), {POSITION_BITS}) + _position AS row_id",
        *(
            "_file AS file_index" if name == "file_index" else quoted(name)
            for name in schema.names
        ),
    )


def read_folder(
    spark: SparkSession, folder: str, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read a folder's files in name order with :func:`read_sources`, adding a per-file ``record_no``."""
    names = [
        name
        for name in storage.list_names(spark, folder)
        if not name.startswith(("_", "."))
    ]
    df = read_sources(
        spark, [f"{folder.rstrip('/')}/{name}" for name in names], options
    )
    return derive(df, record_no=f"row_id % {1 << POSITION_BITS}")


def _get_scan_group_key(spark: SparkSession, path: str) -> tuple:
    """Return a key shared by files that can be scanned together. Folders, globs and SAS files each get their own."""
    file_format = detect_file_format(path)
    if file_format == "sas" or not storage.is_file(spark, path):
        return (path,)
    return file_format, (
        storage.parquet_schema if file_format == "parquet" else storage.first_line
    )(spark, path)


def _scan_with_file_index(
    spark: SparkSession,
    files: Mapping[int, str],
    options: ReadOptions,
    required: Sequence[str],
) -> DataFrame:
    """Read files that share a schema, adding each row's ``_file`` index and source ``_block``."""
    first_path, *other_paths = paths = list(dict.fromkeys(files.values()))
    df = _scan_file_group(spark, paths, options)
    missing_cols = [name for name in required if not find_field(df.schema, name)]
    require(not missing_cols, f"{first_path} lacks the columns {missing_cols}")
    df = derive(df, file_index="0").drop("row_id")
    if not other_paths:
        return df.selectExpr(
            "*", f"explode(array({', '.join(map(str, files))})) AS _file"
        )
    uris = (
        (index, storage.qualify_path(spark, path).replace(":///", ":/"))
        for index, path in files.items()
    )
    with_uri_df = derive(df, _uri="replace(_block.file_path, ':///', ':/')")
    return join_summary(
        with_uri_df, local_table(spark, uris, "_file INT, _uri STRING"), ["_uri"]
    ).drop("_uri")


def _scan_file_group(
    spark: SparkSession, paths: Sequence[str], options: ReadOptions
) -> DataFrame:
    """Read files that share a schema, appending each row's source ``_block``."""
    file_format = detect_file_format(paths[0])
    if file_format == "parquet":
        return derive(spark.read.parquet(*paths), _block=FILE_BLOCK)
    if file_format == "sas":
        df = (
            read_sas(spark, paths, options.encoding)
            .drop("file_index")
            .withColumnRenamed("record_no", "row_id")
        )
        return derive(df, _block="struct('' AS file_path, 0L AS file_block_start)")
    df = _scan_csv(spark, list(paths), options)
    first_col = df.columns[0]
    return (
        df.withColumnRenamed(first_col, "row_id")
        if first_col == "_c0" or first_col.startswith(UNNAMED_PREFIX)
        else df
    )


def _scan_csv(spark: SparkSession, paths: list[str], options: ReadOptions) -> DataFrame:
    delimiter = options.delimiter.replace(r"\t", "\t")
    infer_types = options.csv_schema is None
    csv_options = {"sep": delimiter, "escape": '"'}
    mode = "PERMISSIVE" if options.lenient else "FAILFAST"
    is_wide_encoding = options.encoding.lower().startswith(WIDE_ENCODINGS)
    multi_line = is_wide_encoding or options.multi_line
    if multi_line is None:
        multi_line = (
            not spark.read.text(paths)
            .filter(quote_state_transitions("value", delimiter)["from_outside"])
            .isEmpty()
        )
    reader = spark.read.options(
        **csv_options,
        header=True,
        encoding=options.encoding,
        multiLine=multi_line,
        mode=mode,
    )
    if is_wide_encoding or not (multi_line and options.split_files):
        return derive(
            reader.csv(paths, options.csv_schema, inferSchema=infer_types),
            _block=FILE_BLOCK,
        )
    records = read_records(
        spark,
        paths,
        delimiter,
        options.encoding,
        _detect_line_separator(spark, paths[0]),
    )
    schema = reader.csv(paths, options.csv_schema).schema
    return parse_records(
        records, schema, csv_options, infer_types=infer_types, lenient=options.lenient
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if the file's first line ends in a bare carriage return, otherwise LF."""
    return (
        "\r"
        if storage.is_file(spark, path)
        and storage.first_line(spark, path).endswith(b"\r")
        else "\n"
    )
