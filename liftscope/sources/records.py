"""Parallel reader for delimited files of any size with multi-line quoted fields.

Spark's multi-line reader uses one task per file, because a task that starts mid-file cannot know whether
it is inside quotes. However, a line, and therefore a block of lines, applies one of only four transitions
to the quote state: preserve it, toggle it, or reset it to inside or outside. Blocks are summarised in
parallel, and a window over the summaries gives each block's initial state. Continuation lines are then
shuffled to the block where their record starts, and Spark's CSV parser parses the reassembled records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_csv
from pyspark.sql.types import StringType, StructField, StructType

from liftscope.functions.sql import derive, aliased_columns, over, cumulative_over, text
from liftscope.runtime import (
    hold,
    join_materialized,
    get_max_count,
    local_table,
    materialize,
)
from liftscope.settings import require
from liftscope.sources.positions import FILE_BLOCK

# monotonically_increasing_id() stores the partition ID above this many bits of row offset.
ROW_OFFSET_BITS = 33


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    delimiter: str = ",",
    encoding: str = "utf-8",
    line_sep: str = "\n",
) -> DataFrame:
    """Return the raw text of each ``record``, its ``is_header`` flag and the ``_block`` where it starts.

    The records of a block are contiguous and in file order. Line breaks inside quotes are preserved exactly,
    record terminators (including CRLF) are stripped, and blank lines between records are skipped.
    A file that ends inside quotes is truncated, and raises an error naming it before any text is shuffled.
    """
    line_expr = (
        "make_valid_utf8(value)"
        if encoding.lower() == "utf-8"
        else f"decode(BINARY(value), {text(encoding)})"
    )
    raw_lines = spark.read.text(list(paths), lineSep=line_sep).select(
        *aliased_columns(block=FILE_BLOCK, line=line_expr)
    )
    # Materialize the lines with their ordering IDs, because a rescan might split the files differently.
    lines = materialize(
        derive(
            raw_lines,
            stamp="monotonically_increasing_id()",
            **quote_state_transitions("line", delimiter),
        )
    )
    blocks = hold(_resolve_block_boundaries(lines))
    truncated_files = sorted(
        row.file for row in blocks.filter("is_last AND left_inside").take(20)
    )
    require(
        not truncated_files, f"These files end inside a quoted field: {truncated_files}"
    )

    joined_df = join_materialized(lines, blocks, ["block"])
    assigned_df = derive(
        joined_df,
        home="IF(stamp > first_close, own, opened_in)",
        is_header="stamp <=> header",
    )
    # Keep blocks from the same scan partition together, so partitions stay as balanced as in the scan.
    shuffled_df = assigned_df.repartitionById(
        get_max_count(blocks, f"own >> {ROW_OFFSET_BITS}") + 1,
        expr(f"INT(home >> {ROW_OFFSET_BITS})"),
    )
    records = _assemble_records(
        shuffled_df.sortWithinPartitions("home", "start", "stamp"), line_sep
    )
    return records.filter(_is_non_blank_expr("record")).selectExpr(
        r"IF(endswith(record, '\r'), left(record, length(record) - 1), record) AS record",
        "is_header",
        "struct(file AS file_path, start AS file_block_start) AS _block",
    )


def parse_records(
    records: DataFrame,
    schema: StructType,
    csv_options: Mapping[str, str],
    *,
    infer_types: bool,
    lenient: bool,
) -> DataFrame:
    """Parse non-header records with Spark's ``csv_options``, returning their fields followed by ``_block``.

    With ``infer_types``, only the column names of ``schema`` are used. A malformed record raises an error
    naming its file, unless ``lenient`` is set, which fills it with nulls.
    """
    # Materialize to preserve record order, since the optimiser would drop a sort below a join.
    data_records = materialize(records.filter("NOT is_header"))
    if infer_types:
        schema = _infer_schema(data_records, schema.names, csv_options)
    schema_ddl = StructType([*schema, StructField("_malformed", StringType())]).toDDL()
    fields = from_csv(
        "record", schema_ddl, {**csv_options, "columnNameOfCorruptRecord": "_malformed"}
    )
    parsed_df = data_records.select(fields.alias("fields"), "_block")
    if not lenient:
        error_expr = "'Malformed record in ' || _block.file_path || ': ' || left(fields._malformed, 200)"
        parsed_df = derive(
            parsed_df,
            fields=f"IF(fields._malformed IS NULL, fields, raise_error({error_expr}))",
        )
    return parsed_df.select("fields.*", "_block").drop("_malformed")


def quote_state_transitions(line_col: str, delimiter: str) -> dict[str, str]:
    """Return SQL predicates for whether a line ends inside quotes, given that it starts outside or inside them.

    A quote only opens a quoted field at the start of the field, so the one in ``5" disk`` is a literal.
    """
    escaped_delimiter = "".join(rf"\x{{{ord(character):x}}}" for character in delimiter)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    quoted_content = '[^"]*+(?:""[^"]*+)*+'
    field_tail = rf"(?>.*?{escaped_delimiter})"
    unclosed_quote = (
        rf'(?:(?:"{quoted_content}"|(?!")){field_tail})*+"{quoted_content}\z'
    )
    has_quote = f"""contains({line_col}, '"')"""
    return {
        "from_outside": rf"{has_quote} AND {line_col} RLIKE r'(?s)\A{unclosed_quote}'",
        "from_inside": rf"""NOT {has_quote} OR {line_col} RLIKE r'(?s)\A{quoted_content}(?:\z|"{field_tail}{unclosed_quote})'""",
    }


def _propagate_quote_state(blocks: DataFrame) -> DataFrame:
    """Add each block's initial and final quote state as ``entered_inside`` and ``left_inside``.

    Files start outside quotes. The state is that of the last reset, flipped once per toggling block since then.
    """
    running_window = cumulative_over(["file"], ["start"])
    toggle_counts_df = derive(
        blocks, swaps=f"count_if(from_outside AND NOT from_inside) {running_window}"
    )
    last_reset_expr = f"last(IF(from_outside = from_inside, INT(from_outside) + swaps, NULL), true) {running_window}"
    end_state_df = derive(
        toggle_counts_df,
        left_inside=f"(coalesce({last_reset_expr}, 0) + swaps) % 2 = 1",
    )
    return derive(
        end_state_df,
        entered_inside=f"lag(left_inside, 1, false) {over(['file'], ['start'])}",
    )


def _resolve_block_boundaries(lines: DataFrame) -> DataFrame:
    """Return one row per ``block``, with its minimum ``stamp`` as the block ID ``own``.

    Lines up to ``first_close`` belong to block ``opened_in``, which is the same block unless it starts inside quotes.
    """
    transitions_df = lines.filter("from_outside OR NOT from_inside").drop("line")
    last_reset_df = derive(
        transitions_df,
        settled_at=f"max(IF(from_outside = from_inside, stamp, NULL)) {over(['block'])}",
    )
    transition_aggs = aliased_columns(
        opens="count_if(from_outside AND coalesce(stamp >= settled_at, true)) % 2 = 1",
        settles="count(settled_at) > 0",
        first_close="min(IF(from_inside, NULL, stamp))",
    )
    first_line_aggs = aliased_columns(
        own="min(stamp)",
        first_text=f"min(IF({_is_non_blank_expr('line')}, stamp, NULL))",
    )
    blocks = derive(
        lines.groupBy("block")
        .agg(*first_line_aggs)
        .join(last_reset_df.groupBy("block").agg(*transition_aggs), "block", "left"),
        file="block.file_path",
        start="block.file_block_start",
        from_outside="coalesce(opens, false)",
        from_inside="coalesce(opens = settles, true)",
    )
    preceding_window = over(
        ["file"], ["start"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    start_block_expr = f"last(IF(entered_inside AND first_close IS NULL, NULL, own), true) {preceding_window}"
    return derive(
        _propagate_quote_state(blocks).drop(
            "from_outside", "from_inside", "opens", "settles", "swaps"
        ),
        opened_in=f"IF(entered_inside, {start_block_expr}, own)",
        header=f"min_by(first_text, IF(first_text IS NULL, NULL, start)) {over(['file'])}",
        is_last=f"start = max(start) {over(['file'])}",
    )


def _assemble_records(sorted_lines: DataFrame, line_sep: str) -> DataFrame:
    """Concatenate the lines of each ``record``, keeping the metadata of its first line.

    Each partition must start and end outside quotes. Only an incomplete record is buffered between batches.
    """
    metadata_cols = ["is_header", "file", "start"]

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_lines = []
        for batch in batches:
            lines = pa.concat_batches([*pending_lines, batch])
            from_outside, from_inside = (
                lines[name].to_numpy(zero_copy_only=False)
                for name in ("from_outside", "from_inside")
            )
            open_counts = from_outside.cumsum()
            counts_before_reset = np.maximum.accumulate(
                np.where(from_outside == from_inside, open_counts - from_outside, 0)
            )
            offsets = np.append(
                0, np.flatnonzero((open_counts - counts_before_reset) % 2 == 0) + 1
            )
            record_lines = pa.ListArray.from_arrays(offsets, lines["line"])
            records = pc.binary_join(
                record_lines, pa.scalar(line_sep, lines["line"].type)
            )
            yield lines.select(metadata_cols).take(offsets[:-1]).append_column(
                "record", records
            )
            pending_lines = [lines[offsets[-1] :]]

    schema = "is_header BOOLEAN, file STRING, start BIGINT, record STRING"
    return sorted_lines.select(
        *metadata_cols, "line", "from_outside", "from_inside"
    ).mapInArrow(concat_lines, schema)


def _is_non_blank_expr(line_col: str) -> str:
    return rf"{line_col} RLIKE r'[^ \r]'"


def _infer_schema(
    records: DataFrame, column_names: Sequence[str], csv_options: Mapping[str, str]
) -> StructType:
    """Infer types with the JVM CSV reader, which accepts a ``Dataset[String]`` without a round trip through Python.

    The first record determines the column count, so a placeholder with one empty field per column is prepended.
    """
    spark = records.sparkSession
    placeholder_df = local_table(
        spark, [(csv_options["sep"].join(['""'] * len(column_names)),)], "record STRING"
    )
    string_dataset = getattr(placeholder_df.union(records.select("record"))._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    inferred_df = DataFrame(
        spark.read.options(**csv_options, inferSchema=True)._jreader.csv(
            string_dataset
        ),
        spark,
    )
    return inferred_df.toDF(*column_names).schema
