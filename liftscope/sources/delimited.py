"""Read a directory of delimited files that may have different headers and malformed records.

Spark's CSV reader applies one header to all files and silently repairs invalid quoting. This module reads
all files as lines in one splittable scan and parses each record against its own file's header.
Each record is a single line with RFC 4180 quoting. The operators take ``(file_name, line_no, line_text)``
rows, where line 0 is the header. Use :mod:`liftscope.sources.tables` for multiline records.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.sql import array, derive, aliased_columns, text
from liftscope.operators.ordering import running_totals
from liftscope.runtime import join_summary, hold, join_materialized, local_table
from liftscope.settings import require
from liftscope.sources import storage
from liftscope.sources.positions import FILE_BLOCK, number_in_file_order

# Column name prefix that tools such as pandas use for an exported unnamed index.
UNNAMED_PREFIX = "Unnamed:"


def read_lines(
    spark: SparkSession, input_dir: str, line_separator: str | None = None
) -> DataFrame:
    """Read the files in a directory as lines, numbered within each file.

    A large file may be delivered as a subdirectory of part files, which are concatenated in name
    order. An empty file yields one empty line so that it still appears in reports.
    """
    depth = urlparse(storage.qualify_path(spark, input_dir)).path.rstrip("/").count("/")

    def file_name_expr(uri_col: str) -> str:
        encoded_name = f"split_part(regexp_replace({uri_col}, '^[^/]*(//[^/]*)?/', ''), '/', {depth + 1})"
        return f"url_decode(replace({encoded_name}, '+', '%2B'))"

    raw_df = spark.read.text(
        input_dir, lineSep=line_separator, recursiveFileLookup=True
    )
    scan_df = raw_df.select(
        *aliased_columns(
            file_name=file_name_expr("_metadata.file_path"),
            line_text="value",
            _block=FILE_BLOCK,
        )
    )
    lines_df = number_in_file_order(scan_df, "file_name", "line_no").select(
        "file_name", "line_no", "line_text"
    )
    input_files_df = local_table(
        spark, ((uri,) for uri in raw_df.inputFiles()), "uri STRING"
    )
    placeholder_df = input_files_df.select(
        *aliased_columns(file_name=file_name_expr("uri"), line_no="0L", line_text="''")
    )
    return lines_df.union(
        hold(
            placeholder_df.distinct().join(
                lines_df.where("line_no = 0"), "file_name", "left_anti"
            )
        )
    )


def split_record(line_col: str, delimiter: str) -> str:
    """Build a SQL expression that splits a line into unquoted fields, or yields null if its quoting is invalid."""
    require(
        len(delimiter) == 1 and delimiter != '"',
        f"The delimiter must be one character, not {delimiter!r}",
    )
    delimiter_pattern = rf"\x{{{ord(delimiter):x}}}"
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    field_pattern = rf'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{delimiter_pattern}]*+)'
    raw_fields_expr = rf"regexp_extract_all({line_col} || {text(delimiter)}, r'\G({field_pattern}){delimiter_pattern}', 1)"
    unquote_expr = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return rf"""CASE WHEN NOT contains({line_col}, '"') THEN split({line_col}, r'{delimiter_pattern}', -1)
                     WHEN {line_col} RLIKE r'\A{field_pattern}(?:{delimiter_pattern}{field_pattern})*+\z'
                     THEN transform({raw_fields_expr}, f -> {unquote_expr}) END"""


class DelimitedFiles:
    """Parse delimited files from a DataFrame of lines, reading each file's header once."""

    def __init__(self, lines_df: DataFrame, delimiter: str = ","):
        header_lines_df = lines_df.groupBy("file_name").agg(
            *aliased_columns(line="min(IF(line_no = 0, nullif(line_text, ''), NULL))")
        )
        header_expr = f"coalesce({split_record('line', delimiter)}, array())"
        self.headers = hold(
            header_lines_df.select("file_name", *aliased_columns(header=header_expr))
        )
        data_lines_df = join_materialized(
            lines_df.where("line_no != 0 AND line_text != ''"),
            self.headers,
            ["file_name"],
        )
        self.records = derive(
            data_lines_df,
            fields=split_record("line_text", delimiter),
            flaw="""CASE WHEN fields IS NULL THEN 'broken' WHEN size(fields) > size(header) THEN 'surplus'
                         WHEN size(fields) < size(header) THEN 'short' END""",
        )

    def check(
        self, required_columns: Sequence[str], *, fail: bool = False
    ) -> DataFrame:
        """Return a per-file validation report with invalid record counts, missing columns and a ``status``.

        If ``fail`` is set, raise an error listing the files whose status is not ``ok``.
        """
        count_exprs = {"n_records": "count(*)"}
        count_exprs |= {
            f"n_{error_type}": f"count_if(flaw = '{error_type}')"
            for error_type in ("broken", "short", "surplus")
        }
        required_expr = f"CAST({array(text(name.upper()) for name in required_columns)} AS ARRAY<STRING>)"
        counts_df = self.headers.join(
            self.records.groupBy("file_name").agg(*aliased_columns(**count_exprs)),
            "file_name",
            "left",
        )
        report_df = counts_df.fillna(0, list(count_exprs)).selectExpr(
            "file_name",
            "size(header) AS n_columns",
            *count_exprs,
            f"array_except({required_expr}, transform(header, name -> upper(name))) AS missing_columns",
            """CASE WHEN NOT endswith(lower(file_name), '.csv') THEN 'unknown_suffix'
                    WHEN n_records = 0 THEN 'no_data'
                    WHEN size(missing_columns) > 0 THEN 'missing_columns' ELSE 'ok' END AS status""",
        )
        if fail:
            report_df = hold(report_df)
            rejected_df = report_df.where("status != 'ok'")
            failures = [
                f"{row.file_name} ({row.status})"
                for row in rejected_df.orderBy("file_name").take(100)
            ]
            require(
                not failures,
                f"{rejected_df.count()} unusable files: {', '.join(failures)}",
            )
        return report_df

    def malformed(self) -> DataFrame:
        """Return records with invalid quoting or more fields than their header, along with the error type."""
        return self.records.where("flaw IN ('broken', 'surplus')").select(
            "file_name", "line_no", "flaw", "line_text"
        )

    def select(
        self, columns: Sequence[str], files_df: DataFrame | None = None
    ) -> DataFrame:
        """Select columns as strings, keyed by ``file_name`` and ``record_no``. Empty and missing fields are null.

        Names are case-insensitive, and duplicates resolve to the first match. ``files_df`` limits the files to read.
        """
        requested_expr = array(text(name.upper()) for name in columns)
        indices_expr = f"transform({requested_expr}, c -> CAST(array_position(transform(header, name -> upper(name)), c) AS INT) - 1)"
        headers_df = (
            self.headers
            if files_df is None
            else self.headers.join(files_df, "file_name", "left_semi")
        )
        records_df = join_summary(
            self._readable(),
            headers_df.select("file_name", *aliased_columns(places=indices_expr)),
            ["file_name"],
        )
        column_exprs = {
            name: f"nullif(get(fields, places[{i}]), '')"
            for i, name in enumerate(columns)
        }
        return _with_record_numbers(
            records_df.select("file_name", "line_no", *aliased_columns(**column_exprs))
        )

    def keyed(self) -> DataFrame:
        """Return each record's features and ``row_key``: the first column if unnamed, otherwise the record number."""
        numbered_df = _with_record_numbers(
            self._readable().select("file_name", "line_no", "fields")
        )
        records_df = join_materialized(numbered_df, self.headers, ["file_name"])
        return derive(
            records_df,
            keyed=f"header[0] = '' OR startswith(header[0], '{UNNAMED_PREFIX}')",
        ).selectExpr(
            "file_name",
            "record_no",
            "keyed",
            "IF(keyed, nullif(fields[0], ''), CAST(record_no AS STRING)) AS row_key",
            "slice(header, IF(keyed, 2, 1), size(header)) AS column_names",
            "transform(column_names, (_, i) -> nullif(get(fields, i + IF(keyed, 1, 0)), '')) AS field_values",
        )

    def _readable(self) -> DataFrame:
        return self.records.where("flaw IS NULL OR flaw = 'short'")


def _with_record_numbers(records_df: DataFrame) -> DataFrame:
    ranked_df = running_totals(records_df, ["file_name"], ["line_no"], {"_rank": "1L"})
    return derive(ranked_df, record_no="_rank - 1").drop(
        "line_no", "_rank", "_rank_total"
    )
