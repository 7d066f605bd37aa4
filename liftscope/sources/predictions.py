"""Export predictions for downstream consumers as CSV or Parquet, partitioned by model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from liftscope.functions.sql import derive, quoted
from liftscope.functions.values import is_floating
from liftscope.operators.quantiles import order_statistics
from liftscope.runtime import join_summary, run_concurrently
from liftscope.settings import require
from liftscope.sources.outputs import Folder, get_latest_version, publishing

EXPORT_FORMATS = ("csv", "parquet")
SIGNIFICANT_DIGITS = 10

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A readable partition name that is valid on any file system. The hash distinguishes names that differ only in case.
_OUTPUT_NAME_EXPR = "left(regexp_replace(model, '[^A-Za-z0-9_]', '_'), 60) || '-' || left(md5(model), 8)"


def export_predictions(
    predictions_df: DataFrame,
    folder: Folder,
    formats: Sequence[str] = EXPORT_FORMATS,
    max_rows: int | None = None,
) -> None:
    """Publish predictions to ``<format>/output=<model>``, optionally limited to the first ``max_rows`` per model.

    Each export becomes the folder's latest version. CSV uses ten significant digits and writes NaN as an empty field;
    Parquet keeps full precision. The ``model`` column holds the original model name.
    """
    require(
        set(formats) <= set(EXPORT_FORMATS),
        f"Export formats must be among {EXPORT_FORMATS}, not {formats}",
    )
    if max_rows is not None:
        cutoffs_df = order_statistics(
            predictions_df, ["model"], "row_id", f"array(least({int(max_rows)}L, n))"
        )
        with_cutoff_df = join_summary(
            predictions_df,
            cutoffs_df.selectExpr("model", "picked[0] AS _last"),
            ["model"],
        )
        predictions_df = with_cutoff_df.filter("row_id <= _last").select(
            *map(quoted, predictions_df.columns)
        )
    export_df = derive(predictions_df, output=_OUTPUT_NAME_EXPR)
    float_exprs = {
        field.name: _format_significant_digits(quoted(field.name))
        for field in export_df.schema
        if is_floating(field.dataType)
    }
    writers = {
        "csv": derive(export_df, **float_exprs).write.options(**_CSV_OPTIONS),
        "parquet": export_df.write,
    }
    with publishing(folder.spark, folder.path) as version:
        write_actions = [
            partial(writers[fmt].save, version.path_of(fmt), fmt, partitionBy="output")
            for fmt in formats
        ]
        run_concurrently(folder.spark, write_actions)


def read_exported_text(folder: Folder, schema: StructType) -> DataFrame:
    """Read the CSV files of the latest export in ``folder``."""
    reader = folder.spark.read.options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return derive(
        reader.csv(
            get_latest_version(folder.spark, folder.path).path_of("csv"), schema
        ),
        model="coalesce(model, '')",
    )


def _format_significant_digits(expr: str) -> str:
    return f"IF({expr} IS NULL OR isnan({expr}), NULL, format_string('%.{SIGNIFICANT_DIGITS}g', {expr}))"
