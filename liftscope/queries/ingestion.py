"""Ingestion queries for campaign source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from liftscope.functions.labels import treatment_group
from liftscope.functions.sql import aliased_columns
from liftscope.functions.values import parse_number
from liftscope.queries.tables import YES_NO, read_raw_table
from liftscope.runtime import hold
from liftscope.sources.delimited import DelimitedFiles
from liftscope.sources.outputs import publishing
from liftscope.sources.tables import ReadOptions, read_folder, read_sources

REQUIRED_COLUMNS = ("bought", "mailed")
NUMERIC_COLUMNS = ("hist_score", "age", "annual_premium")
TEXT_COLUMNS = ("segment", "occupation", "remark")
NOTE_FILE_SCHEMA = "customer_id BIGINT, mailed STRING, note STRING, age INT, segment STRING, occupation STRING"


def ingest_campaign_files(files: DelimitedFiles, output_path: str) -> DataFrame:
    """Publish valid files as one typed table, with separate tables for rejected files and malformed records."""
    validation_df = hold(files.check(REQUIRED_COLUMNS))
    valid_files_df = validation_df.filter("status = 'ok'").select("file_name")
    records_df = files.select(
        ["customer_id", *REQUIRED_COLUMNS, *NUMERIC_COLUMNS, *TEXT_COLUMNS],
        valid_files_df,
    )
    typed_df = records_df.select(
        "file_name",
        "record_no",
        "customer_id",
        *aliased_columns(t=treatment_group("mailed", StringType(), YES_NO)),
        *aliased_columns(bought=treatment_group("bought", StringType(), YES_NO)),
        *aliased_columns(**{name: parse_number(name) for name in NUMERIC_COLUMNS}),
        *TEXT_COLUMNS,
    )
    with publishing(typed_df.sparkSession, output_path) as folder:
        written_tables = folder.write_tables(
            records=typed_df,
            rejected_files=validation_df.filter("status != 'ok'"),
            malformed_records=files.malformed(),
        )
    return written_tables["records"]


def ingest_note_files(
    spark: SparkSession, input_path: str, output_path: str, delimiter: str = ","
) -> DataFrame:
    """Publish a folder of CSV files as one table, keeping records with quoted multiline agent notes intact."""
    records_df = read_folder(
        spark,
        input_path,
        ReadOptions(delimiter, csv_schema=NOTE_FILE_SCHEMA, split_files=True),
    )
    with publishing(spark, output_path) as folder:
        columns = StructType.fromDDL(NOTE_FILE_SCHEMA).names
        return folder.write_table(
            "records", records_df.select("file_index", "record_no", *columns)
        )


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each exported file has a supported format, data rows and the required columns."""
    return DelimitedFiles(read_raw_table(spark, data_dir, "extract_lines")).check(
        REQUIRED_COLUMNS
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both campaigns' extracts by column name in input order, reconciling their differing schemas."""
    return read_sources(
        spark,
        [
            f"{data_dir}/{name}.parquet"
            for name in ("campaign_extracts", "eval_extracts")
        ],
    )
