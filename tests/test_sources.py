import csv
import io
import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftscope.queries.ingestion import ingest_campaign_files, union_sources
from liftscope.runtime import local_table
from liftscope.sources.delimited import DelimitedFiles, read_lines, split_record
from liftscope.sources.outputs import Folder, get_latest_version, publishing
from liftscope.sources.predictions import export_predictions, read_exported_text
from liftscope.sources.tables import (
    ReadOptions,
    read_folder,
    read_sources,
    read_table,
    scan,
)
from tests.support import setting, values


def test_sources_are_unioned_by_name_in_input_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        "Age;note\n" + "".join(f"{i};n{i}\n" for i in range(300))
    )
    pd.DataFrame({"extra": [1.5], "AGE": ["unknown"]}).to_parquet(tmp_path / "a.pq")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "400"):
        df = read_sources(
            spark,
            [str(tmp_path / "b.csv"), str(tmp_path / "a.pq")],
            ReadOptions(delimiter=";"),
        )
    assert values(df, "file_index", "Age", "extra") == [
        *((0, str(i), None) for i in range(300)),
        (1, "unknown", 1.5),
    ]


def test_reading_many_files_triggers_few_spark_jobs(spark, tmp_path):
    paths = [
        tmp_path / (f"part {index}+.csv" if index % 2 else f"{index}.parquet")
        for index in range(500)
    ]
    for index, path in enumerate(paths):
        df = pd.DataFrame({"age" if index % 5 else "AGE": [2 * index, 2 * index + 1]})
        (df.to_csv if index % 2 else df.to_parquet)(path, index=False)
    spark.sparkContext.setJobGroup("stacking", "stacking")
    df = read_sources(
        spark, [str(path) for path in [*paths, paths[1]]], required=["age"]
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert values(df, "file_index", "age") == [
        *((age // 2, age) for age in range(1000)),
        (500, 2),
        (500, 3),
    ]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("stacking")) < 30


@pytest.mark.parametrize("delimiter", ",;")
def test_multiline_records_are_preserved_in_order_across_files(
    spark, tmp_path, delimiter
):
    notes = [
        "two\nlines",
        "\n\n",
        ' "a",\r\n;b\\',
        "\r",
        '"',
        "# no comment\n",
        None,
        "é" * 9000 + "\n",
        "plain ",
    ] * 20
    for index, name in enumerate(["a.csv", "b.csv", "c.csv"]):
        with (tmp_path / name).open("w", newline="") as file:
            records = [("note", "n"), *((note, index) for note in notes[index:])]
            csv.writer(file, delimiter=delimiter, lineterminator="\n").writerows(
                records
            )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        df = read_folder(spark, str(tmp_path), ReadOptions(delimiter))
    expected = [
        (index, index, *record)
        for index in range(3)
        for record in enumerate(notes[index:])
    ]
    assert values(df, "file_index", "n", "record_no", "note") == expected
    assert (
        values(
            read_table(spark, str(tmp_path / "a.csv"), ReadOptions(delimiter)), "note"
        )
        == notes
    )


def test_quoted_csv_without_multiline_records_is_splittable(spark, tmp_path):
    (tmp_path / "a.csv").write_text("note\n" + '"a ""b"", c"\n' * 100)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "400"):
        assert scan(spark, str(tmp_path / "a.csv")).rdd.getNumPartitions() > 1


def test_malformed_records_raise_unless_lenient(spark, tmp_path):
    (tmp_path / "a.csv").write_text("age,claims\n30,1\n40\n")
    with pytest.raises(Exception, match="a.csv"):
        read_table(spark, str(tmp_path / "a.csv"))
    assert values(
        read_table(spark, str(tmp_path / "a.csv"), ReadOptions(lenient=True)), "claims"
    ) == [1, None]


def test_invalid_source_errors_include_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("age\n1\n")
    with pytest.raises(ValueError, match="a.xls: the suffix"):
        read_sources(spark, [str(tmp_path / "a.xls")])
    with pytest.raises(ValueError, match="a.csv lacks"):
        read_sources(spark, [str(tmp_path / "a.csv")], required=["mailed"])


def test_union_sources_preserves_all_rows_in_order(spark, odd_dir):
    campaign_pdf, eval_pdf = (
        pd.read_parquet(f"{odd_dir}/{name}_extracts.parquet")
        for name in ("campaign", "eval")
    )
    assert values(union_sources(spark, odd_dir), "occupation") == [
        *campaign_pdf.occupation,
        *eval_pdf.occupation,
    ]


@pytest.mark.parametrize(
    ("header", "keys"), [("", [7, 9]), ("Unnamed: 0", [7, 9]), ("id", [0, 1])]
)
def test_unnamed_first_column_is_used_as_row_id(spark, tmp_path, header, keys):
    (tmp_path / "x.csv").write_text(f"{header},age\n7,30\n9,40\n")
    assert values(read_table(spark, str(tmp_path / "x.csv")), "row_id") == keys


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('a ,|"\\é😀'), min_size=2), min_size=10),
    st.sampled_from(",|\t'"),
)
def test_split_record_round_trips_csv_records(spark, records, delimiter):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    lines_df = local_table(
        spark, ((line,) for line in buffer.getvalue().splitlines()), "line STRING"
    )
    assert [
        fields
        for (fields,) in lines_df.selectExpr(split_record("line", delimiter)).collect()
    ] == records


def test_ingestion_keeps_valid_records_and_reports_rejects(spark, tmp_path):
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    body = "".join(f"{i};J;N\r\n" for i in range(200))
    (input_dir / "march 1+2.CSV").write_text(
        f'Age;MAILED;bought\r\n"cut;J\r\n\r\n{body}1;2;3;4\r\n'
    )
    (input_dir / "empty.csv").write_text("")
    (input_dir / "other.csv").write_text("bought\nJ\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        files = DelimitedFiles(read_lines(spark, str(input_dir)), delimiter=";")

    valid_df = ingest_campaign_files(files, str(tmp_path / "out"))
    reports = get_latest_version(spark, str(tmp_path / "out"))
    assert values(valid_df, "file_name", "age", "t", by="record_no") == [
        ("march 1+2.CSV", i, 1) for i in range(200)
    ]
    assert values(reports.read_table("rejected_files"), "status", by="file_name") == [
        "no_data",
        "missing_columns",
    ]
    assert values(
        reports.read_table("malformed_records"), "line_no", "flaw", by="line_no"
    ) == [(1, "broken"), (203, "surplus")]
    with pytest.raises(
        ValueError, match=r"2 unusable files: empty.csv \(no_data\), other.csv"
    ):
        files.check(["mailed"], fail=True)


def test_part_files_are_read_in_order_as_one_file(spark, tmp_path):
    (tmp_path / "large.csv").mkdir()
    for part, lines in {
        "part-2": "d\ne\nf\n",
        "part-0": "a\nb\n",
        "part-1": "c\n",
    }.items():
        (tmp_path / "large.csv" / part).write_text(lines)
    lines = values(
        read_lines(spark, str(tmp_path)),
        "file_name",
        "line_no",
        "line_text",
        by="line_no",
    )
    assert lines == [("large.csv", *line) for line in enumerate("abcdef")]


def test_export_limits_rows_supports_reruns_and_rounds_only_csv(spark, table, tmp_path):
    df = table(
        [(m, i, math.pi) for m in "aA" for i in (5, 3, 9)],
        "model STRING, row_id BIGINT, score DOUBLE",
    )
    folder = Folder(spark, str(tmp_path))
    export_predictions(df, folder, max_rows=2)
    assert len(list(tmp_path.glob("*/csv/output=*"))) == 2
    export_predictions(df, folder, max_rows=2)
    assert (
        values(read_exported_text(folder, df.schema), "row_id", "score")
        == [(3, 3.141592654)] * 2 + [(5, 3.141592654)] * 2
    )
    assert set(
        values(get_latest_version(spark, folder.path).read_table("parquet"), "score")
    ) == {math.pi}


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_version(spark, str(tmp_path))
    with publishing(spark, str(tmp_path)) as folder:
        folder.write_json("note", "first")
    with pytest.raises(RuntimeError), publishing(spark, str(tmp_path)) as folder:
        folder.write_json("note", "second")
        raise RuntimeError("stopped halfway")
    assert get_latest_version(spark, str(tmp_path)).read_json("note") == "first"
