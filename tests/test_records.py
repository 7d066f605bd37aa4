"""Tests for CSV files with quoted newlines, split into many blocks. All data, including malformed input, is synthetic."""

import csv
import io
import random
from collections.abc import Iterator
from dataclasses import replace
from itertools import batched

import pytest

from liftscope.sources.records import read_records
from liftscope.sources.tables import (
    ReadOptions,
    read_folder,
    read_sources,
    read_table,
    scan,
)
from tests.support import get_physical_plan, setting, values

SPLIT_OPTIONS = ReadOptions(split_files=True)
STRING_SCHEMA_OPTIONS = replace(
    SPLIT_OPTIONS, csv_schema="a STRING, b STRING, c STRING"
)


@pytest.fixture(autouse=True)
def tiny_blocks(spark) -> Iterator[None]:
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "256"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        yield


def serialize_csv(records: list, **dialect: str) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def generate_random_records(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    tokens = [
        "a",
        "é",
        " ",
        ",",
        ";",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "#",
        '",',
        ',"',
    ]
    fields = (
        "".join(rng.choices(tokens, k=rng.randrange(8))) or None
        for _ in range(3 * count)
    )
    return list(batched(fields, 3))


@pytest.mark.parametrize(
    ("delimiter", "line_end", "encoding"),
    [(",", "\n", "utf-8"), (";", "\r\n", "iso-8859-1"), ("\t", "\r", "utf-8")],
)
def test_records_round_trip_across_block_boundaries(
    spark, tmp_path, delimiter, line_end, encoding
):
    records = generate_random_records(ord(delimiter), 300)
    content = serialize_csv(
        [tuple("abc"), *records], delimiter=delimiter, lineterminator=line_end
    )
    (tmp_path / "a.csv").write_bytes(content.encode(encoding))
    df = read_table(
        spark,
        str(tmp_path / "a.csv"),
        ReadOptions(delimiter, encoding, split_files=True),
    )
    assert values(df, "row_id", "a", "b", "c") == [
        (i, *record) for i, record in enumerate(records)
    ]


def test_quotes_in_unquoted_fields_are_literal(spark, tmp_path):
    rng = random.Random(1)
    fields = ['5" disk', '7"', 'a""b', '"two\nlines"', '"\n"', '"x,""\n"",y"', "plain"]
    content = "a,b,c\n" + "".join(
        ",".join(rng.choices(fields, k=3)) + "\n" for _ in range(200)
    )
    (tmp_path / "a.csv").write_text(content)
    expected = list(map(tuple, csv.reader(io.StringIO(content))))[1:]
    assert (
        values(
            read_table(spark, str(tmp_path / "a.csv"), STRING_SCHEMA_OPTIONS),
            "a",
            "b",
            "c",
        )
        == expected
    )


def test_parses_multiline_field_after_unescaped_quote(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b,c\n5","two\nlines",7"\n')
    assert values(
        read_table(spark, str(tmp_path / "a.csv"), SPLIT_OPTIONS), "a", "b", "c"
    ) == [('5"', "two\nlines", '7"')]


def test_parses_field_with_embedded_csv_spanning_many_blocks(
    spark, tmp_path, nothing_is_small
):
    records = [
        ("first", "a,b,c\n" * 300, "x"),
        ("y", "\n" * 700, "1,2,3\r\n" * 90),
        ("last", None, "z"),
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(
            serialize_csv([tuple("abc"), *records]).removesuffix("\r\n").encode()
        )
    expected = [
        (file_index, record_no, *record)
        for file_index in (0, 1)
        for record_no, record in enumerate(records)
    ]
    assert (
        values(
            read_folder(spark, str(tmp_path), STRING_SCHEMA_OPTIONS),
            "file_index",
            "record_no",
            "a",
            "b",
            "c",
        )
        == expected
    )


def test_single_file_is_split_across_partitions_with_one_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_text("note\n" + '"two\nlines"\n' * 500)
    df = read_records(spark, [str(tmp_path / "a.csv")])
    assert get_physical_plan(df).count(") Exchange") == 1
    partition_sizes = values(
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
        by="count",
    )
    assert sum(partition_sizes) == 501 and max(partition_sizes) < 125


def test_schema_and_rows_match_spark_csv_reader(spark, tmp_path):
    body = "".join(
        f'{n},{n},"a\nb",2024-05-{n % 28 + 1:02},true,\n\n' for n in range(100)
    )
    path = tmp_path / "a.csv"
    path.write_text(f'\ufeffn,"sum\n`in.eur`",note,day,flag,N\n{body}7,0.5,,,,\n')
    expected = spark.read.csv(
        str(path), header=True, inferSchema=True, multiLine=True, escape='"'
    )
    actual = (
        read_table(spark, str(path), SPLIT_OPTIONS).orderBy("row_id").drop("row_id")
    )
    assert actual.schema == expected.schema and actual.collect() == expected.collect()


def test_detects_headers_after_blank_lines_and_in_each_part_file(spark, tmp_path):
    (tmp_path / "a.csv").mkdir()
    parts = [
        "\n" * 600 + 'a,b,c\n"1\n",b,c\na,b,c\n',
        "a,b,c\n",
        "",
        'a,b,c\n"2\n",b,c\n',
    ]
    for i, content in enumerate(parts):
        (tmp_path / "a.csv" / f"part-{i}").write_text(content)
    assert values(
        read_sources(spark, [str(tmp_path / "a.csv")], STRING_SCHEMA_OPTIONS), "a"
    ) == ["1\n", "a", "2\n"]


def test_header_only_file_has_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"two\nlines",b\n')
    df = scan(spark, str(tmp_path / "a.csv"), SPLIT_OPTIONS)
    assert df.columns == ["two\nlines", "b"] and df.isEmpty()


def test_unterminated_quote_error_includes_file_name(spark, tmp_path):
    (tmp_path / "whole.csv").write_text('a,b\n"x\ny",1\n')
    (tmp_path / "cut.csv").write_text('a,b\n"x\ny",1\n"never closed\n' + "more\n" * 200)
    with pytest.raises(
        ValueError, match=r"end inside a quoted field: \['[^']*cut.csv'\]"
    ):
        read_folder(spark, str(tmp_path), SPLIT_OPTIONS)


def test_records_with_missing_fields_fail_unless_lenient(spark, tmp_path):
    (tmp_path / "a.csv").write_text('note,claims\n"short\nrecord"\n"x\ny",1\n')
    with pytest.raises(Exception, match="Malformed record in .*a.csv"):
        read_table(spark, str(tmp_path / "a.csv"), SPLIT_OPTIONS)
    assert values(
        read_table(
            spark, str(tmp_path / "a.csv"), replace(SPLIT_OPTIONS, lenient=True)
        ),
        "claims",
    ) == [None, 1]


def test_reads_utf16_with_file_splitting_enabled(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('note,n\n"Ċ\nb",1\n'.encode("utf-16"))
    df = read_table(
        spark, str(tmp_path / "a.csv"), replace(SPLIT_OPTIONS, encoding="utf-16")
    )
    assert values(df, "note", "n") == [("Ċ\nb", 1)]
