"""Helpers for small files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves identically on every executor."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def first_line(spark: SparkSession, path: str) -> bytes:
    """Return a file's first line, including its CR, LF or CRLF terminator."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    hadoop = spark._jvm.org.apache.hadoop
    try:
        size = hadoop.util.LineReader(stream).readLine(hadoop.io.Text())
        stream.seek(0)
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def parquet_schema(spark: SparkSession, path: str) -> str:
    """Return the Parquet footer schema as a string. Unlike Spark's schema inference, this triggers no job."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(hadoop_path, file_system.getConf())
    )
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new JSON file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()


def update_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write JSON to a temporary file and rename it over ``path``, so readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    write_json(spark, temp_path, document)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    rename_option = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context = _get_hadoop_class(spark, "FileContext").getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(_get_hadoop_class(spark, "Path")(temp_path), hadoop_path, options)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a job's output file to ``target``, which must not already exist."""
    file_system, target_path = _get_filesystem_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _get_hadoop_class(spark, "Path")(path), target_path
    ):
        raise OSError(f"Could not move {path} to {target}")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by the running job."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
