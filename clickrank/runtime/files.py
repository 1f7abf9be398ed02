"""File listing and small-file I/O on Hadoop-compatible storage (HDFS, object stores, disk)."""

import json
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching ``pattern``, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def get_folder_stats(spark: SparkSession, path: str) -> dict[str, int] | None:
    """Return a directory's file count and total size in bytes, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a UTF-8 file without its line ending, or "" if the file is empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    with closing(
        _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    ) as reader:
        return reader.readLine() or ""


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write ``document`` as one line of JSON."""
    write_text(spark, path, json.dumps(document) + "\n")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by ``write_json``, returning None if it is missing or truncated."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_first_line(spark, path))
    except json.JSONDecodeError:
        return None


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, possibly across file systems, overwriting ``target``."""
    source_fs, source_path = _resolve_hadoop_path(spark, source)
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    _get_java_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes(
        source_fs.open(source_path),
        target_fs.create(target_path, True),
        spark._jsc.hadoopConfiguration(),
    )


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new directory that is deleted when the application exits.

    Returns a cleanup function that deletes the directory immediately.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup
