"""File utilities for any Hadoop-compatible file system. None of them deletes files."""

import time
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    is_folder: bool
    size: int


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def uri_to_path(spark: SparkSession, uri: str) -> str:
    """Convert a percent-encoded URI, such as a `_metadata.file_path` value, to a qualified path."""
    return _resolve_hadoop_path(spark, _get_jvm_class(spark, "java.net.URI")(uri))[
        1
    ].toString()


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory's direct children, or a single file, skipping hidden entries as Spark's readers do."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = (
        FileEntry(s.getPath().toString(), s.isDirectory(), s.getLen())
        for s in fs.listStatus(hadoop_path)
    )
    return sorted(
        entry
        for entry in entries
        if not entry.path.rpartition("/")[2].startswith(("_", "."))
    )


def list_small_files(
    spark: SparkSession, paths: Sequence[str], threshold_bytes: int
) -> list[FileEntry]:
    """List data files under `paths` below `threshold_bytes`. Spark does the listing; only matches are collected."""
    if not paths:
        return []
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    small_files_df = files_df.filter(f"length < {threshold_bytes}").select(
        "path", "length"
    )
    return sorted(
        FileEntry(path, False, length) for path, length in small_files_df.collect()
    )


def get_age_seconds(spark: SparkSession, path: str) -> float:
    """Return the number of seconds since the file or directory at `path` was last modified."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return time.time() - fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of `path` in bytes, including everything under it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises `FileExistsError` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
