"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as the catalog records it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(
    spark: SparkSession, pattern: str, folders_only: bool = False
) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return [
        status.getPath().toString()
        for status in statuses
        if not folders_only or status.isDirectory()
    ]


def find_hidden_files(
    spark: SparkSession, directory: str, suffix: str
) -> Iterator[str]:
    """Recursively find files ending in ``suffix`` that Spark skips because they or their parent directory are hidden."""
    level_glob = escape_glob(directory)
    while True:
        fs, children_glob = get_fs_and_path(spark, f"{level_glob}/*")
        if not fs.globStatus(children_glob):
            return
        yield from glob_paths(spark, f"{level_glob}/[._]*{suffix}") + glob_paths(
            spark, f"{level_glob}/[._]*/*{suffix}"
        )
        level_glob += "/*"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def write_marker(spark: SparkSession, path: str, content: str) -> None:
    """Write a short line of text to a marker file, overwriting any existing content."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text written by ``write_marker``, or an empty string if the file does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def staging_directory(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging directory under ``parent``, deleted on success and kept for recovery on failure."""
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)
