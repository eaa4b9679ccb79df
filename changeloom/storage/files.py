"""Helpers for paths and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or [] if it does not exist."""
    fs, path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    if not statuses:
        return []
    # Fetch the listing as one string, "{parent/a,parent/b}", to avoid a Py4J call per entry.
    context = spark.sparkContext
    paths = _java_class(context, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _java_class(context, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = posixpath.dirname(paths[0].toString())
    _, *names = f",{listing[1:-1]}".split(f",{parent}/")
    return sorted(name for name in names if not name.startswith("."))


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    fs, path = get_fs_and_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(get_fs_and_path(spark, source)[1], path):
        error_type = FileExistsError if fs.exists(path) else OSError
        raise error_type(f"Could not move {source} to {target}.")


def read_text(spark: SparkSession, file: str) -> str:
    fs, path = get_fs_and_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a text file atomically. The file must not already exist."""
    temp_file = f"{posixpath.dirname(file)}/.draft-{uuid.uuid4().hex}"
    fs, path = get_fs_and_path(spark, temp_file)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_file, file)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a directory in bytes."""
    fs, path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its URI scheme, as it appears in Spark file listings."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def literal_glob(location: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location, using the session's credentials."""
    path = _java_class(spark.sparkContext, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


@cache
def _java_class(context: SparkContext, name: str) -> JavaClass:
    return getattr(context._jvm, name)
