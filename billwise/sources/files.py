"""Listing and naming helpers over any Hadoop-compatible file system."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def new_run_id() -> str:
    """A sortable, unique id for one run: UTC time, then a random suffix."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths (files or folders) matching a glob pattern, sorted."""
    fs, hpath = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: folders as they are, one file as a glob.

    The file stream source watches folders; a single file is given as a glob
    that matches exactly that file.
    """
    if is_directory(spark, path) or any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def create_file(spark: SparkSession, path: str) -> None:
    """Make an empty file, with its folders; fails if it exists."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, False).close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller itself has made."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
