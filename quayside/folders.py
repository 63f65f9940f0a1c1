"""File system helpers that work on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its file system scheme and no relative components."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders matching a path or glob, as percent-encoded URIs."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        quote(status.getPath().toString(), safe="/:@")
        for status in fs.globStatus(hadoop_path) or ()
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one "{path,path}" string; a Py4J call per entry takes seconds for thousands of entries.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    parent = paths[0].toString().rpartition("/")[0]
    return f",{listing[1:-1]}".split(f",{parent}/")[1:]


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the integer values of a folder's ``column=N`` partitions, in ascending order."""
    split_names = (name.partition("=") for name in list_names(spark, folder))
    return sorted(int(value) for key, _, value in split_names if key == column)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never observe a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
