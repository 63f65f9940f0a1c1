"""Executor-side file access for cases Spark's readers do not support: byte ranges and arbitrary file names.

Arrow supports local and shared mounts, HDFS, S3, GCS and Azure, using credentials from the environment.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access binary reads."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)
