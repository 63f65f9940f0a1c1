"""SparkSession setup for the CLI, and accessors for the configuration that the library reads from any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.quayside.taskRows"
BROADCAST_BYTES_KEY = "spark.quayside.broadcastBytes"


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``spark-submit`` or ``overrides``."""
    defaults = {
        "spark.app.name": "quayside",
        # Streaming jobs checkpoint in every micro-batch; without this, the files accumulate until deleted manually.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing the Python call site of every column costs more than planning a wide query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**defaults, **(overrides or {})}
    ).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_task_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group may always go to a single task; larger groups may be split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


def get_skew_threshold(spark: SparkSession, total_rows: int) -> float:
    """Return the size above which a group is split: mean rows per shuffle partition, or ``get_task_rows`` if larger."""
    return max(get_task_rows(spark), total_rows / shuffle_partitions(spark))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured, uncompressed size in bytes at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
