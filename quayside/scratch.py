"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_WORD_BYTES = 8


class MeasuredFrame(NamedTuple):
    """A materialized DataFrame with its row count and uncompressed size."""

    frame: DataFrame
    rows: int
    size_bytes: int


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a single-process session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back, for use in iterative joins.

    A checkpoint retains Spark's size estimate, which each join multiplies. After a few iterations the estimate has
    millions of digits, and query planning alone takes hours. Reading from Parquet resets it to the actual size.
    """
    path = new_scratch_path(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def measure(df: DataFrame) -> MeasuredFrame:
    """Materialize a DataFrame, counting its rows and estimating its uncompressed size from the data."""
    row_bytes = sum(
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    materialized_df, metrics = materialize_with_metrics(
        df, rows=count("*"), size=F.sum(row_bytes)
    )
    return MeasuredFrame(materialized_df, metrics["rows"], metrics["size"] or 0)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        value = value.cast("string")
    elif not isinstance(data_type, (StringType, BinaryType)):
        return lit(_WORD_BYTES)
    return coalesce(octet_length(value), lit(0)).cast("long") + _WORD_BYTES
