"""Apply a Python function to a string column without materializing a whole Arrow batch as Python objects."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCH_CHARS = 256 * 1024


def map_texts(
    texts: Column, func: Callable[[str | None], object], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each complete string, including nulls, and return a column of ``return_type``.

    Spark sends thousands of strings per batch, and parsed values take several times the memory of their input.
    Results are therefore yielded in smaller batches, each as soon as its input reaches ``_MAX_BATCH_CHARS``.
    """

    @arrow_udf(from_arrow_type(return_type))
    def convert_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results, char_count = [], 0
            for text in (scalar.as_py() for scalar in batch):
                results.append(func(text))
                char_count += len(text or "")
                if char_count >= _MAX_BATCH_CHARS:
                    yield pa.array(results, return_type)
                    results, char_count = [], 0
            if results:
                yield pa.array(results, return_type)

    return convert_texts(texts)
