"""Test helpers for building snapshots and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from quayside import folders
from quayside.schemas import TableSpec
from quayside.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from quayside.sources.snapshot import SNAPSHOT_SCHEMAS, STORED_TABLE_NAMES

FORCE_SHUFFLE_CONF = {
    TASK_ROWS_KEY: "12",
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_publishing(spec: TableSpec, *, just_after: bool = False) -> Iterator[None]:
    """Fail any job once it has fully written a load of the table, just before or just after the load is published."""
    create_marker = folders.create_marker

    def failing_create_marker(spark: SparkSession, path: str) -> None:
        is_target_marker = f"/_published/{spec.name}/" in path
        if just_after or not is_target_marker:
            create_marker(spark, path)
        if is_target_marker:
            raise SimulatedJobFailure

    with mock.patch.object(folders, "create_marker", failing_create_marker):
        yield


def write_parquet(path: Path, columns: Mapping[str, str], rows: Iterable[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a snapshot with the given rows and return its path. Omitted tables are empty and omitted columns are null."""
    for name, columns in SNAPSHOT_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", columns, tables.get(name, []))
    return str(folder)


def read_table_rows(snapshot: str | Path, name: str) -> list[dict]:
    """Return the rows of a snapshot table, sorted by its first column."""
    table = pq.read_table(f"{snapshot}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def run_sql(snapshot: str | Path, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SNAPSHOT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{snapshot}/{name}.parquet'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in collect(
            selected_df.orderBy(*(selected_df[name] for name in selected_df.columns))
        )
    ]


def assert_rows_equal(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    rows = collect(actual) if isinstance(actual, DataFrame) else actual
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_upserted(
    spec: TableSpec, actual: DataFrame, expected: list[dict], snapshot: str
) -> None:
    """Assert that rows match, allowing inserted rows any unique surrogate keys above those stored in the snapshot."""
    rows = collect(actual)
    assert len({row[spec.surrogate] for row in rows}) == len(rows)
    first_new_id = (
        max(
            (
                row[spec.surrogate]
                for row in read_table_rows(snapshot, STORED_TABLE_NAMES[spec])
            ),
            default=0,
        )
        + 1
    )

    def mask_new_ids(table_rows: list[dict]) -> list[dict]:
        return [
            row | {spec.surrogate: min(row[spec.surrogate], first_new_id)}
            for row in table_rows
        ]

    assert_rows_equal(mask_new_ids(rows), mask_new_ids(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame that is checkpointed or written within the context."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(target, *args, **kwargs):
            plans.append(
                get_physical_plan(
                    target._df if isinstance(target, DataFrameWriter) else target
                )
            )
            return write_method(target, *args, **kwargs)

        return wrapper

    write_methods = [
        (ClassicDataFrame, "checkpoint"),
        *((DataFrameWriter, name) for name in ("insertInto", "csv", "json")),
    ]
    with ExitStack() as patches:
        for cls, name in write_methods:
            patches.enter_context(
                mock.patch.object(cls, name, with_plan_capture(getattr(cls, name)))
            )
        yield plans


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, dict) and isinstance(wanted, dict):
        return list(found) == list(wanted) and _values_match(
            list(found.values()), list(wanted.values())
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return type(found) is type(wanted) and found == wanted
