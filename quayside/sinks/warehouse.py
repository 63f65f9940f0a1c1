"""Staging tables with atomic loads.

Parquet tables have no transactions, so loads follow the write-then-publish pattern. Each load is written to
its own ``load_id`` partition of ``<table>_loads`` and is committed by creating an empty marker file.
``<table>`` itself is a view over the published partitions. A job that fails before committing leaves an orphaned
partition that readers ignore. Data is never overwritten or deleted, and each table supports one writer at a time.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from quayside import folders
from quayside.schemas import TableSpec, to_ddl
from quayside.session import get_task_rows

REPLACE = "replace"
APPEND = "append"
MERGE = "merge"
COMPACT = "compact"

# Compact the table once merged rows exceed this fraction of its base rows.
_COMPACTION_THRESHOLD = 0.5


class ConcurrentLoadError(RuntimeError):
    """Raised when another job publishes to the table during a load. The failed load publishes nothing."""


class Load(NamedTuple):
    """A published load. ``tag`` is a writer-defined label identifying its input."""

    load_id: int
    mode: str
    rows: int
    tag: str


class LedgerEntries(NamedTuple):
    """Rows for one of a table's ledgers, published atomically with a load."""

    spec: TableSpec
    rows: DataFrame


class Warehouse:
    """A catalog namespace of staging tables, stored under ``location`` and created if it does not exist.

    If ``buckets`` is set, new keyed tables are bucketed by key. A load then shuffles only the incoming batch, never
    the stored keys it is joined against.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str = "staging",
        buckets: int | None = None,
    ):
        if not namespace.isidentifier():
            raise ValueError(f"Not a plain namespace name: {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        self.buckets = buckets
        self.folder = folders.qualify_path(spark, f"{location}/{namespace}")
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {{folder}}",
            folder=self.folder,
        )
        registered_location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        if folders.qualify_path(spark, registered_location) != unquote(self.folder):
            raise ValueError(
                f"The namespace {namespace} already lives at {registered_location}"
            )

    def table(self, spec: TableSpec) -> Table:
        """Return the table, creating an empty one if it does not exist. Existing data is preserved."""
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(self, spec)
        return self._tables[spec.name]


class Table:
    """A staging table. Every write method returns the number of rows written."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec, self.spark = spec, warehouse.spark
        self.name = f"{warehouse.namespace}.{spec.name}"
        self._warehouse = warehouse
        self._folder = f"{warehouse.folder}/{spec.name}"
        self._markers = f"{warehouse.folder}/_published/{spec.name}"
        self._stores: set[str] = set()
        self._attached: set[str] = set()
        self._last_read: int | None = None
        self._buckets = self._settle_buckets()
        self._store = self._ensure_store(
            spec.name, {**spec.columns, "is_deleted": "boolean"}, self._buckets
        )
        self._update_view(self.loads())

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return a snapshot of the table, either current or as of load ``as_of``. Later loads do not affect it."""
        loads = self.loads()
        self._last_read = _get_latest_load_id(loads)
        return self.spark.sql(
            self._rows_sql(
                [load for load in loads if as_of is None or load.load_id <= as_of]
            )
        )

    def written_by(self, loads: list[Load]) -> DataFrame:
        """Return the rows written by the given loads, with ``load_id`` and ``is_deleted``, for incremental readers."""
        return self.spark.table(self._store).where(_build_load_filter(loads))

    def ledger(self, spec: TableSpec) -> DataFrame:
        """Return a ledger's published entries. They commit with their loads, so are consistent with the table."""
        backing_table = self._ledger_store(spec)
        published_ids = {load.load_id for load in self.loads()}
        written_ids = folders.list_partition_values(
            self.spark, f"{self._folder}_{spec.name}", "load_id"
        )
        is_unpublished = col("load_id").isin(list(set(written_ids) - published_ids))
        entries_df = self.spark.table(backing_table).where(
            (col("load_id") <= max(published_ids, default=0)) & ~is_unpublished
        )
        return entries_df.select(*spec.columns)

    def loads(self, after: int = 0) -> list[Load]:
        """Return the published loads with an id greater than ``after``, oldest first."""
        markers = folders.list_names(self.spark, self._markers)
        if not self._attached.issuperset(markers):
            # Another session published these loads. Without a shared metastore, our catalog lacks their partitions.
            for backing_table in self._stores:
                self.spark.catalog.recoverPartitions(backing_table)
            self._attached.update(markers)
        marker_fields = (name.split(".") for name in markers)
        loads = (
            Load(int(load_id), mode, int(row_count), ".".join(tag_parts))
            for load_id, mode, row_count, *tag_parts in marker_fields
        )
        return sorted(load for load in loads if load.load_id > after)

    def has_tag(self, tag: str) -> bool:
        """Return whether a load with this tag has been published."""
        return any(load.tag == tag for load in self.loads())

    def replace(
        self, df: DataFrame, ledger: LedgerEntries | None = None, tag: str = ""
    ) -> int:
        """Replace the table's contents with ``df``, even if it is empty."""
        return self._publish(REPLACE, self._flagged(df), ledger, tag)

    def append(
        self, df: DataFrame, ledger: LedgerEntries | None = None, tag: str = ""
    ) -> int:
        """Append rows. Their keys must not already exist in the table."""
        return self._publish(APPEND, self._flagged(df), ledger, tag)

    def merge(
        self,
        df: DataFrame,
        ledger: LedgerEntries | None = None,
        tag: str = "",
        delete: DataFrame | None = None,
    ) -> int:
        """Upsert rows by key and delete the keys in ``delete``.

        Each key must appear at most once. Only changes are written, so a small batch does not rewrite a large table.
        """
        changes_df = self._flagged(df)
        if delete is not None:
            tombstones_df = delete.select(*self.spec.key, lit(True).alias("is_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._publish(MERGE, changes_df, ledger, tag)

    def compact(self) -> int:
        """Rewrite the table as a single load. The data is unchanged, so incremental readers skip this load."""
        return self._publish(COMPACT, self._flagged(self.read()), None, "")

    def unused_folders(self) -> list[str]:
        """List superseded or unpublished partitions, safe to delete once no snapshot or incremental read needs them."""
        active_ids = {
            load.load_id for loads in _get_active_loads(self.loads()) for load in loads
        }
        # A partition newer than the latest published load may belong to a write in progress.
        latest_id = max(active_ids, default=0)
        written_ids = folders.list_partition_values(self.spark, self._folder, "load_id")
        return [
            f"{self._folder}/load_id={load_id}"
            for load_id in written_ids
            if load_id < latest_id and load_id not in active_ids
        ]

    def _flagged(self, df: DataFrame) -> DataFrame:
        return df.select(*self.spec.columns, lit(False).alias("is_deleted"))

    def _publish(
        self, mode: str, df: DataFrame, ledger: LedgerEntries | None, tag: str
    ) -> int:
        base_load_id = (
            _get_latest_load_id(self.loads())
            if self._last_read is None
            else self._last_read
        )
        self._last_read = None
        # Use a timestamp to avoid reusing the id of a load that failed before writing its marker.
        load_id = max(time.time_ns() // 1000, base_load_id + 1)
        if self._buckets:
            df = df.repartition(self._buckets, *self.spec.key)
        observation = Observation()
        _insert_load(
            df.observe(observation, count("*").alias("rows")), self._store, load_id
        )
        row_count = observation.get["rows"]
        if ledger:
            _insert_load(
                ledger.rows.select(*ledger.spec.columns),
                self._ledger_store(ledger.spec),
                load_id,
            )
        # Optimistic concurrency check: not a lock, but it catches the common case of overlapping scheduled runs.
        loads = self.loads()
        if _get_latest_load_id(loads) > base_load_id:
            raise ConcurrentLoadError(
                f"{self.name} has changed since this job read it; run the job again."
            )
        if row_count or ledger or tag or mode == REPLACE:
            marker = f"{load_id}.{mode}.{row_count}.{tag}".rstrip(".")
            folders.create_marker(self.spark, f"{self._markers}/{marker}")
            self._attached.add(marker)
            loads.append(Load(load_id, mode, row_count, tag))
            self._update_view(loads)
        base_rows, merged_rows = (
            sum(load.rows for load in load_group)
            for load_group in _get_active_loads(loads)
        )
        if mode == MERGE and merged_rows > max(
            _COMPACTION_THRESHOLD * base_rows, get_task_rows(self.spark)
        ):
            self.compact()
        return row_count

    def _rows_sql(self, loads: list[Load]) -> str:
        base_loads, merge_loads = _get_active_loads(loads)
        columns = ", ".join(self.spec.columns)
        key_columns = ", ".join(self.spec.key)
        pre_merge_loads = [
            load
            for load in base_loads
            if load.load_id < _get_latest_load_id(merge_loads)
        ]
        post_merge_sql = f"SELECT {columns} FROM {self._store} WHERE {_build_load_filter(base_loads[len(pre_merge_loads) :])}"
        if not merge_loads:
            return post_merge_sql
        changes_sql = f"{self._store} WHERE {_build_load_filter(merge_loads)}"
        join_condition = " AND ".join(
            f"old.{name} = new.{name}" for name in self.spec.key
        )
        return f"""
            {post_merge_sql}
            UNION ALL
            SELECT {columns} FROM (SELECT * FROM {self._store} WHERE {_build_load_filter(pre_merge_loads)}) old
            LEFT ANTI JOIN (SELECT {key_columns}, load_id FROM {changes_sql}) new ON {join_condition} AND old.load_id < new.load_id
            UNION ALL
            SELECT {columns}
            FROM (SELECT *, row_number() OVER (PARTITION BY {key_columns} ORDER BY load_id DESC) AS age FROM {changes_sql})
            WHERE age = 1 AND NOT is_deleted
        """

    def _update_view(self, loads: list[Load]) -> None:
        columns = ", ".join(
            f"{name} AS `{self.spec.public_name(name)}`" for name in self.spec.columns
        )
        # CREATE OR REPLACE would briefly drop the view; ALTER updates it atomically.
        ddl_command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(
            f"{ddl_command} VIEW {self.name} AS SELECT {columns} FROM ({self._rows_sql(loads)})"
        )

    def _settle_buckets(self) -> int:
        """Resolve the bucket count, persisted as a marker: joins would be incorrect if a later session changed it."""
        marker_dir = f"{self._warehouse.folder}/_buckets/{self.spec.name}"
        if bucket_markers := folders.list_names(self.spark, marker_dir):
            return int(bucket_markers[0])
        if not (self._warehouse.buckets and self.spec.key) or folders.exists(
            self.spark, self._folder
        ):
            return 0
        folders.create_marker(self.spark, f"{marker_dir}/{self._warehouse.buckets}")
        return self._warehouse.buckets

    def _ledger_store(self, spec: TableSpec) -> str:
        return self._ensure_store(f"{self.spec.name}_{spec.name}", spec.columns)

    def _ensure_store(
        self, name: str, columns: Mapping[str, str], buckets: int = 0
    ) -> str:
        backing_table = f"{self._warehouse.namespace}.{name}_loads"
        table_dir = f"{self._warehouse.folder}/{name}"
        if backing_table in self._stores:
            return backing_table
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(self.spec.key)}) INTO {buckets} BUCKETS"
            if buckets
            else ""
        )
        folders.make_folder(self.spark, table_dir)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({to_ddl(columns)}, load_id bigint) USING parquet "
            f"PARTITIONED BY (load_id) {bucket_clause} LOCATION {{folder}}",
            folder=table_dir,
        )
        self._stores.add(backing_table)
        if folders.list_names(self.spark, table_dir):
            self._attached.clear()
        return backing_table


def _get_latest_load_id(loads: list[Load]) -> int:
    return loads[-1].load_id if loads else 0


def _get_active_loads(loads: list[Load]) -> tuple[list[Load], list[Load]]:
    """Return the loads from the last replace or compaction onward, split into base (insert-only) and merge loads."""
    active_loads = loads[
        max(
            (
                index
                for index, load in enumerate(loads)
                if load.mode in (REPLACE, COMPACT)
            ),
            default=0,
        ) :
    ]
    return [load for load in active_loads if load.mode != MERGE], [
        load for load in active_loads if load.mode == MERGE
    ]


def _insert_load(df: DataFrame, backing_table: str, load_id: int) -> None:
    df.withColumn("load_id", lit(load_id)).write.insertInto(backing_table)


def _build_load_filter(loads: list[Load]) -> str:
    return (
        f"load_id IN ({', '.join(str(load.load_id) for load in loads)})"
        if loads
        else "false"
    )
