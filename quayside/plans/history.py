"""Change history for data the loads overwrite: pet versions, food changes and daily value changes.

Records can be heavily skewed toward one name or key, so lag and lead values are computed with
``with_window_columns``, which splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from quayside.operators.running import (
    lead_value,
    lag_value,
    rows_before,
    with_window_columns,
)
from quayside.plans.batches import BATCH_ORDER, filter_valid_batches
from quayside.plans.sandbox import create_sandbox_warehouse
from quayside.schemas import FOODS, LOADED_AT, NUTRIENTS, PETS, TableSpec
from quayside.scratch import measure
from quayside.sources.nutrition import extract_header_records, read_header_documents
from quayside.sources.snapshot import read_bodies, read_snapshot


def get_history_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the history table that stores every version of a keyed table's rows."""
    columns = {
        **{name: spec.columns[name] for name in spec.key},
        "version": "int",
        **spec.source_columns,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    }
    return TableSpec(f"{spec.name}_history", columns, key=(*spec.key, "version"))


def versions(stored_df: DataFrame, batches_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build the SCD Type 2 history of each key; ``valid_to`` is null for the current version.

    Each key starts from its stored row and is updated by its latest record in each batch. A batch with unchanged
    values creates no new version, but reverting to earlier values does.
    """
    values = struct(*spec.values)
    initial_df = stored_df.select(
        *spec.key, col(LOADED_AT).alias("valid_from"), values.alias("state")
    )
    updates_df = batches_df.groupBy(
        *spec.key, col("batch_time").alias("valid_from")
    ).agg(max_by(values, "record_id").alias("state"))
    states_df, size, _ = measure(
        initial_df.withColumn("offered", lit(False)).unionByName(
            updates_df.withColumn("offered", lit(True))
        )
    )
    order_cols = ["offered", "valid_from"]
    lagged_df = with_window_columns(
        states_df, spec.key, order_cols, size, before=lag_value(col("state"))
    )
    changes_df, size, _ = measure(
        lagged_df.where(~col("state").eqNullSafe(col("before"))).drop("before")
    )
    versioned_df = with_window_columns(
        changes_df,
        spec.key,
        order_cols,
        size,
        version=rows_before(),
        valid_to=lead_value(col("valid_from")),
    )
    version = (col("version") + 1).cast("int").alias("version")
    return versioned_df.select(*spec.key, version, "state.*", "valid_from", "valid_to")


def build_change_feed(
    stored_df: DataFrame, batches_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one row per record and changed column, with the old and new values as numbers or text.

    Each record is compared with the previous record for its key, falling back to the stored row. Inserts produce
    no change rows.
    """
    state = struct(*spec.values).alias("new")
    # A stored row has a null batch time, so it sorts first and has no previous row.
    states_df = batches_df.select(*spec.key, *BATCH_ORDER, state).unionByName(
        stored_df.select(*spec.key, state), allowMissingColumns=True
    )
    updates_df = with_window_columns(
        states_df, spec.key, BATCH_ORDER, old=lag_value(col("new"))
    ).where(col("old") != col("new"))

    def diff_column(name: str) -> Column:
        column_kind = "number" if spec.columns[name] in ("int", "double") else "text"
        value_cols = (
            (col(f"{prefix}.{name}") if kind == column_kind else lit(None))
            .cast(sql_type)
            .alias(f"{prefix}_{kind}")
            for kind, sql_type in (("number", "double"), ("text", "string"))
            for prefix in ("old", "new")
        )
        is_changed = ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
        return when(is_changed, struct(lit(name).alias("column_name"), *value_cols))

    changes_df = updates_df.select(
        *spec.key,
        *BATCH_ORDER,
        inline(array_compact(array(*map(diff_column, spec.values)))),
    )
    return changes_df.select(
        "record_id",
        "column_name",
        *spec.key,
        "batch_time",
        "old_number",
        "new_number",
        "old_text",
        "new_text",
    )


def detect_header_changes(headers_df: DataFrame) -> DataFrame:
    """Return each nutrient's first header value and every subsequent change in amount or unit."""
    nutrient_values = array(
        *(
            struct(
                lit(nutrient).alias("measure"),
                col(f"{nutrient}_value").alias("amount"),
                col(f"{nutrient}_units").alias("units"),
            )
            for nutrient in NUTRIENTS
        )
    )
    values_df, size, _ = measure(
        headers_df.select("doc_id", nutrient_values.alias("stated"))
    )
    lagged_df = with_window_columns(
        values_df, [], ["doc_id"], size, before=lag_value(col("stated"))
    )
    exploded_df = lagged_df.select(
        "doc_id", "before", posexplode("stated").alias("at", "now")
    )
    previous = col("before")[col("at")]
    return exploded_df.where(~col("now").eqNullSafe(previous)).select(
        "doc_id",
        "now.*",
        previous["amount"].alias("previous_amount"),
        previous["units"].alias("previous_units"),
    )


def pet_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write every version of the snapshot's pets to a history table and return its contents."""
    batches_df = filter_valid_batches(
        read_snapshot(spark, snapshot, "pet_batches"), PETS
    )
    table = create_sandbox_warehouse(spark).table(get_history_spec(PETS))
    table.replace(
        versions(read_snapshot(spark, snapshot, "stored_pets"), batches_df, PETS)
    )
    return table.read()


def food_change_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the column-level change feed for the snapshot's food batches."""
    stored_df, batches_df = (
        read_snapshot(spark, snapshot, name)
        for name in ("stored_foods", "food_batches")
    )
    return build_change_feed(stored_df, batches_df, FOODS)


def daily_values_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every change to a recommended daily value or its unit across the snapshot's XML documents."""
    return detect_header_changes(
        extract_header_records(
            read_header_documents(read_bodies(spark, snapshot, "nutrition_docs"))
        )
    )
