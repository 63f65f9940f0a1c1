"""Reports on the pets table and its pending batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    transform,
    when,
)

from quayside.functions.compare import changed_fields, first_matching_condition
from quayside.functions.text import fold
from quayside.operators.dedup import keep_last
from quayside.operators.ranking import top_k
from quayside.plans.batches import BATCH_ORDER, filter_valid_batches
from quayside.schemas import PETS, TableSpec
from quayside.sources.snapshot import read_snapshot


def build_merge_plan(
    stored: DataFrame, batches: DataFrame, spec: TableSpec
) -> DataFrame:
    """Dry-run the upsert and return each key's action: insert, update, restamp (timestamp only) or untouched."""
    values = struct(*spec.values)
    latest_records = keep_last(batches, spec.key, BATCH_ORDER, offered=count("*"))
    joined = latest_records.select(*spec.key, "offered", values.alias("new")).join(
        stored.select(*spec.key, spec.surrogate, values.alias("old")),
        list(spec.key),
        "full",
    )
    old, new = col("old"), col("new")
    action = first_matching_condition(
        {
            "insert": old.isNull(),
            "untouched": new.isNull(),
            "update": old != new,
            "restamp": lit(True),
        }
    )
    return joined.select(
        *spec.key,
        action.alias("action"),
        spec.surrogate,
        coalesce("offered", lit(0)).alias("offered"),
        when(old != new, changed_fields(old, new, spec.values))
        .otherwise(array())
        .alias("changed_columns"),
    )


def rank_favourite_foods(pets: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` favourite foods per species, with the share of that species' pets that list each one."""
    valid_pets = pets.withColumn("species", fold("species")).where(col("species") != "")
    favourites = valid_pets.select(
        "species", explode(array_distinct(transform("fav_foods", fold))).alias("food")
    )
    counts = (
        favourites.where(col("food") != "")
        .groupBy("species", "food")
        .agg(count("*").alias("pets"))
    )
    ranked = top_k(counts, k, [col("pets").desc(), "food"], ["species"])
    with_totals = ranked.join(valid_pets.groupBy("species").count(), "species")
    return with_totals.select(
        "species", "pos", "food", "pets", (col("pets") / col("count")).alias("share")
    )


def pet_merge_plan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the upsert action for each pet without loading the pending batches."""
    batches = filter_valid_batches(read_snapshot(spark, snapshot, "pet_batches"), PETS)
    return build_merge_plan(
        read_snapshot(spark, snapshot, "stored_pets"), batches, PETS
    )


def species_favourite_foods(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the top five favourite foods for each species."""
    return rank_favourite_foods(read_snapshot(spark, snapshot, "stored_pets"))
