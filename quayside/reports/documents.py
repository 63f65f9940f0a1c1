"""Load status and schema drift reports for the JSON and XML feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from quayside.functions import json_values
from quayside.functions.text import fingerprint, strip
from quayside.functions.xml_values import count_paths
from quayside.operators.lookup import join_lookup
from quayside.schemas import FOODS
from quayside.scratch import materialize
from quayside.sources.nutrition import VALUE_PARSERS, read_food_documents
from quayside.sources.pets import PET_KEYS, parse_documents, read_pet_documents
from quayside.sources.snapshot import read_bodies


def audit(pet_docs: DataFrame, nutrition_docs: DataFrame) -> DataFrame:
    """Return each document's status, record count and, for duplicates, the first identical document in its feed."""

    def summarize_documents(source: str, parsed: DataFrame) -> DataFrame:
        status = col("status")
        record_count = (
            when(status == "ok", size("records"))
            .when(status == "empty", 0)
            .cast("long")
        )
        return parsed.select(
            lit(source).alias("source"),
            "doc_id",
            "status",
            record_count.alias("records"),
            "digest",
        )

    digest = fingerprint("body")
    pets = read_pet_documents(pet_docs.withColumn("digest", digest))
    foods = read_food_documents(
        nutrition_docs.withColumn("digest", digest), paths={"name": "name"}
    )
    documents = materialize(
        summarize_documents("pets", pets).unionByName(
            summarize_documents("nutrition", foods)
        )
    )
    duplicates = (
        documents.where(col("digest").isNotNull())
        .groupBy("source", "digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    duplicate_of = when(col("original") < col("doc_id"), col("original"))
    joined = join_lookup(documents, duplicates, ["source", "digest"], "left")
    return joined.select(
        "source", "doc_id", "status", "records", duplicate_of.alias("duplicate_of")
    )


def profile_json_fields(pet_docs: DataFrame) -> DataFrame:
    """Return counts and first-seen time per pet field and JSON type, and whether the load maps the field."""
    pets = parse_documents(pet_docs).select(
        "doc_id", "received_at", explode("entries").alias("pet")
    )
    members = pets.where(json_values.is_object(col("pet"))).select(
        "doc_id", "received_at", inline(json_values.object_members(col("pet")))
    )
    grouped = members.groupBy(
        col("key").alias("field"),
        json_values.type_name(col("value")).alias("json_type"),
    )
    return grouped.agg(*_occurrence_aggregates()).withColumn(
        "mapped", col("field").isin(*PET_KEYS)
    )


def profile_xml_paths(nutrition_docs: DataFrame) -> DataFrame:
    """Return counts and first-seen time per element and attribute path, including repeats shadowed by the first."""
    paths = nutrition_docs.select(
        "received_at", inline(count_paths(col("body"))["records"])
    )
    return paths.groupBy("path").agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("documents"),
        F.sum("repeats").alias("repeats"),
        F.min("received_at").alias("first_seen"),
    )


def find_unparseable_values(nutrition_docs: DataFrame) -> DataFrame:
    """Count the non-blank values that fail numeric parsing and become null in the foods load, by column and text."""
    failure_exprs = []
    for name, sql_type in FOODS.source_columns.items():
        if sql_type != "string":
            text = col("food")[name]
            is_unparseable = VALUE_PARSERS[sql_type](text).isNull() & (
                strip(text) != ""
            )
            failure_exprs.append(
                when(
                    is_unparseable,
                    struct(lit(name).alias("column_name"), strip(text).alias("text")),
                )
            )
    foods = read_food_documents(nutrition_docs).select(
        "doc_id", "received_at", explode("records").alias("food")
    )
    failures = foods.select(
        "doc_id", "received_at", inline(array_compact(array(*failure_exprs)))
    )
    return failures.groupBy("column_name", "text").agg(*_occurrence_aggregates())


def audit_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report whether each JSON and XML document can be loaded and whether it is a duplicate."""
    return audit(
        read_bodies(spark, snapshot, "pet_docs"),
        read_bodies(spark, snapshot, "nutrition_docs"),
    )


def pet_field_census(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile the fields and types of pet records to detect schema drift in the JSON feed."""
    return profile_json_fields(read_bodies(spark, snapshot, "pet_docs"))


def nutrition_path_census(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile element and attribute paths to detect schema drift in the XML feed."""
    return profile_xml_paths(read_bodies(spark, snapshot, "nutrition_docs"))


def unreadable_food_values(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the XML values that the foods load stores as null because they fail numeric parsing."""
    return find_unparseable_values(read_bodies(spark, snapshot, "nutrition_docs"))


def _occurrence_aggregates() -> list[Column]:
    return [
        count("*").alias("records"),
        count_distinct("doc_id").alias("documents"),
        F.min("received_at").alias("first_seen"),
    ]
