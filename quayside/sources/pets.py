"""Flatten JSON pet documents of the form ``{"pets": [{"name": ...}, ...]}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    forall,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

from quayside.functions import json_values
from quayside.functions.compare import first_matching_condition
from quayside.functions.numbers import to_int
from quayside.operators.costly import compute_once

# JSON keys read from each pet; all other keys are ignored.
PET_KEYS = ("name", "species", "birthYear", "photo", "favFoods")
NO_PETS_ARRAY = "no object with a pets array"
# Nesting levels: document, pets array, pet object, favFoods array.
_JSON_PARSE_DEPTH = 4


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each body, adding its ``pets`` member and ``entries`` as tagged JSON values, plus ``shape_fault``.

    ``shape_fault`` is ``missing`` for a null body, ``bad_encoding`` for invalid UTF-8, ``malformed`` for invalid
    JSON, ``invalid`` if the root is not an object or its ``pets`` member is not an array, and otherwise null.
    """
    root = get("_parsed", 0)
    parsed_df = (
        json_values.with_parsed_json(
            documents,
            "_parsed",
            try_validate_utf8("body"),
            _JSON_PARSE_DEPTH,
            ["pets", "favFoods"],
        )
        .transform(compute_once, pets=json_values.field(root, "pets"))
        .transform(compute_once, entries=json_values.array_elements(col("pets")))
    )
    shape_error = first_matching_condition(
        {
            "missing": col("body").isNull(),
            "bad_encoding": ~is_valid_utf8("body"),
            "malformed": size("_parsed") == 0,
            "invalid": col("entries").isNull()
            & (~json_values.is_object(root) | json_values.has_key(root, "pets")),
        }
    )
    return parsed_df.withColumn("shape_fault", shape_error).drop("_parsed")


def read_pet_documents(documents: DataFrame) -> DataFrame:
    """Replace each ``body`` with typed ``records``, a ``status`` and, for invalid documents, an error ``detail``.

    The status is ``missing``, ``bad_encoding``, ``malformed``, ``invalid`` (wrong structure, or a pet without a
    name), ``empty`` or ``ok``. ``records`` is null unless ``pets`` is an array containing only objects.
    """
    entries = col("entries")
    pets = zip_with(
        entries, json_values.records(col("pets"), PET_KEYS), _build_pet_struct
    )
    typed_df = compute_once(
        parse_documents(documents),
        records=when(forall(entries, json_values.is_object), pets),
    )
    shape_error = col("shape_fault")
    records = col("records")
    has_missing_name = entries.isNotNull() & (
        records.isNull() | exists(records, lambda pet: pet["name"].isNull())
    )
    content_status = first_matching_condition(
        {"invalid": has_missing_name, "ok": size(records) > 0, "empty": lit(True)}
    )
    detail = first_matching_condition(
        {
            "not valid UTF-8": shape_error == "bad_encoding",
            "not valid JSON": shape_error == "malformed",
            NO_PETS_ARRAY: shape_error == "invalid",
            "an entry has no name": has_missing_name,
        }
    )
    validated_df = typed_df.withColumns(
        {"status": coalesce(shape_error, content_status), "detail": detail}
    )
    return validated_df.drop("body", "pets", "entries", "shape_fault")


def explode_pet_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per pet, with a 1-based ``pos`` within each document."""
    pets = parsed_df.select(
        "doc_id", "received_at", posexplode("records").alias("at", "pet")
    )
    return pets.select("doc_id", (col("at") + 1).alias("pos"), "pet.*", "received_at")


def _build_pet_struct(entry: Column, fields: Column) -> Column:
    # An omitted favFoods key means "no favourites", whereas an explicit null means "unknown".
    fav_foods_omitted = fields["favFoods"].isNull() & ~json_values.has_key(
        entry, "favFoods"
    )
    fav_foods = transform(
        json_values.array_elements(fields["favFoods"]), json_values.as_text
    )
    return struct(
        json_values.as_text(fields["name"]).alias("name"),
        json_values.as_text(fields["species"]).alias("species"),
        to_int(json_values.as_text(fields["birthYear"])).alias("birth_year"),
        json_values.as_text(fields["photo"]).alias("photo"),
        when(fav_foods_omitted, array()).otherwise(fav_foods).alias("fav_foods"),
    )
