"""Flattening XML nutrition documents: their ``food`` records and their ``daily-values`` header."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    size,
    try_validate_utf8,
    when,
)

from quayside.functions.compare import first_matching_condition
from quayside.functions.numbers import to_double, to_int
from quayside.functions.text import strip, strip_or_default
from quayside.functions.xml_values import RecordSelector, extract_records
from quayside.operators.costly import compute_once
from quayside.schemas import DAILY_VALUES, FOODS, NUTRIENTS, TableSpec
from quayside.scratch import materialize

_NUTRIENT_TAGS = {nutrient: nutrient.replace("_", "-") for nutrient in NUTRIENTS}

# XML path of each column, relative to a food element and to the header section respectively.
FOOD_PATHS = {
    "name": "name",
    "mfr": "mfr",
    "serving_value": "serving",
    "serving_units": "serving/@units",
    "calories_total": "calories/@total",
    "calories_fat": "calories/@fat",
    **_NUTRIENT_TAGS,
    "vitamin_a": "vitamins/a",
    "vitamin_c": "vitamins/c",
    "mineral_ca": "minerals/ca",
    "mineral_fe": "minerals/fe",
}
DAILY_VALUE_PATHS = {
    **{f"{nutrient}_value": tag for nutrient, tag in _NUTRIENT_TAGS.items()},
    **{
        f"{nutrient}_units": f"{tag}/@units" for nutrient, tag in _NUTRIENT_TAGS.items()
    },
}
_FOOD_SELECTION = RecordSelector(".//food", FOOD_PATHS)
_HEADER_SELECTION = RecordSelector("daily-values", DAILY_VALUE_PATHS)

# Text parser for each column type.
VALUE_PARSERS = {"string": strip, "int": to_int, "double": to_double}


def read_food_documents(
    documents: DataFrame, paths: Mapping[str, str] = FOOD_PATHS
) -> DataFrame:
    """Replace each ``body`` with untyped ``records`` (one per food, at any depth), a ``status`` and a ``detail``.

    The status is ``missing``, ``bad_encoding``, ``malformed`` (``detail`` gives the location), ``empty`` or ``ok``.
    """
    return _with_status(
        _parse_xml(documents, foods=_FOOD_SELECTION._replace(field_paths=paths)),
        "foods",
    )


def read_header_documents(documents: DataFrame) -> DataFrame:
    """Like ``read_food_documents``, with one record per ``daily-values`` section directly below the root."""
    return _with_status(_parse_xml(documents, headers=_HEADER_SELECTION), "headers")


def read_foods_and_headers(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``read_food_documents`` and ``read_header_documents`` from one materialized parse."""
    parsed_df = materialize(
        _parse_xml(documents, foods=_FOOD_SELECTION, headers=_HEADER_SELECTION)
    )
    return _with_status(parsed_df, "foods"), _with_status(parsed_df, "headers")


def explode_food_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one typed row per food, with a 1-based ``pos`` in start-tag order."""
    foods = parsed_df.select(
        "doc_id", "received_at", posexplode("records").alias("at", "record")
    )
    return foods.select(
        "doc_id", (col("at") + 1).alias("pos"), *_typed(FOODS), "received_at"
    )


def extract_header_records(parsed_df: DataFrame) -> DataFrame:
    """Return the first header of each parsed document as a typed row, skipping documents without one."""
    headers = parsed_df.where(col("status") == "ok").withColumn(
        "record", get("records", 0)
    )
    return headers.select("doc_id", *_typed(DAILY_VALUES), "received_at")


def _parse_xml(documents: DataFrame, **selectors: RecordSelector) -> DataFrame:
    records = extract_records(try_validate_utf8("body"), **selectors)
    return compute_once(
        documents, _xml=records, _undecodable=~is_valid_utf8("body")
    ).drop("body")


def _with_status(parsed_df: DataFrame, selector_name: str) -> DataFrame:
    error = col("_xml.error")
    records = col("_xml")[selector_name]
    error_conditions = {
        "bad_encoding": col("_undecodable"),
        "malformed": error.isNotNull(),
        "missing": records.isNull(),
    }
    status = first_matching_condition(
        {**error_conditions, "ok": size(records) > 0, "empty": lit(True)}
    )
    detail = when(col("_undecodable"), "not valid UTF-8").otherwise(error)
    return parsed_df.withColumns(
        {"records": records, "status": status, "detail": detail}
    ).drop("_xml", "_undecodable")


def _typed(spec: TableSpec) -> list[Column]:
    return [
        (strip_or_default if name in spec.key else VALUE_PARSERS[sql_type])(
            f"record.{name}"
        ).alias(name)
        for name, sql_type in spec.source_columns.items()
    ]
