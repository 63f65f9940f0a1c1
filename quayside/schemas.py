"""Schemas for the source feeds and the four staging tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

LOADED_AT = "loaded_at"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints.

    ``key`` is the business key and ``surrogate`` is a generated surrogate key; both are unique and non-nullable.
    ``required`` lists additional non-nullable columns. ``public_names`` maps internal column names to the names
    exposed to SQL users, where those are awkward to use in code.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    required: tuple[str, ...] = ()
    public_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def values(self) -> list[str]:
        """The non-key columns that a load overwrites with source values."""
        return [
            name
            for name in self.columns
            if name not in (*self.key, self.surrogate, LOADED_AT)
        ]

    @property
    def source_columns(self) -> dict[str, str]:
        """The columns that a source must supply: all except the generated ones."""
        return {name: self.columns[name] for name in (*self.key, *self.values)}

    @property
    def never_null(self) -> list[str]:
        """All non-nullable columns."""
        return [
            name
            for name in self.columns
            if name in (*self.key, self.surrogate, *self.required)
        ]

    def public_name(self, column: str) -> str:
        """Return the column's name in the published table."""
        return self.public_names.get(column, column)


# Maps sensor reading fields to their names in the CSV header and the readings table.
READING_HEADER = {
    "id": "id",
    "room_id": "room_id/id",
    "noted_date": "noted_date",
    "temp": "temp",
    "out_in": "out/in",
}
READING_TEXT = dict.fromkeys(READING_HEADER, "string")

# Label nutrients with a recommended daily amount, and micronutrients given as a percentage.
NUTRIENTS = (
    "total_fat",
    "saturated_fat",
    "cholesterol",
    "sodium",
    "carb",
    "fiber",
    "protein",
)
MICRONUTRIENTS = ("vitamin_a", "vitamin_c", "mineral_ca", "mineral_fe")

READINGS = TableSpec(
    "iot_temp",
    {**READING_TEXT, "noted_date": "date", "temp": "int"},
    key=("id",),
    public_names=READING_HEADER,
)

PETS = TableSpec(
    "pets",
    {
        "pet_id": "bigint",
        "name": "string",
        "species": "string",
        "birth_year": "int",
        "photo": "string",
        "fav_foods": "array<string>",
        LOADED_AT: "timestamp_ntz",
    },
    key=("name",),
    surrogate="pet_id",
    required=(LOADED_AT,),
)

FOODS = TableSpec(
    "nutrition_foods",
    {
        "food_id": "bigint",
        "name": "string",
        "mfr": "string",
        "serving_value": "double",
        "serving_units": "string",
        "calories_total": "int",
        "calories_fat": "int",
        **dict.fromkeys(NUTRIENTS + MICRONUTRIENTS, "double"),
        LOADED_AT: "timestamp_ntz",
    },
    key=("name", "mfr"),
    surrogate="food_id",
    required=(LOADED_AT,),
)

DAILY_VALUES = TableSpec(
    "daily_values",
    {
        "daily_value_id": "bigint",
        **{
            f"{nutrient}_{suffix}": sql_type
            for nutrient in NUTRIENTS
            for suffix, sql_type in (("value", "double"), ("units", "string"))
        },
        LOADED_AT: "timestamp_ntz",
    },
    surrogate="daily_value_id",
    required=(LOADED_AT,),
)

STAGING_TABLES = (PETS, FOODS, DAILY_VALUES, READINGS)

# Landing schemas for the feeds. The first column of each increases in arrival order.
RAW_READINGS = {"line_id": "bigint", "received_at": "timestamp_ntz", **READING_TEXT}
EXPORT_ROWS = {"line_id": "bigint", "export_id": "bigint", **READING_TEXT}
UPLOADED_FILES = {"file_id": "bigint", "received_at": "timestamp_ntz", "body": "string"}
DOCUMENTS = {"doc_id": "bigint", "received_at": "timestamp_ntz", "body": "string"}
PET_BATCHES = {
    "record_id": "bigint",
    "batch_time": "timestamp_ntz",
    **PETS.source_columns,
}
FOOD_BATCHES = {
    "record_id": "bigint",
    "batch_time": "timestamp_ntz",
    **FOODS.source_columns,
}
