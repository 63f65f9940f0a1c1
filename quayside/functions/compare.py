"""Column expressions that report which checks a row fails and which fields differ between two rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, when


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def all_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions, in order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def changed_fields(old: Column, new: Column, field_names: Iterable[str]) -> Column:
    """Return the names of the fields that differ between two structs. Comparison is null-safe, and NaN equals NaN."""
    return all_matching_conditions(
        {name: ~old[name].eqNullSafe(new[name]) for name in field_names}
    )
