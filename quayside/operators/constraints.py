"""Validate not-null and unique key constraints, which Parquet tables declare but do not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, forall, grouping, when

from quayside.schemas import TableSpec


class LoadRejected(ValueError):
    """Raised when a batch violates its table's constraints. No part of the batch is published."""


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per violated ``rule`` with the number of violating ``rows``, computed in a single scan."""
    unique_keys = [
        list(key)
        for key in (spec.key, (spec.surrogate,) if spec.surrogate else ())
        if key
    ]
    null_counts = {
        f"null {name}": count_if(col(name).isNull()) for name in spec.never_null
    }
    if not unique_keys:
        return _unpivot_violations(
            df.agg(*(count.alias(rule) for rule, count in null_counts.items()))
        )
    grouped_df = df.groupingSets(unique_keys, *sum(unique_keys, [])).agg(
        (grouping(unique_keys[0][0]) == 0).alias("_by_first_key"),
        *(count.alias(rule) for rule, count in null_counts.items()),
        F.count("*").alias("_rows"),
    )
    violation_counts = [
        F.sum(when(col("_by_first_key"), col(rule))).alias(rule) for rule in null_counts
    ]
    for key in unique_keys:
        is_duplicate = (col("_rows") > 1) & forall(
            array(*(col(name).isNotNull() for name in key)), lambda x: x
        )
        violation_counts.append(
            F.sum(when(is_duplicate, col("_rows"))).alias(f"repeated {', '.join(key)}")
        )
    return _unpivot_violations(grouped_df.agg(*violation_counts))


def validate_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``LoadRejected`` if ``df``, taken as the full table, violates any constraint in ``spec``."""
    raise_on_violations(spec, dict(count_violations(df, spec).collect()))


def raise_on_violations(
    spec: TableSpec, violation_counts: dict[str, int | None]
) -> None:
    """Raise ``LoadRejected`` if any rule has a violation count above zero."""
    violations = [
        f"{rule} in {count} row(s)"
        for rule, count in sorted(violation_counts.items())
        if count
    ]
    if violations:
        raise LoadRejected(
            f"Nothing was loaded into {spec.name}: {'; '.join(violations)}"
        )


def _unpivot_violations(counts_df: DataFrame) -> DataFrame:
    return counts_df.unpivot([], None, "rule", "rows").where(col("rows") > 0)
