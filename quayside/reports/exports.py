"""Reports that validate exports, diff consecutive exports and reconcile them with the readings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    posexplode,
    stack,
    struct,
    try_divide,
    when,
)

from quayside.functions.compare import (
    all_matching_conditions,
    changed_fields,
    first_matching_condition,
)
from quayside.functions.dates import parse_iso_date
from quayside.functions.numbers import parse_double
from quayside.operators.costly import compute_once
from quayside.operators.dedup import keep_first
from quayside.operators.lookup import join_lookup, with_group_aggregates
from quayside.operators.running import lead_value, with_window_columns
from quayside.operators.trailing import LOOKBACK_DAYS
from quayside.plans.corrections import latest_versions
from quayside.schemas import READINGS
from quayside.scratch import measure
from quayside.sources.readings import parse_exports, get_usable_exports
from quayside.sources.snapshot import read_snapshot


def find_constraint_violations(exports: DataFrame) -> DataFrame:
    """Return one row per record and violated full-load constraint. An export with no violations would be accepted."""
    key = ["export_id", "id"]
    duplicate_keys = (
        exports.where(col("id").isNotNull())
        .groupBy(key)
        .count()
        .where(col("count") > 1)
    )
    records = join_lookup(
        exports.select("line_id", *key, "noted_date", "temp"),
        duplicate_keys,
        key,
        "left",
    )
    is_number = parse_double("temp_text").isNotNull()
    violated_rules = all_matching_conditions(
        {
            "null_id": col("id").isNull(),
            "duplicate_id": col("count").isNotNull(),
            "bad_date": col("bad_date"),
            "non_integer_temp": col("bad_temp") & is_number,
            "bad_temp": col("bad_temp") & ~is_number,
        }
    )
    rule = col("rule")
    value = when(rule.endswith("_id"), col("id")).when(
        rule == "bad_date", col("date_text")
    )
    violations = parse_exports(records, round_temp=False).withColumn(
        "rule", explode(violated_rules)
    )
    return violations.select(
        "line_id", "rule", *key, value.otherwise(col("temp_text")).alias("bad_value")
    )


def get_records_with_age(exports: DataFrame) -> DataFrame:
    """Return records with an id and a valid date, adding ``age_days`` relative to their export's latest valid date."""
    dated = compute_once(exports, noted_date=parse_iso_date(col("noted_date"))).dropna(
        subset="noted_date"
    )
    with_max_date = with_group_aggregates(
        dated, ["export_id"], newest=F.max("noted_date")
    )
    return (
        with_max_date.where(col("id").isNotNull())
        .withColumn("age_days", datediff("newest", "noted_date"))
        .drop("newest")
    )


def find_missed_readings(
    exports: DataFrame, stored: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find readings that are not stored and fall outside the lookback window of every export containing them.

    ``age_days`` is the minimum lookback that would have included the reading.
    """
    records = get_records_with_age(
        exports.select("line_id", "export_id", "id", "room_id", "noted_date")
    )
    order_by = ["age_days", "line_id"]
    min_age_records = keep_first(
        keep_first(records, ["id", "export_id"], order_by),
        ["id"],
        order_by,
        exports=count("*"),
    )
    missed = min_age_records.where(col("age_days") > days).join(
        stored.select("id"), "id", "left_anti"
    )
    return missed.select(
        "id", "export_id", "room_id", "noted_date", "age_days", "exports"
    )


def compute_lookback_coverage(exports: DataFrame, max_days: int = 14) -> DataFrame:
    """Count the records processed and the ids covered or missed for each lookback from 0 to ``max_days`` days."""
    age = col("age_days")
    lookbacks = range(max_days + 1)
    counts_per_id = (
        get_records_with_age(exports.select("export_id", "id", "noted_date"))
        .groupBy("id")
        .agg(*(count_if(age <= days).alias(f"within_{days}") for days in lookbacks))
    )

    def build_metrics(days: int) -> Column:
        record_count = col(f"within_{days}")
        return struct(
            lit(days).alias("lookback_days"),
            coalesce(F.sum(record_count), lit(0)).alias("offered"),
            count_if(record_count > 0).alias("caught"),
            count_if(record_count == 0).alias("missed"),
        )

    metrics = counts_per_id.agg(
        array(*map(build_metrics, lookbacks)).alias("rows")
    ).select(inline("rows"))
    return metrics.withColumn(
        "coverage", try_divide("caught", col("caught") + col("missed"))
    )


def find_unapplied_corrections(exports: DataFrame, stored: DataFrame) -> DataFrame:
    """Find stored readings that differ from their latest exported version, and list the changed columns."""
    old, new = col("old"), col("new")
    return (
        _join_latest_with_stored(exports, stored, "inner")
        .where(old != new)
        .select(
            "id",
            "export_id",
            changed_fields(old, new, READINGS.values).alias("changed_columns"),
            old["noted_date"].alias("stored_date"),
            new["noted_date"].alias("source_date"),
            old["temp"].alias("stored_temp"),
            new["temp"].alias("source_temp"),
        )
    )


def reconcile_by_day(exports: DataFrame, stored: DataFrame) -> DataFrame:
    """Count, per date, the latest exported readings by match status and the stored readings absent from all exports."""
    old, new = col("old"), col("new")
    status_conditions = {
        "missing": old.isNull(),
        "misdated": ~old["noted_date"].eqNullSafe(new["noted_date"]),
        "differing": ~old["temp"].eqNullSafe(new["temp"]),
        "matching": lit(True),
    }
    # Count each reading under both its exported date and its stored date, since the two may differ.
    stacked = _join_latest_with_stored(exports, stored, "full").select(
        stack(
            lit(2),
            *(new["noted_date"], first_matching_condition(status_conditions)),
            *(old["noted_date"], when(new.isNull(), "extra").otherwise("exported")),
        ).alias("noted_date", "verdict")
    )
    status = col("verdict")
    return (
        stacked.where(col("noted_date").isNotNull())
        .groupBy("noted_date")
        .agg(
            count_if(status.isin(*status_conditions)).alias("source_rows"),
            count_if(~status.isin(*status_conditions)).alias("stored_rows"),
            *(
                count_if(status == name).alias(name)
                for name in (*reversed(status_conditions), "extra")
            ),
        )
    )


def diff_consecutive_exports(exports: DataFrame) -> DataFrame:
    """Return the readings that each export adds, changes or removes relative to the previous export."""
    export_ids, size, _ = measure(exports.select("export_id").distinct())
    successors = with_window_columns(
        export_ids, [], ["export_id"], size, successor=lead_value(col("export_id"))
    )
    version = struct("line_id", struct("noted_date", "temp").alias("reading")).alias(
        "version"
    )
    records = join_lookup(
        get_usable_exports(exports).select("export_id", "id", version),
        successors,
        ["export_id"],
    )
    # Emit each record as the new version for its export and the old version for the next, so pairing takes one shuffle.
    exploded = records.select(
        "id",
        "version",
        posexplode(array("successor", "export_id")).alias("is_new", "export_id"),
    ).where(col("export_id").isNotNull())
    paired = exploded.groupBy("export_id", "id").agg(
        F.min(when(col("is_new") == 0, col("version")))["reading"].alias("old"),
        F.min(when(col("is_new") == 1, col("version")))["reading"].alias("new"),
    )
    old, new = col("old"), col("new")
    return paired.where(~old.eqNullSafe(new)).select(
        "export_id",
        "id",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        old["noted_date"].alias("old_date"),
        new["noted_date"].alias("new_date"),
        old["temp"].alias("old_temp"),
        new["temp"].alias("new_temp"),
    )


def export_constraint_violations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the export records that would fail a full load and the constraints they violate."""
    return find_constraint_violations(read_snapshot(spark, snapshot, "export_rows"))


def missed_late_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report late-arriving readings that no incremental load picks up."""
    return find_missed_readings(*_read_exports_and_stored(spark, snapshot))


def lookback_coverage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the record volume and coverage for lookbacks of 0 to 14 days, to help size the incremental window."""
    return compute_lookback_coverage(read_snapshot(spark, snapshot, "export_rows"))


def ignored_corrections(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report stored readings that were later corrected at the source, which incremental loads do not update."""
    return find_unapplied_corrections(*_read_exports_and_stored(spark, snapshot))


def reconcile_readings_by_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report daily counts of matches and mismatches between the readings table and the exports."""
    return reconcile_by_day(*_read_exports_and_stored(spark, snapshot))


def diff_exports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the readings added, changed or removed between consecutive exports."""
    return diff_consecutive_exports(read_snapshot(spark, snapshot, "export_rows"))


def _read_exports_and_stored(
    spark: SparkSession, snapshot: str
) -> tuple[DataFrame, DataFrame]:
    return read_snapshot(spark, snapshot, "export_rows"), read_snapshot(
        spark, snapshot, "stored_readings"
    )


def _join_latest_with_stored(
    exports: DataFrame, stored: DataFrame, how: str
) -> DataFrame:
    values = struct(*READINGS.values)
    source = latest_versions(exports).select("id", "export_id", values.alias("new"))
    return source.join(stored.select("id", values.alias("old")), "id", how)
