"""Profiling and data quality reports for the raw sensor feed and its cleaning stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    length,
    lit,
    make_date,
    max_by,
    posexplode,
    size,
    struct,
    when,
    year,
)

from quayside.functions import dates
from quayside.functions.compare import first_matching_condition
from quayside.functions.numbers import is_finite, parse_double, to_int
from quayside.functions.text import strip
from quayside.operators.costly import compute_once
from quayside.operators.dedup import keep_first
from quayside.operators.quantiles import compute_clamp_bounds
from quayside.plans.cleaning import drop_reason
from quayside.schemas import READING_HEADER, READINGS
from quayside.scratch import materialize
from quayside.sources.readings import parse_readings
from quayside.sources.snapshot import read_snapshot

# Timestamp formats used by the loggers, in the order they are tried.
TIME_FORMATS = {
    "day_first": dates.DAY_FIRST_FORMAT,
    "iso": dates.ISO_TIMESTAMP_FORMAT,
    "month_first": dates.MONTH_FIRST_FORMAT,
    "date_only": dates.DAY_FIRST_DATE_FORMAT,
}
CANDIDATE_TIME_FORMATS = (
    *TIME_FORMATS.values(),
    dates.ISO_DATE_FORMAT,
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-ddTHH:mm:ss",
    "d/M/yyyy H:mm",
    "M/d/yyyy H:mm",
    "d.M.yyyy H:mm",
)


def compute_cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Count the rows read, dropped at each cleaning stage, kept and clamped, per upload day."""
    reason = col("reason")
    flagged_df = parse_readings(raw_df).withColumn("reason", drop_reason())
    counts_df = materialize(
        flagged_df.groupBy(
            col("received_at").cast("date").alias("received_date"),
            "reason",
            when(reason.isNull(), col("temp")).alias("temp"),
        ).count()
    )
    bounds = compute_clamp_bounds(counts_df, "temp", weight="count")
    stages = {
        "rows_read": lit(True),
        "not_indoor": reason.isin("outdoor", "bad_flag"),
        "bad_date": reason == "bad_date",
        "bad_temp": reason == "bad_temp",
        "kept": reason.isNull(),
        "clamped_low": col("temp") < bounds.low,
        "clamped_high": col("temp") > bounds.high,
    }
    return counts_df.groupBy("received_date").agg(
        *(_count_where(condition).alias(name) for name, condition in stages.items())
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: missing, padded and distinct counts, top value, and matches per data type.

    Values are aggregated first, so each distinct value is parsed only once.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "count", lit(1)
    )
    # A zero-count placeholder ensures every column gets an output row, even when the input is empty.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    grouped_values = unpivoted_df.unionByName(
        placeholders_df, allowMissingColumns=True
    ).groupBy("column_name", "value")
    value = col("value")
    checks = {
        "nulls": value.isNull(),
        "blanks": strip(value) == "",
        "padded": strip(value) != value,
        "integers": to_int(value).isNotNull(),
        "numbers": is_finite(parse_double(value)),
        "times": dates.parse_timestamp(value, dates.DAY_FIRST_FORMAT).isNotNull(),
    }
    most_frequent = F.min(
        when(value.isNotNull(), struct((-col("count")).alias("rank"), value))
    )
    return (
        grouped_values.agg(F.sum("count").alias("count"))
        .groupBy("column_name")
        .agg(
            *(
                _count_where(condition).alias(name)
                for name, condition in checks.items()
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rank"]).alias("top_count"),
        )
    )


def recover_times(raw_df: DataFrame) -> DataFrame:
    """Parse each timestamp with the first matching format, adding the month-first date where it is ambiguous."""
    raw_timestamp = col("noted_date")
    parse_attempts = []
    for name, time_format in TIME_FORMATS.items():
        timestamp = dates.parse_timestamp(raw_timestamp, time_format)
        parse_attempts.append(
            when(
                timestamp.isNotNull(),
                struct(lit(name).alias("layout"), timestamp.alias("time")),
            )
        )
    parsed_df = compute_once(raw_df, read=coalesce(*parse_attempts))
    time_format = col("read.layout")
    timestamp = col("read.time")
    day = dayofmonth(timestamp)
    month = F.month(timestamp)
    is_ambiguous = (time_format == "day_first") & (day <= 12) & (day != month)
    failure_reason = first_matching_condition(
        {"missing": raw_timestamp.isNull(), "unreadable": lit(True)}
    )
    return parsed_df.select(
        "line_id",
        coalesce(time_format, failure_reason).alias("date_format"),
        timestamp.alias("noted_at"),
        when(is_ambiguous, make_date(year(timestamp), day, month)).alias(
            "swapped_date"
        ),
    )


def evaluate_time_formats(
    raw_df: DataFrame, formats: Sequence[str] = CANDIDATE_TIME_FORMATS
) -> DataFrame:
    """For each format that parses any row, return its match count, exclusive match count and timestamp range.

    Inferring the format from the first value can parse a day-first feed as month-first, which misdates days 1 to 12
    and drops the rest. Testing every format against the whole column shows which one is correct.
    """
    counts_df = raw_df.groupBy("noted_date").count()
    parsed_df = compute_once(
        counts_df,
        times=array(
            *(
                dates.parse_timestamp(col("noted_date"), time_format)
                for time_format in formats
            )
        ),
    )
    num_matching_formats = size(array_compact("times")).alias("readers")
    matches_df = parsed_df.select(
        "count", num_matching_formats, posexplode("times").alias("at", "time")
    ).dropna(subset="time")
    return matches_df.groupBy(lit(list(formats))[col("at")].alias("layout")).agg(
        F.sum("count").alias("rows_read"),
        _count_where(col("readers") == 1).alias("read_by_no_other"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )


def detect_time_format(raw_df: DataFrame) -> str:
    """Return the candidate format that parses the most rows, breaking ties by list order."""
    match_counts = dict(
        evaluate_time_formats(raw_df).select("layout", "rows_read").collect()
    )
    return max(
        CANDIDATE_TIME_FORMATS, key=lambda time_format: match_counts.get(time_format, 0)
    )


def collapse_resends(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by reading id: keep the first row, adding the last temperature and duplicate counts.

    ``copies`` counts all rows with the id, and ``versions`` counts the distinct ones.
    """
    versions_df = (
        raw_df.where(col("id").isNotNull())
        .groupBy(*READING_HEADER)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last"),
            count("*").alias("count"),
        )
    )
    deduplicated_df = keep_first(
        versions_df,
        ["id"],
        ["first_line_id"],
        last_line_id=F.max("last"),
        last_temp=max_by("temp", "last"),
        copies=F.sum("count"),
        versions=count("*"),
    )
    return deduplicated_df.select(
        "id",
        "first_line_id",
        "last_line_id",
        *READINGS.values,
        "last_temp",
        "copies",
        "versions",
    )


def cleaning_funnel(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report cleaning outcomes per upload day, so that a faulty logger is visible the same day."""
    return compute_cleaning_funnel(read_snapshot(spark, snapshot, "raw_readings"))


def profile_raw_columns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile each raw string column to help choose its data type."""
    return profile_columns(
        read_snapshot(spark, snapshot, "raw_readings"), list(READING_HEADER)
    )


def parse_mixed_dates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse each raw timestamp with the first matching format, flagging ambiguous day and month values."""
    return recover_times(read_snapshot(spark, snapshot, "raw_readings"))


def rank_date_layouts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report how well each known timestamp format matches the raw feed, to help choose one for cleaning."""
    return evaluate_time_formats(read_snapshot(spark, snapshot, "raw_readings"))


def deduplicate_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one row per reading id, showing whether its duplicates are identical or conflicting."""
    return collapse_resends(read_snapshot(spark, snapshot, "raw_readings"))


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
