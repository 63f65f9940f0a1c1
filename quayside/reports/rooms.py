"""Time series reports per room.

Windows partitioned by room run on daily or hourly aggregates, never on individual readings, so partition size does
not depend on a room's reading volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    floor,
    grouping_id,
    lag,
    lit,
    make_dt_interval,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from quayside.functions.dates import minutes_between
from quayside.operators.running import exclusive_running_max, with_window_columns
from quayside.operators.trailing import LOOKBACK_DAYS, spread_over_windows
from quayside.plans.daily_summary import room_days
from quayside.scratch import materialize_with_metrics, measure
from quayside.sources.readings import (
    BOTH_SIDES,
    INDOOR,
    room_readings,
    get_timestamped_readings,
)
from quayside.sources.snapshot import read_snapshot

_MINUTES_PER_DAY = 24 * 60
# Indexed by grouping id: the high bit is set when the room is rolled up, the low bit when the month is.
_ROLLUP_LEVELS = ["room_month", "room", "month", "total"]


def compute_rolling_means(
    readings_df: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each room's trailing mean for every date with a non-empty window, up to the latest reading date."""
    daily_df, metrics = materialize_with_metrics(
        room_days(readings_df), newest=F.max("noted_date")
    )
    is_window_end = col("noted_date") == col("window_end")
    return (
        spread_over_windows(daily_df, "noted_date", days)
        .where(col("window_end") <= metrics["newest"])
        .groupBy("room_id", "window_end")
        .agg(
            F.max(when(is_window_end, col("sum_temp") / col("readings"))).alias(
                "day_mean"
            ),
            F.sum("readings").alias("window_readings"),
            count("*").cast("int").alias("window_days"),
            (F.sum("sum_temp") / F.sum("readings")).alias("window_mean"),
        )
        .withColumnRenamed("window_end", "noted_date")
    )


def find_hot_streaks(readings_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive dates on which a room's daily mean exceeded its overall mean."""
    room_window = Window.partitionBy("room_id")
    mean_columns = {
        "day_mean": col("sum_temp") / col("readings"),
        "usual": F.sum("sum_temp").over(room_window)
        / F.sum("readings").over(room_window),
    }
    hot_days_df = (
        room_days(readings_df)
        .withColumns(mean_columns)
        .where(col("day_mean") > col("usual"))
    )
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the group key.
    streak_key = date_sub(
        "noted_date", row_number().over(room_window.orderBy("noted_date"))
    )
    streaks_df = (
        hot_days_df.withColumn("run", streak_key)
        .groupBy("room_id", "run")
        .agg(
            F.min("noted_date").alias("start_date"),
            F.max("noted_date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.max("day_mean").alias("peak_temp"),
        )
    )
    return streaks_df.where(col("days") >= min_days).drop("run")


def compute_monthly_rollup(readings_df: DataFrame) -> DataFrame:
    """Aggregate by room and month, by room, by month and overall.

    ``level`` distinguishes subtotal rows from groups with a null room or date.
    """
    daily_df = readings_df.groupBy("room_id", "noted_date").agg(
        count("*").alias("readings"),
        count("temp").alias("measured"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.sum("temp").alias("sum_temp"),
    )
    # A cube over empty input has no grand total, so add a placeholder row with zero readings.
    placeholder_df = readings_df.sparkSession.sql(
        "SELECT 0L AS readings, 0L AS measured"
    )
    cube_input_df = daily_df.unionByName(placeholder_df, allowMissingColumns=True)
    totals_df = (
        cube_input_df.withColumn("month_start", trunc("noted_date", "month"))
        .cube("room_id", "month_start")
        .agg(
            lit(_ROLLUP_LEVELS)[grouping_id().cast("int")].alias("level"),
            F.sum("readings").alias("readings"),
            F.sum("measured").alias("measured"),
            count_distinct("noted_date").alias("days"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            try_divide(F.sum("sum_temp"), F.sum("measured")).alias("mean_temp"),
        )
    )
    filtered_df = totals_df.where((col("readings") > 0) | (col("level") == "total"))
    return filtered_df.select(
        "level", *(name for name in totals_df.columns if name != "level")
    )


def find_outages(readings_df: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between a room's consecutive readings.

    Such a gap cannot fall within a single day, so only each day's first and last timestamps are needed.
    """
    daily_bounds_df = (
        readings_df.where(col("room_id").isNotNull())
        .groupBy("room_id", "noted_date")
        .agg(F.min("noted_at").alias("next_seen"), F.max("noted_at").alias("day_end"))
    )
    last_seen = lag("day_end").over(Window.partitionBy("room_id").orderBy("noted_date"))
    return (
        daily_bounds_df.select("room_id", last_seen.alias("last_seen"), "next_seen")
        .withColumn("gap_minutes", minutes_between(col("last_seen"), col("next_seen")))
        .where(col("gap_minutes") > _MINUTES_PER_DAY)
    )


def asof_join_outdoor(
    valid_df: DataFrame, max_age_minutes: int = _MINUTES_PER_DAY
) -> DataFrame:
    """Match each indoor reading to its room's latest outdoor reading at or before it, within ``max_age_minutes``.

    This as-of join generates no candidate pairs: indoor and outdoor readings are ordered on a single timeline,
    and the latest outdoor reading is forward-filled.
    """
    is_indoor = (col("side") == INDOOR).alias("indoor")
    timeline_df, row_count, _ = measure(
        valid_df.select("line_id", "room_id", "noted_at", "temp", is_indoor)
    )
    outdoor_reading = when(~col("indoor"), struct("noted_at", "line_id", "temp"))
    filled_df = with_window_columns(
        timeline_df,
        ["room_id"],
        ["noted_at", "indoor", "line_id"],
        row_count,
        latest=exclusive_running_max(outdoor_reading),
    )
    outdoor_match = when(
        minutes_between(col("latest.noted_at"), col("noted_at")) <= max_age_minutes,
        col("latest"),
    )
    return filled_df.where("indoor").select(
        "line_id",
        "room_id",
        "noted_at",
        col("temp").alias("indoor_temp"),
        outdoor_match["line_id"].alias("outdoor_line_id"),
        outdoor_match["temp"].alias("outdoor_temp"),
        (col("temp") - outdoor_match["temp"]).alias("gap"),
    )


def resample_hourly(
    valid_df: DataFrame, max_gap_minutes: int = _MINUTES_PER_DAY
) -> DataFrame:
    """Resample each room's temperature hourly, using exact readings or interpolating gaps up to ``max_gap_minutes``.

    Only an hour's first and last points can be adjacent to an hour boundary, so the rest are dropped before the window.
    """
    points_df = valid_df.groupBy("room_id", "noted_at").agg(avg("temp").alias("temp"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    epoch_minute = minutes_between(epoch, col("noted_at"))
    point = struct(epoch_minute.alias("minute"), "temp")
    hourly_df = points_df.groupBy(
        "room_id", floor(epoch_minute / 60).alias("hour")
    ).agg(F.min(point).alias("after"), F.max(point).alias("last"))
    lagged_df = hourly_df.withColumn(
        "before", lag("last").over(Window.partitionBy("room_id").orderBy("hour"))
    )
    before = col("before")
    after = col("after")
    hour = col("hour")
    gap_minutes = after["minute"] - before["minute"]
    can_interpolate = gap_minutes <= max_gap_minutes
    is_on_hour = after["minute"] == 60 * hour
    hour_grid = when(
        can_interpolate, sequence(floor(before["minute"] / 60) + 1, hour)
    ).when(is_on_hour, array(hour))
    interpolated_temp = (
        before["temp"]
        + (after["temp"] - before["temp"])
        * (60 * hour - before["minute"])
        / gap_minutes
    )
    return lagged_df.withColumn("hour", explode(hour_grid)).select(
        "room_id",
        (epoch + make_dt_interval(hours=hour.cast("int"))).alias("hour_at"),
        F.round(when(is_on_hour, after["temp"]).otherwise(interpolated_temp), 9).alias(
            "temp"
        ),
        when(is_on_hour, 0).otherwise(gap_minutes).cast("int").alias("gap_minutes"),
    )


def resample_rooms_hourly(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resample each room's indoor temperature to the hours its readings cover, so that rooms can be compared."""
    return resample_hourly(
        room_readings(read_snapshot(spark, snapshot, "raw_readings"))
    )


def room_trailing_mean(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each room's six-day moving average, including days with no readings of their own."""
    return compute_rolling_means(read_snapshot(spark, snapshot, "stored_readings"))


def room_hot_spells(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report streaks of three or more days on which a room's daily mean exceeded its overall mean."""
    return find_hot_streaks(read_snapshot(spark, snapshot, "stored_readings"))


def temperature_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate the readings table by room and month, with subtotals and a grand total for dashboards."""
    return compute_monthly_rollup(read_snapshot(spark, snapshot, "stored_readings"))


def sensor_outages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report periods of more than 24 hours in which a room had no readings."""
    return find_outages(
        get_timestamped_readings(read_snapshot(spark, snapshot, "raw_readings"))
    )


def indoor_outdoor_gap(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the temperature difference between each indoor reading and its room's most recent outdoor reading."""
    return asof_join_outdoor(
        room_readings(read_snapshot(spark, snapshot, "raw_readings"), BOTH_SIDES)
    )
