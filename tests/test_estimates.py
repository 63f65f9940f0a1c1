"""Check that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from quayside.reports import estimates
from quayside.sources.duckdb_sql import WITH_RAW
from quayside.sources.readings import room_readings
from quayside.sources.snapshot import read_snapshot
from tests.support import collect, run_sql, read_table_rows, collect_sorted_tuples


def test_approx_monthly_quantiles_are_within_rank_error(spark, larger_snapshot):
    exact_sql = f"""{WITH_RAW} SELECT coalesce(strftime(noted_date, '%Y-%m'), 'all') AS period, list(temp) AS temps
        FROM kept GROUP BY ROLLUP (strftime(noted_date, '%Y-%m')) HAVING count(*) > 0"""
    temps_by_period = {
        row["period"]: row["temps"] for row in run_sql(larger_snapshot, exact_sql)
    }
    rows = collect(estimates.approx_clamp_bounds(spark, larger_snapshot))
    assert {row["period"]: row["readings"] for row in rows} == {
        period: len(temps) for period, temps in temps_by_period.items()
    }
    for row in rows:
        temps = temps_by_period[row["period"]]
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert (
                sum(temp < row[column] for temp in temps)
                <= (quantile + 0.005) * len(temps) + 1
            )
            assert (
                sum(temp <= row[column] for temp in temps)
                >= (quantile - 0.005) * len(temps) - 1
            )


def test_approx_distinct_counts_per_window_are_within_tolerance(spark, larger_snapshot):
    exact_sql = f"""{WITH_RAW} SELECT day, count(*) AS n, count(DISTINCT id) AS ids, count(DISTINCT room_id) AS rooms
        FROM (SELECT DISTINCT noted_date AS day FROM typed) JOIN typed ON noted_date BETWEEN day - 5 AND day
        GROUP BY 1 ORDER BY 1"""
    assert collect_sorted_tuples(
        estimates.approx_distinct_readings(spark, larger_snapshot)
    ) == [
        (
            row["day"],
            row["n"],
            *(
                pytest.approx(row[column], rel=0.05, abs=2)
                for column in ("ids", "rooms")
            ),
        )
        for row in run_sql(larger_snapshot, exact_sql)
    ]


def test_approx_frequent_foods_are_within_error_bounds(spark, larger_snapshot):
    food_lists = [
        row["fav_foods"] or []
        for row in read_table_rows(larger_snapshot, "pet_batches")
    ]
    counts = Counter(
        food.strip().lower()
        for foods in food_lists
        for food in foods
        if food and food.strip()
    )
    total = counts.total()
    rows = collect(estimates.approx_frequent_foods(spark, larger_snapshot))
    assert {food for food, count in counts.items() if count >= 0.005 * total} <= {
        row["food"] for row in rows
    }
    for row in rows:
        assert row["total_mentions"] == total and counts[row["food"]] >= 0.004 * total
        assert abs(row["mentions"] - counts[row["food"]]) <= 0.001 * total


def test_finds_frequent_foods_when_cardinality_exceeds_sketch_capacity(spark):
    food_expr = "CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 260 = 1 THEN 'too rare' ELSE string(id) END"
    pets_df = spark.range(10**6).selectExpr(f"array({food_expr}) AS fav_foods")
    assert collect_sorted_tuples(estimates.estimate_frequent_foods(pets_df)) == [
        ("just enough", pytest.approx(5000, abs=1000), 10**6)
    ]


def test_sample_per_room_is_capped_weighted_and_unbiased(spark, larger_snapshot):
    positions_sql = f"""{WITH_RAW} SELECT line_id, room_id, count(*) OVER (PARTITION BY room_id) AS n,
        (row_number() OVER (PARTITION BY room_id ORDER BY line_id) - 0.5) / n AS place
        FROM kept WHERE room_id IS NOT NULL"""
    rows_by_line_id = {
        row["line_id"]: row for row in run_sql(larger_snapshot, positions_sql)
    }
    room_counts = {row["room_id"]: row["n"] for row in rows_by_line_id.values()}
    sample = collect(estimates.sample_readings_per_room(spark, larger_snapshot))
    assert Counter(row["room_id"] for row in sample) == {
        room: min(count, 50) for room, count in room_counts.items()
    }
    assert all(
        row["weight"] == max(1, room_counts[row["room_id"]] / 50) for row in sample
    )
    assert abs(
        sum(rows_by_line_id[row["line_id"]]["place"] - 0.5 for row in sample)
    ) <= 1.5 * math.sqrt(len(sample))


def test_sample_is_independent_of_row_order(spark, odd_snapshot):
    valid_df = room_readings(read_snapshot(spark, odd_snapshot, "raw_readings"))
    shuffled_df = valid_df.repartition(5).sortWithinPartitions(col("temp").desc())
    assert collect_sorted_tuples(
        estimates.sample_per_room(valid_df, 5)
    ) == collect_sorted_tuples(estimates.sample_per_room(shuffled_df, 5))
