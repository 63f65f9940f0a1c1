"""Tests for the generic operators, covering the code paths for small data and for large, skewed data."""

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, spark_partition_id, when

from quayside.operators import lookup, running
from quayside.operators.components import with_connected_component
from quayside.operators.constraints import (
    LoadRejected,
    validate_constraints,
    count_violations,
)
from quayside.operators.costly import compute_once
from quayside.operators.dedup import keep_first, keep_last
from quayside.operators.lookup import join_lookup
from quayside.operators.merge import get_rows_to_insert, plan_upsert
from quayside.operators.quantiles import (
    compute_clamp_bounds,
    exact_quantiles,
    winsorize,
)
from quayside.operators.ranking import top_and_bottom_k, top_k
from quayside.schemas import TableSpec, to_ddl
from quayside.session import settings
from tests import by_hand
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_rows_equal,
    collect,
    get_physical_plan,
    collect_sorted_tuples,
)

ITEMS = TableSpec(
    "items",
    {"item_id": "bigint", "key": "string", "value": "int", "loaded_at": "int"},
    key=("key",),
    surrogate="item_id",
)
BATCH_SCHEMA = "at int, key string, value int, loaded_at int"
FORCE_SHUFFLE_NO_AQE_CONF = {
    **FORCE_SHUFFLE_CONF,
    "spark.sql.adaptive.enabled": "false",
}


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row["task"] for row in collect(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which two thirds of the rows have a null key."""
    return spark.range(6000).withColumn(
        "key", when(col("id") % 3 == 0, col("id") % 500)
    )


def test_window_columns_match_reference(spark, either_path):
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None, "a", "b"]
    rows = [
        {"key": rng.choice(keys), "at": i, "n": rng.randrange(99)} for i in range(200)
    ]
    value_col = col("n")
    result_df = running.with_window_columns(
        spark.createDataFrame(pa.Table.from_pylist(rng.sample(rows, len(rows)))),
        ["key"],
        ["at"],
        position=running.rows_before(),
        below=running.exclusive_running_sum(value_col),
        total=running.group_sum(value_col),
        peak=running.exclusive_running_max(value_col),
        before=running.lag_value(value_col),
        after=running.lead_value(value_col),
    )
    expected = []
    for row in rows:
        preceding = [
            other["n"] for other in rows[: row["at"]] if other["key"] == row["key"]
        ]
        following = [
            other["n"] for other in rows[row["at"] + 1 :] if other["key"] == row["key"]
        ]
        aggregates = {
            "position": len(preceding),
            "below": sum(preceding),
            "total": sum(preceding + following) + row["n"],
        }
        lag_and_lead = {
            "before": next(reversed(preceding), None),
            "after": next(iter(following), None),
        }
        expected.append(
            {**row, **aggregates, "peak": max(preceding, default=None), **lag_and_lead}
        )
    assert_rows_equal(result_df, expected)


def test_window_columns_split_skewed_group_across_partitions(spark, skewed):
    with settings(spark, FORCE_SHUFFLE_NO_AQE_CONF):
        assert (
            get_max_partition_fraction(
                running.with_window_columns(
                    skewed, ["key"], ["id"], at=running.rows_before()
                )
            )
            < 0.3
        )


def test_lookup_join_salts_skewed_key(spark, skewed):
    with settings(spark, FORCE_SHUFFLE_NO_AQE_CONF):
        joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert get_max_partition_fraction(joined_df) < 0.3
        assert Counter(
            count for (count,) in collect_sorted_tuples(joined_df, "count")
        ) == {4000: 4000, 4: 2000}


def test_detects_more_than_a_thousand_skewed_keys(spark):
    df = spark.range(1500 * 40).select((col("id") % 1500).alias("key"))
    with settings(spark, FORCE_SHUFFLE_CONF), mock.patch(
        "quayside.session.shuffle_partitions", return_value=8000
    ):
        assert lookup._find_skewed_keys(df, ["key"]).count() == 1500


def test_lookup_is_broadcast_only_when_small(spark, either_path):
    joined_df = join_lookup(
        spark.range(9), spark.range(3).withColumn("found", lit(1)), ["id"], "left"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == (either_path == "whole")
    assert collect_sorted_tuples(joined_df, "found") == [(None,)] * 6 + [(1,)] * 3


def test_exact_quantiles_of_distinct_values_match_numpy(spark, either_path):
    rng = np.random.default_rng(0)
    groups = {
        "hot": rng.standard_cauchy(700),
        "pair": np.array([1.0, 2.0]),
        None: np.array([5.0]),
    }
    rows = [
        {"key": key, "v": v}
        for key, values in groups.items()
        for v in [*values, math.nan, math.inf, None]
    ]
    quantiles = {"least": 0, "p05": 0.05, "third": 1 / 3, "most": 1}
    expected = [
        {
            "key": key,
            "count": len(values),
            **{name: float(np.quantile(values, q)) for name, q in quantiles.items()},
        }
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(
            spark.createDataFrame(pa.Table.from_pylist(rows)), "v", quantiles, ["key"]
        ),
        expected,
    )


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    assert compute_clamp_bounds(spark.range(61), "id") == (3.0, 57.0)


def test_winsorize_keeps_every_row(spark):
    df = spark.createDataFrame(
        [(10.0,), (20.0,), (22.0,), (24.0,), (24.0,), (50.0,), (None,)], "v double"
    )
    assert collect_sorted_tuples(winsorize(df, "v"), "v") == [
        (None,),
        (12.5,),
        (20.0,),
        (22.0,),
        (24.0,),
        (24.0,),
        (43.5,),
    ]


def test_top_and_bottom_k_use_same_tiebreaker(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 9)], "day int, mean int")
    ranked_df = top_and_bottom_k(df, 2, col("mean"), "day", ("hot", "cold"))
    assert collect_sorted_tuples(ranked_df, "side", "pos", "day") == [
        ("cold", 1, 1),
        ("cold", 2, 2),
        ("hot", 1, 3),
        ("hot", 2, 1),
    ]


def test_top_k_applies_limit_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_k(skewed, 5, [col("key").desc()])
    )
    pre_shuffle_plan = get_physical_plan(top_k(skewed, 5, ["id"], ["key"])).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_keep_first_and_keep_last_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(2, "a", 7), (3, "a", None), (1, "a", None)], "at int, key string, value int"
    )
    assert collect_sorted_tuples(
        keep_first(df, ["key"], ["at"], copies=F.count("*"))
    ) == [(1, "a", None, 3)]
    assert collect_sorted_tuples(keep_last(df, ["key"], ["at"])) == [(3, "a", None)]


def test_column_used_in_filter_is_computed_once(spark):
    hashed_df = compute_once(spark.range(3), digest=sha2(col("id").cast("string"), 256))
    assert get_physical_plan(hashed_df.where(col("digest") > "5")).count("sha2") == 1


def test_connected_components_of_chain_star_and_random_edges(spark, either_path):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(100), 100))) + [
        (100, leaf) for leaf in range(101, 200)
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(30)]
    actual = defaultdict(set)
    for node, label in with_connected_component(
        spark.range(270), "id", spark.createDataFrame(edges, "a long, b long")
    ).collect():
        actual[label].add(node)
    undirected_edges = set(map(frozenset, edges))
    expected = by_hand.find_connected_components(
        range(270), lambda a, b: {a, b} in undirected_edges
    )
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_constraint_violations_are_counted_by_rule(spark):
    df = spark.createDataFrame(
        [(1, "a", 0, 0), (1, "a", 0, 0), (2, None, 0, 0), (3, None, 0, 0)],
        to_ddl(ITEMS.columns),
    )
    assert collect_sorted_tuples(count_violations(df, ITEMS)) == [
        ("null key", 2),
        ("repeated item_id", 2),
        ("repeated key", 2),
    ]
    with pytest.raises(LoadRejected, match="null key in 2"):
        validate_constraints(df, ITEMS)


class TestKeyedLoads:
    @pytest.fixture
    def stored(self, spark):
        return spark.createDataFrame(
            [(1, "a", 10, 5), (2, "b", 20, 5)], to_ddl(ITEMS.columns)
        )

    @pytest.fixture
    def batch(self, spark):
        return spark.createDataFrame(
            [(1, "b", None, 6), (2, "c", 30, 6), (3, "c", 31, 6)], BATCH_SCHEMA
        )

    def test_upsert_overwrites_with_nulls_and_preserves_surrogate_keys(
        self, stored, batch
    ):
        upsert = plan_upsert(stored, batch, ITEMS, ["at"])
        assert collect_sorted_tuples(upsert.rows) == [
            (2, "b", None, 6),
            (3, "c", 31, 6),
        ]
        assert (upsert.offered, upsert.inserted, upsert.updated) == (3, 1, 1)

    def test_upsert_scans_stored_rows_once(self, spark, stored):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(record_batches):
            for record_batch in record_batches:
                rows_read.add(len(record_batch))
                yield record_batch

        batch_df = spark.createDataFrame([(1, "c", 30, 6)], BATCH_SCHEMA)
        upsert = plan_upsert(
            stored.mapInArrow(count_rows, stored.schema), batch_df, ITEMS, ["at"]
        )
        assert (collect_sorted_tuples(upsert.rows), rows_read.value) == (
            [(3, "c", 30, 6)],
            2,
        )

    def test_insert_if_absent_keeps_first_record(self, stored, batch):
        assert collect_sorted_tuples(
            get_rows_to_insert(stored, batch, ["key"], ["at"]), "key", "value"
        ) == [("c", 30)]

    def test_upsert_rejects_batch_with_null_key(self, spark, stored, batch):
        with pytest.raises(LoadRejected, match="null key"):
            plan_upsert(
                stored,
                batch.union(spark.createDataFrame([(4, None, 1, 6)], BATCH_SCHEMA)),
                ITEMS,
                ["at"],
            )

    def test_upsert_with_keep_newer_ignores_stale_records(self, spark, stored):
        batch_df = spark.createDataFrame(
            [(1, "a", 0, 4), (2, "b", 0, 5), (3, "c", 0, 1)], BATCH_SCHEMA
        )
        assert collect_sorted_tuples(
            plan_upsert(stored, batch_df, ITEMS, ["at"], keep_newer=True).rows, "key"
        ) == [("b",), ("c",)]


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.tuples(
            st.sampled_from(["a", "A", "a ", "", "b", "c"]),
            st.none() | st.integers(0, 3),
        )
    ),
    partitions=st.integers(1, 5),
)
def test_upsert_matches_sequential_reference_for_any_partitioning(
    spark, records, partitions
):
    stored_rows = [{"item_id": 7, "key": "a", "value": 9, "loaded_at": -1}]
    batch_rows = [
        {"at": i, "key": key, "value": value, "loaded_at": i}
        for i, (key, value) in enumerate(records)
    ]
    upsert = plan_upsert(
        spark.createDataFrame(stored_rows, to_ddl(ITEMS.columns)),
        spark.createDataFrame(batch_rows, BATCH_SCHEMA).repartition(partitions),
        ITEMS,
        ["at"],
    )
    changed_rows = [
        row
        for row in by_hand.upsert(ITEMS, stored_rows, batch_rows)
        if row not in stored_rows
    ]
    assert_rows_equal(collect(upsert.rows), changed_rows)
