"""Tests comparing the salted join and range-partitioned cumulative sum with a plain join and window sum."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from quayside.llm.hot_keys import salted_join, with_cumulative_offset
from quayside.scratch import materialize
from quayside.session import settings
from tests.support import collect_sorted_tuples

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def skewed(spark):
    return spark.range(9000).withColumn(
        "key", when(col("id") % 3 > 0, -1).otherwise(col("id") % 500)
    )


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = skewed(spark)
    key_counts = df.groupBy("key").agg(count("*").alias("n_rows"))
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined = materialize(salted_join(df, key_counts, "key", "id"))
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        df.join(key_counts, "key")
    )
    assert max_partition_rows(joined) < 4000


def test_cumulative_offset_spreads_hot_key_across_partitions(spark):
    df, weight = skewed(spark), col("id") % 7
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        result = materialize(
            with_cumulative_offset(df, "before", ["key"], col("id"), weight)
        )
    expected_offset = (
        F.sum(weight).over(Window.partitionBy("key").orderBy(xxhash64("id"))) - weight
    )
    assert collect_sorted_tuples(result, "id", "before") == collect_sorted_tuples(
        df.select("id", expected_offset.alias("before"))
    )
    assert max_partition_rows(result) < 4000
