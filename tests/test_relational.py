"""Relational queries compared with the same question answered by DuckDB."""

import pytest
from pyspark.sql import functions as F
from traction.operators import  posts
from traction.operators.common import join_skewed
from traction.plans import queries


def test_join_skewed_spreads_a_hot_key_and_loses_nothing(spark):
    """A third of the rows has one key; without a broadcast they still go to many tasks."""
    rows = spark.range(6000).select(F.col("id").alias("row"), F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, None).otherwise(F.col("id")).alias("key"))
    other = spark.range(5000).select(F.col("id").alias("key"), F.explode(F.array(F.lit("a"), F.lit("b"))).alias("value"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = join_skewed(rows, other, "key", "row")
        assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, rows.join(other, "key").collect()))
        tasks = joined.where("key = 7").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 8 and max(t["count"] for t in tasks) < 1200
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
