"""Joins of values per key when one key has half of all rows."""

import pytest
from pyspark.sql import functions as F

from railcast.operators import keyed_values


@pytest.fixture()
def shuffled_joins(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_hot_and_missing_keys_are_spread_over_tasks(spark, monkeypatch, shuffled_joins):
    monkeypatch.setattr(keyed_values, "HOT_ROWS", 500)
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 4 == 1, None).otherwise(F.col("id") % 100)
    rows = spark.range(4000).select("id", key.alias("k"))
    values = spark.range(60).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    got = keyed_values.with_values(rows, values, "k", "id").withColumn("task", F.spark_partition_id()).collect()
    assert len(got) == 4000 and len({r.id for r in got}) == 4000
    assert all(r.v == (r.k * 10 if r.k is not None and r.k < 60 else None) for r in got)
    assert len({r.task for r in got if r.k == 7}) > 4
    assert len({r.task for r in got if r.k is None}) > 4
