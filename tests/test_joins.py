"""Broadcasts happen only under the row bound."""

from __future__ import annotations

from rackline.operators.joins import checked_broadcast


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        dims = spark.range(50).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(facts.join(checked_broadcast(dims, max_rows=50), "k"))
        assert "BroadcastHashJoin" not in _plan(facts.join(checked_broadcast(dims, max_rows=49), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
