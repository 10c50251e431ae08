"""Combining rows whose keys hardly repeat."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import dedup


@pytest.mark.parametrize("day", [None, "day"])
def test_rows_are_spread_before_they_are_combined(spark, monkeypatch, day):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100)
    key = F.when(F.col("id") % 7 > 0, F.col("id") % 400)
    rows = spark.range(1000).select((F.col("id") % 3).alias("day"), key.alias("key"))
    keys, count = ["day", "key"], F.count(F.lit(1)).alias("n")
    found = dedup.combine_spread(rows, keys, count, day=day)
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.groupBy(*keys).agg(count).collect()))
    assert found.rdd.getNumPartitions() == 11
    # the one shuffle comes before any combining
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("REPARTITION_BY_NUM") and plan.count("Exchange") == 1
    assert dedup.combine_spread(rows.filter("false"), keys, count, day=day).count() == 0
