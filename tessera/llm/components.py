"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.storage import new_location


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or no larger) neighbours of every node to its least one."""
    both = links.union(links.select("v", "u")) if larger else links
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    found = both.join(least, "u")
    if larger:
        found = found.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        found = found.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            least.select("u", F.col("least").alias("v"))
        )
    return found.filter("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its least node) for all nodes of `links` (u, v).

    Alternates two steps that link neighbours to the least node around them,
    until every node links to its component's least one. Each step is written
    to shared storage. Nodes that only link to themselves are left out.
    """
    spark, folder = links.sparkSession, new_location(links.sparkSession, "components")
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct()
    seen, step = None, 0
    while True:
        _star(_star(links, True), False).write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = links.select(F.col("v").alias("node")).distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                roots.select("node", F.col("node").alias("component"))
            )
        seen, step = state, step + 1
