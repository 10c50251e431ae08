"""Physical layout: bucketed tables and stored size by sort order."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The bucket count of the match facts. Larger tables want more buckets so
# that one bucket stays a comfortable task size.
MATCH_BUCKETS = 16


def write_tasks(spark: SparkSession, buckets: int) -> int:
    """Writer tasks for a bucketed table: the session's shuffle partition
    count rounded up to a multiple of ``buckets``, so that writing is as
    parallel as any other stage while each task still holds one bucket."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return buckets * max(1, -(-shuffle // buckets))


def store_bucketed(df: DataFrame, name: str, location: str, key: str,
                   buckets: int = MATCH_BUCKETS, dedup: bool = True) -> DataFrame:
    """Store ``df`` as a table bucketed and sorted on ``key``; return it.

    Rows are hash-partitioned on ``key`` with the hash the bucketed writer
    uses, into a multiple of ``buckets`` tasks, so each task holds exactly
    one bucket and writes one file, and exact repeats are dropped within
    that partitioning without a second shuffle. Joins and aggregations on ``key`` over such tables need
    no shuffle.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex[:10]}"
    parts = df.repartition(write_tasks(spark, buckets), key)
    if dedup:
        parts = parts.dropDuplicates()
    (parts.write.bucketBy(buckets, key).sortBy(key)
     .option("path", location).mode("error").saveAsTable(table))
    return spark.table(table)


@contextlib.contextmanager
def bucketed_joins(spark: SparkSession):
    """Let joins on (key, other...) reuse tables co-partitioned on key alone,
    and join by buckets even where Spark would broadcast a small side.

    The settings are read when a plan is made and when it runs, so actions
    that depend on it must run inside the block.
    """
    settings = {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row: total bytes of the Parquet files under ``path``.

    The binary-file source lists the files; only their length is selected,
    so no file content is read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(path))
    return files.agg(F.sum("length").cast("long").alias("bytes"))


def sort_layout_sizes(df: DataFrame, candidates: dict[str, list[str]], location: str,
                      partition_key: str, partitions: int = MATCH_BUCKETS) -> DataFrame:
    """Write ``df`` once per within-partition sort order; compare sizes.

    Every copy has the same hash partitioning on ``partition_key`` and the
    same format; only the order within each partition differs. Returns one
    row per candidate: rows written, bytes stored and the size rank (1 is
    the smallest, ties by name).
    """
    spark = df.sparkSession
    base = df.repartition(write_tasks(spark, partitions), partition_key)
    rows = []
    for name, cols in candidates.items():
        path = f"{location}/{uuid.uuid4().hex[:10]}"
        copy = base.sortWithinPartitions(*cols) if cols else base
        copy.write.parquet(path)
        label = F.lit(name).alias("sort_order")
        n = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(label, "n_rows")
        size = stored_bytes(spark, path).select(label, "bytes")
        rows.append(n.join(size, "sort_order"))
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    w = Window.orderBy("bytes", "sort_order")
    return report.select("sort_order", "n_rows", "bytes",
                         F.row_number().over(w).cast("int").alias("size_rank"))
