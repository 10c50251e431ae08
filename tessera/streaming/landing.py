"""Exactly-once landing of micro-batches into partitioned Parquet tables.

A stream hands each micro-batch to a function together with its batch id.
After a stop, Spark replays every batch that was not committed, with the
same id and the same rows. Writing a batch into partitions keyed by its id
with dynamic overwrite makes a replay replace its own earlier output, so a
restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None) -> None:
    """Process everything the source holds now in micro-batches, then stop."""
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def land_batch(batch: DataFrame, batch_id: int, path: str, partition_col: str) -> None:
    """Store a batch's rows under (partition_col, batch_id) partitions,
    replacing any earlier output of the same batch id.

    Batches here are aggregation outputs, already hash-spread by their
    keys, so each day is written by many tasks when it is large and by
    few after adaptive coalescing when it is small."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col, "batch_id").parquet(path))


def landed(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """Landed rows, all of them or one batch's."""
    df = spark.read.parquet(path)
    return df if batch_id is None else df.filter(F.col("batch_id") == batch_id)


def touched_values(spark: SparkSession, path: str, batch_id: int, col: str) -> list:
    """Distinct values of the partition column in one landed batch; a
    partition column takes few values (days), so the list is small."""
    rows = landed(spark, path, batch_id).select(col).distinct().collect()
    return [r[0] for r in rows]


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``df``; leave the others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream's stored result, or an empty frame of ``schema`` when no
    batch has written one yet (an input folder with no files so far)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
