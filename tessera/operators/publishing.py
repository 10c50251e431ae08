"""Publishing of tables that pass their checks.

A candidate is stored first and checked as stored. Only if it passes does a
row of the publication log make it the version that readers see; otherwise
they keep the one before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.schema import constraint_violations
from tessera.operators.storage import read_stored

LOG = "version bigint, table_name string, folder string"
REPORT = ("table_name string, n_rows bigint, n_repeated_keys bigint, n_null_keys bigint, "
          "n_bad_classes bigint, published boolean")


def published(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    """The published version of a table, or ``None`` if none has passed yet."""
    log = read_stored(spark, f"{location}/published")
    last = log and log.filter(F.col("table_name") == name).orderBy(F.desc("version")).first()
    return spark.read.parquet(f"{location}/{last.folder}") if last else None


def publish(candidates: dict[str, DataFrame], keys: dict[str, list[str]], location: str) -> DataFrame:
    """Store and check every candidate, publish those that pass, and report on all.

    A table passes if no value of its key repeats or has a NULL part and its
    class columns hold declared values or NULL. Those that pass appear together.
    """
    rows, passed, spark = [], {}, next(iter(candidates.values())).sparkSession
    for name, candidate in candidates.items():
        folder = f"{name}/{uuid.uuid4().hex}"
        candidate.write.parquet(f"{location}/{folder}")
        stored = spark.read.parquet(f"{location}/{folder}")
        kind = F.col("violation")
        found = constraint_violations(stored, keys[name], null_allowed=True).agg(
            F.count_if(kind == "duplicate"), F.sum(F.when(kind == "null_key", F.col("n_rows"))),
            F.sum(F.when(kind.startswith("enum:"), F.col("n_rows")))).first()
        counts = [n or 0 for n in found]
        rows.append((name, stored.count(), *counts, not any(counts)))
        if not any(counts):
            passed[name] = folder
    if passed:
        log = read_stored(spark, f"{location}/published")
        version = 1 if log is None else log.agg(F.max("version")).first()[0] + 1
        (spark.createDataFrame([(version, *item) for item in passed.items()], LOG)
         .coalesce(1).write.mode("append").parquet(f"{location}/published"))
    return spark.createDataFrame(rows, REPORT)
