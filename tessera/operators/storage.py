"""Stored tables: period partitions, upserts and reads of the latest period.

Tables are Parquet folders partitioned by their period column. Writing a
period uses dynamic partition overwrite, so a rerun replaces exactly that
period and leaves every other one alone. Jobs keep their tables under the
shared folder the session names in ``spark.checkpoint.dir``; that folder is
visible to every executor, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    It is ``spark.checkpoint.dir`` when the session sets it, else the
    session's warehouse folder, which Spark itself uses for tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for table ``name`` under the storage root."""
    return f"{storage_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None
                ) -> DataFrame | None:
    """Read a stored table, or ``None`` when nothing is stored at ``path``."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _parse_partition(raw: str, kind: type):
    value = unquote(raw)
    if kind is dt.date:
        return dt.date.fromisoformat(value)
    return kind(value)


def stored_periods(spark: SparkSession, path: str, period_col: str, kind: type = int
                   ) -> list:
    """Sorted distinct values of the partition column ``period_col``.

    Read from the file listing alone: no data file is opened, so the cost
    is one listing of the table folder however large the table is.
    """
    stored = read_stored(spark, path)
    if stored is None:
        return []
    pattern = re.compile(rf"/{re.escape(period_col)}=([^/]+)/")
    values = {
        _parse_partition(m.group(1), kind)
        for f in stored.inputFiles()
        if (m := pattern.search(f))
    }
    return sorted(values)


def latest_period(spark: SparkSession, path: str, period_col: str, kind: type = int):
    """The greatest stored period, or ``None`` for an empty table."""
    periods = stored_periods(spark, path, period_col, kind)
    return periods[-1] if periods else None


def earliest_period(spark: SparkSession, path: str, period_col: str, kind: type = int):
    """The smallest stored period, or ``None`` for an empty table."""
    periods = stored_periods(spark, path, period_col, kind)
    return periods[0] if periods else None


def append_snapshot(df: DataFrame, path: str, period_col: str | list[str]) -> None:
    """Store the periods present in ``df``, replacing only those periods.

    ``df`` must already carry ``period_col``. Other stored periods are not
    touched, so rerunning one period is idempotent.
    """
    cols = [period_col] if isinstance(period_col, str) else list(period_col)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols)
       .parquet(path))


def partition_path(table: str, parts: dict) -> str:
    """The folder of one partition, such as ``<table>/date=2023-02-28``."""
    return "/".join([table.rstrip("/")] + [f"{k}={v}" for k, v in parts.items()])


def read_partition(spark: SparkSession, table: str, parts: dict,
                   schema: T.StructType | None = None) -> DataFrame | None:
    """Read one partition straight from its folder, partition columns
    included, or ``None`` when it is not stored.

    Only that folder is listed, so the cost of a read does not grow with
    the number of stored periods. With ``schema`` (data columns only) no
    file footer is read either.
    """
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(partition_path(table, parts))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    for k, v in parts.items():
        if k not in df.columns:
            df = df.withColumn(k, F.lit(v))
    return df


def write_partition(df: DataFrame, table: str, parts: dict) -> None:
    """Replace one partition by writing straight into its folder.

    Other partitions are not touched, so rewriting a period is idempotent.
    The partition columns live in the folder names, not in the files.
    """
    df.drop(*parts).write.mode("overwrite").parquet(partition_path(table, parts))


def all_present(cols: list[str]) -> Column:
    """True when none of ``cols`` is NULL; a filter Parquet scans accept."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def snapshot_at(spark: SparkSession, path: str, period_col: str, period=None,
                where: Column | None = None, kind: type = int) -> DataFrame:
    """All rows of one stored period; the latest period by default.

    The period filter is on the partition column, so only that period's
    files are read.
    """
    if period is None:
        period = latest_period(spark, path, period_col, kind)
        if period is None:
            raise ValueError(f"no period stored at {path}")
    df = spark.read.parquet(path).filter(F.col(period_col) == F.lit(period))
    return df.filter(where) if where is not None else df


def period_range(df: DataFrame, col: str | Column) -> DataFrame:
    """One row: the earliest and latest value of ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.min(c).alias("first_period"), F.max(c).alias("last_period"))


def upsert(target: DataFrame | None, updates: DataFrame, keys: list[str],
           update_cols: list[str], action: str | None = None) -> DataFrame:
    """Insert new keys; replace ``update_cols`` on existing keys; keep the rest.

    ``updates`` must hold at most one row per key; the job fails on a repeated
    one. Written as one full outer join on ``keys``, so both sides shuffle
    once on the key. With ``action``, a column of that name tells whether a
    row was inserted, updated or kept.
    """
    rest = [c for c in updates.columns if c not in keys]
    repeated = F.raise_error(F.lit(f"several updates for one key ({', '.join(keys)})"))
    u = updates.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in rest],
        F.when(F.count(F.lit(1)) > 1, repeated).otherwise(F.lit(True)).alias("_in_update"))
    if target is None:
        done = [F.lit("inserted").alias(action)] if action else []
        return u.filter("_in_update").select(*updates.columns, *done)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    joined = t.join(u.alias("u"), keys, "full")
    other = [c for c in target.columns if c not in keys and c not in update_cols]
    done = (F.when(F.col("_in_update") & F.col("_in_target"), "updated")
            .when(F.col("_in_update"), "inserted").otherwise("kept"))
    return joined.select(
        *keys,
        *[F.when(F.col("_in_update"), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
          for c in update_cols],
        *[F.col(f"t.{c}") for c in other],
        *([done.alias(action)] if action else []),
    ).select(*target.columns, *([action] if action else []))
