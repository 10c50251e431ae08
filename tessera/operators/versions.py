"""Stored tables whose parts are replaced whole, one version after another.

A part holds one period: a day, a month or a year. It is written to a folder
of its own and only then recorded in the table's log, by one small file that
Spark commits at once. Readers follow the log. So a write that stops halfway
leaves the table as it was, several parts can change together, and whoever
repeats a job can tell which of its steps are finished.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.storage import read_stored, upsert

LOG = "version bigint, period string, folder string, through string"


class Part(NamedTuple):
    """The current version of one part: its folder, and the last period that went into it."""

    folder: str
    through: object


class VersionedTable:
    """A table at ``path`` with one part for each value of the column ``period``.

    ``period`` is a date or an int column of ``schema``. One job writes at a
    time; any number may read.
    """

    def __init__(self, spark: SparkSession, path: str, period: str, schema: str):
        self.spark, self.path, self.period = spark, path.rstrip("/"), period
        self.schema = T.StructType.fromDDL(schema)
        self._parse = dt.date.fromisoformat if self.schema[period].dataType == T.DateType() else int

    def parts(self) -> dict[object, Part]:
        """The current parts by period, in order. Reads the log alone: a few
        short rows for each period."""
        log = read_stored(self.spark, f"{self.path}/log",
                          T.StructType.fromDDL(LOG))
        if log is None:
            return {}
        rows = sorted(log.collect(), key=lambda r: r.version)
        latest = {self._parse(r.period): Part(r.folder, self._parse(r.through)) for r in rows}
        return dict(sorted(latest.items()))

    def through(self):
        """The last period that went into the table, or ``None`` while it is empty."""
        return max((part.through for part in self.parts().values()), default=None)

    def read(self, periods: list | None = None, extra: str | None = None) -> DataFrame:
        """The rows of the given periods, or of all; periods not stored have none.

        ``extra`` names further columns (as DDL) that the writer stored with the rows.
        """
        schema = T.StructType([*self.schema, *(T.StructType.fromDDL(extra) if extra else [])])
        folders = [part.folder for period, part in self.parts().items()
                   if periods is None or period in periods]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def _record(self, parts: dict[object, Part]) -> None:
        log = f"{self.path}/log"
        known = read_stored(self.spark, log)
        version = 1 if known is None else known.agg(F.max("version")).first()[0] + 1
        rows = [(version, str(period), part.folder, str(part.through)) for period, part in parts.items()]
        self.spark.createDataFrame(rows, LOG) \
            .coalesce(1).write.mode("append").parquet(log)

    def write(self, rows: DataFrame, period, through=None) -> None:
        """Replace the part of ``period`` by ``rows``. ``through`` is the last period that went into
        them, by default ``period`` itself."""
        folder = f"data/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{folder}")
        self._record({period: Part(folder, period if through is None else through)})

    def write_all(self, rows: DataFrame, through=None) -> list:
        """Replace the parts of all periods in ``rows`` together; return these periods.

        Further columns are stored with the rows. ``through`` maps a period to the last one that went in.
        """
        folder = f"data/{uuid.uuid4().hex}"
        (rows.withColumn("part", F.col(self.period)).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{self.path}/{folder}"))
        stored = self.spark.read.parquet(f"{self.path}/{folder}").select(F.col("part").cast("string"))
        names = {self._parse(r.part): f"{folder}/part={r.part}" for r in stored.distinct().collect()}
        self._record({p: Part(name, through(p) if through else p) for p, name in names.items()})
        return sorted(names)

    def merge(self, batch: DataFrame, keys: list[str], update_cols: list[str], through=None) -> DataFrame:
        """Upsert ``batch`` and return the whole table with ``action``: inserted, updated or kept.

        A key that ``batch`` holds more than once is an error, found before
        anything is written. Only the parts with keys of the batch are
        rewritten, and they change together.
        """
        repeated = batch.groupBy(*keys).count().filter("count > 1").drop("count").first()
        if repeated:
            raise ValueError(f"several updates for one key: {repeated.asDict()}")
        periods = [r[0] for r in batch.select(self.period).distinct().collect()]
        merged = upsert(self.read(periods), batch, keys, update_cols, action="action")
        written = self.write_all(merged, through) if periods else []
        rest = self.read([p for p in self.parts() if p not in written])
        kept = rest.withColumn("action", F.lit("kept"))
        return self.read(written, "action string").unionByName(kept) if written else kept
