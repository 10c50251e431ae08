"""The five stored web tables, kept up to date together.

Three hold date lists with a snapshot for each day; two hold monthly arrays
with an element for each day. A day's run reads that day's page hits only,
next to the snapshot or month it continues. Each table records the day when
it has it, so a run that stopped halfway is simply repeated, and a day that
is already there changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import activity, reduced
from tessera.operators.versions import VersionedTable
from tessera.plans import web
from tessera.sources import read_table

ONE_DAY = dt.timedelta(days=1)


@dataclass(frozen=True)
class DateLists:
    """A table of date lists: per key and snapshot date, all its active dates, newest first."""

    keys: dict[str, str]
    column: str
    #: (spark, root, hits) -> distinct keys and event_date
    active: Callable[[SparkSession, str, DataFrame], DataFrame]
    period: str = "date"

    @property
    def schema(self) -> str:
        return ", ".join([*(f"{k} {t}" for k, t in self.keys.items()),
                          f"{self.column} array<date>", "date date"])

    def backfill(self, daily: DataFrame, through: dt.date) -> DataFrame:
        """Every snapshot through a day."""
        return activity.datelist_backfill(daily, list(self.keys), self.column, through)

    def load(self, table: VersionedTable, daily: DataFrame, day: dt.date) -> None:
        """Store the snapshot of ``day`` from the one before and the day's activity."""
        parts = table.parts()
        if parts and day - ONE_DAY not in parts:
            raise ValueError(f"{table.path} has no snapshot of the day before {day}")
        before = table.read([day - ONE_DAY])
        table.write(activity.datelist_step(before, daily, list(self.keys), self.column, day), day)

    def measured(self, rows: DataFrame, day: dt.date) -> DataFrame:
        """Whether a key is active on ``day``, and on no day before."""
        dates = F.col(self.column)
        return rows.select((F.array_max(dates) == day).alias("active"), (F.array_min(dates) == day).alias("new"))


@dataclass(frozen=True)
class MonthArrays:
    """A table of monthly arrays: per key and month, an element for every day through the last loaded one."""

    keys: dict[str, str]
    arrays: dict[str, str]
    element: str
    period: str
    #: (spark, root, hits) -> keys, event_date and the day's values
    active: Callable[[SparkSession, str, DataFrame], DataFrame]
    #: Columns with one value throughout.
    fixed: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join([*(f"{k} {t}" for k, t in self.keys.items()), f"{self.period} date",
                          *(f"{c} string" for c in self.fixed),
                          *(f"{a} array<{self.element}>" for a in self.arrays)])

    def _complete(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({c: F.lit(v) for c, v in self.fixed.items()})

    def backfill(self, daily: DataFrame, through: dt.date) -> DataFrame:
        """All months through a day."""
        return self._complete(web.month_arrays(daily, list(self.keys), self.arrays, through,
                                               self.period, self.element))

    def load(self, table: VersionedTable, daily: DataFrame, day: dt.date) -> None:
        """Write ``day`` into the arrays of its month."""
        month = day.replace(day=1)
        stored = table.parts().get(month)
        last = max(day, stored.through) if stored else day
        rows = reduced.day_array_step(table.read([month]) if stored else None, daily, list(self.keys),
                                      self.arrays, day, last.day, self.period, self.element)
        table.write(self._complete(rows), month, last)

    def measured(self, rows: DataFrame, day: dt.date) -> DataFrame:
        """Whether a key is active on ``day``, and on no day of the month before."""
        hits = F.col(next(iter(self.arrays)))
        active = F.get(hits, F.lit(day.day - 1)) > 0
        earlier = F.exists(F.slice(hits, 1, day.day - 1), lambda n: n > 0)
        return rows.select(active.alias("active"), (active & ~earlier).alias("new"))


TABLES = {
    "users_cumulated": DateLists(
        {"user_id": "string"}, "dates_active",
        lambda spark, root, hits: activity.daily_active(hits, web.user_keys())),
    "user_devices_cumulated": DateLists(
        {"user_id": "string", "device_id": "string", "browser_type": "string"},
        "device_activity_datelist", web.device_active_pairs),
    "hosts_cumulated": DateLists(
        {"host": "string"}, "host_activity_datelist",
        lambda spark, root, hits: activity.daily_active(hits, web.HOST_KEYS)),
    "host_activity_reduced": MonthArrays(
        {"host": "string"}, {"hit_array": "hits", "unique_visitors": "unique_visitors"}, "bigint", "month",
        lambda spark, root, hits: reduced.daily_metrics(hits, web.HOST_KEYS), {}),
    "array_metrics": MonthArrays(
        {"user_id": "decimal(38,0)"}, {"metric_array": "hits"}, "double", "month_start",
        lambda spark, root, hits: web.user_site_hits(hits), {"metric_name": web.SITE_HITS}),
}


def stored(spark: SparkSession, location: str, name: str) -> VersionedTable:
    """The table ``name`` of those kept at ``location``."""
    kind = TABLES[name]
    return VersionedTable(spark, f"{location}/{name}", kind.period, kind.schema)


def _hits(spark: SparkSession, root: str, first: dt.date | None, last: dt.date) -> DataFrame:
    """Page hits from ``first`` through ``last``; the bounds reach the Parquet scan."""
    time = F.col("event_time")
    hits = read_table(spark, root, "web_events").filter(time < F.lit(last + ONE_DAY).cast("timestamp_ntz"))
    return hits if first is None else hits.filter(time >= F.lit(first).cast("timestamp_ntz"))


def backfill(spark: SparkSession, root: str, location: str, through: dt.date,
             names: list[str] | None = None) -> None:
    """Build the tables at ``location`` with every day through ``through``, one job for each."""
    for name in names or TABLES:
        kind = TABLES[name]
        daily = kind.active(spark, root, _hits(spark, root, None, through))
        last = None if kind.period == "date" else (lambda month: min(through, _month_end(month)))
        stored(spark, location, name).write_all(kind.backfill(daily, through), last)


def _month_end(month: dt.date) -> dt.date:
    return (month + dt.timedelta(days=31)).replace(day=1) - ONE_DAY


def advance(spark: SparkSession, root: str, location: str, name: str) -> dt.date | None:
    """Load the day after the last one into one table, without being told the date; return it.

    An empty table starts with the earliest day of page hits, and stays empty if there are none.
    """
    table = stored(spark, location, name)
    last = table.through()
    if last is None:
        day = web.event_day_range(spark, root).first().first_day
    else:
        day = last + ONE_DAY
    if day is not None:
        _load(spark, root, table, name, day)
    return day


def _load(spark: SparkSession, root: str, table: VersionedTable, name: str, day: dt.date) -> None:
    TABLES[name].load(table, TABLES[name].active(spark, root, _hits(spark, root, day, day)), day)


def refresh(spark: SparkSession, root: str, location: str, day: dt.date) -> DataFrame:
    """Bring all five tables to ``day`` and report what it changed in each.

    Tables that have the day already are left alone. n_keys counts the rows of
    the day's snapshot or month, n_active those active on the day, n_new those active on no earlier day there.
    """
    reports = []
    for name, kind in TABLES.items():
        table = stored(spark, location, name)
        last = table.through()
        if last is None or last < day:
            _load(spark, root, table, name, day)
        rows = table.read([day if kind.period == "date" else day.replace(day=1)])
        reports.append(kind.measured(rows, day).agg(
            F.lit(name).alias("table_name"), F.lit(day).cast("date").alias("load_date"),
            F.count(F.lit(1)).alias("n_keys"), F.count_if("active").alias("n_active"),
            F.count_if("new").alias("n_new")))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report


def catch_up_host_activity(spark: SparkSession, root: str, location: str, through: dt.date) -> DataFrame:
    """Bring host_activity_reduced to ``through`` with one upsert after missed days.

    The batch holds the whole arrays of every month from the last loaded day
    on. Returns the table with ``action``: inserted, updated or kept.
    """
    name = "host_activity_reduced"
    kind, table = TABLES[name], stored(spark, location, name)
    last = table.through()
    hits = _hits(spark, root, last and last.replace(day=1), through)
    batch = kind.backfill(kind.active(spark, root, hits), through)
    return table.merge(batch, [*kind.keys, kind.period], list(kind.arrays),
                       lambda month: min(through, _month_end(month)))
