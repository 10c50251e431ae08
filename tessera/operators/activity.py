"""Activity date lists, 32-day bitmaps and daily / weekly / monthly flags.

A date list holds, per key and snapshot date, every date the key was
active, newest first and never trimmed. It is built one day at a time:
the day's snapshot is the previous snapshot with the day put first for
keys active that day. :func:`datelist_snapshot` gives the same snapshot in
closed form, straight from the active (key, date) pairs, which is what a
one-off rebuild or a downstream report uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import bitmap_string, datelist_bits, mask_any, window_mask
from tessera.operators.storage import (all_present, earliest_period, latest_period,
                                       read_partition, read_stored, write_partition)

# Flag name -> (first age, last age) in days before the snapshot date.
ACTIVITY_WINDOWS = {
    "is_daily_active": (0, 0),
    "is_weekly_active": (0, 6),
    "is_monthly_active": (0, 31),
}


def daily_active(events: DataFrame, keys: dict[str, Column | str],
                 ts: str = "event_time", day: dt.date | None = None) -> DataFrame:
    """Distinct (keys..., event_date) pairs, rows with a NULL key part dropped.

    ``keys`` maps output names to columns. With ``day``, only that calendar
    day is read; the filter on ``to_date(ts)`` reaches the Parquet scan.
    """
    cols = [(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in keys.items()]
    df = events.select(*cols, F.to_date(F.col(ts)).alias("event_date"))
    if day is not None:
        df = df.filter(F.col("event_date") == F.lit(day))
    return df.filter(all_present(list(keys))).distinct()


def datelist_step(prev: DataFrame | None, active: DataFrame, keys: list[str],
                  list_col: str, day: dt.date, date_col: str = "date") -> DataFrame:
    """One daily step of a date list.

    ``active`` holds the distinct keys active on ``day``. New keys start
    with ``[day]``, active keys get ``day`` put first, idle keys keep their
    list. Every row moves to ``day``.

    The previous snapshot and the day's keys go through one shuffle on the
    key into a hash aggregation, with partial aggregation before it, rather
    than a sort-merge join that shuffles and sorts both sides.
    """
    d = F.lit(day).cast("date")
    dates = "array<date>"
    today = active.select(*keys, F.lit(None).cast(dates).alias("_prev"),
                          F.lit(True).alias("_active"))
    rows = today
    if prev is not None:
        rows = prev.select(*keys, F.col(list_col).cast(dates).alias("_prev"),
                           F.lit(False).alias("_active")).unionByName(today)
    merged = rows.groupBy(*keys).agg(F.flatten(F.collect_list("_prev")).alias("_prev"),
                                     F.max("_active").alias("_active"))
    return merged.select(
        *keys,
        F.when(F.col("_active"), F.concat(F.array(d), F.col("_prev")))
         .otherwise(F.col("_prev")).alias(list_col),
        d.alias(date_col),
    )


def datelist_snapshot(active: DataFrame, keys: list[str], list_col: str,
                      as_of: dt.date, date_col: str = "date") -> DataFrame:
    """The date-list snapshot of ``as_of`` in closed form.

    ``active`` holds (keys..., event_date) pairs. Equal to applying
    :func:`datelist_step` every day up to ``as_of``.
    """
    return (active.filter(F.col("event_date") <= F.lit(as_of))
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set("event_date"), asc=False).alias(list_col))
            .withColumn(date_col, F.lit(as_of).cast("date")))


def datelist_backfill(active: DataFrame, keys: list[str], list_col: str, through: dt.date,
                      date_col: str = "date") -> DataFrame:
    """Every daily snapshot from each key's first active day through
    ``through`` in one job, equal to loading the days one at a time.

    Each key's active dates are gathered once (at most one per day); each
    snapshot row keeps the dates up to its own day, newest first.
    """
    per_key = (active.filter(F.col("event_date") <= F.lit(through))
               .groupBy(*keys)
               .agg(F.sort_array(F.collect_set("event_date"), asc=False).alias("_dates")))
    days = per_key.select(*keys, "_dates",
                          F.explode(F.sequence(F.array_min("_dates"),
                                               F.lit(through).cast("date"))).alias(date_col))
    return days.select(*keys, F.filter("_dates", lambda d: d <= F.col(date_col)).alias(list_col),
                       date_col)


def store_backfill(snapshots: DataFrame, table_path: str, date_col: str = "date") -> None:
    """Store backfilled snapshots, one partition per day."""
    (snapshots.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(table_path))


def stage_daily(active: DataFrame, path: str) -> None:
    """Store active (keys..., event_date) pairs partitioned by event date,
    so that each daily step reads only its own day. Rebalancing gives each
    day few files of even size and splits days that are too large for a task."""
    active.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


def _staged_schema(spark: SparkSession, staged_path: str, table_path: str, keys: list[str]
                   ) -> T.StructType:
    """The key columns, as staged or, if no day is staged, as stored; none if neither is there."""
    found = read_stored(spark, staged_path)
    if found is None:
        found = read_stored(spark, table_path)
    return T.StructType([f for f in found.schema.fields if f.name in keys] if found else [])


def _snapshot_schema(staged_schema: T.StructType, keys: list[str], list_col: str
                     ) -> T.StructType:
    by_name = {f.name: f for f in staged_schema.fields}
    return T.StructType([by_name[k] for k in keys]
                        + [T.StructField(list_col, T.ArrayType(T.DateType()))])


def load_datelists(spark: SparkSession, staged_path: str, table_path: str,
                   keys: list[str], list_col: str, through: dt.date,
                   first: dt.date | None = None, date_col: str = "date") -> list[dt.date]:
    """Store one date-list snapshot per day up to ``through``.

    Starts at ``first``; without it, at the day after the latest stored
    snapshot or, for an empty table, at the earliest staged day. Each
    step reads only the previous snapshot and that day's staged pairs; days
    without staged pairs carry the snapshot on. Returns the days loaded.
    """
    day = first
    if day is None:
        last = latest_period(spark, table_path, date_col, dt.date)
        day = (last + dt.timedelta(days=1) if last
               else earliest_period(spark, staged_path, "event_date", dt.date))
    staged_schema = _staged_schema(spark, staged_path, table_path, keys)
    loaded = []
    while day is not None and day <= through:
        load_datelist_day(spark, staged_path, table_path, keys, list_col, day, date_col,
                          staged_schema)
        loaded.append(day)
        day += dt.timedelta(days=1)
    return loaded


def load_datelist_day(spark: SparkSession, staged_path: str, table_path: str,
                      keys: list[str], list_col: str, day: dt.date,
                      date_col: str = "date", staged_schema: T.StructType | None = None
                      ) -> None:
    """Build and store the snapshot of ``day`` from the snapshot of the day
    before and the pairs staged for ``day``. Rerunning a day replaces
    only that day's snapshot. A missing snapshot of the day before is an
    error, unless no earlier day is stored."""
    if staged_schema is None:
        staged_schema = _staged_schema(spark, staged_path, table_path, keys)
    prev = read_partition(spark, table_path, {date_col: day - dt.timedelta(days=1)},
                          _snapshot_schema(staged_schema, keys, list_col))
    if prev is None:
        first = earliest_period(spark, table_path, date_col, dt.date)
        if first is not None and first < day:
            raise ValueError(f"{table_path} has no snapshot of the day before {day}")
    today = read_partition(spark, staged_path, {"event_date": day}, staged_schema)
    if today is None:
        today = spark.createDataFrame([], staged_schema)
    step = datelist_step(prev, today, keys, list_col, day, date_col)
    write_partition(step, table_path, {date_col: day})


def advance_datelist(spark: SparkSession, staged_path: str, table_path: str,
                     keys: list[str], list_col: str, date_col: str = "date") -> dt.date:
    """Load the day after the latest stored snapshot, without being told
    the date. An empty table is seeded from the earliest staged day.
    Returns the day loaded."""
    last = latest_period(spark, table_path, date_col, dt.date)
    if last is None:
        day = earliest_period(spark, staged_path, "event_date", dt.date)
    else:
        day = last + dt.timedelta(days=1)
    load_datelist_day(spark, staged_path, table_path, keys, list_col, day, date_col)
    return day


def activity_flags(snapshot: DataFrame, list_col: str, date_col: str = "date",
                   windows: dict[str, tuple[int, int]] = ACTIVITY_WINDOWS) -> DataFrame:
    """Add the 32-day ``datelist_int``, its ``bitmap`` string and one flag
    per window. Bit ``31 - age`` stands for the date ``age`` days before
    the snapshot date; older dates are ignored."""
    bits = datelist_bits(F.col(list_col), F.col(date_col))
    df = snapshot.withColumn("datelist_int", bits)
    df = df.withColumn("bitmap", bitmap_string("datelist_int"))
    for name, (lo, hi) in windows.items():
        df = df.withColumn(name, mask_any("datelist_int", window_mask(lo, hi)))
    return df


def datelist_map(snapshot: DataFrame, key: str, map_key: str, list_col: str,
                 out_col: str, date_col: str = "date") -> DataFrame:
    """One row per ``key``: a map from ``map_key`` to the distinct dates of
    all that key's lists under it, newest first. NULL map keys are dropped;
    entries are in ascending key order.

    Lists shrink to distinct dates before any is gathered, so a key with very
    many lists costs one row per date and map key.
    """
    dates = (snapshot.filter(F.col(map_key).isNotNull())
             .select(key, map_key, date_col, F.explode_outer(list_col).alias("_day"))
             .groupBy(key, map_key, "_day").agg(F.max(date_col).alias("_date")))
    per_entry = dates.groupBy(key, map_key).agg(
        F.sort_array(F.collect_list("_day"), asc=False).alias("_dates"),
        F.max("_date").alias("_date"))
    return (per_entry.groupBy(key)
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(map_key, "_dates"))))
                 .alias(out_col),
                 F.max("_date").alias(date_col)))
