"""Reduced facts: one row per key and month with day-indexed metric arrays.

Element ``i`` (1-based) of each array is day ``i`` of the month; idle days
hold 0. A month's arrays all run from day 1 to the last day loaded in that
month. A day is written by position, so reloading a day or loading a
skipped day late gives the same arrays as loading in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.storage import (all_present, append_snapshot, earliest_period,
                                       read_partition, read_stored, stored_periods)


def daily_metrics(events: DataFrame, keys: dict[str, Column | str], visitor: str = "user_id",
                  ts: str = "event_time", drop_null_users: bool = True) -> DataFrame:
    """Hits and exact distinct visitors per key and calendar day.

    Rows with a NULL key part are dropped; with ``drop_null_users`` so are
    anonymous rows, otherwise they count as hits but not as visitors.
    """
    cols = [(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in keys.items()]
    df = events.select(*cols, F.col(visitor).alias("_visitor"),
                       F.to_date(F.col(ts)).alias("event_date"))
    df = df.filter(all_present(list(keys)))
    if drop_null_users:
        df = df.filter(F.col("_visitor").isNotNull())
    return (df.groupBy(*keys, "event_date")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("_visitor").alias("unique_visitors")))


def day_array_step(prev: DataFrame | None, today: DataFrame, keys: list[str],
                   arrays: dict[str, str], day: dt.date, length: int,
                   month_col: str = "month", element_type: str = "bigint") -> DataFrame:
    """Write ``day`` into each key's month arrays.

    ``prev`` holds the stored rows of the day's month; ``today`` one row per
    key with a value column for each array (``arrays`` maps array column to
    value column). Every array gets ``length`` elements: element ``d`` (the
    day of month) takes today's value, 0 for keys idle today; the others
    keep their stored value or 0 where none was stored.
    """
    dom = day.day
    month = F.lit(day.replace(day=1)).cast("date")
    t = today.select(*keys, *[F.col(v).alias(f"_t_{a}") for a, v in arrays.items()])
    if prev is None:
        joined = t.select(*keys, *[F.col(f"_t_{a}") for a in arrays],
                          *[F.lit(None).cast(f"array<{element_type}>").alias(a) for a in arrays])
    else:
        joined = prev.select(*keys, *arrays).join(t, keys, "full")
    positions = F.sequence(F.lit(1), F.lit(length))

    def filled(a: str) -> Column:
        return F.transform(
            positions,
            lambda i: F.when(i == dom, F.coalesce(F.col(f"_t_{a}").cast(element_type),
                                                 F.lit(0).cast(element_type)))
            .otherwise(F.coalesce(F.try_element_at(F.col(a), i).cast(element_type),
                                  F.lit(0).cast(element_type))),
        )

    return joined.select(*keys, month.alias(month_col), *[filled(a).alias(a) for a in arrays])


def _prev_schema(staged_schema: T.StructType, keys: list[str], arrays: dict[str, str],
                 element_type: str) -> T.StructType:
    by_name = {f.name: f for f in staged_schema.fields}
    elem = {"bigint": T.LongType(), "double": T.DoubleType()}[element_type]
    return T.StructType([by_name[k] for k in keys]
                        + [T.StructField(a, T.ArrayType(elem)) for a in arrays])


def load_day_arrays(spark: SparkSession, today: DataFrame, table_path: str, keys: list[str],
                    arrays: dict[str, str], day: dt.date, month_col: str = "month",
                    slice_parts: dict | None = None, element_type: str = "bigint",
                    stored_len: int | None = None) -> int:
    """Load one day into the stored month, inserting new keys and replacing
    the arrays of existing ones. Returns the month's new array length.

    ``today`` holds the day's values per key. The month's partition is
    rewritten as a whole; other months are not touched. ``slice_parts``
    names further partition columns (such as one metric name) so that a
    load touches only its own slice of the month.
    """
    month = day.replace(day=1)
    parts = {month_col: month, **(slice_parts or {})}
    schema = _prev_schema(today.schema, keys, arrays, element_type)
    prev = read_partition(spark, table_path, parts, schema)
    if prev is not None and stored_len is None:
        stored_len = prev.agg(F.max(F.size(next(iter(arrays))))).first()[0]
    length = max(day.day, stored_len or 0)
    step = day_array_step(prev, today, keys, arrays, day, length, month_col, element_type)
    for name, value in (slice_parts or {}).items():
        step = step.withColumn(name, F.lit(value))
    # The month is read and rewritten by the same job, so the new files are
    # staged and swapped in at commit by dynamic partition overwrite.
    append_snapshot(step, table_path, list(parts))
    return length


def last_loaded_day(spark: SparkSession, table_path: str, array_col: str,
                    month_col: str = "month", slice_parts: dict | None = None
                    ) -> dt.date | None:
    """The last day loaded: the latest stored month plus its array length.

    With ``slice_parts``, months that only other slices have don't count.
    """
    for month in reversed(stored_periods(spark, table_path, month_col, dt.date)):
        rows = read_partition(spark, table_path, {month_col: month, **(slice_parts or {})})
        n = rows.agg(F.max(F.size(array_col))).first()[0] if rows is not None else None
        if n:
            return month + dt.timedelta(days=n - 1)
    return None


def load_month_arrays(spark: SparkSession, staged_path: str, table_path: str, keys: list[str],
                      arrays: dict[str, str], through: dt.date, month_col: str = "month",
                      slice_parts: dict | None = None, element_type: str = "bigint",
                      last: dt.date | None = None) -> list[dt.date]:
    """Load staged daily values one day at a time up to ``through``.

    ``staged_path`` holds (keys..., values..., event_date) partitioned by
    event date. Resumes from the day after the last loaded one, which the
    caller may name as ``last``; an empty table starts at the earliest staged
    day. Returns the days loaded.
    """
    last = last or last_loaded_day(spark, table_path, next(iter(arrays)), month_col, slice_parts)
    if last is None:
        day = earliest_period(spark, staged_path, "event_date", dt.date)
    else:
        day = last + dt.timedelta(days=1)
    staged, stored = read_stored(spark, staged_path), read_stored(spark, table_path)
    if staged is not None:
        staged_schema = T.StructType([f for f in staged.schema.fields if f.name != "event_date"])
    elif stored is not None:  # no new hits: the days to load hold zeros
        staged_schema = T.StructType([*(stored.schema[k] for k in keys),
                                      *(T.StructField(v, T.LongType()) for v in arrays.values())])
    else:
        return []
    loaded, length, month = [], None, None
    while day is not None and day <= through:
        today = read_partition(spark, staged_path, {"event_date": day}, staged_schema)
        if today is None:
            today = spark.createDataFrame([], staged_schema)
        if day.replace(day=1) != month:
            month, length = day.replace(day=1), None
        length = load_day_arrays(spark, today, table_path, keys, arrays, day, month_col,
                                 slice_parts, element_type, length)
        loaded.append(day)
        day += dt.timedelta(days=1)
    return loaded


def array_length_audit(df: DataFrame, array_col: str, by: list[str]) -> DataFrame:
    """Row count per group and array length; one length per group means
    the group's arrays are aligned."""
    return (df.groupBy(*by, F.size(array_col).cast("int").alias("array_length"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def sum_arrays(df: DataFrame, keys: list[str], arrays: dict[str, str]) -> DataFrame:
    """Element-wise sums of arrays per group; ``arrays`` maps input to output.

    The arrays of a row are exploded together, summed per group and position
    with map-side partial aggregation, and gathered back in order. All arrays
    of a group must have one length.
    """
    together = F.arrays_zip(*[F.col(src).alias(dst) for src, dst in arrays.items()])
    per_pos = (df.select(*keys, F.posexplode(together).alias("_pos", "_v"))
               .groupBy(*keys, "_pos")
               .agg(*[F.sum(F.col("_v")[dst]).alias(dst) for dst in arrays.values()]))
    ordered = F.array_sort(F.collect_list(F.struct("_pos", *arrays.values())))
    return (per_pos.groupBy(*keys).agg(ordered.alias("_e"))
            .select(*keys, *[F.col("_e")[dst].alias(dst) for dst in arrays.values()]))


def unnest_days(df: DataFrame, keys: list[str], month_col: str, array_col: str,
                date_col: str = "metric_date", value_col: str = "value") -> DataFrame:
    """One row per array element: the element's date and value, zeros kept."""
    return df.select(*keys, F.col(month_col), F.posexplode(array_col).alias("_pos", value_col)) \
        .select(*keys, F.date_add(F.col(month_col), F.col("_pos")).alias(date_col), value_col)


def monthly_rollup(df: DataFrame, keys: list[str], array_col: str) -> DataFrame:
    """Total, active days and the busiest day (earliest on ties) per row."""
    a = F.col(array_col)
    peak = F.array_max(a)
    return df.select(
        *keys,
        F.aggregate(a, F.lit(0).cast("long"), lambda acc, x: acc + x).alias("total_hits"),
        F.size(F.filter(a, lambda x: x != 0)).cast("int").alias("active_days"),
        F.array_position(a, peak).cast("int").alias("peak_day"),
        peak.cast("long").alias("peak_hits"),
    )
