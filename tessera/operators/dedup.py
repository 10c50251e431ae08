"""Grain audits and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "n_rows",
                   distinct_col: str | None = "n_distinct") -> DataFrame:
    """Each key value carried by more than one row, with its row count and,
    optionally, the number of distinct whole rows among them.

    Rows are first reduced to distinct whole rows with copy counts, which
    map-side aggregation does cheaply, so a hot key costs one row per
    distinct variant rather than one per copy.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").cast("long").alias(count_col)]
    if distinct_col:
        aggs.append(F.count(F.lit(1)).alias(distinct_col))
    return copies.groupBy(*keys).agg(*aggs).filter(F.col(count_col) > 1)


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by``.

    ``order_by`` should be a total order within a key so the survivor is
    deterministic. Spark plans the row-number filter as a group limit on
    both sides of the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def whole_row_order(df: DataFrame, exclude: list[str] = ()) -> list[Column]:
    """A total order over all columns, NULLs last, for deterministic picks."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in exclude]


# Rows that one task combines at a time, about.
ROWS_PER_TASK = 200_000


def combine_spread(rows: DataFrame, keys: list[str], *results: Column, day: str | None = None
                   ) -> DataFrame:
    """``rows.groupBy(*keys).agg(*results)`` for keys that few rows share.

    Combining such rows before they are shuffled would fill a task's memory
    with nearly all rows of its input file. So they are shuffled first, to
    tasks whose number grows with the rows. With ``day``, one of the keys, a
    task gets few days, so that a table stored by day has few files.
    """
    counts = rows.groupBy(*([day] if day else [])).count()
    total, most = counts.agg(F.sum("count"), F.max("count")).first()
    tasks, parts = (int(n or 0) // ROWS_PER_TASK + 1 for n in (total, most))
    if not day:
        return rows.repartition(tasks, *keys).groupBy(*keys).agg(*results)
    part = F.pmod(F.xxhash64(*keys), F.lit(parts))
    spread = rows.withColumn("_part", part).repartition(tasks, day, "_part")
    return spread.groupBy(*keys, "_part").agg(*results).drop("_part")
