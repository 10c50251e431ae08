"""Cumulative dimensions: one row per entity per period holding its whole
history.

A dimension is defined by per-period facts (one row per entity and period
with activity) and a rule per output column. :func:`cumulate_step`
advances a stored snapshot by one period. In closed form, equal to
repeating the step, :func:`cumulate_backfill` gives every snapshot at once
and :func:`cumulate_at` a single one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.storage import (earliest_period, latest_period, read_partition,
                                       read_stored, write_partition)


@dataclass(frozen=True)
class Rule:
    """How one snapshot column follows from the previous snapshot and the
    period's facts.

    kind is one of:
      ``latest``  the newest non-NULL value of ``source``;
      ``append``  the history array with ``source`` (an array) appended;
      ``carry``   ``source`` when the entity has the period, else carried;
      ``active``  whether the entity has the period;
      ``since``   periods since the entity last had a period (0 if it has).
    """

    kind: str
    source: str | None = None


def cumulate_step(prev: DataFrame | None, current: DataFrame, keys: list[str],
                  period_col: str, period: int, rules: dict[str, Rule],
                  schema: T.StructType) -> DataFrame:
    """Advance a snapshot by one period with one full outer join on ``keys``.

    ``current`` holds the period's facts, one row per entity with activity.
    Entities first seen this period are added; the others stay forever.
    """
    cur = current.withColumn("_present", F.lit(True)).alias("c")
    if prev is None:
        prev = current.sparkSession.createDataFrame([], schema)
    joined = prev.alias("p").join(cur, keys, "full")
    present = F.coalesce(F.col("c._present"), F.lit(False))

    def build(name: str, rule: Rule) -> Column:
        p = F.col(f"p.{name}")
        if rule.kind == "latest":
            return F.coalesce(F.col(f"c.{rule.source}"), p)
        if rule.kind == "append":
            empty = F.array().cast(schema[name].dataType)
            return F.concat(F.coalesce(p, empty), F.coalesce(F.col(f"c.{rule.source}"), empty))
        if rule.kind == "carry":
            return F.when(present, F.col(f"c.{rule.source}")).otherwise(p)
        if rule.kind == "active":
            return present
        if rule.kind == "since":
            return F.when(present, F.lit(0)).otherwise(p + 1)
        raise ValueError(f"unknown rule {rule.kind}")

    cols = [build(n, r).cast(schema[n].dataType).alias(n) for n, r in rules.items()]
    return joined.select(*keys, *cols, F.lit(period).cast("int").alias(period_col))


def cumulate_backfill(facts: DataFrame, keys: list[str], fact_period: str, period_col: str,
                      through: int, rules: dict[str, Rule]) -> DataFrame:
    """Every snapshot from each entity's first period through ``through``.

    One window over the entity's own periods computes the running values;
    each fact row then covers the periods up to the entity's next fact
    period. Partitioned once on the entity key, so the window, the
    coverage and any later per-entity step share one shuffle.
    """
    f = facts.filter(F.col(fact_period) <= through)
    w = Window.partitionBy(*keys).orderBy(fact_period)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {}
    for name, rule in rules.items():
        if rule.kind == "latest":
            cols[name] = F.last(rule.source, ignorenulls=True).over(running)
        elif rule.kind == "append":
            cols[name] = F.flatten(F.collect_list(rule.source).over(running))
        elif rule.kind == "carry":
            cols[name] = F.col(rule.source)
    stop = F.coalesce(F.lead(fact_period).over(w) - 1, F.lit(through))
    runs = f.select(*keys, F.col(fact_period).alias("_fact_period"),
                    *[c.alias(n) for n, c in cols.items()], stop.alias("_stop"))
    spans = runs.select(*keys, "_fact_period", *cols,
                        F.explode(F.sequence("_fact_period", "_stop")).alias(period_col))
    out = []
    for name, rule in rules.items():
        if rule.kind == "active":
            out.append((F.col(period_col) == F.col("_fact_period")).alias(name))
        elif rule.kind == "since":
            out.append((F.col(period_col) - F.col("_fact_period")).cast("int").alias(name))
        else:
            out.append(F.col(name))
    return spans.select(*keys, *out, F.col(period_col).cast("int"))


def cumulate_at(facts: DataFrame, keys: list[str], fact_period: str, period_col: str,
                period: int, rules: dict[str, Rule]) -> DataFrame:
    """The one snapshot of ``period``, without those before it.

    Every column comes from one aggregation over the entity's facts, so the
    cost is that of the facts, however many periods they span.
    """
    at = F.col(fact_period)
    aggs = {}
    for name, rule in rules.items():
        if rule.kind == "latest":
            aggs[name] = F.max_by(rule.source, F.when(F.col(rule.source).isNotNull(), at))
        elif rule.kind == "append":
            parts = F.array_sort(F.collect_list(F.struct(at.alias("at"), F.col(rule.source).alias("part"))),
                                 lambda a, b: a["at"] - b["at"])
            aggs[name] = F.flatten(parts["part"])
        elif rule.kind == "carry":
            aggs[name] = F.max_by(rule.source, at)
        elif rule.kind == "active":
            aggs[name] = F.max(at) == period
        elif rule.kind == "since":
            aggs[name] = (period - F.max(at)).cast("int")
        else:
            raise ValueError(f"unknown rule {rule.kind}")
    return (facts.filter(at <= period).groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
            .withColumn(period_col, F.lit(period).cast("int")))


def stage_facts(facts: DataFrame, path: str, fact_period: str) -> None:
    """Store per-period facts partitioned by period, so each step of a
    load reads only its own period."""
    facts.write.mode("overwrite").partitionBy(fact_period).parquet(path)


def stage_and_load(facts: DataFrame, location: str, keys: list[str], fact_period: str, period_col: str,
                   through: int, rules: dict[str, Rule], schema: T.StructType) -> DataFrame:
    """Load the dimension at ``location`` through a period and return all its snapshots.

    Only facts of periods after the latest stored one are staged.
    """
    spark, staged, table = facts.sparkSession, f"{location}/facts", f"{location}/table"
    last = latest_period(spark, table, period_col, int)
    if last is None or last < through:
        new = facts if last is None else facts.filter(F.col(fact_period) > last)
        stage_facts(new, staged, fact_period)
        load_cumulative(spark, staged, table, keys, fact_period, period_col, through, rules, schema,
                        facts_schema=facts.schema)
    full = T.StructType([*schema, T.StructField(period_col, T.IntegerType())])
    stored = read_stored(spark, table, full)
    return spark.createDataFrame([], full) if stored is None else stored


def load_cumulative(spark: SparkSession, staged_path: str, table_path: str, keys: list[str],
                    fact_period: str, period_col: str, through: int,
                    rules: dict[str, Rule], schema: T.StructType,
                    first: int | None = None, facts_schema: T.StructType | None = None) -> list[int]:
    """Store one snapshot per period, one period per step, up to ``through``.

    Resumes after the latest stored period; an empty table starts at
    ``first`` or the earliest staged period. Each step reads only the
    previous snapshot and the period's staged facts, and replaces only its
    own period. ``schema`` is the snapshot schema without ``period_col``;
    ``facts_schema`` that of the facts, by default as staged.
    """
    last = latest_period(spark, table_path, period_col, int)
    if last is None:
        if first is None:
            first = earliest_period(spark, staged_path, fact_period, int)
        period = first
    else:
        period = last + 1
    facts_schema = facts_schema or spark.read.parquet(staged_path).schema
    facts_schema = T.StructType([f for f in facts_schema.fields if f.name != fact_period])
    loaded = []
    while period is not None and period <= through:
        prev = read_partition(spark, table_path, {period_col: period - 1}, schema)
        if prev is not None:
            prev = prev.drop(period_col)
        current = read_partition(spark, staged_path, {fact_period: period}, facts_schema)
        if current is None:
            current = spark.createDataFrame([], facts_schema)
        current = current.drop(fact_period)
        step = cumulate_step(prev, current, keys, period_col, period, rules, schema)
        write_partition(step, table_path, {period_col: period})
        loaded.append(period)
        period += 1
    return loaded
