"""Type-2 slowly changing dimensions over periodic snapshots.

A version is a maximal run of consecutive snapshot periods of one entity
in which every tracked column stays equal, NULL equal to NULL. Bounds are
integers and both inclusive; the open version ends at the as-of period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(cols: list[str], left: str | None = None, right: str | None = None,
          lagged: dict[str, Column] | None = None) -> Column:
    cond = F.lit(True)
    for c in cols:
        a = F.col(f"{left}.{c}") if left else F.col(c)
        b = lagged[c] if lagged else F.col(f"{right}.{c}")
        cond = cond & a.eqNullSafe(b)
    return cond


def scd2_streaks(df: DataFrame, keys: list[str], period: str, tracked: list[str]) -> DataFrame:
    """Flag rows whose tracked values differ from the entity's previous
    period and number the runs from 0. A gap in periods also starts a new
    run; an entity's first row is not a change."""
    w = Window.partitionBy(*keys).orderBy(period)
    lagged = {c: F.lag(c).over(w) for c in tracked}
    prev_period = F.lag(period).over(w)
    changed = (prev_period.isNotNull()
               & (~_same(tracked, lagged=lagged) | (F.col(period) != prev_period + 1)))
    out = df.withColumn("changed", F.coalesce(changed, F.lit(False)))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("streak", F.sum(F.col("changed").cast("int")).over(running).cast("int"))


def scd2_backfill(df: DataFrame, keys: list[str], period: str, tracked: list[str],
                  as_of: int, carry: list[str] = (), start_col: str = "start_date",
                  end_col: str = "end_date", as_of_col: str = "current_year") -> DataFrame:
    """Collapse snapshots up to ``as_of`` into versions stamped ``as_of``.

    ``carry`` columns take their value in the version's last period. The
    streak window and the collapse share the partitioning on ``keys``.
    """
    s = scd2_streaks(df.filter(F.col(period) <= as_of), keys, period, tracked)
    g = s.groupBy(*keys, "streak").agg(
        *[F.first(c).alias(c) for c in tracked],
        *[F.max_by(c, period).alias(c) for c in carry],
        F.min(period).alias(start_col), F.max(period).alias(end_col))
    return g.select(*keys, *carry, *tracked, F.col(start_col).cast("int"),
                    F.col(end_col).cast("int"), F.lit(as_of).cast("int").alias(as_of_col))


def scd2_incremental(history: DataFrame, snapshot: DataFrame, keys: list[str],
                     tracked: list[str], as_of: int, carry: list[str] = (),
                     start_col: str = "start_date", end_col: str = "end_date",
                     as_of_col: str = "current_year") -> DataFrame:
    """Advance a history stored as of ``as_of - 1`` to ``as_of``.

    Closed versions pass through. Open versions meet the new snapshot in
    one full outer join: unchanged ones extend (carried columns take the
    new values), changed ones stay closed and a ``[as_of, as_of]`` version
    opens, entities new in the snapshot open one, and open versions of
    entities absent from the snapshot are kept as they are.
    """
    prev = as_of - 1
    cols = [*keys, *carry, *tracked, start_col, end_col]
    closed = history.filter(F.col(end_col) < prev).select(*cols)
    open_v = history.filter(F.col(end_col) == prev).select(*cols).alias("o")
    snap = snapshot.select(*keys, *carry, *tracked).withColumn("_seen", F.lit(True)).alias("s")
    j = open_v.join(snap, keys, "full")
    has_open = F.col(f"o.{start_col}").isNotNull()
    has_snap = F.col("s._seen").isNotNull()
    same = _same(tracked, "o", "s")

    def version(side: str, start: Column, end: Column) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in [*carry, *tracked]],
                        start.cast("int").alias(start_col), end.cast("int").alias(end_col))

    kept = version("o", F.col(f"o.{start_col}"), F.col(f"o.{end_col}"))
    extended = F.struct(*[F.col(f"s.{c}").alias(c) for c in carry],
                        *[F.col(f"o.{c}").alias(c) for c in tracked],
                        F.col(f"o.{start_col}").cast("int").alias(start_col),
                        F.lit(as_of).alias(end_col))
    opened = version("s", F.lit(as_of), F.lit(as_of))
    rows = (F.when(has_open & has_snap & same, F.array(extended))
            .when(has_open & has_snap, F.array(kept, opened))
            .when(has_snap, F.array(opened))
            .otherwise(F.array(kept)))
    advanced = j.select(*keys, F.inline(rows))
    return (closed.unionByName(advanced.select(*cols))
            .withColumn(as_of_col, F.lit(as_of).cast("int")))


def expand_versions(history: DataFrame, keys: list[str], cols: list[str],
                    start_col: str = "start_date", end_col: str = "end_date",
                    period_col: str = "year") -> DataFrame:
    """One row per entity and period covered by its versions."""
    return history.select(*keys, F.explode(F.sequence(start_col, end_col)).alias(period_col),
                          *cols)


def version_at(history: DataFrame, period: int, keys: list[str], cols: list[str],
               start_col: str = "start_date", end_col: str = "end_date") -> DataFrame:
    """The version of each entity in force at ``period``."""
    return history.filter((F.col(start_col) <= period) & (F.col(end_col) >= period)) \
        .select(*keys, *cols)


def version_transitions(history: DataFrame, keys: list[str], col: str,
                        start_col: str = "start_date") -> DataFrame:
    """Counts of consecutive versions by the earlier and later ``col``,
    with the number of distinct entities having each transition."""
    w = Window.partitionBy(*keys).orderBy(start_col)
    pairs = history.select(*keys, F.lag(col).over(w).alias("from_class"),
                           F.col(col).alias("to_class"),
                           F.lag(start_col).over(w).alias("_prev_start"))
    pairs = pairs.filter(F.col("_prev_start").isNotNull())
    return pairs.groupBy("from_class", "to_class").agg(
        F.count(F.lit(1)).alias("n_transitions"),
        F.count_distinct(*keys).alias("n_actors"))


def snapshot_changes(before: DataFrame, after: DataFrame, keys: list[str], tracked: list[str],
                     carry: list[str] = ()) -> DataFrame:
    """What differs between two snapshots of which the later one keeps every entity.

    One row per entity whose tracked or carried columns differ: ``change`` is
    new, changed (a tracked column differs) or carried (only carried ones
    do); ``old_`` and ``new_`` columns hold the values.
    """
    cols = [*tracked, *carry]
    old = before.select(*keys, *[F.col(c).alias(f"old_{c}") for c in cols], F.lit(True).alias("_known"))
    new = after.select(*keys, *[F.col(c).alias(f"new_{c}") for c in cols])

    def equal(names: list[str]) -> Column:
        cond = F.lit(True)
        for c in names:
            cond = cond & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        return cond

    change = (F.when(F.col("_known").isNull(), "new").when(~equal(tracked), "changed")
              .when(~equal(list(carry)), "carried"))
    return (new.join(old, keys, "left").withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*keys, "change", *[f"{side}_{c}" for c in cols for side in ("old", "new")]))


def scd2_apply(history: DataFrame, changes: DataFrame, keys: list[str], tracked: list[str], as_of: int,
               carry: list[str] = (), start_col: str = "start_date", end_col: str = "end_date",
               as_of_col: str = "current_year") -> DataFrame:
    """Advance a history stored as of ``as_of - 1`` by the changes of one period.

    Equal to :func:`scd2_incremental` on the whole snapshot, but only the
    entities in ``changes`` (see :func:`snapshot_changes`) meet the history.
    Open versions without a change extend.
    """
    cols = [*keys, *carry, *tracked, start_col, end_col]
    is_open = F.col(end_col) == as_of - 1
    closed = history.filter(~is_open).select(*cols)
    j = history.filter(is_open).select(*cols).join(changes, keys, "left")
    ends = F.when(F.col("change") == "changed", F.col(end_col)).otherwise(F.lit(as_of))
    taken = [F.when(F.col("change") == "carried", F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in carry]
    ongoing = j.select(*keys, *taken, *tracked, start_col, ends.cast("int").alias(end_col))
    start = F.lit(as_of).cast("int")
    opened = changes.filter(F.col("change").isin("new", "changed")).select(
        *keys, *[F.col(f"new_{c}").alias(c) for c in [*carry, *tracked]],
        start.alias(start_col), start.alias(end_col))
    return closed.unionByName(ongoing).unionByName(opened).withColumn(as_of_col, start)
