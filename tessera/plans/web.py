"""Web activity jobs: daily date lists, activity flags, monthly reduced
facts, data-quality checks and approximate reports over page hits.

Every hit counts on the calendar date of its ``event_time``. Ids are
unsigned 64-bit values stored as decimal(38,0) and are written as plain
decimal digits wherever a job outputs them as text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import first_of_month, id_text
from tessera.operators import activity, reduced
from tessera.operators.dedup import combine_spread
from tessera.operators.sketches import top_k_frequent
from tessera.operators.storage import (latest_period, new_location, read_partition, read_stored,
                                       snapshot_at)
from tessera.sources import read_table

# The last day the daily loads and activity snapshots run through.
SPAN_END = dt.date(2023, 2, 28)
# The first day reported by the daily active counts.
SPAN_START = dt.date(2023, 1, 1)

# Active-key definitions of the date-list tables: output name -> source.
HOST_KEYS = {"host": "host"}


def user_keys() -> dict:
    """The user key: the id written as decimal digits."""
    return {"user_id": id_text("user_id")}


def _events(spark: SparkSession, root: str, after: dt.date | None = None) -> DataFrame:
    """Page hits, or only those of the days after ``after``; the bound reaches the Parquet scan."""
    events = read_table(spark, root, "web_events")
    if after is None:
        return events
    return events.filter(F.col("event_time") >= F.lit(after + dt.timedelta(days=1)).cast("timestamp_ntz"))


def device_browsers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (device_id, browser_type) registrations with a browser type."""
    return (read_table(spark, root, "devices")
            .select("device_id", "browser_type")
            .filter(F.col("browser_type").isNotNull())
            .distinct())


def device_active_pairs(spark: SparkSession, root: str, events: DataFrame | None = None
                        ) -> DataFrame:
    """Distinct (user_id, device_id, browser_type, event_date) activity of
    ``events``, by default all.

    Events shrink to distinct (user, device, day) first, so the join to
    the devices table moves one row per device-day instead of one per hit.
    """
    daily = activity.daily_active(_events(spark, root) if events is None else events,
                                  {"user_id": "user_id", "device_id": "device_id"})
    joined = daily.join(device_browsers(spark, root), "device_id", "inner")
    return joined.select(id_text("user_id").alias("user_id"),
                         id_text("device_id").alias("device_id"),
                         "browser_type", "event_date")


# ---------------------------------------------------------------- ranges


def event_day_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last event day, rows and distinct days: the span to seed
    the daily loads with."""
    d = F.to_date("event_time")
    return _events(spark, root).agg(
        F.min(d).alias("first_day"), F.max(d).alias("last_day"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(d).alias("n_days"))


def user_daily_active(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user, event date) pairs over the identified hits."""
    return activity.daily_active(_events(spark, root), user_keys())


# ---------------------------------------------------------------- date lists


def _load_datelist_table(spark: SparkSession, root: str, name: str, keys: list[str], list_col: str,
                         active: Callable[[DataFrame], DataFrame], through: dt.date,
                         location: str | None, reload_from: dt.date | None) -> DataFrame:
    """Load a date-list table day by day and return the snapshot of ``through``.

    With the ``location`` of an earlier run, only the hits of days after its
    latest stored one are read and staged. Rows that arrived late for older
    days are taken in by loading again from ``reload_from``.
    """
    loc = location or new_location(spark, name)
    staged, table = f"{loc}/daily_active", f"{loc}/table"
    last = latest_period(spark, table, "date", dt.date)
    if last is not None and reload_from is not None:
        last = min(last, reload_from - dt.timedelta(days=1))
    daily = active(_events(spark, root, last))
    activity.stage_daily(daily, staged)
    activity.load_datelists(spark, staged, table, keys, list_col, through,
                            first=last and last + dt.timedelta(days=1))
    stored = read_partition(spark, table, {"date": through})
    if stored is None:  # no hits at all
        stored = activity.datelist_snapshot(daily.filter("false"), keys, list_col, through)
    return stored.select(*keys, list_col, F.col("date").cast("date").alias("date"))


def users_daily_load(spark: SparkSession, root: str, through: dt.date = SPAN_END,
                     location: str | None = None, reload_from: dt.date | None = None) -> DataFrame:
    """Build users_cumulated one day at a time from the earliest event day
    and return the snapshot of ``through``."""
    return _load_datelist_table(spark, root, "users_cumulated", ["user_id"], "dates_active",
                                lambda hits: activity.daily_active(hits, user_keys()),
                                through, location, reload_from)


def user_devices_daily_load(spark: SparkSession, root: str,
                            through: dt.date = SPAN_END, location: str | None = None,
                            reload_from: dt.date | None = None) -> DataFrame:
    """Build user_devices_cumulated one day at a time and return the
    snapshot of ``through``."""
    return _load_datelist_table(spark, root, "user_devices_cumulated",
                                ["user_id", "device_id", "browser_type"], "device_activity_datelist",
                                lambda hits: device_active_pairs(spark, root, hits),
                                through, location, reload_from)


def hosts_daily_load(spark: SparkSession, root: str, through: dt.date = SPAN_END,
                     location: str | None = None, reload_from: dt.date | None = None) -> DataFrame:
    """Build hosts_cumulated one day at a time; any hit counts, anonymous
    or not. Returns the snapshot of ``through``."""
    return _load_datelist_table(spark, root, "hosts_cumulated", ["host"], "host_activity_datelist",
                                lambda hits: activity.daily_active(hits, HOST_KEYS),
                                through, location, reload_from)


def hosts_advance_one_day(spark: SparkSession, root: str,
                          stored_through: dt.date = SPAN_END - dt.timedelta(days=1),
                          location: str | None = None) -> DataFrame:
    """Advance hosts_cumulated by one day with no date given.

    The job finds the latest stored snapshot itself and loads the next day
    from it; each run at the same ``location`` advances one more day. A new
    table is first seeded with every snapshot through ``stored_through``,
    backfilled in one job.
    """
    active = activity.daily_active(_events(spark, root), HOST_KEYS)
    loc = location or new_location(spark, "hosts_cumulated")
    staged, table = f"{loc}/daily_active", f"{loc}/table"
    activity.stage_daily(active, staged)
    if read_stored(spark, table) is None:
        seed = activity.datelist_backfill(active, ["host"], "host_activity_datelist", stored_through)
        activity.store_backfill(seed, table)
    day = activity.advance_datelist(spark, staged, table, ["host"], "host_activity_datelist")
    return snapshot_at(spark, table, "date", day, kind=dt.date) \
        .select("host", "host_activity_datelist", "date")


def users_snapshot(spark: SparkSession, root: str, as_of: dt.date = SPAN_END) -> DataFrame:
    """users_cumulated as of ``as_of`` in closed form."""
    active = activity.daily_active(_events(spark, root), user_keys())
    return activity.datelist_snapshot(active, ["user_id"], "dates_active", as_of)


def hosts_snapshot(spark: SparkSession, root: str, as_of: dt.date = SPAN_END) -> DataFrame:
    """hosts_cumulated as of ``as_of`` in closed form."""
    active = activity.daily_active(_events(spark, root), HOST_KEYS)
    return activity.datelist_snapshot(active, ["host"], "host_activity_datelist", as_of)


def user_devices_snapshot(spark: SparkSession, root: str, as_of: dt.date = SPAN_END
                          ) -> DataFrame:
    """user_devices_cumulated as of ``as_of`` in closed form."""
    return activity.datelist_snapshot(device_active_pairs(spark, root),
                                      ["user_id", "device_id", "browser_type"],
                                      "device_activity_datelist", as_of)


# ---------------------------------------------------------------- flags


def user_activity_flags(spark: SparkSession, root: str, as_of: dt.date = SPAN_END) -> DataFrame:
    """32-day activity bitmap and daily / weekly / monthly flags per user."""
    flags = activity.activity_flags(users_snapshot(spark, root, as_of), "dates_active")
    return flags.select("user_id", "datelist_int", "bitmap", *activity.ACTIVITY_WINDOWS)


def device_activity_flags(spark: SparkSession, root: str, as_of: dt.date = SPAN_END
                          ) -> DataFrame:
    """32-day activity bitmap and flags per user, device and browser type."""
    flags = activity.activity_flags(user_devices_snapshot(spark, root, as_of),
                                    "device_activity_datelist")
    return flags.select("user_id", "device_id", "browser_type", "datelist_int", "bitmap",
                        *activity.ACTIVITY_WINDOWS)


def user_browser_datelist_map(spark: SparkSession, root: str, as_of: dt.date = SPAN_END
                              ) -> DataFrame:
    """Per user, browser type -> active dates merged across devices."""
    return activity.datelist_map(user_devices_snapshot(spark, root, as_of), "user_id",
                                 "browser_type", "device_activity_datelist", "browser_dates")


def device_type_activity(spark: SparkSession, root: str, as_of: dt.date = SPAN_END
                         ) -> DataFrame:
    """Active device keys as of ``as_of`` by operating system and device type."""
    flags = device_activity_flags(spark, root, as_of)
    registrations = (read_table(spark, root, "devices")
                     .select(id_text("device_id").alias("device_id"), "browser_type",
                             "os_type", "device_type")
                     .distinct())
    joined = flags.join(registrations, ["device_id", "browser_type"], "inner")
    return joined.groupBy("os_type", "device_type").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if("is_daily_active").alias("n_daily"),
        F.count_if("is_weekly_active").alias("n_weekly"),
        F.count_if("is_monthly_active").alias("n_monthly"),
    )


def daily_active_counts(spark: SparkSession, root: str, first: dt.date = SPAN_START,
                        last: dt.date = SPAN_END) -> DataFrame:
    """Daily, weekly (ages 0-6) and monthly (ages 0-31) active users for
    every day from ``first`` to ``last``.

    Each user's active dates are gathered once; every day a user counts
    for is derived from that list in the JVM, so the only shuffles are the
    distinct (user, day) pairs and a per-day count with partial aggregation.
    """
    pairs = activity.daily_active(_events(spark, root), user_keys())
    per_user = pairs.groupBy("user_id").agg(F.collect_list("event_date").alias("dates"))
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    start = F.greatest(F.array_min("dates"), lo)
    stop = F.least(F.date_add(F.array_max("dates"), 31), hi)
    days = per_user.filter(start <= stop).select(
        "dates", F.explode(F.sequence(start, stop)).alias("metric_date"))
    youngest = F.aggregate(
        F.transform("dates", lambda d: F.datediff(F.col("metric_date"), d)),
        F.lit(None).cast("int"),
        lambda acc, a: F.when((a >= 0) & (acc.isNull() | (a < acc)), a).otherwise(acc))
    ages = days.select("metric_date", youngest.alias("age"))
    counts = ages.groupBy("metric_date").agg(
        F.count_if(F.col("age") == 0).alias("dau"),
        F.count_if(F.col("age") <= 6).alias("wau"),
        F.count_if(F.col("age") <= 31).alias("mau"),
    )
    calendar = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("metric_date"))
    return calendar.join(counts, "metric_date", "left").select(
        "metric_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                         for c in ("dau", "wau", "mau")])


def browser_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users and hits per browser type and day.

    Hits are pre-counted per (device, user, day) before the devices join.
    """
    ev = _events(spark, root).filter(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    per_device = (ev.groupBy("device_id", "user_id", F.to_date("event_time").alias("event_date"))
                  .agg(F.count(F.lit(1)).alias("_hits")))
    joined = per_device.join(device_browsers(spark, root), "device_id", "inner")
    return joined.groupBy("browser_type", "event_date").agg(
        F.count_distinct("user_id").alias("users"), F.sum("_hits").alias("hits"))


# ---------------------------------------------------------------- metrics and arrays


def host_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hits and exact distinct visitors per host and day, identified hits only."""
    return reduced.daily_metrics(_events(spark, root), HOST_KEYS) \
        .select("host", "event_date", "hits", "unique_visitors")


def host_activity_reduced_load(spark: SparkSession, root: str,
                               through: dt.date = SPAN_END,
                               location: str | None = None) -> DataFrame:
    """Load host_activity_reduced day by day: per host and month, arrays of
    daily hits and daily distinct visitors over identified hits."""
    loc = location or new_location(spark, "host_activity_reduced")
    staged, table = f"{loc}/daily", f"{loc}/table"
    last = reduced.last_loaded_day(spark, table, "hit_array", "month")
    activity.stage_daily(reduced.daily_metrics(_events(spark, root, last), HOST_KEYS), staged)
    reduced.load_month_arrays(spark, staged, table, ["host"],
                              {"hit_array": "hits", "unique_visitors": "unique_visitors"},
                              through, "month", last=last)
    stored = read_stored(spark, table)
    if stored is None:
        stored = host_activity_reduced(spark, root, through)
    return stored.select("host", "month", "hit_array", "unique_visitors")


def month_arrays(daily: DataFrame, keys: list[str], arrays: dict[str, str], through: dt.date,
                 month_col: str = "month", element_type: str = "bigint") -> DataFrame:
    """Monthly arrays in closed form from (keys..., event_date, values...).

    Equal to loading every day up to ``through`` one at a time: arrays of
    a month run from day 1 to the month's last day, or to ``through``
    in its month.
    """
    df = daily.filter(F.col("event_date") <= F.lit(through)) \
        .withColumn(month_col, first_of_month("event_date"))
    by_day = df.groupBy(*keys, month_col).agg(*[
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("event_date"), F.col(v))))
        .alias(f"_m_{a}") for a, v in arrays.items()])
    month_end = F.least(F.last_day(F.col(month_col)), F.lit(through).cast("date"))
    positions = F.sequence(F.lit(1), F.dayofmonth(month_end))

    def filled(a: str):
        by_dom = F.col(f"_m_{a}")
        return F.transform(positions, lambda i: F.coalesce(F.try_element_at(by_dom, i), F.lit(0))
                           .cast(element_type)).alias(a)

    return by_day.select(*keys, month_col, *[filled(a) for a in arrays])


def host_activity_reduced(spark: SparkSession, root: str, through: dt.date = SPAN_END
                          ) -> DataFrame:
    """host_activity_reduced after loading ``through``, in closed form."""
    daily = reduced.daily_metrics(_events(spark, root), HOST_KEYS)
    return month_arrays(daily, ["host"], {"hit_array": "hits",
                                          "unique_visitors": "unique_visitors"}, through)


def host_reduced_array_length_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per month and array length of host_activity_reduced."""
    return reduced.array_length_audit(host_activity_reduced(spark, root), "hit_array", ["month"])


def host_daily_hits_total(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise totals of the host arrays per month."""
    return reduced.sum_arrays(host_activity_reduced(spark, root), ["month"],
                              {"hit_array": "total_hits",
                               "unique_visitors": "total_unique_visitors"})


def host_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Total hits, active days and busiest day per host and month."""
    return reduced.monthly_rollup(host_activity_reduced(spark, root), ["host", "month"],
                                  "hit_array")


SITE_HITS = "site_hits"


def user_site_hits(events: DataFrame) -> DataFrame:
    """Hits per identified user and day."""
    ev = events.filter(F.col("user_id").isNotNull())
    return ev.groupBy("user_id", F.to_date("event_time").alias("event_date")) \
        .agg(F.count(F.lit(1)).alias("hits"))


def array_metrics_load(spark: SparkSession, root: str, through: dt.date = SPAN_END,
                       location: str | None = None) -> DataFrame:
    """Load per-user monthly arrays of daily site hits, one day at a time,
    by upsert on (user_id, month_start, metric_name)."""
    loc = location or new_location(spark, "array_metrics")
    staged, table = f"{loc}/daily", f"{loc}/table"
    metric = {"metric_name": SITE_HITS}
    last = reduced.last_loaded_day(spark, table, "metric_array", "month_start", metric)
    activity.stage_daily(user_site_hits(_events(spark, root, last)), staged)
    reduced.load_month_arrays(spark, staged, table, ["user_id"], {"metric_array": "hits"},
                              through, "month_start", metric, "double", last=last)
    stored = read_stored(spark, table)
    if stored is None:
        stored = array_metrics(spark, root, through)
    return stored.filter(F.col("metric_name") == SITE_HITS) \
        .select("user_id", "month_start", "metric_name", "metric_array")


def array_metrics(spark: SparkSession, root: str, through: dt.date = SPAN_END) -> DataFrame:
    """array_metrics after loading ``through``, in closed form."""
    arrays = month_arrays(user_site_hits(_events(spark, root)), ["user_id"], {"metric_array": "hits"},
                          through, "month_start", "double")
    return arrays.withColumn("metric_name", F.lit(SITE_HITS))


def user_metric_daily_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per user, metric and day of the monthly metric arrays."""
    return reduced.unnest_days(array_metrics(spark, root), ["user_id", "metric_name"],
                               "month_start", "metric_array")


# ---------------------------------------------------------------- quality


def anonymous_share_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Per host: all hits, identified hits and the anonymous share."""
    ev = _events(spark, root).filter(F.col("host").isNotNull())
    g = ev.groupBy("host").agg(F.count(F.lit(1)).alias("all_hits"),
                               F.count("user_id").alias("known_hits"))
    return g.withColumn("anonymous_share",
                        (F.col("all_hits") - F.col("known_hits")) / F.col("all_hits"))


def _row_copies(events: DataFrame) -> DataFrame:
    """The number of copies of each distinct whole row (NULL equals NULL).

    Rows meet by two 64-bit hashes, so a task holds a few numbers for each
    distinct row, however long its texts are.
    """
    # a hash passes over NULLs, so it also takes in which columns are NULL
    nulls = [F.isnull(c) for c in events.columns]
    hashes = [F.xxhash64(F.lit(seed), *nulls, *events.columns).alias(f"_hash{seed}")
              for seed in (1, 2)]
    return combine_spread(events.select(*hashes), ["_hash1", "_hash2"],
                          F.count(F.lit(1)).alias("_copies"))


def web_events_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, repeated distinct rows and the most copies."""
    copies = _row_copies(_events(spark, root))
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("_copies") > 1).alias("n_repeated"),
        F.max("_copies").cast("long").alias("max_copies"),
    )


WEB_EVENT_ISSUES = ("null_user", "null_device", "null_host", "unknown_device",
                    "host_not_lower", "before_span", "after_span", "repeated_row")


def web_events_validation(spark: SparkSession, root: str, first: dt.date = SPAN_START,
                          last: dt.date = SPAN_END) -> DataFrame:
    """Rows per data-quality issue, all issues listed even when zero.

    Hits are counted by device before the devices join, and copies of rows
    apart from that, so no task holds whole rows.
    """
    events = _events(spark, root)
    known = (read_table(spark, root, "devices").select("device_id").distinct()
             .withColumn("_known", F.lit(True)))
    d = F.to_date("event_time")
    conditions = {
        "null_user": F.col("user_id").isNull(),
        "null_device": F.col("device_id").isNull(),
        "null_host": F.col("host").isNull(),
        "host_not_lower": F.col("host") != F.lower("host"),
        "before_span": d < F.lit(first),
        "after_span": d > F.lit(last),
        "_total": F.lit(True),
    }
    by_device = events.groupBy("device_id").agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()])
    unknown = F.col("device_id").isNotNull() & F.col("_known").isNull()
    sums = {name: F.col(name) for name in conditions} | {
        "unknown_device": F.when(unknown, F.col("_total"))}
    issues = by_device.join(known, "device_id", "left").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(name) for name, n in sums.items()])
    repeated = _row_copies(events).agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    totals = issues.crossJoin(repeated)
    long_form = totals.unpivot("_total", list(WEB_EVENT_ISSUES), "issue", "n_rows")
    return long_form.select("issue", "n_rows",
                            F.try_divide("n_rows", "_total").alias("share"))


def device_registration_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Devices registered more than once and the variants they carry."""
    dev = read_table(spark, root, "devices")
    variant = F.struct("browser_type", "browser_version_major", "os_type", "device_type")
    g = dev.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(variant)).cast("long").alias("n_variants"),
        F.array_sort(F.collect_set("browser_type")).alias("browser_types"))
    return g.filter(F.col("n_rows") > 1) \
        .select(id_text("device_id").alias("device_id"), "n_rows", "n_variants", "browser_types")


# ---------------------------------------------------------------- approximate reports

# HLL sketch size: 2^14 buckets, a relative standard error near 0.8 %.
SKETCH_LG_K = 14


def host_daily_visitor_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Per host and day: exact hits and a mergeable HLL sketch of visitors."""
    ev = _events(spark, root).filter(F.col("host").isNotNull() & F.col("user_id").isNotNull())
    return ev.groupBy("host", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.hll_sketch_agg(id_text("user_id"), SKETCH_LG_K).alias("visitor_sketch"))


def host_daily_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors per host and day from HLL sketches."""
    s = host_daily_visitor_sketches(spark, root)
    return s.select("host", "event_date", "hits",
                    F.hll_sketch_estimate("visitor_sketch").alias("approx_visitors"))


def host_weekly_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors per host and week (weeks start on
    Monday), merged from the daily sketches."""
    s = host_daily_visitor_sketches(spark, root)
    d = F.col("event_date")
    monday = F.date_sub(d, F.pmod(F.dayofweek(d) - 2, F.lit(7)))
    merged = s.groupBy("host", monday.alias("week")) \
        .agg(F.hll_union_agg("visitor_sketch").alias("_sketch"), F.sum("hits").alias("hits"))
    return merged.select("host", "week", F.col("hits").cast("long"),
                         F.hll_sketch_estimate("_sketch").alias("approx_visitors"))


def user_session_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day of session start: sessions of identified users (30-minute
    inactivity gap), their mean length in seconds and mean hits."""
    from tessera.streaming.web_streams import sessionize
    hits = _events(spark, root).filter(F.col("user_id").isNotNull())
    s = sessionize(hits, "user_id", "event_time", distinct_col="host")
    micros = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end"))
    return s.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        (F.avg(micros) / 1e6).alias("avg_session_seconds"),
        F.avg("n_events").alias("avg_hits"))


def host_monthly_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors per host and month, by merging the
    daily sketches rather than re-reading the hits."""
    s = host_daily_visitor_sketches(spark, root)
    merged = s.groupBy("host", first_of_month("event_date").alias("month")).agg(
        F.hll_union_agg("visitor_sketch").alias("_sketch"))
    return merged.select("host", "month", F.hll_sketch_estimate("_sketch").alias("approx_visitors"))


def top_urls_approx(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested urls with approximate hit counts.

    One frequency sketch per task goes through the shuffle rather than every
    distinct url.
    """
    return top_k_frequent(_events(spark, root), "url", k)
