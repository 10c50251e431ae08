"""Streaming jobs over page hits: per-host daily and hourly metrics, host
date lists, exact deduplication, user profiles and sessions.

Rows may arrive hours or days behind newer ones and always count on their
own event time. Distinct counts stay exact: each micro-batch lands exact
partial aggregates at the grain of the distinct value, and results are
aggregated from the landed partials, only for the days a batch touched
where a result table is kept up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import id_text
from tessera.operators.dedup import combine_spread
from tessera.operators.storage import new_location, read_stored
from tessera.sources import stream_table
from tessera.streaming.landing import (land_batch, landed, overwrite_partitions, read_result,
                                       run_available, touched_values)

# Largest gap between two hits of one session.
SESSION_GAP_SECONDS = 30 * 60


def _hits(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
          ) -> DataFrame:
    return stream_table(spark, root, "web_events", max_files_per_trigger)


# ---------------------------------------------------------------- exact distinct metrics


def maintain_distinct_metrics(stream: DataFrame, groups: list[str], distinct_col: str,
                              day_col: str, location: str) -> str:
    """Keep (groups..., hits, distinct count) per group up to date from a stream.

    Each batch lands (groups..., distinct value, hits) partials; then, for
    every day the batch touched, the day's result is recomputed from all
    its landed partials and replaces that day in the result table. The
    day column ``day_col`` must be one of ``groups``. Returns the result
    table.
    """
    partials_path, result_path = f"{location}/partials", f"{location}/result"

    def process(batch: DataFrame, batch_id: int) -> None:
        keys = [*groups, distinct_col]
        partial = combine_spread(batch, keys, F.count(F.lit(1)).alias("hits"), day=day_col)
        land_batch(partial, batch_id, partials_path, day_col)
        spark = batch.sparkSession
        days = touched_values(spark, partials_path, batch_id, day_col)
        if not days:
            return
        rows = landed(spark, partials_path).filter(F.col(day_col).isin(days))
        each = combine_spread(rows, keys, F.sum("hits").alias("hits"), day=day_col)
        result = each.groupBy(*groups).agg(F.sum("hits").cast("long").alias("hits"),
                                           F.count(distinct_col).alias("_distinct"))
        overwrite_partitions(result, result_path, day_col)

    run_available(stream, process, f"{location}/checkpoint")
    schema = T.StructType([stream.schema[g] for g in groups]
                          + [T.StructField("hits", T.LongType()),
                             T.StructField("_distinct", T.LongType())])
    return read_result(stream.sparkSession, result_path, schema)


def host_daily_metrics_stream(spark: SparkSession, root: str,
                              max_files_per_trigger: int | None = None,
                              location: str | None = None) -> DataFrame:
    """Per host and day: hits and exact distinct visitors, from a stream of
    identified hits; a late hit updates its own day."""
    loc = location or new_location(spark, "host_daily_metrics_stream")
    hits = (_hits(spark, root, max_files_per_trigger)
            .filter(F.col("host").isNotNull() & F.col("user_id").isNotNull())
            .select("host", F.to_date("event_time").alias("event_date"), "user_id"))
    result = maintain_distinct_metrics(hits, ["host", "event_date"], "user_id", "event_date", loc)
    return result.select(
        "host", "event_date", "hits", F.col("_distinct").alias("unique_visitors"))


def host_hourly_hits_stream(spark: SparkSession, root: str,
                            max_files_per_trigger: int | None = None,
                            location: str | None = None) -> DataFrame:
    """Per host and clock hour of event time: hits (anonymous included) and
    distinct identified users, from the event stream."""
    loc = location or new_location(spark, "host_hourly_hits_stream")
    t = F.col("event_time")
    # Built from the local fields, so no session time zone is involved.
    window_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                        F.lit(0), F.lit(0))
    hits = (_hits(spark, root, max_files_per_trigger).filter(F.col("host").isNotNull())
            .select("host", window_start.alias("window_start"),
                    F.to_date("event_time").alias("event_date"), "user_id"))
    result = maintain_distinct_metrics(hits, ["host", "event_date", "window_start"], "user_id",
                                       "event_date", loc)
    return result.select(
        "host", "window_start", "hits", F.col("_distinct").alias("users"))


# ---------------------------------------------------------------- host date lists


def hosts_cumulated_stream(spark: SparkSession, root: str,
                           max_files_per_trigger: int | None = None,
                           location: str | None = None) -> DataFrame:
    """Each host's distinct active dates, newest first, kept by a streaming
    aggregation whose state is one date set per host, and published to a
    table after every batch."""
    loc = location or new_location(spark, "hosts_cumulated_stream")
    table = f"{loc}/table"
    hosts = (_hits(spark, root, max_files_per_trigger).filter(F.col("host").isNotNull())
             .select("host", F.to_date("event_time").alias("event_date")))
    state = hosts.groupBy("host").agg(F.collect_set("event_date").alias("_dates"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("host",
                           F.sort_array("_dates", asc=False).alias("host_activity_datelist"),
                           F.array_max("_dates").alias("last_date"))
        out.write.mode("overwrite").parquet(table)

    (state.writeStream.outputMode("complete").foreachBatch(publish)
     .option("checkpointLocation", f"{loc}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    schema = T.StructType([T.StructField("host", T.StringType()),
                           T.StructField("host_activity_datelist", T.ArrayType(T.DateType())),
                           T.StructField("last_date", T.DateType())])
    return read_result(spark, table, schema)


# ---------------------------------------------------------------- exact dedup


WEB_EVENT_COLUMNS = ["url", "referrer", "user_id", "device_id", "host", "event_time"]


def web_events_stream_dedup(spark: SparkSession, root: str,
                            max_files_per_trigger: int | None = None,
                            location: str | None = None) -> DataFrame:
    """Land every distinct page hit exactly once, partitioned by event date.

    Each batch is deduplicated, then anti-joined (NULL equal to NULL) with
    the stored hits of the days it touches, and only new hits are
    appended. A replayed batch finds its hits already stored and adds none.
    """
    loc = location or new_location(spark, "web_events_dedup")
    table = f"{loc}/table"
    stream = _hits(spark, root, max_files_per_trigger) \
        .withColumn("event_date", F.to_date("event_time"))

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = batch.dropDuplicates(WEB_EVENT_COLUMNS)
        stored = read_stored(s, table)
        if stored is not None:
            days = [r[0] for r in fresh.select("event_date").distinct().collect()]
            existing = stored.filter(F.col("event_date").isin(days))
            cond = [fresh[c].eqNullSafe(existing[c]) for c in WEB_EVENT_COLUMNS]
            fresh = fresh.join(existing, cond, "left_anti")
        fresh.write.mode("append").partitionBy("event_date").parquet(table)

    run_available(stream, process, f"{loc}/checkpoint")
    return read_result(spark, table, stream.schema).select(*WEB_EVENT_COLUMNS, "event_date")


# ---------------------------------------------------------------- per-user results


def _land_user_hits(spark: SparkSession, root: str, name: str,
                    max_files_per_trigger: int | None,
                    location: str | None = None) -> tuple[DataFrame, str]:
    """Land identified hits as exact partials per (user, event time, host,
    device); returns all landed partials."""
    loc = location or new_location(spark, name)
    partials = f"{loc}/partials"
    hits = (_hits(spark, root, max_files_per_trigger).filter(F.col("user_id").isNotNull())
            .select("user_id", "event_time", "host", "device_id",
                    F.to_date("event_time").alias("event_date")))

    def process(batch: DataFrame, batch_id: int) -> None:
        keys = ["user_id", "event_date", "event_time", "host", "device_id"]
        partial = combine_spread(batch, keys, F.count(F.lit(1)).alias("n"), day="event_date")
        land_batch(partial, batch_id, partials, "event_date")

    run_available(hits, process, f"{loc}/checkpoint")
    schema = T.StructType([hits.schema[c] for c in
                           ("user_id", "event_date", "event_time", "host", "device_id")]
                          + [T.StructField("n", T.LongType()),
                             T.StructField("batch_id", T.LongType())])
    return read_result(spark, partials, schema), loc


def user_activity_stream(spark: SparkSession, root: str,
                         max_files_per_trigger: int | None = None,
                         location: str | None = None) -> DataFrame:
    """A running profile per user: first and last hit, hits, active days and
    distinct devices, over all landed hits of the stream."""
    p, _ = _land_user_hits(spark, root, "user_activity_stream", max_files_per_trigger, location)
    return p.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.sum("n").cast("long").alias("n_events"),
        F.count_distinct("event_date").alias("n_active_days"),
        F.count_distinct("device_id").alias("n_devices"),
    ).select(id_text("user_id").alias("user_id"), "first_seen", "last_seen", "n_events",
             "n_active_days", "n_devices")


def sessionize(hits: DataFrame, key: str, ts: str, gap_seconds: int = SESSION_GAP_SECONDS,
               count_col: str | None = None, distinct_col: str | None = None) -> DataFrame:
    """Split each key's hits into sessions: a gap above ``gap_seconds``
    starts a new one, a gap of exactly ``gap_seconds`` does not.

    Sessions are first cut within each (key, day), so one busy key is
    spread over many tasks; the per-day sessions are then merged across day
    boundaries with one window over far fewer rows. Returns (key,
    session_start, session_end, n_events, n_distinct).
    """
    day = F.to_date(F.col(ts)).alias("_day")
    n = F.col(count_col) if count_col else F.lit(1)
    df = hits.select(key, F.col(ts).alias("_ts"), day, n.alias("_n"),
                     (F.col(distinct_col) if distinct_col else F.lit(None)).alias("_d"))

    def cut(frame: DataFrame, parts: list[str], start: str, end: str) -> DataFrame:
        w = Window.partitionBy(*parts).orderBy(start)
        gap = F.col(start) - F.lag(F.col(end)).over(w)
        new = F.coalesce((gap > F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")).cast("int"),
                         F.lit(1))
        return frame.withColumn("_sid", F.sum(new).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    local = cut(df.withColumn("_end", F.col("_ts")), [key, "_day"], "_ts", "_end")
    per_day = local.groupBy(key, "_day", "_sid").agg(
        F.min("_ts").alias("_start"), F.max("_ts").alias("_stop"),
        F.sum("_n").alias("_n"), F.collect_set("_d").alias("_ds"))
    merged = cut(per_day, [key], "_start", "_stop")
    return merged.groupBy(key, "_sid").agg(
        F.min("_start").alias("session_start"), F.max("_stop").alias("session_end"),
        F.sum("_n").cast("long").alias("n_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_ds")))).cast("long")
        .alias("n_distinct")).drop("_sid")


def user_sessions_stream(spark: SparkSession, root: str,
                         max_files_per_trigger: int | None = None,
                         location: str | None = None) -> DataFrame:
    """Sessions of each user's hits with a 30-minute inactivity gap, over
    all landed hits of the stream, late ones included."""
    p, _ = _land_user_hits(spark, root, "user_sessions_stream", max_files_per_trigger, location)
    s = sessionize(p, "user_id", "event_time", count_col="n", distinct_col="host")
    return s.select(id_text("user_id").alias("user_id"), "session_start", "session_end",
                    "n_events", F.col("n_distinct").alias("n_hosts"))
