"""Conforming frames to declared tables, key checks and the error bounds
of the approximate reports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.schema import SchemaMismatch, conform_schema, enum_violations
from tessera.plans import quality, web


def test_conform_orders_casts_and_nests(spark):
    df = spark.createDataFrame(
        [("2023-01-01", 1, "h", [1, 2], [3, 4])],
        "month string, extra int, host string, hit_array array<int>, unique_visitors array<int>"
    ).withColumn("month", F.to_date("month"))
    out = conform_schema(df, "host_activity_reduced")
    assert out.columns == ["host", "month", "hit_array", "unique_visitors"]
    assert out.schema["hit_array"].dataType.elementType.typeName() == "long"


def test_conform_rejects_what_does_not_fit(spark):
    bad_type = spark.createDataFrame([("x", "1", "2023-01-01")],
                                     "host string, month string, d string")
    with pytest.raises(SchemaMismatch):
        conform_schema(bad_type, "hosts_cumulated")
    narrowing = spark.createDataFrame([(1,)], "current_year bigint")
    with pytest.raises(SchemaMismatch):
        conform_schema(narrowing, "actors")
    films = spark.createDataFrame([([("f", 1, "t")],)],
                                  "films array<struct<film:string,votes:int,filmid:string>>")
    with pytest.raises(SchemaMismatch):
        conform_schema(films, "actors")


def test_every_output_conforms(spark, sf001):
    report = {r.table_name: r for r in quality.output_schema_conform(spark, sf001).collect()}
    assert len(report) == 9 and all(r.n_rows > 0 for r in report.values())


def test_enum_violations(spark):
    df = spark.createDataFrame([("star",), ("great",), (None,)], "quality_class string")
    got = {(r.value, r.n_rows) for r in enum_violations(df).collect()}
    assert got == {("great", 1), (None, 1)}


def test_key_violations_mark_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)],
                               "k bigint, j string")
    got = {(r.key_value, r.violation, r.n_rows)
           for r in quality.key_violations(df, "t", ["k", "j"]).collect()}
    assert got == {("1|a", "duplicate", 2), ("|b", "duplicate", 2), ("|b", "null_key", 2),
                   ("2|", "null_key", 1)}


def _within(approx, exact, close=0.05, far=0.15, share=0.95):
    rel = [abs(a - e) / e for a, e in zip(approx, exact)]
    assert all(r <= far for r in rel)
    assert sum(r <= close for r in rel) >= share * len(rel)


def test_daily_visitor_sketches_meet_error_bounds(spark, sf01):
    approx = web.host_daily_visitors_approx(spark, sf01)
    exact = web.host_daily_metrics(spark, sf01)
    rows = approx.join(exact, ["host", "event_date"]).collect()
    assert len(rows) == exact.count() == approx.count()
    assert all(r.approx_visitors == 1 for r in rows if r.unique_visitors == 1)
    assert all(r.hits == r["hits"] for r in rows)
    _within([r.approx_visitors for r in rows], [r.unique_visitors for r in rows])


def test_monthly_visitor_sketches_meet_error_bounds(spark, sf01):
    approx = web.host_monthly_visitors_approx(spark, sf01)
    ev = spark.read.parquet(f"{sf01}/web_events.parquet").filter("host IS NOT NULL AND user_id IS NOT NULL")
    exact = ev.groupBy("host", F.trunc(F.to_date("event_time"), "month").alias("month")) \
        .agg(F.count_distinct("user_id").alias("exact"))
    daily_max = web.host_daily_metrics(spark, sf01).groupBy(
        "host", F.trunc("event_date", "month").alias("month")).agg(
        F.max("unique_visitors").alias("top"))
    rows = approx.join(exact, ["host", "month"]).join(daily_max, ["host", "month"]).collect()
    assert len(rows) == approx.count()
    _within([r.approx_visitors for r in rows], [r.exact for r in rows])
    assert all(r.approx_visitors >= 0.85 * r.top for r in rows)


def test_top_urls_are_within_bound(spark, sf01):
    top = web.top_urls_approx(spark, sf01).collect()
    ev = spark.read.parquet(f"{sf01}/web_events.parquet")
    n = ev.count()
    counts = dict((r.url, r["count"]) for r in ev.groupBy("url").count().collect())
    assert [r.rank for r in top] == list(range(1, 21))
    assert all(abs(r.est_hits - counts[r.url]) <= 0.001 * n for r in top)
    twentieth = sorted(counts.values(), reverse=True)[19]
    must = {u for u, c in counts.items() if c > twentieth + 0.002 * n}
    assert must <= {r.url for r in top}
    assert not math.isnan(n)


def test_constraint_violations(spark):
    from tessera.operators.schema import constraint_violations
    df = spark.createDataFrame([("a", 1, "star"), ("a", 1, "good"), (None, 2, "great")],
                               "actorid string, current_year int, quality_class string")
    got = {(r.violation, r.key_value, r.n_rows) for r in
           constraint_violations(df, ["actorid", "current_year"]).collect()}
    assert got == {("duplicate", "a|1", 2), ("null_key", "|2", 1),
                   ("enum:quality_class", "great", 1)}


def test_upsert_inserts_replaces_and_keeps(spark):
    from tessera.operators.storage import upsert
    target = spark.createDataFrame([("h1", "2023-01-01", [1, 2], "x"), ("h2", "2023-01-01", [5], "y")],
                                   "host string, month string, arr array<int>, note string")
    updates = spark.createDataFrame([("h1", "2023-01-01", [1, 3]), ("h3", "2023-01-01", [7])],
                                    "host string, month string, arr array<int>")
    got = {(r.host, tuple(r.arr), r.note) for r in
           upsert(target, updates, ["host", "month"], ["arr"]).collect()}
    assert got == {("h1", (1, 3), "x"), ("h2", (5,), "y"), ("h3", (7,), None)}
    assert upsert(None, updates, ["host", "month"], ["arr"]).exceptAll(updates).count() == 0
    for stored in (target, None):
        with pytest.raises(Exception, match="several updates for one key"):
            upsert(stored, updates.union(updates), ["host", "month"], ["arr"]).collect()


def test_weekly_visitor_sketches_meet_error_bounds(spark, sf01):
    approx = web.host_weekly_visitors_approx(spark, sf01)
    ev = spark.read.parquet(f"{sf01}/web_events.parquet").filter(
        "host IS NOT NULL AND user_id IS NOT NULL")
    week = F.date_trunc("week", F.to_date("event_time")).cast("date")
    exact = ev.groupBy("host", week.alias("week")).agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("exact_hits"))
    rows = approx.join(exact, ["host", "week"]).collect()
    assert len(rows) == approx.count() == exact.count()
    assert all(r.hits == r.exact_hits for r in rows)
    assert all(r.week.weekday() == 0 for r in rows)
    _within([r.approx_visitors for r in rows], [r.exact for r in rows])
