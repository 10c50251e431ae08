"""Monthly day-indexed arrays: the hand-computed host case, reruns,
skipped days, month changes and the closed form."""

from __future__ import annotations

import datetime as dt

from tessera.operators import reduced
from tessera.operators.storage import new_location, read_partition
from tessera.plans.web import month_arrays

ARRAYS = {"hit_array": "hits", "unique_visitors": "unique_visitors"}


def _events(spark):
    # Made-up hits: h1 by u1, u1, u2 and an anonymous user on day 1 and by
    # u1 on day 3; h2 by u3 on day 3; h1 again on the first of next month.
    rows = [("h1", 1, "2023-01-01 10:00:00"), ("h1", 1, "2023-01-01 11:00:00"),
            ("h1", 2, "2023-01-01 12:00:00"), ("h1", None, "2023-01-01 13:00:00"),
            ("h1", 1, "2023-01-03 09:00:00"), ("h2", 3, "2023-01-03 09:30:00"),
            ("h1", 2, "2023-02-01 08:00:00")]
    df = spark.createDataFrame(rows, "host string, user_id int, t string")
    return df.selectExpr("host", "CAST(user_id AS decimal(38,0)) AS user_id",
                         "CAST(t AS timestamp_ntz) AS event_time")


def _load(spark, days):
    daily = reduced.daily_metrics(_events(spark), {"host": "host"})
    loc = new_location(spark, "test_reduced")
    staged, table = f"{loc}/staged", f"{loc}/table"
    daily.write.partitionBy("event_date").parquet(staged)
    for day in days:
        today = read_partition(spark, staged, {"event_date": day})
        if today is None:
            today = daily.limit(0).drop("event_date")
        reduced.load_day_arrays(spark, today, table, ["host"], ARRAYS, day)
    return spark.read.parquet(table), daily


def _rows(df):
    return {(r.host, r.month): (r.hit_array, r.unique_visitors) for r in df.collect()}


def test_hand_case_after_day_four(spark):
    days = [dt.date(2023, 1, d) for d in (1, 2, 3, 4)]
    table, _ = _load(spark, days)
    got = _rows(table)
    jan = dt.date(2023, 1, 1)
    assert got == {("h1", jan): ([3, 0, 1, 0], [2, 0, 1, 0]),
                   ("h2", jan): ([0, 0, 1, 0], [0, 0, 1, 0])}


def test_rerun_and_skipped_day_give_same_arrays(spark):
    ordered, _ = _load(spark, [dt.date(2023, 1, d) for d in (1, 2, 3, 4)])
    rerun, _ = _load(spark, [dt.date(2023, 1, d) for d in (1, 2, 3, 4, 3)])
    skipped, _ = _load(spark, [dt.date(2023, 1, d) for d in (1, 3, 4)])
    late, _ = _load(spark, [dt.date(2023, 1, d) for d in (1, 2, 4, 3)])
    assert _rows(ordered) == _rows(rerun) == _rows(skipped) == _rows(late)


def test_month_change_starts_new_arrays(spark):
    days = [dt.date(2023, 1, d) for d in range(1, 32)] + [dt.date(2023, 2, 1)]
    table, daily = _load(spark, days)
    got = _rows(table)
    feb = dt.date(2023, 2, 1)
    assert got[("h1", feb)] == ([1], [1])
    assert ("h2", feb) not in got
    assert all(len(v[0]) == 31 for k, v in got.items() if k[1].month == 1)
    closed = month_arrays(daily, ["host"], ARRAYS, dt.date(2023, 2, 1))
    assert _rows(closed) == got


def test_sums_audit_rollup_and_unnest(spark):
    table, _ = _load(spark, [dt.date(2023, 1, d) for d in (1, 2, 3, 4)])
    totals = reduced.sum_arrays(table, ["month"], {"hit_array": "t", "unique_visitors": "v"})
    r = totals.first()
    assert (r.t, r.v) == ([3, 0, 2, 0], [2, 0, 2, 0])
    audit = reduced.array_length_audit(table, "hit_array", ["month"]).collect()
    assert [(a.array_length, a.n_rows) for a in audit] == [(4, 2)]
    roll = {x.host: (x.total_hits, x.active_days, x.peak_day, x.peak_hits) for x in
            reduced.monthly_rollup(table, ["host", "month"], "hit_array").collect()}
    assert roll == {"h1": (4, 2, 1, 3), "h2": (1, 1, 3, 1)}
    days = reduced.unnest_days(table, ["host"], "month", "hit_array").collect()
    assert len(days) == 8
    assert {(d.host, d.metric_date.day, d.value) for d in days if d.value} == \
        {("h1", 1, 3), ("h1", 3, 1), ("h2", 3, 1)}


def test_metric_load_leaves_other_metrics_alone(spark):
    import datetime as dt
    from tessera.operators.storage import new_location
    loc = new_location(spark, "test_metrics")
    staged, table = f"{loc}/staged", f"{loc}/table"
    other = spark.createDataFrame([(7, dt.date(2023, 1, 1), "likes", [9.0, 9.0])],
                                  "user_id int, month_start date, metric_name string, "
                                  "metric_array array<double>")
    other.write.partitionBy("month_start", "metric_name").parquet(table)
    daily = spark.createDataFrame([(7, dt.date(2023, 1, 1), 2), (7, dt.date(2023, 1, 2), 1),
                                   (8, dt.date(2023, 1, 2), 5)],
                                  "user_id int, event_date date, hits bigint")
    daily.write.partitionBy("event_date").parquet(staged)
    loaded = reduced.load_month_arrays(spark, staged, table, ["user_id"], {"metric_array": "hits"},
                                       dt.date(2023, 1, 2), "month_start",
                                       {"metric_name": "site_hits"}, "double")
    assert loaded == [dt.date(2023, 1, 1), dt.date(2023, 1, 2)]
    again = reduced.load_month_arrays(spark, staged, table, ["user_id"], {"metric_array": "hits"},
                                      dt.date(2023, 1, 2), "month_start",
                                      {"metric_name": "site_hits"}, "double")
    assert again == []
    rows = {(r.user_id, r.metric_name): r.metric_array for r in spark.read.parquet(table).collect()}
    assert rows == {(7, "likes"): [9.0, 9.0], (7, "site_hits"): [2.0, 1.0],
                    (8, "site_hits"): [0.0, 5.0]}
