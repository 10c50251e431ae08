"""Date lists, bitmaps and flags: hand-computed cases and the laws that
tie the day-by-day load to the closed form."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators import activity
from tessera.operators.storage import new_location, read_partition, stored_periods
from tessera.plans import web

D = dt.date(2023, 2, 28)


def _flags(spark, ages):
    dates = [D - dt.timedelta(days=a) for a in ages]
    df = spark.createDataFrame([("u", dates, D)],
                               "user_id string, dates_active array<date>, date date")
    return activity.activity_flags(df, "dates_active").first()


def test_bitmap_examples(spark):
    cases = {
        (0,): (2147483648, True, True, True),
        (0, 2): (2684354560, True, True, True),
        (6,): (33554432, False, True, True),
        (7,): (16777216, False, False, True),
        (31,): (1, False, False, True),
        (32,): (0, False, False, False),
        (): (0, False, False, False),
        (0, 0, 40, -1): (2147483648, True, True, True),
    }
    for ages, (bits, daily, weekly, monthly) in cases.items():
        r = _flags(spark, ages)
        assert r.datelist_int == bits, ages
        assert (r.is_daily_active, r.is_weekly_active, r.is_monthly_active) == \
            (daily, weekly, monthly), ages
        assert r.bitmap == format(bits, "032b")


def test_step_rules(spark):
    prev = spark.createDataFrame(
        [("a", [dt.date(2023, 1, 2), dt.date(2023, 1, 1)]), ("b", [dt.date(2023, 1, 1)])],
        "k string, l array<date>")
    today = spark.createDataFrame([("a",), ("c",)], "k string")
    out = {r.k: (r.l, r.date) for r in
           activity.datelist_step(prev, today, ["k"], "l", dt.date(2023, 1, 3)).collect()}
    day = dt.date(2023, 1, 3)
    assert out == {
        "a": ([day, dt.date(2023, 1, 2), dt.date(2023, 1, 1)], day),
        "b": ([dt.date(2023, 1, 1)], day),
        "c": ([day], day),
    }


def _pairs(spark):
    # Made-up activity: a skipped day, a key idle for days and a repeat.
    rows = [("h1", dt.date(2023, 1, 1)), ("h1", dt.date(2023, 1, 1)), ("h1", dt.date(2023, 1, 3)),
            ("h2", dt.date(2023, 1, 3)), ("h3", dt.date(2023, 1, 5)), ("H1", dt.date(2023, 1, 2))]
    return spark.createDataFrame(rows, "host string, event_date date").distinct()


def test_daily_load_equals_closed_form_and_resumes(spark):
    loc = new_location(spark, "test_hosts")
    staged, table = f"{loc}/staged", f"{loc}/table"
    activity.stage_daily(_pairs(spark), staged)
    loaded = activity.load_datelists(spark, staged, table, ["host"], "l", dt.date(2023, 1, 3))
    assert loaded == [dt.date(2023, 1, d) for d in (1, 2, 3)]
    resumed = activity.load_datelists(spark, staged, table, ["host"], "l", dt.date(2023, 1, 6))
    assert resumed == [dt.date(2023, 1, d) for d in (4, 5, 6)]
    assert stored_periods(spark, table, "date", dt.date) == \
        [dt.date(2023, 1, d) for d in range(1, 7)]
    for day in range(1, 7):
        d = dt.date(2023, 1, day)
        stored = read_partition(spark, table, {"date": d}).select("host", "l", "date")
        closed = activity.datelist_snapshot(_pairs(spark), ["host"], "l", d)
        assert sorted(stored.collect()) == sorted(closed.select("host", "l", "date").collect())


def test_rerunning_a_day_replaces_only_that_day(spark):
    loc = new_location(spark, "test_hosts")
    staged, table = f"{loc}/staged", f"{loc}/table"
    activity.stage_daily(_pairs(spark), staged)
    activity.load_datelists(spark, staged, table, ["host"], "l", dt.date(2023, 1, 5))
    before = sorted(spark.read.parquet(table).collect())
    activity.load_datelist_day(spark, staged, table, ["host"], "l", dt.date(2023, 1, 3))
    assert sorted(spark.read.parquet(table).collect()) == before


def test_advance_finds_the_next_day(spark):
    loc = new_location(spark, "test_hosts")
    staged, table = f"{loc}/staged", f"{loc}/table"
    activity.stage_daily(_pairs(spark), staged)
    assert activity.advance_datelist(spark, staged, table, ["host"], "l") == dt.date(2023, 1, 1)
    assert activity.advance_datelist(spark, staged, table, ["host"], "l") == dt.date(2023, 1, 2)
    got = read_partition(spark, table, {"date": dt.date(2023, 1, 2)}).collect()
    assert sorted((r.host, r.l) for r in got) == [("H1", [dt.date(2023, 1, 2)]),
                                                  ("h1", [dt.date(2023, 1, 1)])]


def test_datelist_map_merges_devices(spark):
    d1, d2, d3 = dt.date(2023, 2, 26), dt.date(2023, 2, 27), dt.date(2023, 2, 28)
    snap = spark.createDataFrame(
        [("u", "x", "Chrome", [d3, d1], D), ("u", "y", "Chrome", [d3, d2], D),
         ("u", "z", "Firefox", [d1], D), ("v", "x", None, [d1], D)],
        "user_id string, device_id string, browser_type string, l array<date>, date date")
    out = {r.user_id: r.m for r in
           activity.datelist_map(snap, "user_id", "browser_type", "l", "m").collect()}
    assert out == {"u": {"Chrome": [d3, d2, d1], "Firefox": [d1]}}


def test_unsigned_ids_keep_all_digits(spark):
    from tessera.functions import id_text
    import decimal
    df = spark.createDataFrame([(decimal.Decimal("18446744073709551615"),)], "x decimal(38,0)")
    assert df.select(id_text("x")).first()[0] == "18446744073709551615"


def test_backfill_equals_the_daily_load(spark, odd):
    from tessera.plans import web
    active = activity.daily_active(spark.read.parquet(f"{odd}/web_events.parquet"), web.HOST_KEYS)
    loc = new_location(spark, "test_hosts_backfill")
    staged, stepped, filled = f"{loc}/staged", f"{loc}/stepped", f"{loc}/filled"
    activity.stage_daily(active, staged)
    through = dt.date(2023, 1, 10)
    activity.load_datelists(spark, staged, stepped, ["host"], "l", through)
    activity.store_backfill(activity.datelist_backfill(active, ["host"], "l", through), filled)
    a = spark.read.parquet(stepped).select("host", "l", "date")
    b = spark.read.parquet(filled).select("host", "l", "date")
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_resumes_at_its_location(spark, sf001, tmp_path):
    day, location = dt.date(2023, 1, 3), str(tmp_path / "hosts")
    web.hosts_daily_load(spark, sf001, day, location)
    before = stored_periods(spark, f"{location}/table", "date", dt.date)
    written = {p: p.stat().st_mtime_ns for p in (tmp_path / "hosts" / "table").glob("*/*.parquet")}
    later = day + dt.timedelta(days=2)
    resumed = web.hosts_daily_load(spark, sf001, later, location)
    whole = web.hosts_daily_load(spark, sf001, later)
    assert resumed.exceptAll(whole).count() == 0 and resumed.count() == whole.count()
    assert stored_periods(spark, f"{location}/table", "date", dt.date)[: len(before)] == before
    assert all(p.stat().st_mtime_ns == at for p, at in written.items())


def test_missing_day_before_is_an_error(spark, sf001, tmp_path):
    location = str(tmp_path / "hosts")
    web.hosts_daily_load(spark, sf001, dt.date(2023, 1, 2), location)
    with pytest.raises(ValueError, match="no snapshot of the day before"):
        activity.load_datelist_day(spark, f"{location}/daily_active", f"{location}/table", ["host"],
                                   "host_activity_datelist", dt.date(2023, 1, 9))
