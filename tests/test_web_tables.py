"""Stored web tables: refreshed day by day, stopped halfway, repeated and caught up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.versions import VersionedTable
from tessera.plans import web, web_tables

LAST = dt.date(2023, 2, 28)
BEFORE = LAST - dt.timedelta(days=1)
CLOSED = {
    "users_cumulated": web.users_snapshot,
    "user_devices_cumulated": web.user_devices_snapshot,
    "hosts_cumulated": web.hosts_snapshot,
    "host_activity_reduced": web.host_activity_reduced,
    "array_metrics": web.array_metrics,
}


def _same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def _latest(spark, location, name, day):
    rows = web_tables.stored(spark, location, name).read()
    return rows.filter(F.col("date") == day) if "date" in rows.columns else rows


@pytest.fixture(scope="module")
def day_before(spark, odd, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("web"))
    web_tables.backfill(spark, odd, location, BEFORE)
    return location


def test_refresh_stopped_after_each_table(spark, odd, day_before, monkeypatch):
    for name, closed in CLOSED.items():
        assert _same(_latest(spark, day_before, name, BEFORE), closed(spark, odd, BEFORE)), name
    write, done = VersionedTable.write, []

    def write_one(table, *args):
        if done:
            raise OSError("the job is stopped here")
        done.append(table.path)
        write(table, *args)

    monkeypatch.setattr(VersionedTable, "write", write_one)
    for finished in range(1, 5):
        with pytest.raises(OSError):
            web_tables.refresh(spark, odd, day_before, LAST)
        done.clear()
        has = [web_tables.stored(spark, day_before, name).through() == LAST for name in CLOSED]
        assert has == [i < finished for i in range(5)]
    report = {tuple(r) for r in web_tables.refresh(spark, odd, day_before, LAST).collect()}
    monkeypatch.undo()
    versions = {name: web_tables.stored(spark, day_before, name).parts() for name in CLOSED}
    assert {tuple(r) for r in web_tables.refresh(spark, odd, day_before, LAST).collect()} == report
    for name, closed in CLOSED.items():
        assert web_tables.stored(spark, day_before, name).parts() == versions[name]
        assert _same(_latest(spark, day_before, name, LAST), closed(spark, odd, LAST)), name
        assert name not in ("users_cumulated",) or _same(_latest(spark, day_before, name, BEFORE), closed(spark, odd, BEFORE))
    users = web.users_snapshot(spark, odd).select(F.array_max("dates_active").alias("last"), F.array_min("dates_active").alias("first"))
    want = ("users_cumulated", LAST, users.count(), users.filter(F.col("last") == LAST).count(), users.filter(F.col("first") == LAST).count())
    assert want in report and len(report) == 5


def test_advance_day_by_day(spark, odd, tmp_path):
    location, name = str(tmp_path), "hosts_cumulated"
    first = web.event_day_range(spark, odd).first().first_day
    days = [web_tables.advance(spark, odd, location, name) for _ in range(3)]
    assert days == [first + dt.timedelta(days=i) for i in range(3)]
    assert _same(_latest(spark, location, name, days[-1]), web.hosts_snapshot(spark, odd, days[-1]))
    none = spark.read.parquet(f"{odd}/web_events.parquet").filter("false")
    none.write.parquet(f"{location}/tables/web_events.parquet")
    assert web_tables.advance(spark, f"{location}/tables", f"{location}/none", name) is None


def test_catch_up(spark, odd, tmp_path):
    location, name = str(tmp_path), "host_activity_reduced"
    web_tables.backfill(spark, odd, location, dt.date(2023, 2, 14), [name])
    found = web_tables.catch_up_host_activity(spark, odd, location, LAST)
    assert _same(found.drop("action"), web.host_activity_reduced(spark, odd))
    actions = {(r.month == LAST.replace(day=1), r.action) for r in found.collect()}
    assert (False, "kept") in actions and (True, "updated") in actions
    assert not actions & {(False, "updated"), (False, "inserted"), (True, "kept")}
    assert web_tables.stored(spark, location, name).through() == LAST


def test_merge_rejects_repeated_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "year", "k string, year int, v int")
    schema = "k string, year int, v int"
    assert table.through() is None and table.read().count() == 0
    first = table.merge(spark.createDataFrame([("a", 1, 1), ("a", 2, 1), ("b", 2, 1)], schema), ["k", "year"], ["v"])
    assert {r.action for r in first.collect()} == {"inserted"}
    before = table.parts()
    with pytest.raises(ValueError, match="several updates"):
        table.merge(spark.createDataFrame([("a", 2, 5), ("a", 2, 6)], schema), ["k", "year"], ["v"])
    assert table.parts() == before and sorted(map(tuple, table.read().collect())) == [("a", 1, 1), ("a", 2, 1), ("b", 2, 1)]
    found = table.merge(spark.createDataFrame([("a", 2, 5), ("c", 2, 6)], schema), ["k", "year"], ["v"])
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, 1, "kept"), ("a", 2, 5, "updated"), ("b", 2, 1, "kept"), ("c", 2, 6, "inserted")]
    assert table.parts()[1] == before[1] and table.parts()[2] != before[2]
    assert {r.action for r in table.merge(table.read().filter("false"), ["k", "year"], ["v"]).collect()} == {"kept"}
