"""Loads that resume at a location: they read and stage only new days, take in late rows, and bear empty input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import actors, players, web

LAST = dt.date(2023, 2, 28)
LOADS = {
    web.users_daily_load: web.users_snapshot,
    web.user_devices_daily_load: web.user_devices_snapshot,
    web.hosts_daily_load: web.hosts_snapshot,
    web.host_activity_reduced_load: web.host_activity_reduced,
    web.array_metrics_load: web.array_metrics,
}


@pytest.fixture(scope="module")
def few_days(spark, odd, tmp_path_factory):
    """The tables with page hits of the last six days only, to keep day-by-day loads short."""
    root = str(tmp_path_factory.mktemp("few"))
    events = spark.read.parquet(f"{odd}/web_events.parquet")
    events.filter(F.col("event_time") >= "2023-02-23").write.parquet(f"{root}/web_events.parquet")
    spark.read.parquet(f"{odd}/devices.parquet").write.parquet(f"{root}/devices.parquet")
    return root


def _same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


@pytest.mark.parametrize("load", LOADS, ids=lambda f: f.__name__)
def test_resumed_load_stages_only_new_days(spark, few_days, tmp_path, load):
    location = str(tmp_path)
    load(spark, few_days, LAST - dt.timedelta(days=2), location)
    assert _same(load(spark, few_days, LAST, location), LOADS[load](spark, few_days))
    staged = [p for p in tmp_path.glob("daily*/event_date=*")]
    assert {p.name for p in staged} == {"event_date=2023-02-27", "event_date=2023-02-28"}
    assert _same(load(spark, few_days, LAST, location), LOADS[load](spark, few_days))


def test_late_rows(spark, few_days, tmp_path):
    location, late = f"{tmp_path}/hosts", f"{tmp_path}/late"
    web.hosts_daily_load(spark, few_days, LAST, location)
    events = spark.read.parquet(f"{few_days}/web_events.parquet")
    row = events.limit(1).withColumns({"host": F.lit("late.example"), "event_time": F.lit("2023-02-26 10:00:00").cast("timestamp_ntz")})
    events.unionByName(row).write.parquet(f"{late}/web_events.parquet")
    loaded = web.hosts_daily_load(spark, late, LAST, location, reload_from=dt.date(2023, 2, 26))
    assert _same(loaded, web.hosts_snapshot(spark, late)) and loaded.filter("host = 'late.example'").count() == 1


@pytest.mark.parametrize("load", LOADS, ids=lambda f: f.__name__)
def test_loads_without_hits(spark, few_days, tmp_path, load):
    root = f"{tmp_path}/none"
    for name in ("web_events", "devices"):
        spark.read.parquet(f"{few_days}/{name}.parquet").filter("false").write.parquet(f"{root}/{name}.parquet")
    loaded = load(spark, root)
    assert loaded.count() == 0 and set(loaded.columns) == set(LOADS[load](spark, few_days).columns)


@pytest.mark.parametrize("load, closed, first, period", [
    (actors.actors_yearly_load, actors.actor_snapshots, 1972, "year"),
    (players.players_seasonal_load, players.player_snapshots, 1998, "season"),
])
def test_resumed_dimension_stages_only_new_periods(spark, odd, tmp_path, load, closed, first, period):
    load(spark, odd, first, str(tmp_path))
    assert _same(load(spark, odd, first + 2, str(tmp_path)), closed(spark, odd, first + 2))
    assert min(int(p.name.split("=")[1]) for p in tmp_path.glob(f"facts/{period}=*")) > first
    assert _same(load(spark, odd, first + 2, str(tmp_path)), closed(spark, odd, first + 2))
