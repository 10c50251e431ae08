"""The actors tables advanced by one year, also after a run that stopped between them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import scd
from tessera.operators.versions import VersionedTable
from tessera.plans import actors


def _same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_refresh_by_two_years(spark, odd, tmp_path, monkeypatch):
    location = str(tmp_path)
    with pytest.raises(ValueError, match="no actors"):
        actors.refresh_actors(spark, odd, location)
    actors.backfill_actors(spark, odd, location, 2019)
    snapshots, history = actors.stored_actors(spark, location)
    for year in (2020, 2021):
        write = VersionedTable.write

        def only_snapshots(table, *args):
            if table.path == history.path:
                raise OSError("the job is stopped here")
            write(table, *args)

        monkeypatch.setattr(VersionedTable, "write", only_snapshots)
        with pytest.raises(OSError):
            actors.refresh_actors(spark, odd, location)
        monkeypatch.undo()
        assert (snapshots.through(), history.through()) == (year, year - 1)
        changed = actors.refresh_actors(spark, odd, location)
        assert _same(snapshots.read(), actors.actor_snapshots(spark, odd, year))
        for as_of in range(2019, year + 1):
            assert _same(history.read([as_of]), actors.actors_history(spark, odd, as_of))
        started = history.read([year]).filter(F.col("start_date") == year).select("actorid")
        assert _same(changed.select("actorid"), started) and changed.count()
        assert {r.current_year for r in changed.collect()} == {year}


def test_changes_and_history_by_hand(spark):
    schema = "k string, c string, name string"
    before = spark.createDataFrame([("same", "x", "n"), ("moved", "x", "n"), ("renamed", None, "n"), ("lost", "x", "n")], schema)
    after = spark.createDataFrame([("same", "x", "n"), ("moved", "y", "m"), ("renamed", None, "m"), ("lost", None, "n"), ("new", None, "n")], schema)
    changes = scd.snapshot_changes(before, after, ["k"], ["c"], ["name"])
    assert {(r.k, r.change, r.old_c, r.new_c) for r in changes.collect()} == {
        ("moved", "changed", "x", "y"), ("renamed", "carried", None, None), ("lost", "changed", "x", None),
        ("new", "new", None, None)}
    rows = [("same", "n", "w", 1, 1), *[(r.k, r.name, r.c, 2, 4) for r in before.collect()]]
    history = spark.createDataFrame(rows, "k string, name string, c string, start_date int, end_date int")
    applied = scd.scd2_apply(history, changes, ["k"], ["c"], 5, ["name"])
    whole = scd.scd2_incremental(history, after, ["k"], ["c"], 5, ["name"])
    assert _same(applied, whole) and applied.count() == 8
