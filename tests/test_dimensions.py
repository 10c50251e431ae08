"""Cumulative dimensions and type-2 history: hand cases, the load equals
the closed form, and the incremental history equals the backfill."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import scd
from tessera.operators.cumulative import cumulate_backfill
from tessera.plans import actors, players
from tests.conftest import data_dir


def _credits(spark, rows):
    # Made-up credits: (actorid, name, film, year, votes, rating, filmid).
    return spark.createDataFrame(
        rows, "actorid string, actor string, film string, year int, votes int, "
              "rating float, filmid string")


def test_actor_hand_case(spark):
    kept = _credits(spark, [
        ("a1", "A One", "f1", 1970, 10, 8.0, "t1"), ("a1", "A One", "f2", 1970, 10, 9.0, "t2"),
        ("a1", "A One", "f3", 1972, 10, 7.0, "t3"), ("a1", "A One", "f4", 1973, 10, 6.5, "t4"),
        ("a2", "A Two", "f5", 1971, 10, 8.0, "t5"),
    ])
    snaps = cumulate_backfill(actors.actor_years(kept), ["actorid"], "year", "current_year",
                              1973, actors.ACTOR_RULES)
    got = {(r.actorid, r.current_year): (len(r.films), r.quality_class, r.is_active)
           for r in snaps.collect()}
    assert got == {
        ("a1", 1970): (2, "star", True), ("a1", 1971): (2, "star", False),
        ("a1", 1972): (3, "average", True), ("a1", 1973): (4, "average", True),
        ("a2", 1971): (1, "good", True), ("a2", 1972): (1, "good", False),
        ("a2", 1973): (1, "good", False),
    }
    hist = scd.scd2_backfill(snaps, ["actorid"], "current_year", actors.TRACKED, 1973,
                             carry=["actorname"])
    versions = sorted((r.actorid, r.start_date, r.end_date) for r in hist.collect())
    assert versions == [("a1", 1970, 1970), ("a1", 1971, 1971), ("a1", 1972, 1973),
                        ("a2", 1971, 1971), ("a2", 1972, 1973)]


def test_versions_split_on_returning_values_and_null(spark):
    rows = [("k", 1, "A"), ("k", 2, "B"), ("k", 3, "A"),
            ("n", 1, "A"), ("n", 2, None), ("n", 3, "A"),
            ("g", 1, "A"), ("g", 3, "A"),
            ("r", 1, "A"), ("r", 2, "A")]
    df = spark.createDataFrame(rows, "k string, p int, c string")
    hist = scd.scd2_backfill(df, ["k"], "p", ["c"], 3, start_col="s", end_col="e",
                             as_of_col="asof")
    counts = {r.k: r["count"] for r in hist.groupBy("k").count().collect()}
    assert counts == {"k": 3, "n": 3, "g": 2, "r": 1}


def test_incremental_keeps_absent_keys_and_closed_versions(spark):
    hist = spark.createDataFrame(
        [("a", "x", 1, 1), ("a", "y", 2, 2), ("b", "x", 1, 2), ("c", "x", 1, 2)],
        "k string, c string, start_date int, end_date int")
    snap = spark.createDataFrame([("a", "y"), ("b", "z"), ("d", "x")], "k string, c string")
    out = scd.scd2_incremental(hist, snap, ["k"], ["c"], 3)
    got = sorted((r.k, r.c, r.start_date, r.end_date, r.current_year) for r in out.collect())
    assert got == [("a", "x", 1, 1, 3), ("a", "y", 2, 3, 3), ("b", "x", 1, 2, 3),
                   ("b", "z", 3, 3, 3), ("c", "x", 1, 2, 3), ("d", "x", 3, 3, 3)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_actor_load_equals_closed_form(spark, tables):
    root = data_dir(tables)
    loaded = actors.actors_yearly_load(spark, root)
    closed = actors.actor_snapshots(spark, root).select(*loaded.columns)
    assert loaded.exceptAll(closed).count() == 0
    assert closed.exceptAll(loaded).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_player_load_equals_closed_form(spark, tables):
    root = data_dir(tables)
    loaded = players.players_seasonal_load(spark, root)
    closed = players.player_snapshots(spark, root).select(*loaded.columns)
    assert loaded.exceptAll(closed).count() == 0
    assert closed.exceptAll(loaded).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_incremental_equals_backfill(spark, tables):
    root = data_dir(tables)
    a = actors.actors_scd_incremental(spark, root)
    b = actors.actors_scd_backfill(spark, root).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    p = players.player_scd_incremental(spark, root)
    q = players.player_scd_backfill(spark, root).select(*p.columns)
    assert p.exceptAll(q).count() == 0 and q.exceptAll(p).count() == 0


def test_history_laws(spark, odd):
    hist = actors.actors_history(spark, odd)
    expanded = scd.expand_versions(hist, ["actorid"], ["quality_class", "is_active"])
    snaps = actors.actor_snapshots(spark, odd, with_films=False).select(
        "actorid", F.col("current_year").alias("year"), "quality_class", "is_active")
    assert expanded.exceptAll(snaps).count() == 0 and snaps.exceptAll(expanded).count() == 0
    as_of = actors.actor_class_as_of(spark, odd)
    in_2000 = snaps.filter("year = 2000").drop("year")
    assert as_of.exceptAll(in_2000).count() == 0 and in_2000.exceptAll(as_of).count() == 0


def test_player_hand_case(spark):
    rows = [("p1", 1996, 0.0), ("p1", 1998, 21.0), ("p2", 1997, 10.0), ("p2", 1998, 25.0),
            ("p3", 1998, 20.0)]
    seasons = spark.createDataFrame(rows, "player_name string, season int, pts float") \
        .selectExpr("*", "CAST(NULL AS string) AS height", "'None' AS college",
                    "'X' AS country", "'1990' AS draft_year", "'1' AS draft_round",
                    "'1' AS draft_number", "10 AS gp", "CAST(1 AS float) AS reb",
                    "CAST(1 AS float) AS ast")
    snaps = cumulate_backfill(players.season_facts(seasons), ["player_name"], "season",
                              "current_season", 1998, players.PLAYER_RULES)
    got = {(r.player_name, r.current_season): (r.scoring_class, r.years_since_last_season)
           for r in snaps.collect()}
    assert got[("p1", 1997)] == ("bad", 1)
    assert got[("p1", 1998)] == ("star", 0)
    assert got[("p2", 1997)] == ("bad", 0)
    assert got[("p3", 1998)] == ("good", 0)


def test_cumulative_load_resumes_after_a_stop(spark, odd):
    from tessera.operators.cumulative import load_cumulative, stage_facts
    from tessera.operators.storage import new_location, stored_periods
    loc = new_location(spark, "test_actors")
    staged, table = f"{loc}/staged", f"{loc}/table"
    stage_facts(actors.actor_years(actors.credits(spark, odd)), staged, "year")
    first = load_cumulative(spark, staged, table, ["actorid"], "year", "current_year", 1990,
                            actors.ACTOR_RULES, actors.ACTOR_SNAPSHOT)
    rest = load_cumulative(spark, staged, table, ["actorid"], "year", "current_year", 2021,
                           actors.ACTOR_RULES, actors.ACTOR_SNAPSHOT)
    assert first[-1] == 1990 and rest[0] == 1991 and rest[-1] == 2021
    assert stored_periods(spark, table, "current_year") == list(range(first[0], 2022))
    loaded = spark.read.parquet(table)
    closed = actors.actor_snapshots(spark, odd).select(*loaded.columns)
    assert loaded.exceptAll(closed).count() == 0 and closed.exceptAll(loaded).count() == 0


def test_loads_leave_declared_schemas_alone(spark, sf001):
    """A snapshot read after other loads has every column once."""
    for _ in range(2):
        latest = players.players_latest_snapshot(spark, sf001)
    assert len(latest.columns) == len(set(latest.columns))
    assert latest.columns.count("current_season") == 1
