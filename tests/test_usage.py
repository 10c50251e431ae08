"""Usage reports and standings: reference SQL, laws and hand cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators.cumulative import cumulate_at, cumulate_backfill
from tessera.plans import actors, games, players, reference_sql, usage, web
from tessera.sources.tables import INPUT_SCHEMAS
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

JOBS = {
    "metric_daily_totals": usage.metric_daily_totals,
    "user_retention_cohorts": usage.user_retention_cohorts,
    "signups_by_first_referrer": usage.signups_by_first_referrer,
    "device_browser_switches": usage.device_browser_switches,
    "team_season_standings": games.team_season_standings,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, tables):
    root = data_dir(tables)
    assert_matches_sql(JOBS[name](spark, root), root, reference_sql(name))


def test_cohort_laws(spark, odd):
    rows = usage.user_retention_cohorts(spark, odd).collect()
    users = web.users_snapshot(spark, odd)
    first = {r.cohort_date: r for r in rows if r.days_since_first == 0}
    assert {r.cohort_date for r in rows} == set(first)
    assert all(r.n_active == r.cohort_size for r in first.values())
    assert sum(r.cohort_size for r in first.values()) == users.count()
    assert sum(r.n_active for r in rows) == users.agg(F.sum(F.size("dates_active"))).first()[0]


def test_browser_switches_by_hand(spark):
    day = [dt.date(2023, 1, d) for d in range(1, 10)]
    rows = [("idle days between", "A", day[0]), ("idle days between", "B", day[7]),
            ("same set", "A", day[0]), ("same set", "B", day[0]), ("same set", "B", day[1]), ("same set", "A", day[1]),
            ("one more", "B", day[0]), ("one more", "A", day[1]), ("one more", "B", day[1]), ("one more", "B", day[1]),
            ("once", "A", day[3])]
    found = usage.browser_switches(spark.createDataFrame(rows, "user_id string, browser_type string, event_date date"))
    assert {tuple(map(str, r)) for r in found.collect()} == {
        ("idle days between", "2023-01-08", "2023-01-01", "['A']", "['B']"),
        ("one more", "2023-01-02", "2023-01-01", "['B']", "['A', 'B']"),
    }


def test_one_snapshot_needs_no_others(spark, odd):
    facts = actors.actor_years(actors.credits(spark, odd))
    for year in (1969, 1990, 2021):
        alone = cumulate_at(facts, ["actorid"], "year", "current_year", year, actors.ACTOR_RULES)
        among = cumulate_backfill(facts, ["actorid"], "year", "current_year", year, actors.ACTOR_RULES) \
            .filter(F.col("current_year") == year).select(*alone.columns)
        assert alone.exceptAll(among).count() == among.exceptAll(alone).count() == 0
    for report in (actors.actors_latest_snapshot, players.players_latest_snapshot, players.star_player_growth):
        assert "Generate" not in report(spark, odd)._jdf.queryExecution().executedPlan().toString()


def test_copies_of_hits_meet_by_numbers_alone(spark):
    schema = INPUT_SCHEMAS["web_events"]
    at = dt.datetime(2023, 1, 1)
    rows = [("a", None, 1, 2, "h", at), (None, "a", 1, 2, "h", at), ("a", None, 1, None, "h", at),
            ("a", None, None, 1, "h", at), (None,) * 6, (None,) * 6, (None,) * 6]
    rows = [tuple(Decimal(v) if isinstance(v, int) else v for v in r) for r in rows]
    copies = web._row_copies(spark.createDataFrame(rows, schema))
    assert {f.dataType.simpleString() for f in copies.schema} == {"bigint"}
    assert sorted(r["_copies"] for r in copies.collect()) == [1, 1, 1, 1, 3]
