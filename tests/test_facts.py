"""Box-score facts and match analytics: parsing, dedup laws, fan-out and
plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions import clock_minutes
from tessera.plans import games, matches


def test_clock_minutes(spark):
    cases = [("34:30", 34.5), ("34.000000:30", 34.5), ("12", 12.0), ("", None), (None, None),
             ("n/a", None), ("7:xx", None)]
    df = spark.createDataFrame(cases, "m string, want double")
    for r in df.select(clock_minutes("m").alias("got"), "want").collect():
        assert r.got == r.want


def test_availability_flags_are_case_sensitive(spark):
    # Made-up box-score comments.
    df = spark.createDataFrame([("dnp",), ("DNP - Rest",), ("DND - Injury",), ("NWT - Travel",),
                                (None,)], "comment string")
    flags = df.select(F.coalesce(F.col("comment").contains("DNP"), F.lit(False)).alias("d"))
    assert [r.d for r in flags.collect()] == [False, True, False, False, False]


def test_dedup_law(spark, odd):
    once = games.game_details_dedup(spark, odd)
    keys = once.select(*games.GRAIN).distinct().count()
    assert once.count() == keys
    assert games.game_details_duplicate_keys(spark, odd).count() > 0
    from tessera.operators.dedup import duplicate_keys
    assert duplicate_keys(once, games.GRAIN).count() == 0


def test_fact_rows_are_whole_input_rows(spark, odd):
    facts = games.game_facts(spark, odd)
    details = spark.read.parquet(f"{odd}/game_details.parquet")
    joined = facts.join(details, (facts.dim_player_id == details.player_id)
                        & (facts.dim_team_id == details.team_id)
                        & facts.m_pts.eqNullSafe(details.pts)
                        & facts.m_plus_minus.eqNullSafe(details.plus_minus), "left_anti")
    assert joined.count() == 0


def test_medals_do_not_multiply_kills(spark):
    # Made-up matches: 10 kills with three medal types, 2 kills with none.
    details = spark.createDataFrame([(1, "p", 10), (2, "p", 2)],
                                    "match_id bigint, player_gamertag string, kills bigint")
    medals = spark.createDataFrame([(1, "p", 7, 1), (1, "p", 8, 2), (1, "p", 9, 1)],
                                   "match_id bigint, player_gamertag string, medal_id bigint, "
                                   "count bigint")
    per = medals.groupBy("match_id", "player_gamertag").agg(F.sum("count").alias("m"))
    facts = details.join(per, ["match_id", "player_gamertag"], "left")
    assert facts.agg(F.avg("kills")).first()[0] == 6.0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_has_no_shuffle(spark, sf001):
    t = matches.MatchTables(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = t.details.join(t.matches, "match_id")
        plan = _plan(joined)
        assert "SortMergeJoin" in plan, plan
        assert "Exchange hashpartitioning" not in plan, plan
        with_medals = t.player_facts()
        from tessera.operators.layout import bucketed_joins
        with bucketed_joins(spark):
            facts_plan = _plan(with_medals)
        assert "Exchange hashpartitioning" not in facts_plan, facts_plan
        assert "BatchEvalPython" not in facts_plan and "CartesianProduct" not in facts_plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_tables_are_broadcast(spark, sf001):
    # without Spark's own choice of small sides, only the job's can broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(matches.MatchTables(spark, sf001).named_medals())
        assert plan.count("BroadcastHashJoin") == 2, plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sort_layouts_hold_the_same_rows(spark, sf001):
    report = matches.sort_layout_sizes_report(spark, sf001).collect()
    facts = matches.match_player_facts(spark, sf001).count()
    assert sorted(r.sort_order for r in report) == sorted(matches.LAYOUT_CANDIDATES)
    assert all(r.n_rows == facts and r.bytes > 0 for r in report)
    assert sorted(r.size_rank for r in report) == [1, 2, 3, 4]


def test_minutes_median_is_within_rank_bound(spark, sf01):
    import math
    approx = {r.dim_player_id: (r.n_games, r.median_minutes)
              for r in games.player_minutes_median_approx(spark, sf01).collect()}
    facts = games.game_facts(spark, sf01).filter("m_minutes IS NOT NULL")
    values = {}
    for r in facts.select("dim_player_id", "m_minutes").collect():
        values.setdefault(r.dim_player_id, []).append(r.m_minutes)
    for pid, vals in values.items():
        vals.sort()
        n, med = approx[pid]
        assert n == len(vals)
        target, slack = math.ceil(n / 2), max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(vals) if v == med]
        assert any(abs(k - target) <= slack for k in ranks), (pid, med)
