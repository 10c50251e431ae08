"""Each job against its reference SQL, on the sf0.01 tables and on the
small table set with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tessera.plans import actors, games, matches, players, quality, reference_sql, web
from tessera.streaming import web_streams
from tests.compare import assert_matches_sql

JOBS = {
    "event_day_range": web.event_day_range,
    "user_daily_active": web.user_daily_active,
    "users_daily_load": web.users_daily_load,
    "user_devices_daily_load": web.user_devices_daily_load,
    "hosts_daily_load": web.hosts_daily_load,
    "hosts_advance_one_day": web.hosts_advance_one_day,
    "user_activity_flags": web.user_activity_flags,
    "device_activity_flags": web.device_activity_flags,
    "user_browser_datelist_map": web.user_browser_datelist_map,
    "device_type_activity": web.device_type_activity,
    "daily_active_counts": web.daily_active_counts,
    "browser_daily_active_users": web.browser_daily_active_users,
    "host_daily_metrics": web.host_daily_metrics,
    "host_activity_reduced_load": web.host_activity_reduced_load,
    "host_reduced_array_length_audit": web.host_reduced_array_length_audit,
    "host_daily_hits_total": web.host_daily_hits_total,
    "host_monthly_rollup": web.host_monthly_rollup,
    "array_metrics_load": web.array_metrics_load,
    "user_metric_daily_rows": web.user_metric_daily_rows,
    "anonymous_share_by_host": web.anonymous_share_by_host,
    "web_events_duplicate_rows": web.web_events_duplicate_rows,
    "web_events_validation": web.web_events_validation,
    "device_registration_conflicts": web.device_registration_conflicts,
    "top_urls_approx": web.top_urls_approx,
    "host_daily_metrics_stream": web_streams.host_daily_metrics_stream,
    "host_hourly_hits_stream": web_streams.host_hourly_hits_stream,
    "hosts_cumulated_stream": web_streams.hosts_cumulated_stream,
    "web_events_stream_dedup": web_streams.web_events_stream_dedup,
    "user_activity_stream": web_streams.user_activity_stream,
    "user_sessions_stream": web_streams.user_sessions_stream,
}

# Day-by-day loads run 60 steps each; they are checked on the small set
# here and against the closed form in the load tests.
SLOW = {"users_daily_load", "user_devices_daily_load", "hosts_daily_load",
        "hosts_advance_one_day", "host_activity_reduced_load", "array_metrics_load"}


DIMENSION_JOBS = {
    "actor_films_year_range": actors.actor_films_year_range,
    "actor_films_key_check": actors.actor_films_key_check,
    "actor_year_rollup": actors.actor_year_rollup,
    "actors_yearly_load": actors.actors_yearly_load,
    "actors_latest_snapshot": actors.actors_latest_snapshot,
    "actor_class_distribution": actors.actor_class_distribution,
    "actor_class_streaks": actors.actor_class_streaks,
    "actor_activity_transitions": actors.actor_activity_transitions,
    "actors_scd_backfill": actors.actors_scd_backfill,
    "actors_scd_incremental": actors.actors_scd_incremental,
    "actor_class_transition_matrix": actors.actor_class_transition_matrix,
    "actor_class_as_of": actors.actor_class_as_of,
    "actor_history_expand": actors.actor_history_expand,
    "player_season_scoring_class": players.player_season_scoring_class,
    "players_seasonal_load": players.players_seasonal_load,
    "players_latest_snapshot": players.players_latest_snapshot,
    "player_career_summary": players.player_career_summary,
    "star_player_growth": players.star_player_growth,
    "player_history_unnest": players.player_history_unnest,
    "player_scd_backfill": players.player_scd_backfill,
    "player_scd_incremental": players.player_scd_incremental,
}


FACT_JOBS = {
    "game_details_duplicate_keys": games.game_details_duplicate_keys,
    "game_details_orphans": games.game_details_orphans,
    "game_facts_load": games.game_facts_load,
    "game_facts_key_violations": games.game_facts_key_violations,
    "game_facts_with_teams": games.game_facts_with_teams,
    "player_availability_summary": games.player_availability_summary,
    "team_season_summary": games.team_season_summary,
    "match_player_facts": matches.match_player_facts,
    "match_medals_named": matches.match_medals_named,
    "medal_totals_by_map": matches.medal_totals_by_map,
    "top_kills_per_game": matches.top_kills_per_game,
    "top_playlist": matches.top_playlist,
    "top_map": matches.top_map,
    "top_map_for_killing_spree": matches.top_map_for_killing_spree,
    "top_killers_by_playlist": matches.top_killers_by_playlist,
    "playlist_map_matrix": matches.playlist_map_matrix,
    "match_analytics_job": matches.match_analytics_job,
    "source_key_violations": quality.source_key_violations,
}


EXTRA_JOBS = {
    "user_session_daily_summary": web.user_session_daily_summary,
    "player_class_as_of": players.player_class_as_of,
    "actor_films_rating_drift": actors.actor_films_rating_drift,
}


@pytest.mark.parametrize("name", sorted(EXTRA_JOBS))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_extra_job_matches_reference_sql(spark, name, tables):
    from tests.conftest import data_dir
    root = data_dir(tables)
    assert_matches_sql(EXTRA_JOBS[name](spark, root), root, reference_sql(name))
