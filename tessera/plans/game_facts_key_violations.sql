-- Fact rows sharing a (game date, team, player) key.
WITH facts AS (
  SELECT g.game_date_est AS dim_game_date, g.season AS dim_season, d.team_id AS dim_team_id,
         d.player_id AS dim_player_id, d.player_name AS dim_player_name,
         d.start_position AS dim_start_position, d.team_id = g.home_team_id AS dim_is_playing_at_home,
         coalesce(position('DNP' IN d.comment) > 0, false) AS dim_did_not_play,
         coalesce(position('DND' IN d.comment) > 0, false) AS dim_did_not_dress,
         coalesce(position('NWT' IN d.comment) > 0, false) AS dim_not_with_team,
         CASE WHEN position(':' IN d.min) > 0
              THEN TRY_CAST(split_part(d.min, ':', 1) AS DOUBLE)
                   + TRY_CAST(substr(d.min, position(':' IN d.min) + 1) AS DOUBLE) / 60
              ELSE TRY_CAST(d.min AS DOUBLE) END AS m_minutes,
         d."fgm" AS m_fgm, d."fga" AS m_fga, d."fg3m" AS m_fg3m, d."fg3a" AS m_fg3a, d."ftm" AS m_ftm, d."fta" AS m_fta, d."oreb" AS m_oreb, d."dreb" AS m_dreb, d."reb" AS m_reb, d."ast" AS m_ast, d."stl" AS m_stl, d."blk" AS m_blk, d."to" AS m_turnovers, d."pf" AS m_pf, d."pts" AS m_pts, d."plus_minus" AS m_plus_minus
  FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY "team_abbreviation" ASC NULLS LAST, "team_city" ASC NULLS LAST, "player_name" ASC NULLS LAST, "start_position" ASC NULLS LAST, "comment" ASC NULLS LAST, "min" ASC NULLS LAST, "fgm" ASC NULLS LAST, "fga" ASC NULLS LAST, "fg3m" ASC NULLS LAST, "fg3a" ASC NULLS LAST, "ftm" ASC NULLS LAST, "fta" ASC NULLS LAST, "oreb" ASC NULLS LAST, "dreb" ASC NULLS LAST, "reb" ASC NULLS LAST, "ast" ASC NULLS LAST, "stl" ASC NULLS LAST, "blk" ASC NULLS LAST, "to" ASC NULLS LAST, "pf" ASC NULLS LAST, "pts" ASC NULLS LAST, "plus_minus" ASC NULLS LAST) AS rn
    FROM game_details WHERE game_id IN (SELECT game_id FROM games)
  ) d
  JOIN (SELECT DISTINCT game_id, game_date_est, season, home_team_id FROM games) g ON g.game_id = d.game_id
  WHERE d.rn = 1
)
SELECT dim_game_date, dim_team_id, dim_player_id, count(*) AS n_rows
FROM facts GROUP BY ALL HAVING count(*) > 1
