-- Type-2 history of players' scoring class and activity as of 2022.
WITH ps AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022), span AS (
  SELECT player_name, CAST(unnest(range(min(season), 2023)) AS INTEGER) AS s FROM ps GROUP BY player_name
), snaps AS (
  SELECT sp.player_name,
         arg_max(ps.height, ps.season) FILTER (WHERE ps.height IS NOT NULL) AS height,
         arg_max(ps.college, ps.season) FILTER (WHERE ps.college IS NOT NULL) AS college,
         arg_max(ps.country, ps.season) FILTER (WHERE ps.country IS NOT NULL) AS country,
         arg_max(ps.draft_year, ps.season) FILTER (WHERE ps.draft_year IS NOT NULL) AS draft_year,
         arg_max(ps.draft_round, ps.season) FILTER (WHERE ps.draft_round IS NOT NULL) AS draft_round,
         arg_max(ps.draft_number, ps.season) FILTER (WHERE ps.draft_number IS NOT NULL) AS draft_number,
         list({'season': ps.season, 'gp': ps.gp, 'pts': ps.pts, 'reb': ps.reb, 'ast': ps.ast}
              ORDER BY ps.season) AS season_stats,
         CASE WHEN arg_max(ps.pts, ps.season) > 20 THEN 'star' WHEN arg_max(ps.pts, ps.season) > 15 THEN 'good' WHEN arg_max(ps.pts, ps.season) > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
         CAST(sp.s - max(ps.season) AS INTEGER) AS years_since_last_season,
         sp.s AS current_season
  FROM span sp JOIN ps ON ps.player_name = sp.player_name AND ps.season <= sp.s
  GROUP BY sp.player_name, sp.s
), islands AS (
  SELECT player_name, scoring_class, years_since_last_season = 0 AS is_active, current_season,
         current_season - row_number() OVER (
           PARTITION BY player_name, scoring_class, years_since_last_season = 0
           ORDER BY current_season) AS grp
  FROM snaps
)
SELECT player_name, scoring_class, is_active,
       CAST(min(current_season) AS INTEGER) AS start_season,
       CAST(max(current_season) AS INTEGER) AS end_season, 2022 AS current_season
FROM islands
GROUP BY player_name, scoring_class, is_active, grp
