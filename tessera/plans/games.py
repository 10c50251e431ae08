"""Basketball box scores: grain audits, deduplication and the
``fct_game_details`` player-game fact table with its summaries.

The box-score grain is one row per game, team and player. Facts join the
games table on game_id (repeated games rows are copies), drop details
whose game is unknown and keep one whole row per grain key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import clock_minutes
from tessera.operators.dedup import duplicate_keys, keep_first, whole_row_order
from tessera.operators.joins import broadcast_if_small
from tessera.operators.storage import new_location
from tessera.sources import read_table

GRAIN = ["game_id", "team_id", "player_id"]
FACT_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]
STATS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl",
         "blk", "to", "pf", "pts", "plus_minus"]


def _details(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_details")


def _games(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "games") \
        .select("game_id", "game_date_est", "season", "home_team_id") \
        .dropDuplicates(["game_id"])


def game_details_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each (game, team, player) carried by more than one box-score row."""
    return duplicate_keys(_details(spark, root), GRAIN)


def game_details_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One whole box-score row per (game, team, player), orphans included.

    The survivor is the first by a total order over all columns, so the
    result is deterministic and a rerun changes nothing.
    """
    d = _details(spark, root)
    return keep_first(d, GRAIN, whole_row_order(d, GRAIN))


def game_details_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Box-score games missing from the games table."""
    orphans = _details(spark, root).join(_games(spark, root).select("game_id"), "game_id",
                                         "left_anti")
    return orphans.groupBy("game_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count_distinct("player_id").alias("n_players"))


def build_game_facts(details: DataFrame, games: DataFrame) -> DataFrame:
    """The player-game fact table from raw box scores and games.

    Box scores are deduplicated before the join: the keep-first window is
    planned with a group limit on both sides of its shuffle, so the copies
    of even a very hot key collapse map-side. The join on game_id then
    drops details whose game is unknown; the survivor does not depend on
    the order of the two steps.
    """
    kept = keep_first(details, GRAIN, whole_row_order(details, GRAIN)) \
        .join(games, "game_id", "inner")
    comment = F.col("comment")

    def flag(code: str):
        return F.coalesce(comment.contains(code), F.lit(False))

    return kept.select(
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        flag("DNP").alias("dim_did_not_play"),
        flag("DND").alias("dim_did_not_dress"),
        flag("NWT").alias("dim_not_with_team"),
        clock_minutes("min").alias("m_minutes"),
        *[F.col(c).alias("m_turnovers" if c == "to" else f"m_{c}") for c in STATS],
    )


def game_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows, computed from the raw tables."""
    return build_game_facts(_details(spark, root), _games(spark, root))


def game_facts_load(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``fct_game_details``; returns the stored table."""
    table = f"{new_location(spark, 'fct_game_details')}/table"
    game_facts(spark, root).write.parquet(table)
    return spark.read.parquet(table)


def game_facts_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Keys (game date, team, player) that several fact rows share or that have a null part."""
    incomplete = F.lit(False)
    for part in FACT_KEY:
        incomplete |= F.col(part).isNull()
    return game_facts(spark, root).groupBy(*FACT_KEY) \
        .agg(F.count(F.lit(1)).alias("n_rows")).filter((F.col("n_rows") > 1) | incomplete)


def _teams(spark: SparkSession, root: str) -> DataFrame:
    teams = read_table(spark, root, "teams") \
        .select("team_id", "abbreviation", "nickname", "city", "arena")
    return broadcast_if_small(teams)


def _facts_with_teams(spark: SparkSession, root: str) -> DataFrame:
    facts = game_facts(spark, root)
    return facts.join(_teams(spark, root), facts["dim_team_id"] == F.col("team_id"), "inner")


def game_facts_with_teams(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with their team's attributes; facts of unknown teams drop."""
    return _facts_with_teams(spark, root).select(
        "dim_game_date", "dim_team_id", "dim_player_id", "dim_is_playing_at_home", "m_pts",
        "abbreviation", "nickname", "city", "arena")


def player_availability_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per player name and home or away: games, points and not-with-team share."""
    g = game_facts(spark, root).groupBy("dim_player_name", "dim_is_playing_at_home").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum("m_pts").cast("long").alias("total_points"),
        F.count_if("dim_not_with_team").alias("n_not_with_team"))
    return g.withColumn("nwt_share", F.col("n_not_with_team") / F.col("n_games"))


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: dates played, players used, points and DNPs."""
    return _facts_with_teams(spark, root).groupBy("dim_team_id", "dim_season").agg(
        F.first("abbreviation").alias("abbreviation"),
        F.count_distinct("dim_game_date").alias("n_games"),
        F.count_distinct("dim_player_id").alias("n_players"),
        F.sum("m_pts").cast("long").alias("total_points"),
        F.count_if("dim_did_not_play").alias("n_dnp"))


# Relative accuracy 1/10000 keeps the median's rank well within 1 % of n.
MEDIAN_ACCURACY = 10_000


def player_minutes_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median minutes per game per player."""
    facts = game_facts(spark, root).filter(F.col("m_minutes").isNotNull())
    return facts.groupBy("dim_player_id").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.percentile_approx("m_minutes", 0.5, MEDIAN_ACCURACY).alias("median_minutes"))


def team_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: decided games, wins, losses, win share and longest winning streak.

    Every loss opens a new run of a team's games; the most wins in a run are
    its longest streak.
    """
    played = (read_table(spark, root, "games").dropDuplicates(["game_id"])
              .filter(F.col("home_team_wins").isNotNull()))
    home_won = F.col("home_team_wins") == 1
    sides = played.select("season", "game_date_est", "game_id", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), home_won.alias("won")),
        F.struct(F.col("visitor_team_id").alias("team_id"), (~home_won).alias("won")))))
    so_far = (Window.partitionBy("season", "team_id").orderBy("game_date_est", "game_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = sides.withColumn("run", F.count_if(~F.col("won")).over(so_far))
    streaks = runs.groupBy("season", "team_id", "run").agg(F.count(F.lit(1)).alias("games"),
                                                           F.count_if("won").alias("wins"))
    standings = streaks.groupBy("season", "team_id").agg(
        F.sum("games").alias("n_games"), F.sum("wins").alias("n_wins"),
        F.max("wins").alias("longest_win_streak"))
    names = _teams(spark, root).select("team_id", "abbreviation")
    return standings.join(names, "team_id", "left").select(
        "season", "team_id", "abbreviation", "n_games", "n_wins",
        (F.col("n_games") - F.col("n_wins")).alias("n_losses"),
        (F.col("n_wins") / F.col("n_games")).alias("win_share"), "longest_win_streak")
