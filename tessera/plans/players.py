"""Basketball players: the cumulative ``players`` dimension by season,
its type-2 history and career reports.

Repeated ``player_seasons`` rows count once. A player's snapshot of season
S holds the stats of every season up to S, the newest non-NULL value of
each profile attribute, the scoring class of the latest season played and
the seasons since it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import SCORING_THRESHOLDS, classify
from tessera.operators import scd
from tessera.operators.cumulative import Rule, cumulate_at, cumulate_backfill, stage_and_load
from tessera.operators.storage import new_location, read_partition, write_partition
from tessera.sources import read_table

# Last season of the players dimension.
THROUGH = 2022

PROFILE = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]

SEASON_STATS = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("gp", T.IntegerType()),
    T.StructField("pts", T.FloatType()),
    T.StructField("reb", T.FloatType()),
    T.StructField("ast", T.FloatType()),
])

PLAYER_SNAPSHOT = T.StructType(
    [T.StructField("player_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PROFILE]
    + [T.StructField("season_stats", T.ArrayType(SEASON_STATS)),
       T.StructField("scoring_class", T.StringType()),
       T.StructField("years_since_last_season", T.IntegerType())]
)

PLAYER_RULES = {
    **{c: Rule("latest", c) for c in PROFILE},
    "season_stats": Rule("append", "season_stats"),
    "scoring_class": Rule("carry", "scoring_class"),
    "years_since_last_season": Rule("since"),
}


def player_seasons(spark: SparkSession, root: str) -> DataFrame:
    """One row per (player_name, season); repeated rows are copies.

    Hash-partitioned on player_name, which the dedup and every later
    per-player window share.
    """
    return read_table(spark, root, "player_seasons").repartition("player_name") \
        .dropDuplicates(["player_name", "season"])


def season_facts(seasons: DataFrame) -> DataFrame:
    """Per player season: profile, the season's stats and scoring class."""
    stats = F.array(F.struct(*[F.col(f.name) for f in SEASON_STATS.fields]))
    return seasons.select("player_name", "season", *PROFILE,
                          stats.cast(T.ArrayType(SEASON_STATS)).alias("season_stats"),
                          classify("pts", SCORING_THRESHOLDS).alias("scoring_class"))


def player_season_scoring_class(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct player season labelled by points per game."""
    return player_seasons(spark, root).select(
        "player_name", "season", "pts", classify("pts", SCORING_THRESHOLDS).alias("scoring_class"))


def player_snapshots(spark: SparkSession, root: str, through: int = THROUGH) -> DataFrame:
    """Every seasonal players snapshot through ``through``, in closed form,
    equal to loading the dimension one season at a time."""
    return cumulate_backfill(season_facts(player_seasons(spark, root)), ["player_name"],
                             "season", "current_season", through, PLAYER_RULES)


def players_seasonal_load(spark: SparkSession, root: str, through: int = THROUGH,
                          location: str | None = None) -> DataFrame:
    """Build the ``players`` table one season per step through ``through``
    and return every stored snapshot. A rerun resumes after the latest
    stored season."""
    return stage_and_load(season_facts(player_seasons(spark, root)),
                          location or new_location(spark, "players"), ["player_name"], "season",
                          "current_season", through, PLAYER_RULES, PLAYER_SNAPSHOT)


def players_latest(spark: SparkSession, root: str, through: int = THROUGH) -> DataFrame:
    """The players snapshot of ``through``."""
    return cumulate_at(season_facts(player_seasons(spark, root)), ["player_name"], "season",
                       "current_season", through, PLAYER_RULES)


def players_latest_snapshot(spark: SparkSession, root: str, through: int = THROUGH
                            ) -> DataFrame:
    """Every player as of the latest season of the dimension."""
    return players_latest(spark, root, through) \
        .select(*PLAYER_SNAPSHOT.fieldNames(), "current_season")


def player_career_summary(spark: SparkSession, root: str, through: int = THROUGH) -> DataFrame:
    """One career line per player from the latest snapshot."""
    s = players_latest(spark, root, through)
    stats = F.col("season_stats")
    best = F.aggregate(stats, F.lit(None).cast(SEASON_STATS),
                       lambda acc, x: F.when(acc.isNull() | (x["pts"] > acc["pts"]), x)
                       .otherwise(acc))
    return s.select(
        "player_name",
        F.size(stats).cast("int").alias("n_seasons"),
        F.array_min(stats["season"]).alias("first_season"),
        F.array_max(stats["season"]).alias("last_season"),
        F.aggregate(stats, F.lit(0).cast("long"),
                    lambda acc, x: acc + F.coalesce(x["gp"].cast("long"), F.lit(0))).alias("total_gp"),
        best["pts"].alias("best_pts"),
        best["season"].alias("best_season"),
        "scoring_class", "years_since_last_season")


def star_player_growth(spark: SparkSession, root: str, through: int = THROUGH) -> DataFrame:
    """For players rated star as of ``through``: latest over first season
    points, with a zero first season dividing by 1 instead."""
    s = players_latest(spark, root, through).filter(F.col("scoring_class") == "star")
    first = F.try_element_at("season_stats", F.lit(1))["pts"]
    last = F.try_element_at("season_stats", F.lit(-1))["pts"]
    divisor = F.when(first == 0, F.lit(1.0)).otherwise(first.cast("double"))
    return s.select("player_name", first.alias("first_pts"), last.alias("last_pts"),
                    (last.cast("double") / divisor).alias("growth_ratio"))


def player_history_unnest(spark: SparkSession, root: str, through: int = THROUGH) -> DataFrame:
    """The latest snapshot's season history back as one row per season."""
    s = players_latest(spark, root, through)
    return s.select("player_name", F.inline("season_stats"))


SCD_COLS = ["player_name", "scoring_class", "is_active", "start_season", "end_season",
            "current_season"]


def players_history(spark: SparkSession, root: str, as_of: int = THROUGH) -> DataFrame:
    """Type-2 history of scoring class and activity as of ``as_of``."""
    s = player_snapshots(spark, root, as_of) \
        .withColumn("is_active", F.col("years_since_last_season") == 0)
    return scd.scd2_backfill(s, ["player_name"], "current_season",
                             ["scoring_class", "is_active"], as_of,
                             start_col="start_season", end_col="end_season",
                             as_of_col="current_season")


def player_scd_backfill(spark: SparkSession, root: str, as_of: int = THROUGH) -> DataFrame:
    """Build the players type-2 history as of ``as_of`` in one job."""
    return players_history(spark, root, as_of).select(*SCD_COLS)


def player_scd_incremental(spark: SparkSession, root: str, as_of: int = THROUGH) -> DataFrame:
    """Advance the stored players history from ``as_of - 1`` to ``as_of``
    using only that history and the ``as_of`` snapshot."""
    table = f"{new_location(spark, 'players_history_scd')}/table"
    write_partition(players_history(spark, root, as_of - 1), table,
                    {"current_season": as_of - 1})
    stored = read_partition(spark, table, {"current_season": as_of - 1})
    snapshot = players_latest(spark, root, as_of) \
        .withColumn("is_active", F.col("years_since_last_season") == 0)
    advanced = scd.scd2_incremental(stored, snapshot, ["player_name"],
                                    ["scoring_class", "is_active"], as_of,
                                    start_col="start_season", end_col="end_season",
                                    as_of_col="current_season")
    write_partition(advanced, table, {"current_season": as_of})
    return read_partition(spark, table, {"current_season": as_of}).select(*SCD_COLS)


def player_class_as_of(spark: SparkSession, root: str, season: int = 2010,
                       as_of: int = THROUGH) -> DataFrame:
    """Each player's scoring class and activity in ``season``, read from
    the type-2 history as of ``as_of``."""
    return scd.version_at(players_history(spark, root, as_of), season, ["player_name"],
                          ["scoring_class", "is_active"],
                          start_col="start_season", end_col="end_season")
