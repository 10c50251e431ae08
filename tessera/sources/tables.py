"""Declared schemas of the raw inputs and the readers that apply them.

Every job reads its inputs through :func:`read_table`, so a file whose
physical types drift from the declaration fails at the scan instead of
producing silently different results further down.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.DecimalType(38, 0)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "actor_films": T.StructType([
        T.StructField("actor", T.StringType()),
        T.StructField("actorid", T.StringType()),
        T.StructField("film", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("filmid", T.StringType()),
    ]),
    "player_seasons": T.StructType([
        T.StructField("player_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight", T.StringType()),
        T.StructField("college", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("draft_year", T.StringType()),
        T.StructField("draft_round", T.StringType()),
        T.StructField("draft_number", T.StringType()),
        T.StructField("gp", T.IntegerType()),
        T.StructField("pts", T.FloatType()),
        T.StructField("reb", T.FloatType()),
        T.StructField("ast", T.FloatType()),
        T.StructField("netrtg", T.FloatType()),
        T.StructField("season", T.IntegerType()),
    ]),
    "games": T.StructType([
        T.StructField("game_date_est", T.DateType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("game_status_text", T.StringType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("visitor_team_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("pts_home", T.IntegerType()),
        T.StructField("pts_away", T.IntegerType()),
        T.StructField("home_team_wins", T.IntegerType()),
    ]),
    "game_details": T.StructType(
        [
            T.StructField("game_id", T.LongType()),
            T.StructField("team_id", T.LongType()),
            T.StructField("team_abbreviation", T.StringType()),
            T.StructField("team_city", T.StringType()),
            T.StructField("player_id", T.LongType()),
            T.StructField("player_name", T.StringType()),
            T.StructField("start_position", T.StringType()),
            T.StructField("comment", T.StringType()),
            T.StructField("min", T.StringType()),
        ]
        + [
            T.StructField(name, T.IntegerType())
            for name in ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb",
                         "reb", "ast", "stl", "blk", "to", "pf", "pts", "plus_minus")
        ]
    ),
    "teams": T.StructType([
        T.StructField("team_id", T.LongType()),
        T.StructField("league_id", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("arena", T.StringType()),
        T.StructField("arenacapacity", T.IntegerType()),
        T.StructField("yearfounded", T.IntegerType()),
    ]),
    "web_events": T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("user_id", _ID),
        T.StructField("device_id", _ID),
        T.StructField("host", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
    ]),
    "devices": T.StructType([
        T.StructField("device_id", _ID),
        T.StructField("browser_type", T.StringType()),
        T.StructField("browser_version_major", T.IntegerType()),
        T.StructField("os_type", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]),
    "matches": T.StructType([
        T.StructField("match_id", T.LongType()),
        T.StructField("map_id", T.LongType()),
        T.StructField("is_team_game", T.BooleanType()),
        T.StructField("playlist_id", T.StringType()),
        T.StructField("game_mode", T.StringType()),
        T.StructField("is_match_over", T.BooleanType()),
        T.StructField("completion_date", T.TimestampNTZType()),
        T.StructField("match_duration", T.StringType()),
    ]),
    "match_details": T.StructType([
        T.StructField("match_id", T.LongType()),
        T.StructField("player_gamertag", T.StringType()),
        T.StructField("team_id", T.IntegerType()),
        T.StructField("player_total_kills", T.LongType()),
        T.StructField("player_total_deaths", T.LongType()),
        T.StructField("player_total_assists", T.LongType()),
        T.StructField("did_win", T.IntegerType()),
        T.StructField("total_xp", T.LongType()),
    ]),
    "medals_matches_players": T.StructType([
        T.StructField("match_id", T.LongType()),
        T.StructField("player_gamertag", T.StringType()),
        T.StructField("medal_id", T.LongType()),
        T.StructField("count", T.LongType()),
    ]),
    "medals": T.StructType([
        T.StructField("medal_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("classification", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("difficulty", T.IntegerType()),
    ]),
    "maps": T.StructType([
        T.StructField("map_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` under ``root`` as a stream of files.

    The table may be one file or a folder of part files, on any storage;
    part files added later are new input. A file source only accepts folders
    and patterns, so the name is given as a pattern that matches it alone.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")
