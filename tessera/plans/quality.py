"""Cross-table checks: declared keys of the raw inputs and conformance of
computed frames to the declared output tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.publishing import publish
from tessera.operators.schema import OUTPUT_SCHEMAS, conform_schema
from tessera.operators.storage import new_location
from tessera.plans import actors, games, players, web
from tessera.sources import read_table

# Declared key of each raw input that has one.
SOURCE_KEYS = {
    "actor_films": ["actorid", "filmid"],
    "player_seasons": ["player_name", "season"],
    "games": ["game_id"],
    "game_details": ["game_id", "team_id", "player_id"],
    "devices": ["device_id"],
    "matches": ["match_id"],
    "match_details": ["match_id", "player_gamertag"],
    "medals_matches_players": ["match_id", "player_gamertag", "medal_id"],
}


# Declared key of each output table.
OUTPUT_KEYS = {
    "actors": ["actorid", "current_year"],
    "actors_history_scd": ["actorid", "start_date"],
    "players": ["player_name", "current_season"],
    "fct_game_details": ["dim_game_date", "dim_team_id", "dim_player_id"],
    "users_cumulated": ["user_id", "date"],
    "user_devices_cumulated": ["user_id", "device_id", "browser_type", "date"],
    "hosts_cumulated": ["host", "date"],
    "host_activity_reduced": ["host", "month"],
    "array_metrics": ["user_id", "month_start", "metric_name"],
}


def key_text(parts: list[str]) -> Column:
    """Key parts as text joined by '|', NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts])


def key_violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values of ``df`` that repeat or have a NULL part, one row per
    value and kind of violation, with the rows carrying that value."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    kinds = F.filter(F.array(F.when(F.col("n_rows") > 1, F.lit("duplicate")),
                             F.when(any_null, F.lit("null_key"))),
                     lambda x: x.isNotNull())
    return g.select(F.lit(table).alias("table_name"), key_text(keys).alias("key_value"),
                    F.explode(kinds).alias("violation"), "n_rows")


def source_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL-part key values of every raw input with a declared key."""
    out = None
    for table, keys in SOURCE_KEYS.items():
        v = key_violations(read_table(spark, root, table).select(*keys), table, keys)
        out = v if out is None else out.unionByName(v)
    return out


def computed_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each declared output table computed from the raw inputs."""
    return {
        "actors": actors.actor_snapshots(spark, root),
        "actors_history_scd": actors.actors_history(spark, root),
        "players": players.player_snapshots(spark, root),
        "fct_game_details": games.game_facts(spark, root),
        "users_cumulated": web.users_snapshot(spark, root),
        "user_devices_cumulated": web.user_devices_snapshot(spark, root),
        "hosts_cumulated": web.hosts_snapshot(spark, root),
        "host_activity_reduced": web.host_activity_reduced(spark, root),
        "array_metrics": web.array_metrics(spark, root),
    }


def output_schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """Conform every computed output to its declared table and report, per
    table, its column count and rows; a frame that does not fit raises."""
    out = None
    for name, df in computed_outputs(spark, root).items():
        conformed = conform_schema(df, name)
        row = conformed.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.lit(len(OUTPUT_SCHEMAS[name].fields)).alias("n_columns"), "n_rows")
        out = row if out is None else out.unionByName(row)
    return out


def warehouse_publish(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Build all output tables, check each against its key and class values,
    and publish those that pass. At the ``location`` of an earlier run, the
    published version of a failing table stays."""
    tables = {name: conform_schema(df, name) for name, df in computed_outputs(spark, root).items()}
    return publish(tables, OUTPUT_KEYS, location or new_location(spark, "warehouse"))
