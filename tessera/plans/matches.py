"""Match analytics: bucketed match facts, medal and map lookups, top-k
reports and the stored size of the player-match aggregate by sort order.

Repeated rows count once in every table. The three match facts are
stored bucketed on match_id, so joins and aggregations on match_id read
them without a shuffle. Medals are aggregated per (match, player) before
they meet the player rows, so they never multiply kills. The medal and
map lookup tables are broadcast after a size check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.operators.layout import (MATCH_BUCKETS, bucketed_joins,
                                      sort_layout_sizes, store_bucketed)
from tessera.operators.storage import new_location
from tessera.sources import read_table

KILLING_SPREE = "Killing Spree"

# Within-partition sort orders compared by sort_layout_sizes; [] is unsorted.
LAYOUT_CANDIDATES = {
    "playlist_id,map_id": ["playlist_id", "map_id"],
    "map_id,playlist_id": ["map_id", "playlist_id"],
    "match_id": ["match_id"],
    "none": [],
}


class MatchTables:
    """The three match facts and the two lookup tables, for one job run.

    With ``stored``, each fact that the job uses is first stored bucketed on
    match_id, which pays when several joins follow. A single report reads
    the raw tables instead and writes nothing; it drops repeated rows by
    their key, so only the key and the columns in use leave the scan.
    """

    # Rows that are equal in these columns are copies of one row.
    KEYS = {
        "matches": ["match_id"],
        "match_details": ["match_id", "player_gamertag"],
        "medals_matches_players": ["match_id", "player_gamertag", "medal_id"],
    }

    def __init__(self, spark: SparkSession, root: str, buckets: int = MATCH_BUCKETS,
                 stored: bool = True):
        self.spark, self.root, self.buckets, self.stored = spark, root, buckets, stored
        self.location = new_location(spark, "match_facts")

    def _fact(self, name: str) -> DataFrame:
        raw = read_table(self.spark, self.root, name)
        if not self.stored:
            # one shuffle on match_id serves this, the joins and any sums per match
            return raw.repartition("match_id").dropDuplicates(self.KEYS[name])
        return store_bucketed(raw, name, f"{self.location}/{name}", "match_id", self.buckets)

    @cached_property
    def details(self) -> DataFrame:
        return self._fact("match_details")

    @cached_property
    def matches(self) -> DataFrame:
        return self._fact("matches")

    @cached_property
    def medal_rows(self) -> DataFrame:
        return self._fact("medals_matches_players")

    @cached_property
    def medals(self) -> DataFrame:
        names = read_table(self.spark, self.root, "medals")
        return broadcast_if_small(names.select("medal_id", F.col("name").alias("medal_name")))

    @cached_property
    def maps(self) -> DataFrame:
        names = read_table(self.spark, self.root, "maps")
        return broadcast_if_small(names.select("map_id", F.col("name").alias("map_name")))

    def known_details(self) -> DataFrame:
        """Player rows of matches present in matches (bucketed semi join)."""
        return self.details.join(self.matches.select("match_id"), "match_id", "left_semi")

    def played_matches(self) -> DataFrame:
        """Matches with at least one player row."""
        details = self.details if self.stored else read_table(self.spark, self.root, "match_details")
        return self.matches.join(details.select("match_id"), "match_id", "left_semi")

    def medal_totals(self) -> DataFrame:
        """Per (match, player): distinct medal types and their total count,
        aggregated inside each bucket."""
        return self.medal_rows.groupBy("match_id", "player_gamertag").agg(
            F.count_distinct("medal_id").alias("n_medal_types"),
            F.sum("count").cast("long").alias("total_medals"))

    def player_facts(self) -> DataFrame:
        """One row per player per match with match attributes and medal totals."""
        m = self.matches.select("match_id", "playlist_id", "map_id")
        d = self.details.select("match_id", "player_gamertag",
                                F.col("player_total_kills").alias("kills"),
                                F.col("player_total_deaths").alias("deaths"))
        facts = d.join(m, "match_id", "inner").join(self.medal_totals(),
                                                     ["match_id", "player_gamertag"], "left")
        return facts.select("match_id", "player_gamertag", "playlist_id", "map_id", "kills",
                            "deaths",
                            F.coalesce("n_medal_types", F.lit(0)).cast("long").alias("n_medal_types"),
                            F.coalesce("total_medals", F.lit(0)).cast("long").alias("total_medals"))

    def store_player_facts(self) -> DataFrame:
        """Compute and store the player facts; return the stored table.

        The join on (match_id, player) reuses the buckets on match_id, which
        needs partial-key co-partitioning while the plan runs.
        """
        path = f"{self.location}/match_player_facts"
        with bucketed_joins(self.spark):
            self.player_facts().write.parquet(path)
        return self.spark.read.parquet(path)

    def named_medals(self) -> DataFrame:
        """Medal rows with the medal name, the match's map and its name."""
        m = self.matches.select("match_id", "map_id")
        rows = self.medal_rows.join(m, "match_id", "inner").join(self.medals, "medal_id", "inner")
        return rows.join(self.maps, "map_id", "left").select(
            "match_id", "player_gamertag", "medal_id", "medal_name", "map_id", "map_name",
            F.col("count").alias("medal_count"))


def _top(df: DataFrame, order: list, k: int = 1) -> DataFrame:
    return df.orderBy(*order).limit(k)


def kills_by_player(tables: MatchTables) -> DataFrame:
    """Mean kills and rows per player over known matches, NULL kills ignored."""
    d = tables.known_details().filter(F.col("player_total_kills").isNotNull())
    return d.groupBy("player_gamertag").agg(
        F.avg(F.col("player_total_kills").cast("double")).alias("avg_kills"),
        F.count(F.lit(1)).alias("n_matches"))


def matches_by_playlist(tables: MatchTables) -> DataFrame:
    return tables.played_matches().groupBy("playlist_id") \
        .agg(F.count_distinct("match_id").alias("n_matches"))


def matches_by_map(tables: MatchTables) -> DataFrame:
    played = tables.played_matches().join(tables.maps, "map_id", "inner")
    return played.groupBy("map_id", "map_name").agg(F.count_distinct("match_id").alias("n_matches"))


def killing_spree_by_map(tables: MatchTables, medal: str = KILLING_SPREE) -> DataFrame:
    named = tables.named_medals().filter((F.col("medal_name") == medal)
                                         & F.col("map_name").isNotNull())
    return named.groupBy("map_id", "map_name").agg(F.sum("medal_count").cast("long")
                                                   .alias("n_medals"))


def top_kills_per_game(spark: SparkSession, root: str) -> DataFrame:
    """The player with the highest mean kills per match."""
    k = kills_by_player(MatchTables(spark, root, stored=False))
    return _top(k, [F.col("avg_kills").desc(), F.col("player_gamertag").asc()])


def top_playlist(spark: SparkSession, root: str) -> DataFrame:
    """The playlist with the most played matches."""
    return _top(matches_by_playlist(MatchTables(spark, root, stored=False)),
                [F.col("n_matches").desc(), F.col("playlist_id").asc()])


def top_map(spark: SparkSession, root: str) -> DataFrame:
    """The map with the most played matches."""
    return _top(matches_by_map(MatchTables(spark, root, stored=False)),
                [F.col("n_matches").desc(), F.col("map_id").asc()])


def top_map_for_killing_spree(spark: SparkSession, root: str) -> DataFrame:
    """The map on which the most Killing Spree medals were earned."""
    return _top(killing_spree_by_map(MatchTables(spark, root, stored=False)),
                [F.col("n_medals").desc(), F.col("map_id").asc()])


def match_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    """The four match questions as (question, answer, value) rows.

    Runs on the bucketed facts and also stores the per-player aggregate
    under each candidate sort order with its size report.
    """
    t = MatchTables(spark, root)
    k = kills_by_player(t).select(F.lit("most_kills_per_game").alias("question"),
                                  F.col("player_gamertag").alias("answer"),
                                  F.col("avg_kills").alias("value"))
    p = matches_by_playlist(t).select(F.lit("most_played_playlist").alias("question"),
                                      F.col("playlist_id").alias("answer"),
                                      F.col("n_matches").cast("double").alias("value"))
    m = matches_by_map(t).select(F.lit("most_played_map").alias("question"),
                                 F.col("map_name").alias("answer"),
                                 F.col("n_matches").cast("double").alias("value"))
    s = killing_spree_by_map(t).select(F.lit("most_killing_spree_map").alias("question"),
                                       F.col("map_name").alias("answer"),
                                       F.col("n_medals").cast("double").alias("value"))
    answers = [_top(x, [F.col("value").desc(), F.col("answer").asc()]) for x in (k, p, m, s)]
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    report_path = f"{t.location}/sort_layout_sizes"
    sort_layout_sizes(t.store_player_facts(), LAYOUT_CANDIDATES, f"{t.location}/layouts",
                      "match_id").write.parquet(report_path)
    return out


def match_player_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per player per known match, with medal totals and no fan-out."""
    return MatchTables(spark, root).store_player_facts()


def match_medals_named(spark: SparkSession, root: str) -> DataFrame:
    """Medal awards with medal name, map id and map name attached."""
    return MatchTables(spark, root, stored=False).named_medals()


def medal_totals_by_map(spark: SparkSession, root: str) -> DataFrame:
    """Total medals per map and medal type, with distinct player-matches."""
    named = MatchTables(spark, root, stored=False).named_medals().filter(F.col("map_name").isNotNull())
    return named.groupBy("map_id", "medal_id").agg(
        F.first("map_name").alias("map_name"), F.first("medal_name").alias("medal_name"),
        F.sum("medal_count").cast("long").alias("total_count"),
        F.count_distinct("match_id", "player_gamertag").alias("n_players"))


def top_killers_by_playlist(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per playlist, the ``k`` players with the highest mean kills.

    The rank filter is planned as a group limit before and after the
    shuffle on playlist, so a dominant playlist sends only ``k`` rows per
    task across the network.
    """
    t = MatchTables(spark, root, stored=False)
    d = (t.known_details().filter(F.col("player_total_kills").isNotNull())
         .join(t.matches.select("match_id", "playlist_id"), "match_id", "inner"))
    per = d.groupBy("playlist_id", "player_gamertag").agg(
        F.avg(F.col("player_total_kills").cast("double")).alias("avg_kills"),
        F.count(F.lit(1)).alias("n_matches"))
    w = Window.partitionBy("playlist_id").orderBy(F.col("avg_kills").desc(),
                                                  F.col("player_gamertag").asc())
    ranked = per.withColumn("rank_in_playlist", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank_in_playlist") <= k) \
        .select("playlist_id", "rank_in_playlist", "player_gamertag", "avg_kills", "n_matches")


def playlist_map_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Played matches per playlist and map, with mean players per match."""
    t = MatchTables(spark, root, stored=False)
    players = t.details.groupBy("match_id").agg(
        F.count_distinct("player_gamertag").alias("_players"))
    played = t.matches.select("match_id", "playlist_id", "map_id").join(players, "match_id",
                                                                        "inner")
    g = played.groupBy("playlist_id", "map_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.avg(F.col("_players").cast("double")).alias("avg_players"))
    return g.join(t.maps, "map_id", "left").select("playlist_id", "map_id", "map_name",
                                                   "n_matches", "avg_players")


def sort_layout_sizes_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored size of the per-player match aggregate by sort order."""
    t = MatchTables(spark, root)
    return sort_layout_sizes(t.store_player_facts(), LAYOUT_CANDIDATES,
                             f"{t.location}/layouts", "match_id")
