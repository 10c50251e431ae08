"""Film actors: the cumulative ``actors`` dimension, its type-2 history
and the reports built on them.

Credits are ``actor_films`` rows with one row kept per (actorid, filmid):
the greatest by votes, then rating, then film (NULLs lowest), then name.
An actor's snapshot of year Y holds every kept credit up to Y, is active
when it has a credit in Y, and is classed by the mean rating of Y's
credits, carrying the last class through years without credits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import QUALITY_THRESHOLDS, classify
from tessera.operators import scd
from tessera.operators.cumulative import (Rule, cumulate_at, cumulate_backfill, cumulate_step,
                                          stage_and_load)
from tessera.operators.dedup import duplicate_keys, keep_first
from tessera.operators.storage import new_location, read_partition, write_partition
from tessera.operators.versions import VersionedTable
from tessera.sources import read_table

# Last year of the actors dimension.
THROUGH = 2021

FILM = T.StructType([
    T.StructField("film", T.StringType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("filmid", T.StringType()),
])

ACTOR_SNAPSHOT = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("actorname", T.StringType()),
    T.StructField("films", T.ArrayType(FILM)),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

ACTOR_RULES = {
    "actorname": Rule("carry", "actorname"),
    "films": Rule("append", "films"),
    "quality_class": Rule("carry", "quality_class"),
    "is_active": Rule("active"),
}

TRACKED = ["quality_class", "is_active"]


def credits(spark: SparkSession, root: str) -> DataFrame:
    """Kept credits: one row per (actorid, filmid).

    Hash-partitioned on actorid once: the dedup window, the yearly rollup
    and every later per-actor window reuse that partitioning.
    """
    films = read_table(spark, root, "actor_films").repartition("actorid")
    order = [F.col(c).desc_nulls_last() for c in ("votes", "rating", "film", "actor")]
    return keep_first(films, ["actorid", "filmid"], order)


def actor_years(kept: DataFrame) -> DataFrame:
    """Per actor and credit year: the year's films (filmid ascending), the
    mean rating, its quality class and the year's name."""
    g = kept.groupBy("actorid", "year").agg(
        F.array_sort(F.collect_list(F.struct("filmid", "film", "votes", "rating"))).alias("_f"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.max("actor").alias("actorname"))
    films = F.transform("_f", lambda x: F.struct(x["film"].alias("film"), x["votes"].alias("votes"),
                                                 x["rating"].alias("rating"),
                                                 x["filmid"].alias("filmid")))
    return g.select("actorid", "year", films.cast(T.ArrayType(FILM)).alias("films"),
                    "avg_rating", classify("avg_rating", QUALITY_THRESHOLDS).alias("quality_class"),
                    "actorname")


def actor_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per actor and film year: films, mean rating and quality class."""
    return actor_years(credits(spark, root)) \
        .select("actorid", "year", "films", "avg_rating", "quality_class")


def actor_snapshots(spark: SparkSession, root: str, through: int = THROUGH,
                    with_films: bool = True) -> DataFrame:
    """Every yearly actors snapshot through ``through``, in closed form.

    Equal to loading the dimension one year at a time. Without films the
    snapshots carry only the class, activity and name, which is all the
    history and class reports need.
    """
    rules = dict(ACTOR_RULES)
    if not with_films:
        rules.pop("films")
    snaps = cumulate_backfill(actor_years(credits(spark, root)), ["actorid"], "year",
                              "current_year", through, rules)
    return snaps


def actor_snapshot_at(spark: SparkSession, root: str, year: int) -> DataFrame:
    """The actors snapshot of one year, without those before it."""
    return cumulate_at(actor_years(credits(spark, root)), ["actorid"], "year", "current_year",
                       year, ACTOR_RULES)


def actors_yearly_load(spark: SparkSession, root: str, through: int = THROUGH,
                       location: str | None = None) -> DataFrame:
    """Build the ``actors`` table one year per step, from the first credit
    year through ``through``, and return every stored snapshot.

    Each step reads only the previous year's snapshot and the year's
    staged credits, and replaces only its own year; a rerun resumes after
    the latest stored year.
    """
    return stage_and_load(actor_years(credits(spark, root)), location or new_location(spark, "actors"),
                          ["actorid"], "year", "current_year", through, ACTOR_RULES, ACTOR_SNAPSHOT)


def actors_latest_snapshot(spark: SparkSession, root: str, through: int = THROUGH
                           ) -> DataFrame:
    """Every actor as of the latest year of the dimension, ``through``."""
    return actor_snapshot_at(spark, root, through) \
        .select(*ACTOR_SNAPSHOT.fieldNames(), "current_year")


def actor_class_distribution(spark: SparkSession, root: str, through: int = THROUGH
                             ) -> DataFrame:
    """Actors per year and quality class, and how many were active."""
    s = actor_snapshots(spark, root, through, with_films=False)
    return s.groupBy("current_year", "quality_class").agg(
        F.count(F.lit(1)).alias("n_actors"), F.count_if("is_active").alias("n_active"))


def actor_class_streaks(spark: SparkSession, root: str, through: int = THROUGH) -> DataFrame:
    """Per actor-year snapshot: whether class or activity changed from the
    previous year, and the run number."""
    s = actor_snapshots(spark, root, through, with_films=False)
    return scd.scd2_streaks(s, ["actorid"], "current_year", TRACKED) \
        .select("actorid", "current_year", "quality_class", "is_active", "changed", "streak")


def actor_activity_transitions(spark: SparkSession, root: str, through: int = THROUGH
                               ) -> DataFrame:
    """Growth accounting per year: new, continuing, returning, stopped and
    dormant actors."""
    s = actor_snapshots(spark, root, through, with_films=False)
    w = Window.partitionBy("actorid").orderBy("current_year")
    prev_active = F.lag("is_active").over(w)
    state = (F.when(prev_active.isNull(), "new")
             .when(F.col("is_active") & prev_active, "continuing")
             .when(F.col("is_active"), "returning")
             .when(prev_active, "stopped")
             .otherwise("dormant"))
    labelled = s.select("current_year", state.alias("state"))
    counts = labelled.groupBy("current_year").agg(
        *[F.count_if(F.col("state") == k).alias(f"n_{k}")
          for k in ("new", "continuing", "returning", "stopped", "dormant")],
        F.count(F.lit(1)).alias("n_total"))
    return counts


def actors_history(spark: SparkSession, root: str, as_of: int = THROUGH) -> DataFrame:
    """The type-2 history of class and activity as of ``as_of``."""
    s = actor_snapshots(spark, root, as_of, with_films=False)
    return scd.scd2_backfill(s, ["actorid"], "current_year", TRACKED, as_of,
                             carry=["actorname"])


HISTORY_COLS = ["actorid", "actorname", "quality_class", "is_active", "start_date",
                "end_date", "current_year"]


def actors_scd_backfill(spark: SparkSession, root: str, as_of: int = THROUGH) -> DataFrame:
    """Build actors_history_scd as of ``as_of`` in one job and store it as
    that as-of partition."""
    table = f"{new_location(spark, 'actors_history_scd')}/table"
    write_partition(actors_history(spark, root, as_of), table, {"current_year": as_of})
    return read_partition(spark, table, {"current_year": as_of}).select(*HISTORY_COLS)


def actors_scd_incremental(spark: SparkSession, root: str, as_of: int = THROUGH) -> DataFrame:
    """Advance the stored history from ``as_of - 1`` to ``as_of`` using
    only that stored history and the ``as_of`` snapshot."""
    table = f"{new_location(spark, 'actors_history_scd')}/table"
    write_partition(actors_history(spark, root, as_of - 1), table, {"current_year": as_of - 1})
    stored = read_partition(spark, table, {"current_year": as_of - 1})
    snapshot = actor_snapshot_at(spark, root, as_of)
    advanced = scd.scd2_incremental(stored, snapshot, ["actorid"], TRACKED, as_of,
                                    carry=["actorname"])
    write_partition(advanced, table, {"current_year": as_of})
    return read_partition(spark, table, {"current_year": as_of}).select(*HISTORY_COLS)


def stored_actors(spark: SparkSession, location: str) -> tuple[VersionedTable, VersionedTable]:
    """The tables kept at ``location``: yearly snapshots, and the history as of each year."""
    snapshot = ("actorid string, actorname string, "
                "films array<struct<film:string,votes:int,rating:float,filmid:string>>, "
                "quality_class string, is_active boolean, current_year int")
    history = ("actorid string, actorname string, quality_class string, is_active boolean, "
               "start_date int, end_date int, current_year int")
    return (VersionedTable(spark, f"{location}/actors", "current_year", snapshot),
            VersionedTable(spark, f"{location}/actors_history_scd", "current_year", history))


def backfill_actors(spark: SparkSession, root: str, location: str, through: int) -> None:
    """Store every snapshot through a year, and the history as of that year."""
    snapshots, history = stored_actors(spark, location)
    snapshots.write_all(actor_snapshots(spark, root, through))
    history.write(actors_history(spark, root, through), through)


def refresh_actors(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Advance the stored snapshots and their history by one year, and return the actors that changed.

    The year is the one after the latest that both tables have, so a run that
    stopped between them is completed first. The difference between the last
    two snapshots drives the history, which its earlier versions outlive.
    """
    snapshots, history = stored_actors(spark, location)
    if history.through() is None:
        raise ValueError(f"no actors stored at {location}")
    year = history.through() + 1
    before = snapshots.read([year - 1])
    if snapshots.through() < year:
        facts = actor_years(credits(spark, root)).filter(F.col("year") == year).drop("year")
        snapshots.write(cumulate_step(before.drop("current_year"), facts, ["actorid"], "current_year", year,
                                      ACTOR_RULES, ACTOR_SNAPSHOT), year)
    changes = scd.snapshot_changes(before, snapshots.read([year]), ["actorid"], TRACKED, ["actorname"])
    history.write(scd.scd2_apply(history.read([year - 1]), changes, ["actorid"], TRACKED, year, ["actorname"]), year)
    return changes.filter(F.col("change") != "carried").select(
        "actorid", "change", F.col("old_quality_class").alias("old_class"),
        F.col("old_is_active").alias("old_active"), F.col("new_quality_class").alias("new_class"),
        F.col("new_is_active").alias("new_active"), F.lit(year).alias("current_year"))


def actor_class_transition_matrix(spark: SparkSession, root: str, as_of: int = THROUGH
                                  ) -> DataFrame:
    """Consecutive version pairs by old and new quality class."""
    return scd.version_transitions(actors_history(spark, root, as_of), ["actorid"],
                                   "quality_class")


def actor_class_as_of(spark: SparkSession, root: str, year: int = 2000,
                      as_of: int = THROUGH) -> DataFrame:
    """Each actor's class and activity in ``year``, read from the history."""
    return scd.version_at(actors_history(spark, root, as_of), year, ["actorid"],
                          ["quality_class", "is_active"])


def actor_history_expand(spark: SparkSession, root: str, as_of: int = THROUGH) -> DataFrame:
    """One row per actor and year covered by the history's versions."""
    return scd.expand_versions(actors_history(spark, root, as_of), ["actorid"],
                               ["quality_class", "is_active"])


def actor_films_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest film year, rows and distinct actors."""
    return read_table(spark, root, "actor_films").agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("actorid").alias("n_actors"))


def actor_films_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Actor-film pairs appearing more than once in the raw credits."""
    return duplicate_keys(read_table(spark, root, "actor_films"), ["actorid", "filmid"])


def actor_films_rating_drift(spark: SparkSession, root: str) -> DataFrame:
    """Re-scraped credits: (actorid, filmid) pairs whose rows disagree on
    votes or rating, with the range of each."""
    g = read_table(spark, root, "actor_films").groupBy("actorid", "filmid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("votes").alias("min_votes"), F.max("votes").alias("max_votes"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
    return g.filter((F.col("min_votes") != F.col("max_votes"))
                    | (F.col("min_rating") != F.col("max_rating")))
