"""Reports on how users come back, switch browsers and add up over days.

They read the same date lists and metric arrays as the loads in
:mod:`tessera.plans.web` store, in closed form.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import reduced
from tessera.plans import web
from tessera.sources import read_table


def metric_daily_totals(spark: SparkSession, root: str, through: dt.date = web.SPAN_END) -> DataFrame:
    """Site-wide total of each metric per day, idle days of a stored month included."""
    days = reduced.unnest_days(web.array_metrics(spark, root, through), ["metric_name"],
                               "month_start", "metric_array", date_col="day")
    return days.groupBy("metric_name", "day").agg(F.sum("value").alias("value"))


def user_retention_cohorts(spark: SparkSession, root: str, as_of: dt.date = web.SPAN_END
                           ) -> DataFrame:
    """Of the users first seen on a day, how many are active again each number of days later.

    Lists shrink to counts per cohort and day before the cohort sizes join,
    so the last step handles a row per pair of days.
    """
    users = web.users_snapshot(spark, root, as_of)
    days = users.select(F.array_min("dates_active").alias("cohort_date"),
                        F.explode("dates_active").alias("day"))
    counts = (days.groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_since_first"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # everyone is active on the first day
    size = F.max(F.when(F.col("days_since_first") == 0, F.col("n_active"))) \
        .over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_date", "days_since_first", "cohort_size", "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def device_browser_switches(spark: SparkSession, root: str) -> DataFrame:
    """Users whose browsers differ, as a set, from those of their previous active day."""
    return browser_switches(web.device_active_pairs(spark, root))


def browser_switches(active: DataFrame) -> DataFrame:
    """`device_browser_switches` for (user_id, browser_type, event_date) rows."""
    days = active.groupBy("user_id", "event_date").agg(
        F.array_sort(F.collect_set("browser_type")).alias("browsers_after"))
    by_day = Window.partitionBy("user_id").orderBy("event_date")
    compared = days.withColumns({"previous_date": F.lag("event_date").over(by_day),
                                 "browsers_before": F.lag("browsers_after").over(by_day)})
    return compared.filter(F.col("browsers_before") != F.col("browsers_after")).select(
        "user_id", F.col("event_date").alias("switch_date"), "previous_date",
        "browsers_before", "browsers_after")


def signups_by_first_referrer(spark: SparkSession, root: str) -> DataFrame:
    """Which sites bring users who sign up: users, sign-ups and mean hours to the first one, by source.

    A user's source is the site in the referrer of the earliest hit, or
    'direct'. One aggregation per user finds it and the first sign-up.
    """
    site = F.lower(F.regexp_extract(F.coalesce("referrer", F.lit("")), r"(?s)^(?:(?!://).)*+://([^/?#]*+)", 1))
    named = F.coalesce(F.contains(F.col("referrer"), F.lit("://")), F.lit(False))
    signup = F.regexp_extract("url", r"(?s)^([^?#]*+)", 1) == "/signup"
    hits = read_table(spark, root, "web_events").filter(F.col("user_id").isNotNull()).select(
        "user_id", F.struct("event_time", F.when(named, site).otherwise("direct").alias("source")).alias("hit"),
        F.when(signup, F.col("event_time")).alias("signup"))
    users = hits.groupBy("user_id").agg(F.min("hit").alias("first"), F.min("signup").alias("signup"))
    hours = F.timestamp_diff("MICROSECOND", F.col("first.event_time"), F.col("signup")) / 3.6e9
    return users.groupBy(F.col("first.source").alias("source")).agg(
        F.count(F.lit(1)).alias("n_users"), F.count("signup").alias("n_signups"),
        (F.count("signup") / F.count(F.lit(1))).alias("signup_share"), F.avg(hours).alias("mean_hours"))
