"""Approximate summaries that stay small however large the input grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct values a frequency sketch follows at once.
TRACKED_VALUES = 20_000


def top_k_frequent(df: DataFrame, col: str, k: int, tracked: int = TRACKED_VALUES,
                   count_col: str = "est_hits") -> DataFrame:
    """The ``k`` most frequent values of ``col`` with estimated counts.

    Spark's frequent-items sketch follows up to ``tracked`` values per task
    and merges them, so the shuffle holds one sketch per task. Counts are
    exact while there are fewer distinct values; beyond, an estimate errs
    by a few times the number of rows over ``tracked``. Ranked by estimate.
    """
    found = df.agg(F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(tracked)})").alias("_top"))
    ranked = F.array_sort("_top", lambda a, b: F.when(a["count"] != b["count"],
                          F.signum(b["count"] - a["count"]).cast("int"))
                          .when(a["item"] < b["item"], -1).when(a["item"] > b["item"], 1).otherwise(0))
    return found.select(F.posexplode(ranked).alias("_at", "_e")).select(
        (F.col("_at") + 1).alias("rank"), F.col("_e")["item"].alias(col),
        F.col("_e")["count"].alias(count_col))
