"""Column expressions: class labels, id text, clock minutes and bitmaps.

Everything here builds a Column from Spark's built-in functions, so it
compiles into whole-stage code or, for the array folds, runs as an
interpreted expression inside the JVM. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels by strict lower bound, highest first; anything else is "bad".
# Film quality by mean rating.
QUALITY_THRESHOLDS = (("star", 8), ("good", 7), ("average", 6))
# Player scoring by points per game.
SCORING_THRESHOLDS = (("star", 20), ("good", 15), ("average", 10))

BITMAP_DAYS = 32


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(measure: str | Column, thresholds=QUALITY_THRESHOLDS,
             default: str = "bad") -> Column:
    """Label ``measure`` by the first threshold it strictly exceeds.

    A NULL measure exceeds nothing and gets ``default``.
    """
    m = _col(measure)
    expr = None
    for label, bound in thresholds:
        expr = (F.when(m > bound, label) if expr is None
                else expr.when(m > bound, label))
    return expr.otherwise(default)


def id_text(c: str | Column) -> Column:
    """An unsigned id held as decimal(38,0), written as plain decimal digits."""
    return _col(c).cast("string")


def same_as(a: Column, b: Column) -> Column:
    """Null-safe equality: NULL equals NULL and differs from any value."""
    return a.eqNullSafe(b)


def clock_minutes(c: str | Column) -> Column:
    """Minutes played from a clock string such as ``34:30`` or ``34``.

    The part before the first colon is minutes, the part after it seconds
    (0 without a colon). NULL, empty or non-numeric parts give NULL.
    """
    s = _col(c)
    colon = F.instr(s, ":")
    minutes = F.when(colon > 0, F.substring_index(s, ":", 1)).otherwise(s).try_cast("double")
    seconds = F.when(colon > 0, F.substr(s, colon + 1).try_cast("double")).otherwise(F.lit(0.0))
    return minutes + seconds / 60.0


def first_of_month(c: str | Column) -> Column:
    """The first day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def datelist_bits(dates: str | Column, as_of: str | Column,
                  days: int = BITMAP_DAYS) -> Column:
    """Fold a list of active dates into a ``days``-bit integer.

    A date aged ``a`` days before ``as_of`` sets bit ``days - 1 - a``, so
    the most significant bit is ``as_of`` itself. Dates outside ages
    0 .. days-1 are ignored. Repeated dates set their bit once.
    """
    d = F.array_distinct(_col(dates))
    ref = _col(as_of)
    ages = F.transform(d, lambda x: F.datediff(ref, x))
    kept = F.filter(ages, lambda a: (a >= 0) & (a < days))
    return F.aggregate(
        kept, F.lit(0).cast("long"),
        lambda acc, a: acc.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(days - 1) - a)),
    )


def bitmap_string(bits: str | Column, days: int = BITMAP_DAYS) -> Column:
    """The bitmap as ``days`` binary digits with leading zeros."""
    return F.lpad(F.bin(_col(bits)), days, "0")


def window_mask(first_age: int, last_age: int, days: int = BITMAP_DAYS) -> int:
    """The bit mask selecting ages ``first_age`` .. ``last_age``."""
    mask = 0
    for age in range(first_age, last_age + 1):
        mask |= 1 << (days - 1 - age)
    return mask


def mask_any(bits: str | Column, mask: int) -> Column:
    """True when any bit of ``mask`` is set in ``bits``."""
    return _col(bits).bitwiseAND(F.lit(mask).cast("long")) != 0
