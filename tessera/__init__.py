"""tessera: dimensional and fact data modelling on Spark.

Cumulative dimensions with nested history, type-2 slowly changing
dimensions, deduplicated fact tables, activity date lists and bitmaps,
month-reduced fact arrays and bucketed star joins, all written as
DataFrame jobs that Catalyst plans and Spark runs at scale.
"""

__version__ = "0.1.0"
