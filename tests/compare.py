"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def normalize(v):
    """A hashable, order-free form of a result value; floats rounded."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(f"{float(v):.9g}")
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        else:
            keys = list(v)
            if all(isinstance(k, str) for k in keys) and not _looks_like_map(v):
                return tuple(normalize(x) for x in v.values())
        return ("map", tuple(sorted((normalize(k), normalize(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


_MAP_MARK = "__map__"


def _looks_like_map(v: dict) -> bool:
    return getattr(v, _MAP_MARK, False)


def duckdb_rows(root: str, sql: str, maps: tuple[str, ...] = ()) -> tuple[list[str], list]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def spark_rows(df: DataFrame, cols: list[str]) -> list:
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm_rows(rows, map_cols: set[int]):
    out = []
    for r in rows:
        vals = []
        for i, x in enumerate(r):
            if i in map_cols and isinstance(x, dict):
                if set(x) == {"key", "value"} and isinstance(x["key"], list):
                    x = dict(zip(x["key"], x["value"]))
                vals.append(("map", tuple(sorted((normalize(k), normalize(y))
                                                 for k, y in x.items()))))
            else:
                vals.append(normalize(x))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_rows(got: list, want: list) -> bool:
    """Equal up to float rounding in the last places, which summation
    order can change."""
    if len(got) != len(want):
        return False
    g = sorted(got, key=lambda r: repr(_coarse(r)))
    w = sorted(want, key=lambda r: repr(_coarse(r)))
    return all(_close(a, b) for a, b in zip(g, w))


def assert_matches_sql(df: DataFrame, root: str, sql: str) -> None:
    """The Spark result holds exactly the rows of ``sql``, as a multiset."""
    cols, expected = duckdb_rows(root, sql)
    assert set(cols) <= set(df.columns), (cols, df.columns)
    map_cols = {i for i, c in enumerate(cols)
                if df.schema[c].dataType.typeName() == "map"}
    got = _norm_rows(spark_rows(df, cols), map_cols)
    want = _norm_rows(expected, map_cols)
    if got != want and not _close_rows(got, want):
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")
