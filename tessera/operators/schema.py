"""The nine declared output tables and conforming frames to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


_S, _I, _L, _B, _D = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DateType()
_FILM = _fields(("film", _S), ("votes", _I), ("rating", T.FloatType()), ("filmid", _S))
_SEASON = _fields(("season", _I), ("gp", _I), ("pts", T.FloatType()), ("reb", T.FloatType()),
                  ("ast", T.FloatType()))
_GAME_MEASURES = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast",
                  "stl", "blk", "turnovers", "pf", "pts", "plus_minus"]

# Declared output tables, by name.
OUTPUT_SCHEMAS: dict[str, T.StructType] = {
    "actors": _fields(("actorid", _S), ("actorname", _S), ("films", T.ArrayType(_FILM)),
                      ("quality_class", _S), ("is_active", _B), ("current_year", _I)),
    "actors_history_scd": _fields(("actorid", _S), ("actorname", _S), ("quality_class", _S),
                                  ("is_active", _B), ("start_date", _I), ("end_date", _I),
                                  ("current_year", _I)),
    "players": _fields(("player_name", _S), ("height", _S), ("college", _S), ("country", _S),
                       ("draft_year", _S), ("draft_round", _S), ("draft_number", _S),
                       ("season_stats", T.ArrayType(_SEASON)), ("scoring_class", _S),
                       ("years_since_last_season", _I), ("current_season", _I)),
    "fct_game_details": _fields(
        ("dim_game_date", _D), ("dim_season", _I), ("dim_team_id", _L), ("dim_player_id", _L),
        ("dim_player_name", _S), ("dim_start_position", _S), ("dim_is_playing_at_home", _B),
        ("dim_did_not_play", _B), ("dim_did_not_dress", _B), ("dim_not_with_team", _B),
        ("m_minutes", T.DoubleType()), *[(f"m_{m}", _I) for m in _GAME_MEASURES]),
    "users_cumulated": _fields(("user_id", _S), ("dates_active", T.ArrayType(_D)), ("date", _D)),
    "user_devices_cumulated": _fields(("user_id", _S), ("device_id", _S), ("browser_type", _S),
                                      ("device_activity_datelist", T.ArrayType(_D)),
                                      ("date", _D)),
    "hosts_cumulated": _fields(("host", _S), ("host_activity_datelist", T.ArrayType(_D)),
                               ("date", _D)),
    "host_activity_reduced": _fields(("host", _S), ("month", _D), ("hit_array", T.ArrayType(_L)),
                                     ("unique_visitors", T.ArrayType(_L))),
    "array_metrics": _fields(("user_id", T.DecimalType(38, 0)), ("month_start", _D),
                             ("metric_name", _S), ("metric_array", T.ArrayType(T.DoubleType()))),
}

# Allowed value classes of string enums, by column name.
ENUM_DOMAINS = {
    "quality_class": ("star", "good", "average", "bad"),
    "scoring_class": ("star", "good", "average", "bad"),
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """A frame does not fit a declared table."""


def _widens(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst or isinstance(src, T.NullType):
        return True
    if isinstance(src, _INTEGRAL) and isinstance(dst, _INTEGRAL):
        return _INTEGRAL.index(type(src)) <= _INTEGRAL.index(type(dst))
    if isinstance(src, (*_INTEGRAL, T.FloatType)) and isinstance(dst, T.DoubleType):
        return True
    if isinstance(src, _INTEGRAL) and isinstance(dst, T.DecimalType):
        return dst.scale == 0 and dst.precision >= 19
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return (dst.scale >= src.scale
                and dst.precision - dst.scale >= src.precision - src.scale)
    return False


def _conform(c: Column, src: T.DataType, dst: T.DataType, path: str) -> Column:
    if isinstance(dst, T.StructType):
        if not isinstance(src, T.StructType):
            raise SchemaMismatch(f"{path}: {src.simpleString()} is not a struct")
        names = {f.name: f for f in src.fields}
        parts = []
        for f in dst.fields:
            if f.name not in names:
                raise SchemaMismatch(f"{path}.{f.name}: missing")
            parts.append(_conform(c[f.name], names[f.name].dataType, f.dataType,
                                  f"{path}.{f.name}").alias(f.name))
        return F.when(c.isNull(), F.lit(None).cast(dst)).otherwise(F.struct(*parts))
    if isinstance(dst, T.ArrayType):
        if not isinstance(src, T.ArrayType):
            raise SchemaMismatch(f"{path}: {src.simpleString()} is not an array")
        return F.transform(c, lambda x: _conform(x, src.elementType, dst.elementType,
                                                 f"{path}[]"))
    if isinstance(dst, T.MapType):
        if not isinstance(src, T.MapType):
            raise SchemaMismatch(f"{path}: {src.simpleString()} is not a map")
        keyed = F.transform_keys(c, lambda k, v: _conform(k, src.keyType, dst.keyType,
                                                          f"{path}.key"))
        return F.transform_values(keyed, lambda k, v: _conform(v, src.valueType,
                                                               dst.valueType, f"{path}.value"))
    if not _widens(src, dst):
        raise SchemaMismatch(f"{path}: {src.simpleString()} does not fit {dst.simpleString()}")
    return c if src == dst else c.cast(dst)


def conform_schema(df: DataFrame, table: str | T.StructType) -> DataFrame:
    """Select, order and cast ``df``'s columns to a declared table, by name
    and recursively through structs, arrays and maps.

    Only lossless casts are made; a missing column or field, a narrowing
    cast or a shape mismatch raises :class:`SchemaMismatch` when the plan is
    built, before any data is read. Extra columns are dropped.
    """
    schema = OUTPUT_SCHEMAS[table] if isinstance(table, str) else table
    src = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in src:
            raise SchemaMismatch(f"{f.name}: missing")
        cols.append(_conform(F.col(f"`{f.name}`"), src[f.name], f.dataType, f.name)
                    .alias(f.name))
    return df.select(*cols)


def enum_violations(df: DataFrame, domains: dict[str, tuple] = ENUM_DOMAINS,
                    null_allowed: bool = False) -> DataFrame:
    """Rows per enum column and value outside its allowed domain, NULL
    included unless allowed, as (column, value, n_rows)."""
    parts = []
    for col, allowed in domains.items():
        if col in df.columns:
            bad = df.filter((F.col(col).isNull() & (not null_allowed)) | ~F.col(col).isin(*allowed))
            parts.append(bad.groupBy(F.col(col).alias("value"))
                         .agg(F.count(F.lit(1)).alias("n_rows"))
                         .select(F.lit(col).alias("column"), "value", "n_rows"))
    out = parts[0] if parts else None
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(df: DataFrame, keys: list[str],
                          domains: dict[str, tuple] | None = None,
                          null_allowed: bool = False) -> DataFrame:
    """What a database with a primary key and enum types would reject:
    repeated key values, key values with a NULL part and enum values
    outside their domain, as (violation, key_value, n_rows).

    Rows are counted per key value with map-side partial aggregation, so a
    hot key costs one row per task before the shuffle.
    """
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    dup = g.filter(F.col("n_rows") > 1).select(F.lit("duplicate").alias("violation"),
                                               text.alias("key_value"), "n_rows")
    nul = g.filter(any_null).select(F.lit("null_key").alias("violation"),
                                    text.alias("key_value"), "n_rows")
    out = dup.unionByName(nul)
    enums = enum_violations(df, domains or ENUM_DOMAINS, null_allowed)
    if enums is not None:
        out = out.unionByName(enums.select(
            F.concat(F.lit("enum:"), F.col("column")).alias("violation"),
            F.coalesce(F.col("value"), F.lit("")).alias("key_value"), "n_rows"))
    return out
