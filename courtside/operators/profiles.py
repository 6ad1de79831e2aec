"""Player and team profiles: Base columns with the Advanced measures beside them.

Base and Advanced arrive as separate sparse rows of one table. Instead of
deduplicating each measure and joining them back (two shuffles), a profile is
one grouped aggregate over the context and id: the latest Base version and the
latest Advanced version of the key are picked side by side, each as the
max_by on LOADED_AT, ties broken by a hash of the picked fields. Rows are
dealt out by key before they are grouped (see `versions.grouped_by_key`), so
the plan has a single exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schema import (
    ADVANCED,
    BASE,
    CONTEXT,
    PER_GAME,
    PLAYER_ADVANCED_METRICS,
    PLAYER_BASE_METRICS,
    PLAYER_PROFILE_ADVANCED,
    PLAYER_PROFILE_COLUMNS,
    PLAYER_STORE_SCHEMA,
    REGULAR_SEASON,
    TEAM_BASE_METRICS,
    TEAM_PROFILE_ADVANCED,
    TEAM_PROFILE_COLUMNS,
    TEAM_STORE_SCHEMA,
)
from courtside.operators.versions import grouped_by_key, version_order_sql
from courtside.operators.windows import first_per_group

PLAYER_BASE_FIELDS = ["TEAM_ID", "PLAYER_NAME", "TEAM_ABBREVIATION", "AGE", "GP", "MIN"] + PLAYER_BASE_METRICS
TEAM_BASE_FIELDS = ["TEAM_NAME", "GP", "W", "L", "W_PCT", "MIN"] + TEAM_BASE_METRICS
_DOUBLES = {f.name for f in PLAYER_STORE_SCHEMA.fields + TEAM_STORE_SCHEMA.fields
            if isinstance(f.dataType, T.DoubleType)}


def _latest_of_measure(measure: str, fields: list[str]) -> Column:
    """The latest version of the key's `measure` row, as a struct of `fields`.

    Ties on LOADED_AT are broken by a hash of the picked fields: rows that
    differ only elsewhere give the same struct, so the result is
    deterministic without hashing every column.
    """
    is_measure = f"MEASURE = '{measure}'"
    value = f"CASE WHEN {is_measure} THEN struct({', '.join(fields)}) END"
    order = f"CASE WHEN {is_measure} THEN {version_order_sql(fields)} END"
    return F.expr(f"max_by({value}, {order})")


def _clean(expr: str, name: str) -> str:
    return f"nanvl({expr}, CAST(NULL AS DOUBLE)) AS {name}" if name in _DOUBLES else f"{expr} AS {name}"


def player_profiles(player_stats: DataFrame) -> DataFrame:
    """One row per latest Base row of a player, with six Advanced ratings
    from the latest Advanced row of the same context, team and player (null
    when there is none). Advanced-only players are absent."""
    key = CONTEXT + ["PLAYER_ID"]
    grouped = (
        grouped_by_key(player_stats.where(F.col("MEASURE").isin(BASE, ADVANCED)), key)
        .agg(_latest_of_measure(BASE, PLAYER_BASE_FIELDS).alias("b"),
             _latest_of_measure(ADVANCED, ["TEAM_ID"] + PLAYER_PROFILE_ADVANCED).alias("a"))
        .where(F.col("b").isNotNull())
    )
    exprs = {c: c for c in key}
    exprs.update({c: f"b.{c}" for c in PLAYER_BASE_FIELDS})
    exprs.update({c: f"CASE WHEN a.TEAM_ID = b.TEAM_ID THEN a.{c} END" for c in PLAYER_PROFILE_ADVANCED})
    return grouped.selectExpr(*[_clean(exprs[c], c) for c in PLAYER_PROFILE_COLUMNS])


def team_profiles(team_stats: DataFrame) -> DataFrame:
    """One row per latest Base row of a team, with twelve Advanced measures
    from the latest Advanced row of the same context and team. Nothing is
    summed: a team profile is the service's own season line."""
    key = CONTEXT + ["TEAM_ID"]
    grouped = (
        grouped_by_key(team_stats.where(F.col("MEASURE").isin(BASE, ADVANCED)), key)
        .agg(_latest_of_measure(BASE, TEAM_BASE_FIELDS).alias("b"),
             _latest_of_measure(ADVANCED, TEAM_PROFILE_ADVANCED).alias("a"))
        .where(F.col("b").isNotNull())
    )
    exprs = {c: c for c in key}
    exprs.update({c: f"b.{c}" for c in TEAM_BASE_FIELDS})
    exprs.update({c: f"a.{c}" for c in TEAM_PROFILE_ADVANCED})
    return grouped.selectExpr(*[_clean(exprs[c], c) for c in TEAM_PROFILE_COLUMNS])


def measure_slice(player_stats: DataFrame) -> DataFrame:
    """The latest Advanced row of every player key, projected to the context,
    team, player and the fifteen Advanced metrics."""
    key = CONTEXT + ["PLAYER_ID"]
    fields = ["TEAM_ID"] + PLAYER_ADVANCED_METRICS
    picked = (
        grouped_by_key(player_stats.where(F.col("MEASURE") == ADVANCED), key)
        .agg(F.expr(f"max_by(struct({', '.join(fields)}), {version_order_sql(fields)})").alias("a"))
    )
    out = CONTEXT + ["TEAM_ID", "PLAYER_ID"] + PLAYER_ADVANCED_METRICS
    return picked.selectExpr(*[_clean(c if c in key else f"a.{c}", c) for c in out])


ONE_ROW_PER_TEAM_COLUMNS = ["SEASON", "LEAGUE_ID"] + [c for c in TEAM_PROFILE_COLUMNS if c not in CONTEXT]


def one_row_per_team(team_stats: DataFrame, season_type: str = REGULAR_SEASON, per_mode: str = PER_GAME) -> DataFrame:
    """The single record a team lookup returns: the regular-season per-game
    profile of a team and season with the most games, ties to the smallest
    LEAGUE_ID (the pool team has one profile per league)."""
    profiles = team_profiles(
        team_stats.where((F.col("SEASON_TYPE") == season_type) & (F.col("PER_MODE") == per_mode))
    )
    one = first_per_group(profiles, ["SEASON", "TEAM_ID"], [F.col("GP").desc_nulls_last(), F.col("LEAGUE_ID").asc()])
    return one.select(*ONE_ROW_PER_TEAM_COLUMNS)
