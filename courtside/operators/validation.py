"""Store checks: repeated keys, per-partition counts, measure coverage and
player counts, as the manual checks after each harvest did them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.schema import ADVANCED, BASE, CONTEXT, TAGS


def _key_duplicates(df: DataFrame, id_col: str, table: str) -> DataFrame:
    # Rows are dealt out by key once; that serves both the distinct rows and the keys.
    versions = df.repartition(*TAGS, id_col).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    per_key = versions.groupBy(*TAGS, id_col).agg(
        F.sum("_copies").alias("copies"),
        F.count("*").alias("versions"),
        F.max("LOADED_AT").alias("latest_loaded_at"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        F.lit(table).alias("table"), *TAGS, F.col(id_col).alias("entity_id"),
        "copies", "versions", "latest_loaded_at")


def store_key_duplicates(player_stats: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Every key stored more than once, with copies, distinct versions and
    the latest load time."""
    return _key_duplicates(player_stats, "PLAYER_ID", "player_stats").unionByName(
        _key_duplicates(team_stats, "TEAM_ID", "team_stats"))


def store_partition_counts(player_stats: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Rows, distinct players and teams and last load per pull partition."""
    players = player_stats.groupBy(*TAGS).agg(
        F.count("*").alias("rows"),
        F.countDistinct("PLAYER_ID").alias("players"),
        F.countDistinct("TEAM_ID").alias("teams"),
        F.max("LOADED_AT").alias("last_loaded_at"),
    ).select(F.lit("player_stats").alias("table"), *TAGS, "rows", "players", "teams", "last_loaded_at")
    teams = team_stats.groupBy(*TAGS).agg(
        F.count("*").alias("rows"),
        F.countDistinct("TEAM_ID").alias("teams"),
        F.max("LOADED_AT").alias("last_loaded_at"),
    ).select(F.lit("team_stats").alias("table"), *TAGS, "rows", F.lit(None).cast("long").alias("players"),
             "teams", "last_loaded_at")
    return players.unionByName(teams)


def _coverage(df: DataFrame, key: list[str], entity: str, id_col: str) -> DataFrame:
    per_key = df.groupBy(*key).agg(F.min("MEASURE").alias("_lo"), F.max("MEASURE").alias("_hi"))
    only = per_key.where((F.col("_lo") == F.col("_hi")) & F.col("_lo").isin(BASE, ADVANCED))
    missing = F.when(F.col("_lo") == BASE, F.lit(ADVANCED)).otherwise(F.lit(BASE))
    return only.select(F.lit(entity).alias("entity"), *CONTEXT, "TEAM_ID",
                       F.col(id_col).alias("entity_id"), missing.alias("missing"))


def measure_coverage(player_stats: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Profile keys stored with only one of the two measures."""
    return _coverage(player_stats, CONTEXT + ["TEAM_ID", "PLAYER_ID"], "players", "PLAYER_ID").unionByName(
        _coverage(team_stats, CONTEXT + ["TEAM_ID"], "teams", "TEAM_ID"))


def player_counts(player_stats: DataFrame) -> DataFrame:
    """Distinct players and teams with Base rows per context."""
    return player_stats.where(F.col("MEASURE") == BASE).groupBy(*CONTEXT).agg(
        F.countDistinct("PLAYER_ID").alias("players"), F.countDistinct("TEAM_ID").alias("teams"))
