"""Team lists: league labels, the team picker of the latest season, and
per-season and per-league variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.leagues import league_label
from courtside.operators.seasons import latest_season_value
from courtside.operators.windows import position_in_group
from courtside.schema import BASE, LEAGUE_LABELS

def _name_order() -> list:
    return [F.col("TEAM_NAME").asc_nulls_last(), F.col("TEAM_ID").asc()]

# Team-list key of a league value that keeps every team.
_ALL = "*"


def league_labels(team_stats: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Every TEAM_ID stored in either table with its league by id range."""
    ids = team_stats.select("TEAM_ID").unionByName(player_stats.select("TEAM_ID")).distinct()
    return ids.select("TEAM_ID", league_label("TEAM_ID").alias("league"))


def teams_for_leagues(leagues: DataFrame, team_stats: DataFrame) -> DataFrame:
    """The team list for every distinct value of `leagues.league`.

    Candidates are the distinct (TEAM_ID, TEAM_NAME) of Base rows in the team
    table's latest season (over all leagues). A null league asks for NBA; the
    three labels keep their teams; any other string keeps all teams. The
    league value maps to a selector key so the match is an equi-join.
    """
    latest = latest_season_value(team_stats).scalar()
    candidates = (
        team_stats.where((F.col("MEASURE") == BASE) & (F.col("SEASON") == latest))
        .select("TEAM_ID", "TEAM_NAME").distinct()
        .select("TEAM_ID", "TEAM_NAME",
                F.explode(F.array(league_label("TEAM_ID"), F.lit(_ALL))).alias("_selector"))
        .where(F.col("_selector").isNotNull())
    )
    wanted = leagues.select("league").distinct().withColumn(
        "_selector",
        F.when(F.col("league").isNull(), F.lit("NBA"))
        .when(F.col("league").isin(*LEAGUE_LABELS), F.col("league"))
        .otherwise(F.lit(_ALL)),
    )
    joined = wanted.join(candidates, "_selector").select("league", "TEAM_ID", "TEAM_NAME")
    return position_in_group(joined, ["league"], _name_order())


def teams_by_season(team_stats: DataFrame) -> DataFrame:
    """Teams of every league label and season, by name."""
    teams = (
        team_stats.where(F.col("MEASURE") == BASE)
        .select(league_label("TEAM_ID").alias("league"), "SEASON", "TEAM_ID", "TEAM_NAME")
        .where(F.col("league").isNotNull())
        .distinct()
    )
    return position_in_group(teams, ["league", "SEASON"], _name_order())


def teams_latest_by_league(team_stats: DataFrame) -> DataFrame:
    """Each league label's teams in that label's own latest season."""
    labelled = (
        team_stats.where(F.col("MEASURE") == BASE)
        .select(league_label("TEAM_ID").alias("league"), "SEASON", "TEAM_ID", "TEAM_NAME")
        .where(F.col("league").isNotNull())
    )
    # At most one row per label: a bounded table, safe to broadcast.
    latest = labelled.groupBy("league").agg(F.max("SEASON").alias("SEASON"))
    teams = labelled.join(F.broadcast(latest), ["league", "SEASON"], "left_semi").distinct()
    return position_in_group(teams, ["league"], _name_order()).select(
        "league", "SEASON", "TEAM_ID", "TEAM_NAME", "position")
