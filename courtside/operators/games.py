"""Figures from the log of single games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def team_games(games: DataFrame) -> DataFrame:
    """Two rows for each game that was decided, one for each side.

    Repeated rows count once; games without points or ended level are left out.
    """
    played = games.where("HOME_PTS <> AWAY_PTS").dropDuplicates(["GAME_ID"])
    side = lambda own, other: F.struct(F.col(f"{own}_TEAM_ID").alias("TEAM_ID"), F.col(f"{other}_TEAM_ID").alias("OPPONENT_ID"), F.lit(own.lower()).alias("side"), F.col(f"{own}_PTS").alias("points"), F.col(f"{other}_PTS").alias("conceded"))
    rows = played.select("GAME_ID", "LEAGUE_ID", "SEASON", "GAME_DATE", F.explode(F.array(side("HOME", "AWAY"), side("AWAY", "HOME"))).alias("s"))
    return rows.select("GAME_ID", "LEAGUE_ID", "SEASON", "GAME_DATE", "s.*", (F.col("s.points") > F.col("s.conceded")).cast("int").alias("won")).where("TEAM_ID is not null")


def _record() -> list:
    return [F.count("*").alias("games"), F.sum("won").alias("wins"), F.avg("won").alias("win_share"), F.avg("points").alias("points"), F.avg("conceded").alias("conceded")]


def home_away_splits(games: DataFrame) -> DataFrame:
    """Record and mean points of each team, league and season, at home and away."""
    return team_games(games).groupBy("LEAGUE_ID", "SEASON", "TEAM_ID", "side").agg(*_record())


def recent_form(games: DataFrame, last: int = 10) -> DataFrame:
    """Record and mean points of each team's last games of a season in a league; games of one day go by id."""
    latest = Window.partitionBy("LEAGUE_ID", "SEASON", "TEAM_ID").orderBy(F.col("GAME_DATE").desc_nulls_last(), F.col("GAME_ID").desc())
    recent = team_games(games).withColumn("back", F.row_number().over(latest)).where(F.col("back") <= last)
    return recent.groupBy("LEAGUE_ID", "SEASON", "TEAM_ID").agg(*_record())


def strength_of_schedule(games: DataFrame) -> DataFrame:
    """Mean share of wins of each team's opponents, one for each game, in their games against others."""
    rows = team_games(games)
    whole = rows.groupBy("LEAGUE_ID", "SEASON", F.col("TEAM_ID").alias("OPPONENT_ID")).agg(F.count("*").alias("n"), F.sum("won").alias("w"))
    pairs = rows.groupBy("LEAGUE_ID", "SEASON", "TEAM_ID", "OPPONENT_ID").agg(F.count("*").alias("met"), F.sum("won").alias("beaten")).join(whole, ["LEAGUE_ID", "SEASON", "OPPONENT_ID"])
    # An opponent's games against this team say nothing about the rest of its strength.
    others = F.col("n") - F.col("met")
    share = F.when(others > 0, (F.col("w") - (F.col("met") - F.col("beaten"))) / others)
    weight = F.when(others > 0, F.col("met"))
    return pairs.groupBy("LEAGUE_ID", "SEASON", "TEAM_ID").agg(F.sum("met").alias("games"), (F.sum(share * weight) / F.sum(weight)).alias("opponents_win_share"))


def head_to_head_record(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Record of all games between the two teams of each request, from team 1's side.

    Repeated requests count once; those with a missing or zero team are left
    out. Teams that never met, and a team against itself, have counts of 0 and
    nulls in the other columns.
    """
    asked = requests.where("team1_id <> 0 and team2_id <> 0").dropDuplicates(["request_id"]).select("request_id", "team1_id", "team2_id", F.least("team1_id", "team2_id").alias("low"), F.greatest("team1_id", "team2_id").alias("high"))
    # Each pair of teams is summed up once, from the side of the smaller id.
    home_is_low = F.col("HOME_TEAM_ID") < F.col("AWAY_TEAM_ID")
    gap = F.col("HOME_PTS") - F.col("AWAY_PTS")
    met = (games.where("HOME_PTS <> AWAY_PTS and HOME_TEAM_ID <> AWAY_TEAM_ID").dropDuplicates(["GAME_ID"])
           .select(F.least("HOME_TEAM_ID", "AWAY_TEAM_ID").alias("low"), F.greatest("HOME_TEAM_ID", "AWAY_TEAM_ID").alias("high"), "GAME_DATE", "GAME_ID",
                   home_is_low.alias("low_home"), F.when(home_is_low, gap).otherwise(-gap).alias("gap"), F.when(gap > 0, F.col("HOME_TEAM_ID")).otherwise(F.col("AWAY_TEAM_ID")).alias("winner")))
    records = met.groupBy("low", "high").agg(
        F.count("*").alias("meetings"), F.count_if(F.expr("gap > 0")).alias("low_wins"), F.count_if(F.expr("gap > 0 and low_home")).alias("low_home_wins"),
        F.count_if(F.expr("gap < 0 and not low_home")).alias("high_home_wins"), F.avg("gap").alias("gap"), F.max(F.struct("GAME_DATE", "GAME_ID", "winner")).alias("last"))
    first = F.col("team1_id") == F.col("low")
    high_wins = F.col("meetings") - F.col("low_wins")
    number = lambda name, one, other: F.coalesce(F.when(first, one).otherwise(other), F.lit(0)).cast("long").alias(name)
    low_wins, low_home, high_home = F.col("low_wins"), F.col("low_home_wins"), F.col("high_home_wins")
    return asked.join(records, ["low", "high"], "left").select(
        "request_id", F.coalesce("meetings", F.lit(0)).cast("long").alias("meetings"),
        number("team1_wins", low_wins, high_wins), number("team2_wins", high_wins, low_wins),
        number("team1_home_wins", low_home, high_home), number("team2_home_wins", high_home, low_home),
        F.when(first, F.col("gap")).otherwise(-F.col("gap")).alias("margin"), F.col("last.GAME_DATE").alias("last_date"), F.col("last.winner").alias("last_winner_id"))
