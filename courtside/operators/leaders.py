"""League-wide statistics: leaders, standings, percentiles, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.profiles import one_row_per_team, player_profiles, team_profiles
from courtside.operators.windows import position_in_group, top_per_group
from courtside.schema import CONTEXT
from courtside.session import settled


def league_leaders(player_stats: DataFrame, k: int = 10) -> DataFrame:
    """The k highest scorers of every league, season, season type and per
    mode; ties by PLAYER_ID. The rank filter is applied per map task before
    the shuffle, so each task sends at most k rows per group."""
    profiles = player_profiles(player_stats).where(F.col("PTS").isNotNull())
    top = top_per_group(profiles, CONTEXT, [F.col("PTS").desc(), F.col("PLAYER_ID").asc()], k)
    return top.select(*CONTEXT, "rank", "PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "PTS")


def league_standings(team_stats: DataFrame) -> DataFrame:
    """Teams of every context ranked by winning percentage."""
    order = [F.col("W_PCT").desc_nulls_last(), F.col("W").desc_nulls_last(), F.col("TEAM_ID").asc()]
    ranked = position_in_group(team_profiles(team_stats), CONTEXT, order, name="rank")
    return ranked.select(*CONTEXT, "rank", "TEAM_ID", "TEAM_NAME", "W", "L", "W_PCT")


def player_percentile_ranks(player_stats: DataFrame) -> DataFrame:
    """Every player's points rank and percentile within their context.

    Ranks come from a histogram of points per context (one row per distinct
    value, bounded by the value range rather than the number of players),
    accumulated in descending order and joined back; no window ever holds a
    whole context's players.
    """
    profiles = settled(player_profiles(player_stats).select(*CONTEXT, "PLAYER_ID", "PTS"), "points")
    hist = profiles.where(F.col("PTS").isNotNull()).groupBy(*CONTEXT, "PTS").agg(F.count("*").alias("_k"))
    desc = Window.partitionBy(*CONTEXT).orderBy(F.col("PTS").desc())
    ranks = hist.select(
        *CONTEXT, "PTS",
        (F.coalesce(F.sum("_k").over(desc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias("pts_rank"),
        F.sum("_k").over(Window.partitionBy(*CONTEXT)).alias("_n"),
    )
    pct = F.when(F.col("_n") == 1, F.lit(1.0)).otherwise(
        (F.col("_n") - F.col("pts_rank")) / (F.col("_n") - 1))
    return profiles.join(ranks, CONTEXT + ["PTS"], "left").select(
        *CONTEXT, "PLAYER_ID", "PTS", "pts_rank", F.when(F.col("pts_rank").isNotNull(), pct).alias("pts_percentile"))


def league_stat_percentiles(player_stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of points per context.

    percentile_approx keeps a bounded quantile sketch per group and merges
    partial sketches, so a huge context costs memory of the sketch, not of
    its rows. Each result is a value of the group whose rank is within
    n / accuracy of the exact one.
    """
    profiles = player_profiles(player_stats).where(F.col("PTS").isNotNull())
    q = F.percentile_approx("PTS", [0.5, 0.9, 0.99], accuracy)
    return profiles.groupBy(*CONTEXT).agg(F.count("*").alias("players"), q.alias("_q")).select(
        *CONTEXT, "players", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_players(player_stats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per league code over all seasons
    (HyperLogLog++ with relative standard deviation `rsd`)."""
    return player_stats.groupBy("LEAGUE_ID").agg(F.approx_count_distinct("PLAYER_ID", rsd).alias("players"))


TREND_METRICS = ["W_PCT", "PTS", "NET_RATING", "PACE"]


def season_trends(team_stats: DataFrame) -> DataFrame:
    """Each team's season-over-season change in winning percentage, points,
    net rating and pace, against its previous recorded season."""
    records = one_row_per_team(team_stats).select("TEAM_ID", "SEASON", *TREND_METRICS)
    w = Window.partitionBy("TEAM_ID").orderBy("SEASON")
    cols = ["TEAM_ID", "SEASON", F.lag("SEASON").over(w).alias("prev_season")]
    for m in TREND_METRICS:
        cols += [F.col(m), (F.col(m) - F.lag(m).over(w)).alias(f"{m}_change")]
    return records.select(*cols)
