"""Profiles, rosters, reports and store checks on small made-up rows."""

import datetime as dt

from courtside.operators import leaders, profiles, reports, validation, versions
from courtside.schema import PLAYER_STORE_SCHEMA, TEAM_STORE_SCHEMA

from .builders import ALPHA, T0, golden_players, golden_teams, player, team


def _players(spark, rows=None):
    return spark.createDataFrame(rows or golden_players(), PLAYER_STORE_SCHEMA)


def _teams(spark, rows=None):
    return spark.createDataFrame(rows or golden_teams(), TEAM_STORE_SCHEMA)


def test_player_profiles_keep_base_only_and_drop_advanced_only(spark):
    got = {r["PLAYER_ID"]: r for r in profiles.player_profiles(_players(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["TS_PCT"] == 0.612 and got[2]["TS_PCT"] is None


def test_latest_version_wins_and_nan_becomes_null(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        player(PLAYER_ID=9, TEAM_ID=ALPHA, PTS=10.0, FG_PCT=float("nan")),
        player(PLAYER_ID=9, TEAM_ID=ALPHA, PTS=10.0, FG_PCT=float("nan")),
        player(PLAYER_ID=9, TEAM_ID=ALPHA, PTS=12.0, FG_PCT=float("nan"), loaded=later),
    ]
    out = versions.latest_store_rows(_players(spark, rows)).collect()
    assert len(out) == 1 and out[0]["PTS"] == 12.0 and out[0]["FG_PCT"] is None


def test_advanced_row_of_another_team_is_not_joined(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        player(PLAYER_ID=7, TEAM_ID=ALPHA, PTS=5.0),
        player(measure="Advanced", PLAYER_ID=7, TEAM_ID=ALPHA, TS_PCT=0.5),
        player(measure="Advanced", PLAYER_ID=7, TEAM_ID=1610612701, TS_PCT=0.6, loaded=later),
    ]
    out = profiles.player_profiles(_players(spark, rows)).collect()
    assert len(out) == 1 and out[0]["TS_PCT"] is None


def test_team_profiles_and_one_row_per_team(spark):
    got = {r["TEAM_ID"]: r for r in profiles.team_profiles(_teams(spark)).collect()}
    assert got[ALPHA]["PACE"] == 99.5 and got[1610612750]["PACE"] is None
    pool = [
        team(league="20", TEAM_ID=1612709987, TEAM_NAME="POOL", GP=30),
        team(league="00", TEAM_ID=1612709987, TEAM_NAME="POOL", GP=30),
        team(league="10", TEAM_ID=1612709987, TEAM_NAME="POOL", GP=10),
    ]
    one = profiles.one_row_per_team(_teams(spark, pool)).collect()
    assert len(one) == 1 and one[0]["LEAGUE_ID"] == "00"


def test_team_card(spark):
    cards = {r["TEAM_ID"]: r for r in reports.team_cards(_teams(spark)).collect()}
    assert cards[ALPHA]["record"] == "50-32 (61.0%)"
    assert cards[ALPHA]["FG_PCT"] == "48.0%" and cards[ALPHA]["DEF_RATING"] == "110.0"


def test_leaders_and_percentile_ranks(spark):
    rows = [player(PLAYER_ID=i, TEAM_ID=ALPHA, PTS=float(p)) for i, p in enumerate([30, 20, 20, 10, 5], start=1)]
    rows.append(player(PLAYER_ID=99, TEAM_ID=ALPHA, PTS=None))
    df = _players(spark, rows)
    top = leaders.league_leaders(df, k=3).orderBy("rank").collect()
    assert [r["PLAYER_ID"] for r in top] == [1, 2, 3]
    ranks = {r["PLAYER_ID"]: (r["pts_rank"], r["pts_percentile"]) for r in leaders.player_percentile_ranks(df).collect()}
    assert ranks[1] == (1, 1.0) and ranks[2] == ranks[3] == (2, 0.75) and ranks[5] == (5, 0.0)
    assert ranks[99] == (None, None)


def test_percentiles_are_group_values_near_the_exact_rank(spark):
    rows = [player(PLAYER_ID=i, TEAM_ID=ALPHA, PTS=float(i % 37)) for i in range(1, 400)]
    out = leaders.league_stat_percentiles(_players(spark, rows)).collect()[0]
    values = sorted(float(i % 37) for i in range(1, 400))
    n = len(values)
    for q, got in [(0.5, out["p50"]), (0.9, out["p90"]), (0.99, out["p99"])]:
        import math
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_store_checks(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        player(PLAYER_ID=1, TEAM_ID=ALPHA, PTS=1.0),
        player(PLAYER_ID=1, TEAM_ID=ALPHA, PTS=1.0),
        player(PLAYER_ID=1, TEAM_ID=ALPHA, PTS=2.0, loaded=later),
        player(PLAYER_ID=2, TEAM_ID=ALPHA, PTS=float("nan")),
        player(PLAYER_ID=2, TEAM_ID=ALPHA, PTS=float("nan")),
    ]
    dup = {r["entity_id"]: (r["copies"], r["versions"]) for r in
           validation.store_key_duplicates(_players(spark, rows), _teams(spark)).collect()}
    assert dup == {1: (3, 2), 2: (2, 1)}
    cov = {(r["entity"], r["entity_id"]): r["missing"] for r in
           validation.measure_coverage(_players(spark), _teams(spark)).collect()}
    assert cov[("players", 2)] == "Advanced" and cov[("players", 5)] == "Base"
    assert cov[("teams", 1610612750)] == "Advanced"


def test_positions_of_a_large_group_match_a_plain_window(spark):
    from pyspark.sql import functions as F

    from courtside.operators.windows import position_by_value, position_in_group

    # 300,000 players of one roster with many ties, null points, a null team and wide rows.
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 50 == 0, None).otherwise(7).alias("TEAM_ID"), (F.col("id") * 7919 % 1_000_003).alias("PLAYER_ID"),
        F.when(F.col("id") % 11 > 0, F.round(F.col("id") * 31 % 4000 / 100.0, 1)).alias("PTS"),
        *[F.concat(F.lit(f"{k}-"), "id").alias(f"c{k}") for k in range(12)])
    sliced = position_by_value(rows, ["TEAM_ID"], "PTS", ["PLAYER_ID"])
    plain = position_in_group(rows, ["TEAM_ID"], [F.col("PTS").desc_nulls_last(), F.col("PLAYER_ID").asc()])
    assert sliced.count() == 300_000
    assert sliced.exceptAll(plain.select(sliced.columns)).isEmpty()


def test_team_lists_on_odd_rows(spark):
    from courtside.operators import teams
    from courtside.schema import ROSTER_REQUESTS_SCHEMA

    rows = [
        team(season="2025-26", TEAM_ID=1610612705, TEAM_NAME="Zeta"),
        team(season="2025-26", TEAM_ID=1610612701, TEAM_NAME="Alpha"),
        team(season="2025-26", TEAM_ID=1610612701, TEAM_NAME="Alpha "),
        team(season="2025-26", TEAM_ID=1610612702, TEAM_NAME=None),
        team(season="2025-26", league="10", TEAM_ID=1611661301, TEAM_NAME="Wave"),
        team(season="2025-26", league="20", TEAM_ID=1612709987, TEAM_NAME="POOL"),
        team(season="2025-26", league="20", TEAM_ID=1612000000, TEAM_NAME="Nowhere"),
        team(season="2025-26", measure="Advanced", TEAM_ID=1610612709, TEAM_NAME="OnlyAdvanced"),
        team(season="2024-25", TEAM_ID=1610612799, TEAM_NAME="Old"),
    ]
    df = _teams(spark, rows)
    req = spark.createDataFrame([(i, T0, 1, None, lg) for i, lg in enumerate(["NBA", None, "nba", "WNBA", "International"])],
                                ROSTER_REQUESTS_SCHEMA)
    got = {}
    for r in teams.teams_for_leagues(req, df).collect():
        got.setdefault(r["league"], []).append((r["position"], r["TEAM_ID"], r["TEAM_NAME"]))
    nba = [(1, 1610612701, "Alpha"), (2, 1610612701, "Alpha "), (3, 1610612705, "Zeta"), (4, 1610612702, None)]
    assert sorted(got["NBA"]) == nba and sorted(got[None]) == nba
    assert [t for _, t, _ in sorted(got["nba"])] == [1610612701, 1610612701, 1612000000, 1612709987,
                                                    1611661301, 1610612705, 1610612702]
    assert sorted(got["WNBA"]) == [(1, 1611661301, "Wave")]
    assert sorted(got["International"]) == [(1, 1612709987, "POOL")]
    latest = {(r["league"], r["TEAM_ID"]): r["SEASON"] for r in teams.teams_latest_by_league(df).collect()}
    assert latest[("NBA", 1610612701)] == "2025-26" and ("NBA", 1610612799) not in latest
