"""Hand-worked games and player pairs; all values are made up for the test."""

from datetime import date

from courtside.operators.games import head_to_head_record, home_away_splits, recent_form, strength_of_schedule
from tests.builders import player

GAMES = [
    (1, "2024-25", date(2024, 11, 1), 1, 2, 100, 90),
    (1, "2024-25", date(2024, 11, 1), 1, 2, 100, 90),
    (2, "2024-25", date(2024, 11, 2), 2, 3, 80, 70),
    (3, "2024-25", date(2024, 11, 3), 3, 1, 95, 85),
    (4, "2024-25", date(2024, 11, 4), 1, 3, None, None),
    (5, "2024-25", date(2024, 11, 5), 1, 3, 60, 60),
]


def _games(spark):
    return spark.createDataFrame([(*g, "00") for g in GAMES], "GAME_ID long, SEASON string, GAME_DATE date, HOME_TEAM_ID long, AWAY_TEAM_ID long, HOME_PTS long, AWAY_PTS long, LEAGUE_ID string")


def test_splits_form_and_schedule(spark):
    splits = {(r.TEAM_ID, r.side): (r.games, r.wins, r.points) for r in home_away_splits(_games(spark)).collect()}
    assert splits == {(1, "home"): (1, 1, 100.0), (1, "away"): (1, 0, 85.0), (2, "home"): (1, 1, 80.0), (2, "away"): (1, 0, 90.0), (3, "home"): (1, 1, 95.0), (3, "away"): (1, 0, 70.0)}
    assert {r.TEAM_ID: r.wins for r in recent_form(_games(spark), last=1).collect()} == {1: 0, 2: 1, 3: 1}
    # Team 1 met team 2, which beat team 3, and team 3, which lost to team 2.
    assert {r.TEAM_ID: r.opponents_win_share for r in strength_of_schedule(_games(spark)).collect()}[1] == 0.5


def test_leagues_of_a_team_are_kept_apart(spark):
    rows = [(1, "20", "2024-25", date(2024, 11, 1), 1, 2, 9, 8), (2, "00", "2024-25", date(2024, 11, 1), 1, 3, 7, 8)]
    games = spark.createDataFrame(rows, "GAME_ID long, LEAGUE_ID string, SEASON string, GAME_DATE date, HOME_TEAM_ID long, AWAY_TEAM_ID long, HOME_PTS long, AWAY_PTS long")
    for query in (home_away_splits, recent_form, strength_of_schedule):
        assert {(r.LEAGUE_ID, r.games) for r in query(games).where("TEAM_ID = 1").collect()} == {("20", 1), ("00", 1)}


def test_head_to_head_from_both_sides(spark):
    asked = [(1, 1, 3), (1, 1, 3), (2, 3, 1), (3, 1, 1), (4, 1, 9), (5, None, 1), (6, 0, 1)]
    rows = head_to_head_record(spark.createDataFrame(asked, "request_id long, team1_id long, team2_id long"), _games(spark)).collect()
    # Only game 3 between teams 1 and 3 was decided.
    assert {r.request_id: tuple(r)[1:] for r in rows} == {
        1: (1, 0, 1, 0, 1, -10.0, date(2024, 11, 3), 3), 2: (1, 1, 0, 1, 0, 10.0, date(2024, 11, 3), 3),
        3: (0, 0, 0, 0, 0, None, None, None), 4: (0, 0, 0, 0, 0, None, None, None)}
    assert len(rows) == 4
