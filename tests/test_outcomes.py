"""Knowledge before games, against plain Python, and the chances drawn from it; all games are made up."""

import random
from datetime import date, timedelta

import pytest

from courtside.operators.outcomes import game_training_set, win_probability

GAMES = "GAME_ID long, SEASON string, LEAGUE_ID string, GAME_DATE date, HOME_TEAM_ID long, AWAY_TEAM_ID long, HOME_PTS long, AWAY_PTS long"


@pytest.fixture(scope="module")
def rows():
    """Three seasons of two leagues that share team 1; several games a day, repeats, ties, games to come."""
    draw, rows = random.Random(6), []
    for year in (2022, 2023, 2024):
        for k in range(260):
            league = draw.choice(["00", "10"])
            home, away = draw.sample([1, *(range(2, 8) if league == "00" else range(12, 18))], 2)
            points = 100 + 3 - 2 * (home % 10) + draw.randint(-6, 6), 100 - 2 * (away % 10) + draw.randint(-6, 6)
            rows.append((len(rows), f"{year}-{year - 1999}", league, date(year, 11, 1) + timedelta(draw.randint(0, 60)), home, away, *points))
    return rows + rows[:9] + [(9_001, "2024-25", "00", date(2025, 2, 1), 1, 2, None, None), (9_002, "2024-25", "00", date(2024, 11, 9), 3, 3, 5, 4)]


def _plainly(rows):
    games = {r[0]: r for r in rows if r[6] is not None and r[6] != r[7] and r[4] != r[5]}
    mean = lambda values: sum(values) / len(values) if values else None

    def past(team, game):
        mine = [g for g in games.values() if g[1:3] == game[1:3] and g[3] < game[3] and team in g[4:6]]
        return sorted(mine, key=lambda g: (g[3], g[0]))

    gap = lambda team, g: (g[6] - g[7]) * (1 if g[4] == team else -1)
    share = lambda team, some: mean([gap(team, g) > 0 for g in some])
    for key, g in games.items():
        found = []
        for place in (4, 5):
            team, before = g[place], past(g[place], g)
            strengths = [share(o, past(o, b)) for b in before for o in b[4:6] if o != team]
            found += [len(before), share(team, before), share(team, [b for b in before if b[place] == team]), share(team, before[-10:]),
                      mean([gap(team, b) for b in before]), mean([s for s in strengths if s is not None]), (g[3] - before[-1][3]).days if before else None]
        met = [b for b in games.values() if b[3] < g[3] and set(b[4:6]) == set(g[4:6])]
        yield key, [*found, len(met), sum(gap(g[4], b) > 0 for b in met), g[6] > g[7]]


def test_only_earlier_days_are_known(spark, rows):
    found = {r[0]: list(r)[6:] for r in game_training_set(spark.createDataFrame(rows, GAMES)).collect()}
    expected = dict(_plainly(rows))
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values), key


def test_chances_add_up_and_beat_the_home_team(spark, rows):
    asked = [(1, 2, 7, "2024-25"), (1, 2, 7, "2024-25"), (2, 7, 2, "2024-25"), (3, 4, 4, None), (4, 2, 7, " "), (5, None, 1, None), (6, 0, 1, None), (7, 99, 98, "1990-91")]
    requests = spark.createDataFrame(asked, "request_id long, team1_id long, team2_id long, season string")
    found = {r.request_id: r for r in win_probability(requests, spark.createDataFrame(rows, GAMES)).collect()}
    assert set(found) == {1, 2, 3, 4, 7}
    assert found[1].team1_wins > 0.7 and found[1].team1_wins == pytest.approx(found[2].team2_wins) and found[4].team1_wins == found[1].team1_wins
    assert found[3].team1_wins == 0.5 and found[7].team1_wins == 0.5
    assert found[1].accuracy > found[1].home_accuracy + 0.05
    none = win_probability(requests, spark.createDataFrame([], GAMES)).collect()
    assert {(r.team1_wins, r.accuracy) for r in none} == {(0.5, None)}


def test_histories_are_worked_out_once_for_both_sides(spark):
    games = spark.createDataFrame([(1, "2024-25", "00", date(2024, 11, 1), 1, 2, 100, 90)], GAMES)
    plan = game_training_set(games)._jdf.queryExecution().sparkPlan().toString()
    # One for the games and one for the histories of both sides.
    assert 0 < plan.count("Scan") <= 2
