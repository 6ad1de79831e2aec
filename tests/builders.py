"""Small made-up store rows for tests. Every value is invented."""

from __future__ import annotations

import datetime as dt

from courtside.schema import PLAYER_STORE_SCHEMA, TEAM_STORE_SCHEMA

T0 = dt.datetime(2025, 7, 1, 12, 0, 0)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def player(season="2024-25", measure="Base", league="00", season_type="Regular Season", per_mode="PerGame",
           loaded=T0, **values):
    return _row(PLAYER_STORE_SCHEMA, SEASON=season, SEASON_TYPE=season_type, MEASURE=measure, PER_MODE=per_mode,
                LEAGUE_ID=league, LOADED_AT=loaded, **values)


def team(season="2024-25", measure="Base", league="00", season_type="Regular Season", per_mode="PerGame",
         loaded=T0, **values):
    return _row(TEAM_STORE_SCHEMA, SEASON=season, SEASON_TYPE=season_type, MEASURE=measure, PER_MODE=per_mode,
                LEAGUE_ID=league, LOADED_AT=loaded, **values)


ALPHA, BRAVO, CHARLIE, DELTA = 1610612700, 1610612799, 1610612750, 1611661300


def golden_teams():
    """Three NBA teams in 2024-25 and one WNBA team in 2025-26."""
    return [
        team(TEAM_ID=ALPHA, TEAM_NAME="Alpha", GP=82, W=50, L=32, W_PCT=0.610, PTS=115.2, FG_PCT=0.480, TOV=13.0),
        team(measure="Advanced", TEAM_ID=ALPHA, GP=82, DEF_RATING=110.0, PACE=99.5),
        team(TEAM_ID=BRAVO, TEAM_NAME="Bravo", GP=82, W=41, L=41, W_PCT=0.500, PTS=118.0, FG_PCT=0.480, TOV=14.5),
        team(measure="Advanced", TEAM_ID=BRAVO, GP=82, DEF_RATING=112.5, PACE=101.0),
        team(TEAM_ID=CHARLIE, TEAM_NAME="Charlie", GP=82, W=20, L=62, W_PCT=0.244, PTS=104.1, FG_PCT=0.440, TOV=16.0),
        team(season="2025-26", league="10", TEAM_ID=DELTA, TEAM_NAME="Delta", GP=44, W=30, L=14, W_PCT=0.682,
             PTS=83.6, FG_PCT=0.450, TOV=12.0),
        team(season="2025-26", league="10", measure="Advanced", TEAM_ID=DELTA, GP=44, DEF_RATING=101.0, PACE=95.0),
    ]


def golden_players():
    """Players of Alpha in 2024-25: both measures, Base only, null age and
    zero games, null points, and an Advanced-only row."""
    return [
        player(PLAYER_ID=1, PLAYER_NAME="One", TEAM_ID=ALPHA, AGE=27.0, GP=70, PTS=25.25, FG_PCT=0.5),
        player(measure="Advanced", PLAYER_ID=1, TEAM_ID=ALPHA, TS_PCT=0.612, NET_RATING=-0.04),
        player(PLAYER_ID=2, PLAYER_NAME="Two", TEAM_ID=ALPHA, AGE=22.0, GP=60, PTS=12.0),
        player(PLAYER_ID=3, PLAYER_NAME=None, TEAM_ID=ALPHA, AGE=None, GP=0, PTS=12.0),
        player(measure="Advanced", PLAYER_ID=3, TEAM_ID=ALPHA, TS_PCT=0.0),
        player(PLAYER_ID=4, PLAYER_NAME="Four", TEAM_ID=ALPHA, AGE=30.0, GP=1, PTS=None),
        player(measure="Advanced", PLAYER_ID=4, TEAM_ID=ALPHA, TS_PCT=0.5),
        player(measure="Advanced", PLAYER_ID=5, TEAM_ID=ALPHA, TS_PCT=0.4),
    ]
