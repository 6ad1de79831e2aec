"""Display reports: the roster table, team cards and formatted store values,
rendered as display text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtside.functions.formatting import (
    dash_if_missing_sql,
    null_text_sql,
    number_text_sql,
    percent_text_sql,
    team_record_sql,
)
from courtside.operators.profiles import one_row_per_team
from courtside.operators.rosters import ranked_rosters
from courtside.operators.versions import latest_store_rows
from courtside.schema import CONTEXT, TAGS

ROSTER_NUMBERS = ["MIN", "PTS", "REB", "AST", "STL", "BLK"]
ROSTER_PERCENTS = ["FG_PCT", "FG3_PCT", "FT_PCT", "TS_PCT", "USG_PCT"]
ROSTER_RATINGS = ["OFF_RATING", "DEF_RATING", "NET_RATING"]


def roster_report(player_stats: DataFrame) -> DataFrame:
    """Every roster as the seventeen-column display table, top scorer first."""
    ranked = ranked_rosters(player_stats)
    return ranked.selectExpr(
        *CONTEXT, "TEAM_ID", "position", "PLAYER_ID",
        f"{null_text_sql('PLAYER_NAME')} AS PLAYER_NAME",
        f"{dash_if_missing_sql('AGE')} AS AGE",
        f"{dash_if_missing_sql('GP')} AS GP",
        *[f"{number_text_sql(c)} AS {c}" for c in ROSTER_NUMBERS],
        *[f"{percent_text_sql(c)} AS {c}" for c in ROSTER_PERCENTS],
        *[f"{number_text_sql(c)} AS {c}" for c in ROSTER_RATINGS],
    )


def team_cards(team_stats: DataFrame) -> DataFrame:
    """Name, record, four offence and four defence figures of every team
    record, as display text."""
    rec = one_row_per_team(team_stats)
    return rec.selectExpr(
        "SEASON", "TEAM_ID",
        f"{null_text_sql('TEAM_NAME')} AS name",
        f"{team_record_sql('W', 'L', 'W_PCT')} AS record",
        f"{number_text_sql('PTS')} AS PTS",
        f"{percent_text_sql('FG_PCT')} AS FG_PCT",
        f"{percent_text_sql('FG3_PCT')} AS FG3_PCT",
        *[f"{number_text_sql(c)} AS {c}" for c in ("OFF_RATING", "DEF_RATING", "REB", "STL", "BLK")],
    )


def formatted_numbers(player_stats: DataFrame, columns=("PTS", "MIN", "NET_RATING")) -> DataFrame:
    """Number text of chosen columns for every clean player row."""
    rows = latest_store_rows(player_stats)
    return rows.selectExpr(*TAGS, "PLAYER_ID", *[f"{number_text_sql(c)} AS {c}_text" for c in columns])


def formatted_percents(player_stats: DataFrame, columns=("FG_PCT", "FG3_PCT", "TS_PCT", "USG_PCT")) -> DataFrame:
    """Percent text of chosen fractions for every clean player row."""
    rows = latest_store_rows(player_stats)
    return rows.selectExpr(*TAGS, "PLAYER_ID", *[f"{percent_text_sql(c)} AS {c}_text" for c in columns])
