"""Column lists, table schemas, league id ranges and matchup metric specs.

Everything else in the package builds Columns and DataFrames from these
constants, so a column added upstream is added here once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The five tags that identify one pull from the statistics service; one pull
# is one partition of the store.
TAGS = ["SEASON", "SEASON_TYPE", "MEASURE", "PER_MODE", "LEAGUE_ID"]

# The tags of a profile: a profile joins the two measures of one context.
CONTEXT = ["LEAGUE_ID", "SEASON", "SEASON_TYPE", "PER_MODE"]

BASE = "Base"
ADVANCED = "Advanced"
REGULAR_SEASON = "Regular Season"
PER_GAME = "PerGame"

# Measure columns of the player table, in store order.
PLAYER_BASE_METRICS = [
    "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT",
    "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PTS",
]
PLAYER_ADVANCED_METRICS = [
    "OFF_RATING", "DEF_RATING", "NET_RATING", "AST_PCT", "AST_TO", "AST_RATIO",
    "OREB_PCT", "DREB_PCT", "REB_PCT", "TM_TOV_PCT", "EFG_PCT", "TS_PCT",
    "USG_PCT", "PACE", "PIE",
]
# Columns both player measures carry besides the tags.
PLAYER_SHARED = ["PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "TEAM_ABBREVIATION", "AGE", "GP", "MIN"]

# Measure columns of the team table, in store order.
TEAM_BASE_METRICS = [
    "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT",
    "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS", "PLUS_MINUS",
]
TEAM_ADVANCED_METRICS = [
    "OFF_RATING", "DEF_RATING", "NET_RATING", "AST_PCT", "AST_TO", "AST_RATIO",
    "OREB_PCT", "DREB_PCT", "REB_PCT", "TM_TOV_PCT", "EFG_PCT", "TS_PCT",
    "PACE", "PIE",
]
TEAM_SHARED = ["TEAM_ID", "TEAM_NAME", "GP", "W", "L", "W_PCT", "MIN"]

# The Advanced columns a profile carries next to the Base columns.
PLAYER_PROFILE_ADVANCED = ["OFF_RATING", "DEF_RATING", "NET_RATING", "TS_PCT", "USG_PCT", "PIE"]
TEAM_PROFILE_ADVANCED = [
    "OFF_RATING", "DEF_RATING", "NET_RATING", "AST_PCT", "AST_TO", "OREB_PCT",
    "DREB_PCT", "REB_PCT", "EFG_PCT", "TS_PCT", "PACE", "PIE",
]

_LONGS = {"PLAYER_ID", "TEAM_ID", "GP", "W", "L"}
_STRINGS = {"PLAYER_NAME", "TEAM_ABBREVIATION", "TEAM_NAME"}


def _type(name: str) -> T.DataType:
    if name in _LONGS:
        return T.LongType()
    if name in _STRINGS:
        return T.StringType()
    return T.DoubleType()


def _struct(names, extra=()) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in TAGS]
    fields += [T.StructField(n, _type(n)) for n in names]
    fields += list(extra)
    return T.StructType(fields)


PLAYER_DATA_COLUMNS = PLAYER_SHARED + PLAYER_BASE_METRICS + PLAYER_ADVANCED_METRICS
TEAM_DATA_COLUMNS = TEAM_SHARED + TEAM_BASE_METRICS + TEAM_ADVANCED_METRICS

_LOADED = T.StructField("LOADED_AT", T.TimestampType())
PLAYER_STORE_SCHEMA = _struct(PLAYER_DATA_COLUMNS, [_LOADED])
TEAM_STORE_SCHEMA = _struct(TEAM_DATA_COLUMNS, [_LOADED])
PLAYER_STORE_COLUMNS = PLAYER_STORE_SCHEMA.fieldNames()
TEAM_STORE_COLUMNS = TEAM_STORE_SCHEMA.fieldNames()

PLAYER_PROFILE_COLUMNS = (
    CONTEXT + ["TEAM_ID", "PLAYER_ID", "PLAYER_NAME", "TEAM_ABBREVIATION", "AGE", "GP", "MIN"]
    + PLAYER_BASE_METRICS + PLAYER_PROFILE_ADVANCED
)
TEAM_PROFILE_COLUMNS = (
    CONTEXT + TEAM_SHARED + TEAM_BASE_METRICS + TEAM_PROFILE_ADVANCED
)

RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    *[T.StructField(n, T.StringType()) for n in TAGS],
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

HARVEST_REQUESTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("start_year", T.IntegerType()),
    T.StructField("end_year", T.IntegerType()),
    T.StructField("season_type", T.StringType()),
    T.StructField("per_mode", T.StringType()),
    T.StructField("league_id", T.StringType()),
    T.StructField("sleep_sec", T.DoubleType()),
    T.StructField("write_tables", T.BooleanType()),
])

MATCHUP_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("team1_id", T.LongType()),
    T.StructField("team2_id", T.LongType()),
    T.StructField("season", T.StringType()),
])

ROSTER_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("league", T.StringType()),
])

TABLE_SCHEMAS = {
    "player_stats": PLAYER_STORE_SCHEMA,
    "team_stats": TEAM_STORE_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "harvest_requests": HARVEST_REQUESTS_SCHEMA,
    "matchup_requests": MATCHUP_REQUESTS_SCHEMA,
    "roster_requests": ROSTER_REQUESTS_SCHEMA,
}

# League of a team, by TEAM_ID range; bounds are inclusive. International is
# every id below the NBA range plus one block of ids above the WNBA range.
NBA_RANGE = (1610612700, 1610612799)
WNBA_RANGE = (1611661300, 1611661399)
INTERNATIONAL_BELOW = 1610612700
INTERNATIONAL_RANGE = (1612709800, 1612709999)
LEAGUE_LABELS = ["NBA", "WNBA", "International"]

# League codes of the statistics service.
LEAGUE_CODES = {"NBA": "00", "WNBA": "10", "G-League": "20"}


@dataclass(frozen=True)
class Metric:
    """One row of the head-to-head comparison."""

    key: str
    label: str
    percent: bool
    higher_is_better: bool


# The sixteen matchup metrics in display order: key, label, shown as a
# percent, and whether a higher value is better.
MATCHUP_METRICS = [
    Metric("W_PCT", "Win %", True, True),
    Metric("PTS", "Points Per Game", False, True),
    Metric("FG_PCT", "Field Goal %", True, True),
    Metric("FG3_PCT", "3-Point %", True, True),
    Metric("FT_PCT", "Free Throw %", True, True),
    Metric("REB", "Rebounds", False, True),
    Metric("AST", "Assists", False, True),
    Metric("STL", "Steals", False, True),
    Metric("BLK", "Blocks", False, True),
    Metric("TOV", "Turnovers", False, False),
    Metric("OFF_RATING", "Offensive Rating", False, True),
    Metric("DEF_RATING", "Defensive Rating", False, False),
    Metric("NET_RATING", "Net Rating", False, True),
    Metric("TS_PCT", "True Shooting %", True, True),
    Metric("EFG_PCT", "Effective FG %", True, True),
    Metric("PACE", "Pace", False, True),
]
