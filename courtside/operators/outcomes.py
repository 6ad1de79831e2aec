"""What was known before each game, and who wins the next one."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import settled

TEAM = ["LEAGUE_ID", "SEASON", "TEAM_ID"]
#: Figures of a team that tell its strength, and what a team without games gets.
STRENGTH = {"win_share": 0.5, "margin": 0.0, "schedule": 0.5}


def decided_games(games: DataFrame) -> DataFrame:
    """Games between two teams that one of them won; repeated rows count once."""
    return games.where("HOME_TEAM_ID <> AWAY_TEAM_ID and HOME_PTS <> AWAY_PTS").dropDuplicates(["GAME_ID"]).select(
        "GAME_ID", "SEASON", "LEAGUE_ID", "GAME_DATE", "HOME_TEAM_ID", "AWAY_TEAM_ID", "HOME_PTS", "AWAY_PTS")


def _earlier(*keys: str):
    # Games of the same day don't know of each other.
    return Window.partitionBy(*keys).orderBy(F.unix_date("GAME_DATE")).rangeBetween(Window.unboundedPreceding, -1)


def team_histories(decided: DataFrame) -> DataFrame:
    """Two rows for each game, one for each side, with the team's record in its league and season before that day.

    All figures come from windows by team and by game, so no step works out the histories a second time."""
    side = lambda own, other: F.struct(F.col(f"{own}_TEAM_ID").alias("TEAM_ID"), F.lit(own == "HOME").alias("home"), (F.col(f"{own}_PTS") - F.col(f"{other}_PTS")).alias("gap"))
    rows = decided.select("GAME_ID", "LEAGUE_ID", "SEASON", "GAME_DATE", F.explode(F.array(side("HOME", "AWAY"), side("AWAY", "HOME"))).alias("s")).select("GAME_ID", "LEAGUE_ID", "SEASON", "GAME_DATE", "s.*")
    rows = rows.withColumn("won", (F.col("gap") > 0).cast("long"))
    before, in_order = _earlier(*TEAM), Window.partitionBy(*TEAM).orderBy("GAME_DATE", "GAME_ID")
    at_home, away = F.when(F.col("home"), F.col("won")), F.when(~F.col("home"), F.col("won"))
    rows = rows.select(
        "*", F.count("*").over(before).alias("games"), F.avg("won").over(before).alias("win_share"), F.avg("gap").over(before).alias("margin"),
        F.when(F.col("home"), F.avg(at_home).over(before)).otherwise(F.avg(away).over(before)).alias("venue_win_share"),
        F.datediff("GAME_DATE", F.max("GAME_DATE").over(before)).alias("rest_days"),
        F.row_number().over(in_order).alias("place"), F.sum("won").over(in_order.rowsBetween(-10, -1)).alias("last_wins"))
    # Only before the first game of a day are the ten games back all of earlier days; the day's other games take its figure.
    first_of_day = F.when(F.col("place") == F.col("games") + 1, F.col("last_wins"))
    last_wins = F.max(first_of_day).over(Window.partitionBy(*TEAM, "GAME_DATE"))
    rows = rows.withColumn("last10_win_share", last_wins / F.when(F.col("games") > 0, F.least("games", F.lit(10)))).drop("place", "last_wins")
    game = Window.partitionBy("GAME_ID")
    share_of = lambda home: F.max(F.when(F.col("home") == home, F.col("win_share"))).over(game)
    rows = rows.withColumn("opponent_share", F.when(F.col("home"), share_of(False)).otherwise(share_of(True)))
    return rows.withColumn("schedule", F.avg("opponent_share").over(before))


FEATURES = ["games", "win_share", "venue_win_share", "last10_win_share", "margin", "schedule", "rest_days"]


def game_training_set(games: DataFrame) -> DataFrame:
    """Every decided game with what was known about both teams before its day.

    Figures of a side cover its earlier decided games in the same league and
    season: their number, the share won, also at this venue and of the last
    ten, the mean margin, days of rest, and how strong the opponents were when
    they were met. `meetings` counts earlier games of the two teams anywhere.
    Without such games, counts are 0 and the rest is null.
    """
    decided = decided_games(games)
    return _with_histories(decided, team_histories(decided))


def _with_histories(decided: DataFrame, histories: DataFrame) -> DataFrame:
    """The training set from decided games and their team_histories."""
    # A game has one row for each side, so a maximum picks its value; two joins would work out all histories twice.
    of = lambda home, name: [F.max(F.when(F.col("home") == home, F.col(c))).alias(f"{name}_{c}") for c in FEATURES]
    sides = histories.groupBy("GAME_ID").agg(*of(True, "home"), *of(False, "away"))
    low_won = (F.col("HOME_PTS") > F.col("AWAY_PTS")) == (F.col("HOME_TEAM_ID") < F.col("AWAY_TEAM_ID"))
    pairs = decided.withColumns({"low": F.least("HOME_TEAM_ID", "AWAY_TEAM_ID"), "high": F.greatest("HOME_TEAM_ID", "AWAY_TEAM_ID"), "low_won": low_won.cast("long")})
    met = _earlier("low", "high")
    pairs = pairs.withColumns({"meetings": F.count("*").over(met), "low_wins": F.coalesce(F.sum("low_won").over(met), F.lit(0))})
    won = F.when(F.col("HOME_TEAM_ID") == F.col("low"), F.col("low_wins")).otherwise(F.col("meetings") - F.col("low_wins"))
    return pairs.join(sides, "GAME_ID").select(
        "GAME_ID", "SEASON", "LEAGUE_ID", "GAME_DATE", "HOME_TEAM_ID", "AWAY_TEAM_ID", *(f"home_{c}" for c in FEATURES), *(f"away_{c}" for c in FEATURES),
        "meetings", won.alias("meetings_won"), (F.col("HOME_PTS") > F.col("AWAY_PTS")).alias("home_won"))


def _lead(first: str, second: str) -> list:
    """By how much the first team's strength exceeds the second's."""
    return [F.coalesce(F.col(f"{first}_{c}"), F.lit(none)) - F.coalesce(F.col(f"{second}_{c}"), F.lit(none)) for c, none in STRENGTH.items()]


def win_probability(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Probability that team 1 beats team 2 on neutral ground, for each matchup request.

    A logistic model of the difference in strength, with an edge for the home
    side, learns from every season but the latest with decided games, each
    game seen with what was known before it. That season measures it:
    `accuracy` is the share of its games called right, `home_accuracy` that of
    always picking the home team. A request's teams are compared by their
    games of its season, or of the latest one if it names none; a team without
    games there counts as average. Swapped teams get swapped probabilities.
    Repeated requests count once; requests without two ids are left out. All
    games of one season only, or none, give an even chance and null accuracy.
    """
    decided = decided_games(games)
    histories = settled(team_histories(decided).select("GAME_ID", "SEASON", "TEAM_ID", "home", "won", "gap", "opponent_share", *FEATURES), "histories")
    known = settled(_with_histories(decided, histories).select("SEASON", "home_won", F.array(*_lead("home", "away")).alias("lead")), "known-games")
    latest = known.agg(F.max("SEASON")).first()[0]
    past = known.where(F.col("SEASON") < latest).select(F.col("home_won").cast("double").alias("label"), array_to_vector("lead").alias("features"))
    weights, edge, accuracy, home_accuracy = [0.0] * len(STRENGTH), 0.0, None, None
    if latest is not None and past.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-4).fit(past)
        weights, edge = [float(w) for w in model.coefficients], float(model.intercept)
    logit = lambda lead, more: sum((F.get(lead, F.lit(k)) * w for k, w in enumerate(weights)), F.lit(more))
    if any(weights):
        right = (logit(F.col("lead"), edge) > 0) == F.col("home_won")
        accuracy, home_accuracy = known.where(F.col("SEASON") == latest).agg(F.avg(right.cast("int")), F.avg(F.col("home_won").cast("int"))).first()

    profiles = histories.groupBy("SEASON", "TEAM_ID").agg(F.avg("won").alias("win_share"), F.avg("gap").alias("margin"), F.avg("opponent_share").alias("schedule"))
    of = lambda n: profiles.select(F.col("SEASON").alias("season"), F.col("TEAM_ID").alias(f"team{n}_id"), *(F.col(c).alias(f"team{n}_{c}") for c in STRENGTH))
    season = F.coalesce(F.nullif(F.trim("season"), F.lit("")), F.lit(latest))
    asked = requests.where("team1_id <> 0 and team2_id <> 0").dropDuplicates(["request_id"]).select("request_id", season.alias("season"), "team1_id", "team2_id")
    both = asked.join(of(1), ["season", "team1_id"], "left").join(of(2), ["season", "team2_id"], "left")
    chance = 1 / (1 + F.exp(-logit(F.array(*_lead("team1", "team2")), 0.0)))
    return both.withColumn("team1_wins", chance).select(
        "request_id", "season", "team1_id", "team2_id", "team1_wins", (1 - F.col("team1_wins")).alias("team2_wins"),
        F.lit(accuracy).cast("double").alias("accuracy"), F.lit(home_accuracy).cast("double").alias("home_accuracy"))
