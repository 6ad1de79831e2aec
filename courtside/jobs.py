"""Ready-to-run jobs: each takes a session and the folder holding the tables
(one Parquet dataset per table, named as in `courtside.schema.TABLE_SCHEMAS`)
and returns the result DataFrame, lazily.

Jobs that need a parameter (a run to load, a date) take it as a keyword; left
out, it is derived from the tables, never from the clock.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.seasons import utc_date
from courtside.operators import games, leaders, loads, matchups, outcomes, players, profiles, pulls, reports, rosters, seasons, teams, validation
from courtside.plans.fetch import replay_pulls
from courtside.plans.harvest import HarvestHalted, harvest
from courtside.plans.harvest import refresh_current_season as refresh
from courtside.plans.requests import run_requests
from courtside.session import new_run_dir
from courtside.sinks.archive import Archive, season_places
from courtside.sinks.archive import archive_seasons as move_seasons
from courtside.sinks.landing import Landing
from courtside.sinks.store import (
    ENTITY_STORE_SCHEMA,
    SHARED_FOLDERS,
    StoreTables,
    create_table,
    read_snapshot,
    read_store_table,
    replace_partitions,
    stack_measures,
    write_json_lines,
    write_snapshot,
    write_table,
)
from courtside.streaming import responses as streams
from courtside.operators.versions import latest_store_rows as _latest_store_rows
from courtside.sources import responses as resp
from courtside.sources.tables import read_store, read_table, table_path
from courtside.schema import PLAYER_STORE_SCHEMA, TAGS


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Seasons ---------------------------------------------------------------

def season_label(spark, data_dir):
    """Labels of every start or end year a harvest request names."""
    return seasons.season_labels(_t(spark, data_dir, "harvest_requests"))


def season_start_year(spark, data_dir, as_of=None):
    """Start year of the player table's latest season; when the table is
    empty, the year of `as_of` (default: the latest request date)."""
    players = _t(spark, data_dir, "player_stats")
    if as_of is None:
        day = _t(spark, data_dir, "harvest_requests").agg(F.max(utc_date(F.col("requested_at")))).scalar()
    else:
        day = F.lit(as_of).cast("date")
    return seasons.latest_season_start(players, day)


def current_season(spark, data_dir):
    return seasons.current_seasons(_t(spark, data_dir, "harvest_requests"))


def latest_season(spark, data_dir):
    return seasons.latest_season(_t(spark, data_dir, "player_stats"), _t(spark, data_dir, "team_stats"))


def latest_season_by_league(spark, data_dir):
    return seasons.latest_season_by_league(_t(spark, data_dir, "player_stats"), _t(spark, data_dir, "team_stats"))


def seasons_list(spark, data_dir):
    return seasons.seasons(_t(spark, data_dir, "player_stats"))


def latest_season_rows(spark, data_dir):
    return seasons.latest_season_rows(_t(spark, data_dir, "team_stats"))


def default_season(spark, data_dir):
    return seasons.default_season(_t(spark, data_dir, "roster_requests"), _t(spark, data_dir, "player_stats"))


# Teams -------------------------------------------------------------------

def league_label(spark, data_dir):
    return teams.league_labels(_t(spark, data_dir, "team_stats"), _t(spark, data_dir, "player_stats"))


def team_list(spark, data_dir):
    """The team list of every league value asked for in roster requests."""
    return teams.teams_for_leagues(_t(spark, data_dir, "roster_requests"), _t(spark, data_dir, "team_stats"))


def teams_by_season(spark, data_dir):
    return teams.teams_by_season(_t(spark, data_dir, "team_stats"))


def teams_latest_by_league(spark, data_dir):
    return teams.teams_latest_by_league(_t(spark, data_dir, "team_stats"))


# Store views and checks ----------------------------------------------------

def latest_store_rows(spark, data_dir):
    return _latest_store_rows(_t(spark, data_dir, "player_stats"))


def store_key_duplicates(spark, data_dir):
    return validation.store_key_duplicates(_t(spark, data_dir, "player_stats"), _t(spark, data_dir, "team_stats"))


def store_partition_counts(spark, data_dir):
    return validation.store_partition_counts(_t(spark, data_dir, "player_stats"), _t(spark, data_dir, "team_stats"))


def measure_coverage(spark, data_dir):
    return validation.measure_coverage(_t(spark, data_dir, "player_stats"), _t(spark, data_dir, "team_stats"))


def player_counts(spark, data_dir):
    return validation.player_counts(_t(spark, data_dir, "player_stats"))


def approx_distinct_players(spark, data_dir):
    return leaders.approx_distinct_players(_t(spark, data_dir, "player_stats"))


# Profiles and rosters ------------------------------------------------------

def measure_slice(spark, data_dir):
    return profiles.measure_slice(_t(spark, data_dir, "player_stats"))


def player_profiles(spark, data_dir):
    return profiles.player_profiles(_t(spark, data_dir, "player_stats"))


def team_profiles(spark, data_dir):
    return profiles.team_profiles(_t(spark, data_dir, "team_stats"))


def one_row_per_team(spark, data_dir):
    return profiles.one_row_per_team(_t(spark, data_dir, "team_stats"))


def roster_by_points(spark, data_dir):
    return rosters.roster_by_points(_t(spark, data_dir, "player_stats"))


def roster_lookup(spark, data_dir, table_name: str = "player_stats"):
    """Roster answers; reads the catalog table `table_name` when it exists,
    else the player snapshot under `data_dir`."""
    players = read_store(spark, table_name, table_path(data_dir, "player_stats"), PLAYER_STORE_SCHEMA)
    return rosters.roster_lookup(_t(spark, data_dir, "roster_requests"), players)


def player_career(spark, data_dir):
    return rosters.player_career(_t(spark, data_dir, "player_stats"))


def league_leaders(spark, data_dir):
    return leaders.league_leaders(_t(spark, data_dir, "player_stats"))


def league_standings(spark, data_dir):
    return leaders.league_standings(_t(spark, data_dir, "team_stats"))


def player_percentile_ranks(spark, data_dir):
    return leaders.player_percentile_ranks(_t(spark, data_dir, "player_stats"))


def league_stat_percentiles(spark, data_dir):
    return leaders.league_stat_percentiles(_t(spark, data_dir, "player_stats"))


def season_trends(spark, data_dir):
    return leaders.season_trends(_t(spark, data_dir, "team_stats"))


# Matchups ------------------------------------------------------------------

def matchup_pairs(spark, data_dir):
    return matchups.matchup_pairs(_t(spark, data_dir, "team_stats"))


def matchup_request_checks(spark, data_dir):
    return matchups.matchup_request_checks(_t(spark, data_dir, "matchup_requests"), _t(spark, data_dir, "team_stats"))


def matchup_comparison(spark, data_dir):
    return matchups.matchup_comparison(_t(spark, data_dir, "matchup_requests"), _t(spark, data_dir, "team_stats"))


def all_pairs_comparison(spark, data_dir):
    return matchups.all_pairs_comparison(_t(spark, data_dir, "team_stats"))


def advantage_counts(spark, data_dir):
    return matchups.advantage_counts(_t(spark, data_dir, "matchup_requests"), _t(spark, data_dir, "team_stats"))


# Reports -------------------------------------------------------------------

def format_number(spark, data_dir):
    return reports.formatted_numbers(_t(spark, data_dir, "player_stats"))


def format_percent(spark, data_dir):
    return reports.formatted_percents(_t(spark, data_dir, "player_stats"))


def team_card(spark, data_dir):
    return reports.team_cards(_t(spark, data_dir, "team_stats"))


def roster_report(spark, data_dir):
    return reports.roster_report(_t(spark, data_dir, "player_stats"))


# Harvest bookkeeping ---------------------------------------------------------

def pull_plan(spark, data_dir):
    return pulls.pull_plan(_t(spark, data_dir, "harvest_requests"))


def pull_outcomes(spark, data_dir):
    return pulls.pull_outcomes(_t(spark, data_dir, "responses"))


def _ingest(spark, data_dir, entity, quarantine_dir):
    responses = _t(spark, data_dir, "responses")
    bad = pulls.quarantine(responses.where(F.col("entity") == entity))
    write_table(bad, quarantine_dir or os.path.join(new_run_dir(spark, "ingest"), "quarantine", entity))
    return resp.ingest_responses(responses, entity)


def ingest_player_responses(spark, data_dir, quarantine_dir=None):
    """Typed player rows of every pull's counting response; responses that
    cannot be loaded are written, with their reason, to `quarantine_dir`
    (default: a new folder under the checkpoint folder)."""
    return _ingest(spark, data_dir, "players", quarantine_dir)


def ingest_team_responses(spark, data_dir, quarantine_dir=None):
    """Typed team rows; quarantine as for players."""
    return _ingest(spark, data_dir, "teams", quarantine_dir)


def response_header_drift(spark, data_dir):
    return resp.header_drift(_t(spark, data_dir, "responses"))


def load_audit(spark, data_dir):
    return pulls.load_audit(_t(spark, data_dir, "harvest_requests"), _t(spark, data_dir, "responses"))


def harvest_resume(spark, data_dir):
    return pulls.harvest_resume(_t(spark, data_dir, "harvest_requests"), _t(spark, data_dir, "responses"))


# Loads into the store ----------------------------------------------------------
#
# Jobs below take `run_id`; left out, it is the latest harvest request (by
# request time) whose audit lets it load. Written tables and files go to a
# fresh folder under the session's checkpoint folder unless `out_dir` is given.

def default_run(spark, data_dir) -> dict:
    """The latest harvest request whose load audit does not halt, as a dict."""
    requests = _t(spark, data_dir, "harvest_requests")
    audit = pulls.load_audit(requests, _t(spark, data_dir, "responses"))
    loadable = requests.join(audit.where(~F.col("halt")).select("run_id").distinct(), "run_id", "left_semi")
    row = loadable.orderBy(F.col("requested_at").desc(), F.col("run_id").desc()).first()
    if row is None:
        raise ValueError("no harvest request can be loaded")
    return row.asDict()


def _run(spark, data_dir, run_id):
    if run_id is None:
        return default_run(spark, data_dir)
    row = _t(spark, data_dir, "harvest_requests").where(F.col("run_id") == run_id).first()
    if row is None:
        raise ValueError(f"unknown run {run_id}")
    return row.asDict()


def _out(spark, out_dir, label):
    return out_dir or new_run_dir(spark, label)


def _store(spark, root: str, folders=tuple(TAGS)) -> StoreTables:
    tag = uuid.uuid4().hex[:10]
    return StoreTables(f"player_store_{tag}", f"team_store_{tag}", os.path.join(root, "store"), folders)


def _seeded_store(spark, data_dir, root: str) -> StoreTables:
    """A store whose tables start as the given player and team tables.

    These hold the pulls of all leagues and seasons at once, so leagues share folders."""
    store = _store(spark, root, SHARED_FOLDERS)
    create_table(spark, store, "players", _t(spark, data_dir, "player_stats"))
    create_table(spark, store, "teams", _t(spark, data_dir, "team_stats"))
    return store


def _halt_check(spark, data_dir, run_id) -> None:
    audit = pulls.load_audit(_t(spark, data_dir, "harvest_requests").where(F.col("run_id") == run_id),
                             _t(spark, data_dir, "responses")).collect()
    if not audit or any(r["halt"] for r in audit):
        raise HarvestHalted(f"run {run_id}: no successful pull for an entity; nothing written")


def quarantine_bad_responses(spark, data_dir, out_dir=None):
    """Writes unloadable responses with their reason under `out_dir`/quarantine
    and the ids of loadable ones under `out_dir`/loadable; returns the
    quarantine read back."""
    root = _out(spark, out_dir, "quarantine")
    parsed = resp.parse_bodies(_t(spark, data_dir, "responses"))
    bad = pulls.quarantine(_t(spark, data_dir, "responses"))
    write_table(bad, os.path.join(root, "quarantine"))
    write_table(parsed.where(F.col("reason").isNull()).select("response_id", "run_id", "entity"),
                os.path.join(root, "loadable"))
    return spark.read.parquet(os.path.join(root, "quarantine")).select(*bad.columns)


def export_json_records(spark, data_dir, out_dir=None):
    """Writes every matchup answer as a JSON line under `out_dir`/answers and
    returns (request_id, json)."""
    root = _out(spark, out_dir, "answers")
    answers = matchups.matchup_answers(_t(spark, data_dir, "matchup_requests"), _t(spark, data_dir, "team_stats"))
    answers.write.mode("overwrite").parquet(os.path.join(root, "by_request"))
    stored = spark.read.parquet(os.path.join(root, "by_request"))
    write_json_lines(stored, os.path.join(root, "answers"))
    return stored.select("request_id", "json")


def drop_refresh_scope(spark, data_dir, seasons_to_drop=None, league_id=None):
    """The player table without the listed seasons of one league code; by
    default the seasons and league of the default run."""
    if seasons_to_drop is None or league_id is None:
        run = default_run(spark, data_dir)
        seasons_to_drop = loads.requested_seasons(run["start_year"], run["end_year"])
        league_id = run["league_id"]
    return loads.drop_refresh_scope(_t(spark, data_dir, "player_stats"), seasons_to_drop, league_id)


def append_batch(spark, data_dir, run_id=None):
    """The player table followed by a run's parsed player batch."""
    run = _run(spark, data_dir, run_id)
    batch = loads.run_batch(_t(spark, data_dir, "responses"), run["run_id"], "players")
    return loads.append_batch(_t(spark, data_dir, "player_stats"), batch)


def replace_requested_seasons(spark, data_dir, run_id=None):
    """Delete-then-insert refresh of a run's requested seasons in its league."""
    run = _run(spark, data_dir, run_id)
    batch = loads.run_batch(_t(spark, data_dir, "responses"), run["run_id"], "players")
    seasons_ = loads.requested_seasons(run["start_year"], run["end_year"])
    return loads.replace_requested_seasons(_t(spark, data_dir, "player_stats"), batch, seasons_, run["league_id"])


def reload_changes(spark, data_dir, run_id=None):
    """What loading a run would change in the player store, per key."""
    run = _run(spark, data_dir, run_id)
    batch = loads.run_batch(_t(spark, data_dir, "responses"), run["run_id"], "players")
    return loads.reload_changes(_t(spark, data_dir, "player_stats"), batch)


def store_create(spark, data_dir, run_id=None, out_dir=None):
    """First load: create both store tables from a run's batch in a new
    store; returns the created player table."""
    run = _run(spark, data_dir, run_id)
    _halt_check(spark, data_dir, run["run_id"])
    store = _store(spark, _out(spark, out_dir, "store-create"))
    responses = _t(spark, data_dir, "responses")
    for entity in ("players", "teams"):
        batch = stack_measures([loads.run_batch(responses, run["run_id"], entity)])
        create_table(spark, store, entity, batch)
    return read_store_table(spark, store, "players").drop("LOADED_AT")


def store_replace_seasons(spark, data_dir, run_id=None, out_dir=None, store=None):
    """Incremental load: replace the pulls the run loaded in `store`, keep
    everything else; returns the player table. Without a store, one that
    starts as the given tables is made first."""
    run = _run(spark, data_dir, run_id)
    _halt_check(spark, data_dir, run["run_id"])
    store = store or _seeded_store(spark, data_dir, _out(spark, out_dir, "store-replace"))
    responses = _t(spark, data_dir, "responses")
    for entity in ("players", "teams"):
        batch = loads.run_batch(responses, run["run_id"], entity)
        replace_partitions(spark, store, entity, batch, loads.loaded_partitions(responses, run["run_id"], entity))
    return read_store_table(spark, store, "players")


def snapshot_export(spark, data_dir, run_id=None, out_dir=None):
    """Overwrite the player and team snapshots with a run's rows; returns
    the player snapshot read back."""
    run = _run(spark, data_dir, run_id)
    _halt_check(spark, data_dir, run["run_id"])
    root = _out(spark, out_dir, "snapshot")
    responses = _t(spark, data_dir, "responses")
    for entity in ("players", "teams"):
        write_snapshot(loads.run_batch(responses, run["run_id"], entity), os.path.join(root, entity),
                       ENTITY_STORE_SCHEMA[entity])
    return read_snapshot(spark, os.path.join(root, "players"), ENTITY_STORE_SCHEMA["players"]).drop("LOADED_AT")


def harvest_backfill(spark, data_dir, run_id=None, out_dir=None, store=None):
    """The harvest job of a run against `store`; returns the player table
    after the job. Without a store, one that starts as the given tables is
    made first."""
    run = _run(spark, data_dir, run_id)
    root = _out(spark, out_dir, "harvest")
    store = store or _seeded_store(spark, data_dir, root)
    harvest(spark, _t(spark, data_dir, "harvest_requests"), _t(spark, data_dir, "responses"), run["run_id"],
            store, os.path.join(root, "snapshot"))
    return read_store_table(spark, store, "players")


def run_harvest(spark, data_dir, service=None, landing=None, store=None, out_dir=None):
    """Run all harvest requests end to end; returns one row for each pull.

    `service` maps a DataFrame of pulls to landed attempts (see
    plans.requests); left out, pulls are answered from the given responses.
    Responses land in `landing` and are loaded into `store`; left out, these
    are copies of the given tables.
    """
    root = _out(spark, out_dir, "run-harvest")
    given = _t(spark, data_dir, "responses")
    if landing is None:
        landing = Landing(os.path.join(root, "landing"))
        landing.append(given)
    store = store or _seeded_store(spark, data_dir, root)
    # Given responses can be looked up again at no cost, so their answers land together.
    how = {"service": service} if service else {"service": lambda pulls: replay_pulls(pulls, given), "at_once": None}
    return run_requests(spark, _t(spark, data_dir, "harvest_requests"), landing, store, os.path.join(root, "snapshots"), **how)


def archive_seasons(spark, data_dir, keep=3, store=None, archive=None, out_dir=None):
    """Move all but the latest `keep` seasons of both store tables into
    `archive`; returns where each season's rows lie. Without a store, one that
    starts as the given tables is made first. `sinks.archive.restore_season`
    brings a season back."""
    root = _out(spark, out_dir, "archive")
    store = store or _seeded_store(spark, data_dir, root)
    archive = archive or Archive(os.path.join(root, "archive"))
    move_seasons(spark, store, archive, keep)
    return season_places(spark, store, archive)


def refresh_current_season(spark, data_dir, as_of=None, out_dir=None, store=None):
    """Refresh leagues '00' and '10' for the season of `as_of` (default: the
    day of the latest landed fetch) in `store` (default: a new one); returns
    the status."""
    responses = _t(spark, data_dir, "responses")
    day = F.lit(as_of).cast("date") if as_of is not None else \
        responses.agg(F.max(utc_date(F.col("fetched_at")))).scalar()
    store = store or _store(spark, _out(spark, out_dir, "refresh"))
    return refresh(spark, responses, day, store)


def _stream_source(data_dir, name):
    # A file stream reads a folder or a glob; a table stored as a single file
    # is read through a glob that matches just that file.
    path = table_path(data_dir, name)
    return path if os.path.isdir(path) else path + "*"


def stream_ingest_responses(spark, data_dir, out_dir=None):
    """Stream the landed responses into a table of each pull key's current
    rows; returns the table once the stream has caught up."""
    root = _out(spark, out_dir, "stream-ingest")
    table = f"stream_rows_{uuid.uuid4().hex[:10]}"
    q = streams.ingest_stream(spark, _stream_source(data_dir, "responses"), table, os.path.join(root, "table"),
                              os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return streams.read_stream_rows(spark, table)


def stream_pull_status(spark, data_dir, out_dir=None):
    """Stream the landed responses into per-pull counts; returns the report
    per league and season once the stream has caught up."""
    root = _out(spark, out_dir, "stream-status")
    table = f"pull_status_{uuid.uuid4().hex[:10]}"
    q = streams.pull_status_stream(spark, _stream_source(data_dir, "responses"), table, os.path.join(root, "table"),
                                   os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return streams.pull_status_report(spark.table(table))


# Single games and players ------------------------------------------------------

def player_comparison(spark, data_dir):
    """The two top scorers of each league and season side by side."""
    return players.compare_players(_t(spark, data_dir, "player_stats"))


def _games(spark, data_dir):
    return spark.read.parquet(table_path(data_dir, "games"))


def home_away_splits(spark, data_dir):
    return games.home_away_splits(_games(spark, data_dir))


def recent_form(spark, data_dir):
    return games.recent_form(_games(spark, data_dir))


def strength_of_schedule(spark, data_dir):
    return games.strength_of_schedule(_games(spark, data_dir))


def head_to_head_record(spark, data_dir):
    return games.head_to_head_record(_t(spark, data_dir, "matchup_requests"), _games(spark, data_dir))


def game_training_set(spark, data_dir):
    return outcomes.game_training_set(_games(spark, data_dir))


def win_probability(spark, data_dir):
    return outcomes.win_probability(_t(spark, data_dir, "matchup_requests"), _games(spark, data_dir))
