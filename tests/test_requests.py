"""Harvest requests run end to end against a made-up service."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from courtside.operators.pulls import response_checks
from courtside.plans.fetch import FetchPolicy, fetch_pulls, replay_pulls
from courtside.plans.requests import run_requests
from courtside.schema import HARVEST_REQUESTS_SCHEMA, RESPONSES_SCHEMA
from courtside.sinks.landing import Landing
from courtside.sinks.store import StoreTables, create_table, read_store_table

from .builders import player, team
from .test_ingest import body, response
from .test_profiles import _players, _teams


def _requests(spark, rows):
    at = dt.datetime(2025, 7, 1)
    full = [(run, at + dt.timedelta(hours=hour), "cli", year, year, "Regular Season", "PerGame", league, 0.0, write) for run, hour, year, league, write in rows]
    return spark.createDataFrame(full, HARVEST_REQUESTS_SCHEMA)


def _given(points, entity="players", **tags):
    text = body(["PLAYER_ID", "TEAM_ID", "PTS"], [[1, 1610612700, points]]) if entity == "players" else body(["TEAM_ID", "TEAM_NAME"], [[1610612700, "Alpha"]])
    return dict(entity=entity, text=text, **tags)


def _where(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    return Landing(os.path.join(scratch, "landing")), StoreTables(f"rp_{tag}", f"rt_{tag}", os.path.join(scratch, "store")), os.path.join(scratch, "snapshots")


def test_requests_are_resumed_loaded_in_order_and_only_once_fetched(spark, scratch):
    landing, store, snapshots = _where(spark, scratch)
    create_table(spark, store, "players", _players(spark, [player(PLAYER_ID=7, PTS=1.0), player(season="2019-20", PLAYER_ID=8), player(measure="Advanced", PLAYER_ID=7)]))
    create_table(spark, store, "teams", _teams(spark, [team(TEAM_ID=5), team(season="2019-20", TEAM_ID=6)]))
    untouched = {f for f in spark.table(store.player_table).where("SEASON = '2019-20'").inputFiles()}
    # Run 2 was asked for last; run 3 covers a season without any team response; run 4 writes no tables.
    requests = _requests(spark, [(1, 1, 2024, "00", True), (2, 3, 2024, "00", True), (3, 2, 2023, "00", True), (4, 4, 2022, "00", False), (5, 1, 2024, "10", True)])
    landing.append(spark.createDataFrame([response(1, run=2, **_given(20.0)), response(2, run=1, status="error"), response(3, run=1, attempt=2, text="<html>")], RESPONSES_SCHEMA))
    given = spark.createDataFrame([response(11, run=9, **_given(10.0)), response(12, run=9, **_given(0, "teams")), response(13, run=9, season="2023-24", **_given(5.0)),
                                   response(14, run=9, season="2022-23", **_given(6.0)), response(15, run=9, season="2022-23", **_given(6.0, "teams"))], RESPONSES_SCHEMA)
    asked = []

    def service(pulls):
        asked.extend((r.run_id, r.entity, r.MEASURE) for r in pulls.collect())
        return replay_pulls(pulls, given)

    found = {(r.run_id, r.entity, r.MEASURE): (r.outcome, r.attempts, r.loaded) for r in run_requests(spark, requests, landing, store, snapshots, service, at_once=3).collect()}
    assert len(found) == 20 and len(asked) == len(set(asked)) == 19 and (2, "players", "Base") not in asked
    assert found[2, "players", "Base"] == ("kept", 0, True) and found[1, "players", "Base"] == ("fetched", 1, True)
    assert found[1, "players", "Advanced"] == ("failed", 4, False) and found[3, "players", "Base"] == ("fetched", 1, False)
    assert found[4, "teams", "Base"] == ("fetched", 1, False) and found[5, "teams", "Base"] == ("failed", 4, False)
    rows = {(r.SEASON, r.MEASURE, r.PLAYER_ID, r.PTS) for r in read_store_table(spark, store, "players").collect()}
    # The later request's rows stay; pulls that failed keep theirs; a run without teams and one without tables load nothing.
    assert rows == {("2024-25", "Base", 1, 20.0), ("2024-25", "Advanced", 7, None), ("2019-20", "Base", 8, None)}
    assert {f for f in spark.table(store.player_table).where("SEASON = '2019-20'").inputFiles()} == untouched
    assert sorted(os.path.basename(p) for p in os.listdir(os.path.join(snapshots, "players")) if p.startswith("run_id")) == ["run_id=1", "run_id=2", "run_id=4"]

    asked.clear()
    again = {(r.run_id, r.entity, r.MEASURE): (r.outcome, r.loaded) for r in run_requests(spark, requests, landing, store, snapshots, service).collect()}
    assert all(found[k][0] == "failed" for k in asked) and again[1, "players", "Base"] == ("kept", True)
    assert {(r.SEASON, r.MEASURE, r.PLAYER_ID, r.PTS) for r in read_store_table(spark, store, "players").collect()} == rows
    ids = landing.responses(spark)
    assert ids.count() == ids.select("response_id").distinct().count()
    assert ids.where("run_id = 5 and entity = 'teams' and MEASURE = 'Base'").agg(F.max("attempt")).first()[0] == 8


def test_a_store_is_made_if_there_is_none_and_a_real_service_fits(spark, scratch):
    landing, store, snapshots = _where(spark, scratch)

    def answer(entity, params):
        return 200, '{"resultSets":[{"headers":["PLAYER_ID","TEAM_ID"],"rowSet":[[3,1610612700]]}]}'

    service = lambda pulls: fetch_pulls(pulls, answer, FetchPolicy(pause=0.0))
    result = run_requests(spark, _requests(spark, [(1, 1, 2024, "00", True)]), landing, store, snapshots, service)
    assert {tuple(r) for r in result.select("outcome", "attempts", "loaded").collect()} == {("fetched", 1, True)}
    assert read_store_table(spark, store, "players").count() == 2 and read_store_table(spark, store, "teams").where("LEAGUE_ID = '00'").count() == 2


def test_checks_left_out_by_a_stop_are_made_later(spark, scratch):
    landing = Landing(os.path.join(scratch, "landing"))
    assert landing.checks(spark).count() == 0
    for k in (1, 2):
        landing.append(spark.createDataFrame([response(k, **_given(1.0))], RESPONSES_SCHEMA))
    assert landing.checks(spark).where("has_result_set").count() == 2
    landing.append(spark.createDataFrame([response(3, status="error")], RESPONSES_SCHEMA))
    for _ in range(2):
        assert sorted(landing.checks(spark).collect()) == sorted(response_checks(landing.responses(spark)).collect())
