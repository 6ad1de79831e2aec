"""The harvest job and the current-season refresh on made-up responses.

Every response body here is invented for the test."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from courtside.plans import harvest as plans
from courtside.plans.harvest import HarvestHalted, harvest, refresh_current_season
from courtside.schema import RESPONSES_SCHEMA
from courtside.sinks.store import StoreTables, read_snapshot, read_store_table, ENTITY_STORE_SCHEMA

from .test_ingest import _requests, body, response

T = dt.datetime(2025, 7, 1, 10, 0, 0)


def _store(root):
    tag = uuid.uuid4().hex[:8]
    return StoreTables(f"hp_{tag}", f"ht_{tag}", os.path.join(root, "store"))


def _pulls(run, season="2024-25", league="00", fail=(), pts=10.0, start=0):
    rows, rid = [], start
    for measure in ("Base", "Advanced"):
        for entity in ("players", "teams"):
            rid += 1
            if (entity, measure) in fail:
                rows.append(response(run * 100 + rid, run=run, entity=entity, season=season, measure=measure,
                                     league=league, status="error"))
                continue
            if entity == "players":
                text = body(["PLAYER_ID", "TEAM_ID", "PTS" if measure == "Base" else "TS_PCT"],
                            [[1, 1610612700, pts if measure == "Base" else 0.5]])
            else:
                text = body(["TEAM_ID", "TEAM_NAME"], [[1610612700, "Alpha"]])
            rows.append(response(run * 100 + rid, run=run, entity=entity, season=season, measure=measure,
                                 league=league, text=text))
    return rows


def test_harvest_creates_then_replaces_and_keeps_failed_pulls(spark, scratch):
    store = _store(scratch)
    requests = _requests(spark, [(1, 2024, 2024, "00"), (2, 2024, 2024, "00"), (3, 2024, 2024, "00")])
    rows = (_pulls(1) + _pulls(2, pts=20.0, fail={("players", "Advanced")})
            + _pulls(3, fail={("teams", "Base"), ("teams", "Advanced")}))
    responses = spark.createDataFrame(rows, RESPONSES_SCHEMA)
    snap = os.path.join(scratch, "snapshot")

    report = harvest(spark, requests, responses, 1, store, snap)
    assert report.created == {"players": True, "teams": True} and report.rows == {"players": 2, "teams": 2}
    first = read_store_table(spark, store, "players")
    assert first.count() == 2 and first.where(F.col("LEAGUE_ID") == "00").count() == 2

    for _ in range(2):
        harvest(spark, requests, responses, 2, store, snap)
        after = {r["MEASURE"]: r for r in read_store_table(spark, store, "players").collect()}
        assert after["Base"]["PTS"] == 20.0 and after["Advanced"]["TS_PCT"] == 0.5
        assert read_store_table(spark, store, "players").count() == 2
    snapshot = read_snapshot(spark, os.path.join(snap, "players"), ENTITY_STORE_SCHEMA["players"])
    assert snapshot.count() == 1 and snapshot.first()["PTS"] == 20.0

    before = sorted(map(tuple, read_store_table(spark, store, "players").collect()))
    with pytest.raises(HarvestHalted):
        harvest(spark, requests, responses, 3, store, snap)
    assert sorted(map(tuple, read_store_table(spark, store, "players").collect())) == before


def test_refresh_loads_each_league_on_its_own(spark, scratch):
    store = _store(scratch)
    rows = _pulls(5, season="2025-26", league="00") + _pulls(6, season="2025-26", league="10",
                                                           fail={("teams", "Advanced")})
    # A later fetch of league 00 lands after the refresh day and must not count.
    late = [response(900, run=7, season="2025-26", league="00", fetched=dt.datetime(2025, 11, 2, 1, 0),
                     text=body(["PLAYER_ID", "TEAM_ID", "PTS"], [[1, 1610612700, 99.0]]))]
    responses = spark.createDataFrame([r[:11] + (dt.datetime(2025, 11, 1, 9),) + r[12:] for r in rows] + late,
                                      RESPONSES_SCHEMA)
    status = {r["LEAGUE_ID"]: r for r in
              refresh_current_season(spark, responses, F.lit("2025-11-01").cast("date"), store).collect()}
    assert status["00"]["SEASON"] == "2025-26" and status["00"]["loaded"] == 4 and status["00"]["success"]
    assert status["10"]["loaded"] == 3 and not status["10"]["success"]
    assert not status["00"]["all_success"] and not status["10"]["all_success"]
    players = read_store_table(spark, store, "players")
    assert sorted(r[0] for r in players.select("LEAGUE_ID").distinct().collect()) == ["00", "10"]
    assert players.where(F.col("PTS") == 99.0).count() == 0


def test_a_league_that_cannot_be_written_does_not_stop_the_other(spark, scratch, monkeypatch):
    store = _store(scratch)
    rows = _pulls(5, season="2025-26", league="00") + _pulls(6, season="2025-26", league="10")
    responses = spark.createDataFrame([r[:11] + (dt.datetime(2025, 11, 1, 9),) + r[12:] for r in rows], RESPONSES_SCHEMA)
    write = plans.create_table

    def full_disk(spark, store, entity, batch):
        if batch.where("LEAGUE_ID = '00'").count():
            raise OSError("no space left")
        return write(spark, store, entity, batch)

    monkeypatch.setattr(plans, "create_table", full_disk)
    status = {r["LEAGUE_ID"]: tuple(r)[2:] for r in refresh_current_season(spark, responses, F.lit("2025-11-01").cast("date"), store).collect()}
    assert status == {"00": (4, 0, False, False), "10": (4, 4, True, False)}
    assert {r[0] for r in read_store_table(spark, store, "players").select("LEAGUE_ID").collect()} == {"10"}
