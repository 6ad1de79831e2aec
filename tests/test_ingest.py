"""Parsing landed responses, pull bookkeeping and the load audit.

All response bodies here are made up for the test, including the broken
ones (an error page, truncated JSON)."""

import datetime as dt
import json


from courtside.operators import pulls
from courtside.schema import HARVEST_REQUESTS_SCHEMA, RESPONSES_SCHEMA
from courtside.sources import responses as resp

T = dt.datetime(2025, 7, 1, 10, 0, 0)


def body(headers, rows):
    return json.dumps({"resource": "x", "parameters": {}, "resultSets": [
        {"name": "s", "headers": headers, "rowSet": rows}]}).replace('"__NAN__"', "NaN")


def response(rid, run=1, entity="players", season="2024-25", measure="Base", attempt=1, status="ok", text=None,
             league="00", fetched=T):
    return (rid, run, entity, season, "Regular Season", measure, "PerGame", league, attempt, status,
            200 if status == "ok" else None, fetched, fetched, text, None if status == "ok" else "timeout")


def _responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def test_parse_by_header_name_in_any_order(spark):
    rows = [
        response(1, text=body(["PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "PTS", "GP", "NICKNAME"],
                              [[7, "Ána", 1610612700, 12.5, 40, "x"], [8, None, 1610612700, "__NAN__", 3, "y"]])),
        response(2, measure="Advanced", text=body(["TS_PCT", "TEAM_ID", "PLAYER_ID"], [[0.5, 1610612700, 7]])),
    ]
    got = {(r["response_id"], r["row_no"]): r for r in resp.ingest_responses(_responses(spark, rows), "players").collect()}
    assert got[(1, 1)]["PLAYER_NAME"] == "Ána" and got[(1, 1)]["PTS"] == 12.5 and got[(1, 1)]["GP"] == 40
    assert got[(1, 2)]["PTS"] is None and got[(1, 2)]["PLAYER_NAME"] is None
    assert got[(2, 1)]["TS_PCT"] == 0.5 and got[(2, 1)]["PTS"] is None and got[(2, 1)]["PLAYER_ID"] == 7


def test_quarantine_reasons(spark):
    rows = [
        response(1, status="error", text=None),
        response(2, text=""),
        response(3, text="<html><body>Service busy</body></html>"),
        response(4, text='{"resultSets": [{"headers": ["PLAYER_ID"], "rowSet": [[1], [2'),
        response(5, text='{"resultSets": []}'),
        response(6, text=body(["TEAM_ID"], [[1]])),
        response(7, text=body(["PLAYER_ID"], [])),
        response(8, entity="teams", text=body(["TEAM_ID"], [[1]])),
    ]
    got = {r["response_id"]: r["reason"] for r in pulls.quarantine(_responses(spark, rows)).collect()}
    assert got == {1: "error", 2: "no_body", 3: "unparseable", 4: "unparseable", 5: "no_result_set", 6: "no_id"}


def test_counting_response_is_lowest_ok_attempt(spark):
    ok = body(["PLAYER_ID"], [[1]])
    rows = [response(10, attempt=1, status="error"), response(12, attempt=2, text=ok), response(11, attempt=2, text=ok),
            response(13, attempt=3, text=body(["PLAYER_ID"], [[1], [2]]))]
    df = _responses(spark, rows)
    got = resp.ingest_responses(df, "players").select("response_id").distinct().collect()
    assert [r[0] for r in got] == [11]
    out = pulls.pull_outcomes(df).collect()[0]
    assert (out["attempts"], out["failed_attempts"], out["succeeded"], out["ok_response_id"]) == (3, 1, True, 11)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(run, T, "cli", s, e, "Regular Season", "PerGame", lg, 1.2, True) for run, s, e, lg in rows],
        HARVEST_REQUESTS_SCHEMA)


def test_pull_plan(spark):
    plan = pulls.pull_plan(_requests(spark, [(1, 2023, 2025, "00"), (2, 2025, 2023, "10")]))
    rows = plan.orderBy("run_id", "pull_no").collect()
    assert len(rows) == 12 and all(r["run_id"] == 1 for r in rows)
    assert [(r["SEASON"], r["MEASURE"], r["entity"]) for r in rows[:4]] == [
        ("2023-24", "Base", "players"), ("2023-24", "Base", "teams"),
        ("2023-24", "Advanced", "players"), ("2023-24", "Advanced", "teams")]
    assert [r["pull_no"] for r in rows] == list(range(1, 13))


def test_load_audit_and_resume(spark):
    reqs = _requests(spark, [(1, 2024, 2024, "00"), (2, 2024, 2024, "10")])
    ok = body(["PLAYER_ID"], [[1], [2]])
    team_ok = body(["TEAM_ID"], [])
    rows = [
        response(1, run=1, text=ok), response(2, run=1, measure="Advanced", status="error"),
        response(3, run=1, entity="teams", text=team_ok),
        response(4, run=2, league="10", text=ok),
    ]
    df = _responses(spark, rows)
    audit = {(r["run_id"], r["entity"]): r for r in pulls.load_audit(reqs, df).collect()}
    p = audit[(1, "players")]
    assert (p["planned"], p["succeeded"], p["failed"], p["empty"], p["rows"], p["halt"]) == (2, 1, 1, 0, 2, False)
    t = audit[(1, "teams")]
    assert (t["succeeded"], t["empty"], t["halt"]) == (1, 1, False)
    assert audit[(2, "teams")]["succeeded"] == 0 and audit[(2, "players")]["halt"]
    resume = {(r["run_id"], r["pull_no"]): r["last_attempt"] for r in pulls.harvest_resume(reqs, df).collect()}
    assert resume == {(1, 3): 1, (1, 4): 0, (2, 2): 0, (2, 3): 0, (2, 4): 0}


def test_header_drift(spark):
    rows = [response(1, text=body(["PLAYER_ID", "TEAM_ID", "PTS", "NICKNAME"], [[1, 2, 3.0, "n"]])),
            response(2, measure="Advanced", text=body(["TEAM_ID", "PLAYER_ID"], []))]
    got = {r["response_id"]: r for r in resp.header_drift(_responses(spark, rows)).collect()}
    assert got[1]["extra"] == ["NICKNAME"] and "FGM" in got[1]["missing"] and "TS_PCT" not in got[1]["missing"]
    assert not got[1]["reordered"] and got[2]["reordered"]
