"""Distributed fetch with a stand-in service that is made up for the test."""

import json

from courtside.operators.pulls import pull_plan
from courtside.plans.fetch import FetchError, FetchPolicy, backoff_wait, fetch_pulls, land, replay_pulls, response_id
from courtside.schema import RESPONSES_SCHEMA

from .test_ingest import _requests


def flaky(entity, params):
    # Fails twice for 2024 Advanced players, always for 2024 Advanced teams.
    if params["MeasureType"] == "Advanced" and entity == "teams":
        raise FetchError("HTTP 503 Service Unavailable", 503, "<html>busy</html>")
    return 200, json.dumps({"resultSets": [{"headers": ["TEAM_ID"], "rowSet": [[1]]}]})


def test_fetch_retries_and_lands_every_attempt(spark):
    plan = pull_plan(_requests(spark, [(1, 2024, 2024, "00")]))
    waits = []
    policy = FetchPolicy(attempts=4, min_wait=1.0, max_wait=10.0, pause=0.0, partitions=2)
    landed = fetch_pulls(plan, flaky, policy, sleep=waits.append).collect()
    by_pull = {}
    for r in landed:
        by_pull.setdefault((r["entity"], r["MEASURE"]), []).append(r)
    assert len(by_pull[("teams", "Advanced")]) == 4
    assert all(r["status"] == "error" and r["http_status"] == 503 for r in by_pull[("teams", "Advanced")])
    assert [r["status"] for r in by_pull[("players", "Base")]] == ["ok"]
    assert len({r["response_id"] for r in landed}) == len(landed)
    assert land(fetch_pulls(plan, flaky, policy, sleep=lambda s: None).unionByName(
        fetch_pulls(plan, flaky, policy, sleep=lambda s: None))).count() == len(landed)


def test_backoff_and_ids():
    p = FetchPolicy()
    assert [backoff_wait(p, k) for k in (1, 2, 3, 10)] == [1.5, 3.0, 6.0, 10.0]
    assert response_id(10005, 3, 2) != response_id(10005, 2, 3)


def test_runs_may_have_any_long_as_id(spark):
    plan = pull_plan(_requests(spark, [(run, 2024, 2024, "00") for run in (7, 10**12, 2**63 - 1)]))
    policy = FetchPolicy(attempts=2, pause=0.0)
    fetched = fetch_pulls(plan, flaky, policy, sleep=lambda s: None).collect()
    assert len({r["response_id"] for r in fetched}) == len(fetched) == 15
    # Nothing is known, so every pull is tried twice.
    replayed = replay_pulls(plan.selectExpr("*", "0 AS last_attempt"), spark.createDataFrame([], RESPONSES_SCHEMA), policy).collect()
    assert {r["response_id"] for r in replayed} == {response_id(r["run_id"], r["pull_no"], k) for r in plan.collect() for k in (1, 2)}
    assert len({r["response_id"] for r in replayed}) == len(replayed) == 24
