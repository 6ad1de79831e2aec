"""How response bodies are judged; all bodies are made up for the test."""

import pytest
from pyspark.sql import functions as F

from courtside.sources.responses import ingest_responses, parse_bodies

GOOD = '{"resultSets":[{"headers":["PLAYER_ID","PLAYER_NAME"],"rowSet":[[1,"NaN"],[2,NaN]]}]}'
CASES = {
    GOOD: None,
    GOOD + " more": "unparseable",
    GOOD + "," + GOOD: "unparseable",
    GOOD + "]}": "unparseable",
    GOOD + "]} more": "unparseable",
    '{"other":1}]}': "unparseable",
    GOOD[:-4]: "unparseable",
    "<html>busy</html>": "unparseable",
    '{"resultSets":{}}': "no_result_set",
    '{"resultSets":[]}': "no_result_set",
    '{"other":1}': "no_result_set",
    "[]": "no_result_set",
    "null": "no_result_set",
    '{"resultSets":[{"headers":["PLAYER_ID"]}]}': "no_result_set",
    '{"resultSets":[{"headers":["PLAYER_ID"],"rowSet":[[5]]},{"headers":3,"rowSet":"x"}]}': None,
    '{"resultSets":[{"headers":["OTHER"],"rowSet":[]}]}': "no_id",
    "": "no_body",
    None: "no_body",
}


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(k, k, "players", "2020-21", "Regular Season", "Base", "PerGame", "00", 1, "ok", body) for k, body in enumerate(CASES)]
    return spark.createDataFrame(rows, "response_id long, run_id long, entity string, SEASON string, SEASON_TYPE string, MEASURE string, PER_MODE string, LEAGUE_ID string, attempt int, status string, body string")


def test_every_kind_of_body_gets_its_reason(responses):
    found = {r.body: r.reason for r in parse_bodies(responses).collect()}
    assert found == CASES


def test_good_rows_survive_a_bad_second_set_and_text_nan_stays(responses):
    rows = ingest_responses(responses, "players").select("PLAYER_ID", "PLAYER_NAME").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "NaN"), (2, None), (5, None)]


def test_a_body_is_parsed_once(responses):
    plan = ingest_responses(responses, "players")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(body,ArrayType(StructType(StructField(resultSets") == 1
