"""Ingest of the landed responses at sf0.01 against a brute-force parse in
plain Python (json.loads accepts NaN tokens)."""

import json
import math
import os

import pandas as pd
import pytest

from courtside import jobs
from courtside.schema import PLAYER_DATA_COLUMNS, TAGS, TEAM_DATA_COLUMNS

LONGS = {"PLAYER_ID", "TEAM_ID", "GP", "W", "L"}
STRINGS = {"PLAYER_NAME", "TEAM_ABBREVIATION", "TEAM_NAME"}


def _typed(name, v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if name in STRINGS:
        return str(v)
    if name in LONGS:
        return int(v)
    return float(v)


def brute_force(responses: pd.DataFrame, entity: str) -> list:
    key = ["run_id", "entity"] + TAGS
    ok = responses[(responses.entity == entity) & (responses.status == "ok")]
    counting = ok.sort_values(["attempt", "response_id"]).groupby(key, dropna=False).head(1)
    columns = PLAYER_DATA_COLUMNS if entity == "players" else TEAM_DATA_COLUMNS
    id_col = "PLAYER_ID" if entity == "players" else "TEAM_ID"
    out = []
    for r in counting.itertuples(index=False):
        try:
            doc = json.loads(r.body)
            first = doc["resultSets"][0]
            headers, rows = first["headers"], first["rowSet"]
        except Exception:
            continue
        if id_col not in headers:
            continue
        pos = {h: i for i, h in enumerate(headers)}
        for n, row in enumerate(rows, start=1):
            values = tuple(_typed(c, row[pos[c]]) if c in pos else None for c in columns)
            out.append((int(r.response_id), int(r.run_id), n) + tuple(getattr(r, t) for t in TAGS) + values)
    return out


@pytest.mark.parametrize("entity", ["players", "teams"])
def test_ingest_matches_brute_force(spark, data_root, entity):
    folder = os.path.join(data_root, "sf0.01")
    responses = pd.read_parquet(os.path.join(folder, "responses.parquet"))
    expected = brute_force(responses, entity)
    fn = jobs.ingest_player_responses if entity == "players" else jobs.ingest_team_responses
    got = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in fn(spark, folder).collect()]
    assert len(got) == len(expected) and len(got) > 0
    assert sorted(got, key=lambda t: (t[0], t[2])) == sorted(expected, key=lambda t: (t[0], t[2]))


def _reason(r) -> str | None:
    if r.status != "ok":
        return "error"
    if r.body is None or r.body == "":
        return "no_body"
    try:
        doc = json.loads(r.body)
    except Exception:
        return "unparseable"
    sets = doc.get("resultSets") if isinstance(doc, dict) else None
    if not sets or not isinstance(sets[0], dict) or sets[0].get("headers") is None or sets[0].get("rowSet") is None:
        return "no_result_set"
    if ("PLAYER_ID" if r.entity == "players" else "TEAM_ID") not in sets[0]["headers"]:
        return "no_id"
    return None


def test_quarantine_and_audit_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    responses = pd.read_parquet(os.path.join(folder, "responses.parquet"))
    requests = pd.read_parquet(os.path.join(folder, "harvest_requests.parquet"))
    reasons = {int(r.response_id): _reason(r) for r in responses.itertuples(index=False)}
    got = {r["response_id"]: r["reason"] for r in jobs.quarantine_bad_responses(spark, folder, os.path.join(
        spark.sparkContext.getCheckpointDir(), "q")).collect()}
    assert got == {k: v for k, v in reasons.items() if v is not None}

    key = ["run_id", "entity"] + TAGS
    responses["loadable"] = [reasons[int(i)] in (None, "no_id") for i in responses.response_id]
    expected = {}
    for q in requests.itertuples(index=False):
        for entity in ("players", "teams"):
            planned = succeeded = empty = rows = 0
            for y in range(q.start_year, q.end_year + 1):
                season = f"{y}-{(y + 1) % 100:02d}"
                for measure in ("Base", "Advanced"):
                    planned += 1
                    mine = responses[(responses.run_id == q.run_id) & (responses.entity == entity)
                                     & (responses.SEASON == season) & (responses.SEASON_TYPE == q.season_type)
                                     & (responses.MEASURE == measure) & (responses.PER_MODE == q.per_mode)
                                     & (responses.LEAGUE_ID == q.league_id)]
                    ok = mine[mine.status == "ok"].sort_values(["attempt", "response_id"])
                    if ok.loadable.any():
                        succeeded += 1
                    n = 0
                    if len(ok) and ok.iloc[0].loadable:
                        n = len(json.loads(ok.iloc[0].body)["resultSets"][0]["rowSet"])
                    rows += n
                    if ok.loadable.any() and n == 0:
                        empty += 1
            expected[(int(q.run_id), entity)] = (planned, succeeded, planned - succeeded, empty, rows)
    audit = {(r["run_id"], r["entity"]): r for r in jobs.load_audit(spark, folder).collect()}
    assert {k: (r["planned"], r["succeeded"], r["failed"], r["empty"], r["rows"]) for k, r in audit.items()} == expected
    for (run, _), r in audit.items():
        assert r["halt"] == (min(expected[(run, "players")][1], expected[(run, "teams")][1]) == 0)


def test_stream_ingest_and_resume_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    responses = pd.read_parquet(os.path.join(folder, "responses.parquet"))
    reasons = {int(r.response_id): _reason(r) for r in responses.itertuples(index=False)}
    responses["loadable"] = [reasons[int(i)] in (None, "no_id") for i in responses.response_id]

    players = responses[(responses.entity == "players") & responses.loadable]
    winners = players.sort_values(["fetched_at", "response_id"]).groupby(TAGS).tail(1)
    expected = brute_force(winners.assign(attempt=1, run_id=winners.run_id), "players")
    expected = sorted((t[0], t[2]) + t[3:] for t in expected)
    got = jobs.stream_ingest_responses(spark, folder, os.path.join(spark.sparkContext.getCheckpointDir(), "s"))
    got = sorted(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in got.collect())
    assert got == expected

    requests = pd.read_parquet(os.path.join(folder, "harvest_requests.parquet"))
    missing = set()
    for q in requests.itertuples(index=False):
        n = 0
        for y in range(q.start_year, q.end_year + 1):
            season = f"{y}-{(y + 1) % 100:02d}"
            for measure in ("Base", "Advanced"):
                for entity in ("players", "teams"):
                    n += 1
                    mine = responses[(responses.run_id == q.run_id) & (responses.entity == entity)
                                     & (responses.SEASON == season) & (responses.SEASON_TYPE == q.season_type)
                                     & (responses.MEASURE == measure) & (responses.PER_MODE == q.per_mode)
                                     & (responses.LEAGUE_ID == q.league_id)]
                    if not mine.loadable.any():
                        missing.add((int(q.run_id), n, int(mine.attempt.max()) if len(mine) else 0))
    got = {(r["run_id"], r["pull_no"], r["last_attempt"]) for r in jobs.harvest_resume(spark, folder).collect()}
    assert got == missing


def test_header_drift_matches_brute_force(spark, data_root):
    from courtside.schema import (PLAYER_ADVANCED_METRICS, PLAYER_BASE_METRICS, PLAYER_STORE_COLUMNS,
                                  TEAM_ADVANCED_METRICS, TEAM_BASE_METRICS, TEAM_STORE_COLUMNS)
    folder = os.path.join(data_root, "sf0.1")
    responses = pd.read_parquet(os.path.join(folder, "responses.parquet"))
    key = ["run_id", "entity"] + TAGS
    ok = responses[responses.status == "ok"].sort_values(["attempt", "response_id"])
    counting = ok.groupby(key, dropna=False).head(1)
    expected = {}
    for r in counting.itertuples(index=False):
        try:
            headers = json.loads(r.body)["resultSets"][0]["headers"]
        except Exception:
            continue
        if headers is None:
            continue
        data = PLAYER_DATA_COLUMNS if r.entity == "players" else TEAM_DATA_COLUMNS
        store = PLAYER_STORE_COLUMNS if r.entity == "players" else TEAM_STORE_COLUMNS
        base, adv = ((PLAYER_BASE_METRICS, PLAYER_ADVANCED_METRICS) if r.entity == "players"
                     else (TEAM_BASE_METRICS, TEAM_ADVANCED_METRICS))
        other = set(adv) - set(base) if r.MEASURE == "Base" else set(base) - set(adv)
        wanted = [c for c in data if c not in other]
        known = [h for h in headers if h in data]
        expected[int(r.response_id)] = (
            sorted({c for c in wanted if c not in headers}),
            sorted({h for h in headers if h not in store}),
            [data.index(h) for h in known] != sorted(data.index(h) for h in known),
        )
    got = {r["response_id"]: (list(r["missing"]), list(r["extra"]), r["reordered"])
           for r in jobs.response_header_drift(spark, folder).collect()}
    assert got == expected


def test_pull_status_and_refresh_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    responses = pd.read_parquet(os.path.join(folder, "responses.parquet"))
    key = ["run_id", "entity"] + TAGS
    expected = {}
    for (league, season), g in responses.groupby(["LEAGUE_ID", "SEASON"]):
        per_pull = g.groupby(key).status.apply(lambda s: (s == "ok").any())
        expected[(league, season)] = (len(g), int((g.status == "ok").sum()), int((g.status != "ok").sum()),
                                      len(per_pull), int((~per_pull).sum()))
    got = {(r["LEAGUE_ID"], r["SEASON"]): (r["attempts"], r["ok"], r["errors"], r["pulls"], r["failed_pulls"])
           for r in jobs.stream_pull_status(spark, folder, os.path.join(spark.sparkContext.getCheckpointDir(), "p"))
           .collect()}
    assert got == expected

    reasons = {int(r.response_id): _reason(r) for r in responses.itertuples(index=False)}
    responses["loadable"] = [reasons[int(i)] in (None, "no_id") for i in responses.response_id]
    day = responses.fetched_at.max().tz_convert("UTC").date() if responses.fetched_at.dt.tz is not None \
        else responses.fetched_at.max().date()
    y = day.year - (1 if day.month < 10 else 0)
    season = f"{y}-{(y + 1) % 100:02d}"
    fetched_day = responses.fetched_at.dt.tz_convert("UTC").dt.date if responses.fetched_at.dt.tz is not None \
        else responses.fetched_at.dt.date
    usable = responses[(responses.status == "ok") & responses.loadable & (fetched_day <= day)
                       & (responses.SEASON == season) & (responses.SEASON_TYPE == "Regular Season")
                       & (responses.PER_MODE == "PerGame")]
    loaded = {lg: usable[usable.LEAGUE_ID == lg][["entity", "MEASURE"]].drop_duplicates().shape[0]
              for lg in ("00", "10")}
    status = {r["LEAGUE_ID"]: r for r in jobs.refresh_current_season(
        spark, folder, out_dir=os.path.join(spark.sparkContext.getCheckpointDir(), "r")).collect()}
    assert {lg: (r["SEASON"], r["planned"], r["loaded"]) for lg, r in status.items()} == {
        lg: (season, 4, n) for lg, n in loaded.items()}
    assert all(r["all_success"] == all(n == 4 for n in loaded.values()) for r in status.values())


def test_approximations_stay_within_their_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    stats = pd.read_parquet(os.path.join(folder, "player_stats.parquet"))
    exact = stats.groupby("LEAGUE_ID").PLAYER_ID.nunique().to_dict()
    approx = {r["LEAGUE_ID"]: r["players"] for r in jobs.approx_distinct_players(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    profiles = jobs.player_profiles(spark, folder).select("LEAGUE_ID", "SEASON", "SEASON_TYPE", "PER_MODE", "PTS")
    points = profiles.where("PTS IS NOT NULL").toPandas()
    groups = {k: sorted(g.PTS) for k, g in points.groupby(["LEAGUE_ID", "SEASON", "SEASON_TYPE", "PER_MODE"])}
    rows = jobs.league_stat_percentiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r["LEAGUE_ID"], r["SEASON"], r["SEASON_TYPE"], r["PER_MODE"])]
        n = len(values)
        assert r["players"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def _multiset(df: pd.DataFrame, columns) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v).isoformat()
    if hasattr(v, "item"):
        v = v.item()
    return v


def test_loads_match_brute_force(spark, data_root):
    from courtside.schema import PLAYER_STORE_COLUMNS

    folder = os.path.join(data_root, "sf0.01")
    store = pd.read_parquet(os.path.join(folder, "player_stats.parquet"))
    responses = pd.read_parquet(os.path.join(folder, "responses.parquet"))
    run = jobs.default_run(spark, folder)
    mine = responses[responses.run_id == run["run_id"]].copy()
    batch = pd.DataFrame(brute_force(mine, "players"),
                         columns=["response_id", "run_id", "row_no"] + TAGS + PLAYER_DATA_COLUMNS)
    data = [c for c in PLAYER_STORE_COLUMNS if c != "LOADED_AT"]
    seasons = [f"{y}-{(y + 1) % 100:02d}" for y in range(run["start_year"], run["end_year"] + 1)]

    kept = store[~(store.SEASON.isin(seasons) & (store.LEAGUE_ID == run["league_id"]))]
    got = jobs.drop_refresh_scope(spark, folder).toPandas()
    assert _multiset(got, PLAYER_STORE_COLUMNS) == _multiset(kept, PLAYER_STORE_COLUMNS)

    got = jobs.append_batch(spark, folder).toPandas()
    assert _multiset(got, data) == _multiset(pd.concat([store[data], batch[data]]), data)

    got = jobs.replace_requested_seasons(spark, folder).toPandas()
    assert _multiset(got, data) == _multiset(pd.concat([kept[data], batch[data]]), data)

    reasons = {int(r.response_id): _reason(r) for r in mine.itertuples(index=False)}
    ok = mine[(mine.entity == "players") & (mine.status == "ok")].sort_values(["attempt", "response_id"])
    counting = ok.groupby(["run_id", "entity"] + TAGS).head(1)
    replaced = {tuple(r[t] for t in TAGS) for _, r in counting.iterrows()
                if reasons[int(r.response_id)] in (None, "no_id")}
    untouched = store[[tuple(r) not in replaced for r in store[TAGS].itertuples(index=False, name=None)]]
    got = jobs.store_replace_seasons(spark, folder).toPandas()
    assert _multiset(got, data) == _multiset(pd.concat([untouched[data], batch[data]]), data)
    outside = pd.Series([tuple(r) not in replaced for r in got[TAGS].itertuples(index=False, name=None)],
                        index=got.index)
    old = got[got.LOADED_AT.notna() & outside]
    assert _multiset(old, PLAYER_STORE_COLUMNS) == _multiset(untouched, PLAYER_STORE_COLUMNS)

    changes = {tuple(r[:6]): r[6] for r in jobs.reload_changes(spark, folder).collect()}
    key = TAGS + ["PLAYER_ID"]
    scope = {tuple(r) for r in batch[TAGS].itertuples(index=False, name=None)}
    in_scope = store[[tuple(r) in scope for r in store[TAGS].itertuples(index=False, name=None)]]
    store_keys = {tuple(r) for r in in_scope[key].itertuples(index=False, name=None)}
    batch_keys = {tuple(r) for r in batch[key].itertuples(index=False, name=None)}
    assert set(changes) == store_keys | batch_keys
    assert {k for k, v in changes.items() if v == "new"} == batch_keys - store_keys
    assert {k for k, v in changes.items() if v == "removed"} == store_keys - batch_keys


def test_created_store_and_snapshot_hold_the_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    responses = pd.read_parquet(os.path.join(folder, "responses.parquet"))
    run = jobs.default_run(spark, folder)
    batch = pd.DataFrame(brute_force(responses[responses.run_id == run["run_id"]], "players"),
                         columns=["response_id", "run_id", "row_no"] + TAGS + PLAYER_DATA_COLUMNS)
    data = TAGS + PLAYER_DATA_COLUMNS
    root = spark.sparkContext.getCheckpointDir()
    created = jobs.store_create(spark, folder, out_dir=os.path.join(root, "created")).toPandas()
    snapshot = jobs.snapshot_export(spark, folder, out_dir=os.path.join(root, "snap")).toPandas()
    assert list(created.columns) == data and list(snapshot.columns) == data
    assert _multiset(created, data) == _multiset(batch, data) == _multiset(snapshot, data)
    assert set(created.LEAGUE_ID) == {run["league_id"]}
