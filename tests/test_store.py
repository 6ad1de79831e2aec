"""Store writes: create, replace pulls, snapshots and the pure load forms."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from courtside.operators import loads
from courtside.schema import PLAYER_STORE_SCHEMA, TAGS
from courtside.sinks.store import SHARED_FOLDERS, StoreTables, create_table, read_store_table, replace_partitions

from .builders import ALPHA, T0, player

LATER = T0 + dt.timedelta(days=2)


def _store(root):
    tag = uuid.uuid4().hex[:8]
    return StoreTables(f"p_{tag}", f"t_{tag}", os.path.join(root, "store"))


def _history(spark):
    rows = [
        player(PLAYER_ID=1, TEAM_ID=ALPHA, PTS=10.0),
        player(PLAYER_ID=1, TEAM_ID=ALPHA, PTS=10.0),
        player(measure="Advanced", PLAYER_ID=1, TEAM_ID=ALPHA, TS_PCT=0.5),
        player(league="10", PLAYER_ID=2, TEAM_ID=1611661300, PTS=8.0),
        player(season="2024-25", season_type="Playoffs", PLAYER_ID=1, TEAM_ID=ALPHA, PTS=11.0),
    ]
    return spark.createDataFrame(rows, PLAYER_STORE_SCHEMA)


def _batch(spark, rows):
    return spark.createDataFrame(rows, PLAYER_STORE_SCHEMA).drop("LOADED_AT")


def test_create_keeps_league_string_and_skips_existing(spark, scratch):
    store = _store(scratch)
    assert create_table(spark, store, "players", _history(spark))
    back = read_store_table(spark, store, "players")
    assert back.columns == PLAYER_STORE_SCHEMA.fieldNames()
    assert sorted(r[0] for r in back.select("LEAGUE_ID").distinct().collect()) == ["00", "10"]
    assert back.count() == 5
    assert not create_table(spark, store, "players", _history(spark))


def test_replace_only_loaded_pulls_and_is_repeatable(spark, scratch):
    store = _store(scratch)
    create_table(spark, store, "players", _history(spark))
    batch = _batch(spark, [player(PLAYER_ID=1, TEAM_ID=ALPHA, PTS=14.0)])
    # The Base pull loaded with one row; the Advanced pull loaded empty.
    replaced = spark.createDataFrame(
        [("2024-25", "Regular Season", "Base", "PerGame", "00"),
         ("2024-25", "Regular Season", "Advanced", "PerGame", "00")], ", ".join(f"{t} string" for t in TAGS))
    for _ in range(2):
        replace_partitions(spark, store, "players", batch, replaced)
        back = read_store_table(spark, store, "players")
        rows = back.collect()
        assert len(rows) == 3
        base = [r for r in rows if r["LEAGUE_ID"] == "00" and r["SEASON_TYPE"] == "Regular Season"]
        assert [(r["MEASURE"], r["PTS"]) for r in base] == [("Base", 14.0)]
        assert {r["LEAGUE_ID"] for r in rows} == {"00", "10"}
        assert any(r["SEASON_TYPE"] == "Playoffs" for r in rows)


def test_pure_load_forms(spark):
    history = _history(spark)
    batch = _batch(spark, [player(PLAYER_ID=1, TEAM_ID=ALPHA, PTS=14.0)])
    assert loads.append_batch(history, batch).count() == 6
    dropped = loads.drop_refresh_scope(history, ["2024-25"], "00")
    assert dropped.count() == 1 and dropped.first()["LEAGUE_ID"] == "10"
    assert loads.drop_refresh_scope(history, ["2024-25"], "0").count() == 5
    assert loads.drop_refresh_scope(history, [], "00").count() == 5
    replaced = loads.replace_requested_seasons(history, batch, ["2024-25"], "00")
    assert replaced.count() == 2
    parts = batch.select(*TAGS).distinct()
    kept = loads.replace_pulls(history, batch, parts, F.lit(LATER).cast("timestamp"))
    assert kept.count() == 4 and kept.where(F.col("PTS") == 14.0).first()["LOADED_AT"] == LATER
    assert loads.requested_seasons(2025, 2023) == [] and loads.requested_seasons(1999, 2000) == ["1999-00", "2000-01"]


def test_reload_changes(spark):
    history = _history(spark)
    batch = spark.createDataFrame(
        [(1, 1) + player(PLAYER_ID=1, TEAM_ID=ALPHA, PTS=10.0)[:-1],
         (1, 2) + player(PLAYER_ID=3, TEAM_ID=ALPHA, PTS=1.0)[:-1]],
        "response_id long, row_no int, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in PLAYER_STORE_SCHEMA.fields if f.name != "LOADED_AT"))
    got = {r["PLAYER_ID"]: r["change"] for r in loads.reload_changes(history, batch).collect()}
    assert got == {1: "unchanged", 3: "new"}


def test_export_writes_json_lines(spark, data_root, scratch):
    import json

    from courtside import jobs

    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "export")
    answers = jobs.export_json_records(spark, folder, out)
    lines = spark.read.text(os.path.join(out, "answers")).collect()
    records = [json.loads(r[0]) for r in lines]
    assert len(records) == answers.count() > 0
    assert all(set(r) == {"team1", "team2", "season"} for r in records)
    assert all("NaN" not in r[0] for r in lines)
    assert {json.dumps(json.loads(r["json"]), sort_keys=True) for r in answers.collect()} == {
        json.dumps(r, sort_keys=True) for r in records}


def test_leagues_can_share_folders(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    store = StoreTables(f"p_{tag}", f"t_{tag}", os.path.join(scratch, "store"), SHARED_FOLDERS)
    leagues = [f"{k:02d}" for k in range(20)]
    rows = [player(league=league, PLAYER_ID=k, TEAM_ID=ALPHA, PTS=10.0) for league in leagues for k in (1, 1, 2)]
    create_table(spark, store, "players", spark.createDataFrame([*rows, player(season="2023-24", PLAYER_ID=9)], PLAYER_STORE_SCHEMA))
    assert spark.sql(f"SHOW PARTITIONS {store.player_table}").count() == 2
    kept = lambda: sorted(map(repr, read_store_table(spark, store, "players").where("LEAGUE_ID NOT IN ('00', '01') OR SEASON = '2023-24'").collect()))
    before = kept()
    # League 00 loaded with one row and league 01 with none.
    batch = _batch(spark, [player(PLAYER_ID=3, TEAM_ID=ALPHA, PTS=14.0)])
    replaced = spark.createDataFrame([("2024-25", "Regular Season", "Base", "PerGame", league) for league in ("00", "01")], ", ".join(f"{t} string" for t in TAGS))
    for _ in range(2):
        replace_partitions(spark, store, "players", batch, replaced)
        new = read_store_table(spark, store, "players").where("LEAGUE_ID IN ('00', '01') AND SEASON = '2024-25'").collect()
        assert [(r["LEAGUE_ID"], r["PLAYER_ID"], r["PTS"]) for r in new] == [("00", 3, 14.0)]
        assert kept() == before and len(before) == 55
    # All that a partition holds may be replaced with nothing.
    replace_partitions(spark, store, "players", batch.limit(0), replaced.limit(1).withColumn("SEASON", F.lit("2023-24")))
    assert {r["SEASON"] for r in read_store_table(spark, store, "players").collect()} == {"2024-25"}
