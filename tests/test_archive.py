"""Seasons on their way into the archive and back; all rows are made up."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from courtside.schema import TAGS
from courtside.sinks import archive as moves
from courtside.sinks.archive import Archive, archive_seasons, restore_season, season_places
from courtside.sinks.store import StoreTables, create_table, read_store_table, replace_partitions

from .builders import player, team
from .test_profiles import _players, _teams

SEASONS = ["2019-20", "2020-21", "2021-22", "2022-23", "2023-24"]


@pytest.fixture()
def places(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    store = StoreTables(f"ap_{tag}", f"at_{tag}", os.path.join(scratch, "store"))
    rows = [player(season=s, league=league, PLAYER_ID=k, PTS=float("nan") if k else None, PLAYER_NAME="Ó x") for s in SEASONS for league in ("00", "10") for k in range(3)]
    create_table(spark, store, "players", _players(spark, rows + rows[:2]))
    create_table(spark, store, "teams", _teams(spark, [team(season=s, TEAM_ID=1) for s in SEASONS[1:]]))
    return store, Archive(os.path.join(scratch, "archive"))


def _all(spark, store, archive):
    rows = read_store_table(spark, store, "players").union(archive.read(spark, "players"))
    return sorted(map(repr, rows.collect()))


def _places(spark, places):
    return {(r.entity, r.SEASON): (r.rows, r.archived) for r in season_places(spark, *places).collect()}


EXPECTED = {("players", "2019-20"): (8, True)} | {("players", s): (6, s < "2021") for s in SEASONS[1:]} | {("teams", s): (1, s < "2021") for s in SEASONS[1:]}


def test_old_seasons_move_and_come_back_as_they_were(spark, places):
    before = _all(spark, *places)
    old = sorted(map(repr, read_store_table(spark, places[0], "players").where("SEASON = '2019-20'").collect()))
    for _ in range(2):
        archive_seasons(spark, *places)
        assert season_places(spark, *places).count() == len(EXPECTED) and _places(spark, places) == EXPECTED
        assert _all(spark, *places) == before
    restore_season(spark, *places, "2019-20")
    assert sorted(map(repr, read_store_table(spark, places[0], "players").where("SEASON = '2019-20'").collect())) == old
    assert _all(spark, *places) == before
    with pytest.raises(ValueError):
        restore_season(spark, *places, "2019-20")
    archive_seasons(spark, *places)
    assert _places(spark, places) == EXPECTED and _all(spark, *places) == before


def test_a_season_loaded_again_moves_again(spark, places):
    store, archive = places
    archive_seasons(spark, store, archive)
    again = _players(spark, [player(season="2020-21", PLAYER_ID=50)])
    replace_partitions(spark, store, "players", again, again.select(*TAGS))
    with pytest.raises(ValueError):
        restore_season(spark, store, archive, "2020-21")
    archive_seasons(spark, store, archive)
    assert _places(spark, places)["players", "2020-21"] == (7, True)
    restore_season(spark, store, archive, "2020-21")
    assert _places(spark, places)["players", "2020-21"] == (7, False)


@pytest.mark.parametrize("stop", ["before the log", "within removal", "after removal"])
def test_a_stopped_move_is_finished_by_the_next(spark, places, monkeypatch, stop):
    before = _all(spark, *places)
    with monkeypatch.context() as m:
        remove, note = moves.remove_seasons, Archive._note

        def stopped_removal(spark, store, entity, seasons):
            remove(spark, store, entity, seasons[:1])
            raise KeyboardInterrupt

        def stopped_note(self, spark, entity, seasons, state):
            if state == {"before the log": "copied", "after removal": "removed"}[stop]:
                raise KeyboardInterrupt
            note(self, spark, entity, seasons, state)

        if stop == "within removal":
            m.setattr(moves, "remove_seasons", stopped_removal)
        else:
            m.setattr(Archive, "_note", stopped_note)
        with pytest.raises(KeyboardInterrupt):
            archive_seasons(spark, *places)
    archive_seasons(spark, *places)
    assert _places(spark, places) == EXPECTED and _all(spark, *places) == before


def test_a_copy_with_missing_rows_removes_nothing(spark, places, monkeypatch):
    before = _all(spark, *places)
    whole = Archive._batches
    monkeypatch.setattr(Archive, "_batches", lambda self, spark, entity: whole(self, spark, entity).where(F.col("PLAYER_ID") != 0))
    with pytest.raises(RuntimeError):
        archive_seasons(spark, *places)
    monkeypatch.undo()
    assert _all(spark, *places) == before and not any(a for _, a in _places(spark, places).values())
