"""Whole rows are picked after they were dealt out by key, not in the scan's tasks too."""

import pytest

from courtside.operators import  validation

from .builders import player, team
from .test_profiles import _players, _teams


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_keys_are_found_with_one_shuffle_of_each_table(spark):
    plan = _plan(validation.store_key_duplicates(_players(spark, [player(PLAYER_ID=1)]), _teams(spark, [team(TEAM_ID=1)])))
    assert plan.count("Exchange") == 2
