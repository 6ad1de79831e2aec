"""Physical plans: filters reach the scan, no cartesian products, no
row-at-a-time Python, and profiles take a single exchange."""

import os

from courtside import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_filters_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.one_row_per_team(spark, folder))
    assert "PushedFilters: [IsNotNull(SEASON_TYPE), IsNotNull(PER_MODE), EqualTo(SEASON_TYPE,Regular Season)" in plan


def test_no_cartesian_or_python_in_read_queries(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for fn in (jobs.matchup_comparison, jobs.all_pairs_comparison, jobs.team_list, jobs.roster_lookup,
               jobs.default_season, jobs.ingest_player_responses, jobs.load_audit, jobs.advantage_counts):
        plan = _plan(fn(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, fn.__name__
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_player_profiles_shuffle_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = jobs.player_profiles(spark, folder)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
    executed = _plan(df)
    assert executed.count("Exchange hashpartitioning") <= 1
