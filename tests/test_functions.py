"""Column functions: display text, season labels, league labels."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.functions.formatting import (
    dash_if_missing,
    number_text,
    percent_text,
    stat_difference,
    team_record,
)
from courtside.functions.seasons import current_season_start, season_label, season_start_year, utc_date


def _texts(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r[0] for r in df.select(fn("x")).collect()]


def to_fixed_1(x: float) -> str:
    """toFixed(1) of the exact binary value: halves away from zero."""
    d = Decimal(x)
    text = str(abs(d).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
    return ("-" if x < 0 else "") + text


def test_number_text_golden(spark):
    values = [0.15, 0.25, 1.45, -0.04, 1234.56, -3.25, None, 0.0, 2.5, -0.05]
    assert _texts(spark, values, number_text) == [
        "0.1", "0.3", "1.4", "-0.0", "1234.6", "-3.3", "-", "0.0", "2.5", "-0.1"]


def test_percent_text_golden(spark):
    values = [0.61, 0.244, 0.0005, 0.4805, 0.0, None]
    assert _texts(spark, values, percent_text) == ["61.0%", "24.4%", "0.1%", "48.0%", "0.0%", "-"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.integers(min_value=-40000, max_value=40000).map(lambda k: k / 4),
    st.integers(min_value=-40000, max_value=40000).map(lambda k: k / 20),
), min_size=1, max_size=50))
def test_number_text_matches_exact_rounding(spark, values):
    assert _texts(spark, values, number_text) == [to_fixed_1(v) for v in values]


def test_dash_if_missing(spark):
    assert _texts(spark, [27.0, 0.0, None, 27.5, 70.0], dash_if_missing) == ["27", "-", "-", "27.5", "70"]


def test_team_record(spark):
    df = spark.createDataFrame([(50, 32, 0.61), (None, 3, None)], "w long, l long, p double")
    got = [r[0] for r in df.select(team_record("w", "l", "p")).collect()]
    assert got == ["50-32 (61.0%)", "null-3 (-)"]


def test_stat_difference(spark):
    df = spark.createDataFrame([(0.61, 0.5), (115.2, 118.0), (0.48, 0.48), (99.5, None)], "a double, b double")
    pct = [r[0] for r in df.select(stat_difference("a", "b", True)).collect()]
    num = [r[0] for r in df.select(stat_difference("a", "b", False)).collect()]
    assert pct[0] == "+11.0%" and pct[2] == "+0.0%" and pct[3] == "-"
    assert num[1] == "2.8" and num[3] == "-"


def test_season_labels(spark):
    df = spark.createDataFrame([(1999,), (2008,), (2024,)], "y int")
    labels = [r[0] for r in df.select(season_label(F.col("y"))).collect()]
    assert labels == ["1999-00", "2008-09", "2024-25"]
    back = [r[0] for r in df.select(season_start_year(season_label(F.col("y")))).collect()]
    assert back == [1999, 2008, 2024]


def test_current_season_rollover(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 9, 30, 23, 59, 59),), (dt.datetime(2025, 10, 1, 0, 0, 1),)], "t timestamp")
    got = [r[0] for r in df.select(current_season_start(utc_date(F.col("t")))).collect()]
    assert got == [2024, 2025]
