"""The latest stored version of every key.

The store keeps every load: exact repeats and later corrections. A key's
current row is the one with the greatest LOADED_AT. This is a grouped
max_by over rows that were dealt out by key first.
Ties on LOADED_AT are broken by a hash of the whole row, which makes the pick
deterministic while keeping the comparison to two fixed-width values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from courtside.functions.cleaning import nans_to_nulls
from courtside.schema import PLAYER_STORE_SCHEMA, TAGS, TEAM_STORE_SCHEMA


def version_order_sql(columns: Sequence[str], order_col: str = "LOADED_AT") -> str:
    """Sort key of stored versions: `order_col`, then a hash of `columns`
    (the columns the pick returns, so equal picks tie harmlessly)."""
    return f"struct(`{order_col}`, xxhash64({', '.join(f'`{c}`' for c in columns)}))"


def version_order(columns: Sequence[str], order_col: str = "LOADED_AT") -> Column:
    return F.expr(version_order_sql(columns, order_col))


def grouped_by_key(df: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by `key`, with the rows dealt out by it beforehand.

    Picking whole rows needs them sorted. Grouped straight from a scan, each
    task would sort its part of the file before the shuffle as well, although
    few keys repeat there, and hold it in memory; dealt out first, rows are
    sorted once, in shuffle partitions.
    """
    return df.repartition(*key).groupBy(*key)


def latest_versions(df: DataFrame, key: Sequence[str], order_col: str = "LOADED_AT") -> DataFrame:
    """One row per `key`: the row with the greatest `order_col`, columns in input order."""
    key = list(key)
    columns = df.columns
    rest = [c for c in columns if c not in key]
    struct = f"struct({', '.join(f'`{c}`' for c in rest)})"
    picked = grouped_by_key(df, key).agg(F.expr(f"max_by({struct}, {version_order_sql(columns, order_col)})").alias("_latest"))
    return picked.selectExpr(*[f"`{c}`" if c in key else f"_latest.`{c}` AS `{c}`" for c in columns])


def latest_store_rows(player_stats: DataFrame) -> DataFrame:
    """Clean view of the player store: one row per five tags and PLAYER_ID,
    the latest loaded version, NaN as null, text untouched."""
    return nans_to_nulls(latest_versions(player_stats, TAGS + ["PLAYER_ID"]), PLAYER_STORE_SCHEMA)


def latest_team_rows(team_stats: DataFrame) -> DataFrame:
    """Clean view of the team store: one row per five tags and TEAM_ID."""
    return nans_to_nulls(latest_versions(team_stats, TAGS + ["TEAM_ID"]), TEAM_STORE_SCHEMA)
