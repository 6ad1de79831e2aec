"""Per-group ordering helpers built on window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of each group from 1 in `order` (which must be total)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group in `order`.

    Filtering row_number to 1 lets the optimizer insert a group limit before
    the shuffle, so each map task sends at most one row per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first `k` rows of each group, numbered from 1; map-side limited like first_per_group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


# Ids of one slice span this many values at most.
ID_BLOCK = 1 << 14


def position_by_value(df: DataFrame, group: Sequence[str], value: str, ids: Sequence[str], name: str = "position") -> DataFrame:
    """Number each group's rows from 1: `value` descending with nulls last, ties by `ids`.

    A group is cut into slices by its rows' own values: one `value` and one
    block of the first id. A position is the number of rows in earlier slices
    plus the place in the slice, so no task sorts a whole group, however large.
    `df` is read twice; pass a written table if it is costly.
    """
    rows = df.withColumn("_block", F.floor(F.col(ids[0]) / ID_BLOCK))
    key = [*group, value, "_block"]
    sizes = rows.groupBy(*key).agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last(), F.col("_block").asc()).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*(F.col(c).alias(f"_s{k}") for k, c in enumerate(key)), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*key).orderBy(*(F.col(c).asc() for c in ids))))
    joined = placed.join(before, [placed[c].eqNullSafe(before[f"_s{k}"]) for k, c in enumerate(key)])
    return joined.select(*df.columns, (F.col("_before") + F.col("_place")).cast("int").alias(name))
