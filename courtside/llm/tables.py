"""Reads of the corpus tables and writes of intermediate ones."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import new_run_dir, settled

__all__ = ["read", "settled", "shared_folder", "small"]

#: Rows up to which a side of two or three narrow columns is broadcast.
BROADCAST_ROWS = 500_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast if the counted rows prove it small, else leave the join to Spark."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder that every worker reaches as an ordinary path.

    Workers memory-map or stream files in it, so spark.checkpoint.dir must be
    a file system that is mounted on all of them.
    """
    url = urlparse(new_run_dir(spark, label))
    if url.scheme not in ("", "file"):
        raise ValueError(f"spark.checkpoint.dir must be a mounted folder here, not {url.scheme}://")
    path = unquote(url.path)
    os.makedirs(path, exist_ok=True)
    return path
