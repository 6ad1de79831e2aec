"""Typed reads of the tables, always with an explicit schema.

An explicit schema keeps LEAGUE_ID a string ('00' stays '00') and lets the
Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtside.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known tables from `data_dir`, typed by its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_store(spark: SparkSession, table_name: str, snapshot_path: str, schema=None) -> DataFrame:
    """The stored table if the catalog has it, else the snapshot files.

    The snapshot is read with the store schema, so partition values and
    leading zeros survive either way.
    """
    if spark.catalog.tableExists(table_name):
        df = spark.table(table_name)
        return df.select(*schema.fieldNames()) if schema is not None else df
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(snapshot_path)
