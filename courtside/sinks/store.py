"""The season store: one catalog table per entity over Parquet files
partitioned by the five tags, so one pull is one partition.

Creating a table writes the batch once. Replacing pulls overwrites exactly
the partitions a run loaded (dynamic partition overwrite) and empties the
partitions of successful pulls that returned no rows (a static overwrite
from an empty frame); every other partition is untouched. Reading goes
through the catalog, so LEAGUE_ID keeps its leading zeros.

A store of very many leagues would need a folder for each of very many small
pulls. Such a store takes `SHARED_FOLDERS`: the pulls of all leagues that agree
in the other tags share a partition, and replacing some of them writes that
partition anew, with the rows of its other pulls as they were.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schema import PLAYER_STORE_SCHEMA, TAGS, TEAM_STORE_SCHEMA

ENTITY_STORE_SCHEMA = {"players": PLAYER_STORE_SCHEMA, "teams": TEAM_STORE_SCHEMA}


#: Folders whose number doesn't grow with the leagues.
SHARED_FOLDERS = tuple(t for t in TAGS if t != "LEAGUE_ID")


@dataclass(frozen=True)
class StoreTables:
    """Where the store lives: a table name per entity, a root folder, and the
    tags that tables created here are partitioned by (SEASON among them)."""

    player_table: str
    team_table: str
    location: str
    folders: tuple[str, ...] = tuple(TAGS)

    def table(self, entity: str) -> str:
        return self.player_table if entity == "players" else self.team_table

    def path(self, entity: str) -> str:
        return os.path.join(self.location, entity)


def align(df: DataFrame, schema: T.StructType, loaded_at=None, extra: Sequence[str] = ()) -> DataFrame:
    """Select the store columns by name, with their types; absent columns are
    null. LOADED_AT is `loaded_at` (default: the time of the write) when the
    frame has none. Columns named in `extra` follow as they are."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "LOADED_AT":
            cols.append((loaded_at if loaded_at is not None else F.current_timestamp()).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *extra)


def stack_measures(frames: list[DataFrame]) -> DataFrame:
    """Stack pulls with different columns by name; gaps become null and
    repeats stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _clustered(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    # A small partition is written by one task and so is one file; a large one
    # is split over several. Ranges would do so too, but read the rows twice.
    return df.hint("rebalance", *folders)


def read_store_table(spark: SparkSession, store: StoreTables, entity: str) -> DataFrame:
    """A stored table in store column order."""
    spark.catalog.refreshTable(store.table(entity))
    return spark.table(store.table(entity)).select(*ENTITY_STORE_SCHEMA[entity].fieldNames())


def create_table(spark: SparkSession, store: StoreTables, entity: str, batch: DataFrame) -> bool:
    """First load of one entity: create its table from `batch` when it does
    not exist. Returns False (and writes nothing) when it already exists."""
    name = store.table(entity)
    if spark.catalog.tableExists(name):
        return False
    rows = align(batch, ENTITY_STORE_SCHEMA[entity])
    (_clustered(rows, store.folders).write.format("parquet").partitionBy(*store.folders)
     .option("path", store.path(entity)).saveAsTable(name))
    return True


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame, replaced: DataFrame,
                         partition_cols=TAGS) -> None:
    """Overwrite the partitions of `table` listed in `replaced` with `rows`
    (which must have the table's columns); other partitions keep their
    files. Listed partitions that receive no rows are emptied.

    `replaced` must be small (the pulls of one run or one micro-batch): the
    partitions left without rows are listed on the driver and emptied one
    statement each.
    """
    partition_cols = list(partition_cols)
    table_cols = spark.table(table).columns
    with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.select(*table_cols).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    emptied = (replaced.select(*partition_cols).distinct()
               .join(rows.select(*partition_cols).distinct(), partition_cols, "left_anti"))
    # What has no rows in the table needs no emptying.
    emptied = emptied.join(spark.table(table).select(*partition_cols).distinct(), partition_cols, "left_semi").collect()
    if not emptied:
        return
    data_cols = [c for c in table_cols if c not in partition_cols]
    schema = spark.table(table).select(*data_cols).schema
    view = f"_empty_{abs(hash(table))}"
    spark.createDataFrame([], schema).createOrReplaceTempView(view)
    for part in emptied:
        spec = ", ".join(f"{c} = {_sql_literal(part[c])}" for c in partition_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {', '.join(data_cols)} FROM {view}")
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def replace_partitions(spark: SparkSession, store: StoreTables, entity: str, batch: DataFrame,
                       replaced: DataFrame) -> None:
    """Replace the pulls listed in `replaced` (five tag columns) with the rows
    of `batch`; partitions without any of them keep their files."""
    rows, table = align(batch, ENTITY_STORE_SCHEMA[entity]), store.table(entity)
    folders = partition_columns(spark, table)
    if set(folders) != set(TAGS):
        rows = rows.unionByName(_neighbours(spark, store, entity, replaced, folders))
    overwrite_partitions(spark, table, _clustered(rows, folders), replaced, folders)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _neighbours(spark: SparkSession, store: StoreTables, entity: str, replaced: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Stored rows that share a partition with a replaced pull but belong to another."""
    # Few partitions exist, so they are named in the filter and only they are read.
    shared = [" AND ".join(f"{c} = {_sql_literal(part[c])}" for c in folders) for part in replaced.select(*folders).distinct().collect()]
    stored = read_store_table(spark, store, entity).where(" OR ".join(f"({s})" for s in shared) or "false")
    return stored.join(replaced.select(*TAGS).distinct(), TAGS, "left_anti").select(*stored.columns)


def remove_seasons(spark: SparkSession, store: StoreTables, entity: str, seasons: Sequence[str]) -> None:
    """Empty every partition of the named seasons, one statement for each season."""
    table = store.table(entity)
    folders = partition_columns(spark, table)
    data = spark.table(table).drop(*folders)
    spark.createDataFrame([], data.schema).createOrReplaceTempView("_no_rows")
    others = [t for t in folders if t != "SEASON"]
    with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
        for season in seasons:
            # An overwrite with nothing, by the season alone, takes in all partitions below it.
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (SEASON = {_sql_literal(season)}, {', '.join(others)}) "
                      f"SELECT {', '.join(data.columns)}, {', '.join(f'CAST(NULL AS STRING) AS {t}' for t in others)} FROM _no_rows")
    spark.catalog.dropTempView("_no_rows")
    spark.catalog.refreshTable(table)


def write_snapshot(batch: DataFrame, path: str, schema: T.StructType) -> None:
    """Overwrite one entity's Parquet snapshot with this run's rows only."""
    align(batch, schema).write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_json_lines(records: DataFrame, path: str, column: str = "json") -> None:
    """Write one JSON document per line (the text of `column`)."""
    records.select(column).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet dataset at `path`."""
    df.write.mode("overwrite").parquet(path)
