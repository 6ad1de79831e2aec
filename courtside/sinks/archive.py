"""An archive for old seasons of the store, to move them out and back.

Every move is a batch of its own, and a log says how far it has come. Rows
count as archived from the moment the log has their season as `copied`, which
it gets once the copy is complete and holds as many rows as the store; only
then are they removed from the store. A job stopped anywhere is run again:
a copy without that entry is ignored and made anew, and a removal that had
begun is finished without copying what is left of the season.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schema import TAGS
from courtside.sinks.store import ENTITY_STORE_SCHEMA, StoreTables, overwrite_partitions, partition_columns, read_store_table, remove_seasons

KEEP = 3
_LOG = "entity string, SEASON string, batch string, rows long, state string, at timestamp"


@dataclass(frozen=True)
class Archive:
    """The folder that holds the archived rows of both entities and the log."""

    location: str

    def _log(self, spark: SparkSession, entity: str) -> list:
        """The last entry of each season in each batch; a season has a few at most."""
        path = os.path.join(self.location, "log")
        spark.createDataFrame([], _LOG).write.mode("ignore").parquet(path)
        last = spark.read.schema(_LOG).parquet(path).where(F.col("entity") == entity).groupBy("SEASON", "batch")
        return last.agg(F.max_by(F.struct("rows", "state"), "at").alias("e")).select("SEASON", "batch", "e.*").collect()

    def _note(self, spark: SparkSession, entity: str, seasons: list[tuple[str, str, int]], state: str) -> None:
        """Log a state for seasons, each with its batch and number of rows."""
        rows = [(entity, *season, state) for season in seasons]
        entries = spark.createDataFrame(rows, _LOG.rsplit(",", 1)[0]).withColumn("at", F.current_timestamp())
        entries.coalesce(1).write.mode("append").parquet(os.path.join(self.location, "log"))

    def _batches(self, spark: SparkSession, entity: str) -> DataFrame:
        schema = T.StructType([*ENTITY_STORE_SCHEMA[entity].fields, T.StructField("batch", T.StringType())])
        path = os.path.join(self.location, entity)
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch").parquet(path)
        return spark.read.schema(schema).parquet(path)

    def read(self, spark: SparkSession, entity: str) -> DataFrame:
        """The archived rows of one entity, with the store's columns."""
        held = [(e["SEASON"], e["batch"]) for e in self._log(spark, entity) if e["state"] in ("copied", "removed", "restoring")]
        mine = F.broadcast(spark.createDataFrame(held, "SEASON string, batch string"))
        return self._batches(spark, entity).join(mine, ["SEASON", "batch"], "left_semi").select(*ENTITY_STORE_SCHEMA[entity].fieldNames())


def _counts(rows: DataFrame) -> dict[str, int]:
    return {r["SEASON"]: r["count"] for r in rows.groupBy("SEASON").count().collect()}


def archive_seasons(spark: SparkSession, store: StoreTables, archive: Archive, keep: int = KEEP) -> None:
    """Move all rows but those of the latest `keep` seasons of each table.

    Rows move as they are, repeats and older versions included. A season that
    is loaded again after it was archived moves again; the archive then holds
    both lots of rows.
    """
    for entity in ENTITY_STORE_SCHEMA:
        _remove(spark, store, archive, entity, [(e["SEASON"], e["batch"], e["rows"]) for e in archive._log(spark, entity) if e["state"] == "copied"])
        stored = _counts(read_store_table(spark, store, entity))
        old = {s: n for s, n in stored.items() if s not in sorted(stored, reverse=True)[:keep]}
        if not old:
            continue
        batch = uuid.uuid4().hex
        rows = read_store_table(spark, store, entity).where(F.col("SEASON").isin(*old))
        path = os.path.join(archive.location, entity, f"batch={batch}")
        # The store's files hold a season each, and so do most of the copies.
        rows.write.parquet(path)
        copied = _counts(archive._batches(spark, entity).where(F.col("batch") == batch))
        if copied != old:
            raise RuntimeError(f"{entity}: the copy differs from the store in its number of rows; nothing was removed")
        moved = [(s, batch, n) for s, n in old.items()]
        archive._note(spark, entity, moved, "copied")
        _remove(spark, store, archive, entity, moved)


def _remove(spark: SparkSession, store: StoreTables, archive: Archive, entity: str, seasons: list[tuple[str, str, int]]) -> None:
    if seasons:
        remove_seasons(spark, store, entity, sorted({season for season, *_ in seasons}))
        archive._note(spark, entity, seasons, "removed")


def restore_season(spark: SparkSession, store: StoreTables, archive: Archive, season: str) -> None:
    """Put exactly the archived rows of a season back into both tables.

    Raises ValueError if the season isn't archived, or if the store has rows
    of it that no stopped restore has left there: archive these first.
    """
    found = {}
    for entity in ENTITY_STORE_SCHEMA:
        mine = [e for e in archive._log(spark, entity) if e["SEASON"] == season and e["state"] in ("removed", "restoring")]
        if mine:
            found[entity] = mine
            if all(e["state"] == "removed" for e in mine) and not read_store_table(spark, store, entity).where(F.col("SEASON") == season).isEmpty():
                raise ValueError(f"season {season} has rows in the store of {entity}")
    if not found:
        raise ValueError(f"season {season} is not archived")
    for entity, entries in found.items():
        lots = [(season, e["batch"], e["rows"]) for e in entries]
        archive._note(spark, entity, lots, "restoring")
        rows = archive._batches(spark, entity).where(F.col("batch").isin([b for _, b, _ in lots]) & (F.col("SEASON") == season)).drop("batch")
        table = store.table(entity)
        overwrite_partitions(spark, table, rows.repartitionByRange(*TAGS), rows.select(*TAGS), partition_columns(spark, table))
        archive._note(spark, entity, lots, "restored")


def season_places(spark: SparkSession, store: StoreTables, archive: Archive) -> DataFrame:
    """Rows of every season in the store and in the archive: (entity, SEASON, rows, archived)."""
    parts = []
    for entity in ENTITY_STORE_SCHEMA:
        for archived, rows in ((False, read_store_table(spark, store, entity)), (True, archive.read(spark, entity))):
            parts.append(rows.groupBy("SEASON").agg(F.count("*").alias("rows")).select(F.lit(entity).alias("entity"), "SEASON", "rows", F.lit(archived).alias("archived")))
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])
