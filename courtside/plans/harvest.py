"""The harvest job of one run and the current-season refresh.

harvest: plan the run's pulls, audit the landed responses (stop before any
write if an entity has no successful pull), parse both measures and stack
them by name, overwrite the per-entity snapshots, then create the store
tables or replace exactly the pulls that loaded.

refresh_current_season: pick the season of a given date, load the four
regular-season per-game pulls of leagues '00' and '10' from the landed
responses, replace the loaded pulls of each league independently, and report
success per league.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.seasons import current_season_start, season_label, utc_date
from courtside.operators.pulls import audit_checks, pull_status, response_checks
from courtside.schema import PER_GAME, REGULAR_SEASON, TAGS
from courtside.session import settled
from courtside.sinks.store import (
    ENTITY_STORE_SCHEMA,
    StoreTables,
    create_table,
    read_snapshot,
    replace_partitions,
    stack_measures,
    write_snapshot,
)
from courtside.sources.responses import parse_bodies, parse_rows
from courtside.operators.loads import run_batch

ENTITIES = ("players", "teams")
log = logging.getLogger(__name__)


class HarvestHalted(RuntimeError):
    """The audit found an entity without a single successful pull."""


@dataclass
class HarvestReport:
    run_id: int
    rows: dict
    created: dict
    wrote_tables: bool


def _measure_batches(batch: DataFrame) -> DataFrame:
    # Base and Advanced pulls carry different columns; stack them by name.
    base = batch.where(F.col("MEASURE") == "Base")
    other = batch.where(F.col("MEASURE") != "Base")
    return stack_measures([base, other])


def harvest(spark: SparkSession, harvest_requests: DataFrame, responses: DataFrame, run_id: int,
            store: StoreTables, snapshot_dir: str) -> HarvestReport:
    """Run the harvest of `run_id` from its landed responses.

    The typed snapshot is what the store is loaded from, so rows are parsed
    once. `store` may hold any number of earlier loads: only the partitions of
    this run's loaded pulls are written.
    """
    request = harvest_requests.where(F.col("run_id") == run_id)
    checks = settled(response_checks(responses.where(F.col("run_id") == run_id)), "run-checks")
    audit = audit_checks(request, checks).collect()
    if not audit or any(r["halt"] for r in audit):
        raise HarvestHalted(f"run {run_id}: no successful pull for an entity; nothing written")
    rows = {r["entity"]: r["rows"] for r in audit}
    log.info("run %s: rows parsed per entity %s", run_id, rows)
    write_tables = request.select("write_tables").first()[0]
    created = {}
    for entity in ENTITIES:
        path, schema = os.path.join(snapshot_dir, entity), ENTITY_STORE_SCHEMA[entity]
        write_snapshot(_measure_batches(run_batch(responses, run_id, entity)), path, schema)
        if write_tables:
            batch = read_snapshot(spark, path, schema)
            created[entity] = create_table(spark, store, entity, batch)
            if not created[entity]:
                loaded = pull_status(checks.where(F.col("entity") == entity)).where("counting_loadable")
                replace_partitions(spark, store, entity, batch, loaded.select(*TAGS))
    return HarvestReport(run_id=run_id, rows=rows, created=created, wrote_tables=bool(write_tables))


def refresh_pulls(responses: DataFrame, as_of, leagues=("00", "10")) -> DataFrame:
    """The four pulls of each league for the season of `as_of` (a date
    Column), with the id of the response that loads each one: the latest
    fetched loadable 'ok' response of any run fetched before the end of that
    day. Null without one."""
    season = season_label(current_season_start(as_of))
    plan = (responses.sparkSession.range(1)
            .select(F.explode(F.array(*[F.lit(x) for x in leagues])).alias("LEAGUE_ID"))
            .select("LEAGUE_ID", F.explode(F.array(F.lit("players"), F.lit("teams"))).alias("entity"))
            .select("*", F.explode(F.array(F.lit("Base"), F.lit("Advanced"))).alias("MEASURE"))
            .select("*", season.alias("SEASON"), F.lit(REGULAR_SEASON).alias("SEASON_TYPE"),
                    F.lit(PER_GAME).alias("PER_MODE")))
    candidates = parse_bodies(
        responses.where((F.col("status") == "ok") & (utc_date(F.col("fetched_at")) <= as_of) & F.col("LEAGUE_ID").isin(*leagues)
                        & (F.col("SEASON_TYPE") == REGULAR_SEASON) & (F.col("PER_MODE") == PER_GAME))
        .join(plan.select("SEASON").distinct(), "SEASON", "left_semi")
    ).where(F.col("has_result_set"))
    # Bodies stay behind: only ids and times are compared.
    best = candidates.groupBy("entity", *TAGS).agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    return plan.join(best, ["entity", *TAGS], "left")


def refresh_current_season(spark: SparkSession, responses: DataFrame, as_of, store: StoreTables,
                           leagues=("00", "10")) -> DataFrame:
    """Load the current season's pulls of each league into the store and
    return the per-league status: season, pulls planned and loaded, success
    and all_success. A league whose pulls failed leaves its stored rows as
    they were. A league whose write fails counts as not loaded; the others
    still load."""
    pulls = settled(refresh_pulls(responses, as_of, leagues), "refresh-pulls")
    broken = []
    for league in leagues:
        try:
            for entity in ENTITIES:
                mine = pulls.where((F.col("entity") == entity) & (F.col("LEAGUE_ID") == league) & F.col("response_id").isNotNull())
                chosen = responses.join(F.broadcast(mine.select("response_id")), "response_id", "left_semi").select(*responses.columns)
                batch = _measure_batches(parse_rows(parse_bodies(chosen), entity))
                if not create_table(spark, store, entity, batch):
                    replace_partitions(spark, store, entity, batch, mine.select(*TAGS))
        except Exception:
            # Whatever stops one league is reported in its row.
            log.exception("league %s could not be loaded", league)
            broken.append(league)
    loaded = F.when(F.col("LEAGUE_ID").isin(broken), 0).otherwise(F.count("response_id")) if broken else F.count("response_id")
    status = pulls.groupBy("LEAGUE_ID", "SEASON").agg(F.count("*").cast("int").alias("planned"), loaded.cast("int").alias("loaded"))
    status = status.withColumn("success", F.col("loaded") == F.col("planned"))
    return status.withColumn("all_success", F.min(F.col("success").cast("int")).over(Window.partitionBy()) == 1)
