"""Run all harvest requests end to end.

Every planned pull that no landed response of its run answers is fetched and
landed; then the pulls of all runs that may load go into snapshots and into
the store. A job that was stopped at any point is simply run again: what has
landed isn't fetched anew, and loading a pull twice leaves the same rows.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.pulls import missing_pulls, pull_plan
from courtside.schema import TAGS
from courtside.session import settled
from courtside.sinks.landing import Landing
from courtside.sinks.store import ENTITY_STORE_SCHEMA, StoreTables, align, create_table, replace_partitions
from courtside.sources.responses import PULL_KEY, parse_bodies, parse_rows

log = logging.getLogger(__name__)

#: Pulls fetched before their responses land; a stopped job loses no more than these.
LANDED_AT_ONCE = 500

# service(pulls) -> attempts with the columns of responses, for pulls with
# run_id, pull_no, entity, tags and last_attempt. `fetch_pulls` is one.
Service = Callable[[DataFrame], DataFrame]


def fetch_missing(spark: SparkSession, requests: DataFrame, landing: Landing, service: Service, at_once: int | None = LANDED_AT_ONCE) -> DataFrame:
    """Fetch and land all pulls that lack a loadable response of their run,
    `at_once` at a time or, if that is None, together.

    Returns the pulls asked for, with the number of new attempts at each.
    """
    missing = settled(missing_pulls(requests, landing.checks(spark)), "missing-pulls")
    count = missing.count()
    groups = -(-count // (at_once or max(count, 1)))
    for group in range(groups):
        landing.append(service(missing.where(F.pmod(F.xxhash64("run_id", "pull_no"), F.lit(groups)) == group)))
    tries = landing.checks(spark).groupBy(*PULL_KEY).agg(F.collect_set("attempt").alias("seen"))
    new = F.size(F.filter("seen", lambda a: a > F.col("last_attempt")))
    return missing.join(tries, PULL_KEY, "left").select(*missing.columns, F.greatest(new, F.lit(0)).alias("attempts"))


def pull_results(requests: DataFrame, checks: DataFrame, asked: DataFrame) -> DataFrame:
    """Every planned pull with its outcome, new attempts, whether its run
    loads, and the response that counts: of the loadable ones, that of the
    lowest attempt, then the smallest response_id."""
    first = F.min_by("response_id", F.struct(F.coalesce("attempt", F.lit(2**31 - 1)), "response_id"))
    found = checks.where("has_result_set").groupBy(*PULL_KEY).agg(first.alias("response_id"))
    outcome = F.when(F.col("response_id").isNull(), "failed").when(F.col("attempts").isNull(), "kept").otherwise("fetched")
    pulls = pull_plan(requests).join(found, PULL_KEY, "left").join(asked.select("run_id", "pull_no", "attempts"), ["run_id", "pull_no"], "left").withColumn("outcome", outcome)
    # A run has few pulls, two for each entity and season.
    run = Window.partitionBy("run_id")
    got = lambda entity: F.max(F.col("response_id").isNotNull() & (F.col("entity") == entity)).over(run)
    pulls = pulls.withColumn("complete", got("players") & got("teams")).join(requests.select("run_id", "requested_at", "write_tables"), "run_id")
    return pulls.select("run_id", "pull_no", "entity", *TAGS, "outcome", F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
                        (F.col("response_id").isNotNull() & F.col("complete") & F.col("write_tables")).alias("loaded"), "complete", "requested_at", "response_id")


def run_requests(spark: SparkSession, requests: DataFrame, landing: Landing, store: StoreTables, snapshot_dir: str, service: Service,
                 at_once: int | None = LANDED_AT_ONCE) -> DataFrame:
    """Fetch what is missing, then load the pulls of every run.

    A run without a single successful pull of either entity writes nothing.
    The others write a snapshot of each entity (snapshot_dir/players and
    /teams, one folder for each run) and, if the request says so, replace
    exactly their loaded pulls in the store. Where several runs loaded the
    same pull, the latest by requested_at, then run_id, stays, as if they had
    been loaded in that order; so each pull is written once. A store that
    doesn't exist is created. Returns one row for each planned pull.
    """
    asked = settled(fetch_missing(spark, requests, landing, service, at_once), "asked-pulls")
    pulls = settled(pull_results(requests, landing.checks(spark), asked), "pull-results")
    for run in pulls.where("not complete").select("run_id").distinct().toLocalIterator():
        log.warning("run %s: an entity has no successful pull; nothing written", run["run_id"])
    landed = landing.responses(spark)
    for entity, schema in ENTITY_STORE_SCHEMA.items():
        mine = pulls.where((F.col("entity") == entity) & F.col("complete") & F.col("response_id").isNotNull())
        bodies = landed.join(mine.select("response_id"), "response_id", "left_semi").select(*landed.columns)
        # Gathered by run while they are still bodies: else every task would write a file for every run.
        rows = parse_rows(parse_bodies(bodies.repartition("run_id")), entity)
        path = os.path.join(snapshot_dir, entity)
        # Only the folders of these runs are replaced.
        align(rows, schema, extra=["run_id"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)
        latest = mine.where("loaded").groupBy(*TAGS).agg(F.max_by("run_id", F.struct("requested_at", "run_id")).alias("run_id"))
        if latest.isEmpty():
            continue
        written = spark.read.schema(T.StructType([*schema.fields, T.StructField("run_id", T.LongType())])).parquet(path)
        batch = written.join(latest, ["run_id", *TAGS], "left_semi").drop("run_id")
        if not create_table(spark, store, entity, batch):
            replace_partitions(spark, store, entity, batch, latest.select(*TAGS))
    return pulls.select("run_id", "pull_no", "entity", *TAGS, "outcome", "attempts", "loaded")
