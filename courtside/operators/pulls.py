"""Harvest bookkeeping: the pull plan of a run, the outcome of every pull,
quarantine of unloadable responses, the pre-write audit and resumption.

A pull is one request to the statistics service: run, entity and five tags.
Plans are derived arithmetically (no ordering shuffle): pull_no follows fetch
order, season ascending, then Base before Advanced, then players before teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.seasons import season_label
from courtside.schema import ADVANCED, BASE, TAGS
from courtside.sources.responses import PULL_KEY, counting_responses, parse_bodies

MEASURES = [BASE, ADVANCED]
ENTITIES = ["players", "teams"]


def pull_plan(harvest_requests: DataFrame) -> DataFrame:
    """Every pull each harvest request must fetch, numbered in fetch order.

    A reversed range (end before start) plans nothing. Tags are copied from
    the request exactly.
    """
    start, end = F.col("start_year"), F.col("end_year")
    years = F.when(end >= start, F.sequence(start, end)).otherwise(F.array().cast("array<int>"))
    per_year = len(MEASURES) * len(ENTITIES)
    exploded = (
        harvest_requests
        .select("run_id", "start_year", "season_type", "per_mode", "league_id", F.explode(years).alias("year"))
        .select("*", F.posexplode(F.array(*[F.lit(m) for m in MEASURES])).alias("_m", "MEASURE"))
        .select("*", F.posexplode(F.array(*[F.lit(e) for e in ENTITIES])).alias("_e", "entity"))
    )
    pull_no = (F.col("year") - F.col("start_year")) * per_year + F.col("_m") * len(ENTITIES) + F.col("_e") + 1
    return exploded.select(
        "run_id",
        pull_no.cast("int").alias("pull_no"),
        "entity",
        season_label(F.col("year")).alias("SEASON"),
        F.col("season_type").alias("SEASON_TYPE"),
        "MEASURE",
        F.col("per_mode").alias("PER_MODE"),
        F.col("league_id").alias("LEAGUE_ID"),
    )


def pull_outcomes(responses: DataFrame) -> DataFrame:
    """One row per attempted pull: attempts used, failed attempts, success,
    the response that counts, and the first and last fetch time.

    Two small aggregations: per pull and attempt (so an attempt landed twice
    counts once), then per pull.
    """
    is_ok = F.col("status") == "ok"
    per_attempt = responses.groupBy(*PULL_KEY, "attempt").agg(
        F.max(F.coalesce(is_ok, F.lit(False))).alias("_any_ok"),
        F.min(F.when(is_ok, F.col("response_id"))).alias("_ok_id"),
        F.min("fetched_at").alias("_first"),
        F.max("fetched_at").alias("_last"),
    )
    first_ok = F.min(F.when(F.col("_any_ok"), F.struct(F.col("attempt"), F.col("_ok_id"))))
    return per_attempt.groupBy(*PULL_KEY).agg(
        F.max("attempt").cast("int").alias("attempts"),
        F.sum(F.when(~F.col("_any_ok"), 1).otherwise(0)).cast("int").alias("failed_attempts"),
        F.max("_any_ok").alias("succeeded"),
        first_ok.getField("_ok_id").alias("ok_response_id"),
        F.min("_first").alias("first_fetched_at"),
        F.max("_last").alias("last_fetched_at"),
    )


def quarantine(responses: DataFrame) -> DataFrame:
    """Every response row that cannot be loaded, with the first reason."""
    return parse_bodies(responses).where(F.col("reason").isNotNull()).select(
        "response_id", "run_id", "entity", *TAGS, "attempt", "status", "reason"
    )


def response_checks(responses: DataFrame) -> DataFrame:
    """What later steps need to know of every response, without its body:
    pull, attempt, whether it is 'ok' and has a first result set, and its
    number of data rows. Each body is parsed once."""
    return parse_bodies(responses).select(
        "response_id", *PULL_KEY, "attempt", F.coalesce(F.col("status") == "ok", F.lit(False)).alias("ok"), "has_result_set",
        F.when(F.col("has_result_set"), F.size("rows")).otherwise(0).cast("long").alias("data_rows"))


def pull_status(checks: DataFrame) -> DataFrame:
    """Per pull with an 'ok' response: whether any of them has a first result
    set, whether the counting one does, and the counting one's data rows."""
    first = F.struct(F.coalesce("attempt", F.lit(2**31 - 1)), "response_id")
    counting = F.min_by(F.struct("has_result_set", "data_rows"), first)
    return checks.where("ok").groupBy(*PULL_KEY).agg(F.max("has_result_set").alias("loadable"), counting.alias("_c")).select(
        *PULL_KEY, "loadable", F.col("_c.has_result_set").alias("counting_loadable"), F.col("_c.data_rows").alias("data_rows"))


def load_audit(harvest_requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The audit of landed responses, all bodies parsed anew."""
    return audit_checks(harvest_requests, response_checks(responses))


def audit_checks(harvest_requests: DataFrame, checks: DataFrame) -> DataFrame:
    """Per run and entity: pulls planned, succeeded, failed and empty, rows
    parsed, and halt (no success for either entity of the run)."""
    plan = pull_plan(harvest_requests)
    status = pull_status(checks)
    joined = plan.join(status, PULL_KEY, "left")
    ok = F.coalesce(F.col("loadable"), F.lit(False))
    rows = F.when(F.col("counting_loadable"), F.col("data_rows")).otherwise(0)
    per_entity = joined.groupBy("run_id", "entity").agg(
        F.count("*").alias("planned"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("succeeded"),
        F.sum(F.when(ok & (rows == 0), 1).otherwise(0)).cast("long").alias("empty"),
        F.sum(rows).cast("long").alias("rows"),
    )
    # Every run has a row for both entities, also when it plans nothing.
    grid = harvest_requests.select("run_id", F.explode(F.array(*[F.lit(e) for e in ENTITIES])).alias("entity"))
    audit = grid.join(per_entity, ["run_id", "entity"], "left").select(
        "run_id", "entity",
        F.coalesce("planned", F.lit(0)).cast("long").alias("planned"),
        F.coalesce("succeeded", F.lit(0)).cast("long").alias("succeeded"),
        (F.coalesce("planned", F.lit(0)) - F.coalesce("succeeded", F.lit(0))).cast("long").alias("failed"),
        F.coalesce("empty", F.lit(0)).cast("long").alias("empty"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )
    run = Window.partitionBy("run_id")
    return audit.withColumn("halt", F.min("succeeded").over(run) == 0)


def harvest_resume(harvest_requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned pulls still lacking a loadable response of their own run, in
    fetch order, with the highest attempt seen (0 if never fetched)."""
    return missing_pulls(harvest_requests, response_checks(responses))


def missing_pulls(harvest_requests: DataFrame, checks: DataFrame) -> DataFrame:
    """harvest_resume from the checks of the landed responses."""
    plan = pull_plan(harvest_requests)
    loaded = checks.where("has_result_set").select(*PULL_KEY)
    attempts = checks.groupBy(*PULL_KEY).agg(F.max("attempt").alias("last_attempt"))
    missing = plan.join(loaded, PULL_KEY, "left_anti")
    return missing.join(attempts, PULL_KEY, "left").select(
        "run_id", "pull_no", "entity", *TAGS, F.coalesce("last_attempt", F.lit(0)).cast("int").alias("last_attempt")
    )
