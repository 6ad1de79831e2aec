"""Fetching planned pulls from the statistics service on executors.

The plan is a DataFrame of pulls; `fetch_pulls` runs a caller-supplied
fetch function for each pull inside mapInPandas, with up to `attempts`
tries, exponential backoff between failed tries, and a pause after every
pull, and returns one landed row per attempt (status, body, error). Response
ids are derived from run, pull number and attempt, so a task that Spark
re-runs after losing an executor lands the same ids and the landing table
can drop the repeats. The number of fetch partitions caps how many pulls run
at once, which is what keeps the request rate polite.
"""

from __future__ import annotations

import hashlib
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.pulls import response_checks
from courtside.schema import RESPONSES_SCHEMA, TAGS


# The fetch loop runs on executors; ship its code with the task so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FetchPolicy:
    """Retry and pacing settings of a harvest."""

    attempts: int = 4
    multiplier: float = 1.5
    min_wait: float = 1.0
    max_wait: float = 10.0
    pause: float = 1.2
    partitions: int = 1


class FetchError(Exception):
    """A failed request; `http_status` is None for timeouts and resets."""

    def __init__(self, message: str, http_status: int | None = None, body: str | None = None):
        super().__init__(message)
        self.http_status = http_status
        self.body = body


# fetch(entity, params) -> (http_status, body); raises on failure (FetchError
# carries the HTTP status and body of an error response).
Fetcher = Callable[[str, dict], tuple]


# Up to this run id, run, pull number and attempt fit into one long side by side.
LAST_PLAIN_RUN = 90_000_000_000


def response_id(run_id: int, pull_no: int, attempt: int) -> int:
    """Stable id of one attempt of one pull; a negative digest for larger run ids."""
    if abs(int(run_id)) <= LAST_PLAIN_RUN:
        return (int(run_id) * 100_000 + int(pull_no)) * 1_000 + int(attempt)
    return -1 - int(hashlib.sha256(f"{int(run_id)}-{int(pull_no)}-{int(attempt)}".encode()).hexdigest()[:15], 16)


def _response_ids() -> Column:
    """`response_id` of the columns run_id, pull_no and attempt."""
    plain = (F.col("run_id") * 100_000 + F.col("pull_no")) * 1_000 + F.col("attempt")
    text = F.concat_ws("-", *(F.col(c).cast("string") for c in ("run_id", "pull_no", "attempt")))
    digest = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")
    return F.when(F.col("run_id").between(-LAST_PLAIN_RUN, LAST_PLAIN_RUN), plain).otherwise(-1 - digest)


def backoff_wait(policy: FetchPolicy, failures: int) -> float:
    """Seconds to wait after the `failures`-th failed attempt."""
    return min(policy.max_wait, max(policy.min_wait, policy.multiplier * 2 ** (failures - 1)))


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _attempt_rows(pull: dict, fetch: Fetcher, policy: FetchPolicy, sleep: Callable[[float], None]) -> list[dict]:
    params = {
        "LeagueID": pull["LEAGUE_ID"], "Season": pull["SEASON"], "SeasonType": pull["SEASON_TYPE"],
        "MeasureType": pull["MEASURE"], "PerMode": pull["PER_MODE"],
    }
    rows = []
    seen = int(pull.get("last_attempt") or 0)
    for attempt in range(seen + 1, seen + policy.attempts + 1):
        fetched = _now()
        row = {"response_id": response_id(pull["run_id"], pull["pull_no"], attempt), "run_id": pull["run_id"],
               "entity": pull["entity"], **{t: pull[t] for t in TAGS}, "attempt": attempt}
        try:
            status, body = fetch(pull["entity"], params)
            row.update(status="ok", http_status=status, body=body, error=None)
        except Exception as e:
            # Any failure of the request counts as a failed attempt; FetchError
            # (or any exception with the same attributes) adds status and body.
            row.update(status="error", http_status=getattr(e, "http_status", None),
                       body=getattr(e, "body", None), error=str(e) or type(e).__name__)
        row.update(fetched_at=fetched, landed_at=_now())
        rows.append(row)
        if row["status"] == "ok":
            break
        if attempt < seen + policy.attempts:
            sleep(backoff_wait(policy, attempt - seen))
    sleep(policy.pause)
    return rows


def fetch_pulls(plan: DataFrame, fetch: Fetcher, policy: FetchPolicy = FetchPolicy(),
                sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every pull of `plan` (run_id, pull_no, entity and five tags)
    and return the landed attempts with the responses schema. Attempts are
    numbered on from the plan's last_attempt, if it has that column."""
    names = RESPONSES_SCHEMA.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            # Each pull's rows go on at once, so bodies don't pile up.
            for pull in pdf.to_dict("records"):
                yield pd.DataFrame(_attempt_rows(pull, fetch, policy, sleep), columns=names)

    ordered = plan.select("run_id", "pull_no", "entity", *TAGS, *(c for c in plan.columns if c == "last_attempt")).repartition(policy.partitions)
    return ordered.mapInPandas(run, RESPONSES_SCHEMA)


def replay_pulls(plan: DataFrame, given: DataFrame, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Answer pulls as a service would that knows only the given responses.

    The first attempt at a pull gets the newest loadable body of any run for
    the same entity and tags; without one, all attempts fail. For dry runs.
    """
    known = response_checks(given).where("has_result_set").groupBy("entity", *TAGS).agg(F.max("response_id").alias("source"))
    bodies = given.select(F.col("response_id").alias("source"), "body", F.col("http_status").alias("answered"))
    answers = plan.join(known, ["entity", *TAGS], "left").join(bodies, "source", "left")
    seen = F.coalesce("last_attempt", F.lit(0))
    tries = answers.withColumn("attempt", F.explode(F.sequence(seen + 1, seen + F.when(F.col("source").isNull(), policy.attempts).otherwise(1))))
    ok = F.col("source").isNotNull()
    return tries.select(
        _response_ids().alias("response_id"), "run_id", "entity", *TAGS, F.col("attempt").cast("int").alias("attempt"),
        F.when(ok, "ok").otherwise("error").alias("status"), F.col("answered").alias("http_status"), F.current_timestamp().alias("fetched_at"),
        F.current_timestamp().alias("landed_at"), "body", F.when(~ok, "no response is known for this pull").alias("error"))


def land(attempts: DataFrame) -> DataFrame:
    """Landed responses without the repeats a re-run task may produce."""
    return attempts.dropDuplicates(["response_id"])
