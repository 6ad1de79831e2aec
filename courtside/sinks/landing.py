"""Landed responses on disk: a dataset that is only ever appended to.

Beside the responses lie their checks: one narrow row for each response that
says which pull it answers and whether it can be loaded. A check is made once,
when the response has landed, so resuming and auditing a run read no bodies
that were read before. Responses whose checks are missing, because a job was
stopped between the two writes, are checked by the next one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.pulls import response_checks
from courtside.schema import RESPONSES_SCHEMA


@dataclass(frozen=True)
class Landing:
    """The folder that holds both datasets."""

    location: str

    def _read(self, spark: SparkSession, name: str, schema) -> DataFrame:
        # An empty append makes the dataset, so that a first read finds one.
        path = os.path.join(self.location, name)
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        return spark.read.schema(schema).parquet(path)

    def responses(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "responses", RESPONSES_SCHEMA)

    def append(self, attempts: DataFrame) -> None:
        """Land attempts. Task repeats are no concern: Spark commits a write's files once."""
        attempts.select(*RESPONSES_SCHEMA.fieldNames()).write.mode("append").parquet(os.path.join(self.location, "responses"))

    def checks(self, spark: SparkSession) -> DataFrame:
        """Checks of all landed responses, once those still missing are made."""
        responses = self.responses(spark)
        schema = response_checks(responses).schema
        known = self._read(spark, "checks", schema)
        fresh = responses.join(known.select("response_id"), "response_id", "left_anti").select(*responses.columns)
        response_checks(fresh).write.mode("append").parquet(os.path.join(self.location, "checks"))
        return self._read(spark, "checks", schema)
