"""Session settings and the shared scratch folder for written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the package expects: UTC day boundaries, adaptive
# execution for partition coalescing and skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "courtside", conf: dict | None = None) -> SparkSession:
    """A session with the package's settings; `conf` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false",
                 "spark.ui.showConsoleProgress": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return found


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one job's outputs."""
    return os.path.join(checkpoint_dir(spark), "courtside", f"{label}-{uuid.uuid4().hex[:12]}")


def settled(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back: it is computed once, and its lineage is cut."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
