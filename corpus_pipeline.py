"""Prepare a corpus for training, one written stage after another.

Each stage takes the documents that the one before it kept and returns those
that go on, with the columns of the documents table; the last one returns a
row for each use of a document in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import tables
from courtside.llm.decontamination import drop_contaminated
from courtside.llm.mixture import corpus_mixture
from courtside.llm.quality_classifier import fit_quality, score_quality
from courtside.llm.secrets import redact
from courtside.llm.similarity_join import one_of_each, similar_documents


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    model = fit_quality(docs, tables.read(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("score >= 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles."""
    return one_of_each(docs, similar_documents(docs))


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, tables.read(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts; every document stays."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents, some more than once, so that tokens follow the target weights."""
    return corpus_mixture(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", keep_untested),
    ("secrets", hide_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.settled(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
