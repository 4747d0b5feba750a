"""Turns the ``documents`` table into packed training sequences, stage by stage.

Each stage takes what its predecessor kept and returns the columns of
``documents``; the last returns the packed pieces.  Results are written to the
shared folder between stages, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm import decontaminate, jaccard_join, packing, secrets, toxicity
from monthend.llm.components import sent, unused_name, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the ``labels`` table, doesn't reject."""
    grammar = toxicity.learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, grammar, score).where(F.col(score) < toxicity.PREDICTED_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group linked by similar word shingles."""
    parts = written(jaccard_join.jaccard_components(docs), "components")
    return without(docs, parts.where("doc_id != component_id").select("doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, written(leaks.select("doc_id").distinct(), "leaks"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts and n_chars to match."""
    masked = secrets.redact_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id isn't listed; texts are shuffled only if the ids are too many to send."""
    return docs.join(sent(ids), "doc_id", "left_anti").select(docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
