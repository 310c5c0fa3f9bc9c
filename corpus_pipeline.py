"""Turns raw documents into packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.llm.decontamination import contaminated
from welltide.llm.jobs import fold
from welltide.llm.near_duplicates import near_duplicates
from welltide.llm.packing import pack_documents
from welltide.llm.quality import GOOD_AT, score_quality, train_quality
from welltide.llm.repeated_passages import remove_passages, repeated_passages
from welltide.llm.shared import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier, trained on this corpus's labels, does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold(5) != 0)
    scores = score_quality(docs, train_quality(docs, labels))
    return docs.join(scores.where(F.col("score") < GOOD_AT).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, with the smallest id, of every class of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; n_chars follows the text."""
    return remove_passages(docs, repeated_passages(docs)).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
