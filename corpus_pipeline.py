"""Prepare a ``documents`` table for training: five stages, each of which works on what the last one kept.

STAGES lists (name, function); each function takes (spark, docs, folder) and
returns a DataFrame. ``run`` writes every stage's result to the shared folder
that ``spark.checkpoint.dir`` names, and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.llm import decontaminate, language, mixture, shards, simhash
from feedkeeper.llm.jobs import SHARDS
from feedkeeper.llm.shared import load
from feedkeeper.session import job_folder

# Carries the training order from the mixture to the shards.
MOMENT = "training_moment"


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language.with_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontaminate.without_benchmark_passages(docs, load(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put documents in training order, each as often as its source's target asks for."""
    return mixture.mixed_documents(docs, MOMENT)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and its slot there; slots follow the training order."""
    return shards.assign(docs, SHARDS, order=MOMENT).select("doc_id", "size", "text_crc32", "shard", "slot")


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each_group),
    ("decontamination", without_leaks),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, work = load(spark, folder), job_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
