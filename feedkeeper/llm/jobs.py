"""Ready-made corpus jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm import (
    decontaminate, exact_copies, hard_negatives, host_rules, language, licenses, mixture, passages, quality, shards, simhash,
    token_alignment, toxicity,
)
from feedkeeper.llm.shared import load
from feedkeeper.session import stored

SHARDS = 40


def fold(parts: int) -> Column:
    """A document's fold, by its id: tells texts to learn from and texts held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's licence statements: how many, where the first and last are, and which licences."""
    found = licenses.license_matches(load(spark, folder))
    named = F.filter("matches", lambda m: m["phrase"])
    places = F.transform(named, lambda m: m["first_word"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    best = F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"), best.alias("score"))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text measures, and whether it is kept by the rules for documents and hosts."""
    return host_rules.judge(load(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score; a fifth of the documents is held out of training."""
    docs, held_out = load(spark, folder), F.coalesce(fold(5) == 0, F.lit(False))
    model = quality.train(docs, load(spark, folder, "labels"), held_out)
    scored = quality.score(docs, model, held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected severity of toxic language."""
    docs = load(spark, folder)
    return toxicity.severity(docs, toxicity.train(docs, load(spark, folder, "labels")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share, and which copies can be removed."""
    return passages.repeated_passages(load(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the place and length of each passage."""
    return decontaminate.benchmark_overlaps(load(spark, folder), load(spark, folder, "benchmark")).drop("text_key")


def hashed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot, and its shard once there is one more."""
    placed = shards.assign(load(spark, folder), SHARDS, SHARDS + 1)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(load(spark, folder))
    code = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", code.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out of training."""
    docs = load(spark, folder)
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    network = language.train(docs.where(~held_out))
    return language.identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the training mix, and at which moments."""
    return mixture.mix(load(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions")


def token_overlaps(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers overlap in each document.

    ``tokenizers`` is the folder with ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``, by default the one that TOKENIZER_DIR names.
    """
    files = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    aligned = token_alignment.align(load(spark, folder), (files / "byte_bpe_50k.json").read_bytes(),
                                    (files / "piece_bpe_32k.model").read_bytes())
    pairs = stored(token_alignment.id_pairs(aligned))
    return token_alignment.with_pair_counts(aligned, pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays.

    Ids rise over time, so the lower half of their range is taken as the known
    documents, and the upper half as new ones that are looked up among them.
    """
    docs = load(spark, folder)
    least, most = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    known = F.coalesce(F.col("doc_id") <= (least or 0) + ((most or 0) - (least or 0)) // 2, F.lit(False))
    found = exact_copies.copies(docs.where(known), docs.where(~known))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh gets a wrong label first, as noise to mine."""
    vectors = load(spark, folder, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.select("vec_id", "embedding", noisy.alias("label")), F.col("vec_id") % 100 == 0)
