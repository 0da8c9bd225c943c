"""One function of (spark, folder) per corpus job, over the tables documents, benchmark, embeddings and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iocpulse.llm import (
    centroids, decontaminate, embeddings, filters, language, likelihood, mixture, neighbours, personal, quality, similar,
    tokens, toxicity)
from iocpulse.llm.training import in_fold
from iocpulse.sources.tables import read_table


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class, copies and verified links of every document by five-word shingles at 0.8."""
    return similar.similar_documents(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, by source weight."""
    mix = mixture.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a ten-word window of a test item, and the items concerned."""
    found = decontaminate.find_test_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; `held_out` marks the others."""
    documents = read_table(spark, folder, "documents")
    held = in_fold(F.col("doc_id"), 5, 0)
    found = language.identify_languages(documents.select("doc_id", "text"), documents.where(~held))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "accepted")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model of the corpus."""
    return likelihood.score_likelihood(read_table(spark, folder, "documents"))


def _predicted(scored: DataFrame, held) -> DataFrame:
    return scored.select("doc_id", held.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; `held_out` marks the others."""
    held = in_fold(F.col("doc_id"), 3, 1)
    labels = read_table(spark, folder, "labels").where(~held)
    return _predicted(toxicity.score_toxicity(read_table(spark, folder, "documents"), labels), held)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; `held_out` marks the others."""
    held = in_fold(F.col("doc_id"), 4, 2)
    labels = read_table(spark, folder, "labels").where(~held)
    return _predicted(quality.score_quality(read_table(spark, folder, "documents"), labels), held)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9; one vector of each group is kept."""
    found = embeddings.near_embeddings(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by form, a digest of those spans, and all spans."""
    found = personal.find_personal_data(read_table(spark, folder, "documents"))
    # array_remove leaves the spans of other kinds.
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(personal.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal.span_list("spans"), 256).alias("base_sha256"),
                        personal.span_list(F.concat("spans", "learned")).alias("spans"))


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document by a byte-level BPE tokenizer; by default byte_bpe_50k.json in $TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        counted = tokens.count_tokens(read_table(spark, folder, "documents"), f.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove, alone and after each other, by language and order."""
    return filters.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of 16 centroids and the exact squared distance for every embedding."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every embedding whose id is divisible by 20."""
    rows = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0))
