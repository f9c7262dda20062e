"""Corpus jobs over a folder of tables: each reads whole tables and returns its full result.

Functions take ``(spark, sf_dir)``: a session and the folder (any path Spark can read) that holds
``documents``, ``embeddings``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, byte_tokens, decontaminate, disclosure, filter_audit, language, mixing, neighbours, passages, simhash, toxicity
from ledgerflow.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _fold(parts: int, id_col: str = "doc_id") -> Column:
    """Stable fold of a document, from its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def tokenizer_path(file: str = TOKENIZER_FILE) -> str:
    """A vocabulary file, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """The chain trained on the training folds (all but fold 2 of 4)."""
    return toxicity.fit(docs.filter(_fold(4) != 2), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score, decision and offending spans of every document."""
    docs = _table(spark, sf_dir, "documents")
    config = toxicity.ToxicityConfig()
    chain = toxicity_chain(docs, _table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                         toxicity.toxicity(F.col("text"), chain, config.span_threshold).alias("t"))
    return scored.select("doc_id", "held_out", F.col("t.score").alias("score"),
                         (F.col("t.score") >= config.threshold).cast("int").alias("predicted"), F.col("t.spans").alias("spans"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and check sums of every document's token ids and of the text they decode to."""
    return bpe.token_digests(_table(spark, sf_dir, "documents"), tokenizer_path())


def rank_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and check sums of every document under the many-language rank file."""
    return byte_tokens.rank_token_digests(_table(spark, sf_dir, "documents"), tokenizer_path(RANK_FILE))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in all 120 orders."""
    return filter_audit.filter_interactions(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, with where they stand and how similar they are."""
    return decontaminate.contaminated(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identifiers and revealing terms in every document, with a check sum of the identifiers."""
    found = disclosure.find_personal_data(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under the mixing model and under plain word counts."""
    docs = _table(spark, sf_dir, "documents")
    return mixing.score_documents(docs, _fold(7) != 2).withColumn("held_out", _fold(7) == 2)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that repeat across documents, with the component of each."""
    return passages.repeated_passages(_table(spark, sf_dir, "documents"))


def language_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two folds of three, with its spans."""
    docs = _table(spark, sf_dir, "documents")
    languages = language.fit(docs.filter(_fold(3) != 1))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language.identify(F.col("text"), languages).alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.spans"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
