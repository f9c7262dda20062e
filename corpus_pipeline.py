"""From raw documents to token counts: filter toxic texts, near copies and benchmark leaks, mask
personal data, then tokenise.

Each stage takes the table its predecessor kept. ``run`` stores every stage as Parquet in a fresh
folder under the session's shared checkpoint folder, so a stage that is lost is redone alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontaminate, disclosure, simhash, toxicity
from ledgerflow.llm.queries import tokenizer_path, toxicity_chain
from ledgerflow.sources.storage import run_root
from ledgerflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    chain = toxicity_chain(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.filter(toxicity.toxicity(F.col("text"), chain)["score"] < toxicity.ToxicityConfig().threshold)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    clean = disclosure.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and the check that they decode to the text."""
    file = bpe.ship_vocabulary(spark, tokenizer_path())
    return docs.select("doc_id", bpe.tokenised(F.col("text"), file).alias("t")).select("doc_id", "t.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the token table."""
    docs, root = spark.read.parquet(table_path(sf_dir, "documents")), run_root(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{root}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
