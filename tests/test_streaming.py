"""Streaming layers equal their batch statements, over several batches and across restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.plans.reference_sql import (
    STREAM_CLEANSE_TRANSACTIONS_SQL,
    STREAM_MONTHLY_COUNTS_SQL,
)
from ledgerflow.plans.queries import cleansed
from ledgerflow.schemas import RAW_SCHEMA
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.cleanse_stream import read_stream_cleansed, run_stream_cleanse, run_stream_monthly_counts
from tests.compare import duck, duck_rows, spark_rows


def test_stream_cleanse_in_batches_and_after_a_restart(spark, sf001, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/stream"
    raw = read_table(spark, sf001, "raw_transactions")
    from pyspark.sql import Window
    ranked = raw.withColumn("_part", F.ntile(4).over(Window.orderBy("Ingested_At"))).cache()
    for k in (1, 2):
        ranked.filter(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    run_stream_cleanse(spark, landing, root)
    for k in (3, 4):
        ranked.filter(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    run_stream_cleanse(spark, landing, root)
    con = duck(sf001)
    cols, got = spark_rows(read_stream_cleansed(spark, root))
    assert got == duck_rows(con, STREAM_CLEANSE_TRANSACTIONS_SQL, cols)
    cols, got = spark_rows(run_stream_monthly_counts(spark, root))
    assert got == duck_rows(con, STREAM_MONTHLY_COUNTS_SQL, cols)
    from ledgerflow.operators.cleanse import split_valid_time

    assert spark.read.schema(RAW_SCHEMA).parquet(landing).count() == raw.count()
    assert spark.read.parquet(f"{root}/quarantine").count() == split_valid_time(raw)[1].count()
