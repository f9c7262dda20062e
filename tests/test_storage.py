"""Stored layers: full run, rerun of one month, resume after a stop, batch merge, CSV."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ledgerflow.plans.layers import curate
from ledgerflow.plans.queries import cleansed
from ledgerflow.schemas import CLEANSED_SCHEMA


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _files(folder: str) -> dict[str, float]:
    return {str(p): p.stat().st_mtime for p in Path(folder).rglob("*.parquet")}


def test_labelled_rows_lie_together_by_month(spark):
    # Payments made up for the test: 500 accounts, each with one in every month.
    rows = spark.range(6000).select(
        F.col("id").cast("string").alias("Transaction_ID"), (F.col("id") % 500).alias("Account_Number"),
        F.add_months(F.lit("2024-01-05"), F.floor(F.col("id") / 500).cast("int")).cast("timestamp").alias("Timestamp"))
    rows = rows.withColumn("year_month", F.date_format("Timestamp", "yyyy_MM"))
    rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CLEANSED_SCHEMA.fields])
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = curate(rows).groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("year_month").alias("months"))
        assert tasks.agg(F.avg("months")).first()[0] < 6
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
