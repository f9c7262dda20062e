"""Named streaming queries over a folder of tables: each takes ``(spark, tables_dir)``.

The raw table's files are the stream's source; each query runs the stream to the end
of the available input in a fresh folder under the checkpoint root and returns the
stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.layers import prepare_session
from ledgerflow.sources.storage import run_root
from ledgerflow.streaming.cleanse_stream import read_stream_cleansed, run_stream_cleanse, run_stream_monthly_counts


def _cleansed_root(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    prepare_session(spark)
    root = run_root(spark, purpose)
    run_stream_cleanse(spark, f"{tables_dir.rstrip('/')}/raw_transactions*.parquet", root)
    return root


def stream_cleanse_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows cleansed as a stream in arrival order, keeping each ID's first-arriving version."""
    return read_stream_cleansed(spark, _cleansed_root(spark, tables_dir, "stream-cleanse"))


def stream_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of cleansed rows per month over the arriving stream."""
    return run_stream_monthly_counts(spark, _cleansed_root(spark, tables_dir, "stream-counts"))
