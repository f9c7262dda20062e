"""Aggregate reports over the layers. All are map-side-combined group-bys or top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import CATEGORY_VOCABULARY, MISSING


def distinct_months(df: DataFrame) -> DataFrame:
    return df.select("year_month").distinct()


def monthly_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("year_month").agg(F.count(F.lit(1)).alias("n"))


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` the result is repeatable (a top-k, not a scan)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def number_in_order(df: DataFrame, order: list[str], bucket_s: int = 60) -> DataFrame:
    """``Row_Number`` 1..n over the whole frame in ``order`` (first column a timestamp).

    A global numbering without a single-task window: rows are counted per time bucket
    (a table bounded by the time span, not by the rows), bucket offsets come from a
    running sum over those counts, and each row adds its rank inside its bucket.
    """
    ts = order[0]
    b = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_s * 1_000_000)).cast("long")
    keyed = df.withColumn("_b", b)
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_b", (F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_o")
    ).fillna(0, ["_o"])
    inner = Window.partitionBy("_b").orderBy(*order)
    ranked = keyed.withColumn("_r", F.row_number().over(inner))
    return ranked.join(F.broadcast(offsets), "_b").withColumn(
        "Row_Number", (F.col("_o") + F.col("_r")).cast("long")
    ).drop("_b", "_r", "_o")


def category_upper_outside_vocabulary(col: str = "Category"):
    up = F.upper(F.trim(F.col(col)))
    known = list(CATEGORY_VOCABULARY) + [MISSING]
    return up, up.isNotNull() & ~up.isin(known)
