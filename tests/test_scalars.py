from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.scalars import with_totals


def test_totals_reach_every_row_without_a_join(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (None, "c")], "k int, v string")
    totals = df.agg(F.sum("k").alias("_total"), F.count(F.lit(1)).alias("_n"))
    out = with_totals(df, totals)
    assert sorted(out.collect(), key=lambda r: (r.k is None, r.k, r.v or "")) == [
        (1, "a", 5, 4), (2, None, 5, 4), (2, "b", 5, 4), (None, "c", 5, 4)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_totals_of_an_empty_input_are_still_one_row(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    totals = df.filter("k > 5").agg(F.sum("k").alias("_total"), F.count(F.lit(1)).alias("_n"))
    assert with_totals(df, totals).orderBy("k").collect() == [(1, None, 0), (2, None, 0)]


def test_more_than_one_row_of_totals_is_an_error(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    with pytest.raises(Exception):
        with_totals(df, df.select(F.col("k").alias("_n"))).collect()
