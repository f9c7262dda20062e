"""Queries without exact SQL, checked against brute-force answers and their laws."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.plans import generation as g
from ledgerflow.plans import queries as q


def test_distinct_accounts_estimate_within_three_percent(spark, sf01):
    exact = {r.year_month: r.n for r in q.cleansed(spark, sf01).groupBy("year_month").agg(
        F.count_distinct("Account_Number").alias("n")).collect()}
    for r in q.approx_accounts_by_month(spark, sf01).collect():
        assert abs(r.Accounts_Estimate - exact[r.year_month]) <= 0.03 * exact[r.year_month]


def test_quantiles_are_values_of_the_category_with_ranks_in_tolerance(spark, sf001):
    amounts = {}
    for r in q.cleansed(spark, sf001).filter(F.col("Amount").isNotNull()).select("Category", "Amount").collect():
        amounts.setdefault(r.Category, []).append(r.Amount)
    for r in q.amount_quantiles_by_category(spark, sf001).collect():
        vals = amounts[r.Category]
        n = len(vals)
        assert r.Rows == n
        for qq, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert below <= (qq + 0.01) * n and at_most >= (qq - 0.01) * n


def test_heavy_accounts_cover_every_one_percent_account(spark, sf01):
    c = q.cleansed(spark, sf01).filter(F.col("Account_Number").isNotNull())
    n = c.count()
    exact = {r.Account_Number: r["count"] for r in c.groupBy("Account_Number").count().collect()}
    got = {r.Account_Number: r for r in q.heavy_accounts(spark, sf01).collect()}
    assert {a for a, k in exact.items() if k >= 0.01 * n} <= set(got)
    for a, r in got.items():
        assert exact[a] >= 0.005 * n
        assert abs(r.Rows_Estimate - exact[a]) <= 0.01 * exact[a]
        assert abs(r.Share - r.Rows_Estimate / n) < 1e-12


def test_resettled_ledger_chains_and_never_goes_negative(spark, sf001):
    out = g.resettle_ledger(spark, sf001)
    base = q.cleansed(spark, sf001).select("Transaction_ID", "Timestamp", "Amount", "Type")
    d = out.join(base, "Transaction_ID")
    w = Window.partitionBy("Account_Number", "year_month").orderBy("Timestamp", "Transaction_ID")
    d = d.withColumn("_prev_close", F.lag("Closing_Balance").over(w))
    assert d.filter(F.col("Closing_Balance") < 0).count() == 0
    assert d.filter(F.col("_prev_close").isNotNull()
                    & (F.abs(F.col("_prev_close") - F.col("Opening_Balance")) > 1e-9)).count() == 0
    declined = d.filter(F.col("Status") == "DECLINED")
    assert declined.filter(F.abs(F.col("Closing_Balance") - F.col("Opening_Balance")) > 1e-9).count() == 0
    assert d.count() == q.cleansed(spark, sf001).filter(F.col("Account_Number").isNotNull()).count()
