"""Generator laws: mixes, ranges, repeatability whatever the partitioning, scenario targets."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import GeneratorConfig
from ledgerflow.generate.accounts import assign_accounts, enrich_accounts, generate_accounts
from ledgerflow.generate.dims import prepare_dimensions
from ledgerflow.plans import generation as g
from ledgerflow.sources.tables import read_table


def test_generated_accounts_are_unique_and_in_range(spark):
    acc = generate_accounts(spark, 5000, seed=3)
    stats = acc.agg(F.count("*").alias("n"), F.count_distinct("Account_Number").alias("d"),
                    F.min("Account_Number").alias("lo"), F.max("Account_Number").alias("hi"),
                    F.min("Current_Balance").alias("blo"), F.max("Current_Balance").alias("bhi"),
                    F.avg((F.col("Usage_Weight") >= 5).cast("double")).alias("heavy")).first()
    assert stats.n == stats.d == 5000
    assert 10_000_000 <= stats.lo and stats.hi <= 99_999_999
    assert 200 <= stats.blo and stats.bhi <= 5000
    assert abs(stats.heavy - 0.2) < 0.03


def test_same_seed_same_rows_whatever_the_partitioning(spark, sf001):
    dims = prepare_dimensions(read_table(spark, sf001, "merchants"), read_table(spark, sf001, "places"), seed=7)
    pool = enrich_accounts(read_table(spark, sf001, "accounts"), dims)
    a = assign_accounts(spark.range(3000).withColumnRenamed("id", "Slot").repartition(1), pool)
    b = assign_accounts(spark.range(3000).withColumnRenamed("id", "Slot").repartition(7), pool)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_assignment_mix_and_weights(spark, sf001):
    df = g.assign_transaction_accounts(spark, sf001).cache()
    n = df.count()
    assert n == 27_500 and df.select("Slot").distinct().count() == n
    ext = df.filter("Is_External").count() / n
    assert abs(ext - 0.4) <= 0.012
    pool = g.enrich_account_pool(spark, sf001).select("Account_Number", "Share")
    counts = df.filter("not Is_External").groupBy("Account_Number").count().join(pool, "Account_Number", "right")
    for r in counts.collect():
        expect = 0.6 * n * r.Share
        sd = math.sqrt(0.6 * n * r.Share * (1 - 0.6 * r.Share))
        assert abs((r["count"] or 0) - expect) <= 4 * sd
    df.unpersist()


def test_location_mix(spark, sf001):
    df = g.assign_transaction_locations(spark, sf001).cache()
    n = df.count()
    shares = {k: v / n for k, v in df.groupBy(
        F.when(F.col("Country") != "UK", "abroad").otherwise("uk").alias("k")).count().collect()}
    assert abs(shares["abroad"] - 0.1) <= 0.012
    assert df.filter((F.col("Country") != "UK") & F.col("Location").isNotNull()).count() == 0
    df.unpersist()


def test_base_rows_types_merchants_and_amounts(spark, sf001):
    df = g.base_transactions(spark, sf001).cache()
    n = df.count()
    for t, c in df.groupBy("Type").count().collect():
        assert abs(c / n - 1 / 3) <= 0.012, t
    atm = [float(a) for a in GeneratorConfig().atm_amounts]
    bad_atm = df.filter((F.col("Type") == "Withdrawal") & ~F.col("Amount").isin(atm)).count()
    bad_transfer = df.filter((F.col("Type") == "Transfer") & ((F.col("Amount") < 50) | (F.col("Amount") > 2000)))
    assert bad_atm == 0 and bad_transfer.count() == 0
    assert df.filter(F.round("Amount", 2) != F.col("Amount")).count() == 0
    df.unpersist()


def test_merchants_come_from_the_allowed_pool(spark, sf001):
    merchants = read_table(spark, sf001, "merchants")
    picked = g.assign_merchants(spark, sf001).join(
        g.assign_transaction_locations(spark, sf001).select("Slot", "Country"), "Slot")
    pools = picked.join(merchants.select("Merchant_Code", "Pool"), "Merchant_Code")
    home_pay = pools.filter((F.col("Country") == "UK") & (F.col("Category") != "Cash Withdrawal")
                            & (F.col("Category") != "Bills"))
    assert {r.Pool for r in home_pay.select("Pool").distinct().collect()} <= {"domestic"}
    assert pools.filter(F.col("Transaction_Mode") == "Card").count() == 0


def test_scenario_instances_follow_the_plan(spark, sf001):
    df = g.inject_scenarios(spark, sf001)
    assert df.select("year_month", "Instance").distinct().count() == df.count()
    assert df.select("Scenario").distinct().count() == 8


@pytest.mark.parametrize("name", ["decline_streak", "retry", "foreign_decline", "travel"])
def test_expansions_have_their_shape(spark, sf001, name):
    rows = g.settle_scenario(g.scenario_instances(spark, sf001, name)).cache()
    per = rows.groupBy("Instance").agg(F.count("*").alias("k"), F.min("Timestamp").alias("t0"),
                                       F.max("Timestamp").alias("t1")).collect()
    ks = {r.k for r in per}
    if name == "decline_streak":
        assert ks <= {3, 4, 5} and rows.filter("_completed").count() == 0
    elif name in ("retry", "travel"):
        assert ks == {2}
    else:
        assert ks == {1} and rows.filter("_completed").count() == 0
    rows.unpersist()


def test_each_isolated_scenario_trips_its_rule(spark, sf001):
    rows = {r.Scenario: r for r in g.scenario_detection_check(spark, sf001).collect()}
    assert len(rows) == 8
    for name, r in rows.items():
        assert r.Expected_Rows > 0, name
        assert r.Hit_Rows == r.Expected_Rows, name


def test_generated_year_is_cleansable_with_unique_ids(spark, sf001):
    from ledgerflow.operators.cleanse import cleanse

    year = g.generate_transaction_year(spark, sf001).cache()
    assert year.select("Transaction_ID").distinct().count() == year.count()
    clean, bad = cleanse(year)
    assert bad.count() == 0 and clean.count() == year.count()
    # Balances never go negative and a decline leaves the balance as it was.
    assert year.filter(F.col("Closing_Balance") < -1e-9).count() == 0
    assert year.filter((F.col("Status") == "declined") & (F.col("Closing_Balance") != F.col("Opening_Balance"))
                       ).count() == 0
    year.unpersist()


def test_scenarios_are_drawn_uniformly(spark, sf001):
    df = g.inject_scenarios(spark, sf001).cache()
    n = df.count()
    sd = math.sqrt(n * (1 / 8) * (7 / 8))
    for name, c in df.groupBy("Scenario").count().collect():
        assert abs(c - n / 8) <= 4 * sd, name
    df.unpersist()


def test_merchants_are_uniform_within_each_pool(spark, sf001):
    picked = g.assign_merchants(spark, sf001).join(
        g.assign_transaction_locations(spark, sf001).select("Slot", "Country"), "Slot").join(
        g.base_transactions(spark, sf001).select("Slot", "Type"), "Slot")
    pool = F.when(F.col("Type") == "Withdrawal", "atm").when(F.col("Type") == "Transfer", "transfer").when(
        F.col("Country") == "UK", "home").otherwise("abroad")
    counts = picked.groupBy(pool.alias("pool"), "Merchant_Name").count().collect()
    sizes = {"atm": 4, "transfer": 1, "home": 10, "abroad": 19}
    by_pool = {}
    for r in counts:
        by_pool.setdefault(r.pool, []).append(r["count"])
    for name, cs in by_pool.items():
        assert len(cs) == sizes[name], name
        n, k = sum(cs), sizes[name]
        sd = math.sqrt(n * (1 / k) * (1 - 1 / k))
        assert all(abs(c - n / k) <= 4 * sd + 1e-9 for c in cs), name


def test_the_plan_of_a_year_is_small(spark, sf001):
    plan = g.generate_transaction_year(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 40


def test_layers_from_a_generated_pool_hold_every_generated_row(spark, sf001):
    stored = g.run_layers_with_generation(spark, sf001)
    counts = stored.agg(F.count("*").alias("n"), F.count_distinct("Transaction_ID").alias("ids"), F.count_distinct("year_month").alias("months"),
                        F.count_if("Is_Fraud").alias("fraud"), F.count_distinct("Account_Number").alias("accounts")).first()
    assert counts.n == counts.ids and counts.months == 12 and counts.fraud > 0 and counts.accounts > 9
