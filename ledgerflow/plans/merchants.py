"""Merchants behind the transactions: their directory entries, and where stolen card data may leak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.queries import cleansed, curated
from ledgerflow.sources.storage import run_root
from ledgerflow.sources.tables import read_table

POOL_ORDER = ("domestic", "global", "international")
LEAK_HOURS = 720


def directory_entries(names: DataFrame, merchants: DataFrame) -> DataFrame:
    """The entry of each (Merchant_Name, home): its code and amount range; names without an entry are left out.

    An entry fits a name that equals it or goes on with a space, in any case. The longest entry wins, then the pool
    that suits the place (``home``: in the UK), then the smallest code. Each name is cut at its spaces, so
    finding the entries is an equality join over the different names alone.
    """
    name = F.lower(F.trim("Merchant_Name"))
    words = F.split(name, " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    cut = names.distinct().withColumn("_entry", F.explode(F.array_distinct(F.transform(starts, lambda s: F.rtrim(s)))))
    entries = merchants.select(F.lower(F.trim("Merchant_Name")).alias("_entry"), "Merchant_Code", "Min_Amount", "Max_Amount", "Pool").filter("_entry != ''")
    at_home = F.array_position(F.array(*map(F.lit, POOL_ORDER)), F.col("Pool"))
    rank = F.when(F.coalesce(at_home, F.lit(0)) == 0, 9).when(F.col("home"), at_home).otherwise(4 - at_home)
    best = Window.partitionBy("Merchant_Name", "home").orderBy(F.length("_entry").desc(), rank, "Merchant_Code")
    found = cut.join(entries, "_entry").withColumn("_n", F.row_number().over(best)).filter("_n = 1")
    return found.select("Merchant_Name", "home", "Merchant_Code", "Min_Amount", "Max_Amount")


def match_merchants(rows: DataFrame, merchants: DataFrame) -> DataFrame:
    """``rows`` with Merchant_Code and In_Range, whether the amount lies in the merchant's range; NULL where unknown."""
    placed = rows.withColumn("home", F.coalesce(F.col("Country") == "UK", F.lit(False)))
    found = placed.join(directory_entries(placed.select("Merchant_Name", "home"), merchants), ["Merchant_Name", "home"], "left")
    inside = (F.col("Amount") >= F.col("Min_Amount")) & (F.col("Amount") <= F.col("Max_Amount"))
    known = F.col("Amount").isNotNull() & F.col("Min_Amount").isNotNull() & F.col("Max_Amount").isNotNull()
    return found.withColumn("In_Range", F.when(known, inside)).drop("home", "Min_Amount", "Max_Amount")


def match_merchant_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory entry and range check of every transaction; merchant names without an entry are stored with their row counts."""
    root = run_root(spark, "merchants")
    rows = match_merchants(cleansed(spark, tables_dir), read_table(spark, tables_dir, "merchants"))
    rows.select("Transaction_ID", "Merchant_Name", "Merchant_Code", "In_Range").write.parquet(f"{root}/matched")
    matched = spark.read.parquet(f"{root}/matched")
    unlisted = matched.filter("Merchant_Code IS NULL").groupBy("Merchant_Name").agg(F.count("*").alias("Rows"))
    unlisted.write.parquet(f"{root}/unlisted")
    return matched.drop("Merchant_Name")


def leak_suspects(labelled: DataFrame, hours: int = LEAK_HOURS) -> DataFrame:
    """Merchants with the accounts that paid there before any fraud, and how many of those saw fraud within ``hours``.

    Only an account's last payment at a merchant before its first fraud matters, so each pair becomes one row early on.
    """
    rows = labelled.filter(F.col("Account_Number").isNotNull())
    first = rows.filter("Is_Fraud").groupBy("Account_Number").agg(F.min("Timestamp").alias("_fraud"))
    named = rows.filter(F.col("Merchant_Name").isNotNull() & ~F.upper("Merchant_Name").isin("", "N/A"))
    uses = named.select("Account_Number", "Merchant_Name", "Timestamp").join(first, "Account_Number", "left")
    uses = uses.filter("_fraud IS NULL OR Timestamp < _fraud").groupBy("Merchant_Name", "Account_Number", "_fraud").agg(F.max("Timestamp").alias("_last"))
    hit = F.col("_fraud") <= F.col("_last") + F.make_interval(hours=F.lit(hours))
    return uses.groupBy("Merchant_Name").agg(F.count("*").alias("Accounts"), F.count_if(hit).alias("Hit_Accounts")).withColumn(
        "Hit_Rate", F.col("Hit_Accounts") / F.col("Accounts"))


def trace_common_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants whose customers see their first fraud soon after paying there."""
    return leak_suspects(curated(spark, tables_dir))
