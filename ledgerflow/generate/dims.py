"""Dimensions for generation: merchant pools, home towns and countries, indexed for equi-joins.

Every draw becomes an equi-join on ``(pool, index)`` instead of a per-row search. The
indexed tables are stored once per run and their sizes read once, so each draw adds one scan and one
join to a plan. The joins carry no broadcast hint: adaptive execution measures the
dimension at run time and broadcasts it when it is small (as the merchant and place tables
are), and keeps a shuffle join when it is not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.draws import uniform
from ledgerflow.sources.storage import run_root

# Merchants of the rapid small-payment scenario (the digital and ride pools' staples).
VELOCITY_MERCHANTS = ("Tunecloud", "Ridehop", "Appshelf")


def card_mode(seed: int) -> Column:
    """``Card`` becomes Chip or Contactless, drawn once per merchant row per run."""
    chip = uniform(seed, "card-mode", F.col("Merchant_Code")) < F.lit(0.5)
    return F.when(F.col("Transaction_Mode") == F.lit("Card"),
                  F.when(chip, F.lit("Chip")).otherwise(F.lit("Contactless"))).otherwise(F.col("Transaction_Mode"))


def merchant_pools(merchants: DataFrame, seed: int) -> DataFrame:
    """One row per (pool key, merchant) with a dense ``_idx``.

    ``abroad_payment`` is global and international together, one row per name, the
    international row winning a clash.
    """
    pool = F.col("Pool")
    by_name = Window.partitionBy("Merchant_Name").orderBy(
        F.when(pool == "international", 0).when(pool == "global", 1).otherwise(2), "Merchant_Code")
    is_global = pool == "global"
    member = {
        "home_payment": pool == "domestic",
        "abroad_payment": pool.isin("global", "international") & (F.col("_rank") == 1),
        "withdrawal": pool == "atm",
        "transfer": pool == "transfer",
        "domestic": pool == "domestic",
        "international": pool == "international",
        "global": is_global,
        "global_high": is_global & (F.col("Max_Amount") >= 500),
        "velocity": is_global & F.col("Merchant_Name").isin(*VELOCITY_MERCHANTS),
    }
    keys = F.array_compact(F.array(*[F.when(test, F.lit(key)) for key, test in member.items()]))
    rows = (merchants.withColumns({"Transaction_Mode": card_mode(seed), "_rank": F.row_number().over(by_name)})
            .withColumn("_pool", F.explode(keys)).drop("_rank"))
    return rows.withColumn("_idx", F.row_number().over(Window.partitionBy("_pool").orderBy("Merchant_Code")) - 1)


@dataclass(frozen=True)
class Dimensions:
    """Stored merchants (``_pool``, ``_idx``), home towns (``City``, ``_town``) and foreign countries (``_country``,
    ``_slot``, one row per draw slot), with the number of merchants in each pool, of towns and of slots."""

    merchants: DataFrame
    pool_sizes: dict[str, int]
    towns: DataFrame
    n_towns: int
    countries: DataFrame
    n_slots: int


def prepare_dimensions(merchants: DataFrame, places: DataFrame, seed: int) -> Dimensions:
    """Indexes the merchants and places and stores them in a new folder of this run."""
    spark = merchants.sparkSession
    root = run_root(spark, "dimensions")
    towns = places.filter(F.col("Kind") == "home_city").select(
        F.col("Place").alias("City"), (F.row_number().over(Window.orderBy("Place")) - 1).alias("_town"))
    slots = places.filter(F.col("Kind") == "foreign_country").select(
        F.col("Country").alias("_country"), F.explode(F.sequence(F.lit(1), F.col("Draw_Slots"))).alias("_k"))
    slots = slots.select("_country", (F.row_number().over(Window.orderBy("_country", "_k")) - 1).alias("_slot"))
    stored = {}
    for name, df in (("merchants", merchant_pools(merchants, seed)), ("towns", towns), ("countries", slots)):
        df.coalesce(1).write.parquet(f"{root}/{name}")
        stored[name] = spark.read.schema(df.schema).parquet(f"{root}/{name}")
    sizes = {r["_pool"]: r["count"] for r in stored["merchants"].groupBy("_pool").count().collect()}
    return Dimensions(stored["merchants"], sizes, stored["towns"], stored["towns"].count(), stored["countries"], stored["countries"].count())


def pick_merchant(df: DataFrame, dims: Dimensions, pool_col: str, u: Column) -> DataFrame:
    """Joins a uniformly drawn merchant of the row's pool (``pool_col``) onto each row."""
    size = F.create_map(*[F.lit(x) for pair in dims.pool_sizes.items() for x in pair])[F.col(pool_col)] if dims.pool_sizes else F.lit(0)
    picked = dims.merchants.withColumnRenamed("_pool", pool_col).drop("Pool")
    return df.withColumn("_idx", F.floor(u * size).cast("int")).join(picked, [pool_col, "_idx"], "left").drop("_idx")


def pick_foreign_country(df: DataFrame, dims: Dimensions, u: Column, out: str = "Country") -> DataFrame:
    """A foreign country drawn in proportion to its draw slots."""
    d = df.withColumn("_slot", F.floor(u * F.lit(dims.n_slots)).cast("int"))
    return d.join(dims.countries.withColumnRenamed("_country", out), "_slot", "left").drop("_slot")


def currency_for(country: Column) -> Column:
    """UK gives GBP, USA gives USD, every other country EUR (euro area or not)."""
    c = F.upper(F.trim(country))
    return F.when(c == "UK", F.lit("GBP")).when(c == "USA", F.lit("USD")).otherwise(F.lit("EUR"))
