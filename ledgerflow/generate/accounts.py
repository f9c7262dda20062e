"""The account pool: generation, enrichment and weighted assignment to transaction slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.draws import uniform, uniform_between, uniform_int
from ledgerflow.functions.scalars import with_totals
from ledgerflow.generate.dims import Dimensions

ACCOUNT_SPAN = 90_000_000
ACCOUNT_BASE = 10_000_000
# A multiplier coprime to the span makes id -> number a bijection (no repeats).
ACCOUNT_STEP = 48_271


def generate_accounts(spark: SparkSession, n: int = 1000, seed: int = 7) -> DataFrame:
    """``n`` unique 8-digit accounts; balance U(200, 5000) to cents; 20% heavy users.

    Heavy users draw a weight in U(5, 10), the rest U(1, 3). Each value is a hash of the
    seed and the row id, so the table does not depend on partitioning.
    """
    if n > ACCOUNT_SPAN:
        raise ValueError("at most 90,000,000 accounts fit in 8 digits")
    ids = spark.range(n)
    offset = uniform_int(0, ACCOUNT_SPAN - 1, seed, "acct-offset", F.lit(0))
    number = F.lit(ACCOUNT_BASE) + F.pmod(F.col("id") * F.lit(ACCOUNT_STEP) + offset, F.lit(ACCOUNT_SPAN))
    heavy = uniform(seed, "acct-heavy", "id") < F.lit(0.2)
    weight = F.when(heavy, uniform_between(5.0, 10.0, seed, "acct-w", "id")).otherwise(
        uniform_between(1.0, 3.0, seed, "acct-w", "id"))
    return ids.select(
        number.cast("long").alias("Account_Number"),
        F.round(uniform_between(200.0, 5000.0, seed, "acct-bal", "id"), 2).alias("Current_Balance"),
        weight.alias("Usage_Weight"),
    )


def enrich_accounts(accounts: DataFrame, dims: Dimensions, seed: int = 7) -> DataFrame:
    """Weight 1.0 where missing, the share of all weight, and a home town for every account.

    A given town is trimmed and title-cased; a missing or blank one is drawn from the
    home towns by hashing the account number, so it is the same on every run.
    """
    cols = accounts.columns
    a = accounts
    if "Usage_Weight" not in cols:
        a = a.withColumn("Usage_Weight", F.lit(1.0))
    if "Home_City" not in cols:
        a = a.withColumn("Home_City", F.lit(None).cast("string"))
    a = a.withColumn("Usage_Weight", F.coalesce(F.col("Usage_Weight"), F.lit(1.0)))
    total = a.agg(F.sum("Usage_Weight").alias("_total"))
    given = F.nullif(F.initcap(F.trim(F.col("Home_City"))), F.lit(""))
    a = _drawn_town(with_totals(a, total), dims, seed)
    return a.select(
        "Account_Number", "Current_Balance", "Usage_Weight",
        (F.col("Usage_Weight") / F.col("_total")).alias("Share"),
        F.coalesce(given, F.col("_drawn")).alias("Home_City"),
    )


def _drawn_town(df: DataFrame, dims: Dimensions, seed: int) -> DataFrame:
    """Adds ``_drawn``, the home town that hashing the account number picks."""
    drawn = F.floor(uniform(seed, "home-city", F.col("Account_Number")) * F.lit(dims.n_towns)).cast("int")
    return df.withColumn("_town", drawn).join(dims.towns.withColumnRenamed("City", "_drawn"), "_town", "left").drop("_town")


def home_city_of_any(df: DataFrame, pool: DataFrame, dims: Dimensions, seed: int = 7) -> DataFrame:
    """Home town of each row's account: the pool's town, else one drawn from the account."""
    d = df.join(pool.select("Account_Number", F.col("Home_City").alias("_pool_city")), "Account_Number", "left")
    return _drawn_town(d, dims, seed).withColumn("Home_City", F.coalesce("_pool_city", "_drawn")).drop("_pool_city", "_drawn")


def weight_intervals(pool: DataFrame, block_width: int = 1_000_000) -> DataFrame:
    """Each account's half-open interval ``[_lo, _hi)`` of the cumulative integer weight.

    Weights are scaled to integer micro-units so the intervals tile ``[0, total)``
    exactly. Running sums are taken per block of account numbers (contiguous in account
    order) and shifted by the totals of earlier blocks, so no window spans the table.
    """
    w = pool.withColumn("_w", F.greatest(F.round(F.col("Usage_Weight") * 1e6), F.lit(1.0)).cast("long"))
    w = w.withColumn("_blk", F.floor(F.col("Account_Number") / F.lit(block_width)).cast("long"))
    in_block = Window.partitionBy("_blk").orderBy("Account_Number").rowsBetween(Window.unboundedPreceding, 0)
    w = w.withColumn("_cum", F.sum("_w").over(in_block))
    blocks = w.groupBy("_blk").agg(F.sum("_w").alias("_bt"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of account numbers: at most 90 rows.
    offsets = blocks.select("_blk", F.coalesce(F.sum("_bt").over(before), F.lit(0)).cast("long").alias("_off"))
    w = w.join(F.broadcast(offsets), "_blk")
    return w.withColumn("_hi", F.col("_off") + F.col("_cum")).withColumn("_lo", F.col("_hi") - F.col("_w")).drop(
        "_blk", "_cum", "_off")


def weighted_pick(slots: DataFrame, pool: DataFrame, u: Column, buckets_per_account: int = 1) -> DataFrame:
    """Joins an account drawn with probability proportional to ``Usage_Weight`` to each slot.

    A range join made an equi-join: the weight line is cut into buckets, each account
    is listed under the buckets its interval touches, and a slot joins its target's
    bucket and keeps the one interval containing the target.
    """
    iv = weight_intervals(pool)
    stats = iv.agg(F.max("_hi").alias("_total"), F.count(F.lit(1)).alias("_na"))
    stats = stats.withColumn("_width", F.greatest(
        F.ceil(F.col("_total") / (F.col("_na") * F.lit(buckets_per_account))), F.lit(1)).cast("long"))
    iv = with_totals(iv, stats.select("_width")).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / F.col("_width")),
                                        F.floor((F.col("_hi") - 1) / F.col("_width")))))
    s = with_totals(slots, stats).withColumn(
        "_target", F.least(F.floor(u * F.col("_total")).cast("long"), F.col("_total") - 1))
    s = s.withColumn("_bucket", F.floor(F.col("_target") / F.col("_width")))
    picked = s.join(iv.select("_bucket", "_lo", "_hi", F.col("Account_Number").alias("_acct"),
                              F.col("Current_Balance").alias("_bal")), "_bucket")
    picked = picked.filter((F.col("_lo") <= F.col("_target")) & (F.col("_target") < F.col("_hi")))
    return picked.drop("_bucket", "_lo", "_hi", "_target", "_total", "_na", "_width")


def assign_accounts(slots: DataFrame, pool: DataFrame, seed: int = 7, external: float = 0.4,
                    key: tuple[str, ...] = ("Slot",)) -> DataFrame:
    """Account, opening balance and ``Is_External`` for each slot.

    With probability ``1 - external`` a pool account drawn by weight, with replacement;
    otherwise an external number in 90,000,000..99,999,999 with a balance U(0, 5000),
    unless that number is in the pool, whose balance then wins.
    """
    keys = [F.col(k) for k in key]
    ext = uniform(seed, "ext", *keys) < F.lit(external)
    s = slots.withColumn("_ext", ext)
    internal = weighted_pick(s.filter(~F.col("_ext")), pool, uniform(seed, "acct-pick", *keys))
    internal = internal.withColumns({"Account_Number": F.col("_acct"), "Balance": F.col("_bal"),
                                     "Is_External": F.lit(False)}).drop("_acct", "_bal")
    outside = s.filter(F.col("_ext")).withColumns({
        "Account_Number": uniform_int(90_000_000, 99_999_999, seed, "ext-acct", *keys),
        "_ext_bal": uniform_between(0.0, 5000.0, seed, "ext-bal", *keys),
    })
    outside = outside.join(pool.select("Account_Number", F.col("Current_Balance").alias("_pool_bal")),
                           "Account_Number", "left")
    outside = outside.withColumns({
        "Balance": F.coalesce(F.col("_pool_bal"), F.col("_ext_bal")),
        "Is_External": F.col("_pool_bal").isNull(),
    }).drop("_pool_bal", "_ext_bal")
    return internal.unionByName(outside).drop("_ext")
