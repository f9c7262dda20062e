"""Base transaction rows: monthly plan, slots, times, places, merchants and amounts.

Every column is a projection of repeatable draws keyed by the row (``year_month``,
``Slot``), so the rows are made on executors in parallel, with no driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import GeneratorConfig
from ledgerflow.functions.draws import uniform, uniform_between, uniform_int
from ledgerflow.generate.dims import Dimensions, pick_foreign_country, pick_merchant

BASE_TYPES = ("Withdrawal", "Payment", "Transfer")


def plan_volume(spark: SparkSession, cfg: GeneratorConfig = GeneratorConfig(),
                scale: float = 1.0) -> DataFrame:
    """Per month: ``Base_Rows`` uniform in the configured range (times ``scale``) and
    ``Instances = floor(Base_Rows * U(rate))`` scenario instances (not rows)."""
    m = spark.range(1, 13).withColumnRenamed("id", "_m")
    ym = F.format_string("%04d_%02d", F.lit(cfg.year), F.col("_m"))
    lo, hi = int(cfg.rows_min * scale), int(cfg.rows_max * scale)
    base = uniform_int(lo, hi, cfg.seed, "plan-rows", "_m")
    rate = uniform_between(cfg.rate_min, cfg.rate_max, cfg.seed, "plan-rate", "_m")
    return m.select(ym.alias("year_month"), base.alias("Base_Rows"),
                    F.floor(base * rate).cast("long").alias("Instances"))


def months_of(cfg: GeneratorConfig = GeneratorConfig()) -> list[str]:
    return [f"{cfg.year:04d}_{m:02d}" for m in range(1, 13)]


def expand_plan(spark: SparkSession, plan: DataFrame, count_col: str, out: str) -> DataFrame:
    """One row per (month, index) with index below the month's count.

    The plan has one row per month, so its counts are read on the driver; the rows are
    one ``range`` generated in parallel partitions, never listed.
    """
    counts = sorted((r["year_month"], int(r[count_col])) for r in plan.select("year_month", count_col).collect())
    month, first, total = F.lit(""), F.lit(0), 0
    for ym, n in counts:
        month = F.when(F.col("id") >= total, ym).otherwise(month)
        first = F.when(F.col("id") >= total, total).otherwise(first)
        total += n
    return spark.range(total).select(month.alias("year_month"), (F.col("id") - first).alias(out))


def month_start(year_month: Column) -> Column:
    return F.to_date(F.concat(year_month, F.lit("_01")), "yyyy_MM_dd")


def event_time(year_month: Column, seed: int, purpose: str, keys: list[Column],
               hours: tuple[int, int] = (7, 23)) -> Column:
    """Uniform day of the month (leap-aware), hour in ``hours``, minute and second."""
    start = month_start(year_month)
    days = F.dayofmonth(F.last_day(start))
    day = uniform_int(F.lit(1), days, seed, purpose + "-day", *keys)
    hour = uniform_int(hours[0], hours[1], seed, purpose + "-hour", *keys)
    minute = uniform_int(0, 59, seed, purpose + "-min", *keys)
    second = uniform_int(0, 59, seed, purpose + "-sec", *keys)
    secs = (F.unix_date(start).cast("long") + day - 1) * 86400 + hour * 3600 + minute * 60 + second
    return F.timestamp_seconds(secs)


def assign_locations(df: DataFrame, dims: Dimensions, seed: int, keys: list[Column],
                     mix: tuple[float, float, float] = (0.7, 0.2, 0.1)) -> DataFrame:
    """Home town (UK), another home town (UK, uniform over the other 15), or abroad.

    Abroad rows take a foreign country in proportion to its draw slots and no Location.
    Needs ``Home_City``; adds ``Location``, ``Country`` and ``_abroad``.
    """
    u = uniform(seed, "loc-mix", *keys)
    d = df.join(dims.towns.select(F.col("City").alias("Home_City"), F.col("_town").alias("_home")), "Home_City", "left")
    j = uniform_int(0, dims.n_towns - 2, seed, "loc-other", *keys)
    d = d.withColumn("_town", F.when(F.col("_home").isNotNull() & (j >= F.col("_home")), j + 1).otherwise(j).cast("int"))
    d = d.join(dims.towns.withColumnRenamed("City", "_other"), "_town", "left")
    d = d.withColumn("_band", F.when(u < F.lit(mix[0]), 0).when(u < F.lit(mix[0] + mix[1]), 1).otherwise(2))
    d = pick_foreign_country(d, dims, uniform(seed, "loc-country", *keys), out="_abroad_country")
    return d.withColumns({
        "Location": F.when(F.col("_band") == 0, F.col("Home_City")).when(F.col("_band") == 1, F.col("_other")),
        "Country": F.when(F.col("_band") == 2, F.col("_abroad_country")).otherwise(F.lit("UK")),
        "_abroad": F.col("_band") == 2,
    }).drop("_home", "_town", "_other", "_band", "_abroad_country")


def base_rows(df: DataFrame, dims: Dimensions, seed: int, keys: list[Column],
              atm_amounts: tuple[float, ...] = GeneratorConfig().atm_amounts) -> DataFrame:
    """Type in equal thirds, a merchant from the pool its type and place allow, an amount.

    Needs ``_abroad``. Withdrawals take a cash machine and one of the fixed amounts;
    payments a domestic merchant at home, or a global or international one abroad, with
    an amount uniform in its range; transfers the transfer merchant, uniform in its range.
    """
    types = F.array(*[F.lit(t) for t in BASE_TYPES])
    t = F.element_at(types, uniform_int(1, 3, seed, "type", *keys).cast("int"))
    d = df.withColumn("Type", t)
    pool = (F.when(F.col("Type") == "Payment", F.when(F.col("_abroad"), F.lit("abroad_payment"))
                   .otherwise(F.lit("home_payment")))
            .when(F.col("Type") == "Withdrawal", F.lit("withdrawal")).otherwise(F.lit("transfer")))
    d = d.withColumn("_pool", pool)
    d = pick_merchant(d, dims, "_pool", uniform(seed, "merchant", *keys))
    atm = F.array(*[F.lit(float(a)) for a in atm_amounts])
    ranged = F.round(uniform_between(F.col("Min_Amount"), F.col("Max_Amount"), seed, "amount", *keys), 2)
    amount = F.when(F.col("Type") == "Withdrawal",
                    F.element_at(atm, uniform_int(1, len(atm_amounts), seed, "atm", *keys).cast("int"))
                    ).otherwise(ranged)
    return d.withColumn("Amount", amount).drop("_pool", "Min_Amount", "Max_Amount")
