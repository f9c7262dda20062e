"""Named generation queries over a folder of tables: each takes ``(spark, tables_dir)``.

The generated volume follows the given pool: the reference volume (25,000 to 30,000
base rows a month) belongs to a pool of 1,000 accounts and scales with the pool's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import GeneratorConfig, RuleConfig
from ledgerflow.generate.accounts import assign_accounts, enrich_accounts, generate_accounts, home_city_of_any
from ledgerflow.generate.dims import Dimensions, currency_for, prepare_dimensions
from ledgerflow.generate.ledger import settle
from ledgerflow.generate.render import to_raw_rows, transaction_id
from ledgerflow.generate.scenarios import SCENARIOS, expand
from ledgerflow.generate.transactions import assign_locations, base_rows, months_of
from ledgerflow.generate.year import generate_year, prepare_generation, scenario_choices
from ledgerflow.operators.cleanse import cleanse
from ledgerflow.plans.layers import curate, prepare_session
from ledgerflow.sources.tables import read_table

CFG = GeneratorConfig()
REFERENCE_POOL = 1000


def _tables(spark: SparkSession, tables_dir: str):
    prepare_session(spark)
    return (read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "merchants"),
            read_table(spark, tables_dir, "places"))


def _prepared(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Dimensions]:
    """The enriched account pool and the indexed dimensions."""
    accounts, merchants, places = _tables(spark, tables_dir)
    dims = prepare_dimensions(merchants, places, CFG.seed)
    return enrich_accounts(accounts, dims, CFG.seed), dims


def scale_of(accounts: DataFrame) -> float:
    return max(accounts.count(), 1) / REFERENCE_POOL


def enrich_account_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account pool with default weights, activity shares and a home town for every account."""
    return _prepared(spark, tables_dir)[0]


def _slots(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(n).withColumnRenamed("id", "Slot")


def assign_transaction_accounts(spark: SparkSession, tables_dir: str, n: int = 27_500) -> DataFrame:
    """An account and opening balance for each of ``n`` slots: weighted pool draws or externals."""
    pool, _ = _prepared(spark, tables_dir)
    acc = assign_accounts(_slots(spark, n), pool, CFG.seed, CFG.external_share)
    return acc.select("Slot", "Account_Number", "Balance", "Is_External")


def _based(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    pool, dims = _prepared(spark, tables_dir)
    acc = home_city_of_any(assign_accounts(_slots(spark, n), pool, CFG.seed, CFG.external_share), pool, dims, CFG.seed)
    slot = [F.col("Slot")]
    return base_rows(assign_locations(acc, dims, CFG.seed, slot, CFG.mix), dims, CFG.seed, slot, CFG.atm_amounts)


def assign_transaction_locations(spark: SparkSession, tables_dir: str, n: int = 27_500) -> DataFrame:
    """Home town, another home town or a foreign country for each slot, in the 70/20/10 mix."""
    return _based(spark, tables_dir, n).select("Slot", "Account_Number", "Location", "Country")


def assign_merchants(spark: SparkSession, tables_dir: str, n: int = 27_500) -> DataFrame:
    """A merchant for each slot from the pool its type and place allow."""
    return _based(spark, tables_dir, n).select(
        "Slot", "Merchant_Code", "Merchant_Name", "Category", "Channel", "Transaction_Mode")


def base_transactions(spark: SparkSession, tables_dir: str, n: int = 27_500) -> DataFrame:
    """Ordinary withdrawals, payments and transfers in equal thirds with amounts in range."""
    return _based(spark, tables_dir, n).select(
        "Slot", "Type", "Merchant_Name", "Amount", "Category", "Channel", "Transaction_Mode")


def currency_for_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The currency each place implies (GBP, USD, else EUR)."""
    _, _, places = _tables(spark, tables_dir)
    return places.select("Place", "Country", currency_for(F.col("Country")).alias("Currency"))


def inject_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A scenario and an account for every planned scenario instance of the year."""
    accounts, merchants, places = _tables(spark, tables_dir)
    run = prepare_generation(accounts, merchants, places, CFG, scale_of(accounts))
    return scenario_choices(run, CFG).select("year_month", "Instance", "Scenario", "Account_Number")


def scenario_instances(spark: SparkSession, tables_dir: str, scenario: str) -> DataFrame:
    """One instance of ``scenario`` per pool account and month: a fresh account-month each."""
    pool, dims = _prepared(spark, tables_dir)
    months = F.array(*[F.lit(m) for m in months_of(CFG)])
    inst = pool.withColumn("year_month", F.explode(months)).select(
        "year_month", "Account_Number", "Home_City", "Current_Balance",
        (F.col("Account_Number") * 100 + F.substring("year_month", 6, 2).cast("long")).alias("Instance"),
        F.lit(scenario).alias("Scenario"))
    return expand(inst, dims, CFG.seed)


def settle_scenario(rows: DataFrame) -> DataFrame:
    """Settles expanded rows from each account-month's ``Current_Balance``."""
    settled = settle(rows, ["Account_Number", "year_month"], ["Timestamp", "Instance", "Step"], "Current_Balance")
    return settled.withColumn("Status", F.when(F.col("_completed"), F.lit("completed")).otherwise(F.lit("declined")))


def _inject(spark: SparkSession, tables_dir: str, scenario: str) -> DataFrame:
    out = settle_scenario(scenario_instances(spark, tables_dir, scenario))
    return out.select("Instance", F.col("Step").cast("int"), "Account_Number", "Timestamp", "Type", "Amount",
                      "Status", "Merchant_Name", "Location", "Country")


def inject_decline_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decline streaks (three to five declines a minute apart), one per pool account and month, settled."""
    return _inject(spark, tables_dir, "decline_streak")


def inject_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A decline then a smaller retry two minutes later, one per pool account and month, settled."""
    return _inject(spark, tables_dir, "retry")


def inject_velocity_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four to seven small payments within minutes, one burst per pool account and month, settled."""
    return _inject(spark, tables_dir, "velocity")


def inject_high_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One large home payment per pool account and month, settled."""
    return _inject(spark, tables_dir, "high_amount")


def inject_night_spends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payment between midnight and four per pool account and month, settled."""
    return _inject(spark, tables_dir, "night_spend")


def inject_foreign_declines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One declined payment abroad per pool account and month, settled."""
    return _inject(spark, tables_dir, "foreign_decline")


def inject_foreign_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two to four foreign payments ten minutes apart per pool account and month, settled."""
    return _inject(spark, tables_dir, "foreign_burst")


def inject_travel_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A home payment then a foreign one minutes later, per pool account and month, settled."""
    return _inject(spark, tables_dir, "travel")


def generate_transaction_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A generated year of raw rows for the given pool, with scenarios and settled balances."""
    accounts, merchants, places = _tables(spark, tables_dir)
    return generate_year(accounts, merchants, places, CFG, scale_of(accounts))


def run_layers_with_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds a pool as large as the given one, generates its year, stores every layer."""
    from ledgerflow.plans.storage import run_layers
    from ledgerflow.sources.storage import run_root

    accounts, merchants, places = _tables(spark, tables_dir)
    n = max(accounts.count(), 1)
    root = run_root(spark, "generated")
    pool = generate_accounts(spark, n, CFG.seed)
    pool.write.mode("overwrite").parquet(f"{root}/accounts")
    pool = spark.read.parquet(f"{root}/accounts")
    raw = generate_year(pool, merchants, places, CFG, n / REFERENCE_POOL)
    raw.write.mode("overwrite").parquet(f"{root}/raw")
    return run_layers(spark.read.parquet(f"{root}/raw"), root)


def scenario_detection_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scenario expanded alone (fresh account-months), cleansed, curated and scored."""
    parts = []
    for i, name in enumerate(SCENARIOS):
        rows = scenario_instances(spark, tables_dir, name)
        # A separate account range per scenario keeps every series to one scenario.
        rows = rows.withColumn("Account_Number", F.col("Account_Number") + F.lit((i + 1) * 1_000_000_000))
        parts.append(rows)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    settled = settle_scenario(rows.filter(F.col("Current_Balance") >= 200))
    keyed = settled.withColumn("_key", F.col("Instance") * 8 + F.col("Step") +
                               F.lit(1 << 40) * F.floor(F.col("Account_Number") / F.lit(1_000_000_000)))
    raw = to_raw_rows(keyed, CFG.seed)
    cleansed, _ = cleanse(raw)
    labelled = curate(cleansed, RuleConfig(), skew=None)
    info = keyed.select(transaction_id(F.col("_key")).alias("Transaction_ID"), "Scenario", "Instance", "Step",
                        "_completed", "Amount", "Timestamp", "Account_Number")
    scored = info.join(labelled.select("Transaction_ID", "Fraud_Type", "Monitor_Type"), "Transaction_ID")
    return score_scenarios(scored)


def score_scenarios(scored: DataFrame) -> DataFrame:
    """Rows, expected target rows and rows carrying their target, per scenario."""
    from pyspark.sql import Window

    inst = Window.partitionBy("Scenario", "Instance", "Account_Number")
    in_time = Window.partitionBy("Scenario", "Instance", "Account_Number").orderBy("Timestamp", "Step")
    d = scored.withColumns({
        "_pos": F.row_number().over(in_time) - 1,
        "_retry_ok": F.max(F.when(F.col("Step") == 1, F.col("_completed"))).over(inst),
    })
    scn, step, amt = F.col("Scenario"), F.col("Step"), F.col("Amount")
    ft, mt = F.col("Fraud_Type"), F.col("Monitor_Type")
    expected = (F.when(scn == "decline_streak", step >= 2)
                .when(scn == "retry", F.coalesce(F.col("_retry_ok"), F.lit(False)))
                .when(scn == "velocity", F.col("_pos") >= 3)
                .when(scn == "high_amount", amt >= 2000)
                .when(scn == "night_spend", amt >= 1000)
                .when(scn == "foreign_decline", F.lit(True))
                .when(scn == "foreign_burst", step >= 1)
                .when(scn == "travel", step == 1)
                .otherwise(F.lit(False)))
    hit = (F.when(scn == "decline_streak", ft == "repeated_declines")
           .when(scn == "retry", mt == "back_to_back")
           .when(scn == "velocity", mt == "high_velocity")
           .when(scn == "high_amount", ft == "high_amount")
           .when(scn == "night_spend", mt == "night_high")
           .when(scn == "foreign_decline", (ft == "international_decline") | ((amt >= 2000) & (ft == "high_amount")))
           .when(scn == "foreign_burst", ft == "foreign_burst")
           .when(scn == "travel", (ft == "impossible_travel") & (mt == "impossible_travel"))
           .otherwise(F.lit(False)))
    return d.groupBy("Scenario").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(expected).alias("Expected_Rows"),
        F.count_if(expected & hit).alias("Hit_Rows"),
    )


def resettle_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays each account's month in time order in integer cents."""
    from ledgerflow.plans.queries import cleansed

    rows = cleansed(spark, tables_dir).filter(F.col("Account_Number").isNotNull())
    accounts = read_table(spark, tables_dir, "accounts").select("Account_Number", "Current_Balance")
    rows = rows.join(accounts, "Account_Number", "left")
    rows = rows.withColumns({
        "_start": F.coalesce(F.col("Current_Balance"), F.col("Opening_Balance"), F.lit(0.0)),
        "_kind": F.when(F.col("Type") == "Deposit", F.lit("credit")).otherwise(F.lit("fixed")),
        "_amt": F.col("Amount"),
        "_u": F.lit(None).cast("double"), "_lo": F.lit(None).cast("double"), "_hi": F.lit(None).cast("double"),
    }).select("Transaction_ID", "Account_Number", "year_month", "Timestamp", "_start", "_kind", "_amt", "_u",
              "_lo", "_hi")
    out = settle(rows, ["Account_Number", "year_month"], ["Timestamp", "Transaction_ID"], "_start", cents=True)
    return out.select("Transaction_ID", "Account_Number", "year_month", "Opening_Balance", "Closing_Balance",
                      F.when(F.col("_completed"), F.lit("COMPLETED")).otherwise(F.lit("DECLINED")).alias("Status"))

