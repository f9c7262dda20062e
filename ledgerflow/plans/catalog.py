"""The account pool and the layers as named catalog tables, brought up to date as raw folders land.

Every stage reads its input by table name. The raw table is stored by landing folder, the cleansed
and curated tables by month; an update writes only the months whose rows differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import RuleConfig
from ledgerflow.operators.cleanse import cleanse
from ledgerflow.plans.layers import cleanse_layer, curate, prepare_session
from ledgerflow.plans.storage import merge_landing
from ledgerflow.sources.sinks import empty_month, insert_months, write_table
from ledgerflow.sources.storage import ensure_checkpoint_dir, run_root
from ledgerflow.sources.tables import read_table

DATABASE = "ledgerflow"


def create_database(spark: SparkSession, database: str = DATABASE) -> None:
    """The database of the layers; a new one is kept in the shared folder."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{run_root(spark, 'catalog')}'")


def _digests(df: DataFrame, prefix: str) -> DataFrame:
    columns = sorted(df.columns)
    return df.groupBy("year_month").agg(F.count(F.lit(1)).alias(f"{prefix}_rows"),
                                        F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias(f"{prefix}_sum"))


def changed_months(fresh: DataFrame, table: str) -> dict[str, bool]:
    """Months whose rows differ from the stored ones, each with whether it still has rows."""
    both = _digests(fresh, "new").join(_digests(fresh.sparkSession.table(table), "old"), "year_month", "full")
    same = F.col("new_rows").eqNullSafe(F.col("old_rows")) & F.col("new_sum").eqNullSafe(F.col("old_sum"))
    return {r["year_month"]: r["kept"] for r in both.filter(~same).select("year_month", F.col("new_rows").isNotNull().alias("kept")).collect()}


def first_load(accounts: DataFrame, raw: DataFrame, database: str = DATABASE, cfg: RuleConfig = RuleConfig()) -> None:
    """Creates or replaces all four tables."""
    spark = prepare_session(raw.sparkSession)
    write_table(accounts, f"{database}.accounts")
    write_table(raw, f"{database}.raw", month_col="Load_Month")
    write_table(cleanse_layer(spark.table(f"{database}.raw"))[0], f"{database}.cleansed", month_col="year_month")
    write_table(curate(spark.table(f"{database}.cleansed"), cfg), f"{database}.curated", month_col="year_month", gathered=cfg.scope == "month")


def add_folders(raw: DataFrame, database: str = DATABASE, cfg: RuleConfig = RuleConfig()) -> dict[str, bool]:
    """Adds landed folders, each whole, and updates the layers; returns the months that changed.

    New folders are cleansed alone and merged into the months that they reach. A folder that lands again
    replaces its earlier rows, which can bring other versions back, so then all raw rows are cleansed.
    Months are labelled on their own, so a month whose cleansed rows stay the same keeps its labels.
    """
    spark = prepare_session(raw.sparkSession)
    if cfg.scope != "month":
        raise ValueError("months can be updated alone only under month scope")
    ensure_checkpoint_dir(spark)
    landed = spark.table(f"{database}.raw").select("Load_Month").distinct()
    again = not raw.select("Load_Month").distinct().join(landed, "Load_Month", "left_semi").isEmpty()
    insert_months(raw, f"{database}.raw")
    if again:
        cleansed = cleanse_layer(spark.table(f"{database}.raw"))[0].checkpoint()
        changed = changed_months(cleansed, f"{database}.cleansed")
    else:
        cleansed, months = merge_landing(spark.table(f"{database}.cleansed"), cleanse(raw)[0])
        # The table is about to be written from its own rows.
        cleansed = cleansed.checkpoint()
        having = {r[0] for r in cleansed.select("year_month").distinct().collect()}
        changed = {month: month in having for month in months}
    kept = [month for month, has_rows in changed.items() if has_rows]
    insert_months(cleansed.filter(F.col("year_month").isin(kept)), f"{database}.cleansed")
    insert_months(curate(spark.table(f"{database}.cleansed").filter(F.col("year_month").isin(kept)), cfg), f"{database}.curated")
    for month in changed.keys() - set(kept):
        for layer in ("cleansed", "curated"):
            empty_month(spark, f"{database}.{layer}", month)
    return changed


def publish_layers_to_catalog(spark: SparkSession, tables_dir: str, month: str = "2024_12") -> DataFrame:
    """Loads the folders before ``month``, then the others, and returns the curated table with home cities."""
    create_database(prepare_session(spark))
    raw = read_table(spark, tables_dir, "raw_transactions")
    first_load(read_table(spark, tables_dir, "accounts"), raw.filter(F.col("Load_Month") < month))
    add_folders(raw.filter(F.col("Load_Month") >= month))
    curated = spark.table(f"{DATABASE}.curated")
    homes = spark.table(f"{DATABASE}.accounts").select("Account_Number", "Home_City")
    labels = ["Is_Fraud", "Fraud_Type", "Need_Monitor", "Monitor_Type"]
    layer = [c for c in curated.columns if c not in (*labels, "year_month")]
    return curated.join(homes, "Account_Number", "left").select(*layer, "year_month", *labels, "Home_City")
