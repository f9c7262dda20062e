"""Named queries over a folder of tables: each takes ``(spark, tables_dir)``.

They read the stored tables (``raw_transactions``, ``accounts``, ``merchants``,
``places``) from ``tables_dir`` and return a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.config import MISSING, RuleConfig
from ledgerflow.functions.scalars import with_totals
from ledgerflow.operators import reports
from ledgerflow.operators.cleanse import PARSED, prepare_for_rules, rows_with_copies, split_valid_time, with_event_time
from ledgerflow.operators.rules import (
    back_to_back,
    foreign,
    foreign_burst,
    high_amount,
    high_velocity,
    impossible_travel,
    international_decline,
    night_high,
    repeated_declines,
)
from ledgerflow.plans.layers import (
    cleanse_layer,
    curate,
    features_for_rules,
    hot_series_from_raw,
    label,
    prepare_session,
)
from ledgerflow.schemas import CLEANSED_COLUMNS, RAW_BASE_COLUMNS, RAW_COLUMNS
from ledgerflow.sources.tables import read_table


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table with its declared schema, in a UTC session."""
    prepare_session(spark)
    return read_table(spark, tables_dir, "raw_transactions")


def cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleansed layer as a lazy plan (nothing stored)."""
    return cleanse_layer(raw(spark, tables_dir))[0]


def _hot(spark: SparkSession, tables_dir: str, cfg: RuleConfig) -> DataFrame:
    return hot_series_from_raw(raw(spark, tables_dir), cfg)


def curated(spark: SparkSession, tables_dir: str, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """The curated layer as a lazy plan, heavy series counted on the raw table."""
    return curate(cleansed(spark, tables_dir), cfg, hot=_hot(spark, tables_dir, cfg))


# --- layers -------------------------------------------------------------------------


def quarantine_bad_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose event time cannot be read, written to a quarantine table and read back."""
    from ledgerflow.sources.storage import run_root

    root = run_root(spark, "quarantine")
    cleanse_layer(raw(spark, tables_dir))[1].write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def curate_continuous_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated labels with windows and neighbours running across month ends."""
    return curated(spark, tables_dir, RuleConfig(scope="continuous"))


# --- rule alerts: one row per firing, whatever the label precedence -------------------

def _featured(spark: SparkSession, tables_dir: str, cfg: RuleConfig = RuleConfig(), **kw) -> DataFrame:
    return features_for_rules(cleansed(spark, tables_dir), cfg, hot=_hot(spark, tables_dir, cfg), **kw)


def repeated_decline_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that are the third or later decline on their account within ten minutes."""
    cfg = RuleConfig()
    return _featured(spark, tables_dir, cfg).filter(repeated_declines(cfg)).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Decline_Count_10min")


def foreign_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign rows with another foreign row on the account in the 45 minutes up to them."""
    cfg = RuleConfig()
    return _featured(spark, tables_dir, cfg).filter(foreign_burst(cfg)).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Country", "Foreign_Count_45min")


def high_amount_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of 2,000 or more, in any currency and status."""
    cfg = RuleConfig()
    # A row-local rule: no window, so no shuffle beyond cleansing's de-duplication.
    return cleansed(spark, tables_dir).filter(high_amount(cfg)).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Amount", "Currency")


def international_decline_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declined rows abroad (``N/A`` counts as abroad)."""
    cfg = RuleConfig()
    return prepare_for_rules(cleansed(spark, tables_dir)).filter(international_decline(cfg)).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Country")


def impossible_travel_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign rows at most 30 minutes after a home row on the same account."""
    cfg = RuleConfig()
    return _featured(spark, tables_dir, cfg).filter(impossible_travel(cfg)).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Prev_Country", "Country",
        F.col("Prev_Delta_Min").alias("Gap_Min"))


def back_to_back_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A decline directly followed by a completion within ten minutes; both rows, each with its pair."""
    cfg = RuleConfig()
    f = _featured(spark, tables_dir, cfg, carry=("Transaction_ID",))
    pair = F.when(F.col("_status") == F.lit("DECLINED"), F.col("Next_Transaction_ID")).otherwise(
        F.col("Prev_Transaction_ID"))
    return f.filter(back_to_back(cfg)).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Status", pair.alias("Pair_ID"))


def night_high_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of 1,000 or more between midnight and 05:59:59 UTC."""
    cfg = RuleConfig()
    return cleansed(spark, tables_dir).filter(night_high(cfg)).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Amount")


def high_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-deposit rows that are the fourth to seventh on the account within five minutes."""
    cfg = RuleConfig()
    return _featured(spark, tables_dir, cfg).filter(high_velocity(cfg)).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Type", "Txn_Count_5min")


def high_velocity_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-velocity alerts with no upper bound on the five-minute count."""
    cfg = RuleConfig(velocity_high=None)
    return _featured(spark, tables_dir, cfg).filter(high_velocity(cfg)).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Type", "Txn_Count_5min")


def velocity_cap_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-deposit rows with eight or more rows in five minutes (above the capped band)."""
    cfg = RuleConfig()
    over = (F.col("Txn_Count_5min") > F.lit(cfg.velocity_high)) & (F.col("_type") != F.lit("Deposit"))
    return _featured(spark, tables_dir, cfg).filter(over).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Txn_Count_5min")


def foreign_activity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign rows that are not fraud, with the monitoring type they carry."""
    cfg = RuleConfig()
    labelled = label(_featured(spark, tables_dir, cfg), cfg)
    return labelled.filter(foreign(cfg) & ~F.col("Is_Fraud")).select(
        "Transaction_ID", "Account_Number", "Timestamp", "Country", "Monitor_Type")


def fraud_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud flag and type of every cleansed row."""
    return curated(spark, tables_dir).select("Transaction_ID", "Is_Fraud", "Fraud_Type")


def monitor_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring flag and type of every cleansed row."""
    return curated(spark, tables_dir).select("Transaction_ID", "Need_Monitor", "Monitor_Type")


def rolling_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing decline, foreign and all-row counts of every row in its account-month."""
    return _featured(spark, tables_dir).select(
        "Transaction_ID", "Account_Number", "year_month",
        "Decline_Count_10min", "Foreign_Count_45min", "Txn_Count_5min")


def transaction_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous and next row context and gaps of every row in its account-month."""
    return _featured(spark, tables_dir).select(
        "Transaction_ID", "Account_Number", "year_month",
        "Prev_Timestamp", "Prev_Status", "Prev_Country",
        "Next_Timestamp", "Next_Status", "Next_Country",
        "Prev_Delta_Min", "Next_Delta_Min")


# --- label reports --------------------------------------------------------------------

def month_edges(after_start_s: int, before_end_s: int) -> Column:
    """Rows less than ``after_start_s`` after their month's start or at most
    ``before_end_s`` before its end."""
    sec = F.unix_seconds(F.col("Timestamp"))
    start = F.trunc(F.col("Timestamp"), "month")
    ms = F.unix_date(start).cast("long") * 86400
    me = F.unix_date(F.add_months(start, 1)).cast("long") * 86400
    return ((sec - ms) < F.lit(after_start_s)) | ((me - sec) <= F.lit(before_end_s))


def relabel_diff(cleansed_rows: DataFrame, hot_month: DataFrame | None = None,
                 hot_continuous: DataFrame | None = None) -> DataFrame:
    """Rows whose labels differ between month scope and continuous scope.

    Only a row whose windows or next neighbour reach over a month boundary can differ,
    and its labels under either scope read only rows within the lookback plus lookahead
    of that boundary. Both scopes are therefore labelled on that thin band of rows (a
    fraction of a percent of a year), not on the whole table.
    """
    cfg, cont_cfg = RuleConfig(), RuleConfig(scope="continuous")
    margin = cfg.lookback_s + cfg.lookahead_s
    band = cleansed_rows.filter(month_edges(margin, margin))
    target = month_edges(cfg.lookback_s, cfg.lookahead_s)
    month = curate(band, cfg, hot=hot_month).filter(target).select(
        "Transaction_ID", F.col("Fraud_Type").alias("Month_Fraud_Type"),
        F.col("Monitor_Type").alias("Month_Monitor_Type"))
    cont = curate(band, cont_cfg, hot=hot_continuous).filter(target).select(
        "Transaction_ID", F.col("Fraud_Type").alias("Continuous_Fraud_Type"),
        F.col("Monitor_Type").alias("Continuous_Monitor_Type"))
    changed = (F.col("Month_Fraud_Type") != F.col("Continuous_Fraud_Type")) | (
        F.col("Month_Monitor_Type") != F.col("Continuous_Monitor_Type"))
    return month.join(cont, "Transaction_ID").filter(changed).select(
        "Transaction_ID", "Month_Fraud_Type", "Continuous_Fraud_Type",
        "Month_Monitor_Type", "Continuous_Monitor_Type")


def scope_relabel_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose labels differ between month scope and continuous scope (see ``relabel_diff``)."""
    return relabel_diff(cleansed(spark, tables_dir), _hot(spark, tables_dir, RuleConfig()),
                        _hot(spark, tables_dir, RuleConfig(scope="continuous")))


def fraud_type_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud-labelled rows per month and type."""
    return (curated(spark, tables_dir).filter(F.col("Fraud_Type") != F.lit(""))
            .groupBy("year_month", "Fraud_Type").agg(F.count(F.lit(1)).alias("Rows")))


def monitor_type_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitored rows per month and type."""
    return (curated(spark, tables_dir).filter(F.col("Monitor_Type") != F.lit(""))
            .groupBy("year_month", "Monitor_Type").agg(F.count(F.lit(1)).alias("Rows")))


def _declined():
    return F.col("Status") == F.lit("DECLINED")


def account_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: rows, declines, foreign, fraud and monitored rows, completed spend, first and last time."""
    c = curated(spark, tables_dir)
    foreign_row = (F.col("Country") != F.lit("UK")) & (F.col("Country") != F.lit(""))
    return c.groupBy("Account_Number").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(_declined()).alias("Declined_Rows"),
        F.count_if(foreign_row).alias("Foreign_Rows"),
        F.count_if(F.col("Is_Fraud")).alias("Fraud_Rows"),
        F.count_if(F.col("Need_Monitor")).alias("Monitor_Rows"),
        F.sum(F.when(F.col("Status") == F.lit("COMPLETED"), F.col("Amount"))).alias("Completed_Amount"),
        F.min("Timestamp").alias("First_Timestamp"),
        F.max("Timestamp").alias("Last_Timestamp"),
    )


def top_fraud_accounts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most fraud-labelled rows, ranked (ties by account number)."""
    c = curated(spark, tables_dir).filter(F.col("Account_Number").isNotNull())
    per = c.groupBy("Account_Number").agg(
        F.count_if(F.col("Is_Fraud")).alias("Fraud_Rows"), F.count(F.lit(1)).alias("Rows"))
    # Top-k: each partition keeps its best k before one small merge.
    top = per.filter(F.col("Fraud_Rows") > 0).orderBy(F.desc("Fraud_Rows"), F.asc("Account_Number")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("Fraud_Rows"), F.asc("Account_Number")))
    return top.select(rank.cast("int").alias("Rank"), "Account_Number", "Fraud_Rows", "Rows")


def merchant_fraud_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud share of the rows of each cleansed merchant name."""
    return curated(spark, tables_dir).groupBy("Merchant_Name").agg(
        F.count(F.lit(1)).alias("Rows"), F.count_if(F.col("Is_Fraud")).alias("Fraud_Rows")
    ).withColumn("Fraud_Rate", F.col("Fraud_Rows") / F.col("Rows"))


def country_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, declines, fraud, monitoring and distinct accounts per cleansed country."""
    return curated(spark, tables_dir).groupBy("Country").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(_declined()).alias("Declined_Rows"),
        F.count_if(F.col("Is_Fraud")).alias("Fraud_Rows"),
        F.count_if(F.col("Need_Monitor")).alias("Monitor_Rows"),
        F.count_distinct("Account_Number").alias("Accounts"),
    )


def label_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the laws the curated labels must keep, one row per law (all 0 when correct)."""
    base = cleansed(spark, tables_dir)
    c = curate(base, hot=_hot(spark, tables_dir, RuleConfig()))
    fraud_names = [F.lit(x) for x in ("", "repeated_declines", "foreign_burst", "high_amount",
                                      "international_decline", "impossible_travel")]
    monitor_names = [F.lit(x) for x in ("", "back_to_back", "night_high", "high_velocity",
                                        "impossible_travel", "foreign_activity")]
    uncovered = ((F.col("Country") != F.lit("UK")) & (F.col("Country") != F.lit(""))
                 & ~F.col("Is_Fraud") & ~F.col("Need_Monitor"))
    row_laws = c.agg(
        F.count_if(F.col("Is_Fraud") != (F.col("Fraud_Type") != F.lit(""))).alias("fraud_flag"),
        F.count_if(F.col("Need_Monitor") != (F.col("Monitor_Type") != F.lit(""))).alias("monitor_flag"),
        F.count_if(~F.col("Fraud_Type").isin(*fraud_names)).alias("fraud_type_domain"),
        F.count_if(~F.col("Monitor_Type").isin(*monitor_names)).alias("monitor_type_domain"),
        F.count_if(uncovered).alias("foreign_covered"),
        F.count(F.lit(1)).alias("_curated"),
    )
    dup_ids = c.groupBy("Transaction_ID").count().agg(F.count_if(F.col("count") > 1).alias("unique_ids"))
    kept = base.agg(F.count(F.lit(1)).alias("_cleansed"))
    laws = with_totals(with_totals(row_laws, dup_ids), kept).withColumn(
        "rows_kept", F.abs(F.col("_cleansed") - F.col("_curated")))
    names = ["fraud_flag", "monitor_flag", "fraud_type_domain", "monitor_type_domain",
             "foreign_covered", "rows_kept", "unique_ids"]
    stacked = F.expr("stack({n}, {args}) as (Check, Violations)".format(
        n=len(names), args=", ".join(f"'{x}', cast({x} as bigint)" for x in names)))
    return laws.select(stacked)


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts from raw through quarantine and de-duplication to the cleansed and curated layers."""
    r = raw(spark, tables_dir)
    cl, quarantine = cleanse_layer(r)
    cu = curate(cl, hot=hot_series_from_raw(r))
    counts = r.agg(F.count(F.lit(1)).alias("Raw_Rows"))
    for part, name in ((quarantine, "Quarantined_Rows"), (cl, "Cleansed_Rows"), (cu, "Curated_Rows")):
        counts = with_totals(counts, part.agg(F.count(F.lit(1)).alias(name)))
    return counts.select(
        "Raw_Rows", "Quarantined_Rows",
        (F.col("Raw_Rows") - F.col("Quarantined_Rows") - F.col("Cleansed_Rows")).alias("Duplicates_Removed"),
        "Cleansed_Rows", "Curated_Rows")


def daily_alert_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: transactions, fraud-labelled and monitored ones (an alert queue's load)."""
    return curated(spark, tables_dir).groupBy("Date").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(F.col("Is_Fraud")).alias("Fraud_Rows"),
        F.count_if(F.col("Need_Monitor")).alias("Monitor_Rows"),
        F.count_if(F.col("Is_Fraud") | F.col("Need_Monitor")).alias("Alert_Rows"),
    )


# --- cleansed-layer reports ------------------------------------------------------------

def merchant_decline_rates_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and month: transactions, declines and the decline rate (failing terminals)."""
    return cleansed(spark, tables_dir).groupBy("Merchant_Name", "year_month").agg(
        F.count(F.lit(1)).alias("Rows"), F.count_if(_declined()).alias("Declined_Rows")
    ).withColumn("Decline_Rate", F.col("Declined_Rows") / F.col("Rows"))



def distinct_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months present in the cleansed layer."""
    return reports.distinct_months(cleansed(spark, tables_dir))


def monthly_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows per month."""
    return reports.monthly_counts(cleansed(spark, tables_dir))


def hourly_decline_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, declines and decline rate per UTC hour of day."""
    return cleansed(spark, tables_dir).groupBy(F.hour("Timestamp").cast("int").alias("Hour")).agg(
        F.count(F.lit(1)).alias("Rows"), F.count_if(_declined()).alias("Declined_Rows")
    ).withColumn("Decline_Rate", F.col("Declined_Rows") / F.col("Rows"))


def approx_accounts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active accounts per month (HyperLogLog, 1% error)."""
    return cleansed(spark, tables_dir).groupBy("year_month").agg(
        F.approx_count_distinct("Account_Number", rsd=0.01).cast("double").alias("Accounts_Estimate"))


def amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per category, with exact counts."""
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], 10_000)
    agg = cleansed(spark, tables_dir).filter(F.col("Amount").isNotNull()).groupBy("Category").agg(
        F.count(F.lit(1)).alias("Rows"), q.alias("_q"))
    return agg.select("Category", "Rows", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"),
                      F.col("_q")[2].alias("P99"))


def heavy_accounts(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts with at least ``share`` of all rows; counts are exact (a combined group-by)."""
    c = cleansed(spark, tables_dir).filter(F.col("Account_Number").isNotNull())
    per = c.groupBy("Account_Number").agg(F.count(F.lit(1)).cast("double").alias("Rows_Estimate"))
    total = c.agg(F.count(F.lit(1)).cast("double").alias("_n"))
    return with_totals(per, total).filter(F.col("Rows_Estimate") >= F.lit(share) * F.col("_n")).select(
        "Account_Number", "Rows_Estimate", (F.col("Rows_Estimate") / F.col("_n")).alias("Share"))


def month_rows_in_time_order(spark: SparkSession, tables_dir: str, year_month: str = "2024_06") -> DataFrame:
    """One month's cleansed rows numbered 1..n in time order, without a single-task window."""
    month = cleansed(spark, tables_dir).filter(F.col("year_month") == F.lit(year_month))
    numbered = reports.number_in_order(month, ["Timestamp", "Transaction_ID"])
    return numbered.select("Row_Number", *CLEANSED_COLUMNS)


def preview_first_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the smallest numbers (a repeatable top-n, not a scan)."""
    prepare_session(spark)
    return reports.preview(read_table(spark, tables_dir, "accounts"), n, ["Account_Number"])


def account_month_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account-month: first opening, last closing, completed debits and deposits."""
    c = cleansed(spark, tables_dir).filter(F.col("Account_Number").isNotNull())
    row = F.struct("Timestamp", "Transaction_ID", "Opening_Balance", "Closing_Balance")
    done = F.col("Status") == F.lit("COMPLETED")
    deposit = F.col("Type") == F.lit("Deposit")
    agg = c.groupBy("Account_Number", "year_month").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.min(row).alias("_first"),
        F.max(row).alias("_last"),
        F.sum(F.when(done & ~deposit, F.col("Amount"))).alias("Debits"),
        F.sum(F.when(done & deposit, F.col("Amount"))).alias("Deposits"),
    )
    return agg.select(
        "Account_Number", "year_month", "Rows",
        F.col("_first.Opening_Balance").alias("First_Opening"),
        F.col("_last.Closing_Balance").alias("Last_Closing"),
        F.coalesce("Debits", F.lit(0.0)).alias("Debits"),
        F.coalesce("Deposits", F.lit(0.0)).alias("Deposits"),
    )


# --- raw-layer reports -------------------------------------------------------------------

def raw_counts_by_load_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and distinct trimmed IDs per landing folder."""
    return raw(spark, tables_dir).groupBy("Load_Month").agg(
        F.count(F.lit(1)).alias("Rows"), F.count_distinct(F.trim("Transaction_ID")).alias("Distinct_IDs"))


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs that arrive more than once, with copies, distinct versions and arrival span."""
    r = raw(spark, tables_dir)
    tid = F.coalesce(F.nullif(F.trim("Transaction_ID"), F.lit("")), F.lit(MISSING))
    others = [c for c in RAW_BASE_COLUMNS if c != "Transaction_ID"]
    # Rows that are alone with their ID stay where they are.
    shared = rows_with_copies(r, F.xxhash64(tid))
    # Two combined group-bys instead of a distinct count: versions, then IDs.
    versions = shared.groupBy(tid.alias("Transaction_ID"), *others).agg(
        F.count(F.lit(1)).alias("_c"), F.min("Ingested_At").alias("_f"), F.max("Ingested_At").alias("_l"))
    per = versions.groupBy("Transaction_ID").agg(
        F.sum("_c").alias("Copies"), F.count(F.lit(1)).alias("Versions"),
        F.min("_f").alias("First_Ingested_At"), F.max("_l").alias("Last_Ingested_At"))
    return per.filter(F.col("Copies") >= 2)


def data_quality_by_load_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing folder, counts of each kind of bad value cleansing must handle."""
    r = raw(spark, tables_dir)
    country = F.upper(F.trim("Country"))
    _, other_category = reports.category_upper_outside_vocabulary()
    flags = {
        "Bad_Timestamp": F.col(PARSED).isNull(),
        "Null_ID": F.coalesce(F.trim("Transaction_ID"), F.lit("")) == F.lit(""),
        "Null_Account": F.col("Account_Number").isNull(),
        "Null_Amount": F.col("Amount").isNull(),
        "Unknown_Country": F.coalesce(country, F.lit("")).isin("", MISSING),
        "Other_Category": other_category,
    }
    counts = with_event_time(r).groupBy("Load_Month").agg(
        F.count(F.lit(1)).alias("Rows"), *[F.count_if(v).alias(k) for k, v in flags.items()], F.lit(0).cast("long").alias("Repeated_Rows"))
    # Only rows that may have a copy are compared whole.
    copies = (rows_with_copies(r, F.xxhash64(*RAW_COLUMNS)).groupBy(*RAW_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("_more"))
              .groupBy("Load_Month").agg(*[F.lit(0).cast("long").alias(c) for c in ["Rows", *flags]], F.sum("_more").alias("Repeated_Rows")))
    return counts.unionByName(copies).groupBy("Load_Month").agg(*[F.sum(c).alias(c) for c in ["Rows", *flags, "Repeated_Rows"]])


def unmapped_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category values outside the vocabulary (they cleanse to ``Other``)."""
    up, outside = reports.category_upper_outside_vocabulary()
    return raw(spark, tables_dir).filter(outside).groupBy(up.alias("Category_Upper")).agg(
        F.count(F.lit(1)).alias("Rows"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows landed in a folder of another month than their event time, with the largest lag."""
    valid, _ = split_valid_time(raw(spark, tables_dir))
    ev = F.date_format(F.col(PARSED), "yyyy_MM")
    lag = F.floor((F.unix_micros("Ingested_At") - F.unix_micros(F.col(PARSED))) / F.lit(1_000_000))
    return valid.withColumn("Event_Month", ev).filter(F.col("Event_Month") != F.col("Load_Month")).groupBy(
        "Load_Month", "Event_Month").agg(F.count(F.lit(1)).alias("Rows"),
                                         F.max(lag).cast("long").alias("Max_Lag_Seconds"))


def balance_arithmetic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose balances disagree with their amount and status, one row per failed check."""
    r = raw(spark, tables_dir).filter(
        F.col("Opening_Balance").isNotNull() & F.col("Amount").isNotNull() & F.col("Closing_Balance").isNotNull())
    st, ty = F.lower(F.trim("Status")), F.lower(F.trim("Type"))
    o, a, c = F.col("Opening_Balance"), F.col("Amount"), F.col("Closing_Balance")
    tol = F.lit(0.005)
    checks = [
        ("declined_changed", (st == "declined") & (F.abs(c - o) > tol)),
        ("debit_mismatch", (st == "completed") & (ty != "deposit") & (F.abs(o - a - c) > tol)),
        ("credit_mismatch", (st == "completed") & (ty == "deposit") & (F.abs(o + a - c) > tol)),
        ("negative_closing", c < F.lit(0.0)),
    ]
    failed = F.filter(F.array(*[F.when(p, F.lit(n)) for n, p in checks]), lambda x: x.isNotNull())
    return r.select("Transaction_ID", "Load_Month", "Ingested_At", F.explode(failed).alias("Check"))


def currency_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw (country, currency) pairs whose currency is not the one the country implies."""
    r = raw(spark, tables_dir)
    country, currency = F.upper(F.trim("Country")), F.upper(F.trim("Currency"))
    keep = country.isNotNull() & currency.isNotNull() & (country != "") & (currency != "") & (country != MISSING)
    expected = F.when(country == "UK", "GBP").when(country == "USA", "USD").otherwise("EUR")
    return r.filter(keep).select(country.alias("Country"), currency.alias("Currency"),
                                 expected.alias("Expected_Currency")).filter(
        F.col("Currency") != F.col("Expected_Currency")).groupBy(
        "Country", "Currency", "Expected_Currency").agg(F.count(F.lit(1)).alias("Rows"))


# --- stored layers ---------------------------------------------------------------------

