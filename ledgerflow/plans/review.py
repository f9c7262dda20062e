"""Review queries over the labelled layers: cases, rule overlap, velocity peaks and late restatements.

Like the named queries of ``plans.queries`` each takes ``(spark, tables_dir)`` and returns a lazy
DataFrame over the stored ``raw_transactions``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.config import RuleConfig
from ledgerflow.operators.cleanse import add_calendar, dedupe, normalise, repeated_ids, split_repeated, split_valid_time
from ledgerflow.operators.labels import first_match
from ledgerflow.operators.rules import foreign, fraud_rules, monitor_rules
from ledgerflow.plans.layers import curate, features_for_rules, label
from ledgerflow.plans.queries import cleansed, curated, hot_series_from_raw, raw
from ledgerflow.schemas import CLEANSED_COLUMNS

DAY_S = 86_400


def _featured(spark: SparkSession, tables_dir: str, cfg: RuleConfig) -> DataFrame:
    return features_for_rules(cleansed(spark, tables_dir), cfg, hot=hot_series_from_raw(raw(spark, tables_dir), cfg))


def account_velocity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and month: rows, the fullest five-minute window and the second at which it first closed."""
    second = F.floor(F.unix_micros("Timestamp") / 1_000_000)
    # The largest (count, -time) is the earliest of the fullest windows; it combines map-side.
    peak = F.max(F.struct(F.col("Txn_Count_5min").alias("n"), (-second).alias("back")))
    return (_featured(spark, tables_dir, RuleConfig()).groupBy("Account_Number", "year_month")
            .agg(F.count(F.lit(1)).alias("Rows"), peak.alias("peak"))
            .select("Account_Number", "year_month", "Rows", F.col("peak.n").cast("long").alias("Peak_Count"),
                    F.timestamp_seconds(-F.col("peak.back")).alias("Peak_End")))


def rule_overlap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: rows on which it fires, those whose labels name other rules only, and those it alone catches."""
    cfg = RuleConfig()
    rules = dict(fraud_rules(cfg) + monitor_rules(cfg) + [("foreign_activity", foreign(cfg) & ~F.col("Is_Fraud"))])
    fired = label(_featured(spark, tables_dir, cfg), cfg).select(
        "Fraud_Type", "Monitor_Type", *[F.coalesce(fires, F.lit(False)).alias(name) for name, fires in rules.items()])
    alone = reduce(Column.__add__, [F.col(name).cast("int") for name in rules]) == 1
    counts = fired.agg(*[F.struct(
        F.lit(name).alias("Rule"), F.count_if(F.col(name)).alias("Fired_Rows"),
        F.count_if(F.col(name) & (F.col("Fraud_Type") != name) & (F.col("Monitor_Type") != name)).alias("Hidden_Rows"),
        F.count_if(F.col(name) & alone).alias("Sole_Rows")).alias(name) for name in rules])
    return counts.select(F.inline(F.array(*rules)))


def alert_cases(labelled: DataFrame, gap_s: int = RuleConfig().lookback_s) -> DataFrame:
    """Alerting rows of an account, each at most ``gap_s`` seconds after the one before, as one case.

    Rows are first joined into runs within each account and day, then runs into cases. A day holds
    at most ``86400 / gap_s`` runs, so the second step stays small however busy an account is. A row
    without account is a case of its own.
    """
    alone = F.when(F.col("Account_Number").isNull(), F.col("Transaction_ID"))
    second = F.floor(F.unix_micros("Timestamp") / 1_000_000)
    rows = (labelled.filter(F.col("Is_Fraud") | F.col("Need_Monitor"))
            .withColumns({"_alone": alone, "_sec": second, "_day": F.floor(second / DAY_S)}))

    def start_of(begin: str, end: str, window) -> Column:
        """Where the chain that a row belongs to began."""
        before = F.lag(end).over(window)
        return F.when(before.isNull() | (F.col(begin) - before > gap_s), F.col(begin))

    key = ["Account_Number", "_alone"]
    daily, yearly = Window.partitionBy(*key, "_day").orderBy("_sec"), Window.partitionBy(*key).orderBy("_from")
    runs = (rows.withColumn("_opens", start_of("_sec", "_sec", daily))
            .withColumn("_run", F.max("_opens").over(daily))
            .groupBy(*key, "_day", "_run").agg(
                F.min("_sec").alias("_from"), F.max("_sec").alias("_to"),
                F.min(F.struct("Timestamp", "Transaction_ID")).alias("first"), F.max("Timestamp").alias("last"),
                F.count(F.lit(1)).alias("n"), F.count_if("Is_Fraud").alias("fraud"), F.count_if("Need_Monitor").alias("monitor"),
                F.sum(F.when(F.col("Status") == "COMPLETED", F.col("Amount"))).alias("amount"),
                F.array_union(F.collect_set("Fraud_Type"), F.collect_set("Monitor_Type")).alias("labels")))
    cases = (runs.withColumn("_opens", start_of("_from", "_to", yearly))
             .withColumn("_case", F.max("_opens").over(yearly))
             .groupBy(*key, "_case").agg(
                 F.min("first").alias("first"), F.max("last").alias("Case_End"), F.sum("n").alias("Rows"),
                 F.sum("fraud").alias("Fraud_Rows"), F.sum("monitor").alias("Monitor_Rows"),
                 F.sum("amount").alias("Completed_Amount"), F.collect_set(F.sort_array("labels")).alias("labels")))
    return cases.select(
        F.col("first.Transaction_ID").alias("First_Transaction_ID"), "Account_Number", F.col("first.Timestamp").alias("Case_Start"),
        "Case_End", "Rows", "Fraud_Rows", "Monitor_Rows", "Completed_Amount",
        F.sort_array(F.array_remove(F.array_distinct(F.flatten("labels")), "")).alias("Labels"))


def build_alert_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per incident: an account's alerts that follow each other closely, with their totals and labels."""
    return alert_cases(curated(spark, tables_dir))


def month_close(year_month: Column) -> Column:
    """Midnight UTC of the first day of the next month."""
    return F.add_months(F.to_date(year_month, "yyyy_MM"), 1).cast("timestamp")


def closing_view(raw_rows: DataFrame) -> DataFrame:
    """Cleansed rows of every month as they stood when it closed, from the rows ingested until then.

    A version of a transaction stands at the close of its month unless a version of an earlier time
    had arrived by then. Versions are first reduced to one per transaction and month, so an ID that
    very many rows share leaves a row a month. Rows that are alone with their ID need only have arrived in time.
    """
    typed_columns = [c for c in CLEANSED_COLUMNS if c not in ("Date", "Time", "year_month")]
    alone, versions = (normalise(rows).select(*typed_columns, "Ingested_At").transform(add_calendar)
                       for rows in split_repeated(split_valid_time(raw_rows)[0], repeated_ids(raw_rows)))
    key, close = ["Transaction_ID", "year_month"], month_close(F.col("year_month"))
    best = dedupe(versions.filter(F.col("Ingested_At") < close), key,
                  ["Timestamp"] + [c for c in typed_columns if c not in ("Transaction_ID", "Timestamp")])
    before = Window.partitionBy("Transaction_ID").orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    taken = (versions.groupBy(*key).agg(F.min("Ingested_At").alias("_seen"))
             .withColumn("_earlier", F.min("_seen").over(before)).filter(F.col("_earlier") < close).select(*key))
    standing = best.join(taken, key, "left_anti")
    return alone.filter(F.col("Ingested_At") < close).unionByName(standing).select(*CLEANSED_COLUMNS)


def restated_since_month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that late rows added to, removed from or changed in a month after it was closed."""
    shown, key = ["Amount", "Fraud_Type", "Monitor_Type"], ["year_month", "Transaction_ID"]

    def view(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(*key, *[F.col(c).alias(f"{prefix}_{c}") for c in shown], F.lit(True).alias(f"_{prefix}"))

    both = view(curate(closing_view(raw(spark, tables_dir))), "Close").join(view(curated(spark, tables_dir), "Final"), key, "full")
    same = reduce(Column.__and__, [F.col(f"Close_{c}").eqNullSafe(F.col(f"Final_{c}")) for c in shown])
    change = F.when(F.col("_Close").isNull(), "added").when(F.col("_Final").isNull(), "removed").when(~same, "changed")
    return both.withColumn("Change", change).filter(F.col("Change").isNotNull()).select(
        *key, "Change", *[f"{prefix}_{c}" for c in shown for prefix in ("Close", "Final")])


#: Thresholds to try, by rule: the setting they change and its values.
TRIALS = {
    "repeated_declines": ("decline_min_count", (2, 3, 4, 5)),
    "foreign_burst": ("burst_min_count", (2, 3, 4)),
    "high_amount": ("high_amount", (1000, 1500, 2000, 3000)),
    "impossible_travel": ("travel_gap_s", (900, 1800, 3600)),
    "back_to_back": ("retry_gap_s", (300, 600, 1200)),
    "night_high": ("night_amount", (500, 1000, 2000)),
    "high_velocity": ("velocity_low", (3, 4, 5, 6)),
}


def threshold_effects(rows: DataFrame, trials: dict[str, tuple[str, tuple[int, ...]]] = TRIALS, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Fraud, monitored and changed rows for each trial threshold, all other rules as in ``cfg``.

    No window depends on these thresholds and gaps are those of true neighbours, so the features are made once and
    every trial is counted in the same pass.
    """
    def types(c: RuleConfig) -> tuple[Column, Column]:
        fraud = first_match(fraud_rules(c))
        return fraud, first_match([*monitor_rules(c), ("foreign_activity", foreign(c) & (fraud == ""))])

    featured = features_for_rules(rows, cfg)
    cases = [(rule, value, replace(cfg, **{setting: value})) for rule, (setting, values) in trials.items() for value in values]
    now = types(cfg)
    labelled = featured.select(now[0].alias("f"), now[1].alias("m"), *[t.alias(f"{n}{k}") for k, (*_, c) in enumerate(cases) for n, t in zip("fm", types(c))])
    counts = [F.struct(F.lit(rule).alias("Rule"), F.lit(value).cast("long").alias("Threshold"), F.count_if(F.col(f"f{k}") != "").alias("Fraud_Rows"),
                       F.count_if(F.col(f"m{k}") != "").alias("Monitor_Rows"),
                       F.count_if((F.col(f"f{k}") != F.col("f")) | (F.col(f"m{k}") != F.col("m"))).alias("Changed_Rows")) for k, (rule, value, _) in enumerate(cases)]
    return labelled.agg(F.array(*counts).alias("c")).select(F.inline("c"))


def compare_rule_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each trial threshold would do to the year's labels."""
    return threshold_effects(cleansed(spark, tables_dir))
