"""Classification: fraud and monitoring labels from ordered rule lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import RuleConfig
from ledgerflow.operators.rules import foreign, fraud_rules, monitor_rules
from ledgerflow.schemas import FEATURE_COLUMNS


def first_match(rules: Sequence[tuple[str, Column]], default: str = "") -> Column:
    """Name of the first rule that fires (NULL counts as not firing), else ``default``."""
    chain = None
    for name, pred in rules:
        chain = F.when(pred, F.lit(name)) if chain is None else chain.when(pred, F.lit(name))
    return F.lit(default) if chain is None else chain.otherwise(F.lit(default))


def flag_fraud(df: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """``Is_Fraud`` and ``Fraud_Type``; the flag is true exactly when the type is set."""
    rules = fraud_rules(cfg)
    return df.withColumn("Fraud_Type", first_match(rules)).withColumn(
        "Is_Fraud", F.col("Fraud_Type") != F.lit("")
    )


def monitor_type(df: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """``Monitor_Type`` and ``Need_Monitor``; needs ``Is_Fraud``.

    The last branch is the foreign fallback: any foreign row that is not fraud is
    monitored, so a foreign row is always either fraud or monitored.
    """
    rules = monitor_rules(cfg) + [("foreign_activity", foreign(cfg) & ~F.col("Is_Fraud"))]
    return df.withColumn("Monitor_Type", first_match(rules)).withColumn(
        "Need_Monitor", F.col("Monitor_Type") != F.lit("")
    )


def fraud_type(df: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """``Fraud_Type`` alone: the first fraud rule that fires, else the empty string."""
    return df.withColumn("Fraud_Type", first_match(fraud_rules(cfg)))


def foreign_fallback(df: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """A foreign row that is not fraud is always monitored: one with no monitoring type
    gets ``foreign_activity``. Needs ``Is_Fraud`` and ``Monitor_Type``."""
    gap = foreign(cfg) & ~F.col("Is_Fraud") & (F.col("Monitor_Type") == F.lit(""))
    return df.withColumn("Monitor_Type", F.when(gap, F.lit("foreign_activity")).otherwise(F.col("Monitor_Type"))
                         ).withColumn("Need_Monitor", F.col("Monitor_Type") != F.lit(""))


def drop_features(df: DataFrame, extra: Sequence[str] = ("_status", "_country", "_type")) -> DataFrame:
    return df.drop(*FEATURE_COLUMNS, *extra)
