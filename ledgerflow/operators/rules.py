"""Fraud and monitoring rules as boolean Columns over the window features.

Each rule is ``rule(cfg) -> Column``. A rule that evaluates to NULL (an unknown status
or country) does not fire. Rules read the rule-ready fields ``_status``, ``_country`` and
``_type`` (empty read as NULL) and the feature columns of ``features.with_features``.
Rule sets are ordered ``(name, Column)`` lists: the first that fires names the label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import RuleConfig


def _declined() -> Column:
    return F.col("_status") == F.lit("DECLINED")


def _completed() -> Column:
    return F.col("_status") == F.lit("COMPLETED")


def foreign(cfg: RuleConfig = RuleConfig()) -> Column:
    """Country is not the home country; ``N/A`` counts as foreign, unknown does not."""
    return F.col("_country") != F.lit(cfg.home_country)


def repeated_declines(cfg: RuleConfig = RuleConfig()) -> Column:
    """This row is declined and is at least the n-th decline in the trailing window."""
    return _declined() & (F.col("Decline_Count_10min") >= F.lit(cfg.decline_min_count))


def foreign_burst(cfg: RuleConfig = RuleConfig()) -> Column:
    """This row is foreign and the trailing window holds at least n foreign rows."""
    return foreign(cfg) & (F.col("Foreign_Count_45min") >= F.lit(cfg.burst_min_count))


def high_amount(cfg: RuleConfig = RuleConfig()) -> Column:
    """Amount at or above the threshold, in any currency, status or type."""
    return F.col("Amount") >= F.lit(cfg.high_amount)


def international_decline(cfg: RuleConfig = RuleConfig()) -> Column:
    return foreign(cfg) & _declined()


def impossible_travel(cfg: RuleConfig = RuleConfig()) -> Column:
    """The previous row was at home, this one is abroad, within the gap."""
    return (
        (F.col("Prev_Country") == F.lit(cfg.home_country))
        & foreign(cfg)
        & (F.col("Prev_Delta_Min") <= F.lit(cfg.travel_gap_s / 60.0))
    )


def back_to_back(cfg: RuleConfig = RuleConfig()) -> Column:
    """A decline directly followed by a completion within the gap; both rows fire."""
    gap = F.lit(cfg.retry_gap_s / 60.0)
    return (
        _declined() & (F.col("Next_Status") == F.lit("COMPLETED")) & (F.col("Next_Delta_Min") <= gap)
    ) | (_completed() & (F.col("Prev_Status") == F.lit("DECLINED")) & (F.col("Prev_Delta_Min") <= gap))


def night_high(cfg: RuleConfig = RuleConfig()) -> Column:
    """UTC hour 0 to ``night_last_hour`` and an amount at or above the night threshold."""
    return (F.hour(F.col("Timestamp")) <= F.lit(cfg.night_last_hour)) & (
        F.col("Amount") >= F.lit(cfg.night_amount)
    )


def high_velocity(cfg: RuleConfig = RuleConfig()) -> Column:
    """Trailing row count in the velocity band and not a deposit (deposits still count)."""
    n = F.col("Txn_Count_5min")
    band = n >= F.lit(cfg.velocity_low)
    if cfg.velocity_high is not None:
        band = band & (n <= F.lit(cfg.velocity_high))
    return band & (F.col("_type") != F.lit("Deposit"))


def foreign_activity(cfg: RuleConfig = RuleConfig()) -> Column:
    """A known foreign country (not ``N/A``) on a row that is not fraud; needs ``Is_Fraud``.

    The labels widen this with ``labels.foreign_fallback``: every foreign row that is not
    fraud is monitored, ``N/A`` included.
    """
    return foreign(cfg) & (F.col("_country") != F.lit("N/A")) & ~F.col("Is_Fraud")


def fraud_rules(cfg: RuleConfig = RuleConfig()) -> list[tuple[str, Column]]:
    return [
        ("repeated_declines", repeated_declines(cfg)),
        ("foreign_burst", foreign_burst(cfg)),
        ("high_amount", high_amount(cfg)),
        ("international_decline", international_decline(cfg)),
        ("impossible_travel", impossible_travel(cfg)),
    ]


def monitor_rules(cfg: RuleConfig = RuleConfig()) -> list[tuple[str, Column]]:
    """Monitoring rules before the foreign fallback, which depends on the fraud flag."""
    return [
        ("back_to_back", back_to_back(cfg)),
        ("night_high", night_high(cfg)),
        ("high_velocity", high_velocity(cfg)),
        ("impossible_travel", impossible_travel(cfg)),
    ]
