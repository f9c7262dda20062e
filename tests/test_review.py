"""Alert cases on hand-made rows: chains over midnight and month ends, rows without account."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from ledgerflow.config import RuleConfig
from ledgerflow.plans.layers import curate
from ledgerflow.plans.queries import cleansed
from ledgerflow.plans.review import TRIALS, alert_cases, compare_rule_thresholds


def test_cases_run_over_midnight_and_split_at_the_gap(spark):
    def row(name, account, time, fraud="", monitor="", amount=1.0, status="COMPLETED"):
        return name, account, dt.datetime.fromisoformat(time), amount, status, fraud != "", fraud, monitor != "", monitor

    rows = [
        row("a", 1, "2024-01-31 23:30:00", fraud="high_amount"), row("b", 1, "2024-02-01 00:15:00", monitor="night_high"),
        row("c", 1, "2024-02-01 00:59:59", monitor="night_high", status="DECLINED"), row("quiet", 1, "2024-02-01 01:30:00"),
        row("d", 1, "2024-02-01 01:45:00", fraud="high_amount", amount=None),
        row("e", None, "2024-02-01 01:00:00", monitor="night_high"), row("f", None, "2024-02-01 01:00:00", monitor="night_high"),
    ]
    labelled = spark.createDataFrame(rows, "Transaction_ID string, Account_Number long, Timestamp timestamp, Amount double, Status string, "
                                           "Is_Fraud boolean, Fraud_Type string, Need_Monitor boolean, Monitor_Type string")
    found = {r["First_Transaction_ID"]: (r["Rows"], r["Fraud_Rows"], r["Monitor_Rows"], r["Completed_Amount"], r["Labels"])
             for r in alert_cases(labelled).collect()}
    assert found == {"a": (3, 1, 2, 2.0, ["high_amount", "night_high"]), "d": (1, 1, 0, None, ["high_amount"]),
                     "e": (1, 0, 1, 1.0, ["night_high"]), "f": (1, 0, 1, 1.0, ["night_high"])}
    assert alert_cases(labelled.limit(0)).count() == 0


def test_trial_thresholds_equal_labelling_again(spark, sf001):
    rows, now = {(r.Rule, r.Threshold): r for r in compare_rule_thresholds(spark, sf001).collect()}, RuleConfig()
    assert len(rows) == sum(len(values) for _, values in TRIALS.values())
    assert all(rows[rule, getattr(now, setting)].Changed_Rows == 0 for rule, (setting, _) in TRIALS.items())
    base = cleansed(spark, sf001).checkpoint()
    usual = {r.Transaction_ID: (r.Fraud_Type, r.Monitor_Type) for r in curate(base).collect()}
    for rule, value in (("impossible_travel", 3600), ("back_to_back", 1200), ("repeated_declines", 2), ("high_velocity", 3)):
        labels = curate(base, replace(now, **{TRIALS[rule][0]: value}), skew=None).collect()
        want = (sum(r.Is_Fraud for r in labels), sum(r.Need_Monitor for r in labels), sum(usual[r.Transaction_ID] != (r.Fraud_Type, r.Monitor_Type) for r in labels))
        assert tuple(rows[rule, value])[2:] == want, rule
