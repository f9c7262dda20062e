"""Labels on the hand-derived rule cases, under both scopes and with series splitting."""

from __future__ import annotations

import pytest

from ledgerflow.config import RuleConfig, SkewConfig
from ledgerflow.plans.layers import curate
from tests.rule_cases import CASES, cleansed_rows


def _labels(df):
    return {r["Transaction_ID"]: (r["Fraud_Type"], r["Monitor_Type"], r["Is_Fraud"], r["Need_Monitor"])
            for r in df.collect()}


@pytest.mark.parametrize("skew", [None, SkewConfig(hot_rows=1, slice_s=3300, slice_rows=2)], ids=["whole", "sliced"])
def test_month_scope_labels(spark, skew):
    got = _labels(curate(cleansed_rows(spark), RuleConfig(), skew=skew))
    assert len(got) == len(CASES)
    for i, case in enumerate(CASES):
        fraud, monitor = case[6], case[7]
        assert got[f"T{i:04d}"] == (fraud, monitor, fraud != "", monitor != ""), case


def test_continuous_scope_changes_only_the_month_edge(spark):
    month = _labels(curate(cleansed_rows(spark), RuleConfig()))
    cont = _labels(curate(cleansed_rows(spark), RuleConfig(scope="continuous")))
    changed = {k for k in month if month[k] != cont[k]}
    last = f"T{len(CASES) - 1:04d}"
    assert changed == {last}
    assert cont[last][0] == "repeated_declines"


def test_velocity_cap_can_be_lifted(spark):
    from ledgerflow.operators.rules import high_velocity
    from ledgerflow.plans.layers import features_for_rules

    f = features_for_rules(cleansed_rows(spark), RuleConfig(velocity_high=None), skew=None)
    capped = f.filter(high_velocity(RuleConfig())).count()
    uncapped = f.filter(high_velocity(RuleConfig(velocity_high=None))).count()
    assert uncapped >= capped == 3


def test_band_relabel_diff_equals_the_full_comparison(spark):
    from ledgerflow.plans.queries import relabel_diff

    base = cleansed_rows(spark)
    month = _labels(curate(base, RuleConfig(), skew=None))
    cont = _labels(curate(base, RuleConfig(scope="continuous"), skew=None))
    full = {k for k in month if month[k][:2] != cont[k][:2]}
    band = {r.Transaction_ID for r in relabel_diff(base).collect()}
    assert band == full and len(full) == 1
