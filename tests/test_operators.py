"""Single-feature operators agree with the combined stage; the fallback closes foreign gaps."""

from __future__ import annotations

from ledgerflow.config import RuleConfig
from ledgerflow.operators import features as W
from ledgerflow.operators.cleanse import prepare_for_rules
from ledgerflow.operators.labels import flag_fraud, foreign_fallback, monitor_type
from ledgerflow.plans.layers import curate
from tests.rule_cases import cleansed_rows


def test_single_feature_operators_match_the_combined_stage(spark):
    base = cleansed_rows(spark)
    whole = W.with_features(prepare_for_rules(base), RuleConfig())
    for op, cols in [(W.with_previous, ["Prev_Timestamp", "Prev_Status", "Prev_Country"]),
                     (W.with_next, ["Next_Timestamp", "Next_Status", "Next_Country"]),
                     (W.with_gaps, ["Prev_Delta_Min", "Next_Delta_Min"]),
                     (W.decline_count, ["Decline_Count_10min"]), (W.foreign_count, ["Foreign_Count_45min"]),
                     (W.txn_count, ["Txn_Count_5min"])]:
        a = op(base).select("Transaction_ID", *cols)
        b = whole.select("Transaction_ID", *cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, op.__name__


def test_fallback_is_already_folded_into_the_monitor_labels(spark):
    labelled = curate(cleansed_rows(spark), skew=None)
    again = foreign_fallback(prepare_for_rules(labelled))
    assert again.select(*labelled.columns).exceptAll(labelled).count() == 0
    featured = W.with_features(prepare_for_rules(cleansed_rows(spark)))
    assert monitor_type(flag_fraud(featured)).count() == featured.count()
