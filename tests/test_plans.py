"""Plan shape: one window shuffle, no Python evaluation, pruned month scans, exact slicing."""

from __future__ import annotations

import re

import pytest

from ledgerflow.config import RuleConfig, SkewConfig
from ledgerflow.plans.layers import features_for_rules
from ledgerflow.plans.queries import cleansed
from ledgerflow.plans.queries import raw
from ledgerflow.plans.review import closing_view
from ledgerflow.plans.training import build_training_features
from ledgerflow.schemas import FEATURE_COLUMNS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(cleansed(spark, sf001))
    head, _, below = plan.partition("Exchange hashpartitioning(Transaction_ID")
    assert "WindowGroupLimit" in below


def _first_of_union(df) -> str:
    lines = _plan(df).splitlines()
    at = next(i for i, line in enumerate(lines) if line.endswith("Union")) + 1
    edge = lines[at][:lines[at].index(":-")] + "+-"
    return "\n".join(lines[at:next(i for i in range(at, len(lines)) if lines[i].startswith(edge))])


def test_cleansed_rows_alone_with_their_id_are_not_shuffled(spark, sf001):
    assert "hashpartitioning(Transaction_ID" not in _first_of_union(cleansed(spark, sf001))


def test_closing_rows_alone_with_their_id_are_not_shuffled(spark, sf001):
    assert "hashpartitioning(Transaction_ID" not in _first_of_union(closing_view(raw(spark, sf001)))


def test_training_features_shuffle_whole_rows_for_no_window(spark, sf001):
    assert not re.search(r"windowspecdefinition\(Account_Number#\d+L?, Country", _plan(build_training_features(spark, sf001)))


@pytest.mark.parametrize("scope", ["month", "continuous"])
def test_sliced_series_give_the_same_features(spark, sf001, scope):
    cfg = RuleConfig(scope=scope)
    cols = ["Transaction_ID", *FEATURE_COLUMNS]
    base = cleansed(spark, sf001)
    whole = features_for_rules(base, cfg, skew=None).select(*cols)
    sliced = features_for_rules(base, cfg, skew=SkewConfig(hot_rows=20, slice_s=3300, slice_rows=5)).select(*cols)
    assert whole.exceptAll(sliced).count() == 0 and sliced.exceptAll(whole).count() == 0
