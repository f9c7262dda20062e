"""Layers kept as catalog tables: updates touch only the months that change."""

from __future__ import annotations

import datetime as dt

from ledgerflow.plans import catalog
from ledgerflow.schemas import RAW_SCHEMA


def _raw(spark, *rows):
    """Raw rows made up for the test from (id, time, amount, folder)."""
    arrived = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 7, t, "Payment", 5000.0, a, 5000.0 - a, "completed", "Card", "Food", "web", "Shop", "Town",
                                   "uk", "GBP", folder, arrived) for i, t, a, folder in rows], RAW_SCHEMA)


def _ids(spark, layer):
    return sorted((r["year_month"], r["Transaction_ID"], r["Fraud_Type"]) for r in spark.table(f"trial.{layer}").collect())


def test_update_replaces_changed_months_and_empties_left_ones(spark):
    accounts = spark.createDataFrame([(7, "Town")], "Account_Number long, Home_City string")
    catalog.create_database(spark, "trial")
    first = _raw(spark, ("a", "2024-01-05 10:00:00", 10.0, "2024_01"), ("b", "2024-02-05 10:00:00", 10.0, "2024_01"))
    late = _raw(spark, ("b", "2024-03-05 10:00:00", 10.0, "2024_02"), ("c", "2024-03-06 10:00:00", 2500.0, "2024_02"))
    for _ in range(2):
        catalog.first_load(accounts, first, "trial")
        january = {r[0] for r in spark.table("trial.curated").filter("year_month = '2024_01'").select("_metadata.file_path").collect()}
        assert set(catalog.add_folders(late, "trial")) == {"2024_03"}
        assert _ids(spark, "curated") == [("2024_01", "a", ""), ("2024_02", "b", ""), ("2024_03", "c", "high_amount")]
        assert january == {r[0] for r in spark.table("trial.curated").filter("year_month = '2024_01'").select("_metadata.file_path").collect()}
    # An earlier version of the only row of February moves it to January.
    earlier = _raw(spark, ("b", "2024-01-04 10:00:00", 10.0, "2024_03"))
    assert catalog.add_folders(earlier, "trial") == {"2024_01": True, "2024_02": False}
    assert _ids(spark, "curated") == [("2024_01", "a", ""), ("2024_01", "b", ""), ("2024_03", "c", "high_amount")]
    assert catalog.add_folders(earlier, "trial") == {}
    assert spark.table("trial.raw").count() == 5
