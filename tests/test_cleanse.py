"""Cleansing cases: time forms, quarantine, text normalisation, rounding, de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from ledgerflow.operators import cleanse as cleanse_ops
from ledgerflow.operators.cleanse import cast_columns, category_column, cleanse, dedupe, repeated_ids, rows_with_copies, split_repeated, split_valid_time
from ledgerflow.schemas import RAW_SCHEMA

BASE = {
    "Transaction_ID": "AAA000000001", "Account_Number": 10000001, "Timestamp": "2024-01-05 10:00:00",
    "Type": "payment", "Opening_Balance": 100.0, "Amount": 10.0, "Closing_Balance": 90.0,
    "Status": "completed", "Transaction_Mode": "Chip", "Category": "Groceries", "Channel": "pos",
    "Merchant_Name": "HSBC ATM", "Location": "leeds", "Country": "uk", "Currency": "GBP",
    "Load_Month": "2024_01", "Ingested_At": dt.datetime(2024, 1, 5, 10, 1, 0),
}


def raw_rows(spark, *changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE, Transaction_ID=f"AAA{i:09d}")
        r.update(ch)
        rows.append(tuple(r[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_accepted_time_forms_read_as_the_same_utc_instant(spark):
    raw = raw_rows(spark, {"Timestamp": "2024-01-05 10:00:00"}, {"Timestamp": "2024-01-05T10:00:00.000Z"},
                   {"Timestamp": "2024-01-05T11:00:00+01:00"}, {"Timestamp": " 2024-01-05 10:00:00 "})
    clean, bad = cleanse(raw)
    assert bad.count() == 0
    assert {r.Timestamp for r in clean.collect()} == {dt.datetime(2024, 1, 5, 10, 0, 0)}


def test_unreadable_times_are_quarantined_unchanged(spark):
    junk = ["junk", "2024-02-30 10:00:00", "10:00:00", "", "N/A", None, "2024/13/01 25:61:00"]
    raw = raw_rows(spark, *[{"Timestamp": t} for t in junk], {})
    clean, bad = cleanse(raw)
    assert clean.count() == 1
    assert sorted((r.Timestamp is None, r.Timestamp or "") for r in bad.collect()) == sorted(
        (t is None, t or "") for t in junk)
    assert bad.columns == raw.columns


def test_text_normalisation(spark):
    raw = raw_rows(
        spark,
        {"Location": "  leeds ", "Merchant_Name": "HSBC ATM", "Country": "czech republic", "Category": "Food "},
        {"Location": None, "Merchant_Name": "McDonalds", "Country": "n/a", "Category": "cash withdrawal"},
        {"Location": "  ", "Merchant_Name": "BP", "Country": None, "Category": "crypto"},
        {"Merchant_Name": "N/A", "Category": None},
        {"Merchant_Name": "n/a"},
    )
    got = {r.Transaction_ID: r for r in cleanse(raw)[0].collect()}
    r = [got[f"AAA{i:09d}"] for i in range(5)]
    assert [x.Location for x in r[:3]] == ["Leeds", "N/A", ""]
    assert [x.Merchant_Name for x in r] == ["Hsbc Atm", "Mcdonalds", "Bp", "N/A", "N/a"]
    assert [x.Country for x in r[:3]] == ["CZECH REPUBLIC", "N/A", "N/A"]
    assert [x.Category for x in r[:4]] == ["Food", "Cash Withdrawal", "Other", "N/A"]
    assert r[0].Type == "Payment" and r[0].Status == "COMPLETED" and r[0].Channel == "POS"


def test_money_rounds_half_away_from_zero_on_the_decimal_form(spark):
    raw = raw_rows(spark, {"Amount": 1.005}, {"Amount": -0.125}, {"Amount": 1999.995},
                   {"Opening_Balance": 812.3400000000001}, {"Amount": None})
    got = {r.Transaction_ID: r for r in cleanse(raw)[0].collect()}
    assert [got[f"AAA{i:09d}"].Amount for i in range(3)] == [1.01, -0.13, 2000.0]
    assert got["AAA000000003"].Opening_Balance == 812.34
    assert got["AAA000000004"].Amount is None


def test_bad_numbers_become_null_and_the_row_stays(spark):
    df = spark.createDataFrame([("x", "12")], "Amount string, Account_Number string")
    row = cast_columns(df).collect()[0]
    assert row.Amount is None and row.Account_Number == 12


def test_one_row_per_id_earliest_first_and_null_ids_collapse(spark):
    raw = raw_rows(
        spark,
        {"Transaction_ID": "ID1", "Timestamp": "2024-01-05 11:00:00", "Amount": 5.0},
        {"Transaction_ID": "ID1", "Timestamp": "2024-01-05 10:00:00", "Amount": 7.0},
        {"Transaction_ID": None, "Amount": 1.0},
        {"Transaction_ID": None, "Amount": 2.0},
        {"Transaction_ID": " ID1 ", "Timestamp": "2024-01-05 10:00:00", "Amount": 6.0},
    )
    got = {r.Transaction_ID: r for r in cleanse(raw)[0].collect()}
    assert set(got) == {"ID1", "N/A"}
    assert got["ID1"].Amount == 6.0
    assert got["N/A"].Amount == 1.0


def test_category_map_is_one_lookup():
    expr = str(category_column(F.col("Category")))
    assert "element_at" in expr and "map" in expr


def test_dedupe_keeps_whole_copies_once(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    assert sorted(tuple(r) for r in dedupe(df, ["k"]).collect()) == [("a", 1), ("b", 2)]


def test_local_wall_clock_times_become_utc(spark):
    """Summer and winter time, and the identity for UTC."""
    rows = spark.sql("SELECT timestamp'2024-07-01 12:00:00' AS Timestamp UNION ALL SELECT timestamp'2024-01-01 12:00:00' UNION ALL SELECT NULL")
    shifted = cleanse_ops.to_utc(rows, source_tz="Europe/Paris")
    assert [str(r[0]) for r in shifted.selectExpr("string(Timestamp) AS t").orderBy("t").collect()] == ["None", "2024-01-01 11:00:00", "2024-07-01 10:00:00"]
    assert cleanse_ops.to_utc(rows) is rows


def test_rows_alone_with_their_id_skip_deduplication(spark):
    raw = raw_rows(spark, {}, {"Transaction_ID": "X", "Amount": 2.0}, {"Transaction_ID": " X ", "Amount": 1.0}, {"Transaction_ID": None},
                   {"Transaction_ID": "N/A"}, {"Transaction_ID": "Y"}, {"Transaction_ID": "Y", "Timestamp": "junk"})
    repeated = repeated_ids(raw)
    alone, shared = split_repeated(split_valid_time(raw)[0], repeated)
    assert sorted(r.Transaction_ID for r in alone.collect()) == ["AAA000000000", "Y"]
    assert sorted(str(r.Transaction_ID) for r in shared.collect()) == [" X ", "N/A", "None", "X"]
    assert sorted(cleanse(raw, repeated=repeated)[0].collect()) == sorted(cleanse(raw)[0].collect())


def test_rows_alone_with_their_key_are_left_out_before_rows_are_compared(spark):
    rows = spark.range(20_000).selectExpr("id", "CASE WHEN id < 20 THEN 'twice' || id div 2 WHEN id < 23 THEN NULL ELSE 'once' || id END AS key")
    found = {r.id for r in rows_with_copies(rows, F.xxhash64("key")).collect()}
    assert set(range(23)) <= found and len(found) < 100
