"""Random series: labels equal a brute-force statement of the rules, whatever the layout."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.config import RuleConfig, SkewConfig
from ledgerflow.operators.cleanse import add_calendar
from ledgerflow.plans.layers import curate
from ledgerflow.schemas import CLEANSED_COLUMNS

START = dt.datetime(2024, 1, 31, 22, 0, 0)  # two hours before a month end

row = st.tuples(
    st.sampled_from([None, 1, 2]),                                   # account (NULL is one series)
    st.integers(0, 4 * 3600),                                        # seconds after START
    st.sampled_from(["DECLINED", "COMPLETED", "", "N/A"]),           # status
    st.sampled_from(["UK", "FRANCE", "USA", "N/A", ""]),             # country
    st.sampled_from([None, 5.0, 999.99, 1000.0, 1999.99, 2000.0]),   # amount
    st.sampled_from(["Payment", "Deposit", "", "Transfer"]),         # type
)


def brute_force(rows, cfg=RuleConfig()):
    """The rules restated row by row over each (account, month) series, in plain Python."""
    out = {}
    for r in rows:
        series = sorted((x for x in rows if x["acct"] == r["acct"] and x["ym"] == r["ym"]),
                        key=lambda x: (x["sec"], x["ts"], x["id"]))
        i = next(k for k, x in enumerate(series) if x["id"] == r["id"])
        prev = series[i - 1] if i > 0 else None
        nxt = series[i + 1] if i + 1 < len(series) else None
        st_, co = r["status"] or None, r["country"] or None

        def count(n, pred):
            return sum(1 for x in series if r["sec"] - n <= x["sec"] <= r["sec"] and pred(x))

        foreign = None if co is None else co != "UK"
        declines = count(600, lambda x: x["status"] == "DECLINED")
        foreigns = count(2700, lambda x: bool(x["country"]) and x["country"] != "UK")
        n5 = count(300, lambda x: True)
        gap_p = None if prev is None else (r["sec"] - prev["sec"]) / 60.0
        gap_n = None if nxt is None else (nxt["sec"] - r["sec"]) / 60.0
        amt = r["amount"]
        d1 = st_ == "DECLINED" and declines >= 3
        d2 = bool(foreign) and foreigns >= 2
        d3 = amt is not None and amt >= 2000
        d4 = bool(foreign) and st_ == "DECLINED"
        d5 = prev is not None and (prev["country"] or None) == "UK" and bool(foreign) and gap_p <= 30
        m1 = (st_ == "DECLINED" and nxt is not None and (nxt["status"] or None) == "COMPLETED" and gap_n <= 10) or (
            st_ == "COMPLETED" and prev is not None and (prev["status"] or None) == "DECLINED" and gap_p <= 10)
        m2 = r["ts"].hour <= 5 and amt is not None and amt >= 1000
        m3 = 4 <= n5 <= 7 and bool(r["type"]) and r["type"] != "Deposit"
        fraud = next((n for n, f in [("repeated_declines", d1), ("foreign_burst", d2), ("high_amount", d3),
                                     ("international_decline", d4), ("impossible_travel", d5)] if f), "")
        monitor = next((n for n, f in [("back_to_back", m1), ("night_high", m2), ("high_velocity", m3),
                                       ("impossible_travel", d5),
                                       ("foreign_activity", bool(foreign) and fraud == "")] if f), "")
        out[r["id"]] = (fraud, monitor)
    return out


def frame(spark, rows):
    from pyspark.sql import functions as F

    data = [(r["id"], r["acct"], r["ts"], r["type"], 1.0, r["amount"], 1.0, r["status"], "CHIP", "Food", "POS",
             "Shop", "Leeds", r["country"], "GBP") for r in rows]
    schema = ("Transaction_ID string, Account_Number bigint, Timestamp timestamp, Type string, "
              "Opening_Balance double, Amount double, Closing_Balance double, Status string, "
              "Transaction_Mode string, Category string, Channel string, Merchant_Name string, "
              "Location string, Country string, Currency string")
    return add_calendar(spark.createDataFrame(data, schema)).select(*CLEANSED_COLUMNS).withColumn(
        "Timestamp", F.col("Timestamp"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_labels_match_brute_force_under_any_layout(spark, raw_rows):
    rows = []
    for i, (acct, off, status, country, amount, typ) in enumerate(raw_rows):
        ts = START + dt.timedelta(seconds=off)
        rows.append({"id": f"R{i:03d}", "acct": acct, "ts": ts, "sec": int(ts.replace(tzinfo=dt.timezone.utc)
                     .timestamp()), "ym": ts.strftime("%Y_%m"), "status": status, "country": country,
                     "amount": amount, "type": typ})
    want = brute_force(rows)
    df = frame(spark, rows)
    layouts = [curate(df, skew=None), curate(df.repartition(5), skew=None),
               curate(df.orderBy("Amount", "Transaction_ID").coalesce(1), skew=None),
               curate(df, skew=SkewConfig(hot_rows=2, slice_s=3300, slice_rows=3))]
    for out in layouts:
        got = {r.Transaction_ID: (r.Fraud_Type, r.Monitor_Type) for r in out.collect()}
        assert got == want
