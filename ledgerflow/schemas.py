"""Declared schemas of every layer. Nothing in the library infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 15 columns the generator writes, in their stored order.
RAW_BASE_FIELDS = [
    ("Transaction_ID", S),
    ("Account_Number", L),
    ("Timestamp", S),
    ("Type", S),
    ("Opening_Balance", D),
    ("Amount", D),
    ("Closing_Balance", D),
    ("Status", S),
    ("Transaction_Mode", S),
    ("Category", S),
    ("Channel", S),
    ("Merchant_Name", S),
    ("Location", S),
    ("Country", S),
    ("Currency", S),
]
RAW_BASE_COLUMNS = [n for n, _ in RAW_BASE_FIELDS]
RAW_BASE_SCHEMA = _struct(RAW_BASE_FIELDS)

# Landed raw rows: the 15 columns plus the landing folder month and the arrival time.
RAW_FIELDS = RAW_BASE_FIELDS + [("Load_Month", S), ("Ingested_At", T.TimestampType())]
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]
RAW_SCHEMA = _struct(RAW_FIELDS)

# Raw rows as headed CSV in monthly folders (no arrival time; the month is the folder).
RAW_CSV_FIELDS = RAW_BASE_FIELDS + [("Load_Month", S)]
RAW_CSV_COLUMNS = [n for n, _ in RAW_CSV_FIELDS]
RAW_CSV_SCHEMA = _struct(RAW_CSV_FIELDS)

STRING_COLUMNS = [n for n, t in RAW_BASE_FIELDS if t == S and n != "Timestamp"]
MONEY_COLUMNS = ["Opening_Balance", "Amount", "Closing_Balance"]

CLEANSED_FIELDS = [
    ("Transaction_ID", S),
    ("Account_Number", L),
    ("Timestamp", T.TimestampType()),
    ("Type", S),
    ("Opening_Balance", D),
    ("Amount", D),
    ("Closing_Balance", D),
    ("Status", S),
    ("Transaction_Mode", S),
    ("Category", S),
    ("Channel", S),
    ("Merchant_Name", S),
    ("Location", S),
    ("Country", S),
    ("Currency", S),
    ("Date", T.DateType()),
    ("Time", S),
    ("year_month", S),
]
CLEANSED_COLUMNS = [n for n, _ in CLEANSED_FIELDS]
CLEANSED_SCHEMA = _struct(CLEANSED_FIELDS)

LABEL_FIELDS = [("Is_Fraud", B), ("Fraud_Type", S), ("Need_Monitor", B), ("Monitor_Type", S)]
LABEL_COLUMNS = [n for n, _ in LABEL_FIELDS]
CURATED_FIELDS = CLEANSED_FIELDS + LABEL_FIELDS
CURATED_COLUMNS = [n for n, _ in CURATED_FIELDS]
CURATED_SCHEMA = _struct(CURATED_FIELDS)

ACCOUNTS_FIELDS = [
    ("Account_Number", L),
    ("Current_Balance", D),
    ("Usage_Weight", D),
    ("Home_City", S),
]
ACCOUNTS_SCHEMA = _struct(ACCOUNTS_FIELDS)

MERCHANTS_SCHEMA = _struct(
    [
        ("Merchant_Code", S),
        ("Merchant_Name", S),
        ("Pool", S),
        ("Min_Amount", D),
        ("Max_Amount", D),
        ("Category", S),
        ("Channel", S),
        ("Transaction_Mode", S),
    ]
)

PLACES_SCHEMA = _struct(
    [
        ("Place", S),
        ("Kind", S),
        ("Country", S),
        ("Currency", S),
        ("Draw_Slots", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "raw_transactions": RAW_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "merchants": MERCHANTS_SCHEMA,
    "places": PLACES_SCHEMA,
}

# Window helper columns produced by the feature operators and dropped before output.
FEATURE_COLUMNS = [
    "Prev_Timestamp",
    "Next_Timestamp",
    "Prev_Status",
    "Next_Status",
    "Prev_Country",
    "Next_Country",
    "Prev_Delta_Min",
    "Next_Delta_Min",
    "Decline_Count_10min",
    "Foreign_Count_45min",
    "Txn_Count_5min",
]
