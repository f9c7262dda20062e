"""Hand-derived rule cases: one account per case, cleansed values, expected labels.

Each row is (case, time, status, country, amount, type, fraud_type, monitor_type); times
are on 2024-01-15 unless a date is given, and row order within a case is ID order.
"""

CASES = [
    ("declines_edge", "12:00:00", "DECLINED", "UK", 10.0, "Payment", "", ""),
    ("declines_edge", "12:05:00", "DECLINED", "UK", 10.0, "Payment", "", ""),
    ("declines_edge", "12:10:00", "DECLINED", "UK", 10.0, "Payment", "repeated_declines", ""),
    ("declines_miss", "12:00:00", "DECLINED", "UK", 10.0, "Payment", "", ""),
    ("declines_miss", "12:05:00", "DECLINED", "UK", 10.0, "Payment", "", ""),
    ("declines_miss", "12:10:01", "DECLINED", "UK", 10.0, "Payment", "", ""),
    ("burst_edge", "12:00:00", "COMPLETED", "FRANCE", 10.0, "Payment", "", "foreign_activity"),
    ("burst_edge", "12:45:00", "COMPLETED", "SPAIN", 10.0, "Payment", "foreign_burst", ""),
    ("burst_miss", "12:00:00", "COMPLETED", "FRANCE", 10.0, "Payment", "", "foreign_activity"),
    ("burst_miss", "12:45:01", "COMPLETED", "SPAIN", 10.0, "Payment", "", "foreign_activity"),
    ("same_second", "12:00:00", "COMPLETED", "FRANCE", 10.0, "Payment", "foreign_burst", ""),
    ("same_second", "12:00:00", "COMPLETED", "SPAIN", 10.0, "Payment", "foreign_burst", ""),
    ("amount_edge", "12:00:00", "COMPLETED", "UK", 1999.99, "Payment", "", ""),
    ("amount_edge", "14:00:00", "COMPLETED", "UK", 2000.0, "Transfer", "high_amount", ""),
    ("abroad_decline", "12:00:00", "DECLINED", "USA", 10.0, "Payment", "international_decline", ""),
    ("travel_edge", "12:00:00", "COMPLETED", "UK", 20.0, "Payment", "", ""),
    ("travel_edge", "12:30:00", "COMPLETED", "USA", 10.0, "Payment", "impossible_travel", "impossible_travel"),
    ("travel_miss", "12:00:00", "COMPLETED", "UK", 20.0, "Payment", "", ""),
    ("travel_miss", "12:30:01", "COMPLETED", "USA", 10.0, "Payment", "", "foreign_activity"),
    ("travel_home", "12:00:00", "COMPLETED", "USA", 10.0, "Payment", "", "foreign_activity"),
    ("travel_home", "12:05:00", "COMPLETED", "UK", 10.0, "Payment", "", ""),
    ("travel_masked", "12:00:00", "COMPLETED", "UK", 20.0, "Payment", "", ""),
    ("travel_masked", "12:05:00", "DECLINED", "USA", 10.0, "Payment", "international_decline", "impossible_travel"),
    ("retry_edge", "12:00:00", "DECLINED", "UK", 90.0, "Payment", "", "back_to_back"),
    ("retry_edge", "12:10:00", "COMPLETED", "UK", 10.0, "Payment", "", "back_to_back"),
    ("retry_miss", "12:00:00", "DECLINED", "UK", 90.0, "Payment", "", ""),
    ("retry_miss", "12:10:01", "COMPLETED", "UK", 10.0, "Payment", "", ""),
    ("retry_reverse", "12:00:00", "COMPLETED", "UK", 10.0, "Payment", "", ""),
    ("retry_reverse", "12:01:00", "DECLINED", "UK", 90.0, "Payment", "", ""),
    ("night_edge", "00:00:00", "COMPLETED", "UK", 999.99, "Payment", "", ""),
    ("night_edge", "03:00:00", "COMPLETED", "UK", 2000.0, "Payment", "high_amount", "night_high"),
    ("night_edge", "05:59:59", "COMPLETED", "UK", 1000.0, "Payment", "", "night_high"),
    ("night_edge", "06:00:00", "COMPLETED", "UK", 1000.0, "Payment", "", ""),
    ("velocity_band", "12:00:00", "COMPLETED", "UK", 5.0, "Payment", "", ""),
    ("velocity_band", "12:00:10", "COMPLETED", "UK", 5.0, "Payment", "", ""),
    ("velocity_band", "12:00:20", "COMPLETED", "UK", 5.0, "Deposit", "", ""),
    ("velocity_band", "12:00:30", "COMPLETED", "UK", 5.0, "Payment", "", "high_velocity"),
    ("velocity_band", "12:00:40", "COMPLETED", "UK", 5.0, "Deposit", "", ""),
    ("velocity_band", "12:00:50", "COMPLETED", "UK", 5.0, "Payment", "", "high_velocity"),
    ("velocity_band", "12:01:00", "COMPLETED", "UK", 5.0, "Payment", "", "high_velocity"),
    ("velocity_band", "12:05:00", "COMPLETED", "UK", 5.0, "Payment", "", ""),
    ("precedence", "12:00:00", "DECLINED", "FRANCE", 2500.0, "Payment", "high_amount", ""),
    ("precedence", "12:01:00", "DECLINED", "FRANCE", 2500.0, "Payment", "foreign_burst", ""),
    ("precedence", "12:02:00", "DECLINED", "FRANCE", 2500.0, "Payment", "repeated_declines", ""),
    ("unknown_country", "12:00:00", "COMPLETED", "N/A", 10.0, "Payment", "", "foreign_activity"),
    ("unknown_country", "14:00:00", "DECLINED", "N/A", 10.0, "Payment", "international_decline", ""),
    ("nulls", "12:00:00", "DECLINED", None, None, "Payment", "", ""),
    ("month_edge", "2024-01-31 23:58:00", "DECLINED", "UK", 10.0, "Payment", "", ""),
    ("month_edge", "2024-01-31 23:59:00", "DECLINED", "UK", 10.0, "Payment", "", ""),
    ("month_edge", "2024-02-01 00:00:00", "DECLINED", "UK", 10.0, "Payment", "", ""),
]


def cleansed_rows(spark):
    """The cases as a cleansed DataFrame: one account per case, IDs in row order."""
    from pyspark.sql import functions as F

    from ledgerflow.operators.cleanse import add_calendar
    from ledgerflow.schemas import CLEANSED_COLUMNS

    accounts = {}
    rows = []
    for i, (case, time, status, country, amount, typ, _, _) in enumerate(CASES):
        acct = accounts.setdefault(case, 20_000_000 + len(accounts))
        ts = time if "-" in time else f"2024-01-15 {time}"
        rows.append((f"T{i:04d}", acct, ts, typ, 100.0, amount, 100.0, status, "CHIP", "Food",
                     "POS", "Shop", "Leeds", country if country is not None else None, "GBP"))
    schema = ("Transaction_ID string, Account_Number bigint, Ts string, Type string, "
              "Opening_Balance double, Amount double, Closing_Balance double, Status string, "
              "Transaction_Mode string, Category string, Channel string, Merchant_Name string, "
              "Location string, Country string, Currency string")
    df = spark.createDataFrame(rows, schema)
    df = df.withColumn("Timestamp", F.to_timestamp("Ts", "yyyy-MM-dd HH:mm:ss")).drop("Ts")
    return add_calendar(df).select(*CLEANSED_COLUMNS)
