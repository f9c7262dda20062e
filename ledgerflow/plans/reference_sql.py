"""Reference SQL (DuckDB dialect) for the named queries whose answer SQL can state exactly.

Each constant is a complete query over the stored tables registered as views under their
own names (``raw_transactions``, ``accounts``, ``merchants``, ``places``). They restate
the layers row by row with window functions, independently of the DataFrame code, and
the test suite compares the two engines' answers.
"""

from __future__ import annotations


def _title(x: str) -> str:
    """Each space-separated word upper-case first, rest lower (Spark's ``initcap``)."""
    return (f"CASE WHEN {x} = 'N/A' THEN 'N/A' ELSE array_to_string(list_transform("
            f"string_split(lower({x}), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END")


def _money(c: str) -> str:
    return f"round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,10)), 2)::DOUBLE"


def _filled(c: str) -> str:
    return f"coalesce(trim({c}), 'N/A')"


_PARSE = """coalesce(
      try_strptime(trim("Timestamp"), '%Y-%m-%d %H:%M:%S'),
      try_strptime(trim("Timestamp"), '%Y-%m-%dT%H:%M:%S.%gZ'),
      timezone('UTC', try_strptime(trim("Timestamp"), '%Y-%m-%dT%H:%M:%S%z')),
      timezone('UTC', try_strptime(trim("Timestamp"), '%Y-%m-%dT%H:%M:%S.%g%z')))"""

_CATEGORY = """CASE upper({c})
      WHEN 'GROCERIES' THEN 'Groceries' WHEN 'FOOD' THEN 'Food' WHEN 'TRAVEL' THEN 'Travel'
      WHEN 'FUEL' THEN 'Fuel' WHEN 'PHARMACY' THEN 'Pharmacy' WHEN 'DIGITAL' THEN 'Digital'
      WHEN 'ENTERTAINMENT' THEN 'Entertainment' WHEN 'SHOPPING' THEN 'Shopping'
      WHEN 'ELECTRONICS' THEN 'Electronics' WHEN 'CLOTHING' THEN 'Clothing' WHEN 'SALARY' THEN 'Salary'
      WHEN 'BILLS' THEN 'Bills' WHEN 'CASH WITHDRAWAL' THEN 'Cash Withdrawal' WHEN 'N/A' THEN 'N/A'
      ELSE 'Other' END""".format(c=_filled("Category"))

_CLEANSED_COLS = ('Transaction_ID, Account_Number, "Timestamp", Type, Opening_Balance, Amount, Closing_Balance, '
                  'Status, Transaction_Mode, Category, Channel, Merchant_Name, Location, Country, Currency')
_CLEANSED_18 = _CLEANSED_COLS + ', "Date", "Time", year_month'
_CURATED_22 = _CLEANSED_18 + ", Is_Fraud, Fraud_Type, Need_Monitor, Monitor_Type"
_TIE = ("Account_Number NULLS FIRST, Type, Opening_Balance NULLS FIRST, Amount NULLS FIRST, "
        "Closing_Balance NULLS FIRST, Status, Transaction_Mode, Category, Channel, Merchant_Name, Location, "
        "Country, Currency")

_TYPED = f"""parsed AS (
    SELECT *, {_PARSE} AS _ts FROM raw_transactions),
  typed AS (
    SELECT {_filled('Transaction_ID')} AS Transaction_ID, Account_Number, _ts AS "Timestamp",
      {_title(_filled('Type'))} AS Type,
      {_money('Opening_Balance')} AS Opening_Balance, {_money('Amount')} AS Amount,
      {_money('Closing_Balance')} AS Closing_Balance,
      upper({_filled('Status')}) AS Status, upper({_filled('Transaction_Mode')}) AS Transaction_Mode,
      {_CATEGORY} AS Category,
      upper({_filled('Channel')}) AS Channel, {_title(_filled('Merchant_Name'))} AS Merchant_Name,
      {_title(_filled('Location'))} AS Location, upper({_filled('Country')}) AS Country,
      upper({_filled('Currency')}) AS Currency, Ingested_At
    FROM parsed WHERE _ts IS NOT NULL)"""


def _with_calendar(src: str) -> str:
    return (f'SELECT {_CLEANSED_COLS}, CAST("Timestamp" AS DATE) AS "Date", strftime("Timestamp", \'%H:%M:%S\') '
            f'AS "Time", strftime("Timestamp", \'%Y_%m\') AS year_month FROM {src}')


_CLEANSED = f"""{_TYPED},
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Transaction_ID ORDER BY "Timestamp", {_TIE}) AS _rn FROM typed),
  cleansed AS ({_with_calendar("ranked WHERE _rn = 1")})"""


def _features(src: str, name: str, keys: str) -> str:
    w = f"PARTITION BY {keys} ORDER BY _sec"
    return f"""{name}_rr AS (
    SELECT *, nullif(Status, '') AS _status, nullif(Country, '') AS _country, nullif(Type, '') AS _type,
      CAST(floor(epoch("Timestamp")) AS BIGINT) AS _sec FROM {src}),
  {name} AS (
    SELECT *,
      lag("Timestamp") OVER w AS Prev_Timestamp, lag(_status) OVER w AS Prev_Status,
      lag(_country) OVER w AS Prev_Country, lead("Timestamp") OVER w AS Next_Timestamp,
      lead(_status) OVER w AS Next_Status, lead(_country) OVER w AS Next_Country,
      lag(Transaction_ID) OVER w AS Prev_Transaction_ID, lead(Transaction_ID) OVER w AS Next_Transaction_ID,
      (_sec - lag(_sec) OVER w) / 60.0::DOUBLE AS Prev_Delta_Min,
      (lead(_sec) OVER w - _sec) / 60.0::DOUBLE AS Next_Delta_Min,
      count(*) FILTER (WHERE _status = 'DECLINED') OVER ({w} RANGE BETWEEN 600 PRECEDING AND CURRENT ROW)
        AS Decline_Count_10min,
      count(*) FILTER (WHERE _country <> 'UK') OVER ({w} RANGE BETWEEN 2700 PRECEDING AND CURRENT ROW)
        AS Foreign_Count_45min,
      count(*) OVER ({w} RANGE BETWEEN 300 PRECEDING AND CURRENT ROW) AS Txn_Count_5min
    FROM {name}_rr
    WINDOW w AS (PARTITION BY {keys} ORDER BY _sec, "Timestamp", Transaction_ID))"""


def _labels(src: str, name: str) -> str:
    return f"""{name}_rules AS (
    SELECT *,
      (_status = 'DECLINED' AND Decline_Count_10min >= 3) AS _d1,
      (_country <> 'UK' AND Foreign_Count_45min >= 2) AS _d2,
      (Amount >= 2000) AS _d3,
      (_country <> 'UK' AND _status = 'DECLINED') AS _d4,
      (Prev_Country = 'UK' AND _country <> 'UK' AND Prev_Delta_Min <= 30) AS _d5,
      ((_status = 'DECLINED' AND Next_Status = 'COMPLETED' AND Next_Delta_Min <= 10)
        OR (_status = 'COMPLETED' AND Prev_Status = 'DECLINED' AND Prev_Delta_Min <= 10)) AS _m1,
      (hour("Timestamp") <= 5 AND Amount >= 1000) AS _m2,
      (Txn_Count_5min BETWEEN 4 AND 7 AND _type <> 'Deposit') AS _m3
    FROM {src}),
  {name}_fraud AS (
    SELECT *, CASE WHEN _d1 THEN 'repeated_declines' WHEN _d2 THEN 'foreign_burst' WHEN _d3 THEN 'high_amount'
      WHEN _d4 THEN 'international_decline' WHEN _d5 THEN 'impossible_travel' ELSE '' END AS Fraud_Type
    FROM {name}_rules),
  {name}_all AS (
    SELECT *, Fraud_Type <> '' AS Is_Fraud,
      CASE WHEN _m1 THEN 'back_to_back' WHEN _m2 THEN 'night_high' WHEN _m3 THEN 'high_velocity'
        WHEN _d5 THEN 'impossible_travel' WHEN _country <> 'UK' AND Fraud_Type = '' THEN 'foreign_activity'
        ELSE '' END AS Monitor_Type
    FROM {name}_fraud),
  {name} AS (SELECT *, Monitor_Type <> '' AS Need_Monitor FROM {name}_all)"""


_MONTH = "Account_Number, year_month"
_CURATED = f"""{_CLEANSED},
  {_features("cleansed", "feat", _MONTH)},
  {_labels("feat", "curated")}"""

CLEANSE_TRANSACTIONS_SQL = f"WITH {_CLEANSED}\nSELECT {_CLEANSED_18} FROM cleansed"

QUARANTINE_BAD_TIMESTAMPS_SQL = f"""SELECT * EXCLUDE (_ts) FROM (SELECT *, {_PARSE} AS _ts FROM raw_transactions)
WHERE _ts IS NULL"""

CURATE_TRANSACTIONS_SQL = f"WITH {_CURATED}\nSELECT {_CURATED_22} FROM curated"

CURATE_CONTINUOUS_SCOPE_SQL = f"""WITH {_CLEANSED},
  {_features("cleansed", "feat", "Account_Number")},
  {_labels("feat", "curated")}
SELECT {_CURATED_22} FROM curated"""

REPEATED_DECLINE_ALERTS_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, "Timestamp", Decline_Count_10min FROM curated WHERE _d1"""

FOREIGN_BURST_ALERTS_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, "Timestamp", Country, Foreign_Count_45min FROM curated WHERE _d2"""

HIGH_AMOUNT_ALERTS_SQL = f"""WITH {_CLEANSED}
SELECT Transaction_ID, Account_Number, "Timestamp", Amount, Currency FROM cleansed WHERE Amount >= 2000"""

INTERNATIONAL_DECLINE_ALERTS_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, "Timestamp", Country FROM curated WHERE _d4"""

IMPOSSIBLE_TRAVEL_ALERTS_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, "Timestamp", Prev_Country, Country, Prev_Delta_Min AS Gap_Min
FROM curated WHERE _d5"""

BACK_TO_BACK_ALERTS_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, "Timestamp", Status,
  CASE WHEN _status = 'DECLINED' THEN Next_Transaction_ID ELSE Prev_Transaction_ID END AS Pair_ID
FROM curated WHERE _m1"""

NIGHT_HIGH_ALERTS_SQL = f"""WITH {_CLEANSED}
SELECT Transaction_ID, Account_Number, "Timestamp", Amount FROM cleansed
WHERE hour("Timestamp") <= 5 AND Amount >= 1000"""

HIGH_VELOCITY_ALERTS_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, "Timestamp", Type, Txn_Count_5min FROM curated WHERE _m3"""

HIGH_VELOCITY_UNCAPPED_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, "Timestamp", Type, Txn_Count_5min FROM curated
WHERE Txn_Count_5min >= 4 AND _type <> 'Deposit'"""

VELOCITY_CAP_OVERFLOW_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, "Timestamp", Txn_Count_5min FROM curated
WHERE Txn_Count_5min > 7 AND _type <> 'Deposit'"""

FOREIGN_ACTIVITY_ALERTS_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, "Timestamp", Country, Monitor_Type FROM curated
WHERE _country <> 'UK' AND NOT Is_Fraud"""

FRAUD_LABELS_SQL = f"WITH {_CURATED}\nSELECT Transaction_ID, Is_Fraud, Fraud_Type FROM curated"

MONITOR_LABELS_SQL = f"WITH {_CURATED}\nSELECT Transaction_ID, Need_Monitor, Monitor_Type FROM curated"

ROLLING_WINDOW_COUNTS_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, year_month, Decline_Count_10min, Foreign_Count_45min, Txn_Count_5min
FROM curated"""

TRANSACTION_NEIGHBOURS_SQL = f"""WITH {_CURATED}
SELECT Transaction_ID, Account_Number, year_month, Prev_Timestamp, Prev_Status, Prev_Country, Next_Timestamp,
  Next_Status, Next_Country, Prev_Delta_Min, Next_Delta_Min FROM curated"""

SCOPE_RELABEL_DIFF_SQL = f"""WITH {_CURATED},
  {_features("cleansed", "cfeat", "Account_Number")},
  {_labels("cfeat", "ccurated")}
SELECT m.Transaction_ID, m.Fraud_Type AS Month_Fraud_Type, c.Fraud_Type AS Continuous_Fraud_Type,
  m.Monitor_Type AS Month_Monitor_Type, c.Monitor_Type AS Continuous_Monitor_Type
FROM curated m JOIN ccurated c USING (Transaction_ID)
WHERE m.Fraud_Type <> c.Fraud_Type OR m.Monitor_Type <> c.Monitor_Type"""

FRAUD_TYPE_COUNTS_BY_MONTH_SQL = f"""WITH {_CURATED}
SELECT year_month, Fraud_Type, count(*) AS "Rows" FROM curated WHERE Fraud_Type <> '' GROUP BY ALL"""

MONITOR_TYPE_COUNTS_BY_MONTH_SQL = f"""WITH {_CURATED}
SELECT year_month, Monitor_Type, count(*) AS "Rows" FROM curated WHERE Monitor_Type <> '' GROUP BY ALL"""

ACCOUNT_RISK_SUMMARY_SQL = f"""WITH {_CURATED}
SELECT Account_Number, count(*) AS "Rows", count(*) FILTER (WHERE Status = 'DECLINED') AS Declined_Rows,
  count(*) FILTER (WHERE Country <> 'UK' AND Country <> '') AS Foreign_Rows,
  count(*) FILTER (WHERE Is_Fraud) AS Fraud_Rows, count(*) FILTER (WHERE Need_Monitor) AS Monitor_Rows,
  sum(Amount) FILTER (WHERE Status = 'COMPLETED') AS Completed_Amount,
  min("Timestamp") AS First_Timestamp, max("Timestamp") AS Last_Timestamp
FROM curated GROUP BY Account_Number"""

TOP_FRAUD_ACCOUNTS_SQL = f"""WITH {_CURATED},
  per AS (SELECT Account_Number, count(*) FILTER (WHERE Is_Fraud) AS Fraud_Rows, count(*) AS "Rows"
          FROM curated WHERE Account_Number IS NOT NULL GROUP BY Account_Number)
SELECT CAST(row_number() OVER (ORDER BY Fraud_Rows DESC, Account_Number) AS INTEGER) AS "Rank",
  Account_Number, Fraud_Rows, "Rows"
FROM per WHERE Fraud_Rows > 0 ORDER BY Fraud_Rows DESC, Account_Number LIMIT 20"""

MERCHANT_FRAUD_RATES_SQL = f"""WITH {_CURATED}
SELECT Merchant_Name, count(*) AS "Rows", count(*) FILTER (WHERE Is_Fraud) AS Fraud_Rows,
  (count(*) FILTER (WHERE Is_Fraud))::DOUBLE / count(*) AS Fraud_Rate
FROM curated GROUP BY Merchant_Name"""

COUNTRY_ACTIVITY_SUMMARY_SQL = f"""WITH {_CURATED}
SELECT Country, count(*) AS "Rows", count(*) FILTER (WHERE Status = 'DECLINED') AS Declined_Rows,
  count(*) FILTER (WHERE Is_Fraud) AS Fraud_Rows, count(*) FILTER (WHERE Need_Monitor) AS Monitor_Rows,
  count(DISTINCT Account_Number) AS Accounts
FROM curated GROUP BY Country"""

LABEL_CONSISTENCY_CHECK_SQL = f"""WITH {_CURATED},
  laws AS (
    SELECT
      count(*) FILTER (WHERE Is_Fraud <> (Fraud_Type <> '')) AS fraud_flag,
      count(*) FILTER (WHERE Need_Monitor <> (Monitor_Type <> '')) AS monitor_flag,
      count(*) FILTER (WHERE Fraud_Type NOT IN ('', 'repeated_declines', 'foreign_burst', 'high_amount',
        'international_decline', 'impossible_travel')) AS fraud_type_domain,
      count(*) FILTER (WHERE Monitor_Type NOT IN ('', 'back_to_back', 'night_high', 'high_velocity',
        'impossible_travel', 'foreign_activity')) AS monitor_type_domain,
      count(*) FILTER (WHERE Country <> 'UK' AND Country <> '' AND NOT Is_Fraud AND NOT Need_Monitor)
        AS foreign_covered,
      abs((SELECT count(*) FROM cleansed) - count(*)) AS rows_kept,
      (SELECT count(*) FROM (SELECT Transaction_ID FROM curated GROUP BY 1 HAVING count(*) > 1)) AS unique_ids
    FROM curated)
SELECT "Check", CAST(Violations AS BIGINT) AS Violations FROM laws
UNPIVOT (Violations FOR "Check" IN (fraud_flag, monitor_flag, fraud_type_domain, monitor_type_domain,
  foreign_covered, rows_kept, unique_ids))"""

LAYER_RECONCILIATION_SQL = f"""WITH {_CLEANSED}
SELECT (SELECT count(*) FROM raw_transactions) AS Raw_Rows,
  (SELECT count(*) FROM parsed WHERE _ts IS NULL) AS Quarantined_Rows,
  (SELECT count(*) FROM typed) - (SELECT count(*) FROM cleansed) AS Duplicates_Removed,
  (SELECT count(*) FROM cleansed) AS Cleansed_Rows,
  (SELECT count(*) FROM cleansed) AS Curated_Rows"""

DAILY_ALERT_VOLUME_SQL = f"""WITH {_CURATED}
SELECT "Date", count(*) AS "Rows", count(*) FILTER (WHERE Is_Fraud) AS Fraud_Rows,
  count(*) FILTER (WHERE Need_Monitor) AS Monitor_Rows,
  count(*) FILTER (WHERE Is_Fraud OR Need_Monitor) AS Alert_Rows
FROM curated GROUP BY 1"""

MERCHANT_DECLINE_RATES_BY_MONTH_SQL = f"""WITH {_CLEANSED}
SELECT Merchant_Name, year_month, count(*) AS "Rows", count(*) FILTER (WHERE Status = 'DECLINED') AS Declined_Rows,
  (count(*) FILTER (WHERE Status = 'DECLINED'))::DOUBLE / count(*) AS Decline_Rate
FROM cleansed GROUP BY Merchant_Name, year_month"""

DISTINCT_MONTHS_SQL = f"WITH {_CLEANSED}\nSELECT DISTINCT year_month FROM cleansed"

MONTHLY_ROW_COUNTS_SQL = f"WITH {_CLEANSED}\nSELECT year_month, count(*) AS n FROM cleansed GROUP BY year_month"

HOURLY_DECLINE_PROFILE_SQL = f"""WITH {_CLEANSED}
SELECT CAST(hour("Timestamp") AS INTEGER) AS "Hour", count(*) AS "Rows",
  count(*) FILTER (WHERE Status = 'DECLINED') AS Declined_Rows,
  (count(*) FILTER (WHERE Status = 'DECLINED'))::DOUBLE / count(*) AS Decline_Rate
FROM cleansed GROUP BY 1"""

MONTH_ROWS_IN_TIME_ORDER_SQL = f"""WITH {_CLEANSED}
SELECT row_number() OVER (ORDER BY "Timestamp", Transaction_ID) AS Row_Number, {_CLEANSED_18}
FROM cleansed WHERE year_month = '2024_06'"""

PREVIEW_FIRST_ROWS_SQL = """SELECT Account_Number, Current_Balance, Usage_Weight, Home_City FROM accounts
ORDER BY Account_Number LIMIT 10"""

ACCOUNT_MONTH_BALANCES_SQL = f"""WITH {_CLEANSED}
SELECT Account_Number, year_month, count(*) AS "Rows",
  first(Opening_Balance ORDER BY "Timestamp", Transaction_ID) AS First_Opening,
  last(Closing_Balance ORDER BY "Timestamp", Transaction_ID) AS Last_Closing,
  coalesce(sum(Amount) FILTER (WHERE Status = 'COMPLETED' AND Type <> 'Deposit'), 0.0) AS Debits,
  coalesce(sum(Amount) FILTER (WHERE Status = 'COMPLETED' AND Type = 'Deposit'), 0.0) AS Deposits
FROM cleansed WHERE Account_Number IS NOT NULL GROUP BY Account_Number, year_month"""

RAW_COUNTS_BY_LOAD_MONTH_SQL = """SELECT Load_Month, count(*) AS "Rows", count(DISTINCT trim(Transaction_ID)) AS Distinct_IDs
FROM raw_transactions GROUP BY Load_Month"""

DUPLICATE_ID_REPORT_SQL = """WITH keyed AS (
    SELECT coalesce(nullif(trim(Transaction_ID), ''), 'N/A') AS _id, * EXCLUDE (Transaction_ID)
    FROM raw_transactions),
  versions AS (
    SELECT _id, count(*) AS _c, min(Ingested_At) AS _f, max(Ingested_At) AS _l FROM keyed
    GROUP BY _id, Account_Number, "Timestamp", Type, Opening_Balance, Amount, Closing_Balance, Status,
      Transaction_Mode, Category, Channel, Merchant_Name, Location, Country, Currency)
SELECT _id AS Transaction_ID, sum(_c)::BIGINT AS Copies, count(*) AS Versions,
  min(_f) AS First_Ingested_At, max(_l) AS Last_Ingested_At
FROM versions GROUP BY _id HAVING sum(_c) >= 2"""

DATA_QUALITY_BY_LOAD_MONTH_SQL = f"""WITH rows AS (
    SELECT *, count(*) AS _c FROM raw_transactions GROUP BY ALL),
  flagged AS (
    SELECT *, {_PARSE} IS NULL AS _bad, upper(trim(Category)) AS _cat FROM rows)
SELECT Load_Month, sum(_c)::BIGINT AS "Rows",
  coalesce(sum(_c) FILTER (WHERE _bad), 0)::BIGINT AS Bad_Timestamp,
  coalesce(sum(_c) FILTER (WHERE coalesce(trim(Transaction_ID), '') = ''), 0)::BIGINT AS Null_ID,
  coalesce(sum(_c) FILTER (WHERE Account_Number IS NULL), 0)::BIGINT AS Null_Account,
  coalesce(sum(_c) FILTER (WHERE Amount IS NULL), 0)::BIGINT AS Null_Amount,
  coalesce(sum(_c) FILTER (WHERE coalesce(upper(trim(Country)), '') IN ('', 'N/A')), 0)::BIGINT AS Unknown_Country,
  coalesce(sum(_c) FILTER (WHERE _cat IS NOT NULL AND _cat NOT IN ('GROCERIES', 'FOOD', 'TRAVEL', 'FUEL',
    'PHARMACY', 'DIGITAL', 'ENTERTAINMENT', 'SHOPPING', 'ELECTRONICS', 'CLOTHING', 'SALARY', 'BILLS',
    'CASH WITHDRAWAL', 'N/A')), 0)::BIGINT AS Other_Category,
  (sum(_c) - count(*))::BIGINT AS Repeated_Rows
FROM flagged GROUP BY Load_Month"""

UNMAPPED_CATEGORY_REPORT_SQL = """SELECT upper(trim(Category)) AS Category_Upper, count(*) AS "Rows" FROM raw_transactions
WHERE upper(trim(Category)) NOT IN ('GROCERIES', 'FOOD', 'TRAVEL', 'FUEL', 'PHARMACY', 'DIGITAL',
  'ENTERTAINMENT', 'SHOPPING', 'ELECTRONICS', 'CLOTHING', 'SALARY', 'BILLS', 'CASH WITHDRAWAL', 'N/A')
GROUP BY 1"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH ev AS (SELECT *, {_PARSE} AS _ts FROM raw_transactions)
SELECT Load_Month, strftime(_ts, '%Y_%m') AS Event_Month, count(*) AS "Rows",
  max(CAST(floor((epoch_us(Ingested_At) - epoch_us(_ts)) / 1000000.0) AS BIGINT)) AS Max_Lag_Seconds
FROM ev WHERE _ts IS NOT NULL AND strftime(_ts, '%Y_%m') <> Load_Month GROUP BY 1, 2"""

BALANCE_ARITHMETIC_CHECK_SQL = """WITH r AS (
    SELECT *, lower(trim(Status)) AS _st, lower(trim(Type)) AS _ty FROM raw_transactions
    WHERE Opening_Balance IS NOT NULL AND Amount IS NOT NULL AND Closing_Balance IS NOT NULL)
SELECT Transaction_ID, Load_Month, Ingested_At, 'declined_changed' AS "Check" FROM r
  WHERE _st = 'declined' AND abs(Closing_Balance - Opening_Balance) > 0.005
UNION ALL
SELECT Transaction_ID, Load_Month, Ingested_At, 'debit_mismatch' FROM r
  WHERE _st = 'completed' AND _ty <> 'deposit' AND abs(Opening_Balance - Amount - Closing_Balance) > 0.005
UNION ALL
SELECT Transaction_ID, Load_Month, Ingested_At, 'credit_mismatch' FROM r
  WHERE _st = 'completed' AND _ty = 'deposit' AND abs(Opening_Balance + Amount - Closing_Balance) > 0.005
UNION ALL
SELECT Transaction_ID, Load_Month, Ingested_At, 'negative_closing' FROM r WHERE Closing_Balance < 0"""

CURRENCY_COUNTRY_MISMATCH_SQL = """WITH r AS (
    SELECT upper(trim(Country)) AS Country, upper(trim(Currency)) AS Currency FROM raw_transactions),
  e AS (
    SELECT *, CASE WHEN Country = 'UK' THEN 'GBP' WHEN Country = 'USA' THEN 'USD' ELSE 'EUR' END
      AS Expected_Currency
    FROM r WHERE Country IS NOT NULL AND Currency IS NOT NULL AND Country <> '' AND Currency <> ''
      AND Country <> 'N/A')
SELECT Country, Currency, Expected_Currency, count(*) AS "Rows" FROM e
WHERE Currency <> Expected_Currency GROUP BY ALL"""

RENDER_RAW_ROWS_SQL = f"""WITH {_CLEANSED}
SELECT Transaction_ID, Account_Number, strftime("Timestamp", '%Y-%m-%d %H:%M:%S') AS "Timestamp", Type,
  Opening_Balance, Amount, Closing_Balance, lower(Status) AS Status, Transaction_Mode, Category,
  lower(Channel) AS Channel, Merchant_Name, Location, lower(Country) AS Country, Currency
FROM cleansed"""

CURRENCY_FOR_COUNTRY_SQL = """SELECT Place, Country,
  CASE WHEN upper(trim(Country)) = 'UK' THEN 'GBP' WHEN upper(trim(Country)) = 'USA' THEN 'USD' ELSE 'EUR' END
    AS Currency
FROM places"""

SCAN_ONE_MONTH_SQL = f"WITH {_CLEANSED}\nSELECT {_CLEANSED_18} FROM cleansed WHERE year_month = '2024_06'"

_ARRIVAL_FIRST = f"""{_TYPED},
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At, {_TIE}, "Timestamp") AS _rn
    FROM typed),
  cleansed AS (SELECT *, CAST("Timestamp" AS DATE) AS "Date", strftime("Timestamp", '%H:%M:%S') AS "Time",
    strftime("Timestamp", '%Y_%m') AS year_month FROM ranked WHERE _rn = 1)"""

STREAM_CLEANSE_TRANSACTIONS_SQL = f"WITH {_ARRIVAL_FIRST}\nSELECT {_CLEANSED_18} FROM cleansed"

STREAM_MONTHLY_COUNTS_SQL = f"""WITH {_ARRIVAL_FIRST}
SELECT year_month, count(*) AS n FROM cleansed GROUP BY year_month"""

STREAM_CURATE_TRANSACTIONS_SQL = f"""WITH {_ARRIVAL_FIRST},
  seen AS (
    SELECT *, max(epoch_us("Timestamp")) OVER (ORDER BY epoch_us(Ingested_At)
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _seen FROM cleansed),
  accepted AS (
    SELECT * FROM seen WHERE _seen IS NULL OR epoch_us("Timestamp") >= _seen - 86400000000),
  {_features("accepted", "feat", _MONTH)},
  {_labels("feat", "curated")}
SELECT {_CURATED_22} FROM curated"""

ACCOUNT_VELOCITY_PROFILE_SQL = f"""WITH {_CURATED},
  peaks AS (SELECT *, max(Txn_Count_5min) OVER (PARTITION BY Account_Number, year_month) AS _peak FROM curated)
SELECT Account_Number, year_month, count(*) AS "Rows", max(_peak) AS Peak_Count,
  date_trunc('second', min("Timestamp") FILTER (WHERE Txn_Count_5min = _peak)) AS Peak_End
FROM peaks GROUP BY Account_Number, year_month"""

_RULE_FLAGS = {"repeated_declines": "_d1", "foreign_burst": "_d2", "high_amount": "_d3", "international_decline": "_d4",
               "impossible_travel": "_d5", "back_to_back": "_m1", "night_high": "_m2", "high_velocity": "_m3",
               "foreign_activity": "(_country <> 'UK' AND NOT Is_Fraud)"}
_RULES_FIRED = " + ".join(f"coalesce({flag}, false)::INT" for flag in _RULE_FLAGS.values())
RULE_OVERLAP_SUMMARY_SQL = f"WITH {_CURATED}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{rule}' AS "Rule", count(*) AS Fired_Rows,
  count(*) FILTER (WHERE Fraud_Type <> '{rule}' AND Monitor_Type <> '{rule}') AS Hidden_Rows,
  count(*) FILTER (WHERE {_RULES_FIRED} = 1) AS Sole_Rows FROM curated WHERE {flag}"""
    for rule, flag in _RULE_FLAGS.items())

BUILD_ALERT_CASES_SQL = f"""WITH {_CURATED},
  alerts AS (
    SELECT *, coalesce(CAST(Account_Number AS VARCHAR), 'row ' || Transaction_ID) AS _who FROM curated
    WHERE Is_Fraud OR Need_Monitor),
  opened AS (
    SELECT *, coalesce(_sec - lag(_sec) OVER (PARTITION BY _who ORDER BY "Timestamp", Transaction_ID) > 2700, true)::INT
      AS _opens FROM alerts),
  numbered AS (
    SELECT *, sum(_opens) OVER (PARTITION BY _who ORDER BY "Timestamp", Transaction_ID) AS _case FROM opened)
SELECT arg_min(Transaction_ID, ("Timestamp", Transaction_ID)) AS First_Transaction_ID, any_value(Account_Number) AS Account_Number,
  min("Timestamp") AS Case_Start, max("Timestamp") AS Case_End, count(*) AS "Rows",
  count(*) FILTER (WHERE Is_Fraud) AS Fraud_Rows, count(*) FILTER (WHERE Need_Monitor) AS Monitor_Rows,
  sum(Amount) FILTER (WHERE Status = 'COMPLETED') AS Completed_Amount,
  list_sort(list_distinct(list_filter(flatten(list([Fraud_Type, Monitor_Type])), lambda x: x <> ''))) AS Labels
FROM numbered GROUP BY _who, _case"""

RESTATED_SINCE_MONTH_CLOSE_SQL = f"""WITH {_CURATED},
  closes AS (
    SELECT DISTINCT strftime("Timestamp", '%Y_%m') AS _month, date_trunc('month', "Timestamp") + INTERVAL 1 MONTH AS _close
    FROM typed),
  arrived AS (
    SELECT *, row_number() OVER (PARTITION BY _month, Transaction_ID ORDER BY "Timestamp", {_TIE}) AS _rn
    FROM typed JOIN closes ON epoch_us(Ingested_At) < epoch_us(_close)),
  closing_rows AS ({_with_calendar("arrived WHERE _rn = 1 AND strftime(\"Timestamp\", '%Y_%m') = _month")}),
  {_features("closing_rows", "closing_feat", _MONTH)},
  {_labels("closing_feat", "closing")}
SELECT year_month, Transaction_ID,
  CASE WHEN c.Is_Fraud IS NULL THEN 'added' WHEN f.Is_Fraud IS NULL THEN 'removed' ELSE 'changed' END AS Change,
  c.Amount AS Close_Amount, f.Amount AS Final_Amount, c.Fraud_Type AS Close_Fraud_Type, f.Fraud_Type AS Final_Fraud_Type,
  c.Monitor_Type AS Close_Monitor_Type, f.Monitor_Type AS Final_Monitor_Type
FROM closing c FULL JOIN curated f USING (year_month, Transaction_ID)
WHERE c.Is_Fraud IS NULL OR f.Is_Fraud IS NULL OR c.Amount IS DISTINCT FROM f.Amount
  OR c.Fraud_Type <> f.Fraud_Type OR c.Monitor_Type <> f.Monitor_Type"""

PUBLISH_LAYERS_TO_CATALOG_SQL = f"""WITH {_CURATED}
SELECT {_CURATED_22}, (SELECT any_value(a.Home_City) FROM accounts a WHERE a.Account_Number = c.Account_Number) AS Home_City
FROM curated c"""

# Queries whose stored result equals a layer stated above.
MATCH_MERCHANT_DIRECTORY_SQL = f"""WITH {_CLEANSED},
entries AS (SELECT lower(trim(Merchant_Name, ' ')) AS e, * EXCLUDE (Merchant_Name) FROM merchants),
fits AS (SELECT t.Transaction_ID, t.Amount, m.Merchant_Code, m.Min_Amount, m.Max_Amount, row_number() OVER (
    PARTITION BY t.Transaction_ID ORDER BY length(m.e) DESC NULLS LAST, CASE WHEN m.Pool = 'global' THEN 2
      WHEN m.Pool NOT IN ('domestic', 'international') THEN 9 WHEN (m.Pool = 'domestic') = coalesce(t.Country = 'UK', false) THEN 1 ELSE 3 END,
      m.Merchant_Code) AS n
  FROM cleansed t LEFT JOIN entries m ON m.e <> '' AND (lower(trim(t.Merchant_Name, ' ')) = m.e OR starts_with(lower(trim(t.Merchant_Name, ' ')), m.e || ' ')))
SELECT Transaction_ID, Merchant_Code, CASE WHEN Amount + Min_Amount + Max_Amount IS NOT NULL THEN Amount BETWEEN Min_Amount AND Max_Amount END AS In_Range
FROM fits WHERE n = 1"""

TRACE_COMMON_MERCHANTS_SQL = f"""WITH {_CURATED},
firsts AS (SELECT Account_Number, min("Timestamp") AS f FROM curated WHERE Is_Fraud GROUP BY ALL),
uses AS (SELECT c.Merchant_Name, c.Account_Number, coalesce(bool_or(f <= c."Timestamp" + INTERVAL 720 HOUR), false) AS hit
  FROM curated c LEFT JOIN firsts USING (Account_Number)
  WHERE c.Account_Number IS NOT NULL AND upper(c.Merchant_Name) NOT IN ('', 'N/A') AND (f IS NULL OR c."Timestamp" < f) GROUP BY ALL)
SELECT Merchant_Name, count(*) AS Accounts, count_if(hit) AS Hit_Accounts, count_if(hit) / count(*) AS Hit_Rate FROM uses GROUP BY Merchant_Name"""

BUILD_TRAINING_FEATURES_SQL = f"""WITH {_CLEANSED},
pairs AS (SELECT t.Transaction_ID, t.Account_Number, t."Timestamp", t.Merchant_Name, t.Country, e."Timestamp" AS seen, e.Status AS st, e.Amount AS amt,
    e.Merchant_Name AS mer, e.Country AS cou, coalesce(e."Timestamp" >= t."Timestamp" - INTERVAL 720 HOUR, false) AS recent
  FROM cleansed t LEFT JOIN cleansed e ON e.Account_Number = t.Account_Number AND e."Timestamp" < t."Timestamp" WHERE t.Account_Number IS NOT NULL)
SELECT Transaction_ID, Account_Number, "Timestamp", count_if(recent) AS Recent_Rows, count_if(recent AND st = 'DECLINED') AS Recent_Declines,
  count(DISTINCT mer) FILTER (recent) AS Recent_Merchants, CAST(sum(CAST(round(amt * 100) AS BIGINT)) FILTER (recent) AS DOUBLE) / 100 / count(amt) FILTER (recent) AS Recent_Mean_Amount,
  NOT coalesce(bool_or(mer = Merchant_Name), false) AS New_Merchant, NOT coalesce(bool_or(cou = Country), false) AS New_Country,
  (epoch_us("Timestamp") - epoch_us(max(seen))) // 1000000 AS Idle_Seconds
FROM pairs GROUP BY Transaction_ID, Account_Number, "Timestamp", Merchant_Name, Country"""

RUN_LAYERS_FROM_RAW_SQL = CURATE_TRANSACTIONS_SQL
RERUN_SINGLE_MONTH_SQL = CURATE_TRANSACTIONS_SQL
RESUME_LAYERS_AFTER_STOP_SQL = CURATE_TRANSACTIONS_SQL
EXPORT_CURATED_CSV_BY_MONTH_SQL = CURATE_TRANSACTIONS_SQL
MERGE_RAW_BATCHES_INTO_CLEANSED_SQL = CLEANSE_TRANSACTIONS_SQL


def by_query() -> dict[str, str]:
    """Query name -> reference SQL, for every constant above."""
    return {k[: -len("_SQL")].lower(): v for k, v in globals().items() if k.endswith("_SQL") and isinstance(v, str)}
