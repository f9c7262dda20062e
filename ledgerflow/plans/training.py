"""Features for fraud models: what was known of an account just before each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.queries import cleansed

RECENT_S = 720 * 3600
SLICE_S = 24 * 3600
#: Running totals: rows, declines, cents, rows with an amount, different merchants.
TOTALS = ("_rows", "_declines", "_cents", "_paid", "_merchants")


def _changes(rows: DataFrame, recent_us: int) -> DataFrame:
    """What each row adds to its account's totals (at ``_at``) and takes away again once it is no longer recent.

    A merchant counts from a use until the next one, or until the use is no longer recent. ``_use`` is set where the row itself stands.
    """
    again = F.lead("_at").over(Window.partitionBy("Account_Number", "Merchant_Name").orderBy("_at"))
    r = rows.withColumn("_again", again).withColumn("_last", F.coalesce(F.col("_again") != F.col("_at"), F.lit(True)))
    one = F.lit(1).cast("long")
    own = [one, (F.col("Status") == "DECLINED").cast("long"), F.coalesce(F.round(F.col("Amount") * 100).cast("long"), F.lit(0)),
           F.col("Amount").isNotNull().cast("long")]
    none = F.lit(0).cast("long")
    use = F.when(F.col("_last"), one).otherwise(0)
    old = F.col("_at") + recent_us

    def change(at, values, use_at=F.lit(None).cast("long")):
        return F.struct(at.alias("_at"), *[F.coalesce(v, none).alias(n) for n, v in zip(TOTALS, values)], use_at.alias("_use"))

    ends = F.least(F.coalesce("_again", old), old)
    events = F.array(change(F.col("_at"), [*own, use], F.col("_at")), change(old, [-v for v in map(lambda v: F.coalesce(v, none), own)] + [none]),
                     change(ends, [none] * 4 + [-use]))
    return r.select("Account_Number", F.inline(events))


def training_features(rows: DataFrame, recent_s: int = RECENT_S, slice_s: int = SLICE_S) -> DataFrame:
    """One row for each cleansed row with an account: its recent past, and whether merchant and country are new.

    All counts are differences of running totals, so cost does not depend on how much happens within the
    ``recent_s`` seconds. An account's time is cut into slices that are totalled on their own; what earlier slices hold
    comes from one row a slice, so a very busy account is spread over many tasks. Rows of one instant do not see each other.
    """
    rows = rows.filter(F.col("Account_Number").isNotNull()).withColumn("_at", F.unix_micros("Timestamp"))
    sliced = lambda df: df.withColumn("_slice", F.floor(F.col("_at") / (slice_s * 1_000_000)))
    seen = [F.sum(t).alias(t) for t in TOTALS]
    # One shuffle serves the totals of moments, the running totals and the totals of slices.
    changes = sliced(_changes(rows, recent_s * 1_000_000)).repartition("Account_Number", "_slice")
    known = changes.groupBy("Account_Number", "_slice", "_at").agg(*seen, F.max("_use").alias("_use"))
    before = Window.partitionBy("Account_Number", "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("Account_Number").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = known.groupBy("Account_Number", "_slice").agg(*seen, F.max("_use").alias("_use"))
    carried = per_slice.select("Account_Number", "_slice", *[F.sum(t).over(earlier).alias(f"{t}_0") for t in TOTALS], F.max("_use").over(earlier).alias("_use_0"))
    inside = known.select("Account_Number", "_slice", "_at", "_use", *[F.sum(t).over(before).alias(f"{t}_1") for t in TOTALS], F.max("_use").over(before).alias("_use_1"))
    total = lambda t: (F.coalesce(f"{t}_0", F.lit(0)) + F.coalesce(f"{t}_1", F.lit(0))).alias(t)
    past = inside.filter("_use IS NOT NULL").join(carried, ["Account_Number", "_slice"]).select(
        "Account_Number", "_at", *map(total, TOTALS), F.coalesce("_use_1", "_use_0").alias("_previous"))
    # First uses are joined to the moment they happen, so whole rows are shuffled once.
    first = [rows.groupBy("Account_Number", c).agg(F.min("_at").alias("_at")).select("Account_Number", "_at", F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")).alias("_first"))
             for c in ("Merchant_Name", "Country")]
    firsts = first[0].unionByName(first[1]).groupBy("Account_Number", "_at").agg(F.collect_list("_first").alias("_firsts"))
    new = lambda c: F.coalesce(F.exists("_firsts", lambda f: (f["kind"] == c) & f["name"].eqNullSafe(F.col(c))), F.lit(False))
    return (rows.join(past, ["Account_Number", "_at"]).join(firsts, ["Account_Number", "_at"], "left")
            .withColumns({"New_Merchant": new("Merchant_Name"), "New_Country": new("Country")})
            .select("Transaction_ID", "Account_Number", "Timestamp", F.col("_rows").alias("Recent_Rows"), F.col("_declines").alias("Recent_Declines"),
                    F.col("_merchants").alias("Recent_Merchants"), F.try_divide(F.col("_cents") / 100, "_paid").alias("Recent_Mean_Amount"),
                    "New_Merchant", "New_Country", F.floor((F.col("_at") - F.col("_previous")) / 1_000_000).alias("Idle_Seconds")))


def build_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every cleansed transaction."""
    return training_features(cleansed(spark, tables_dir))
