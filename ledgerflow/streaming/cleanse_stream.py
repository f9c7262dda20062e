"""Cleansing a stream of arriving raw rows, keeping each transaction's first version.

The raw stream is parsed and normalised row by row (stateless) and unreadable rows go to a
quarantine sink. The rest is grouped by ``Transaction_ID``; the state of an ID is its first
valid version to arrive: that of the earliest batch, there the smallest ``Ingested_At``,
then the smallest remaining columns. It never expires. A batch reports the IDs it has
touched, and those whose first version came with this very batch are stored, each
batch in a folder of its own, so a stopped query resumes without lost or doubled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.cleanse import add_calendar, normalise, split_valid_time
from ledgerflow.schemas import CLEANSED_COLUMNS, CLEANSED_FIELDS, RAW_COLUMNS, RAW_SCHEMA
from ledgerflow.sources.storage import file_exists

STREAM_COLUMNS = CLEANSED_COLUMNS + ["Ingested_At"]
STREAM_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in CLEANSED_FIELDS] + [T.StructField("Ingested_At", T.TimestampType(), True)]
)
#: Columns that follow from ``Timestamp`` are computed again instead of kept in the state.
CALENDAR = ("Date", "Time", "year_month")
ARRIVAL_ORDER = ["Ingested_At", "Account_Number", "Timestamp"] + [
    c for c in CLEANSED_COLUMNS if c not in ("Transaction_ID", "Account_Number", "Timestamp", *CALENDAR)]
BATCH_BYTES = 64 << 30


def read_raw_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw parquet files under ``source`` as a stream, oldest files first, about ``batch_bytes`` of files a batch."""
    return (spark.readStream.schema(RAW_SCHEMA).option("maxBytesPerTrigger", str(batch_bytes))
            .option("latestFirst", False).parquet(source))


def cleanse_stream(raw_stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(first valid version of each ID, rows whose time does not read), both streaming; the first in update mode."""
    valid, rejected = split_valid_time(raw_stream.select(*RAW_COLUMNS))
    typed = normalise(valid).withColumn("_batch", F.current_timestamp())
    version = F.min(F.struct("_batch", *ARRIVAL_ORDER)).alias("v")
    first = typed.groupBy("Transaction_ID").agg(version).filter(F.col("v._batch") == F.current_timestamp())
    return add_calendar(first.select("Transaction_ID", "v.*")).select(*STREAM_COLUMNS), rejected


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def run_stream_cleanse(spark: SparkSession, source: str, root: str, batch_bytes: int = BATCH_BYTES,
                       state_store: str | None = ROCKSDB) -> None:
    """Runs the cleansing stream over everything available under ``source``, then stops.

    Writes ``root/cleansed`` (by batch and ``year_month``) and ``root/quarantine``; checkpoints
    live in ``root/_checkpoints`` so the next run continues where this one stopped. The
    per-ID state grows with every ID ever seen, so it is kept in RocksDB (on local disk,
    snapshotted to the checkpoint) rather than in executor memory; pass
    ``state_store=None`` to keep the session's provider.
    """

    def store(batch: DataFrame, epoch: int) -> None:
        """A batch that is repeated after a stop finds its folder complete and leaves it as it is."""
        path = f"{root}/cleansed/_epoch={epoch}"
        if not file_exists(spark, f"{path}/_SUCCESS"):
            batch.hint("rebalance", F.col("year_month")).write.mode("overwrite").partitionBy("year_month").parquet(path)

    before = {key: spark.conf.get(key, None) for key in ("spark.sql.session.timeZone", PROVIDER)}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if state_store is not None:
        spark.conf.set(PROVIDER, state_store)
    try:
        first, rejected = cleanse_stream(read_raw_stream(spark, source, batch_bytes))
        running = [
            rejected.writeStream.format("parquet").option("path", f"{root}/quarantine")
            .option("checkpointLocation", f"{root}/_checkpoints/quarantine").trigger(availableNow=True).start(),
            first.writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", f"{root}/_checkpoints/cleansed").trigger(availableNow=True).start()]
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    for query in running:
        query.awaitTermination()


def read_stream_cleansed(spark: SparkSession, root: str, with_arrival: bool = False) -> DataFrame:
    df = spark.read.schema(STREAM_SCHEMA).parquet(f"{root}/cleansed")
    return df.select(*(STREAM_COLUMNS if with_arrival else CLEANSED_COLUMNS))


def run_stream_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count per month over the cleansed stream; returns the latest counts.

    The counts are a complete-mode aggregate (one row per month) rewritten after each
    micro-batch, so a month receiving a late row is updated in place.
    """
    stream = spark.readStream.schema(STREAM_SCHEMA).parquet(f"{root}/cleansed")
    counts = stream.groupBy("year_month").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/monthly_counts")

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{root}/_checkpoints/monthly_counts").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{root}/monthly_counts").select("year_month", "n")
