"""The layer jobs: raw to cleansed (with quarantine), cleansed to curated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import RuleConfig, SkewConfig
from ledgerflow.operators.cleanse import add_clock, cleanse, prepare_for_rules, repeated_ids
from ledgerflow.operators.features import hot_series, series_keys, with_features
from ledgerflow.operators.cleanse import PARSED, with_event_time
from ledgerflow.operators.labels import drop_features, flag_fraud, monitor_type
from ledgerflow.schemas import CURATED_COLUMNS

DEFAULT_SKEW = SkewConfig()


def prepare_session(spark: SparkSession) -> SparkSession:
    """The session setting the layers rely on: a UTC wall clock (text times without an
    offset are UTC). Sinks state their overwrite mode on each write."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def cleanse_layer(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleansed, quarantined) from stored raw rows; see ``operators.cleanse.cleanse``.

    Rows that are alone with their ID are not shuffled.
    """
    return cleanse(raw, repeated=repeated_ids(raw))


def hot_series_from_raw(raw: DataFrame, cfg: RuleConfig = RuleConfig(),
                        skew: SkewConfig = DEFAULT_SKEW) -> DataFrame:
    """Heavy account series counted on raw rows (two columns), before de-duplication.

    Copies make the counts slightly high, which only matters to which series are split,
    never to the result; it spares the window stage a second pass over cleansing.
    """
    rows = with_event_time(raw.select("Account_Number", "Timestamp")).filter(F.col(PARSED).isNotNull())
    rows = rows.select("Account_Number", F.date_format(F.col(PARSED), "yyyy_MM").alias("year_month"),
                       F.col(PARSED).alias("Timestamp"))
    return hot_series(rows, series_keys(cfg), skew)


def features_for_rules(cleansed: DataFrame, cfg: RuleConfig = RuleConfig(),
                       skew: SkewConfig | None = DEFAULT_SKEW, **kw) -> DataFrame:
    """Cleansed rows with the rule-ready fields and the eleven window features."""
    return with_features(cleansed, cfg, skew, prepare=prepare_for_rules, **kw)


def label(featured: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    return featured.transform(flag_fraud, cfg).transform(monitor_type, cfg)


def curate(cleansed: DataFrame, cfg: RuleConfig = RuleConfig(),
           skew: SkewConfig | None = DEFAULT_SKEW, hot: DataFrame | None = None) -> DataFrame:
    """Every cleansed row with its four labels; one window shuffle, then a projection.

    Under month scope each task holds rows of few months, so a layer by month can be written as it comes.
    """
    # Date and time of day follow from the timestamp, so they are not moved.
    labelled = label(features_for_rules(cleansed.drop("Date", "Time"), cfg, skew, hot=hot), cfg)
    return drop_features(labelled).transform(add_clock).select(*CURATED_COLUMNS)
