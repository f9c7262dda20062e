"""Per-account window features: neighbours, gaps and trailing counts.

All windows share one partitioning, the account series (account and month under month
scope, account alone under continuous scope), so the stage costs one shuffle. Trailing
windows are range frames over whole epoch seconds, inclusive at both ends, so every row
of the same second is counted. Neighbours are ordered by (second, time, ID) so ties
resolve the same way every run, and that order also satisfies the range frames' sort.

A heavy series (one account carrying a large share of all rows) would land in a single
window task. With a :class:`SkewConfig`, series above a row threshold are cut into time
slices; each slice also receives copies of the rows in the lookback before it, of those in
the lookahead after it, and of the nearest row beyond either, so every count and every
neighbour is the one the uncut series has.

A trailing count is the running count up to now less the running count up to the window's
start. Both only ever grow, so a row costs the same however many rows its window holds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import RuleConfig, SkewConfig
from ledgerflow.functions.scalars import with_totals

SEC = "_sec"
SLICE = "_slice"
CORE = "_core"
SHARE = "_share"
#: A month's series are shuffled in this many shares, so a task holds rows of few months.
MONTH_SHARES = 64


def series_keys(cfg: RuleConfig) -> list[str]:
    if cfg.scope == "month":
        return ["Account_Number", "year_month"]
    if cfg.scope == "continuous":
        return ["Account_Number"]
    raise ValueError(f"unknown scope {cfg.scope!r}")


def _is_foreign(cfg: RuleConfig) -> Column:
    return F.col("_country") != F.lit(cfg.home_country)


def _feature_columns(keys: list[str], cfg: RuleConfig, carry: tuple[str, ...] = ()) -> dict[str, Column]:
    w = Window.partitionBy(*keys)
    ordered = w.orderBy(F.col(SEC), F.col("Timestamp"), F.col("Transaction_ID"))

    def trailing(counted: Column, n: int) -> Column:
        running = w.orderBy(F.col(SEC))
        until = [F.count_if(counted).over(running.rangeBetween(Window.unboundedPreceding, end)) for end in (0, -n - 1)]
        return until[0] - until[1]

    prev_sec = F.lag(SEC).over(ordered)
    next_sec = F.lead(SEC).over(ordered)
    carried = {}
    for c in carry:
        carried[f"Prev_{c}"] = F.lag(c).over(ordered)
        carried[f"Next_{c}"] = F.lead(c).over(ordered)
    return {
        **carried,
        "Prev_Timestamp": F.lag("Timestamp").over(ordered),
        "Prev_Status": F.lag("_status").over(ordered),
        "Prev_Country": F.lag("_country").over(ordered),
        "Next_Timestamp": F.lead("Timestamp").over(ordered),
        "Next_Status": F.lead("_status").over(ordered),
        "Next_Country": F.lead("_country").over(ordered),
        "Prev_Delta_Min": (F.col(SEC) - prev_sec) / F.lit(60.0),
        "Next_Delta_Min": (next_sec - F.col(SEC)) / F.lit(60.0),
        "Decline_Count_10min": trailing(F.col("_status") == F.lit("DECLINED"), cfg.decline_window_s),
        "Foreign_Count_45min": trailing(_is_foreign(cfg), cfg.burst_window_s),
        "Txn_Count_5min": trailing(F.lit(True), cfg.velocity_window_s),
    }


def with_features(df: DataFrame, cfg: RuleConfig = RuleConfig(),
                  skew: SkewConfig | None = None, carry: tuple[str, ...] = (),
                  hot: DataFrame | None = None, prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Adds the eleven window feature columns to rule-ready rows (see ``prepare_for_rules``).

    ``prepare`` makes the rows rule-ready once they are shuffled, so the added fields do not move with them.

    ``carry`` names extra columns whose previous and next values are added as
    ``Prev_<c>`` and ``Next_<c>``.
    ``hot`` is the set of heavy series (``hot_series``); when omitted it is counted from
    ``df``, which costs one extra pass over the input. Any hot set gives the same result;
    it only decides which series are cut into slices.
    """
    keys = series_keys(cfg)
    df = df.withColumn(SEC, F.unix_seconds(F.col("Timestamp")))
    if skew is None or skew.hot_rows is None:
        out = (df if prepare is None else prepare(df)).withColumns(_feature_columns(keys, cfg, carry))
        return out.drop(SEC)
    return _with_features_split(df, keys, cfg, skew, carry, hot, prepare).drop(SEC)


def hot_series(df: DataFrame, keys: list[str], skew: SkewConfig) -> DataFrame:
    """Series with more than the row threshold; at most ``max_hot_series`` of them.

    The threshold rises with the data so that no more than ``max_hot_series`` series can
    pass it (a series above ``N / max_hot_series`` rows is one of fewer than that many),
    which bounds the size of the broadcast that marks hot rows.
    """
    sec = F.unix_seconds(F.col("Timestamp")) if "Timestamp" in df.columns else F.col(SEC)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(sec).alias("_t0"), F.max(sec).alias("_t1"))
    total = counts.agg(F.sum("_n").alias("_total"))
    limit = F.greatest(F.lit(float(skew.hot_rows)), F.col("_total") / F.lit(float(skew.max_hot_series)))
    # Slice width: the series' span shared out so each slice holds about slice_rows rows.
    slices = F.ceil(F.col("_n") / F.lit(float(skew.slice_rows)))
    width = F.greatest(F.lit(skew.slice_s), F.ceil((F.col("_t1") - F.col("_t0") + 1) / slices)).cast("long")
    return with_totals(counts, total).filter(F.col("_n") > limit).select(
        *keys, F.lit(True).alias("_hot"), width.alias("_width"))


def _same_series(keys: list[str]) -> Column:
    """Rows ``d`` belong to the series ``h``; a NULL key is a series of its own."""
    return reduce(Column.__and__, [F.col(f"d.{k}").eqNullSafe(F.col(f"h.{k}")) for k in keys])


def _with_features_split(df: DataFrame, keys: list[str], cfg: RuleConfig, skew: SkewConfig,
                         carry: tuple[str, ...] = (), hot: DataFrame | None = None,
                         prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    back, ahead, size = cfg.lookback_s, cfg.lookahead_s, skew.slice_s
    if size < back + ahead:
        raise ValueError("slice_s must cover the lookback and the lookahead")
    hot = F.broadcast((hot if hot is not None else hot_series(df, keys, skew)).select(*keys, "_hot", "_width"))
    marked = df.alias("d").join(hot.alias("h"), _same_series(keys), "left")
    marked = marked.select("d.*", F.coalesce(F.col("h._hot"), F.lit(False)).alias("_hot"),
                           F.greatest(F.coalesce(F.col("h._width"), F.lit(size)), F.lit(size)).alias("_width"))

    size = F.col("_width")
    k = F.floor(F.col(SEC) / size).cast("long")
    copy = F.struct
    copies = F.when(
        F.col("_hot"),
        F.filter(
            F.array(
                copy(k.alias("s"), F.lit(True).alias("c")),
                # Lookback halo: the next slice reads this row through its trailing windows.
                F.when(F.col(SEC) >= (k + 1) * size - back, copy((k + 1).alias("s"), F.lit(False).alias("c"))),
                # Lookahead halo: the previous slice reads this row as a next neighbour.
                F.when(F.col(SEC) < k * size + ahead, copy((k - 1).alias("s"), F.lit(False).alias("c"))),
            ),
            lambda x: x.isNotNull(),
        ),
    ).otherwise(F.array(copy(F.lit(-1).cast("long").alias("s"), F.lit(True).alias("c"))))
    exploded = marked.withColumn("_copy", F.explode(copies)).withColumns(
        {SLICE: F.col("_copy.s"), CORE: F.col("_copy.c")}
    ).drop("_copy")
    sliced = exploded.drop("_hot", "_width").unionByName(_far_neighbours(df, hot, keys, back, ahead))
    series = [*keys, SLICE]
    if "year_month" in keys:
        share = F.pmod(F.hash(*[c for c in series if c != "year_month"]), F.lit(MONTH_SHARES))
        series, together = [*series, SHARE], ["year_month", SHARE]
        sliced = sliced.withColumn(SHARE, share)
    else:
        together = series
    # The second of each row follows from its time, so it is not moved.
    moved = sliced.drop(SEC).repartition(*together).withColumn(SEC, F.unix_seconds(F.col("Timestamp")))
    ready = moved if prepare is None else prepare(moved)
    return ready.withColumns(_feature_columns(series, cfg, carry)).filter(F.col(CORE)).drop(CORE, SLICE, SHARE)


def _far_neighbours(df: DataFrame, hot: DataFrame, keys: list[str], back: int, ahead: int) -> DataFrame:
    """For each slice of a heavy series, the nearest rows on either side that its halo leaves out.

    Each slice offers its last row to the next slice that has rows and its first row to the
    one before. These lie outside every trailing window of the slice they are copied to.
    """
    rest = [c for c in df.columns if c not in (SEC, "Timestamp", "Transaction_ID")]
    row = F.struct(SEC, "Timestamp", "Transaction_ID", *rest)
    heavy = df.alias("d").join(hot.alias("h"), _same_series(keys)).select("d.*", F.col("h._width"))
    ends = (heavy.groupBy(*keys, "_width", F.floor(F.col(SEC) / F.col("_width")).cast("long").alias("k"))
            .agg(F.min(row).alias("first"), F.max(row).alias("last")))
    series = Window.partitionBy(*keys).orderBy("k")
    offers = ends.withColumns({"after": F.lead("k").over(series), "before": F.lag("k").over(series)}).select(
        "_width",
        F.explode(F.array(F.struct(F.col("after").alias("s"), F.col("last").alias("row")),
                          F.struct(F.col("before").alias("s"), F.col("first").alias("row")))).alias("o"))
    sec, at, width = F.col(f"o.row.{SEC}"), F.col("o.s"), F.col("_width")
    beyond = (sec < at * width - back) | (sec >= (at + 1) * width + ahead)
    return offers.filter(beyond).select("o.row.*", at.alias(SLICE), F.lit(False).alias(CORE))


# Single-feature operators. Each adds its own window, so use ``with_features`` to get
# several at once over one shuffle and one sort.

def _ready(df: DataFrame) -> DataFrame:
    from ledgerflow.operators.cleanse import prepare_for_rules

    return df if "_status" in df.columns else prepare_for_rules(df)


def _over(df: DataFrame, cfg: RuleConfig, names: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    d = _ready(df).withColumn(SEC, F.unix_seconds(F.col("Timestamp")))
    cols = _feature_columns(series_keys(cfg), cfg, carry)
    return d.withColumns({n: cols[n] for n in names}).drop(SEC)


def with_previous(df: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """``Prev_Timestamp``, ``Prev_Status``, ``Prev_Country``; NULL on a series' first row."""
    return _over(df, cfg, ["Prev_Timestamp", "Prev_Status", "Prev_Country"])


def with_next(df: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """``Next_Timestamp``, ``Next_Status``, ``Next_Country``; NULL on a series' last row."""
    return _over(df, cfg, ["Next_Timestamp", "Next_Status", "Next_Country"])


def with_gaps(df: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """``Prev_Delta_Min``, ``Next_Delta_Min``: whole seconds to the neighbours over 60."""
    return _over(df, cfg, ["Prev_Delta_Min", "Next_Delta_Min"])


def decline_count(df: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """``Decline_Count_10min``: declined rows in the trailing decline window."""
    return _over(df, cfg, ["Decline_Count_10min"])


def foreign_count(df: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """``Foreign_Count_45min``: foreign rows in the trailing burst window."""
    return _over(df, cfg, ["Foreign_Count_45min"])


def txn_count(df: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """``Txn_Count_5min``: all rows in the trailing velocity window."""
    return _over(df, cfg, ["Txn_Count_5min"])
