"""Raw rows to typed, normalised, de-duplicated rows.

The steps are separate ``DataFrame -> DataFrame`` functions so a caller can chain or
replace any of them with ``DataFrame.transform``. Their order matters: strings are
trimmed before NULLs are filled, and filled before casing and the category map.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import (
    CATEGORY_VOCABULARY,
    MISSING,
    OTHER_CATEGORY,
    TIMESTAMP_FORMATS,
    TITLE_CASE_COLUMNS,
    UPPER_CASE_COLUMNS,
)
from ledgerflow.functions.text import title_case_keep_missing, upper_or_missing
from ledgerflow.functions.timestamps import parse_event_time
from ledgerflow.schemas import CLEANSED_COLUMNS, MONEY_COLUMNS, RAW_COLUMNS, STRING_COLUMNS

PARSED = "_event_time"
#: Bits of the sketch of repeated keys: 16 MB at most, whatever the table's size.
SKETCH_BITS = 1 << 27


def with_event_time(df: DataFrame, col: str = "Timestamp",
                    formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """Adds the parsed event time as a helper column, leaving the raw text untouched."""
    return df.withColumn(PARSED, parse_event_time(col, formats))


def split_valid_time(df: DataFrame, col: str = "Timestamp",
                     formats: Sequence[str] = TIMESTAMP_FORMATS) -> tuple[DataFrame, DataFrame]:
    """(rows whose event time reads, rows whose event time does not), as two lazy plans.

    The rejected side keeps its input columns unchanged; together the two sides hold
    every input row exactly once.
    """
    parsed = df if PARSED in df.columns else with_event_time(df, col, formats)
    valid = parsed.filter(F.col(PARSED).isNotNull())
    rejected = parsed.filter(F.col(PARSED).isNull()).drop(PARSED)
    return valid, rejected


def to_utc(df: DataFrame, col: str = "Timestamp", source_tz: str = "UTC") -> DataFrame:
    """Shifts a wall-clock time in ``source_tz`` to UTC; identity for UTC."""
    if source_tz == "UTC":
        return df
    return df.withColumn(col, F.to_utc_timestamp(F.col(col), source_tz))


def cast_columns(df: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Casts numeric columns; a value that does not convert becomes NULL, the row stays."""
    types = types or {"Account_Number": "bigint", **{c: "double" for c in MONEY_COLUMNS}}
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})


def trim_strings(df: DataFrame, cols: Iterable[str] = STRING_COLUMNS) -> DataFrame:
    """Trims spaces (only spaces) at both ends of each string column."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols if c in df.columns})


def fill_strings(df: DataFrame, cols: Iterable[str] = STRING_COLUMNS,
                 sentinel: str = MISSING) -> DataFrame:
    """NULL strings become the sentinel; empty strings are left as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(sentinel)) for c in cols if c in df.columns})


def title_case(df: DataFrame, cols: Iterable[str] = TITLE_CASE_COLUMNS) -> DataFrame:
    return df.withColumns({c: title_case_keep_missing(c) for c in cols})


def upper_case(df: DataFrame, cols: Iterable[str] = UPPER_CASE_COLUMNS) -> DataFrame:
    return df.withColumns({c: upper_or_missing(c) for c in cols})


def category_column(c: Column, vocabulary: Mapping[str, str] = CATEGORY_VOCABULARY,
                    other: str = OTHER_CATEGORY, missing: str = MISSING) -> Column:
    """Upper-cased value looked up in the vocabulary; the missing marker stays; else ``other``.

    One map lookup instead of a chain of rewrites keeps the projection small.
    """
    pairs = [F.lit(x) for kv in {**vocabulary, missing: missing}.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.upper(c)), F.lit(other))


def map_category(df: DataFrame, col: str = "Category",
                 vocabulary: Mapping[str, str] = CATEGORY_VOCABULARY,
                 other: str = OTHER_CATEGORY) -> DataFrame:
    return df.withColumn(col, category_column(F.col(col), vocabulary, other))


def round_money(df: DataFrame, cols: Iterable[str] = MONEY_COLUMNS, scale: int = 2) -> DataFrame:
    """Rounds half away from zero on the shortest decimal form (1.005 -> 1.01)."""
    return df.withColumns({c: F.round(F.col(c), scale) for c in cols})


def add_clock(df: DataFrame, col: str = "Timestamp") -> DataFrame:
    """Adds ``Date`` and ``Time`` (``HH:mm:ss``) from UTC time."""
    return df.withColumns({"Date": F.to_date(F.col(col)), "Time": F.date_format(F.col(col), "HH:mm:ss")})


def add_calendar(df: DataFrame, col: str = "Timestamp") -> DataFrame:
    """Adds ``Date``, ``Time`` and ``year_month`` (``yyyy_MM``) from UTC time."""
    return add_clock(df, col).withColumn("year_month", F.date_format(F.col(col), "yyyy_MM"))


def dedupe(df: DataFrame, keys: Sequence[str] = ("Transaction_ID",),
           order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order`` (default: every other column, in order).

    Ascending with NULL first, so ties between copies resolve the same way every run.
    ``row_number() == 1`` lets Spark add a map-side group limit before the shuffle, so
    even a key held by a large share of rows leaves each map task as a single row.
    """
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _id_hash() -> Column:
    """Hash of a raw row's ID as cleansing leaves it."""
    return F.xxhash64(F.coalesce(F.trim(F.col("Transaction_ID")), F.lit(MISSING)))


def _place(id_hash: Column) -> Column:
    """Place of a key in the sketch of repeated keys, from 1 on."""
    return F.pmod(id_hash, F.lit(SKETCH_BITS)) + 1


def repeated_hashes(rows: DataFrame, key_hash: Column) -> DataFrame:
    """A sketch of the keys that several of ``rows`` share: bitmaps of hash places.

    Every repeated key is in it, and by chance some others. Only hashes of the keys are shuffled.
    """
    # Keys are counted by their whole hash: in a large table different keys often meet at one place.
    counts = rows.groupBy(key_hash.alias("_hash")).agg(F.count("*").alias("_n"))
    places = counts.filter("_n > 1").select(_place(F.col("_hash")).alias("_place"))
    return (places.groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))


def repeated_ids(raw: DataFrame, formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """The ``repeated_hashes`` of the IDs of all rows whose event time reads."""
    return repeated_hashes(split_valid_time(raw.select("Transaction_ID", "Timestamp"), formats=formats)[0], _id_hash())


def split_repeated(rows: DataFrame, repeated: DataFrame, key_hash: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows that are the only one of their key, all others and a few of the former); the key is the ID by default."""
    marked = (rows.withColumn("_place", _place(_id_hash() if key_hash is None else key_hash)).withColumn("_bucket", F.bitmap_bucket_number("_place"))
              .join(F.broadcast(repeated), "_bucket", "left"))
    bit = F.bitmap_bit_position("_place").cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    shared = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
    return tuple(marked.filter(side).drop("_bucket", "_place", "_bits") for side in (~shared, shared))


def rows_with_copies(rows: DataFrame, key_hash: Column) -> DataFrame:
    """The rows whose key others have too, and by chance a few that are alone with theirs."""
    return split_repeated(rows, repeated_hashes(rows, key_hash), key_hash)[1]


def normalise(valid: DataFrame) -> DataFrame:
    """Typed and normalised rows (before de-duplication and calendar columns)."""
    return (
        valid.withColumn("Timestamp", F.col(PARSED))
        .drop(PARSED)
        .transform(cast_columns)
        .transform(trim_strings)
        .transform(fill_strings)
        .transform(title_case)
        .transform(upper_case)
        .transform(map_category)
        .transform(round_money)
    )


def cleanse(raw: DataFrame, formats: Sequence[str] = TIMESTAMP_FORMATS,
            dedupe_order: Sequence[str] | None = None, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw rows to (cleansed, quarantined).

    Cleansed rows have the 18 cleansed columns, one per ``Transaction_ID`` across all
    months: the earliest event time wins, then the smallest remaining columns in output
    order. Quarantined rows are the raw rows whose event time cannot be read, unchanged.
    A NULL ID becomes ``N/A`` before de-duplication, so all such rows collapse into one.

    With ``repeated`` (the ``repeated_ids`` of the same rows) only rows that may share their ID are shuffled. The
    result is the same, but ``raw`` is read more often, so this pays for stored rows and not for computed ones.
    """
    raw_cols = [c for c in RAW_COLUMNS if c in raw.columns]
    valid, rejected = split_valid_time(raw.select(*raw_cols), formats=formats)
    typed_cols = [c for c in CLEANSED_COLUMNS if c not in ("Date", "Time", "year_month")]
    typed = lambda rows: normalise(rows).select(*typed_cols)
    if dedupe_order is None:
        dedupe_order = ["Timestamp"] + [c for c in typed_cols if c not in ("Transaction_ID", "Timestamp")]
    # Calendar columns derive from the time, so they are added after the shuffle: every
    # consumer of this plan then shares one identical de-duplication exchange.
    if repeated is None:
        unique = dedupe(typed(valid), order=dedupe_order)
    else:
        alone, shared = split_repeated(valid, repeated)
        unique = typed(alone).unionByName(dedupe(typed(shared), order=dedupe_order))
    return unique.transform(add_calendar).select(*CLEANSED_COLUMNS), rejected



def select_month(df: DataFrame, year_month: str) -> DataFrame:
    """One month's rows; on a layer stored by month this reads only that month's folder."""
    return df.filter(F.col("year_month") == F.lit(year_month))


def prepare_for_rules(df: DataFrame) -> DataFrame:
    """The fields the rules read, with an empty Status, Country or Type read as unknown."""
    return df.withColumns(
        {
            "_status": F.nullif(F.upper(F.col("Status")), F.lit("")),
            "_country": F.nullif(F.upper(F.col("Country")), F.lit("")),
            "_type": F.nullif(F.col("Type"), F.lit("")),
        }
    )
