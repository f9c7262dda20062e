"""String normalisation columns used by cleansing and the rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import MISSING


def title_case_keep_missing(c: str | Column, missing: str = MISSING) -> Column:
    """Each space-separated word upper-case first, rest lower; the missing marker is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(missing), F.lit(missing)).otherwise(F.initcap(col))


def upper_or_missing(c: str | Column, missing: str = MISSING) -> Column:
    """Upper case; NULL becomes the missing marker."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.upper(col), F.lit(missing))


def blank_to_null(c: str | Column) -> Column:
    """The empty string reads as NULL (rules treat an empty field as unknown)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))
