"""Attaching whole-table aggregates (totals, counts) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds the columns of ``totals``, a global aggregate of exactly one row, to each row.

    The row is read as one scalar subquery (a struct of all its columns): Spark computes
    it once, reuses it for every column taken from it, and evaluates it inside the rows'
    projection, so no join is planned. A ``totals`` of more than one row is an error.
    """
    row = totals.select(F.struct(*totals.columns)).scalar()
    return df.withColumns({c: row[c] for c in totals.columns})
