"""Event-time parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import TIMESTAMP_FORMATS


def parse_event_time(c: str | Column, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Trimmed text to a timestamp, trying each format in turn; NULL when none reads it.

    Always parses with an explicit pattern, so a bare time of day or an impossible date
    (``2024-02-30``) is rejected rather than guessed. The session time zone must be UTC
    for text without an offset to mean UTC.
    """
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(f)) for f in formats])
