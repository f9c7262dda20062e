"""Column-level helpers. Each returns a Column built from Spark built-ins."""

from ledgerflow.functions.draws import choice_index, uniform, uniform_int
from ledgerflow.functions.text import blank_to_null, title_case_keep_missing, upper_or_missing
from ledgerflow.functions.timestamps import parse_event_time

__all__ = [
    "blank_to_null",
    "choice_index",
    "parse_event_time",
    "title_case_keep_missing",
    "uniform",
    "uniform_int",
    "upper_or_missing",
]
