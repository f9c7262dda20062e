"""Repeatable random draws.

A draw is a hash of ``(seed, purpose, key...)``, so a row's value depends only on its
own key: the same seed gives the same table whatever the partitioning or the order in
which executors see the rows. ``rand(seed)`` would depend on the partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def _as_col(k: str | Column | int) -> Column:
    if isinstance(k, Column):
        return k
    if isinstance(k, str):
        return F.col(k)
    return F.lit(k)


def uniform(seed: int, purpose: str, *keys: str | Column | int) -> Column:
    """A uniform double in [0, 1) from the top 53 bits of an xxhash64."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *[_as_col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_between(lo: Column | float, hi: Column | float, seed: int, purpose: str,
                    *keys: str | Column | int) -> Column:
    """A uniform double in [lo, hi)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    return lo_c + (hi_c - lo_c) * uniform(seed, purpose, *keys)


def uniform_int(lo: Column | int, hi: Column | int, seed: int, purpose: str,
                *keys: str | Column | int) -> Column:
    """A uniform integer in [lo, hi], both ends included."""
    lo_c = lo if isinstance(lo, Column) else F.lit(int(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(int(hi))
    span = (hi_c - lo_c + 1).cast("double")
    return (lo_c + F.floor(uniform(seed, purpose, *keys) * span)).cast("long")


def choice_index(n: Column | int, seed: int, purpose: str, *keys: str | Column | int) -> Column:
    """A uniform index in [0, n)."""
    return uniform_int(0, (n if isinstance(n, Column) else F.lit(int(n))) - 1, seed, purpose, *keys)
