"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables.

A document's fingerprint is the bitwise majority of its shingle hashes. For every distinct
fingerprint the Hamming distances to a fixed set of reference fingerprints (pivots) are stored
beside it. By the triangle inequality two fingerprints within ``radius`` bits have distances
that differ by at most ``radius`` at every pivot, so a pair with a larger difference is thrown
out before its bits are compared.

Pairs meet on shared blocks: ``radius`` differing bits leave at least ``blocks - radius`` of the
blocks untouched, so every linked pair shares one of the block combinations and none is lost.
Equal fingerprints are one class before any pair is formed.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.text import spare_name
from ledgerflow.sources.storage import ensure_checkpoint_dir

HASH_SEED = 42
PIVOTS = 16


def fingerprint_text(text: str | None, size: int = 3) -> int:
    """64-bit SimHash of the ``size``-word shingles of a text, repeats included; no words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(size, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(bits), 255):
        ones += np.add.reduce(bits[k:k + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, size: int = 3) -> Column:
    """Fingerprint column (signed 64-bit) of a text column; null reads as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, size) for t in texts], dtype="int64")

    return of(text)


def _pivots(count: int) -> list[int]:
    return np.random.default_rng(1).integers(-2**63, 2**63 - 1, count, np.int64).tolist()


def near_pairs(classes: DataFrame, radius: int = 2, pivots: int = PIVOTS, blocks: int | None = None) -> DataFrame:
    """(a, b), a < b: all pairs of distinct ``fingerprint`` values that differ in 1 to ``radius`` bits."""
    blocks = blocks or radius + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in
              (sum(c) for c in combinations(masks, blocks - radius))]
    table = classes.select(
        F.col("fingerprint").alias("f"),
        *[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte").alias(f"d{k}")
          for k, p in enumerate(_pivots(pivots))],
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("part", "key"))
    x, y = table.alias("x"), table.alias("y")
    close = [F.abs(F.col(f"x.d{k}") - F.col(f"y.d{k}")) <= radius for k in range(pivots)]
    on = [F.col("x.part") == F.col("y.part"), F.col("x.key") == F.col("y.key"), F.col("x.f") < F.col("y.f"),
          *close, F.bit_count(F.col("x.f").bitwiseXOR(F.col("y.f"))) <= radius]
    return x.join(y, reduce(Column.__and__, on)).select(F.col("x.f").alias("a"), F.col("y.f").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 3, radius: int = 2) -> DataFrame:
    """(id, fingerprint, component_id): documents reachable from each other over near fingerprints.

    ``component_id`` is the smallest id of the group. Texts that are null, empty or blank have
    fingerprint 0. A row without id counts with its group's text but never names a group; a group
    of such rows only has a null ``component_id``. Repeated rows are each returned. Only the id
    and text columns are read, so other columns may have any names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), size).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    groups = connected_components(near_pairs(classes, radius)).withColumnRenamed("node", "fingerprint")
    linked = classes.join(groups, "fingerprint")
    named = linked.groupBy("component_id").agg(F.min("least").alias("joint"))
    joint = linked.join(named, "component_id").select("fingerprint", "joint")
    named_classes = (classes.join(joint, "fingerprint", "left")
                     .select("fingerprint", F.coalesce("joint", "least").alias("component_id")).checkpoint())
    return (prints.join(named_classes, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         size: int = 3, radius: int = 2) -> DataFrame:
    """The documents, one of each near-duplicate group (the smallest id); all columns are kept.

    Of repeated rows a single one stays. Different texts that share an id stay or go together, so
    none is lost to the other. Rows without id stay as they are.
    """
    groups = near_duplicates(docs, id_col, text_col, size, radius)
    kept = groups.filter(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    text = spare_name(docs.columns, "hash")
    named = docs.filter(F.col(id_col).isNotNull()).join(kept, id_col, "left_semi").withColumn(text, F.xxhash64(text_col))
    return named.dropDuplicates([id_col, text]).drop(text).unionByName(docs.filter(F.col(id_col).isNull()))
