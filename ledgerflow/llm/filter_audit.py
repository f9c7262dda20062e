"""How text filters interact: what each removes, in every order, and how much of it others would remove too.

Every document gets a mask of the filters that it fails. Documents are counted per part and mask, and
those few counts hold the answer for any order of the filters, since a document falls to the first
filter of the order that is in its mask.

One filter looks at the whole table: it fails texts that stand under a smaller id already. Comparing whole
texts means shuffling them, so a counting sketch goes ahead. Each text adds one to two counters of a 64-counter
word that its hash picks, and Spark merges the counters of all tasks. A text with a counter that nobody
else raised is unique for certain. Only the others are grouped by their full text.
"""

from __future__ import annotations

import json
import math
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.storage import run_root

#: Sketch words with raised counters that are still broadcast: 16 bytes each, so 32 MB.
BROADCAST_WORDS = 2_000_000
REPEATS = "E"


def text_rules(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: too short, repetitive, loud, or with signs of markup."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _word(h: Column, words: int) -> Column:
    return F.pmod(h, F.lit(words))


def _counters(h: Column) -> tuple[Column, Column]:
    """Two different counters, 0 to 63, of a text's sketch word."""
    mixed = F.xxhash64(h)
    first = F.pmod(mixed, F.lit(64))
    return first, F.pmod(first + 1 + F.pmod(F.shiftright(mixed, 6), F.lit(63)), F.lit(64))


def counting_sketch(hashes: DataFrame, words: int) -> DataFrame:
    """(word, shared): for each sketch word the counters that were raised more than once, as bits.

    ``hashes`` has a column ``h``. Counters are summed within each task first, so a text with very
    many copies costs one row a task.
    """
    raised = hashes.select(_word(F.col("h"), words).alias("word"), F.explode(F.array(*_counters(F.col("h")))).alias("counter"))
    return (raised.groupBy("word", "counter").count().filter("count > 1")
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, cast(counter AS int)))").alias("shared")))


def _marked(rows: DataFrame, sketch: DataFrame | None, words: int) -> DataFrame:
    """``rows`` with ``maybe``: whether the text can have a copy. Without a sketch every text can."""
    if sketch is None:
        return rows.withColumn("maybe", F.lit(True))
    both = F.lit(0).cast("long")
    for counter in _counters(F.col("h")):
        both = both.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), counter.cast("int")))
    found = rows.join(F.broadcast(sketch), _word(F.col("h"), words) == F.col("word"), "left")
    return found.select(*rows.columns, F.coalesce(F.col("shared").bitwiseAND(both) == both, F.lit(False)).alias("maybe"))


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(id, part, fails) of every row; bit 0 of ``fails`` stands for the first filter, and so on.

    A null text reads as empty and a null part as the empty string. Rows without an id never count as
    repeats, nor do rows that share the smallest id of their text. Where texts that may have copies pick more than
    ``BROADCAST_WORDS`` sketch words, the sketch is left out and texts are grouped by their SHA-256.
    """
    spark, words = docs.sparkSession, max(docs.count(), 1)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("h"))
    path = run_root(spark, "sketch")
    counting_sketch(rows.select("h"), words).write.parquet(path)
    sketch = spark.read.parquet(path)
    small = sketch.count() <= BROADCAST_WORDS
    marked = _marked(rows, sketch if small else None, words)
    whole = F.col("text") if small else F.sha2("text", 256)
    firsts = (marked.filter("maybe AND id IS NOT NULL").groupBy(whole.alias("whole"), "h").agg(F.min("id").alias("id"))
              .groupBy("id").agg(F.collect_set("h").alias("first_of")))
    fails = F.lit(0)
    for k, failed in enumerate(text_rules(F.col("text")).values()):
        fails = fails + F.when(failed, 1 << k).otherwise(0)
    light = marked.select("id", "part", "h", "maybe", fails.alias("fails"))
    repeat = F.col("maybe") & F.col("id").isNotNull() & ~F.coalesce(F.array_contains("first_of", F.col("h")), F.lit(False))
    return light.join(firsts, "id", "left").select("id", "part", (F.col("fails") + F.when(repeat, 1 << 4).otherwise(0)).alias("fails"))


def _orders(letters: str) -> Column:
    """One row for each order of the filters and each step of it."""
    bit = {letter: 1 << k for k, letter in enumerate(letters)}
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": bit[letter], "earlier": sum(bit[x] for x in order[:k])}
             for order in permutations(letters) for k, letter in enumerate(order)]
    return F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>"))


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What each filter does at each step of each order, for every part of the documents.

    Returns part, filter_order, step and, as document counts, ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fails this filter but fell to an earlier one), ``unique_fails`` (fails this filter alone),
    ``good_lost`` and ``toxic_lost`` (removed here and labelled so), and ``shapley``: what the filter removes, summed over all orders.
    ``labels`` has quality and toxic, 0 or 1, for some ids; of repeated labels the larger counts. Every part has all
    orders and steps; without documents there are no rows.
    """
    letters = "".join([*text_rules(F.lit("")), REPEATS])
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(*[F.max((F.col(c) == 1).cast("long")).alias(n) for c, n in (("quality", "good"), ("toxic", "bad"))])
    counted = (failed_filters(docs, id_col, text_col, part_col).join(marks, "id", "left").groupBy("part", "fails")
               .agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "bad")]))
    masks = counted.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "bad")).alias("masks"))
    rows = masks.select("part", "masks", _orders(letters))

    def total(test, value=lambda m: m["n"]) -> Column:
        return F.aggregate(F.filter("masks", test), F.lit(0).cast("long"), lambda sum_, m: sum_ + value(m))

    own = lambda m: m["fails"].bitwiseAND(F.col("own")) != 0
    earlier = lambda m: m["fails"].bitwiseAND(F.col("earlier")) != 0
    here = lambda m: own(m) & ~earlier(m)
    share = lambda m: (m["n"] * math.factorial(len(letters)) / F.bit_count(m["fails"])).cast("long")
    return rows.select(
        "part", "filter_order", "step",
        total(lambda m: ~own(m) & ~earlier(m)).alias("kept"),
        total(here).alias("removed"),
        total(lambda m: own(m) & earlier(m)).alias("redundant"),
        total(lambda m: m["fails"] == F.col("own")).alias("unique_fails"),
        total(here, lambda m: m["good"]).alias("good_lost"),
        total(here, lambda m: m["bad"]).alias("toxic_lost"),
        total(own, share).alias("shapley"))
