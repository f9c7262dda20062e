"""Repeated passages across documents: whole paragraphs with MinHash, and word runs wherever they stand.

A paragraph is a line of text, or the whole text where it has one line only. Equal paragraphs of any
length repeat; others meet when one of their MinHash bands agrees, the exact Jaccard similarity of
their word shingles decides, and linked paragraphs form one component.

Shared text that ignores line ends is found by runs of ``run`` words. The run with the smallest hash
among ``window`` neighbours is an anchor, so two documents that share ``run + window - 1`` words have
an anchor in common. Around such anchors every run is looked up, and neighbouring runs whose first
occurrence lies in the same place of the same document are joined to the full shared stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.text import Words, mix, shingles, text_blocks
from ledgerflow.sources.storage import ensure_checkpoint_dir, run_root

_UNIT = "id long, start int, end int, content long, bands array<long>"
_DETAIL = "id long, at int, start int, end int, content long, shingles array<long>"
_ODD = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PassageConfig:
    """A band holds ``rows`` MinHash values: a pair at similarity 0.8 misses all eight with 0.36**8, or 0.03%."""

    shingle: int = 5
    bands: int = 8
    rows: int = 2
    similarity: float = 0.8
    run: int = 13
    window: int = 7


class Paragraphs:
    """The lines of a block of texts that hold words: first word, number of words, content hash and shingles."""

    def __init__(self, words: Words, shingle: int):
        line = np.searchsorted(np.flatnonzero((words.codes == 10) | (words.codes == 13)), words.starts)
        self.begin = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        self.size = np.diff(np.append(self.begin, len(words)))
        value = words.hashes()
        order = np.cumprod(np.full(self.size.max(), _ODD, np.uint64), dtype=np.uint64)
        place = np.arange(len(words)) - np.repeat(self.begin, self.size)
        self.content = mix(np.add.reduceat(value * order[place], self.begin))
        grams = shingles(value, shingle)
        self.grams = np.concatenate((grams, np.zeros(len(words) + 1 - len(grams), np.uint64)))
        self.last = self.begin + np.maximum(self.size - shingle + 1, 1)
        self.long = self.size >= shingle

    def bands(self, config: PassageConfig) -> np.ndarray:
        """Band hashes of every paragraph; those shorter than a shingle have no use for them."""
        bounds, out = np.stack((self.begin, self.last), axis=1).ravel(), []
        for band in range(config.bands):
            h = np.full(len(self.begin), band + 1, np.uint64)
            for row in range(config.rows):
                factor = mix(np.array([band * config.rows + row + 1], np.uint64)) | np.uint64(1)
                h = mix(h * np.uint64(_ODD) + np.minimum.reduceat(self.grams * factor, bounds)[::2])
            out.append(h)
        return np.stack(out, axis=1)


def _runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the run that begins at each word, and whether it ends inside the same text."""
    grams, n = shingles(words.hashes(), length), len(words)
    whole = np.arange(n) + length <= np.repeat(words.first[1:], words.counts)
    return np.where(whole, np.concatenate((grams, np.zeros(n - len(grams), np.uint64))), np.uint64(2**64 - 1)), whole


def _anchors(runs: np.ndarray, whole: np.ndarray, window: int) -> np.ndarray:
    """Runs that have the smallest hash in one of the windows they stand in."""
    edge = np.full(window - 1, 2**64 - 1, np.uint64)
    padded = np.concatenate((edge, runs, edge))
    least = padded[:len(runs) + window - 1].copy()
    for k in range(1, window):
        np.minimum(least, padded[k:k + len(least)], out=least)
    most = least[:len(runs)].copy()
    for k in range(1, window):
        np.maximum(most, least[k:k + len(runs)], out=most)
    return np.flatnonzero(whole & (runs == most))


def units(docs: DataFrame, config: PassageConfig) -> DataFrame:
    """Paragraphs of ``docs`` (id, body) with their place in characters, and anchors (no bands) with their word index."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids = rows["id"].to_numpy(np.int64)
            for first, block in text_blocks(rows["body"]):
                words = Words(block, "alnum")
                if not len(words):
                    continue
                owner = np.repeat(np.arange(len(block)), words.counts)
                lines = Paragraphs(words, config.shingle)
                doc = owner[lines.begin]
                bands = [b if long else b[:0] for b, long in zip(lines.bands(config).view(np.int64), lines.long)]
                yield pd.DataFrame({"id": ids[first + doc], "start": words.starts[lines.begin] - words.origin[doc],
                                    "end": words.ends[lines.begin + lines.size - 1] - words.origin[doc],
                                    "content": lines.content.view(np.int64), "bands": bands})
                runs, whole = _runs(words, config.run)
                at = _anchors(runs, whole, config.window)
                if len(at):
                    yield pd.DataFrame({"id": ids[first + owner[at]], "start": at - words.first[owner[at]], "end": 0,
                                        "content": runs[at].view(np.int64), "bands": None})

    return docs.mapInPandas(run, _UNIT)


def details(docs: DataFrame, config: PassageConfig) -> DataFrame:
    """Every run around the ``anchors`` of ``docs`` (id, body, anchors, lines), and the shingles of the paragraphs at ``lines``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids = rows["id"].to_numpy(np.int64)
            for first, block in text_blocks(rows["body"]):
                words = Words(block, "alnum")
                if not len(words):
                    continue
                owner, near = np.repeat(np.arange(len(block)), words.counts), np.zeros(len(words) + 1, np.int64)
                wanted = []
                for d in range(len(block)):
                    low, high = words.first[d], words.first[d + 1]
                    at = np.asarray(rows["anchors"].iloc[first + d], np.int64) + low
                    np.add.at(near, np.clip(at - config.window + 1, low, high), 1)
                    np.add.at(near, np.clip(at + config.window, low, high), -1)
                    wanted.append(np.asarray(rows["lines"].iloc[first + d], np.int64) + words.origin[d])
                runs, whole = _runs(words, config.run)
                at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & whole)
                doc = owner[at]
                if len(at):
                    yield pd.DataFrame({"id": ids[first + doc], "at": at - words.first[doc], "start": words.starts[at] - words.origin[doc],
                                        "end": words.ends[at + config.run - 1] - words.origin[doc], "content": runs[at].view(np.int64), "shingles": None})
                lines = Paragraphs(words, config.shingle)
                k = np.flatnonzero(np.isin(words.starts[lines.begin], np.concatenate(wanted)))
                grams = [np.unique(lines.grams[lines.begin[i]:lines.last[i]]).view(np.int64) for i in k]
                if len(k):
                    yield pd.DataFrame({"id": ids[first + owner[lines.begin[k]]], "at": 0, "start": 0, "end": 0,
                                        "content": lines.content[k].view(np.int64), "shingles": grams})

    return docs.mapInPandas(run, _DETAIL)


def _links(near: DataFrame, grams: DataFrame, config: PassageConfig) -> DataFrame:
    """(a, b) contents of similar paragraphs, enough to connect all that any chain of similar pairs connects.

    ``near`` (band, content, low) names the smallest content of each band. All are compared with that
    one first; then only pairs that are not yet connected are left to try.
    """

    def similar(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(grams.select(F.col("content").alias("a"), F.col("shingles").alias("x")), "a")
                .join(grams.select(F.col("content").alias("b"), F.col("shingles").alias("y")), "b"))
        common = F.size(F.array_intersect("x", "y"))
        return both.filter(common >= config.similarity * (F.size("x") + F.size("y") - common)).select("a", "b")

    first = similar(near.filter("content != low").select(F.col("low").alias("a"), F.col("content").alias("b")).distinct()).checkpoint()
    parts = connected_components(first).withColumnRenamed("node", "content")
    parted = near.join(parts, "content", "left").select("band", "content", F.coalesce("component_id", "content").alias("part")).checkpoint()
    mixed = parted.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low != high")
    rest = parted.join(mixed, "band", "left_semi")
    x, y = rest.alias("x"), rest.alias("y")
    tried = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.part") < F.col("y.part")))
    return first.union(similar(tried.select(F.col("x.content").alias("a"), F.col("y.content").alias("b")).distinct()))


def _stretches(runs: DataFrame) -> DataFrame:
    """(id, start, end, component_id): repeated runs joined to stretches, each named after the stretch of its first occurrence."""
    lead = runs.groupBy("content").agg(F.min(F.struct("id", "at")).alias("lead"), F.max("id").alias("last")).filter("lead.id != last")
    placed = runs.join(lead, "content").select("id", "at", "start", "end", F.col("lead.id").alias("source"), (F.col("lead.at") - F.col("at")).alias("shift"))
    order = Window.partitionBy("id").orderBy("at")
    goes_on = ((F.col("at") - F.lag("at").over(order) <= 1) & (F.lag("source").over(order) == F.col("source"))
               & (F.lag("shift").over(order) == F.col("shift")))
    joined = (placed.withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("at")))
              .withColumn("begin", F.max("new").over(order)).groupBy("id", "source", "shift", "begin")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("at").alias("until")).checkpoint())
    own = joined.filter("id = source and shift = 0").select("source", F.col("begin").alias("low"), F.col("until").alias("high"))
    return (joined.join(own, "source").filter((F.col("begin") + F.col("shift")).between(F.col("low"), F.col("high")))
            .select("id", "start", "end", F.xxhash64("source", "low").alias("component_id")))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      config: PassageConfig = PassageConfig()) -> DataFrame:
    """(id, start, end, component_id, n_docs, keep): the repeated paragraphs and stretches of every document.

    ``component_id`` names the passage's component, ``n_docs`` counts its documents, and ``keep`` marks
    the one with the smallest id, which keeps the passage when the others lose it. Text that occurs in
    one document only has no row. Lines without a letter or digit are no paragraphs, rows without id take
    no part, repeated rows count as one document, and other columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    root = run_root(spark, "passages")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")).dropna()
    units(source, config).write.parquet(f"{root}/units")
    stored = spark.read.parquet(f"{root}/units")
    lines, anchors = stored.filter("bands is not null"), stored.filter("bands is null").select("id", "start", "content")

    banded = lines.select("content", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("content").alias("low"), F.max("content").alias("high")).filter("low != high")
    near = banded.join(shared.select("band", "low"), "band").distinct().checkpoint()
    samples = (lines.join(near.select("content").distinct(), "content").groupBy("content").agg(F.min(F.struct("id", "start")).alias("at"))
               .select("at.id", F.lit(None).cast("int").alias("anchor"), F.col("at.start").alias("line")))
    repeated = anchors.groupBy("content").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first != last").select("content")
    wanted = (anchors.join(repeated, "content").select("id", F.col("start").alias("anchor"), F.lit(None).cast("int").alias("line")).union(samples)
              .groupBy("id").agg(F.collect_list("anchor").alias("anchors"), F.collect_list("line").alias("lines")))
    details(source.join(wanted, "id"), config).write.parquet(f"{root}/details")
    found = spark.read.parquet(f"{root}/details")

    grams = found.filter("shingles is not null").select("content", "shingles").dropDuplicates(["content"])
    groups = connected_components(_links(near, grams, config)).withColumnRenamed("node", "content")
    whole = (lines.select("id", "start", "end", "content").join(groups, "content", "left")
             .select("id", "start", "end", F.coalesce("component_id", "content").alias("component_id")))
    members = whole.union(_stretches(found.filter("shingles is null").drop("shingles"))).distinct().checkpoint()
    sizes = (members.select("component_id", "id").distinct().groupBy("component_id")
             .agg(F.count("*").alias("n_docs"), F.min("id").alias("first")).filter("n_docs > 1"))
    return members.join(sizes, "component_id").select(
        F.col("id").alias(id_col), "start", "end", "component_id", "n_docs", (F.col("id") == F.col("first")).alias("keep"))
