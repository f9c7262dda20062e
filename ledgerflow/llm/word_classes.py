"""Classes of frequent words that follow each other, learned without labels.

Frequent words (markers) are grouped by how often they are neighbours, so the words of one language
or topic share a class. The class of the last marker read tells what kind of text goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import Words, text_blocks

END_KEY = np.uint64(1)


@dataclass(frozen=True)
class WordClasses:
    """Sorted word hashes of the markers and the class (from 1) of each."""

    keys: np.ndarray
    classes: np.ndarray


class Tokens:
    """Words of a block of texts, one end after each text, and the class in force before every token.

    ``first[d]`` is the index of text ``d``'s first token; before a text's first marker the class is 0.
    """

    def __init__(self, block: list[str], markers: WordClasses):
        words = Words(block, "plain")
        close = np.append(words.origin[1:], len(words.codes)) - 1
        self.keys = np.insert(words.hashes(), words.first[1:], END_KEY)
        self.starts = np.insert(words.starts, words.first[1:], close)
        self.ends = np.insert(words.ends, words.first[1:], close + 1)
        self.first = words.first + np.arange(len(words.first))
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(block)), self.counts)
        self.classes = np.zeros(len(self.keys), np.int8)
        if len(markers.keys):
            at, hit = look_up(markers.keys, self.keys)
            last = np.maximum.accumulate(np.where(hit, np.arange(len(at)), -1))
            last = np.concatenate(([-1], last[:-1]))
            self.classes = np.where(last >= self.first[self.text], markers.classes[at[last]], 0).astype(np.int8)


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in the sorted ``keys`` (not empty), and whether it is there."""
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return at, keys[at] == wanted


def group_markers(pairs: np.ndarray, classes: int) -> np.ndarray:
    """Class (from 1; 0: none is clear) of each marker from the counts of neighbouring markers.

    Spectral clustering gives the first classes; then every marker follows its neighbours, and one
    with half of them or fewer in a single class gets none.
    """
    near = np.log1p(pairs + pairs.T)
    degree = near.sum(axis=1)
    smooth = degree + max(degree.mean(), 1e-9)
    rows = np.linalg.eigh(near / np.sqrt(np.outer(smooth, smooth)))[1][:, -classes:]
    rows /= np.linalg.norm(rows, axis=1, keepdims=True) + 1e-12
    centres = rows[:1]
    while len(centres) < min(classes, len(rows)):
        centres = np.vstack((centres, rows[(rows @ centres.T).max(axis=1).argmin()]))
    for _ in range(20):
        label = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([rows[label == k].sum(axis=0) if (label == k).any() else c for k, c in enumerate(centres)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12
    for _ in range(10):
        member = np.eye(len(centres))[label]
        label = (near @ member / (degree @ member + 1e-9)).argmax(axis=1)
    share = near @ np.eye(len(centres))[label]
    return np.where(share.max(axis=1) > 0.5 * share.sum(axis=1), label + 1, 0)


def fit(texts: DataFrame, markers: int = 1000, classes: int = 6) -> WordClasses:
    """Learn the classes from ``texts`` (body). Only the marker pairs, at most ``markers`` squared, reach the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, c = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch["body"]):
                found, n = np.unique(Words(block, "plain").hashes(), return_counts=True)
                both, at = np.unique(np.concatenate((keys, found)), return_inverse=True)
                keys, c = both, np.bincount(at, np.concatenate((c, n)), len(both)).astype(np.int64)
                if len(keys) > 1_000_000:
                    yield pd.DataFrame({"key": keys.view(np.int64), "c": c})
                    keys, c = keys[:0], c[:0]
        yield pd.DataFrame({"key": keys.view(np.int64), "c": c})

    top = (texts.mapInPandas(count, "key long, c long").groupBy("key").agg(F.sum("c").alias("c"))
           .orderBy(F.desc("c"), "key").limit(markers).toPandas())
    keys = np.sort(top["key"].to_numpy(np.int64).view(np.uint64))
    if len(keys) < 2:
        return WordClasses(keys[:0], np.zeros(0, np.int8))

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(keys) ** 2, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch["body"]):
                words = Words(block, "plain")
                at, hit = look_up(keys, words.hashes())
                text = np.repeat(np.arange(len(block)), words.counts)[hit]
                at = at[hit]
                pair, c = np.unique((at[:-1] * len(keys) + at[1:])[text[:-1] == text[1:]], return_counts=True)
                total[pair] += c
        pair = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pair, "c": total[pair]})

    found = texts.mapInPandas(follow, "pair long, c long").groupBy("pair").agg(F.sum("c").alias("c")).toPandas()
    pairs = np.zeros(len(keys) ** 2)
    pairs[found["pair"].to_numpy(np.int64)] = found["c"]
    label = group_markers(pairs.reshape(len(keys), -1), classes)
    return WordClasses(keys[label > 0], label[label > 0].astype(np.int8))
