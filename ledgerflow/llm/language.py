"""Language of texts and of the spans within them.

Every word gets a score for each language from its character trigrams. The script of its letters
(found by code point ranges) first rules out languages that are not written in it. Viterbi then
labels the words so that a change of language costs a penalty, which keeps spans of mixed-language
text whole. A text's language is the one that most of its letters are labelled with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.text import Words, steps, text_blocks

UNKNOWN = "und"
#: First code point of each range of letters, with its script.
SCRIPTS = ((0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
           (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0F00, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
           (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3400, "Han"),
           (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFF00, "other"), (0x20000, "Han"))
_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS], np.uint32)
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])


@dataclass(frozen=True)
class LanguageConfig:
    """``sample_docs`` bounds the labelled documents learned from, for each language."""

    sample_docs: int = 2000
    slots: int = 1 << 16
    script_share: float = 0.01
    switch_penalty: float = 12.0


def _trigrams(words: Words, slots: int) -> np.ndarray:
    """Slot of the trigram that ends at each character; anything but a letter reads as a word end."""
    inside = np.zeros(len(words.codes) + 1, np.int64)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    c = np.where(np.cumsum(inside)[:-1] > 0, words.codes, 0).astype(np.uint64)
    before = np.concatenate((np.zeros(2, np.uint64), c))
    key = (before[:-2] * np.uint64(0x1F123BB5) + before[1:-1]) * np.uint64(0x5DEECE66D) + c
    return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - (slots - 1).bit_length())).astype(np.int64)


def _scripts(words: Words) -> np.ndarray:
    return _SCRIPT[np.searchsorted(_STARTS, words.codes[words.starts], side="right") - 1]


@dataclass
class Languages:
    """Trigram log probabilities of each language, and which scripts it is written in."""

    names: list[str]
    weights: np.ndarray
    written: np.ndarray
    config: LanguageConfig

    def word_scores(self, words: Words) -> np.ndarray:
        """(word, language) scores; a language that is not written in the word's script is ruled out."""
        each = np.concatenate((self.weights[_trigrams(words, self.config.slots)], np.zeros((1, len(self.names)), np.float32)))
        bounds = np.stack((words.starts, words.ends + 1), axis=1).ravel()
        scores = np.add.reduceat(each, bounds, axis=0)[::2] if len(bounds) else np.zeros((0, len(self.names)), np.float32)
        open_to = self.written[_scripts(words)]
        return np.where(open_to | ~open_to.any(axis=1, keepdims=True), scores, np.float32(-1e4))

    def label(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, list[str]]:
        """Language, its share of the letters, and the spans ``language:start:end`` of each text."""
        n = len(texts)
        names, shares, spans = [UNKNOWN] * n, np.zeros(n), [""] * n
        if not self.names:
            return names, shares, spans
        scores, counts, starts, ends = [], [], [], []
        for _, block in text_blocks(texts, max(1000, 4_000_000 // max(4, len(self.names)))):
            words = Words(block)
            origin = np.repeat(words.origin, words.counts)
            scores.append(self.word_scores(words))
            counts.append(words.counts)
            starts.append(words.starts - origin)
            ends.append(words.ends - origin)
        if not counts:
            return names, shares, spans
        lengths, start, end = np.concatenate(counts), np.concatenate(starts), np.concatenate(ends)
        best = viterbi(np.concatenate(scores), lengths, self.config.switch_penalty)
        doc = np.repeat(np.arange(n), lengths)
        letters = np.bincount(doc * len(self.names) + best, end - start, n * len(self.names)).reshape(n, -1)
        has = letters.sum(axis=1) > 0
        shares[has] = (letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1))[has]
        top = letters.argmax(axis=1)
        turn = np.flatnonzero(np.concatenate(([True], (best[1:] != best[:-1]) | (doc[1:] != doc[:-1])))) if len(best) else np.zeros(0, np.int64)
        last = np.append(turn[1:], len(best)) - 1 if len(turn) else turn
        parts: list[list[str]] = [[] for _ in texts]
        for d, k, s, e in zip(doc[turn].tolist(), best[turn].tolist(), start[turn].tolist(), end[last].tolist()):
            parts[d].append(f"{self.names[k]}:{s}:{e}")
        return [self.names[t] if h else UNKNOWN for t, h in zip(top, has)], shares, [",".join(p) for p in parts]


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every element of many sequences laid end to end; each change of label costs ``penalty``."""
    order, reach = steps(lengths)
    begin = (np.cumsum(lengths) - lengths)[order]
    total = np.zeros((len(lengths), scores.shape[1]))
    leader, stays = np.zeros(len(scores), np.int16), np.zeros(scores.shape, np.bool_)
    rows = np.arange(len(lengths))
    for t, n in enumerate(reach):
        at, now = begin[:n] + t, total[:n]
        lead = now.argmax(axis=1)
        top = now[rows[:n], lead][:, None] - penalty
        leader[at], stays[at] = lead, now >= top
        total[:n] = np.maximum(now, top) + scores[at]
    label, best = total.argmax(axis=1), np.zeros(len(scores), np.int64)
    for t in range(len(reach) - 1, -1, -1):
        n = reach[t]
        at, now = begin[:n] + t, label[:n]
        best[at] = now
        label[:n] = np.where(stays[at, now], now, leader[at])
    return best


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        config: LanguageConfig = LanguageConfig()) -> Languages:
    """Learn from up to ``config.sample_docs`` documents of each language, the same on every run.

    Only the ids of those documents, so many for each language, are sent to all tasks; texts stay where they are.

    Rows without text, language or id are not used. Without any, every text is of unknown language.
    """
    marked = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("body")).dropna()
    # First within parts of a language, so that no task sorts all rows of a common one.
    chosen = marked.select("id", "lang", F.xxhash64("id").alias("order")).withColumn("part", F.pmod("order", F.lit(64)))
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(W.partitionBy(*group).orderBy("order", "id"))
        chosen = chosen.withColumn("rank", rank).filter(F.col("rank") <= config.sample_docs)
    chosen = chosen.select("id", "lang").distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                slots, scripts = np.zeros(config.slots, np.int64), np.zeros(len(_NAMES), np.int64)
                for _, block in text_blocks(rows["body"]):
                    words = Words(block)
                    keep = np.zeros(len(words.codes) + 1, np.int64)
                    np.add.at(keep, words.starts, 1)
                    np.add.at(keep, words.ends + 1 if len(words) else words.ends, -1)
                    slots += np.bincount(_trigrams(words, config.slots)[np.cumsum(keep)[:-1] > 0], minlength=config.slots)
                    scripts += np.bincount(_scripts(words), minlength=len(_NAMES))
                both = np.concatenate((slots, scripts))
                used = np.flatnonzero(both)
                yield pd.DataFrame({"lang": lang, "slot": used, "n": both[used]})

    counts = (marked.join(F.broadcast(chosen), ["id", "lang"], "left_semi").mapInPandas(run, "lang string, slot long, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.zeros((config.slots + len(_NAMES), len(names)))
    table[counts["slot"], [names.index(x) for x in counts["lang"]]] = counts["n"]
    grams, scripts = table[:config.slots] + 0.5, table[config.slots:]
    return Languages(names, np.log(grams / grams.sum(axis=0)).astype(np.float32) if names else grams,
                     scripts > config.script_share * scripts.sum(axis=0), config)


def identify(text: Column, languages: Languages) -> Column:
    """struct(lang, score, spans) of a text column; a text without letters, or null, is ``und`` with score 0."""

    @F.pandas_udf("lang string, score double, spans string")
    def of(texts: pd.Series) -> pd.DataFrame:
        names, shares, spans = languages.label(texts.tolist())
        return pd.DataFrame({"lang": names, "score": shares, "spans": spans})

    return of(text)
