"""Toxic spans by a linear-chain conditional random field over the words of a text.

Documents carry one label each, so words are labelled first: a word feature (the word itself or
one of its beginnings) that is found in labelled-toxic documents far more often than chance
allows marks the words that have it, in toxic documents, as toxic. The chain is then trained on
these labelled words. Every word of every text is looked up; forward-backward runs over the
stretches around words with a known feature (a chain far from any such word is at rest in its clean
state). The marginals give the offending spans, and the weight of the all-clean path the score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import Words, steps, text_blocks

#: Feature templates: the whole word, or so many leading characters.
TEMPLATES = (None, 3, 4, 5, 6)
#: Words on each side of a known word within which the chain's state can still differ from rest.
REACH = 8


@dataclass(frozen=True)
class ToxicityConfig:
    """``sample_docs`` bounds the labelled documents that the chain is trained on, per label."""

    sample_docs: int = 1500
    evidence: float = 20.0
    purity: float = 0.9
    passes: int = 40
    span_threshold: float = 0.5
    threshold: float = 0.3


@dataclass
class Chain:
    """Trained chain: sorted feature hashes with weights, bias, and transition potentials."""

    features: np.ndarray
    weights: np.ndarray
    bias: float = -8.0
    transitions: np.ndarray = field(default_factory=lambda: np.array([[0.99, 0.01], [0.7, 0.3]]))
    scale: tuple[float, float] = (1.0, 0.0)

    def active(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(word index, feature index) of every known feature in a block."""
        at, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(self.features):
            seen = np.zeros(1 << 16, np.bool_)
            seen[self.features & np.uint64(0xFFFF)] = True
            for k, length in enumerate(TEMPLATES):
                h = words.hashes(length) + np.uint64(k)
                maybe = np.flatnonzero(seen[h & np.uint64(0xFFFF)])
                found = np.searchsorted(self.features, h[maybe]).clip(max=len(self.features) - 1)
                hit = self.features[found] == h[maybe]
                at.append(maybe[hit])
                which.append(found[hit])
        return np.concatenate(at), np.concatenate(which)

    def odds(self, n: int, at: np.ndarray, which: np.ndarray) -> np.ndarray:
        return np.exp((np.bincount(at, self.weights[which], n) + self.bias).clip(-30, 30))


def forward_backward(odds: np.ndarray, first: np.ndarray, transitions: np.ndarray):
    """Marginals of the toxic state, log weight of the all-clean path in each text, and the expected
    transitions. ``odds`` has each word's toxic-to-clean factor; ``first`` where each text begins."""
    lengths = np.diff(first)
    order, reach = steps(lengths)
    begin = first[:-1][order]
    (t00, t01), (t10, t11) = transitions
    alpha, norm = np.zeros(len(odds)), np.zeros(len(lengths))
    p = np.zeros(len(lengths))
    for t, n in enumerate(reach):
        at = begin[:n] + t
        q = p[:n]
        toxic = (q * t11 + (1 - q) * t01) * odds[at]
        total = toxic + q * t10 + (1 - q) * t00
        p[:n] = alpha[at] = toxic / total
        norm[:n] += np.log(total)
    marginal, pairs = alpha.copy(), np.zeros((2, 2))
    ratio = np.ones(len(lengths))  # backward weight of toxic against clean
    for t in range(len(reach) - 1, 0, -1):
        n = reach[t]
        at = begin[:n] + t
        follow = odds[at] * ratio[:n]
        clean, toxic = t00 + t01 * follow, t10 + t11 * follow
        a = alpha[at - 1]
        whole = (1 - a) * clean + a * toxic
        pairs += [[((1 - a) * t00 / whole).sum(), ((1 - a) * t01 * follow / whole).sum()],
                  [(a * t10 / whole).sum(), (a * t11 * follow / whole).sum()]]
        marginal[at - 1] = a * toxic / whole
        ratio[:n] = toxic / clean
    clean_path = np.zeros(len(lengths))
    clean_path[order] = lengths[order] * np.log(t00) - norm
    return marginal, np.minimum(clean_path, 0.0), pairs


@dataclass
class Stretches:
    """The words of a block near a known feature, as sequences of their own.

    ``words`` are the word indexes kept, ``first`` where each stretch begins among them, ``doc``
    each stretch's text; ``at``/``which`` pair a kept word with a feature.
    """

    words: np.ndarray
    first: np.ndarray
    doc: np.ndarray
    at: np.ndarray
    which: np.ndarray

    @classmethod
    def of(cls, chain: Chain, words: Words) -> Stretches:
        at, which = chain.active(words)
        n, known = len(words), np.unique(at)
        doc = np.searchsorted(words.first, known, side="right") - 1
        low, high = np.maximum(known - REACH, words.first[doc]), np.minimum(known + REACH + 1, words.first[doc + 1])
        cover = np.cumsum(np.bincount(low, minlength=n + 1) - np.bincount(high, minlength=n + 1))[:n] > 0
        begins = cover & ~np.concatenate(([False], cover[:-1]))[:n]
        heads = words.first[:-1][words.counts > 0]
        begins[heads] = cover[heads]
        kept = np.flatnonzero(cover)
        first = np.flatnonzero(begins[kept])
        return cls(kept, np.append(first, len(kept)), np.searchsorted(words.first, kept[first], side="right") - 1,
                   np.searchsorted(kept, at), which)


def _evidence(texts: list[str], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Features, in how many different settings each occurs, and the number of words.

    A setting is the word together with the one before it, so copies of a text count once.
    ``known`` restricts the features.
    """
    settings, features, n = [], [], 0
    for _, block in text_blocks(texts):
        words = Words(block)
        n += len(words)
        before = np.concatenate((np.zeros(1, np.uint64), words.hashes()[:-1]))[:len(words)]
        for k, length in enumerate(TEMPLATES):
            found, setting = words.hashes(length) + np.uint64(k), before
            if known is not None:
                hit = known[np.searchsorted(known, found).clip(max=len(known) - 1)] == found
                found, setting = found[hit], before[hit]
            pair, at = np.unique(found * np.uint64(31) + setting, return_index=True)
            settings.append(pair)
            features.append(found[at])
    _, at = np.unique(np.concatenate(settings), return_index=True)
    return *np.unique(np.concatenate(features)[at], return_counts=True), n


def train(texts: list[str], labels: np.ndarray, config: ToxicityConfig = ToxicityConfig()) -> Chain:
    """Fit the chain to labelled documents. Without both labels present nothing is ever toxic."""
    labels = np.asarray(labels, np.int64)
    n_docs = len(labels)
    empty = Chain(np.zeros(0, np.uint64), np.zeros(0))
    if not 0 < labels.sum() < n_docs:
        return empty
    features, toxic, toxic_words = _evidence([t for t, y in zip(texts, labels) if y])
    features, toxic = features[toxic > 2], toxic[toxic > 2]
    if not len(features):
        return empty
    also, count, clean_words = _evidence([t for t, y in zip(texts, labels) if not y], features)
    clean = np.zeros(len(features))
    clean[np.searchsorted(features, also)] = count
    pure, share = toxic / (toxic + clean), toxic_words / (toxic_words + clean_words)
    # Log likelihood ratio against the feature being as common in clean documents as in toxic ones.
    gain = 2 * (toxic * np.log(pure / share) + clean * np.log(np.maximum((1 - pure) / (1 - share), 1e-9)))
    chosen = (gain > config.evidence) & (pure > config.purity)
    chain = Chain(features[chosen], np.full(int(chosen.sum()), 4.0))
    if not len(chain.features):
        return empty

    blocks, owners = [], []
    for first, block in text_blocks(texts):
        near = Stretches.of(chain, Words(block))
        gold = np.zeros(len(near.words))
        gold[near.at] = 1.0
        gold *= np.repeat(labels[first + near.doc], np.diff(near.first))
        blocks.append((near, gold))
        owners.append(first + near.doc)
    _refine(chain, blocks, config.passes)
    clean_path = np.zeros(n_docs)
    for owner, (near, _) in zip(owners, blocks):
        np.add.at(clean_path, owner, forward_backward(chain.odds(len(near.words), near.at, near.which), near.first, chain.transitions)[1])
    chain.scale = _calibrate(_doc_logit(clean_path), labels)
    return chain


def _refine(chain: Chain, blocks: list, passes: int) -> None:
    """Gradient steps on the likelihood of the labelled words; transitions by expected counts."""
    moves = np.full((2, 2), 0.5)
    for near, gold in blocks:
        inner = np.ones(len(gold), np.bool_)
        inner[near.first[:-1]] = False
        now = np.flatnonzero(inner)
        moves += np.histogram2d(gold[now - 1], gold[now], bins=2, range=[[0, 1], [0, 1]])[0]
    target = moves / moves.sum()
    total, step = np.zeros(len(chain.weights) + 1), 0.5
    for _ in range(passes):
        slope, expected = np.zeros(len(chain.weights) + 1), np.full((2, 2), 0.5)
        for near, gold in blocks:
            marginal, _, pairs = forward_backward(chain.odds(len(gold), near.at, near.which), near.first, chain.transitions)
            miss = gold - marginal
            slope[:-1] += np.bincount(near.which, miss[near.at], len(chain.weights))
            slope[-1] += miss.sum()
            expected += pairs
        slope[:-1] -= 0.01 * chain.weights
        total += slope**2
        change = step * slope / np.sqrt(total + 1e-9)
        chain.weights += change[:-1]
        chain.bias += change[-1]
        moved = chain.transitions * (target / (expected / expected.sum())) ** 0.5
        chain.transitions = moved / moved.sum(axis=1, keepdims=True)


def _doc_logit(clean_path: np.ndarray) -> np.ndarray:
    """Log odds that a text has a toxic word, from the log probability that it has none."""
    return (np.log(-np.expm1(np.minimum(clean_path, -1e-12))) - clean_path).clip(-20, 20)


def _calibrate(logit: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that fit the document labels (logistic regression in one variable)."""
    x = np.stack([logit, np.ones(len(logit))])
    w = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(w @ x).clip(-30, 30)))
        curve = (x * (p * (1 - p))) @ x.T + 0.05 * np.eye(2)
        w += np.linalg.solve(curve, x @ (labels - p) - 0.05 * (w - [1.0, 0.0]))
    return (float(w[0]), float(w[1])) if np.isfinite(w).all() and w[0] > 0 else (1.0, 0.0)


def score_texts(chain: Chain, texts: list[str | None], span_threshold: float = 0.5) -> tuple[np.ndarray, list[list[list[int]]]]:
    """Score in 0..1 and toxic [start, end) offsets of each text."""
    scores, spans = np.zeros(len(texts)), [[] for _ in texts]
    slope, offset = chain.scale
    for first, block in text_blocks(texts):
        words = Words(block)
        near = Stretches.of(chain, words)
        marginal, weight, _ = forward_backward(chain.odds(len(near.words), near.at, near.which), near.first, chain.transitions)
        clean_path = np.bincount(near.doc, weight, len(block))
        scores[first:first + len(block)] = 1 / (1 + np.exp(-(slope * _doc_logit(clean_path) + offset)))
        toxic = near.words[marginal > span_threshold]
        doc = np.searchsorted(words.first, toxic, side="right") - 1
        for d, start, end in zip(doc.tolist(), (words.starts[toxic] - words.origin[doc]).tolist(),
                                 (words.ends[toxic] - words.origin[doc]).tolist()):
            spans[first + d].append([start, end])
    return scores, spans


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", config: ToxicityConfig = ToxicityConfig()) -> Chain:
    """Train on at most ``config.sample_docs`` toxic and three times as many clean labelled documents.

    The sample is the same on every run (lowest id hashes). Rows without id, text or label are not used.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    order = F.xxhash64("id")
    picked = [marked.filter(F.col("label") == label).orderBy(order, "id").limit(config.sample_docs * times)
              for label, times in ((1, 1), (0, 3))]
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
              .join(F.broadcast(picked[0].union(picked[1])), "id").dropna().orderBy(order, "id"))
    rows = sample.select("body", "label").toPandas()
    return train(rows["body"].tolist(), rows["label"].to_numpy(np.int64), config)


def toxicity(text: Column, chain: Chain, span_threshold: float = 0.5) -> Column:
    """struct(score, spans) of a text column; a null or empty text has the score of no words."""
    shared = chain

    @F.pandas_udf("score double, spans array<array<int>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        scores, spans = score_texts(shared, texts.tolist(), span_threshold)
        return pd.DataFrame({"score": scores, "spans": spans})

    return of(text)
