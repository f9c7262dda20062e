"""Language-model scores by logistic mixing of hashed-context bit predictors.

A word is spelled bit by bit. Five predictors look up how often the next bit was 0 or 1 after the
last bytes and after the whole beginning of the word, in hashed count tables; three of them also
know the class of the frequent word read last, which tells languages and topics apart. Their log
odds are added with weights, and which weights apply (the gate) depends on how much two of the
contexts have been seen. The weights are learned online, in one pass over all training words: groups of words
are read in a fixed order, every few thousand of them correct the weights by their coding error, and the
groups' last weights are averaged. A word costs the same wherever the same class is in force: each distinct pair of word and
class is spelled once, and a text's score is the sum over its words.

Counts cover every training text. Words are told apart by 64-bit hashes in the joins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import word_classes
from ledgerflow.llm.text import mix, text_blocks
from ledgerflow.llm.word_classes import Tokens, WordClasses, look_up
from ledgerflow.sources.storage import run_root

CONTEXTS = ((2, True), (3, True), (5, False), (None, False), (None, True))  # bytes (None: the word so far), with the class or not
BIAS = 0.3
_GATES = 36
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MixingConfig:
    """``table_bits``: log2 of the slots of each count table. ``frequent``: words with at least this
    share of all tokens are sent to every task, which its inverse bounds. The mixing weights are learned from
    groups of about ``group_words`` words. ``markers`` frequent words form ``classes``."""

    table_bits: int = 21
    frequent: float = 1e-6
    group_words: int = 50_000
    words_per_task: int = 1_000_000
    markers: int = 1000
    classes: int = 6


def spell(words: list[bytes], classes: np.ndarray, bits: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """(words, slot of every context and bit, the bit, the word it belongs to), a few thousand words at a time."""
    for at in range(0, len(words), 4000):
        part = words[at:at + 4000]
        lengths = np.fromiter(map(len, part), np.int64, len(part)) + 1
        flat = np.frombuffer(b" ".join(part) + b" ", np.uint8).astype(np.uint64)
        begin = np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = np.arange(len(flat)) - begin
        force = np.repeat((classes[at:at + 4000].astype(np.uint64) + np.uint64(1)) * _SPREAD, lengths)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(flat + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(7 << 50)), dtype=np.uint64)))
        so_far, key = {None: mix(sums[:-1] - sums[begin])}, np.zeros(len(flat), np.uint64)
        for k in range(1, 6):
            before = np.concatenate((np.zeros(k, np.uint64), flat[:-k]))[:len(flat)] + np.uint64(1)
            key = key * np.uint64(257) + np.where(place >= k, before, np.uint64(0))
            so_far[k] = mix(key + np.uint64(k << 48))
        turn = np.arange(8, dtype=np.uint64)
        spread = ((np.uint64(1) << turn) | (flat[:, None] >> (np.uint64(8) - turn))) * _SPREAD
        hashes = [mix(so_far[size] + force) if classed else so_far[size] for size, classed in CONTEXTS]
        slots = np.stack([(((h[:, None] ^ spread) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int32).ravel() for h in hashes])
        bit = ((flat[:, None] >> (np.uint64(7) - turn)) & np.uint64(1)).astype(np.bool_).ravel()
        yield slice(at, at + len(part)), slots, bit, np.repeat(np.arange(len(part)), lengths * 8)


def _odds(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.log((one + np.float32(0.05)) / (zero + np.float32(0.05)))


def _level(seen: np.ndarray, top: int) -> np.ndarray:
    return np.minimum(np.log2(seen + 1), top).astype(np.int8)


@dataclass
class Mixer:
    """Count tables (predictor, bit value, slot) and the weights of each gate."""

    bits: int
    counts: np.ndarray
    weights: np.ndarray

    def __getstate__(self) -> tuple:
        return self.bits, self.counts.shape, zlib.compress(self.counts, 1), self.weights

    def __setstate__(self, state: tuple) -> None:
        self.bits, shape, packed, self.weights = state
        self.counts = np.frombuffer(zlib.decompress(packed), np.float32).reshape(shape)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of every slot, and how much the two gating contexts have been seen there."""
        seen = self.counts[-2:].sum(axis=1)
        return _odds(self.counts[:, 0], self.counts[:, 1]), _level(seen[1], 5), _level(seen[0], 5)

    def word_scores(self, words: list[bytes], classes: np.ndarray) -> np.ndarray:
        """log10 probability of each word with its end, after the class in force."""
        out = np.zeros(len(words))
        table, classed, whole = self._tables
        for part, slots, bit, owner in spell(words, classes, self.bits):
            gate = classed[slots[-1]] * 6 + whole[slots[-2]]
            odds = np.float32(BIAS) * self.weights[-1][gate]
            for k, at in enumerate(slots):
                odds += self.weights[k][gate] * table[k][at]
            np.negative(odds, out=odds, where=bit)
            cost = np.log1p(np.exp(np.clip(odds, -20, 20, out=odds)))
            out[part] = np.bincount(owner, -cost, part.stop - part.start) / np.log(10)
        return out

    def _left_out(self, slots: np.ndarray, bit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and gate of words that are counted, as if this occurrence had not been."""
        zero = np.stack([np.maximum(self.counts[k, 0][at] - ~bit, 0) for k, at in enumerate(slots)])
        one = np.stack([np.maximum(self.counts[k, 1][at] - bit, 0) for k, at in enumerate(slots)])
        inputs = np.concatenate((_odds(zero, one), np.full((1, len(bit)), BIAS, np.float32)))
        return inputs, _level(zero[-1] + one[-1], 5) * 6 + _level(zero[-2] + one[-2], 5)

    def learn(self, words: list[bytes], classes: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Correct the weights of each gate after every few thousand words; returns the evidence of each gate.

        A correction is a Newton step with the curvature of all words so far, so it gets finer as evidence
        grows. Every word is left out of its own counts.
        """
        k = len(self.weights)
        weights, bend = self.weights.astype(np.float64), np.tile(np.eye(k), (_GATES, 1, 1))
        for part, slots, bit, owner in spell(words, classes, self.bits):
            inputs, gate = self._left_out(slots, bit)
            n, odds = weight[part][owner], np.einsum("kn,kn->n", inputs, weights.astype(np.float32)[:, gate]).clip(-20, 20)
            one = 1 / (1 + np.exp(-odds))
            order = np.argsort(gate, kind="stable")
            edges = np.searchsorted(gate[order], np.arange(_GATES + 1))
            inputs, miss, sure = inputs[:, order].astype(np.float64), (n * (bit - one))[order], (n * one * (1 - one))[order]
            for g in np.flatnonzero(np.diff(edges)):
                here = slice(edges[g], edges[g + 1])
                x = inputs[:, here]
                bend[g] += (x * sure[here]) @ x.T
                weights[:, g] += np.linalg.solve(bend[g], x @ miss[here])
        self.weights = weights.astype(np.float32)
        return bend.trace(axis1=1, axis2=2) - k


def _learn_weights(words: DataFrame, shared: Broadcast[Mixer], start: np.ndarray, group_words: int) -> np.ndarray:
    """Weights learned from all ``words`` (word, class, n); groups and their order follow from the words alone."""
    groups = max(1, -(-words.count() // group_words))
    place = F.xxhash64("word", "class")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        mixer = Mixer(shared.value.bits, shared.value.counts, start)
        seen = mixer.learn(rows["word"].tolist(), rows["class"].to_numpy(np.int64), rows["n"].to_numpy(np.float64))
        return pd.DataFrame({"group": rows["group"].iloc[:1], "seen": [seen.tobytes()], "weights": [mixer.weights.astype(np.float64).tobytes()]})

    learned = (words.withColumns({"place": place, "group": F.pmod(place, F.lit(groups))}).groupBy("group")
               .applyInPandas(run, "group long, seen binary, weights binary").toPandas().sort_values("group"))
    total, evidence = start * 1e-6, np.full(_GATES, 1e-6)
    for seen, weights in zip(learned["seen"], learned["weights"]):
        total = total + np.frombuffer(weights).reshape(start.shape) * np.frombuffer(seen)
        evidence = evidence + np.frombuffer(seen)
    return (total / evidence).astype(np.float32)


def _word_table(docs: DataFrame, markers: WordClasses, classes: int) -> DataFrame:
    """(key, word, c, used): every distinct token of ``docs`` (body, learn) and its count in texts to learn from.

    ``used`` holds the count after each class in force, null where the token never follows it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple[int, int], list] = {}

        def rows() -> pd.DataFrame:
            keys = np.array([k for k, _ in known], np.uint64).view(np.int64)
            return pd.DataFrame({"key": keys, "class": [k for _, k in known], "word": [w for w, _ in known.values()], "c": [c for _, c in known.values()]})

        for batch in batches:
            learn = batch["learn"].to_numpy(np.bool_)
            for first, block in text_blocks(batch["body"]):
                found = Tokens(block, markers)
                _, at, back = np.unique(_token_keys(found.keys, found.classes), return_index=True, return_inverse=True)
                count = np.bincount(back, learn[first + found.text], len(at)).astype(np.int64).tolist()
                text = "\n".join(block) + "\n"
                for key, kind, c, a, b in zip(found.keys[at].tolist(), found.classes[at].tolist(), count, found.starts[at].tolist(), found.ends[at].tolist()):
                    if (entry := known.get((key, kind))) is None:
                        known[key, kind] = [text[a:b].encode("utf-8", "surrogatepass").lower(), c]
                    else:
                        entry[1] += c
                if len(known) > 400_000:
                    yield rows()
                    known.clear()
        yield rows()

    used = [F.sum(F.when(F.col("class") == k, F.col("c"))) for k in range(classes + 1)]
    return (docs.select("body", "learn").mapInPandas(run, "key long, class int, word binary, c long")
            .groupBy("key", "word").agg(F.sum("c").alias("c"), F.array(*used).alias("used")))


def _token_keys(keys: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """One hash for a word and the class in force."""
    return mix(keys + classes.astype(np.uint64) * _SPREAD)


def _count_bits(words: DataFrame, config: MixingConfig) -> np.ndarray:
    """Counts of every table slot over all words; tasks sum into arrays, which are added by pieces."""
    shape, piece = (len(CONTEXTS), 2, 1 << config.table_bits), 1 << 13

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(shape, np.float32)
        for batch in batches:
            c = batch["n"].to_numpy(np.float64)
            for part, slots, bit, owner in spell(batch["word"].tolist(), batch["class"].to_numpy(), config.table_bits):
                weight, half = c[part][owner].astype(np.float32), bit * np.int32(shape[2])
                for k, at in enumerate(slots):
                    np.add.at(counts[k].reshape(-1), at + half, weight)
        flat = counts.reshape(-1, piece)
        used = np.flatnonzero(flat.any(axis=1))
        yield pd.DataFrame({"piece": used, "counts": [flat[k].tobytes() for k in used]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(piece, np.float32)
        for x in rows["counts"]:
            total += np.frombuffer(x, np.float32)
        return pd.DataFrame({"piece": rows["piece"][:1], "counts": [total.tobytes()]})

    summed = (words.mapInPandas(run, "piece long, counts binary").groupBy("piece")
              .applyInPandas(add, "piece long, counts binary").toPandas())
    counts = np.zeros(shape, np.float32).reshape(-1, piece)
    for k, x in zip(summed["piece"], summed["counts"]):
        counts[k] = np.frombuffer(x, np.float32)
    return counts.reshape(shape)


def score_documents(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                    config: MixingConfig = MixingConfig()) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) of every row.

    The model learns from the rows where ``learn`` holds (null: it does not). Tokens are words and one
    end for each text. ``score`` is the model's log10 probability of the text; ``base_score`` that of
    word counts with one added. Null and empty texts are an end alone; repeated rows are each scored
    (and learned from). Only the id and text columns and those in ``learn`` are read.
    """
    spark = docs.sparkSession
    root = run_root(spark, "mixing")
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"), F.coalesce(learn, F.lit(False)).alias("learn"))
    markers = word_classes.fit(source.filter("learn").select("body"), config.markers, config.classes)
    _word_table(source, markers, config.classes).write.parquet(f"{root}/words")
    table = spark.read.parquet(f"{root}/words")
    distinct, total = table.filter("c > 0").agg(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
    words = table.select("key", "word", "c", F.posexplode("used").alias("class", "n")).dropna(subset=["n"])
    known = words.filter("n > 0").select("key", "word", "class", "n")

    tasks = max(4, -(-known.count() // config.words_per_task))
    dealt = known.drop("key").repartition(tasks)
    frequent = max(config.frequent * total, 1.0)
    start = np.full((len(CONTEXTS) + 1, _GATES), 0.25, np.float32)
    shared = spark.sparkContext.broadcast(Mixer(config.table_bits, _count_bits(dealt, config), start))
    weights = _learn_weights(known.drop("key"), shared, start, config.group_words)

    @F.pandas_udf("double")
    def word_score(column: pd.Series, classes: pd.Series) -> pd.Series:
        mixer = shared.value
        mixer.weights = weights
        return pd.Series(mixer.word_scores(column.tolist(), classes.to_numpy()))

    base = F.log10((F.col("c") + 1) / F.lit(float(total + distinct + 1)))
    words.select("key", "class", "c", "n", base.alias("base"), word_score("word", "class").alias("score")).write.parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    light = scores.filter(F.col("n") >= frequent).toPandas()
    light["token"] = _token_keys(light["key"].to_numpy(np.int64).view(np.uint64), light["class"].to_numpy(np.int64))
    light = light.sort_values("token")
    common = spark.sparkContext.broadcast(tuple(light[c].to_numpy() for c in ("token", "base", "score")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, bases, model = common.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, block in text_blocks(batch["body"]):
                found, n = Tokens(block, markers), len(block)
                hit = np.zeros(len(found.keys), np.bool_)
                if len(tokens):
                    at, hit = look_up(tokens, _token_keys(found.keys, found.classes))
                of = lambda x: np.bincount(found.text[hit], x[at[hit]] if len(tokens) else None, n).astype(np.float64)
                ids = row + np.arange(n)
                size = [len(t.encode("utf-8", "surrogatepass")) for t in block]
                yield pd.DataFrame({"row": ids, "key": mix(ids.astype(np.uint64)).view(np.int64), "class": -1, "k": 0, "id": batch["id"].iloc[first:first + n].to_numpy(),
                                    "n_tokens": found.counts, "bytes": size, "known": np.bincount(found.text[hit], minlength=n), "base": of(bases), "score": of(model)})
                rare = pd.DataFrame({"row": ids[found.text[~hit]], "key": found.keys[~hit].view(np.int64), "class": found.classes[~hit]})
                rare = rare.value_counts(sort=False).rename("k").reset_index()
                yield rare.assign(id=None, n_tokens=0, bytes=0, known=0, base=0.0, score=0.0)
                row += n

    kind = docs.schema[id_col].dataType.simpleString()
    parts = source.select("id", "body").mapInPandas(run, f"row long, key long, class int, k long, id {kind}, n_tokens long, bytes long, known long, base double, score double")
    rare = scores.filter(F.col("n") < frequent).select("key", "class", "c", F.col("base").alias("b"), F.col("score").alias("s"))
    summed = parts.join(rare, ["key", "class"], "left").groupBy("row").agg(
        F.max("id").alias("id"), F.sum("n_tokens").alias("n_tokens"), F.sum("bytes").alias("bytes"),
        F.sum(F.col("known") + F.when(F.col("c") > 0, F.col("k")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.coalesce(F.col("k") * F.col("b"), F.lit(0.0))).alias("base"),
        F.sum(F.col("score") + F.coalesce(F.col("k") * F.col("s"), F.lit(0.0))).alias("score"))
    return summed.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
                         F.col("base").alias("base_score"), "score", (-F.col("score") / np.log10(2) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))
