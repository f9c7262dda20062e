"""Find benchmark items in documents: SimHash windows, a multi-index of Hamming blocks, exact check.

A window as long as an item is fingerprinted (bitwise majority of its word hashes) and looked up
among the item fingerprints. The index cuts fingerprints into blocks: two fingerprints within
``radius`` bits have a block that differs by ``radius // blocks`` bits at most, so probing every
block with that many flips finds all of them. What it finds is checked by the exact similarity of
the word shingles, each weighted by how often it occurs. A window that shares no shingle with any
item has similarity zero, so windows are only laid where a shingle of an item stands.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import Words, shingles, text_blocks


@dataclass(frozen=True)
class DecontaminationConfig:
    """``items_at_once`` bounds the items sent to the workers; more items take more passes."""

    shingle: int = 5
    similarity: float = 0.8
    radius: int = 14
    blocks: int = 8
    items_at_once: int = 20_000


def _fingerprint(words: np.ndarray) -> int:
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(words), bitorder="little").view(np.uint64)[0])


class ItemIndex:
    """Benchmark items by shingle, and by fingerprint block."""

    def __init__(self, ids: list, texts: list[str | None], config: DecontaminationConfig):
        self.config = config
        self.ids, self.bags, self.sizes, self.prints = [], [], [], []
        places: dict[int, dict[int, set[tuple[int, int]]]] = {}
        for item, text in zip(ids, texts):
            words = Words([text or ""], "alnum").hashes()
            if not len(words):
                continue
            size = min(config.shingle, len(words))
            bag = shingles(words, size).tolist()
            for at, h in enumerate(bag):
                places.setdefault(size, {}).setdefault(h, set()).add((at, len(words)))
            self.ids.append(item)
            self.bags.append(Counter(bag))
            self.sizes.append(len(words))
            self.prints.append(_fingerprint(words))
        #: By shingle size: the sorted shingles and, for each, where in items of what length it stands.
        self.places = {size: (np.array(sorted(found), np.uint64), found) for size, found in places.items()}
        self.width = 64 // config.blocks
        self.tables: list[dict[int, list[int]]] = [{} for _ in range(config.blocks)]
        for i, p in enumerate(self.prints):
            for table, value in zip(self.tables, self._split(p)):
                table.setdefault(value, []).append(i)
        flips = config.radius // config.blocks
        self.masks = [sum(1 << b for b in c) for n in range(flips + 1) for c in combinations(range(self.width), n)]

    def _split(self, p: int) -> list[int]:
        return [(p >> (self.width * b)) & ((1 << self.width) - 1) for b in range(self.config.blocks)]

    def within(self, p: int) -> list[int]:
        """All items whose fingerprint differs from ``p`` by at most ``radius`` bits."""
        found = {i for table, value in zip(self.tables, self._split(p)) for m in self.masks for i in table.get(value ^ m, ())}
        return [i for i in found if (self.prints[i] ^ p).bit_count() <= self.config.radius]

    def _windows(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, first word, length) of the windows that can hold an item."""
        for size, (known, places) in self.places.items():
            found = shingles(hashes, size)
            at = np.flatnonzero(np.isin(found, known, kind="sort")) if len(known) > 2**20 else self._hits(found, known)
            doc = np.searchsorted(words.first, at, side="right") - 1
            whole = at + size <= words.first[doc + 1]
            windows = set()
            for d, k in zip(doc[whole].tolist(), at[whole].tolist()):
                low, high = int(words.first[d]), int(words.first[d + 1])
                for offset, length in places[int(found[k])]:
                    windows.add((d, max(min(k - offset, high - length), low), min(length, high - low)))
            yield from sorted(windows)

    @staticmethod
    def _hits(found: np.ndarray, known: np.ndarray) -> np.ndarray:
        seen = np.zeros(1 << 20, np.bool_)
        seen[known & np.uint64(0xFFFFF)] = True
        maybe = np.flatnonzero(seen[found & np.uint64(0xFFFFF)])
        return maybe[known[np.searchsorted(known, found[maybe]).clip(max=len(known) - 1)] == found[maybe]]

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, object, float, int, int]]:
        """(text, item, similarity, start, end) of the best window of every item found in each text."""
        for first, block in text_blocks(texts):
            words = Words(block, "alnum")
            hashes, best = words.hashes(), {}
            for d, at, length in self._windows(words, hashes):
                window = hashes[at:at + length]
                for i in self.within(_fingerprint(window)):
                    bag = Counter(shingles(window, min(self.config.shingle, self.sizes[i], length)).tolist())
                    same, size = (bag & self.bags[i]).total(), bag.total() + self.bags[i].total()
                    similarity = same / (size - same)
                    if similarity >= self.config.similarity and similarity > best.get((d, i), (0.0,))[0]:
                        best[d, i] = similarity, int(words.starts[at] - words.origin[d]), int(words.ends[at + length - 1] - words.origin[d])
            for (d, i), (similarity, start, end) in best.items():
                yield first + d, self.ids[i], similarity, start, end


def item_blocks(items: DataFrame, id_col: str, text_col: str, config: DecontaminationConfig) -> Iterator[ItemIndex]:
    """The benchmark as indexes of a bounded number of items each. Items without letters or digits match nothing."""
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("body")).dropna().distinct()
    parts = -(-rows.count() // config.items_at_once) or 1
    for part in range(parts):
        found = rows.filter(F.pmod(F.xxhash64("body", "id"), F.lit(parts)) == part).toPandas()
        yield ItemIndex(found["id"].tolist(), found["body"].tolist(), config)


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", config: DecontaminationConfig = DecontaminationConfig()) -> DataFrame:
    """(id, item, similarity, start, end): every benchmark item found in a document, at its best window.

    Clean documents have no row. Null and empty texts or items match nothing; repeated documents are
    each returned; other columns are not read. Offsets count characters, ``end`` exclusive.
    """
    source, kind = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")), docs.schema[id_col].dataType.simpleString()

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                found = list(index.matches(rows["body"].tolist()))
                out = pd.DataFrame(found, columns=["row", "item", "similarity", "start", "end"])
                yield out.assign(id=rows["id"].to_numpy()[out.pop("row").to_numpy(np.int64)])[["id", "item", "similarity", "start", "end"]]

        return source.mapInPandas(run, f"id {kind}, item string, similarity double, start long, end long")

    found = reduce(DataFrame.union, (search(index) for index in item_blocks(items, item_col, text_col, config)))
    return found.select(F.col("id").alias(id_col), F.col("item").cast(items.schema[item_col].dataType).alias(item_col),
                        "similarity", "start", "end")


def holds_item(text: Column, index: ItemIndex) -> Column:
    """Whether a text holds any item of the index; false for null."""

    @F.pandas_udf("boolean")
    def of(texts: pd.Series) -> pd.Series:
        held = np.zeros(len(texts), np.bool_)
        held[[row for row, *_ in index.matches(texts.tolist())]] = True
        return pd.Series(held)

    return of(text)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      config: DecontaminationConfig = DecontaminationConfig()) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. No shuffle is needed."""
    for index in item_blocks(items, item_col, text_col, config):
        docs = docs.filter(~holds_item(F.col(text_col), index))
    return docs
