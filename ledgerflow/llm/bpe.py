"""Byte-pair encoding of whole texts by forced-boundary splitting, and decoding.

A merge only ever joins bytes that stand next to each other in some vocabulary token. A pair of
neighbouring bytes that no token contains is therefore a certain cut: nothing merges across it.
Words are cut there, the fragments are encoded each on its own, and the ids are concatenated,
which gives exactly the ids of the uncut text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from array import array
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The pre-splitting pattern of byte-level vocabularies: contractions, words, numbers, signs, spaces.
_SPACE = r"\p{White_Space}"
WORD_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                rf"|{_SPACE}+(?![^{_SPACE}])|{_SPACE}+")
CACHE_WORDS = 300_000
#: Fragments up to this many bytes are merged by scanning a list, longer ones with a heap.
SHORT = 100
_NEVER = 1 << 60


@cache
def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character; others follow from code 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _keep(known: dict, key, value):
    """Remember a short key's value; a full dictionary starts anew, so memory stays bounded."""
    if len(known) >= CACHE_WORDS:
        known.clear()
    if len(key) <= 64:
        known[key] = value
    return value


class Vocabulary:
    """A byte-level BPE vocabulary file: ids, merge ranks and the byte pairs that tokens contain."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        symbol = _byte_of_symbol()
        raw = lambda token: bytes(symbol[c] for c in token)
        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, (a, b) in enumerate(merges):
            self.ranks[self.ids[raw(a)], self.ids[raw(b)]] = rank
            self.made.append(self.ids[raw(a) + raw(b)])
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.joined = {token[k:k + 2] for token in self.ids for k in range(len(token) - 1)}
        self.words = regex.compile(WORD_PATTERN)
        names = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.tangled = regex.compile(rf"{_SPACE} {_SPACE}")
        #: Ids of texts that stood after a space, of words, and of fragments.
        self.spaced: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.pieces: dict[bytes, list[int]] = {}

    def fragments(self, word: bytes) -> list[bytes]:
        """The word cut at every byte pair that no token contains."""
        cuts = [k + 1 for k in range(len(word) - 1) if word[k:k + 2] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def merge(self, fragment: bytes) -> list[int]:
        """Ids of one fragment: the merge of lowest rank first, the leftmost of equals."""
        parts = [self.ids[fragment[k:k + 1]] for k in range(len(fragment))]
        if len(parts) > SHORT:
            return self._merge_long(parts)
        rank, made = self.ranks.get, self.made
        ranks = [rank(pair, _NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < _NEVER:
            k = ranks.index(lowest)
            parts[k] = made[lowest]
            del parts[k + 1], ranks[k]
            if k < len(ranks):
                ranks[k] = rank((parts[k], parts[k + 1]), _NEVER)
            if k:
                ranks[k - 1] = rank((parts[k - 1], parts[k]), _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges with a heap and linked neighbours, so that time stays near linear."""
        ranks = self.ranks
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(ranks[pair], k, pair) for k, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, k, pair = heapq.heappop(heap)
            n = after[k]
            if n < 0 or (parts[k], parts[n]) != pair:
                continue
            parts[k], parts[n], after[k] = self.made[rank], -1, after[n]
            if after[k] >= 0:
                before[after[k]] = k
            for left, right in ((k, after[k]), (before[k], k)):
                if left >= 0 and right >= 0 and (new := (parts[left], parts[right])) in ranks:
                    heapq.heappush(heap, (ranks[new], left, new))
        return [p for p in parts if p >= 0]

    def _word(self, word: str) -> bytes:
        """Ids of one word, as little-endian unsigned 32-bit integers."""
        ids = array("I")
        for fragment in self.fragments(word.encode("utf-8")):
            part = self.pieces.get(fragment)
            if part is None:
                part = _keep(self.pieces, fragment, self.merge(fragment))
            ids.extend(part)
        return _keep(self.known, word, ids.tobytes())

    def _plain(self, text: str) -> bytes:
        known = self.known.get
        return b"".join([known(w) or self._word(w) for w in self.words.findall(text)])

    def _after_space(self, text: str) -> bytes:
        return _keep(self.spaced, text, self._plain(" " + text))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, packed; names of special tokens in it become their ids.

        A word takes the space before it along, so a text falls apart at single spaces; only a
        space between other white space belongs to neither side and needs the whole text.
        """
        out, spaced = [], self.spaced.get
        for piece in (self.marks.split(text or "") if self.marks else [text or ""]):
            if piece in self.special:
                out.append(array("I", [self.special[piece]]).tobytes())
            elif piece.endswith(" ") or "  " in piece or self.tangled.search(piece):
                out.append(self._plain(piece))
            else:
                head, *rest = piece.split(" ")
                out.append(self._plain(head))
                out.extend([spaced(w) or self._after_space(w) for w in rest])
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids, special tokens included; bytes that are not UTF-8 are replaced."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids))).decode("utf-8", "replace")


@cache
def vocabulary(file: str) -> Vocabulary:
    """One vocabulary per worker process, from a file shipped with the job."""
    return Vocabulary(SparkFiles.get(file))


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name ``encoded`` takes."""
    spark.sparkContext.addFile(path)
    return Path(path).name


def decoded(ids: Column, file: str) -> Column:
    """Text of a column of token ids; null ids stay null."""

    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else vocabulary(file).decode(array("I", list(r)).tobytes()) for r in rows], dtype=object)

    return of(ids)


def tokenised(text: Column, file: str) -> Column:
    """struct(n_tokens, ids, round_trip) of a text column, each text encoded once; null reads as empty.

    ``round_trip`` tells whether the ids decode to the text.
    """

    @F.pandas_udf("n_tokens long, ids array<int>, round_trip boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        words, rows = vocabulary(file), []
        for text in texts:
            ids = words.encode(text)
            rows.append((len(ids) // 4, np.frombuffer(ids, np.int32), words.decode(ids) == (text or "")))
        return pd.DataFrame(rows, columns=["n_tokens", "ids", "round_trip"])

    return of(text)


def token_digests(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of every row: a check sum of the ids and of the
    text they decode to, for comparing tokenised corpora without storing the ids.

    A null or empty text has no tokens. Repeated rows are each returned; other columns are not read.
    """
    file = ship_vocabulary(docs.sparkSession, path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        words, rows = vocabulary(file), []
        for text in texts:
            ids = words.encode(text)
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(words.decode(ids).encode("utf-8")).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), digests(F.col(text_col)).alias("t")).select(id_col, "t.*")
