"""Batches of texts as flat arrays: code points, word bounds and word hashes.

The operators that look at every word of every text work on these arrays, so the cost of a
word is a few array steps and memory is one block of texts, however long the table is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

BLOCK_CHARS = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_CODE_POINTS = 0x110000


@cache
def _inside(kind: str) -> np.ndarray:
    """Which code points belong to words of a kind: ``letters``, ``alnum``, or ``plain`` (no ASCII white space)."""
    test = {"letters": str.isalpha, "alnum": str.isalnum, "plain": lambda c: c not in " \t\n\v\f\r"}[kind]
    table = np.full(_CODE_POINTS, kind == "plain")
    table[:0x30000] = [test(chr(c)) for c in range(0x30000)]
    return table


@cache
def _lower(reach: int = 0x20000) -> np.ndarray:
    """Single-character lower case of code points below ``reach``, so offsets stay those of the text."""
    table = np.arange(_CODE_POINTS, dtype=np.uint32)
    for c in range(reach):
        low = chr(c).lower()
        if len(low) == 1:
            table[c] = ord(low)
    return table


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(texts: Iterable[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(index of the first text, texts) in blocks of about ``limit`` characters; null reads as empty."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if block and size + len(text) > limit:
            yield first, block
            first, block, size = i, [], 0
        block.append(text)
        size += len(text) + 1
    if block:
        yield first, block


def spare_name(columns: list[str], wanted: str) -> str:
    """A column name that none of ``columns`` has: it is longer than all of them."""
    return f"{max(columns, key=len)}_{wanted}"


class Words:
    """The words of a block of texts.

    A word is a run of characters of one kind: ``letters``, letters and digits (``alnum``), or
    anything but ASCII white space (``plain``, where only A-Z are lower-cased). ``starts``/``ends`` are positions in the joined block; ``first[d]`` is the
    index of text ``d``'s first word and ``first[-1]`` the number of words; ``origin[d]`` is
    where text ``d`` begins.
    """

    def __init__(self, texts: list[str], kind: str = "letters"):
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.origin = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
        self.codes = _lower(128 if kind == "plain" else 0x20000)[codes]
        inside = _inside(kind)[codes]
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edge = np.concatenate(([0], edge))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.first = np.append(np.searchsorted(self.starts, self.origin), len(self.starts))
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Hash of each word in lower case, or of its first ``length`` characters."""
        n = len(self.codes)
        up, down = _powers(1 << max(20, int(n).bit_length()))
        if self._sums is None:
            value = (self.codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
            value ^= value >> np.uint64(32)
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value * up[:n], dtype=np.uint64)))
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * down[self.starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    h = np.full(n, size, np.uint64)
    for k in range(size):
        h = h * np.uint64(_BASE) + words[k:k + n]
    return mix(h)


def steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order for walking many sequences in step: sequences by falling length, and how many reach each step.

    At step ``t`` the first ``reach[t]`` sequences of the order are still running, so a walk
    touches each element once and no padding.
    """
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    return order, len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
