"""Byte-level BPE of whole texts from a file of token ranks, with character offsets, and decoding.

A rank file lists tokens as bytes, most frequent first, and nothing about merges: of all neighbours
whose joined bytes are a token, those with the lowest rank are joined first. The ``tokenizers``
library does the merging. It works on characters, so each byte is written as one printable character
(the byte table), and each token brings every pair of tokens that it can be joined from.

Texts arrive in Arrow batches. They fall apart before white space, where no match of the split pattern
ever crosses, so each distinct word is encoded once per worker process. Since tokens are bytes,
one can hold part of a character: offsets then name the whole character, and decoding joins the
bytes of all tokens before it reads characters.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ledgerflow.llm.bpe import ship_vocabulary

#: Contractions, words, numbers, signs and white space; each match is encoded by itself.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space, for ``re``, whose own class holds four more control characters.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
_EDGE = re.compile(f"(?<=[^{_BLANK}])(?=[{_BLANK}])")
#: Characters taken apart at a time, and words remembered, so that memory stays bounded.
BLOCK_CHARS = 1_000_000
CACHE_WORDS = 500_000
LONGEST_KEPT = 64


def byte_table() -> list[str]:
    """The character that stands for each byte: itself where it is printable, else one from code 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    table, free = [], 256
    for byte in range(256):
        table.append(chr(byte if byte in shown else free))
        free += byte not in shown
    return table


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks that end before white space; a stretch without any stays whole."""
    at = 0
    while at < len(text):
        edge = _EDGE.search(text, at + BLOCK_CHARS)
        end = edge.start() if edge else len(text)
        yield text[at:end]
        at = end


class RankTokenizer:
    """The tokens of a rank file. Ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        table = byte_table()
        shown = {token: "".join(table[b] for b in token) for token in ranks}
        merges = [(shown[token[:k]], shown[token[k:]]) for token in sorted(ranks, key=ranks.get)
                  for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self.model = Tokenizer(models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
        self.model.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        byte_of = {c: b for b, c in enumerate(table)}
        size = max(ranks.values()) + 1
        self.tokens = [b""] * size
        for rank in ranks.values():
            self.tokens[rank] = bytes(byte_of[c] for c in self.model.id_to_token(rank))
        self.lengths = np.fromiter(map(len, self.tokens), np.int64, size)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; null reads as empty."""
        out = []
        for block in _blocks(text or ""):
            words = _WORD.findall(block)
            fresh = {w: b"" for w in words if w not in self.known}
            if fresh:
                for word, found in zip(fresh, self.model.encode_batch(list(fresh), add_special_tokens=False)):
                    fresh[word] = array("I", found.ids).tobytes()
            known = self.known
            out.append(b"".join([known[w] if w in known else fresh[w] for w in words]))
            if len(known) + len(fresh) > CACHE_WORDS:
                known.clear()
            known.update((w, ids) for w, ids in fresh.items() if len(w) <= LONGEST_KEPT)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """Bytes of packed ids. Only the bytes of all tokens together are sure to be whole characters."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))

    def offsets(self, ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last, in ``data``, the decoded bytes.

        A token that holds part of a character covers all of it, so neighbours can overlap by one.
        """
        ends = np.cumsum(self.lengths[np.frombuffer(ids, np.uint32)])
        begins = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
        character = np.cumsum(begins)
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        return (character[starts] - 1, character[ends - 1]) if len(ends) else (ends, ends)


@cache
def rank_tokenizer(file: str) -> RankTokenizer:
    """One per worker process, from a file shipped with the job."""
    return RankTokenizer(SparkFiles.get(file))


def tokenised(text: Column, file: str) -> Column:
    """struct(ids, starts, ends) of a text column: token ids and the characters each token covers.

    Null and empty texts have no tokens. ``file`` is the name that ``bpe.ship_vocabulary`` returned.
    """

    @F.pandas_udf("ids array<int>, starts array<int>, ends array<int>")
    def of(texts: pd.Series) -> pd.DataFrame:
        tokens, rows = rank_tokenizer(file), []
        for text in texts:
            ids = tokens.encode(text)
            starts, ends = tokens.offsets(ids, (text or "").encode("utf-8"))
            rows.append((np.frombuffer(ids, np.int32), starts.astype(np.int32), ends.astype(np.int32)))
        return pd.DataFrame(rows, columns=["ids", "starts", "ends"])

    return of(text)


def text_of(ids: Column, file: str) -> Column:
    """Text of a column of token ids; null stays null.

    Characters split over several tokens come out whole; where some of their tokens are missing,
    the replacement character stands for the rest.
    """

    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        tokens = rank_tokenizer(file)
        return pd.Series([None if r is None else tokens.decode(np.asarray(r, np.uint32).tobytes()).decode("utf-8", "replace")
                          for r in rows], dtype=object)

    return of(ids)


def rank_token_digests(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256, n_split) of every row, for comparing tokenised corpora.

    ``decoded_sha256`` is that of the decoded bytes; ``n_split`` counts the tokens that begin inside a
    character. A null or empty text has no tokens. Repeated rows are each returned; other columns are not read.
    """
    file = ship_vocabulary(docs.sparkSession, path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, n_split long")
    def digests(texts: pd.Series) -> pd.DataFrame:
        tokens, rows = rank_tokenizer(file), []
        for text in texts:
            ids = tokens.encode(text)
            data = tokens.decode(ids)
            starts, ends = tokens.offsets(ids, data)
            rows.append((len(starts), hashlib.sha256(ids).hexdigest(), hashlib.sha256(data).hexdigest(),
                         int((starts[1:] < ends[:-1]).sum())))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "n_split"])

    return docs.select(F.col(id_col), digests(F.col(text_col)).alias("t")).select(id_col, "t.*")
