"""Rank-file tokens against the tiktoken library, round trips and offsets, on texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from array import array

import pytest
import tiktoken

from ledgerflow.llm import byte_tokens
from ledgerflow.llm.bpe import ship_vocabulary

ODD = [None, "", " ", "  \n\t ", "a  b   c \n\n d", "don't we'll 12345 !!??", "héllo wörld", "日本語のテキスト", "👩‍👩‍👧 🤷🏽", "\x1c\x1d a\x85b　c",
       "a" * 3000, "ab" * 700 + " " * 500 + "x", "<|endoftext|> is text", "�\x00", "ﬁ ǅ Ⅷ ½"]


@pytest.fixture(scope="module")
def rank_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_path):
    with open(rank_path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_digests_equal_tiktoken(spark, rank_path, plain):
    texts = [*ODD, ODD[4]]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, t string")
    got = {r.doc_id: r for r in byte_tokens.rank_token_digests(docs, rank_path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids), text
        assert got[i].ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest(), text
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_tokens.rank_token_digests(docs.limit(0), rank_path).count() == 0


def test_random_strings_and_tied_merges_equal_tiktoken(rank_path, plain, ranks, monkeypatch):
    """Ties: a run a|b|c where a+b and b+c are the same token must join its left pair first."""
    monkeypatch.setattr(byte_tokens, "CACHE_WORDS", 500)
    monkeypatch.setattr(byte_tokens, "BLOCK_CHARS", 40)
    tokens, draw = byte_tokens.RankTokenizer(rank_path), random.Random(3)
    tied = {t + t[len(t) - k:] for t in ranks for k in range(1, len(t))
            if t[k:] == t[:-k] and t[:k] in ranks and t[k:] in ranks and t[len(t) - k:] in ranks}
    pieces = [t.decode("utf-8", "ignore") for t in ranks]
    texts = [t.decode("utf-8", "ignore") for t in sorted(tied)]
    texts += ["".join(draw.choices(pieces, k=draw.randint(1, 30))) for _ in range(5000)]
    texts += ["".join(draw.choices("aens \n1'é語", k=draw.randint(1, 200))) for _ in range(3000)]
    for text in texts:
        assert array("I", tokens.encode(text)).tolist() == plain.encode_ordinary(text), text


def test_offsets_cover_whole_characters_and_ids_decode(spark, rank_path):
    texts = [t for t in ODD if t is not None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    file = ship_vocabulary(spark, rank_path)
    rows = docs.select("text", byte_tokens.tokenised(docs.text, file).alias("t")).select("text", "t.*")
    rows = rows.withColumn("back", byte_tokens.text_of(rows.ids, file)).collect()
    single = byte_tokens.RankTokenizer(rank_path)
    for row in rows:
        assert row.back == row.text
        assert [row.text[a:b] for a, b in zip(row.starts, row.ends)] == [
            piece if (piece := single.tokens[i].decode("utf-8", "ignore")).encode() == single.tokens[i] else row.text[a:b]
            for i, a, b in zip(row.ids, row.starts, row.ends)]
        assert not row.text or (row.starts[0] == 0 and row.ends[-1] == len(row.text))
        assert all(b <= e <= b + 1 for e, b in zip(row.ends, row.starts[1:]))  # next token starts at the end or inside the last character


def test_half_a_character_decodes_to_the_replacement(rank_path):
    tokens = byte_tokens.RankTokenizer(rank_path)
    ids = tokens.encode("🤷🏽")
    assert tokens.decode(ids).decode() == "🤷🏽"
    assert tokens.decode(ids[:4]).decode("utf-8", "replace").endswith("�")
