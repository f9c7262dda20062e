"""Personal data: patterns for identifiers, and terms that give a protected identifier away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Each of them is a protected
entity. A term in the documents of an entity may reveal it even when the entity is masked; how
strongly is estimated from the corpus. With ``IC(e) = -log p(e)`` the information of the entity and
``PMI(t, e)`` what the term tells about it, both over documents, a term that only comes with the
entity has ``PMI = IC`` and discloses it fully, a common word has ``PMI`` near zero. Terms at or above
a share ``disclosure`` of ``IC`` are generalised wherever they stand, in every text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import Words, mix, spare_name, text_blocks
from ledgerflow.sources.storage import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_SLOTS = 1 << 24


@dataclass(frozen=True)
class DisclosureConfig:
    """``settings``: in how many different surroundings a term and an entity must share a document before
    the term's share is trusted, so that copies of one document count once; ``reach``: characters on each
    side of a mention that make its surroundings."""

    reach: int = 60
    settings: int = 3
    disclosure: float = 0.9


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of e-mails, IPs, cards and phones, leftmost first within each kind."""
    found, low, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > low and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            low = domain.end()
            found.append(("email", start, low))
        at = text.find("@", max(at + 1, low))
    if not _DIGITS.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(d):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return found


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _company(text: str, spans: list[tuple[str, int, int]], reach: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """(entity, surroundings) of the entities of a text, and (term, surroundings) of its words outside identifiers."""
    if not spans:
        return [], []
    taken = np.zeros(len(text) + 1, np.int64)
    for _, start, end in spans:
        taken[start + 1:end + 1] = 1
    taken, words = np.cumsum(taken), Words([text])
    free = taken[words.ends] == taken[words.starts]
    starts, ends, hashes = words.starts[free], words.ends[free], words.hashes()[free]
    entities: dict[int, int] = {}
    for kind, start, end in spans:
        entity = _number(text[start:end].lower() if kind in ("email", "ip") else re.sub(r"[^0-9]", "", text[start:end]))
        around = hashes[np.searchsorted(starts, start - reach):np.searchsorted(ends, end + reach, side="right")]
        setting = int.from_bytes(hashlib.blake2b(around.tobytes(), digest_size=8).digest(), "little", signed=True)
        entities[entity] = min(setting, entities.get(entity, setting))
    padded = np.concatenate((np.zeros(2, np.uint64), hashes, np.zeros(2, np.uint64)))
    beside = mix(mix(mix(padded[:-4]) + padded[1:-3]) + mix(padded[3:-1] + mix(padded[4:])))
    terms, first = np.unique(hashes, return_index=True)
    return list(entities.items()), list(zip(terms.view(np.int64).tolist(), beside[first].view(np.int64).tolist()))


def _inspect(docs: DataFrame, text_col: str, reach: int) -> DataFrame:
    """``docs`` with a struct ``f``: base spans with counts, and the entities and terms of texts that hold any."""

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base string, "
                  "entities array<struct<entity:long,setting:long>>, terms array<struct<term:long,beside:long>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_identifiers(text or "")
            kinds = [k for k, *_ in spans]
            rows.append((*map(kinds.count, KINDS), ",".join(f"{k}:{s}:{e}" for k, s, e in spans), *_company(text or "", spans, reach)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "entities", "terms"])

    return docs.withColumn("f", of(F.col(text_col)))


def term_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(term, n): documents that hold each word of the corpus, by word hash, summed per task before the shuffle."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for rows in batches:
            for _, block in text_blocks(rows["body"]):
                words = Words(block)
                hashes = words.hashes()
                found, count = np.unique(np.concatenate([np.unique(hashes[a:b]) for a, b in pairwise(words.first)]), return_counts=True)
                both, at = np.unique(np.concatenate((terms, found)), return_inverse=True)
                terms, n = both, np.bincount(at, np.concatenate((n, count)), len(both)).astype(np.int64)
                if len(terms) > 1_000_000:
                    yield pd.DataFrame({"term": terms.view(np.int64), "n": n})
                    terms, n = terms[:0], n[:0]
        yield pd.DataFrame({"term": terms.view(np.int64), "n": n})

    return docs.select(F.col(text_col).alias("body")).mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(found: DataFrame, counts: DataFrame, config: DisclosureConfig = DisclosureConfig()) -> DataFrame:
    """(entity, term, disclosure) of the terms that give an entity away.

    ``found`` has a row (key, size, entities, terms) for each document, ``counts`` the documents of each
    term. A term also needs so many settings that chance would not bring any word of the corpus there.
    """
    total, vocabulary = float(found.count()), float(max(counts.count(), 1))
    texts = (found.filter(F.size("entities") > 0).groupBy("key", "size")
             .agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("terms").alias("terms")).checkpoint())
    entities = texts.select("key", "size", "copies", F.explode("entities").alias("e")).select("key", "size", "copies", "e.*")
    known = (entities.groupBy("entity").agg(F.sum("copies").alias("mentions"), F.count("*").alias("texts"))
             .filter((F.col("texts") >= config.settings) & (F.col("mentions") < total)).drop("texts"))
    terms = (texts.select("key", "size", F.explode("terms").alias("t")).select("key", "size", "t.*")
             .join(counts.filter(F.col("n") >= config.settings), "term"))
    information = F.log(F.lit(total) / F.col("mentions"))

    def share(both: str) -> Column:
        return F.log(F.col(both) * F.lit(total) / (F.col("n") * F.col("mentions"))) / information

    possible = share("most") >= config.disclosure
    together = (entities.join(known, "entity").join(terms, ["key", "size"]).withColumn("most", F.least("n", "mentions")).filter(possible)
                .groupBy("entity", "term", "n", "mentions", F.xxhash64("setting", "beside").alias("setting")).agg(F.sum("copies").alias("both"))
                .groupBy("entity", "term", "n", "mentions").agg(F.sum("both").alias("both"), F.count("*").alias("settings")))
    return (together.filter((F.col("settings") >= config.settings) & (F.col("settings") * information >= math.log(vocabulary)))
            .select("entity", "term", share("both").alias("disclosure")).filter(F.col("disclosure") >= config.disclosure))


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(key, size, start, end) of every place in ``docs`` (body) where one of ``terms`` stands outside identifiers.

    A bit table of the terms, of bounded size, passes over most words; the join decides.
    """
    slots = min(1 << max(int(terms.count()) * 64, 1024).bit_length(), _SLOTS)
    table = np.zeros(slots, bool)
    table[terms.select(F.col("term").bitwiseAND(slots - 1).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    bits = np.packbits(table)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = np.unpackbits(bits).view(bool)
        for rows in batches:
            keys, sizes = rows["key"].to_numpy(), rows["size"].to_numpy()
            for first, block in text_blocks(rows["body"]):
                words = Words(block)
                hashes = words.hashes()
                at = np.flatnonzero(listed[(hashes & np.uint64(slots - 1)).astype(np.int64)])
                doc = np.searchsorted(words.first, at, side="right") - 1
                start, end = words.starts[at] - words.origin[doc], words.ends[at] - words.origin[doc]
                free = np.ones(len(at), bool)
                for d in np.unique(doc):
                    for _, low, high in find_identifiers(block[d]):
                        free &= (doc != d) | (end <= low) | (start >= high)
                yield pd.DataFrame({"key": keys[first + doc], "size": sizes[first + doc], "term": hashes[at].view(np.int64), "start": start, "end": end})[free]

    keyed = docs.select("body", F.xxhash64("body").alias("key"), F.length("body").alias("size")).dropna()
    return keyed.mapInPandas(run, "key long, size int, term long, start int, end int").join(terms, "term").drop("term").distinct()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       config: DisclosureConfig = DisclosureConfig()) -> DataFrame:
    """(id, n_email, n_ip, n_card, n_phone, base, spans) for every row.

    ``base`` lists the identifiers as ``kind:start:end``, ``spans`` those and the revealing terms
    (kind ``term``). A null or empty text has none. Rows are told apart by id and text, so repeated
    rows and repeated ids are each returned; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    found = (_inspect(source, "body", config.reach)
             .select("id", F.xxhash64("body").alias("key"), F.length("body").alias("size"), "f.*").checkpoint())
    revealing = revealing_terms(found, term_counts(source, "body").checkpoint(), config).select("term").distinct().checkpoint()
    spans = (occurrences(source, revealing).groupBy("key", "size")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("terms")))
    listed = F.transform("terms", lambda t: F.concat(F.lit("term:"), t["start"].cast("string"), F.lit(":"), t["end"].cast("string")))
    return (found.drop("entities", "terms").join(spans, ["key", "size"], "left")
            .select(F.col("id").alias(id_col), "key", "size", "n_email", "n_ip", "n_card", "n_phone", "base",
                    F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), F.array_join(listed, ",")).alias("spans")))


def mask(text: str | None, spans: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    out, done = [], 0
    for start, end, kind in sorted((int(s), -int(e), k) for k, s, e in (x.split(":") for x in spans.split(","))):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, -end)
    return "".join([*out, text[done:]])


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             config: DisclosureConfig = DisclosureConfig()) -> DataFrame:
    """The documents with identifiers and revealing terms generalised; all columns and rows are kept."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([mask(t, s) for t, s in zip(texts, spans)], dtype=object)

    key, size, marked = (spare_name(docs.columns, name) for name in ("key", "size", "spans"))
    spans = (find_personal_data(docs, id_col, text_col, config).filter(F.col("spans") != "")
             .groupBy(F.col("key").alias(key), F.col("size").alias(size)).agg(F.first("spans").alias(marked)))
    joined = docs.join(spans, (F.xxhash64(text_col) == F.col(key)) & (F.length(text_col) == F.col(size)), "left")
    return joined.select(*[(masked(F.col(text_col), F.col(marked)) if c == text_col else F.col(c)).alias(c) for c in docs.columns])
