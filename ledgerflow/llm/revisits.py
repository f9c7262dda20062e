"""Resolve "not modified" revisits of a web archive to the full response they stand for.

A revisit record holds only the headers of a 304 answer. Its content is that of the latest earlier
full response of the same URL, provided the validators agree. The search is an as-of join by
canonical URL. Time is cut into slices so that a URL crawled very often is spread over many tasks:
each slice is searched on its own, and what earlier slices leave open is carried in from one row per
URL and slice. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Headers that describe the body or the connection: a 304 answer never replaces the stored ones.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
                "etag", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host in lower case without default port, path without fragment, sorted query; the scheme is dropped."""
    part = lambda n: F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)(?:\?([^#]*))?", n)
    host = F.regexp_replace(F.lower(part(1)), r":(80|443)$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(part(3), "&"), lambda x: x != "")), "&")
    return F.concat(host, F.when(part(2) == "", "/").otherwise(part(2)), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def parse_headers(block: Column) -> Column:
    """array<struct(name, value)> of a header block, names in lower case; lines without a colon are left out."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.contains(":"))
    return F.transform(lines, lambda x: F.struct(F.lower(F.trim(F.substring_index(x, ":", 1))).alias("name"),
                                                 F.trim(F.regexp_replace(x, r"^[^:]*:", "")).alias("value")))


def header(headers: Column, name: str) -> Column:
    """First value of a header, or null."""
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def merge_headers(stored: Column, fresh: Column) -> Column:
    """The stored headers, with those of the 304 answer in place of their namesakes where permitted."""
    permitted = F.filter(fresh, lambda h: ~h["name"].isin(*KEPT_HEADERS))
    names = F.transform(permitted, lambda h: h["name"])
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, h["name"])), permitted)


def resolve_revisits(records: DataFrame, slice_seconds: int = 600) -> DataFrame:
    """Every revisit of ``records`` (record_id, url, fetched_at, kind, headers, body) with what it stands for.

    Returns record_id, url, fetched_at, outcome, response_id, headers and body. ``outcome`` is
    ``resolved``, ``no_response`` (none earlier), ``changed`` (a validator differs) or ``unverified``
    (no validator on both sides); only resolved ones have a body and merged headers. Of responses at
    one time the largest record_id counts. Rows that are equal in all six columns are read once, so records without an
    id stay apart. A revisit without URL or time has no response, a response without them serves none. Other columns are not read.

    Everything is decided on rows without bodies; each body then moves once.
    """
    columns = ["record_id", "url", "fetched_at", "kind", "headers", "body"]
    rows = records.select(*columns, F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b")).alias("key"))
    parsed = parse_headers(F.col("headers"))
    light = (rows.filter(F.col("kind").isin("response", "revisit")).groupBy("key").agg(
        *[F.first(c).alias(c) for c in columns if c != "body"], F.count("*").alias("copies")).withColumns({
            "place": canonical_url(F.col("url")), "at": F.unix_micros("fetched_at"),
            "etag": F.regexp_replace(header(parsed, "etag"), "^W/", ""), "modified": header(parsed, "last-modified")}))
    timed = light.filter("place IS NOT NULL AND at IS NOT NULL").withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))
    response = F.when(F.col("kind") == "response", F.struct("at", "record_id", "key", "etag", "modified"))
    carried = (timed.groupBy("place", "slice").agg(F.max(response).alias("last"))
               .select("place", "slice", F.max("last").over(W.partitionBy("place").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)).alias("carried")))
    inside = F.max(response).over(W.partitionBy("place", "slice").orderBy("at").rangeBetween(W.unboundedPreceding, -1))
    found = (timed.withColumn("inside", inside).filter("kind = 'revisit'").join(carried, ["place", "slice"])
             .withColumn("r", F.coalesce("inside", "carried")).drop("place", "slice", "inside", "carried"))
    lost = light.filter("kind = 'revisit' AND (place IS NULL OR at IS NULL)").drop("place")
    found = found.unionByName(lost, allowMissingColumns=True)
    same = F.when(F.col("etag").isNotNull() & F.col("r.etag").isNotNull(), F.col("etag") == F.col("r.etag")).when(
        F.col("modified").isNotNull() & F.col("r.modified").isNotNull(), F.col("modified") == F.col("r.modified"))
    outcome = F.when(F.col("r").isNull(), "no_response").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    # Revisits without content keep their own key, which no response has, so they stay spread over the tasks.
    wanted = F.when(same, F.col("r.key")).otherwise(F.col("key"))
    found = found.select("record_id", "url", "fetched_at", "headers", outcome.alias("outcome"), F.col("r.record_id").alias("response_id"), wanted.alias("key"))
    stored = rows.filter("kind = 'response'").select("key", F.col("headers").alias("stored"), "body", F.lit(True).alias("found"))
    if not light.filter("kind = 'response' AND copies > 1").isEmpty():
        stored = stored.dropDuplicates(["key"])
    merged = F.when(F.col("found"), merge_headers(parse_headers(F.col("stored")), parsed))
    return found.join(stored, "key", "left").select("record_id", "url", "fetched_at", "outcome", "response_id", merged.alias("headers"), "body")
