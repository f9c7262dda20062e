"""Merkle manifest of a table: one root for all rows, and for every row the proof that it belongs.

Rows are the leaves of one tree per group, in order of their id. Runs of eight neighbours are hashed
into the node above until one is left, and the tops of all groups form a last tree. Whoever holds the root
can check a received row with the hashes of its siblings alone.

Proofs are gathered by pointer jumping. Each run knows its siblings on the way to the node above.
A self-join then replaces every pointer by that of the node it points at and appends that node's
siblings, which doubles the distance. After a few joins all runs reach the root, however many rows there
are, and each hands its siblings to its eight rows. Only the runs take part in the joins, an eighth of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.sources.storage import run_root

RUN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values, each with its length in bytes before it; null is a dash."""
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[part(v.cast("string")) for v in values]), 256)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``tree`` (a number that rises with ``group``), ``place`` within it from 0, and ``width``, its size.

    Rows are sorted over all tasks by ranges of group and order, so a large group lies in many tasks.
    The place is the row's number within its task plus the rows of the same group in earlier tasks.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = _stored(ranged.withColumn("at", F.monotonically_increasing_id()), path)
    task = F.shiftright("at", 33)
    blocks = ranged.groupBy(F.col(group).alias("of_group"), task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = W.partitionBy("of_group")
    before = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("of_group", "task", (before - F.col("first")).alias("shift"), F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("width"))
    found = ranged.join(blocks, ranged[group].eqNullSafe(F.col("of_group")) & (task == F.col("task")))
    return found.select(*rows.columns, "tree", (F.col("at") + F.col("shift")).alias("place"), "width")


def _runs(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """The nodes above ``nodes`` (tree, width, place, node, hash): name, hash and ``members`` in order.

    A tree of one node has nothing above it, so that node's hash is passed on.
    """
    member = F.struct("place", "node", "hash", *carried)
    runs = (nodes.groupBy("tree", "width", F.floor(F.col("place") / RUN).alias("run"))
            .agg(F.array_sort(F.collect_list(member)).alias("members")))
    hashes = F.transform("members", lambda m: m["hash"])
    return runs.select("tree", F.ceil(F.col("width") / RUN).alias("above"), F.col("run").alias("place"), F.lit(level).alias("level"),
                       F.concat_ws(".", F.lit(level), "tree", "run").alias("node"), "members",
                       F.when(F.col("width") == 1, hashes[0]).otherwise(F.sha2(F.concat_ws("", hashes), 256)).alias("hash"),
                       (F.col("width") == 1).alias("lone")).withColumnRenamed("above", "width")


def _siblings(members: str | Column, k: Column) -> Column:
    """struct(left, right): hashes of the members before and after member ``k``, each joined into one text."""
    joined = lambda part: F.concat_ws("", F.transform(part, lambda m: m["hash"]))
    members = F.col(members) if isinstance(members, str) else members
    return F.struct(joined(F.slice(members, F.lit(1), k)).alias("left"), joined(F.slice(members, k + 2, F.lit(RUN))).alias("right"))


def _climb(nodes: DataFrame, level: int, path: str) -> tuple[DataFrame, int]:
    """Stores the runs of every level above ``nodes`` under ``path``; returns the top of each tree and the last level."""
    tops = nodes.filter("width = 1").select("tree", "node", "hash")
    widest = nodes.agg(F.max("width")).first()[0] or 1
    while widest > 1:
        level += 1
        nodes = _stored(_runs(nodes.filter("width > 1"), level), f"{path}/{level}")
        tops = tops.union(nodes.filter("width = 1").select("tree", "node", "hash"))
        widest = -(-widest // RUN)
    return tops, level


def _to_root(runs: DataFrame, root: str, height: int, path: str) -> DataFrame:
    """(node, siblings): for every node of ``runs``' members the siblings on each level up to the root."""
    member = F.transform("members", lambda m, k: F.struct(m["node"].alias("from"), F.array(_siblings(F.col("members"), k)).alias("siblings")))
    links = _stored(runs.select("level", F.col("node").alias("to"), F.inline(member)), f"{path}/1")
    distance = 1
    while distance < height:
        # A node reached in so many steps lies above that many levels: the further the jump, the fewer the targets.
        targets = links.filter(F.col("level") > distance).select(F.col("from").alias("to"), F.col("to").alias("next"), F.col("siblings").alias("more"))
        jumped = links.filter(F.col("to") != root).join(targets, "to").select("level", F.col("next").alias("to"), "from", F.concat("siblings", "more").alias("siblings"))
        distance *= 2
        links = _stored(jumped.union(links.filter(F.col("to") == root)), f"{path}/{distance}")
    return links.select(F.col("from").alias("node"), "siblings")


def prove(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Proof of every leaf, and whether its received copy matches the root.

    ``leaves`` has the columns ``group`` and ``order``, ``leaf`` and ``received``: the digests of each row as it
    was published and as it arrived. Returns order, leaf, subroot, root, proof, folded_root and verified.
    ``proof`` is an array of (left, right), the siblings on each level from the leaf to the root. Groups are ordered with
    null first. Rows that share an id are ordered by their leaf; repeated rows are leaves of their own. An empty table has no rows.
    """
    path = run_root(leaves.sparkSession, "manifest")
    rows = leaves.select(F.col(group).alias("g"), F.col(order).alias("id"), F.col("leaf").alias("hash"), "received")
    numbered = _numbered(_stored(rows, f"{path}/leaves"), "g", ["id", "hash", "received"], f"{path}/sorted")
    lowest = _stored(_runs(numbered.withColumn("node", F.lit("")), 0, "id", "received"), f"{path}/lowest")
    tops, height = _climb(lowest.drop("members", "lone"), 0, f"{path}/runs")
    tops = _stored(tops, f"{path}/tops")
    ordered = _numbered(tops.select(F.lit(0).alias("g"), F.col("tree").alias("id"), "node", "hash"), "g", ["id"], f"{path}/groups")
    last, height = _climb(ordered.select(F.lit(-1).alias("tree"), "width", "place", "node", "hash"), height, f"{path}/runs")
    _, top, root = last.first() or [None] * 3
    steps = F.array().cast("array<struct<left:string,right:string>>")
    if height:
        runs = leaves.sparkSession.read.option("recursiveFileLookup", True).parquet(f"{path}/runs")
        lowest = lowest.join(_to_root(runs, top, height, f"{path}/jumps"), "node", "left")
        steps = F.coalesce("siblings", steps)
    subroots = tops.select("tree", F.col("hash").alias("subroot"))
    member = F.transform("members", lambda m, k: F.struct(
        m["id"].alias("id"), m["hash"].alias("leaf"), m["received"].alias("received"),
        F.when(F.col("lone"), steps).otherwise(F.concat(F.array(_siblings("members", k)), steps)).alias("proof")))
    proofs = lowest.join(subroots, "tree").select("subroot", F.inline(member))
    folded = F.aggregate("proof", F.col("received"), lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))
    return (proofs.select(F.col("id").alias(order), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof", folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def verify_copies(docs: DataFrame, received: dict[str, str], group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Checks each document as it arrived against the manifest of the documents as published.

    ``received`` names, for published columns, the columns that hold what arrived; all others arrived
    unchanged. Returns what ``prove`` does, with ``proof_sha256`` in place of the siblings: the digest of all of them in order.
    """
    leaf = digest(*map(F.col, FIELDS))
    arrived = digest(*[F.col(received.get(name, name)) for name in FIELDS])
    proofs = prove(docs.select(group, order, leaf.alias("leaf"), arrived.alias("received")), group, order)
    hashes = F.concat_ws("", F.transform("proof", lambda s: F.concat(s["left"], s["right"])))
    return proofs.select(order, "leaf", "subroot", "root", F.sha2(hashes, 256).alias("proof_sha256"), "folded_root", "verified")
