"""Nearest vectors by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed in a leaf. A query walks the tree
best bin first: a priority queue holds the branches not yet taken, nearest first, and leaves are
visited in that order. How many leaves is calibrated: visits widen until sample queries, held
against brute force over the sample, reach the wanted recall. Vectors are lengthened by one
component that evens out their norms, so the largest inner product is the smallest distance.

The nearest leaf is searched first. Its k-th score goes along to the others, which return only
vectors that reach it, so few rows leave a leaf however many are compared there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.sources.storage import ensure_checkpoint_dir


@dataclass(frozen=True)
class TreeConfig:
    """``sample_rows`` bounds the vectors the tree is fitted on, ``block_rows`` those compared in one step."""

    sample_rows: int = 20_000
    sample_queries: int = 200
    leaf_rows: int = 1000
    max_leaves: int = 1024
    branches: int = 8
    recall: float = 0.97
    block_rows: int = 4096


def _even(x: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack((x, np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0.0))))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _split(x: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(8):
        own = _nearest(x, centres)
        size = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres, _nearest(x, centres)


class Tree:
    """Nodes as (centres of the children, their node numbers); a leaf is a negative number."""

    def __init__(self, x: np.ndarray, leaves: int, config: TreeConfig):
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.leaves = 0
        self._rng = np.random.default_rng(1)
        self.root = self._grow(x, max(len(x) / max(leaves, 1), 2.0), config.branches)

    def _grow(self, x: np.ndarray, rows: float, branches: int) -> int:
        parts = min(branches, round(len(x) / rows))
        if parts < 2 or len(np.unique(x, axis=0)) <= parts:
            self.leaves += 1
            return -self.leaves
        node = len(self.nodes)
        self.nodes.append((np.zeros(0), []))
        centres, own = _split(x, parts, self._rng)
        used = [k for k in range(parts) if (own == k).any()]
        if len(used) < 2:
            self.leaves += 1
            self.nodes.pop()
            return -self.leaves
        self.nodes[node] = centres[used], [self._grow(x[own == k], rows, branches) for k in used]
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        at = np.full(len(x), self.root)
        while (at >= 0).any():
            for node in np.unique(at[at >= 0]):
                here = at == node
                centres, children = self.nodes[node]
                at[here] = np.array(children)[_nearest(x[here], centres)]
        return -at - 1

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -node - 1
            else:
                centres, children = self.nodes[node]
                for far, child in zip(((centres - query) ** 2).sum(axis=1).tolist(), children):
                    heapq.heappush(queue, (far, child))


def calibrate(tree: Tree, x: np.ndarray, k: int, config: TreeConfig) -> int:
    """Leaves to visit so that sample queries find ``config.recall`` of their true nearest in the sample."""
    queries = x[:config.sample_queries]
    own, wanted = tree.leaf_of(x), []
    score = queries[:, :-1] @ x[:, :-1].T
    for q, row in enumerate(score):
        row[q] = -np.inf
        place = {leaf: n for n, leaf in enumerate(tree.visits(np.append(queries[q, :-1], 0.0)))}
        wanted += [place[leaf] for leaf in own[np.argsort(-row)[:min(k, len(x) - 1)]]]
    visits, wanted = 1, np.array(wanted)
    while len(wanted) and visits < tree.leaves and (wanted < visits).mean() < config.recall:
        visits += 1
    return visits


def _best(q: np.ndarray, c: np.ndarray, q_ids: np.ndarray, c_ids: np.ndarray, least: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of each query that reach its ``least`` score, ties to the smaller id; scores summed the same way for every pair."""
    rough, rows = q @ c.T, []
    rough[q_ids[:, None] == c_ids] = -np.inf
    for i, row in enumerate(rough):
        edge = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        near = np.flatnonzero((row >= edge - 1e-9 * max(1.0, abs(edge))) & (row > -np.inf)) if edge > -np.inf else np.flatnonzero(row > -np.inf)
        exact = (c[near] * q[i]).sum(axis=1)
        near, exact = near[exact >= least[i]], exact[exact >= least[i]]
        top = np.lexsort((c_ids[near], -exact))[:k]
        rows.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": c_ids[near[top]], "score": exact[top]}))
    return pd.concat(rows)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       config: TreeConfig = TreeConfig()) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each row where ``is_query`` holds.

    Vectors that are null, zero, of another length than most, or hold null or non-finite components take
    no part, nor do rows without id; repeated rows count once. Of equal vectors only the ``k + 1`` smallest ids can be among
    a query's nearest, so the others are not compared. Other columns are not read.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col(vector_col).cast("array<double>")
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
            .filter(F.col("id").isNotNull() & F.col("v").isNotNull() & fine).dropDuplicates(["id"]))
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], empty)
    rows = rows.filter(F.size("v") == size["size"])
    longest = float(np.sqrt(rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]))
    sample = np.stack(rows.orderBy(F.xxhash64("id"), "id").limit(config.sample_rows).toPandas()["v"]).astype(np.float64)
    sample = _even(sample, longest)
    tree = Tree(sample, min(config.max_leaves, -(-size["count"] // config.leaf_rows)), config)
    visits = calibrate(tree, sample, k, config)

    @F.pandas_udf("int")
    def leaf(v: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(_even(np.stack(v), longest)) if len(v) else [], dtype="int32")

    copy = F.row_number().over(W.partitionBy("v").orderBy("id"))
    filed = rows.withColumn("copy", copy).filter(F.col("copy") <= k + 1).select("id", "v", leaf("v").alias("leaf")).checkpoint()
    held = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row a leaf

    @F.pandas_udf("array<int>")
    def route(v: pd.Series) -> pd.Series:
        out = []
        for q in v:
            seen, taken = 0, []
            for at in tree.visits(np.append(q, 0.0)):
                if len(taken) >= visits and seen > k:
                    break
                taken.append(at)
                seen += held.get(at, 0)
            out.append(taken)
        return pd.Series(out, dtype=object)

    routed = rows.filter("q").select("id", "v", F.posexplode(route("v")).alias("nth", "leaf")).checkpoint()
    asked = {r["leaf"]: r["count"] for r in routed.groupBy("leaf").count().collect()}
    parts = spark.createDataFrame([(at, -(-n // config.block_rows), -(-asked.get(at, 0) // config.block_rows)) for at, n in held.items()],
                                  "leaf int, blocks int, groups int")
    salt = lambda n: F.pmod(F.xxhash64("id"), F.greatest(n, F.lit(1))).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1))
    right = filed.join(F.broadcast(parts), "leaf").select("id", "v", "leaf", salt(F.col("blocks")).alias("b"), spread(F.col("groups")).alias("g"))

    def compare(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(np.stack(q["q"]), np.stack(c["v"]), q["q_id"].to_numpy(), c["id"].to_numpy(), q["least"].to_numpy(), k)

    def search(asked: DataFrame) -> DataFrame:
        """Best vectors of each (query, leaf) in ``asked``, which also has the ``least`` score that counts."""
        left = asked.join(F.broadcast(parts), "leaf").select(F.col("id").alias("q_id"), F.col("v").alias("q"), "least", "leaf",
                                                             salt(F.col("groups")).alias("g"), spread(F.col("blocks")).alias("b"))
        key = ["leaf", "b", "g"]
        held_rows = right.select(*[F.col(c).alias(c) for c in right.columns])
        return left.groupBy(*key).cogroup(held_rows.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score double")

    nearest = search(routed.filter("nth = 0").withColumn("least", F.lit(float("-inf")))).checkpoint()
    kth = F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1))
    least = nearest.groupBy(F.col("query_id").alias("id")).agg(F.coalesce(kth, F.lit(float("-inf"))).alias("least"))
    rest = routed.filter("nth > 0").join(least, "id", "left").fillna(float("-inf"), ["least"])
    found = nearest.union(search(rest))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
