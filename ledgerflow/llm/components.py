"""Connected components of a large link table, by rounds of joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.storage import ensure_checkpoint_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``links`` (a, b); the id is the smallest node reachable.

    Each round hangs the larger neighbours of every node, then the smaller ones, on the smallest
    node in sight (the alternating star algorithm); the rounds needed grow with the logarithm of
    the longest chain. Every round is stored by a reliable checkpoint, so a lost executor costs
    one round at most. A null end makes no link; a link of a node to itself names the node only.
    """
    ensure_checkpoint_dir(links.sparkSession)
    given = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).dropna()
    stars = given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes, state = stars.select(F.explode(F.array("a", "b")).alias("node")).distinct(), _state(stars)
    while True:
        both = stars.union(stars.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = (both.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        stars = (small.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
                 .union(small.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        before, state = state, _state(stars)
        if state == before:
            break
    return (nodes.join(stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "node", "left")
            .select("node", F.coalesce("root", "node").alias("component_id")))
