"""The manifest against a plain recursive tree, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, arrived string, tree string, place string, node string"


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of a list of nodes, and for each of them its siblings level by level."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for path in below[k]:
                    paths[path].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        below = [[p for k in run for p in below[k]] for run in runs]
        nodes = [h("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def plain(rows) -> list[tuple]:
    groups, out = {}, []
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0], leaf(r[:5])))
        trees.append((ordered, *climb([leaf(r[:5]) for r in ordered])))
    root, upper = climb([subroot for _, subroot, _ in trees])
    for (ordered, subroot, paths), above in zip(trees, upper):
        for row, path in zip(ordered, paths):
            node = leaf((*row[:4], row[5]))
            for left, right in path + above:
                node = h(left + node + right)
            out.append((row[0], leaf(row[:5]), subroot, root, h("".join(a + b for a, b in path + above)), node, node == root))
    return sorted(out)


def rows_of(sizes: dict) -> list[tuple]:
    """Made-up documents; every third arrives in lower case."""
    rows, k = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            k += 7
            text = None if k % 5 == 0 else f"Größe {k}" * (k % 4)
            rows.append((k % 1009, None if k % 11 == 0 else "web", lang, None if k % 13 == 0 else k, text,
                         text and text.lower() if k % 3 == 0 else text, "x", "y", "z"))
    return rows


@pytest.mark.parametrize("sizes", [{None: 3, "": 1, "de": 600, "en": 70, "é": 9, "z": 8}, {"en": 1}, {"en": 9}, {str(k): 1 for k in range(20)}, {"en": 65, "fr": 1}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = manifest.verify_copies(docs, {"text": "arrived"})
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.verify_copies(spark.createDataFrame([], COLUMNS), {}).count() == 0


def test_a_proof_folds_to_the_root_by_hand(spark):
    docs = spark.createDataFrame(rows_of({"en": 20}), COLUMNS)
    leaves = docs.select("lang", "doc_id", manifest.digest(F.col("text")).alias("leaf"), F.lit("other").alias("received"))
    for row in manifest.prove(leaves, "lang", "doc_id").collect():
        node = row.leaf
        for step in row.proof:
            node = h(step.left + node + step.right)
        assert node == row.root and not row.verified
