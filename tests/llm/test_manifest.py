"""The hash tree equals one built in plain Python, for groups of every height."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinelytics.llm.manifest import build_manifest, fold, leaf_digest, proof_digest

COLUMNS = ["doc_id", "lang", "text"]
H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and, for every lowest node, the siblings on the way to it."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a // 8 * 8
            siblings[i] += nodes[run:a] + nodes[a + 1 : run + 8]
            at[i] = a // 8
        nodes = [H(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def plainly(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([plain_leaf(r) for r in groups[g]]) for g in order}
    root, above = climb([trees[g][0] for g in order])
    return sorted((str(r[0]), plain_leaf(r), trees[g][0], root, H(*trees[g][1][i], *above[k]))
                  for k, g in enumerate(order) for i, r in enumerate(groups[g]))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 1, "": 8, "de": 65, "en": 600, "é": 3, "fr": 64},
                                   {f"l{i:02}": 1 + i % 3 for i in range(20)}])
def test_tree_equals_a_plain_one(spark, sizes):
    rng, rows = random.Random(1), []
    for lang, n in sizes.items():
        rows += [(len(rows) + i, lang, rng.choice((None, "", "Größe", f"Text {i}"))) for i in range(n)]
    if len(rows) > 100:
        rows += rows[50:53] + [(None, "de", "no id"), (None, "de", None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "mine", 0) for r in rows], "doc_id long, lang string, text string, root string, place int")
    tree = build_manifest(docs.repartition(3), COLUMNS)
    assert tree.columns == ["doc_id", "lang", "text", "place", "leaf", "subroot", "root", "proof"]
    got = tree.select("*", proof_digest("proof").alias("digest"), fold(F.col("leaf"), "proof").alias("again"),
                      fold(leaf_digest("doc_id", "lang", F.lit("forged")), "proof").alias("forged")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.digest) for r in got) == plainly(rows)
    assert all(r.again == r.root != r.forged for r in got)


def test_no_documents(spark):
    assert build_manifest(spark.createDataFrame([], "doc_id long, lang string, text string"), COLUMNS).collect() == []
