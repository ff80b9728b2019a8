"""A hash tree over a table of documents, with the proof that a document belongs to it.

Every document is a leaf. The documents of a group (a language) stand in order
of their ids, eight consecutive ones have a parent that hashes them, and so on
up to one hash for the group. The groups' hashes, in order, have a tree of their
own, whose root stands for the whole table. Whoever knows the root can check one
document with a handful of hashes, its siblings on the way up.

Each level is made by one grouping that spreads the children of a parent over
eight columns, one for each slot. All columns together give the parent's hash,
and all but one give the siblings of the child in that slot. A level has an
eighth of the rows of the one below. Proofs are then handed down from the root;
what is kept of a document travels within the row of its lowest parent and is
never joined back to the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.tables import stored
from cinelytics.operators.ordering import with_positions

FANOUT = 8
SLOTS = [f"slot{i}" for i in range(FANOUT)]
PROOF = "array<struct<before: string, after: string>>"
NODE = ("tree", "place")
ADDED = ("leaf", "subroot", "root", "proof")


def digest(*texts: Column | str) -> Column:
    return F.sha2(F.concat_ws("", *texts), 256)


def leaf_digest(*columns: Column | str) -> Column:
    """Hash of a document: for each column '-' if null, else the number of its UTF-8 bytes, ':' and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values))


def fold(leaf: Column, proof: Column | str) -> Column:
    """The root that a leaf leads to with the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda h, step: digest(step["before"], h, step["after"]))


def proof_digest(proof: Column | str) -> Column:
    """One hash of all siblings in a proof, from the leaf's to those below the root."""
    return digest(F.transform(proof, lambda step: F.concat(step["before"], step["after"])))


def is_top() -> Column:
    """Whether a row holds the only node of its tree; such a node is passed up as it is."""
    return (F.col("place") == 0) & F.col(SLOTS[1]).isNull()


def parents(nodes: DataFrame) -> DataFrame:
    """(tree, place, slot0 to slot7, hash): a row for each eight consecutive nodes of a tree.

    ``nodes`` has tree, place (from 0, without gaps) and ``node``, a struct with a hash.
    """
    spread = [F.any_value(F.when(F.col("place") % FANOUT == i, F.col("node")), True).alias(s) for i, s in enumerate(SLOTS)]
    return (nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(*spread)
            .withColumn("hash", F.when(is_top(), F.col(SLOTS[0])["hash"]).otherwise(digest(*(F.col(s)["hash"] for s in SLOTS)))))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """All levels above ``nodes``, lowest first; the last one has a single row for each tree."""
    levels = [stored(parents(nodes))]
    while not levels[-1].where("place > 0").isEmpty():
        levels.append(stored(parents(levels[-1].select(*NODE, F.struct("hash").alias("node")))))
    return levels


def hand_down(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """(tree, place, node, proof, ...) of the lowest nodes, given the proofs of all trees' tops.

    Further columns of ``proofs`` are handed down as they are.
    """
    hashes = [F.col(s)["hash"] for s in SLOTS]
    steps = [F.struct(F.concat_ws("", *hashes[:i]).alias("before"), F.concat_ws("", *hashes[i + 1 :]).alias("after"))
             for i in range(FANOUT)]
    below = F.array(*(F.when(F.col(s).isNotNull(), F.struct(
        (F.col("place") * FANOUT + i).alias("place"), F.col(s).alias("node"),
        F.when(is_top(), F.col("proof")).otherwise(F.concat(F.array(steps[i]), "proof")).alias("proof")))
        for i, s in enumerate(SLOTS)))
    others = [c for c in proofs.columns if c not in (*NODE, "proof")]
    for level in reversed(levels):
        children = level.join(proofs, [*NODE]).select("tree", *others, F.inline(F.filter(below, lambda c: c.isNotNull())))
        proofs = children.drop("node") if level is levels[0] else stored(children.drop("node"))
    return children


def build_manifest(docs: DataFrame, columns: list[str], group: str = "lang", order: str = "doc_id",
                   keep: list[str] | None = None) -> DataFrame:
    """(kept columns, leaf, subroot, root, proof) of every document.

    ``columns`` are hashed into the leaf. Groups are ordered bytewise, null
    first, and documents within them by ``order``; equal ones by their leaves, so
    that repeated rows give the same tree in any order. ``proof`` lists the
    siblings on the way to the root as ``before`` and ``after``; see ``fold``.
    A group of one document has its leaf as ``subroot``, and a table of one group
    that as ``root``. ``keep`` names the columns to return, by default all; those
    called leaf, subroot, root or proof are replaced. An empty table gives no rows.
    """
    kept = [F.col(f"`{c}`") for c in keep or docs.columns if c not in ADDED]
    leaves = docs.select(F.col(group).alias("group"), F.col(order).alias("order"),
                         F.struct(leaf_digest(*columns).alias("hash"), F.struct(*kept).alias("kept")).alias("node"))
    leaves = with_positions(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), "node.hash"])
    groups = stored(leaves.groupBy("group").agg(F.min("position").alias("tree")))
    # A tree is known by the position of its first document, which also puts the trees in order.
    same_group = leaves["group"].eqNullSafe(groups["group"])
    levels = grow(leaves.join(groups, same_group).select("tree", (F.col("position") - F.col("tree")).alias("place"), "node"))
    tops = with_positions(levels[-1].select("tree", "hash"), ["tree"]).select(
        F.lit(0).alias("tree"), (F.col("position") - 1).alias("place"), F.struct("hash", F.col("tree").alias("of")).alias("node"))
    above = grow(tops)
    root = F.lit((above[-1].first() or {"hash": None})["hash"]).cast("string")
    start = above[-1].select(*NODE, F.array().cast(PROOF).alias("proof"))
    tops = hand_down(above, start).select(
        F.col("node.of").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node.hash").alias("subroot"))
    return hand_down(levels, tops).select("node.kept.*", F.col("node.hash").alias("leaf"), "subroot", root.alias("root"), "proof")
