"""Group embeddings that point almost the same way.

Vectors are linked when their cosine is at least 0.95. Candidates come from sign
hashing: each of 40 tables has 18 random hyperplanes, and a vector's key in a
table says on which side of each it lies. Two vectors at a cosine of 0.95 share a
given key with a chance of 0.15, so all tables miss them in 2 of 1,000 cases, and
closer ones far less often.

Equal vectors are first counted and taken as one. Keys that only one vector has
are dropped before vectors are moved. A key of many vectors is dealt into blocks
of bounded size, and each two blocks meet in one task, which computes exact
cosines, for many small keys with one matrix product. A pair is counted only in the first table in which it shares a key. Tasks
report how many links each vector has and which vectors they join, never the
links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.components import connected_components
from cinelytics.llm.tables import CodeFilter, runs_of_rows, stored
from cinelytics.llm.words import mix

TABLES = 40
PLANES = 18
BLOCK_VECTORS = 1024


@lru_cache(maxsize=8)
def hyperplanes(length: int) -> np.ndarray:
    return np.random.default_rng(length).standard_normal((length, TABLES * PLANES))


def sign_keys(vectors: np.ndarray) -> np.ndarray:
    """Each vector's key in each table; keys of different tables or lengths never agree."""
    length = vectors.shape[1]
    sides = (vectors @ hyperplanes(length) > 0).reshape(-1, TABLES, PLANES)
    bits = (sides * (np.uint64(1) << np.arange(PLANES, dtype=np.uint64))).sum(2, dtype=np.uint64)
    place = np.arange(TABLES, dtype=np.uint64) + np.uint64(TABLES * length)
    return mix((place << np.uint64(PLANES)) + bits + np.uint64(1))


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of length 1 in double precision, from vectors of one length."""
    vectors = np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def keyed(classes: DataFrame, shared: CodeFilter | None) -> DataFrame:
    """A row for each class and key; with ``shared``, only for keys it may hold, and with the vector."""
    columns = ["node", "n", "vector"] if shared else ["node"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs_of_rows(iter([batch]), ["length"]):
                for first in range(0, len(part), 1024):
                    some = part.slice(first, 1024)
                    keys = sign_keys(unit_vectors(some["vector"]))
                    row, table = np.nonzero(shared.may_hold(keys) if shared else np.ones(keys.shape, bool))
                    rows = some.select(columns).take(pa.array(row)).combine_chunks()
                    rows = (rows.append_column("place", pa.array(table.astype(np.int32)))
                            .append_column("key", pa.array(keys[row, table].view(np.int64))))
                    yield from rows.to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for c in columns for f in [classes.schema[c]])
    return classes.select("length", "node", "n", "vector").mapInArrow(run, f"{schema}, place int, key long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows and the number of each row's group (key, x, y), many small groups or one large one at a time."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
        if held is None:
            return
        group = np.zeros(len(held), np.int64)
        for column in ("key", "x", "y"):
            values = held[column].to_numpy()
            group[1:] |= values[1:] != values[:-1]
        group = np.cumsum(group)
        ends = np.flatnonzero(np.diff(group)) + 1  # the last group may go on in the next batch
        if batch is None:
            ends = np.append(ends, len(held))
        start = 0
        while len(ends) and start < ends[-1]:
            fitting = np.searchsorted(ends, start + BLOCK_VECTORS, "right") - 1
            end = int(ends[max(fitting, np.searchsorted(ends, start, "right"))])
            yield held.slice(start, end - start), group[start:end]
            start = end
        held = held.slice(start)


def links_in_groups(rows: pa.Table, group: np.ndarray, least: float) -> pa.RecordBatch:
    """Links between vectors of one group, for groups whose vectors have one length."""
    units = unit_vectors(rows["vector"])
    place, x, y, mine, n, nodes = (rows[c].to_numpy() for c in ("place", "x", "y", "mine", "n", "node"))
    close = units @ units.T >= least
    close &= group[:, None] == group
    a, b = np.nonzero(np.triu(close, 1))
    met_here = (x[a] == y[a]) | (mine[a] != mine[b])
    a, b = a[met_here], b[met_here]
    linked = np.unique(np.concatenate([a, b]))
    keys = np.zeros((len(nodes), TABLES), np.uint64)
    keys[linked] = sign_keys(units[linked])
    for earlier in range(TABLES - 1):
        new = (place[a] <= earlier) | (keys[a, earlier] != keys[b, earlier])
        a, b = a[new], b[new]
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        lower = np.minimum(root[a], root[b])
        np.minimum.at(root, a, lower)
        np.minimum.at(root, b, lower)
        root = root[root]
    links = np.zeros(len(nodes), np.int64)
    np.add.at(links, a, n[b])
    np.add.at(links, b, n[a])
    joined = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[root[joined]]), pa.array(links[joined])],
                                      names=["node", "root", "links"])


def count_links(members: DataFrame, least: float) -> DataFrame:
    """(node, root, links): per task, a class's links to other classes' vectors and one class it is joined with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in whole_groups(batches):
            lengths = pc.list_value_length(rows["vector"]).to_numpy()
            for length in np.unique(lengths):
                same = lengths == length
                yield links_in_groups(rows if same.all() else rows.filter(pa.array(same)), group[same], least)

    return (members.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
            .mapInArrow(run, "node long, root long, links long"))


def similar_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    least: float = 0.95) -> DataFrame:
    """(id, n_links, component_id, kept), one row for each input row.

    ``n_links`` counts the other rows whose vectors have a cosine of at least
    ``least``; ``component_id`` is the smallest id reachable through links, itself
    included, and ``kept`` marks rows that have it as their own.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing, and neither do vectors of different lengths.
    """
    rows = rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    rows = stored(rows.withColumn("node", F.when(sound, F.xxhash64("vector"))))
    classes = stored(rows.where("node is not null").groupBy("node")
                     .agg(F.count("*").alias("n"), F.min("id").alias("first"), F.min("vector").alias("vector"))
                     .withColumn("length", F.size("vector")))
    shared = stored(keyed(classes, None).groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
                    .select("key", F.ceil(F.col("size") / BLOCK_VECTORS).alias("blocks")))
    members = (keyed(classes, CodeFilter(shared, "key")).join(shared, "key")
               .withColumn("mine", F.expr("pmod(node, blocks)"))
               .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
               .select("key", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"),
                       "mine", "place", "node", "n", "vector"))
    links = stored(count_links(members, least))
    found = (classes.select("node", "n", "first")
             .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(connected_components(links, "node", "root"), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    found = stored(found)
    least_id = stored(found.groupBy("component").agg(F.min("first").alias("component_id")))
    named = stored(found.join(least_id, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"))
    return (rows.select("id", "node").join(named, "node", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.expr(f"`{id_column}` <=> component_id")))
