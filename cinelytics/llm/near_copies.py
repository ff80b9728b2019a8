"""Find documents that say nearly the same: groups linked by the overlap of their word sequences.

Two documents are linked when their sets of word shingles share at least 80% of
all shingles in either. Comparing all pairs is out of the question, so links are looked
for among documents with similar MinHash signatures.

A signature has 70 places of 16 bits; two documents agree at a place with a
chance equal to their similarity. Signatures are joined by a multi-index
Hamming join: with 10 chunks of 7 places, two signatures that differ at no more
than 19 places have, by the pigeonhole principle, a chunk that differs at no
more than one. Each chunk gives 7 keys, one for each place left out, so such a
pair always shares a key. A pair of similarity 0.8 that differs at more places
still shares one in all but about 2 of 10,000 cases.

Documents that share keys, directly or through others, form a family, and all
links lie within families. Keys only ever name their smallest member, so a
popular key costs as many rows as it has members. Links are then confirmed on
full shingle sets. A family is dealt into blocks of bounded size and each two
blocks meet in one task, which reports a spanning tree of the links it finds and
never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.components import connected_components
from cinelytics.llm.tables import CodeFilter, runs_of_rows, stored
from cinelytics.llm.words import BLANKS, byte_table, find_words, mix, sequence_codes, slices

LETTERS = byte_table(BLANKS, fold_case=True)
CHUNKS = 10
CHUNK_PLACES = 7
PLACES = CHUNKS * CHUNK_PLACES
# Greatest number of documents, and of shingles, of one block of a family.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each text, and where each text's begin.

    A text of fewer words has its whole sequence as one shingle, a text without words none.
    """
    words = find_words(texts, LETTERS)
    counts = np.diff(words.bounds)
    runs = np.append(sequence_codes(words.codes, size), np.zeros(size, np.uint64))
    sets = []
    for a, n in zip(words.bounds.tolist(), counts.tolist()):
        if n >= size:
            found = np.sort(runs[a : a + n - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            sets.append(sequence_codes(words.codes[a : a + n], n) if n else runs[:0])
    return np.concatenate([runs[:0], *sets]), np.cumsum([0, *map(len, sets)])


def digests(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One code for each set; 0 for empty sets."""
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D))))[bounds]
    return mix(sums[1:] - sums[:-1])


def signature_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The keys of each set, which must not be empty, as rows."""
    odd = mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64)) | np.uint64(1)
    weight = odd[PLACES:]
    places = np.empty((len(bounds) - 1, PLACES), np.uint64)
    for k in range(PLACES):
        least = np.minimum.reduceat(shingles * odd[k], bounds[:-1])
        places[:, k] = (mix(least) >> np.uint64(48)) * weight[k]
    chunks = places.reshape(-1, CHUNKS, CHUNK_PLACES)
    return mix(chunks.sum(2, keepdims=True, dtype=np.uint64) - chunks + weight.reshape(CHUNKS, CHUNK_PLACES)).reshape(-1, PLACES)


def describe(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, digest, keys) of every row; digest and keys are null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = shingle_sets(part.column("text"), size)
                counts = np.diff(bounds)
                full = counts > 0
                keys = signature_keys(shingles, np.append(bounds[:-1][full], bounds[-1])) if full.any() else shingles
                ends = np.append(0, np.cumsum(full * PLACES)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts), pa.array(digests(shingles, bounds).view(np.int64), mask=~full),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    names=["id", "n_shingles", "digest", "keys"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles long, digest long, keys array<long>")


def shingle_rows(docs: DataFrame, size: int, wanted: CodeFilter) -> DataFrame:
    """(digest, shingles) of the sets that ``wanted`` may hold; shingles as the bytes of sorted codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = shingle_sets(part.column("text"), size)
                codes = digests(shingles, bounds)
                chosen = np.flatnonzero(wanted.may_hold(codes) & (np.diff(bounds) > 0))
                chosen = chosen[np.unique(codes[chosen], return_index=True)[1]]
                sets = [shingles[bounds[i] : bounds[i + 1]].tobytes() for i in chosen]
                yield pa.RecordBatch.from_arrays([pa.array(codes[chosen].view(np.int64)), pa.array(sets, pa.binary())],
                                                 names=["digest", "shingles"])

    return docs.select("text").mapInArrow(run, "digest long, shingles binary").dropDuplicates(["digest"])


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    codes = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    new = np.append(True, codes[1:] != codes[:-1])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    column, owner = column[common], owner[common]
    total = np.zeros((len(sets), len(sets)), np.float32)
    if len(column):
        column = np.cumsum(np.append(0, column[1:] != column[:-1]))
        width = max(1, (1 << 22) // len(sets))
        edges = np.searchsorted(column, np.arange(0, column[-1] + 1 + width, width))
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            has = np.zeros((len(sets), min(width, int(column[-1]) + 1)), np.float32)
            has[owner[a:b], column[a:b] - k * width] = 1
            total += has @ has.T
    return total


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all links do, at most one fewer than there are sets."""
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = shared_shingles(sets)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    left = np.ones(len(sets), bool)
    links = []
    for root in range(len(sets)):
        front = [root] if left[root] else []
        left[root] = False
        while front:
            i = front.pop()
            met = np.flatnonzero(linked[i] & left)
            left[met] = False
            links += [(i, j) for j in met.tolist()]
            front += met.tolist()
    return links


def confirm(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): digests linked within each group of rows (family, x, y, digest, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of_rows(batches, ["family", "x", "y"]):
            if len(group) > 1:
                links = spanning_links([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent)
                names = group["digest"].to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([names[i] for i, _ in links], pa.int64()),
                                                  pa.array([names[j] for _, j in links], pa.int64())], names=["a", "b"])

    return (members.repartition("family", "x", "y").sortWithinPartitions("family", "x", "y")
            .mapInArrow(run, "a long, b long"))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept), one row for each input row.

    Shingles are runs of ``size`` words, A-Z equal to a-z; ``percent`` is the
    least share of common shingles of a link. ``component_id`` is the smallest id
    reachable through links, and ``kept`` marks the rows that have it as their own id.

    Documents with equal sets are linked, however many there are. Null and empty
    texts have no shingles and are linked with nothing. Among rows that share an
    id all are kept or none. A row with a null id can link others; it gets their
    smallest id, or null, and is kept only if it has no links to rows with ids.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = stored(describe(docs, size))
    classes = stored(rows.where("digest is not null").select("digest", "n_shingles", "keys").dropDuplicates(["digest"]))
    keys = classes.select("digest", F.explode("keys").alias("key"))
    least = stored(keys.groupBy("key").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a < b")
                   .select("key", "a"))
    families = stored(connected_components(
        keys.join(least, "key").where("a != digest").select("a", F.col("digest").alias("b"))))
    sizes = stored(families.join(classes.select(F.col("digest").alias("node"), "n_shingles"), "node")
                   .groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS),
                                                        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")))
    dealt = (families.join(sizes, "component").select(F.col("node").alias("digest"), F.col("component").alias("family"), "blocks")
             .withColumn("mine", F.expr("pmod(xxhash64(digest), blocks)")))
    sets = shingle_rows(docs, size, CodeFilter(families, "node"))
    members = (dealt.join(sets, "digest").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
               .select("family", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"),
                       "digest", "shingles"))
    linked = connected_components(confirm(members, percent)).withColumnRenamed("node", "digest")
    named = stored(rows.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
                   .join(linked, "digest", "left").withColumn("component", F.coalesce("component", "digest")))
    least_id = stored(named.groupBy("component").agg(F.min("first").alias("component_id")))
    named = stored(named.join(least_id, "component").select("digest", "component_id"))
    return (rows.join(named, "digest", "left")
            .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.expr("id <=> component_id").alias("kept")))
