"""Byte-level BPE encoding and decoding of whole documents.

A text is split into pieces by the tokenizer's pattern and each piece is
encoded on its own. Pieces repeat a great deal, so a task encodes each distinct
piece of an Arrow batch once. It does so by replaying the merges over all new
pieces together: an inverted index from the rank of a token pair to the places
where that pair stands is taken in rank order; every place is merged, and only
the pairs with its two neighbours are looked up again.

Null texts count as empty and give no tokens. Characters of any kind survive a
round trip, because every byte value is a token.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.llm.words import slices, spans

# Splits as the rank files' own pattern does. The most frequent kind of piece comes first, which
# changes nothing because no two kinds start alike; white space is Unicode's.
SPLIT_PATTERN = regex.compile(
    r" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Distinct pieces a task remembers between batches; beyond, it starts afresh.
REMEMBERED_PIECES = 300_000
# New pieces whose merges are replayed together; more would save little time and take more memory.
REPLAYED_PIECES = 50_000


class Vocabulary(NamedTuple):
    """Token bytes by id, the ids of single bytes, and the id that each pair of tokens merges into."""

    tokens: list[bytes]
    bytes: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or -1."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], -1)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: lines of a token in base64 and its rank."""
    with open(path, "rb") as lines:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, rank in ids.items():
        tokens[rank] = token
    pairs = sorted(((ids[t[:i]] << 32) | ids[t[i:]], rank) for t, rank in ids.items()
                   for i in range(1, len(t)) if t[:i] in ids and t[i:] in ids)
    return Vocabulary(tokens, np.array([ids[bytes([b])] for b in range(256)], np.int64),
                      *np.array(pairs, np.int64).reshape(-1, 2).T.copy())


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces one after the other, and the number of ids of each piece."""
    if not pieces:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    # A gap of -1 before and after each piece keeps pairs within it.
    start = np.cumsum(lengths + 1) - lengths
    token = vocabulary.bytes[np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)]
    token[start - 1] = token[-1] = -1
    after = np.arange(1, len(token) + 1)
    before = after - 2
    rank = np.append(vocabulary.merged(token[:-1], token[1:]), -1)
    places = np.flatnonzero(rank >= 0)
    places = places[np.argsort(rank[places], kind="stable")]
    queue, first = np.unique(rank[places], return_index=True)
    queue = queue.tolist()
    index = dict(zip(queue, (x.tolist() for x in np.split(places, first[1:]))))
    while queue:
        merged = heapq.heappop(queue)
        i = np.sort(np.array(index.pop(merged)))
        i = i[(rank[i] == merged) & np.append(True, i[1:] != i[:-1])]
        # Of overlapping places, as in "aaa", every other one is merged, from the left.
        chained = np.append(False, after[i[:-1]] == i[1:])
        if chained.any():
            at = np.arange(len(i))
            i = i[(at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0]
        j = after[i]
        after[i] = after[j]
        before[after[j]] = i
        token[i], token[j], rank[j] = merged, -2, -1
        touched = np.concatenate([before[i], i])
        new = vocabulary.merged(token[touched], token[after[touched]])
        rank[touched] = new
        for r, place in zip(new[new >= 0].tolist(), touched[new >= 0].tolist()):
            if r in index:
                index[r].append(place)
            else:
                index[r] = [place]
                heapq.heappush(queue, r)
    alive = token >= 0
    return token[alive].astype(np.int32), np.add.reduceat(alive.astype(np.int64), start)


class PieceTable:
    """Pieces met so far, with their ids in one flat array."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = self.counts = np.zeros(0, np.int64)

    def look_up(self, text: str) -> np.ndarray:
        """The numbers of a text's pieces; new pieces get the next numbers."""
        found = SPLIT_PATTERN.findall(text)
        number = self.number
        for piece in set(found).difference(number):
            number[piece] = len(number)
        return np.fromiter(map(number.__getitem__, found), np.int32, len(found))

    def learn(self) -> None:
        """Encode the pieces that got their numbers since the last call."""
        new = [p.encode() for p in islice(self.number, len(self.counts), None)]
        ids, counts = merge_pieces(new, self.vocabulary)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.ids = np.append(self.ids, ids)

    def token_lists(self, texts: list[np.ndarray]) -> pa.Array:
        """The ids of texts given by the numbers of their pieces, as an Arrow list array."""
        pieces = np.concatenate(texts)
        counts = self.counts[pieces]
        ends = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum([len(t) for t in texts]))]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                        pa.array(self.ids[spans(self.starts[pieces], counts)]))


def encode_batch(texts: pa.RecordBatch, table: PieceTable) -> Iterator[pa.RecordBatch]:
    """(row, ids) of each row of (row, text), in several batches."""
    if len(table.number) > REMEMBERED_PIECES:
        table.clear()
    parts = []
    for part in slices(texts, "text"):
        parts.append((part.column(0), [table.look_up(t or "") for t in part.column(1).to_pylist()]))
        if len(table.number) - len(table.counts) > REPLAYED_PIECES:
            table.learn()
    table.learn()
    for rows, pieces in parts:
        yield pa.RecordBatch.from_arrays([rows, table.token_lists(pieces)], names=["row", "ids"])


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` and ``ids``, the tokens of the whole text in order, for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(Vocabulary(*shared.value))
        for batch in batches:
            yield from encode_batch(batch, table)

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(run, schema).select("row.*", "ids")


def decode(tokens: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids") -> DataFrame:
    """Replace the ids by ``decoded``, the bytes they stand for; null ids give no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    names = [c for c in tokens.columns if c not in (ids_column, "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.frombuffer(b"".join(shared.value), np.uint8)
        lengths = np.fromiter(map(len, shared.value), np.int64, len(shared.value))
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            at = batch.schema.get_field_index(ids_column)
            step = max(1, batch.num_rows * 250_000 // max(1, len(batch.column(at).flatten())))
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                ids = part.column(at).flatten().to_numpy(zero_copy_only=False)
                sizes = part.column(at).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(sizes)])]
                data = flat[spans(starts[ids], lengths[ids])]
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), decoded],
                                                 names=[*names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name in names)
    return tokens.select(*names, ids_column).mapInArrow(run, f"{fields}, decoded binary")
