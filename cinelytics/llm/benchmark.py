"""Find the passages of test items that documents contain.

Training documents must not hold the items a model is tested on. An item's
windows are its runs of ten consecutive words (a shorter item is one window),
and a document is searched for every window of every item.

This is a set join on word pairs, filtered by prefix. A window can only occur
where all its word pairs do, so it is enough to look where its rarest pair
stands; how rare a pair is comes from a count over all documents. At each such
place the window's own start and end follow from the pair's position in it and
must lie within the document, and then all its words are compared.

Items are handled in blocks of bounded size, each sent whole to every executor.
Documents are never shuffled, so their number and skew do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.llm.tables import stored
from cinelytics.llm.words import ASCII_SIGNS, byte_table, find_words, sequence_codes, slices, spans

LETTERS = byte_table(ASCII_SIGNS, fold_case=True)


class Windows(NamedTuple):
    """Windows of a block of items: word codes (0 after a short window), length and item of each."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


class Prefixes(NamedTuple):
    """Windows by their rarest token: ``keys[k]`` leads to ``windows[bounds[k]:bounds[k + 1]]``."""

    keys: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


def item_windows(texts: pa.Array, size: int) -> Windows:
    words = find_words(texts, LETTERS)
    counts = np.diff(words.bounds)
    lengths = np.minimum(counts, size)
    per_item = np.where(counts > 0, counts - lengths + 1, 0)
    items = np.repeat(np.arange(len(counts)), per_item)
    starts = spans(words.bounds[:-1], per_item)
    at = starts[:, None] + np.arange(size)
    inside = np.arange(size) < lengths[items][:, None]
    codes = np.where(inside, np.append(words.codes, np.uint64(0))[np.minimum(at, len(words.codes))], np.uint64(0))
    return Windows(codes, lengths[items], items)


def window_tokens(windows: Windows, width: int) -> np.ndarray:
    """Codes of the runs of ``width`` words in each window."""
    count, size = windows.words.shape
    runs = np.append(sequence_codes(windows.words.ravel(), width), np.zeros(width - 1, np.uint64))
    return runs.reshape(count, size)[:, : size - width + 1]


def prefixes(windows: Windows, width: int, counts: dict[int, int]) -> Prefixes:
    """Order each window's tokens by rarity and keep the first: none of them may be missing."""
    mine = np.flatnonzero(np.minimum(windows.lengths, 2) == width)
    tokens = window_tokens(windows, width)[mine]
    present = np.arange(tokens.shape[1]) <= (windows.lengths[mine] - width)[:, None]
    known, where = np.unique(tokens, return_inverse=True)
    rarity = np.array([counts.get(k, 0) for k in known.tolist()], np.int64)[where].reshape(tokens.shape)
    offsets = np.where(present, rarity, np.iinfo(np.int64).max).argmin(1) if len(mine) else mine
    chosen = tokens[np.arange(len(mine)), offsets]
    order = np.argsort(chosen, kind="stable")
    keys, first = np.unique(chosen[order], return_index=True)
    return Prefixes(keys, np.append(first, len(mine)), mine[order], offsets[order])


def find_members(codes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``codes`` of members of the sorted ``keys``, and which key each is."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    seen = np.zeros(1 << 18, bool)
    seen[keys >> np.uint64(46)] = True
    places = np.flatnonzero(seen[codes >> np.uint64(46)])
    at = np.minimum(np.searchsorted(keys, codes[places]), len(keys) - 1)
    same = keys[at] == codes[places]
    return places[same], at[same]


def count_tokens(docs: DataFrame, text_column: str, tokens: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each of the given tokens (by width in words) stands in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {width: np.zeros(len(keys), np.int64) for width, keys in shared.value.items()}
        for batch in batches:
            for part in slices(batch, 0):
                words = find_words(part.column(0), LETTERS)
                for width, keys in shared.value.items():
                    _, key = find_members(sequence_codes(words.codes, width), keys)
                    totals[width] += np.bincount(key, minlength=len(keys))
        for width, keys in shared.value.items():
            met = totals[width] > 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[met].view(np.int64)), pa.array(totals[width][met])],
                                             names=["token", "n"])

    found = (docs.select(text_column).mapInArrow(run, "token long, n long")
             .groupBy("token").agg(F.sum("n").alias("n")).toArrow())
    return dict(zip(found["token"].to_numpy().view(np.uint64).tolist(), found["n"].to_pylist()))


def matches(words: np.ndarray, bounds: np.ndarray, windows: Windows,
            tables: dict[int, Prefixes]) -> tuple[np.ndarray, np.ndarray]:
    """(start, window) of every occurrence of a window within a document."""
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    size = windows.words.shape[1]
    padded = np.append(words, np.zeros(size, np.uint64))
    for width, table in tables.items():
        places, key = find_members(sequence_codes(words, width), table.keys)
        fan = table.bounds[key + 1] - table.bounds[key]
        entry = spans(table.bounds[key], fan)
        window = table.windows[entry]
        place = np.repeat(places, fan)
        start = place - table.offsets[entry]
        text = np.searchsorted(bounds, place, "right") - 1
        inside = (start >= bounds[text]) & (start + windows.lengths[window] <= bounds[text + 1])
        start, window = start[inside], window[inside]
        compared = padded[start[:, None] + np.arange(size)] == windows.words[window]
        same = (compared | (np.arange(size) >= windows.lengths[window][:, None])).all(1)
        starts.append(start[same])
        found.append(window[same])
    return np.concatenate(starts), np.concatenate(found)


def search_block(docs: DataFrame, text_column: str, windows: Windows, names: list[str],
                 tables: dict[int, Prefixes]) -> DataFrame:
    """Add a block's occurrences to the columns ``n_words``, ``hits`` and ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (tuple(windows), names, {width: tuple(table) for width, table in tables.items()}))
    at = docs.columns.index(text_column)
    keep = [c for c in docs.columns if c not in ("n_words", "hits", "items")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, items, prefix = shared.value
        block, prefix = Windows(*block), {width: Prefixes(*table) for width, table in prefix.items()}
        for batch in batches:
            for part in slices(batch, at):
                words = find_words(part.column(at), LETTERS)
                bounds = words.bounds
                start, window = matches(words.codes, bounds, block, prefix)
                edges = np.zeros(len(words.codes) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + block.lengths[window], -1)
                hit = np.cumsum(edges) > 0
                text = np.searchsorted(bounds, start, "right") - 1
                hits, found = [], []
                earlier = part.column("hits").to_pylist(), part.column("items").to_pylist()
                touched = dict.fromkeys(text.tolist())
                for i, (ranges, names) in enumerate(zip(*earlier)):
                    if i in touched:
                        inside = hit[bounds[i] : bounds[i + 1]].copy()
                        for a, b in zip(ranges[::2], ranges[1::2]):
                            inside[a:b] = True
                        ranges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).tolist()
                        names = sorted({*names, *(items[k] for k in block.items[window[text == i]].tolist()
                                                  if items[k] is not None)})
                    hits.append(ranges)
                    found.append(names)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(np.diff(bounds)), pa.array(hits, pa.list_(pa.int32())),
                     pa.array(found, pa.list_(pa.string()))], names=[*keep, "n_words", "hits", "items"])

    schema = T.StructType([*docs.select(*keep).schema, T.StructField("n_words", T.LongType()),
                           T.StructField("hits", T.ArrayType(T.IntegerType())),
                           T.StructField("items", T.ArrayType(T.StringType()))])
    return docs.mapInArrow(run, schema)


def find_items(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id",
               item_text: str = "text", size: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """Add what each document holds of the items; one row for each row of ``docs``.

    ``n_words`` counts the document's words, ``hits`` lists the runs of words
    inside occurrences as start, end, start, end and so on, and ``items`` the
    ids, as sorted text, of the items that occur. Existing columns of these
    names are replaced. Words are runs of digits, letters and non-ASCII
    characters; A-Z equal a-z. Null and empty texts have no words, items
    without words occur nowhere, and an item without an id marks words but is not listed.
    """
    docs = docs.drop("n_words", "hits", "items").select(
        "*", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"))
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    size_of_all = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size_of_all // block_bytes
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        texts = block["text"].combine_chunks() if block.num_rows else pa.array([], pa.string())
        windows = item_windows(texts, size)
        widths = sorted(set(np.minimum(windows.lengths, 2).tolist()))
        tokens = {width: np.unique(window_tokens(windows, width)) for width in widths}
        counts = count_tokens(docs, text_column, tokens) if widths else {}
        docs = search_block(stored(docs) if k else docs, text_column, windows, block["id"].to_pylist(),
                            {width: prefixes(windows, width, counts) for width in widths})
    return docs
