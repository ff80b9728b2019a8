"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Jobs that compare documents word by word (near-copies, repeated passages, test
items) only need to know which words and word sequences are equal. This module
finds the words of a whole Arrow batch with array operations and gives each one
a 64-bit code: equal words have equal codes, and two of a billion different
words share one with a chance of about 3 in 100. Sequences of words get codes in the same way.

Texts are taken in slices of about a megabyte, so that the arrays of one slice
stay small however large the batch is; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95


class Words(NamedTuple):
    """Words of a slice. ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: bytes, fold_case: bool) -> np.ndarray:
    """A random 64-bit number for each byte value; 0 marks separators.

    ``fold_case`` gives A-Z the numbers of a-z.
    """
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE)) | np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


# Blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
# ASCII characters that are neither digits nor letters.
ASCII_SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows of a batch in runs of about ``size`` bytes of text; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset where each begins; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words are the longest runs of bytes that ``table`` does not mark as separators."""
    data, text_bounds = utf8(texts)
    values = table[data]
    first = values != 0
    heads = text_bounds[:-1][np.diff(text_bounds) > 0]
    at_heads = first[heads]
    first[1:] &= values[:-1] == 0
    first[heads] = at_heads
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, text_bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, bounds, data)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = values[starts[0] :] * powers(BYTE_BASE, int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(values, starts - starts[0])), starts, bounds, data)


def word_ends(words: Words, table: np.ndarray) -> np.ndarray:
    """Offset after the last byte of each word."""
    stops = np.append(words.starts[1:], len(words.data))
    letters = np.add.reduceat((table[words.data] != 0).astype(np.int64), words.starts) if len(stops) else stops
    return words.starts + letters


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """The code of every run of ``length`` consecutive words, across text bounds as well."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    if length == 1:
        return codes
    n = len(codes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * powers(WORD_BASE, n), out=sums[1:])
    inverse = pow(WORD_BASE, -1, 1 << 64)
    return mix((sums[length:] - sums[:-length]) * powers(inverse, n - length + 1))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
