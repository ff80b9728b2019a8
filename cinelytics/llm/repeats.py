"""Remove passages that an earlier document already holds.

A passage counts when a window of 50 consecutive words also starts in a
document with a smaller id. Comparing all windows of a corpus at full length
would move several times its size, so the length is doubled level by level:
windows of half the length are compared first, and only where they repeat
between documents are windows of twice that length looked at.

At each lower level not even all windows are needed. Among the short windows
inside a long one, the one with the smallest code is its mark. Equal long
windows have equal marks, so a long window whose mark does not repeat is out,
and neighbours mostly share their mark: about one window in thirteen is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.llm.tables import CodeFilter, stored
from cinelytics.llm.words import BLANKS, byte_table, find_words, sequence_codes, slices, word_ends

LETTERS = byte_table(BLANKS, fold_case=False)


def lowest(codes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive codes."""
    span = 1
    while span * 2 <= width:
        codes = np.minimum(codes[:-span], codes[span:])
        span *= 2
    return np.minimum(codes[: len(codes) - width + span], codes[width - span :]) if width > span else codes


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether a window of ``length`` words that starts at each word ends within the same text."""
    words = int(bounds[-1])
    stop = np.repeat(bounds[1:], np.diff(bounds))
    return (np.arange(words) + length <= stop)[: max(0, words - length + 1)]


def surviving(codes: np.ndarray, bounds: np.ndarray, length: int, passed: list[tuple[int, CodeFilter]]) -> np.ndarray:
    """Starts of the windows of ``length`` words whose marks repeat at every lower level."""
    alive = window_starts(bounds, length)
    for level, repeated in passed:
        if alive.any():
            alive &= repeated.may_hold(lowest(sequence_codes(codes, level), length - level + 1))
    return np.flatnonzero(alive)


def repeated_marks(docs: DataFrame, level: int, passed: list[tuple[int, CodeFilter]]) -> DataFrame:
    """Codes of windows of ``level`` words that mark longer windows and stand in several documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), LETTERS)
                starts = surviving(words.codes, words.bounds, 2 * level, passed)
                marks = lowest(sequence_codes(words.codes, level), level + 1)[starts] if len(starts) else starts
                text = np.searchsorted(words.bounds, starts, "right") - 1
                new = np.ones(len(starts), bool)
                new[1:] = (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks[new].astype(np.uint64).view(np.int64)), part.column("id").take(pa.array(text[new]))],
                    names=["code", "id"])

    kind = docs.schema["id"].dataType.simpleString()
    return (docs.select("id", "text").mapInArrow(run, f"code long, id {kind}")
            .groupBy("code").agg(F.min("id").alias("first"), F.max("id").alias("last"))
            .where("first < last").select("code"))


def full_windows(docs: DataFrame, length: int, passed: list[tuple[int, CodeFilter]]) -> DataFrame:
    """(code, id, same, at) of the full windows that are left; ``at`` counts words from the text's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), LETTERS)
                starts = surviving(words.codes, words.bounds, length, passed)
                text = np.searchsorted(words.bounds, starts, "right") - 1
                codes = sequence_codes(words.codes, length)[starts] if len(starts) else starts
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes.astype(np.uint64).view(np.int64)), part.column("id").take(rows),
                     part.column("same").take(rows), pa.array((starts - words.bounds[text]).astype(np.int32))],
                    names=["code", "id", "same", "at"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "same", "text").mapInArrow(run, f"code long, id {kind}, same long, at int")


def remove_words(docs: DataFrame, length: int) -> DataFrame:
    """Cut the windows that start at the words in ``starts`` out of ``text``."""
    keep = [c for c in docs.columns if c not in ("text", "starts")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), LETTERS)
                starts = part.column("starts")
                text = np.repeat(np.arange(part.num_rows), starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                begin = words.bounds[text] + starts.flatten().to_numpy(zero_copy_only=False)
                edges = np.zeros(len(words.codes) + length + 1, np.int64)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + length, -1)
                gone = np.cumsum(edges)[: len(words.codes)] > 0
                removed = np.diff(np.append(0, np.cumsum(gone))[words.bounds])
                ends = word_ends(words, LETTERS)
                data = words.data.tobytes()
                kept = []
                for a, b in zip(words.bounds, words.bounds[1:]):
                    left = np.flatnonzero(~gone[a:b]) + a
                    kept.append(b" ".join([data[s:e] for s, e in zip(words.starts[left].tolist(), ends[left].tolist())]))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(np.diff(words.bounds)), pa.array(removed)], names=[*keep, "kept", "n_words", "n_removed"])

    schema = T.StructType([*docs.select(*keep).schema, T.StructField("kept", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return docs.select(*keep, "text", "starts").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50,
                   levels: int = 1) -> DataFrame:
    """(id, kept, n_words, n_removed), one row for each input row.

    ``kept`` holds the words not covered by a window that also starts in a
    document with a smaller id, joined by one blank. Windows are judged on the
    input. ``levels`` is how often the length is halved for the first comparison.

    Null and empty texts have no words; texts shorter than ``length`` keep all
    of theirs. Rows that share an id are judged one by one and never against
    each other. A row with a null id keeps all its words and removes none elsewhere.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("same", F.xxhash64("text"))
    known = docs.where("id is not null and text is not null")
    passed: list[tuple[int, CodeFilter]] = []
    for halvings in range(levels, 0, -1):
        level = length >> halvings
        passed.append((level, CodeFilter(stored(repeated_marks(known, level, passed)), "code")))
    windows = full_windows(known, length, passed)
    first = stored(windows.groupBy("code").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .where("first < last").select("code", "first"))
    again = full_windows(known, length, [*passed, (length, CodeFilter(first, "code"))])
    starts = (again.join(first, "code").where("id > first")
              .groupBy("id", "same").agg(F.collect_set("at").alias("starts")))
    joined = docs.join(stored(starts), ["id", "same"], "left")
    return remove_words(joined.select("id", "text", "starts"), length).withColumnRenamed("id", id_column)
