"""Cut a corpus into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a hash of their text, then of their id, then by row.
The borders between shards are found before any document moves: each pass
counts the exact bytes below a thousand candidate keys over all partitions,
and the next pass places its candidates only around borders that are still too
far from their place. Then every document goes straight to its part of the
order, in one exchange.

Equal texts stand next to each other and are only separated where no border
between different texts is close enough, so a group of copies of any size is
spread over as many shards as it needs.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.tables import stored

# What a document takes besides its text.
ROW_BYTES = 16
# Candidate keys counted in one pass.
PROBES = 1024
# Bytes that one task sorts, and the largest number of tasks.
PART_BYTES = 1 << 30
MAX_PARTS = 4096

KEYS = ("text_key", "id_key", "row_key")
LOWEST = -(1 << 63)
# monotonically_increasing_id counts the rows of a partition in its lower 33 bits.
ROW_MASK = (1 << 33) - 1

Key = tuple[int, int, int]


def keys_below(borders: list[Key]) -> Column:
    """How many of the ascending ``borders`` are not above a row's key, by binary search."""
    if not borders:
        return F.lit(0)
    bits = len(borders).bit_length()
    padded = [dict(zip(KEYS, b)) for b in borders] + [None] * ((1 << bits) - 1 - len(borders))
    # One constant: thousands of separate literals would take Spark longer to plan than to count.
    items = F.from_json(F.lit(json.dumps(padded)), "array<struct<%s>>" % ", ".join(f"{k}: bigint" for k in KEYS))
    return F.aggregate(F.lit([1 << i for i in reversed(range(bits))]), F.lit(0), lambda at, step: F.when(
        F.element_at(items, at + step) <= F.struct(*KEYS), at + step).otherwise(at))


def probes_within(low: Key, high: Key, most: int) -> list[Key]:
    """Keys from ``low`` to ``high`` in up to ``most`` even steps over the first part in which they differ."""
    for i, (a, b) in enumerate(zip(low, high)):
        if a != b:
            n = min(most, b - a)
            return [(*low[:i], a - (a - b) * k // n, *[LOWEST] * (len(KEYS) - 1 - i)) for k in range(n + 1)]
    return [low]


def find_borders(rows: DataFrame, targets: list[float], tolerance: float) -> list[tuple[int, int, Key]]:
    """For each ascending number of bytes: (bytes below, rows below, key) of a border near it.

    Borders are at most ``tolerance`` bytes off, unless a single row is larger.
    """
    best = [(0, 0, (LOWEST,) * len(KEYS))] * len(targets)
    probes = probes_within((LOWEST,) * len(KEYS), (-LOWEST - 1,) * len(KEYS), PROBES)
    left = [i for i, t in enumerate(targets) if t > tolerance]
    while left:
        counted = {r["at"]: r for r in rows.groupBy(keys_below(probes).alias("at")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"),
            *(f(k).alias(f"{name}_{k}") for k in KEYS for name, f in (("least", F.min), ("most", F.max)))).collect()}
        size_below, rows_below = ([*accumulate(counted[i][name] if i in counted else 0 for i in range(len(probes) + 1))]
                                  for name in ("size", "rows"))
        spans = {}
        for i in left:
            # The last entry is the whole table, which no probe stands for.
            at = bisect_left(size_below, targets[i])
            for j in (at - 1, at):
                if 0 <= j < len(probes) and abs(size_below[j] - targets[i]) < abs(best[i][0] - targets[i]):
                    best[i] = (size_below[j], rows_below[j], probes[j])
            if abs(best[i][0] - targets[i]) > tolerance:
                spans.setdefault(at, []).append(i)
        left, new = [], set()
        for at, members in spans.items():
            least, most = (tuple(counted[at][f"{name}_{k}"] for k in KEYS) for name in ("least", "most"))
            if least != most:
                left += members
                # With the next known key above, so that rows beyond it stay apart.
                new |= {*probes_within(least, most, max(2, PROBES // len(spans))), *probes[at : at + 1]}
        probes = sorted(new)
    return sorted(best)


def cut_shards(docs: DataFrame, shards: int = 40, tolerance: float = 0.01, columns: list[str] | None = None) -> DataFrame:
    """All documents with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (their place in the shard, from 0).

    ``docs`` has a ``text`` and a ``doc_id``; ``columns`` names what to return of
    it, by default everything. A document's size is its UTF-8 bytes plus 16,
    a null text having none. Every border between shards is within
    ``tolerance`` of a shard's equal share, or within half a document that is
    larger than that. The result is sorted by shard and slot within its
    partitions, so ``write.partitionBy("shard")`` makes few files a shard.

    Repeated rows and null ids are documents like any other. Columns of
    ``docs`` named size, shard or slot are replaced. With fewer documents than
    shards some shards are empty; an empty table gives no rows.
    """
    columns = [c for c in columns or docs.columns if c not in ("size", "shard", "slot")]
    rows = stored(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id").alias("id_key"),
        F.monotonically_increasing_id().alias("row_key")), compression="zstd")
    total = rows.agg(F.sum("size")).first()[0] or 0
    # A shard is sorted in parts, each by a task of its own.
    per_shard = max(1, min(-(-total // (shards * PART_BYTES)), MAX_PARTS // shards))
    parts = shards * per_shard
    borders = find_borders(rows, [total * i / parts for i in range(1, parts)],
                           min(tolerance * total / shards, total / parts / 4))
    starts = F.lit([0, *(rows_below for _, rows_below, _ in borders)])
    part = F.col("part")
    first, shard = starts[part], F.floor(part / per_shard).cast("int")
    sorted_rows = (rows.withColumn("part", keys_below([key for *_, key in borders]))
                   .repartitionById(parts, "part").sortWithinPartitions(*KEYS)
                   .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_MASK))))
    return sorted_rows.select("doc.*", "size", shard.alias("shard"),
                              (first - starts[shard * per_shard] + F.col("place")).cast("long").alias("slot"))
