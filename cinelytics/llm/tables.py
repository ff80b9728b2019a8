"""Reading input tables and keeping intermediate ones where every executor finds them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, *partition_by: str, compression: str | None = None) -> DataFrame:
    """Write a table once, in folders by the given columns if any, and go on from the written copy.

    The copy lies below the session's checkpoint folder, or below the
    warehouse where no checkpoint folder is set. A lost executor then costs
    the work since the last stored table, and nothing is computed twice.
    Copies of whole texts take much less disk with ``compression`` "zstd".
    """
    spark = df.sparkSession
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{base}/table-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


class CodeFilter:
    """A bit map of fixed greatest size that tells which 64-bit codes may be in a set.

    It never misses a member. Other codes pass with a chance of about 1 in 16
    up to ``2 ** max_bits / 16`` members and more often beyond, so users of the
    filter must settle the rest exactly; the size only decides how much is left
    to settle. At the default limit it takes 32 MB.
    """

    def __init__(self, codes: DataFrame, column: str, max_bits: int = 28):
        members = codes.count()
        self.bits = int(min(max(20, np.ceil(np.log2(16 * max(members, 1)))), max_bits))
        place = f"shiftrightunsigned({column}, {64 - self.bits})"
        words = (codes.groupBy(F.expr(f"shiftright({place}, 6)").alias("word"))
                 .agg(F.expr(f"bit_or(shiftleft(1L, cast({place} & 63 as int)))").alias("set"))
                 .toArrow())
        filled = np.zeros(1 << (self.bits - 6), np.uint64)
        filled[words["word"].to_numpy()] = words["set"].to_numpy().view(np.uint64)
        self.words = codes.sparkSession.sparkContext.broadcast(filled)

    def may_hold(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> np.uint64(64 - self.bits)
        word = self.words.value[place >> np.uint64(6)]
        return (word >> (place & np.uint64(63))) & np.uint64(1) != 0

    def __getstate__(self) -> dict:
        return {"bits": self.bits, "words": self.words}


def sample_by_label(rows: DataFrame, label: str, value: str, per_label: int) -> list[tuple]:
    """About ``per_label`` distinct values of each label, as sorted (label, value) pairs on the driver.

    Values are chosen by a hash of themselves, so the same rows give the same
    sample in any order. Labels must be few; null labels and values are left out.
    """
    rows = stored(rows.select(F.col(label).alias("label"), F.col(value).alias("value"))
                  .where("label is not null and value is not null")
                  .groupBy("label", F.xxhash64("value").alias("code")).agg(F.min("value").alias("value")))
    share = {r["label"]: min(1.0, per_label / r["n"]) for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not share:
        return []
    limit = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("label")]
    chosen = rows.where(F.pmod("code", F.lit(1 << 20)) < limit * (1 << 20)).select("label", "value").toArrow()
    return sorted(zip(chosen["label"].to_pylist(), chosen["value"].to_pylist()))


def runs_of_rows(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run with equal keys as one table, across the bounds of batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for i, value in enumerate(values):
            if value != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, value
        if len(values) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
