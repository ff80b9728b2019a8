"""Positions of rows in a global order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each row gets its
partition index and offset within the partition, the sorted data is
checkpointed so both stay fixed, and a tiny per-partition count table turns
them into global positions. Only one row per partition ever meets in one
place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def checkpoint_dir_is_set(df: DataFrame) -> bool:
    return df.sparkSession.sparkContext.getCheckpointDir() is not None


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the cluster's checkpoint folder and cut its lineage.

    The folder is the session's ``spark.checkpoint.dir``, which must be set to
    storage every executor can reach.
    """
    if not checkpoint_dir_is_set(df):
        raise RuntimeError(
            "a checkpoint folder is required: set spark.checkpoint.dir to shared storage")
    return df.checkpoint(eager=True)


def with_positions(df: DataFrame, order: Sequence[Column | str],
                   name: str = "position") -> DataFrame:
    """Add a 1-based BIGINT position in the given total order."""
    mid = "_cine_mid"
    part = "_cine_part"
    ranked = reliable_checkpoint(
        df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id()))
    ranked = ranked.withColumn(part, F.shiftright(F.col(mid), _PARTITION_SHIFT))
    sizes = ranked.groupBy(part).agg(F.count("*").alias("_cine_n"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, F.coalesce(F.sum("_cine_n").over(before), F.lit(0)).alias("_cine_off"))
    local = F.col(mid) - F.shiftleft(F.col(part), _PARTITION_SHIFT)
    return (ranked.join(F.broadcast(offsets), part)
                  .withColumn(name, (F.col("_cine_off") + local + 1).cast("bigint"))
                  .drop(mid, part, "_cine_off"))


def with_running_sums(df: DataFrame, order: Sequence[Column | str],
                      sums: dict[str, Column | str], totals: bool = False) -> DataFrame:
    """Add inclusive running sums in a global order, one column per entry of ``sums``.

    Same scheme as :func:`with_positions`: each partition sums its own rows in
    order and a per-partition total table supplies the offsets. With
    ``totals`` a ``<name>_total`` column holds each grand total too.
    """
    mid = "_cine_mid"
    part = "_cine_part"
    ranked = reliable_checkpoint(
        df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id()))
    ranked = ranked.withColumn(part, F.shiftright(F.col(mid), _PARTITION_SHIFT))
    values = {name: (F.col(c) if isinstance(c, str) else c) for name, c in sums.items()}
    per_part = ranked.groupBy(part).agg(*[F.sum(v).alias(f"_cine_t_{n}") for n, v in values.items()])
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = per_part.select(part, *[
        F.coalesce(F.sum(f"_cine_t_{n}").over(before), F.lit(0)).alias(f"_cine_o_{n}")
        for n in values], *[
        F.sum(f"_cine_t_{n}").over(everything).alias(f"{n}_total") for n in values if totals])
    inside = Window.partitionBy(part).orderBy(mid).rowsBetween(Window.unboundedPreceding, 0)
    out = ranked.join(F.broadcast(offsets), part)
    for n, v in values.items():
        out = out.withColumn(n, F.col(f"_cine_o_{n}") + F.sum(v).over(inside))
    return out.drop(mid, part, *[f"_cine_o_{n}" for n in values])
