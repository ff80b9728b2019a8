"""Mergeable summaries for very large inputs: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.functions.text import normalize_tag_series

# log2 of the HLL sketch's register count: relative standard error about 1.6%.
# Small groups stay in the sketch's exact list mode.
HLL_LG_K = 12


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Distinct count estimate of ``col`` per group from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def value_quantiles(counts: DataFrame, group: Sequence[str], value: str, count: str,
                    probs: dict[str, float], rank_tolerance: float = 0.0) -> DataFrame:
    """Quantiles per group from a (group, value, count) histogram.

    The q-quantile is the smallest value whose rank (count of values up to
    it) lies within ``rank_tolerance``·n of q·n; when no value's rank is that
    close, it is the exact lower quantile, the smallest value whose rank
    reaches q·n. Cheap whenever values take few distinct levels (star ratings
    take ten): each window partition holds one group's distinct values.
    """
    w = Window.partitionBy(*group).orderBy(value)
    cum = F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(count).over(Window.partitionBy(*group))
    h = counts.select(*group, value, cum.alias("_cum"), total.alias("_n"))
    def pick(q: float) -> Column:
        close = F.abs(F.col("_cum") - q * F.col("_n")) <= rank_tolerance * F.col("_n")
        return F.coalesce(F.min(F.when(close, F.col(value))),
                          F.min(F.when(F.col("_cum") >= q * F.col("_n"), F.col(value))))

    return h.groupBy(*group).agg(*[pick(q).alias(name) for name, q in probs.items()])


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("uses", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        n = 0
        for batch in batches:
            tags = normalize_tag_series(batch["tag"]).dropna()
            n += len(tags)
            for tag, c in tags.value_counts().items():
                counters[tag] = counters.get(tag, 0) + int(c)
            if len(counters) > k:
                # Merge step of the Misra-Gries summary: subtract the (k+1)-th
                # largest count from every counter and drop those at zero.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {t: c - cut for t, c in counters.items() if c > cut}
        out = pd.DataFrame({"tag": list(counters), "uses": list(counters.values()),
                            "rows": [0] * len(counters)})
        total = pd.DataFrame({"tag": [None], "uses": [0], "rows": [n]})
        yield pd.concat([out, total], ignore_index=True).astype({"uses": "int64", "rows": "int64"})
    return summarize


def heavy_tags(tags: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Normalized tags used by more than ``share`` of all tag rows, in one pass.

    Every task keeps a Misra-Gries summary of at most ``k`` counters over its
    rows; summaries are added up per tag. Each estimate undercounts by at most
    n/(k+1), so with k = 1000 a tag above 1% of n shows at least 0.9% and one
    below 0.5% at most 0.5%; the cut at 0.75% separates them. Only the top k
    merged counters and the row total ever meet in one place.
    """
    summaries = tags.select("tag").mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("tag").agg(F.sum("uses").alias("uses"), F.sum("rows").alias("rows"))
    # The top k counters and the total row (null tag, sorted first): at most k + 1 rows.
    first_total = F.when(F.col("tag").isNull(), F.lit(2**62)).otherwise(F.col("uses"))
    bounded = merged.orderBy(first_total.desc(), F.asc("tag")).limit(k + 1)
    n = F.max("rows").over(Window.partitionBy(F.lit(0)))
    cut = share * 0.75
    return (bounded.withColumn("_n", n)
                   .where(F.col("tag").isNotNull() & (F.col("uses") > cut * F.col("_n")))
                   .select("tag", "uses"))
