"""Connected components of a graph given as links, for any shape and size of component.

Each round hangs every neighbour of a node onto the smallest node in reach:
first the larger neighbours, then the smaller ones. Chains halve each round,
and in the end each node links to the smallest of its component and to nothing
else. No step gathers a node's links in one place: smallest neighbours come
from partial aggregates, and the join that hands them out reads stored tables,
so that Spark may split a node with very many links over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a link; component is its smallest node.

    Links may repeat, run either way and join a node to itself. Links with a
    null end are left out, and nodes without links do not appear.
    """
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    loops = stored(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    edges, before = loops.where("u != v"), None
    while (state := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")))
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u")
        edges = stored(larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = stored(edges.groupBy("u").agg(F.min("v").alias("m")))
        smaller = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
    nodes = loops.select(F.col("v").alias("node"), F.col("v").alias("component"))
    hung = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(hung).groupBy("node").agg(F.min("component").alias("component"))
