"""Merges of new deliveries into keyed tables: the catalogue and current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.plans.quality import timed_ratings
from cinelytics.sources.delivered import parse_catalog_csv
from cinelytics.sources.tables import TableSet


def latest_catalogue_lines(parsed: DataFrame) -> DataFrame:
    """One row per movie id of a parsed catalogue feed: the line with the largest line_id."""
    best = parsed.groupBy("movie_id").agg(F.max(F.struct("line_id", "title", "genres")).alias("_b"))
    return best.select("movie_id", F.col("_b.title").alias("title"), F.col("_b.genres").alias("genres"))


def merge_catalogue(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Catalogue after applying ``incoming``: new ids inserted, changed rows updated.

    ``action`` is 'insert', 'update' or 'same'; ids only in ``current`` stay as
    'same'. Applying the result's rows again changes nothing.
    """
    cur = current.select("movie_id", F.col("title").alias("_ct"), F.col("genres").alias("_cg"))
    new = incoming.select("movie_id", F.col("title").alias("_nt"), F.col("genres").alias("_ng"),
                          F.lit(True).alias("_in"))
    both = cur.join(new, "movie_id", "full_outer")
    in_cur = F.col("_ct").isNotNull() | F.col("_cg").isNotNull()
    action = (F.when(F.col("_in").isNull(), "same")
               .when(~in_cur, "insert")
               .when((F.col("_ct") != F.col("_nt")) | (F.col("_cg") != F.col("_ng")), "update")
               .otherwise("same"))
    return both.select(
        "movie_id",
        F.when(F.col("_in").isNotNull(), F.col("_nt")).otherwise(F.col("_ct")).alias("title"),
        F.when(F.col("_in").isNotNull(), F.col("_ng")).otherwise(F.col("_cg")).alias("genres"),
        action.alias("action"))


def catalog_upsert(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    incoming = latest_catalogue_lines(parse_catalog_csv(t.raw_lines()).good)
    return merge_catalogue(t.movies(), incoming)


def merge_rating_events(known: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Rating events after adding a batch of raw ratings: a row per user, movie, time and value.

    Only the latest arrival of an event is kept, so any split of the input
    into batches, merged in any order and any number of times, gives the same
    table. ``latest_per_movie`` turns it into current ratings.
    """
    events = timed_ratings(batch)
    if known is not None:
        events = known.unionByName(events)
    return events.groupBy("user_id", "movie_id", "epoch_s", "rating").agg(F.max("received_at").alias("received_at"))
