"""Filters, joins, unions, aggregates and sorts that the reports are built from.

Design rules that hold for every operator here:

* Facts (ratings, tags) are aggregated by movie id *before* they meet the
  catalogue whenever the report allows it. The partial (map-side) aggregate
  absorbs hot movies and the join then sees one row per movie, not one per
  rating.
* The catalogue join is a plain equi-join on ``movie_id`` text. Catalyst
  broadcasts the catalogue only when its estimated size is under
  ``spark.sql.autoBroadcastJoinThreshold`` and AQE re-plans from runtime sizes;
  beyond that it stays a sort-merge join whose skewed partitions AQE splits.
  No broadcast is forced, because the catalogue grows with the service.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.ratings import rating_value
from cinelytics.functions.text import genre_contains, genre_names


def parse_user_id(user_id: int | str) -> int:
    """A user argument given as number or text, as an integer.

    Raises ``ValueError`` for anything that is not an integer.
    """
    if isinstance(user_id, bool):
        raise ValueError(f"user id must be an integer, got {user_id!r}")
    if isinstance(user_id, int):
        return user_id
    text = str(user_id).strip()
    if not text or not (text.isdigit() or (text[0] in "+-" and text[1:].isdigit())):
        raise ValueError(f"user id must be an integer, got {user_id!r}")
    return int(text)


# ---------------------------------------------------------------- projections


def used_ratings(ratings: DataFrame, *extra: str, need_epoch: bool = False) -> DataFrame:
    """Rows with a usable rating: movie_id, rating (DOUBLE) and any extra columns."""
    df = ratings.select("movie_id", rating_value("rating").alias("rating"), *extra)
    cond = F.col("rating").isNotNull()
    if need_epoch:
        cond = cond & F.col("epoch_s").isNotNull()
    return df.where(cond)


def movies_matching_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Catalogue rows whose genre list contains the typed text, ignoring case."""
    return movies.where(genre_contains("genres", genre))


def genre_exists(movies: DataFrame, genre: str) -> bool:
    """Whether any movie matches; stops scanning at the first match."""
    return not movies_matching_genre(movies, genre).select("movie_id").isEmpty()


def explode_genres(movies: DataFrame, *cols: str) -> DataFrame:
    """One row per movie and distinct genre name of its list."""
    return movies.select(*cols, F.explode(genre_names("genres")).alias("genre"))


# ---------------------------------------------------------------- joins


def with_titles(facts: DataFrame, movies: DataFrame, *movie_cols: str) -> DataFrame:
    """Inner equi-join on the movie id text, adding catalogue columns.

    Null and unknown ids drop out; ``'01'`` and ``' 1'`` do not join ``'1'``.
    Every fact row is kept as often as it occurs.
    """
    cols = movie_cols or ("title",)
    return facts.join(movies.select("movie_id", *cols), "movie_id", "inner")


def known_movies(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Facts whose movie id is in the catalogue (semi-join; catalogue ids are unique)."""
    return facts.join(movies.select("movie_id"), "movie_id", "left_semi")


# ---------------------------------------------------------------- aggregates

TASKS_PER_PART = 16


def rating_totals(used: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Count and sum of ratings per key; partial then final aggregation."""
    return used.groupBy(*keys).agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum"))


def mean_from_totals(count: str = "rating_count", total: str = "rating_sum") -> Column:
    """Mean from a count and a sum, null when the count is zero or null."""
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def dealt_for_groups(rows: DataFrame, *keys: str) -> DataFrame:
    """The same rows with equal ``keys`` in one task, and many tasks for each part of the input.

    For groupings by keys that hardly repeat: what a task must remember then
    stays small, however large the parts are in which the input is read.
    """
    return rows.repartition(TASKS_PER_PART * rows.rdd.getNumPartitions(), *keys)


def merge_totals(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Re-aggregate (rating_count, rating_sum) rows to coarser keys."""
    return df.groupBy(*keys).agg(
        F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum"))


# ---------------------------------------------------------------- top-n


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in the given order, numbered from 1.

    ``row_number() <= n`` over a window is planned as a window group limit:
    each task keeps only its local top ``n`` per group before the shuffle, so
    a large group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))
