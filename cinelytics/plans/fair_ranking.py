"""Rankings freed of repeats, mistyped ids and lenient or strict raters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.ratings import strip_blanks
from cinelytics.operators.ordering import reliable_checkpoint, with_positions
from cinelytics.operators.relational import known_movies, mean_from_totals, rating_totals, used_ratings
from cinelytics.operators.user_blocks import Block, UserBlocks
from cinelytics.plans.reports import USED_RATINGS_SQL, movie_ranking
from cinelytics.sources.tables import TableSet

# Weight of the penalty that pulls leniency and merit towards zero.
SHRINKAGE = 5.0
# The solver stops once the squared residual has shrunk by this factor.
SOLVED = 1e-22


def resolved_movie_ids(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """(movie_id, known_id, title) for every movie id in ``facts`` that means a catalogue movie.

    An id that is not in the catalogue is tried again without surrounding
    blanks and leading zeros.
    """
    ids = facts.select("movie_id").distinct()
    catalogue = movies.select(F.col("movie_id").alias("known_id"), "title")
    exact = ids.join(catalogue, ids["movie_id"] == catalogue["known_id"])
    mended = (ids.join(movies.select("movie_id"), "movie_id", "left_anti")
                 .withColumn("known_id", F.regexp_replace(strip_blanks("movie_id"), "^0+", "")))
    return exact.unionByName(mended.join(catalogue, "known_id"))


def one_vote_per_user(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number and mean of ratings per title when only a user's latest rating of a movie counts."""
    votes = used_ratings(ratings, "user_id", "epoch_s", "received_at")
    latest = F.max(F.struct("epoch_s", "received_at", "rating")).alias("vote")
    # Repeats under one spelling of the id go before the ids are resolved.
    per_spelling = votes.groupBy("user_id", "movie_id").agg(latest).select("user_id", "movie_id", "vote.*")
    per_movie = (per_spelling.join(resolved_movie_ids(votes, movies), "movie_id")
                 .groupBy("user_id", "known_id", "title").agg(latest))
    totals = rating_totals(per_movie.select("title", "vote.rating"), ["title"])
    return totals.select("title", "rating_count", mean_from_totals().alias("avg_rating"))


def compare_rankings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The title ranking as reported beside one in which each user counts once per movie.

    Every title of the report is also on the corrected side, since the
    latest of its ratings counts there.
    """
    order = [F.desc("rating_count"), F.asc("title")]
    reported = with_positions(movie_ranking(movies, ratings), order, "reported_rank").select(
        "title", F.col("rating_count").alias("reported_count"), F.col("avg_rating").alias("reported_avg"),
        "reported_rank")
    corrected = with_positions(one_vote_per_user(movies, ratings), order, "corrected_rank")
    return corrected.join(reported, "title", "left").select(
        "title", F.coalesce("reported_count", F.lit(0)).alias("reported_count"), "reported_avg", "reported_rank",
        F.col("rating_count").alias("corrected_count"), F.col("avg_rating").alias("corrected_avg"), "corrected_rank")


def ranking_audit(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    return compare_rankings(t.movies(), t.ratings())


def movie_merits(ratings: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """(movie_id, rating_count, avg_rating, score): mean ratings corrected for who rated.

    ``ratings`` has user_id, movie_id and a numeric rating. A rating is taken
    as overall mean + leniency of the user + merit of the movie + noise;
    leniencies and merits are the least-squares values with ``shrinkage``
    times their squares as penalty, and ``score`` is mean + merit.

    Leniencies follow from merits, which leaves one linear system with an
    unknown per movie. Conjugate gradients solve it: each step takes a column of
    the movie table to all ratings, which stay packed by user, sums by user, and
    sums back by movie. Only four sums a step reach the driver.
    """
    movies = reliable_checkpoint(rating_totals(ratings, ["movie_id"]))
    mean, count = movies.agg(F.sum("rating_sum") / F.sum("rating_count"), F.sum("rating_count")).first()
    blocks = UserBlocks(rating_totals(ratings, ["user_id", "movie_id"]), ["rating_count", "rating_sum"], count or 0)

    def spread(block: Block, step: np.ndarray | None = None) -> pa.Table:
        n = block.columns["rating_count"]
        # To begin with, the rating totals as deviations from the overall mean.
        x = block.columns["rating_sum"] - mean * n if step is None else n * step[block.movie]
        users = block.by_user(x) / (block.by_user(n) + shrinkage)
        return pa.table({"movie_id": block.movies, "back": block.by_movie(n * users[block.user])})

    def spread_by_user(values: DataFrame) -> DataFrame:
        """Shrunken mean per user, summed over each movie's ratings: (movie_id, back)."""
        return blocks.visit(values, spread, "movie_id string, back double").groupBy("movie_id").agg(F.sum("back").alias("back"))

    rest = F.col("rating_sum") - F.lit(mean) * F.col("rating_count") - F.col("back")
    weight = F.col("rating_count") + shrinkage
    state = movies.join(spread_by_user(movies.select("movie_id")), "movie_id").select(
        "movie_id", "rating_count", "rating_sum", F.lit(0.0).alias("merit"), rest.alias("rest"),
        (rest / weight).alias("step"))
    state = reliable_checkpoint(state)
    start = None
    while True:
        state = reliable_checkpoint(state.join(spread_by_user(state.select("movie_id", "step")), "movie_id")
                                    .withColumn("pull", weight * F.col("step") - F.col("back")).drop("back"))
        left, along, cross, square = state.agg(
            F.sum(F.col("rest") ** 2 / weight), F.sum(F.col("step") * F.col("pull")),
            F.sum(F.col("rest") * F.col("pull") / weight), F.sum(F.col("pull") ** 2 / weight)).first()
        start = left if start is None else start
        if not left or left <= SOLVED * start:  # also with no ratings at all
            return state.select("movie_id", "rating_count", mean_from_totals().alias("avg_rating"),
                                (F.lit(mean) + F.col("merit")).alias("score"))
        length = left / along
        turn = max(left - 2 * length * cross + length**2 * square, 0.0) / left
        rest = F.col("rest") - length * F.col("pull")
        state = state.select("movie_id", "rating_count", "rating_sum",
                             (F.col("merit") + length * F.col("step")).alias("merit"), rest.alias("rest"),
                             (rest / weight + turn * F.col("step")).alias("step"))


def fair_movie_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every rated movie with its number and mean of ratings and its score for equally lenient users."""
    t = TableSet(spark, tables)
    merits = movie_merits(known_movies(used_ratings(t.ratings(), "user_id"), t.movies()))
    return merits.join(t.movies().select("movie_id", "title"), "movie_id").select(
        "movie_id", "title", "rating_count", "avg_rating", "score")


RANKING_AUDIT_SQL = "WITH " + USED_RATINGS_SQL + r""",
reported AS (
  SELECT m.title, count(*) AS n, avg(u.v) AS a, row_number() OVER (ORDER BY count(*) DESC, m.title) AS k
  FROM used u JOIN movies m ON u.movie_id = m.movie_id GROUP BY m.title),
ids AS (
  SELECT u.*, coalesce(m.movie_id, ltrim(regexp_replace(u.movie_id, '^\s+|\s+$', '', 'g'), '0')) AS known_id
  FROM used u LEFT JOIN movies m ON u.movie_id = m.movie_id),
votes AS (
  SELECT i.v, m.title, row_number() OVER (PARTITION BY i.user_id, m.movie_id
    ORDER BY i.epoch_s DESC NULLS LAST, i.received_at DESC, i.v DESC) AS nth
  FROM ids i JOIN movies m ON i.known_id = m.movie_id),
corrected AS (
  SELECT title, count(*) AS n, avg(v) AS a, row_number() OVER (ORDER BY count(*) DESC, title) AS k
  FROM votes WHERE nth = 1 GROUP BY title)
SELECT c.title, coalesce(r.n, 0) AS reported_count, r.a AS reported_avg, r.k AS reported_rank,
       c.n AS corrected_count, c.a AS corrected_avg, c.k AS corrected_rank
FROM corrected c LEFT JOIN reported r ON c.title = r.title ORDER BY c.title
"""
