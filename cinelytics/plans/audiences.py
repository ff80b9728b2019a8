"""When and by whom movies are watched: bursts of ratings, and raters that titles share."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.time import SECONDS_PER_DAY
from cinelytics.operators.relational import used_ratings, with_titles
from cinelytics.plans.reports import movie_ranking
from cinelytics.sources.tables import TableSet

# ---------------------------------------------------------------- bursts


def strongest_spans(days: Sequence[int], counts: Sequence[int]) -> list[tuple[int, int, int, float]]:
    """(first, last, count, strength) of the disjoint spans of days with the largest sum of strengths.

    ``days`` ascend and carry ``counts`` above zero; days between them count zero.
    A span's strength compares two rates, the usual one r and twice that: the sum
    of (count * ln 2 - r) over its days, less ln of the number of days there are.
    Going through the days once, the best sum so far is kept for two states, in a
    burst or not; the choices made are then followed back from the end.
    """
    length = days[-1] - days[0] + 1
    rate, entry = sum(counts) / length, math.log(length)
    outside, inside = 0.0, -math.inf
    entered, left = [], []
    for i, (day, count) in enumerate(zip(days, counts)):
        stay = inside - rate * (day - days[i - 1] - 1) if i else -math.inf
        entered.append(outside - entry >= stay)
        inside = max(outside - entry, stay) + count * math.log(2) - rate
        left.append(inside > outside)
        outside = max(outside, inside)
    spans, i = [], len(days) - 1
    while i >= 0:
        if left[i]:
            last = i
            while not entered[i]:
                i -= 1
            total = sum(counts[i : last + 1])
            spans.append((days[i], days[last], total, total * math.log(2) - rate * (days[last] - days[i] + 1) - entry))
        i -= 1
    return spans[::-1]


def bursts_of_ratings(ratings: DataFrame) -> DataFrame:
    """(movie_id, first_day, last_day, raters, strength): periods in which a movie got about twice its usual ratings.

    Ratings are first reduced to the number of users per movie and day, so one
    movie is at most one row for each day of the calendar, however hot it is.
    """
    days = (ratings.where("movie_id is not null and epoch_s is not null")
            .select("movie_id", F.floor(F.col("epoch_s") / SECONDS_PER_DAY).alias("day"), "user_id").distinct()
            .groupBy("movie_id", "day").agg(F.count("*").alias("raters")))

    def spans_of_movies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in b.columns)) for b in batches)
        for movie_id, of_movie in groupby(rows, itemgetter(0)):
            _, day, raters = zip(*of_movie)
            yield from ((movie_id, *span) for span in strongest_spans(day, raters))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["movie_id", "first", "last", "raters", "strength"]
        for spans in batched(spans_of_movies(batches), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*spans)], names=names)

    # Movies follow one another in a task: most are small, and a call for each would take longer than the search.
    found = (days.repartition("movie_id").sortWithinPartitions("movie_id", "day")
             .mapInArrow(find, "movie_id string, first long, last long, raters long, strength double"))
    date = lambda c: F.date_from_unix_date(F.col(c).cast("int"))
    return found.select("movie_id", date("first").alias("first_day"), date("last").alias("last_day"), "raters", "strength")


def rating_bursts(spark: SparkSession, tables: str) -> DataFrame:
    return bursts_of_ratings(TableSet(spark, tables).ratings())


# ---------------------------------------------------------------- shared raters

LEADING_TITLES = 200
# Sketches keep about 2^13 users: the usual error of an intersection is 1.1% of
# the square root of (users of both * users of either).
SKETCH_BITS = 13


def shared_raters(movies: DataFrame, ratings: DataFrame, leading: int = LEADING_TITLES) -> DataFrame:
    """(title, other_title, shared): about how many users rated both, for every two of the leading titles.

    One pass makes a sketch of at most 64 KB for each title; only these meet,
    so the pairs cost the same however many ratings there are.
    """
    titles = movie_ranking(movies, ratings).limit(leading).select("title")
    raters = with_titles(used_ratings(ratings, "user_id"), movies.join(titles, "title", "left_semi"))
    sketches = raters.groupBy("title").agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    # At most ``leading`` sketches, 13 MB by default.
    others = F.broadcast(sketches.toDF("other_title", "other_users"))
    return sketches.join(others, F.col("title") < F.col("other_title")).select(
        "title", "other_title", F.theta_sketch_estimate(F.theta_intersection("users", "other_users")).cast("long").alias("shared"))


def audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    return shared_raters(t.movies(), t.ratings())
