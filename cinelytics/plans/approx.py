"""Approximate and sampled answers for inputs too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.time import delay_seconds, utc_date, year_of
from cinelytics.operators.relational import explode_genres, used_ratings
from cinelytics.operators.sketches import approx_distinct, heavy_tags, value_quantiles
from cinelytics.plans.usage import events
from cinelytics.sources.tables import TableSet


def approx_raters_per_movie(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct raters per movie id, from one HLL sketch per movie."""
    r = TableSet(spark, tables).ratings().where(F.col("movie_id").isNotNull())
    return r.groupBy("movie_id").agg(approx_distinct("user_id").alias("raters"))


def approx_daily_distinct_users(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct active users per UTC day over ratings and tags."""
    ev = events(TableSet(spark, tables))
    return ev.groupBy(utc_date("epoch_s").alias("day")).agg(approx_distinct("user_id").alias("users"))


def approx_median_rating_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Quartiles of usable ratings per genre name, from per-genre star histograms."""
    t = TableSet(spark, tables)
    per_movie_value = used_ratings(t.ratings()).groupBy("movie_id", "rating").agg(
        F.count("*").alias("n"))
    per_genre_value = (per_movie_value.join(explode_genres(t.movies(), "movie_id"), "movie_id")
                       .groupBy("genre", "rating").agg(F.sum("n").alias("n")))
    return value_quantiles(per_genre_value, ["genre"], "rating", "n",
                           {"q1": 0.25, "median": 0.5, "q3": 0.75}, rank_tolerance=0.01)


def approx_heavy_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized tags used by more than 1% of tag rows, with estimated counts."""
    return heavy_tags(TableSet(spark, tables).tags())


def sample_ratings(spark: SparkSession, tables: str, fraction: float = 0.01,
                   seed: int = 20240531) -> DataFrame:
    """A reproducible sample of rating rows, each kept with a chance of ``fraction``.

    A row is chosen by a hash of the seed, its file and its place in the file, so
    the sample does not depend on how the input is split into tasks.
    """
    ratings = TableSet(spark, tables).ratings()
    place = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return ratings.where(place < int(fraction * (1 << 40))).select(*ratings.columns)


def approx_delay_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Arrival delay percentiles per UTC year of rating time (rank error 1/accuracy)."""
    r = TableSet(spark, tables).ratings().where(F.col("epoch_s").isNotNull())
    d = r.select(year_of("epoch_s").alias("year"),
                 delay_seconds("received_at", "epoch_s").alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.99, 0.999], accuracy)
    agg = d.groupBy("year").agg(F.count("*").alias("rows"), q.alias("_q"))
    return agg.select("year", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"),
                      F.col("_q")[2].alias("p999"))
