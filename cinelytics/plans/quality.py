"""Data quality and clean-up: row checks, orphans, deduplication, current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.ratings import rating_value
from cinelytics.functions.text import is_blank_tag
from cinelytics.functions.time import year_of
from cinelytics.sources.tables import TableSet

RATING_KEY = ["user_id", "movie_id", "rating", "epoch_s"]


def _flag_known(facts: DataFrame, movies: DataFrame) -> DataFrame:
    known = movies.select("movie_id", F.lit(True).alias("_known"))
    return facts.join(known, "movie_id", "left")


def check_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with ``reason``: the first failed check, or null if it passes."""
    flagged = _flag_known(ratings, movies)
    reason = (F.when(F.col("movie_id").isNull(), "movie_id_null")
               .when(F.col("_known").isNull(), "unknown_movie")
               .when(F.col("rating").isNull(), "rating_null")
               .when(rating_value("rating").isNull(), "rating_invalid")
               .when(F.col("epoch_s").isNull(), "epoch_null"))
    return flagged.select("user_id", "movie_id", "rating", "epoch_s", "received_at",
                          reason.alias("reason"))


def check_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Every tags row with ``reason``: the first failed check, or null if it passes."""
    flagged = _flag_known(tags, movies)
    reason = (F.when(F.col("movie_id").isNull(), "movie_id_null")
               .when(F.col("_known").isNull(), "unknown_movie")
               .when(is_blank_tag("tag"), "tag_empty")
               .when(F.col("epoch_s").isNull(), "epoch_null"))
    return flagged.select("user_id", "movie_id", "tag", "epoch_s", "received_at",
                          reason.alias("reason"))


def validate_ratings(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    return check_ratings(t.ratings(), t.movies()).where(F.col("reason").isNotNull())


def validate_tags(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    return check_tags(t.tags(), t.movies()).where(F.col("reason").isNotNull())


def orphan_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Rating and tag movie ids (null included) that match no catalogue id.

    Rows are counted per id first, so only one row per distinct id meets the
    catalogue. ``trimmed_match`` tells whether removing blanks and leading
    zeros would have found the movie.
    """
    t = TableSet(spark, tables)
    ids = t.movies().select("movie_id")
    per_id = (t.ratings().groupBy("movie_id").agg(F.count("*").alias("rows"))
              .withColumn("source", F.lit("rating"))
              .unionByName(t.tags().groupBy("movie_id").agg(F.count("*").alias("rows"))
                           .withColumn("source", F.lit("tag"))))
    orphans = per_id.join(ids, "movie_id", "left_anti")
    trimmed = F.regexp_replace(F.regexp_replace("movie_id", r"\s", ""), "^0+", "")
    fixable = ids.select(F.col("movie_id").alias("_fixed"), F.lit(True).alias("_hit"))
    out = orphans.withColumn("_fixed", trimmed).join(fixable, "_fixed", "left")
    return out.select("source", "movie_id", "rows",
                      F.coalesce("_hit", F.lit(False)).alias("trimmed_match"))


def dedupe_deliveries(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id, rating, epoch_s), nulls equal, earliest arrival kept."""
    return ratings.groupBy(*RATING_KEY).agg(F.min("received_at").alias("received_at"))


def dedupe_ratings(spark: SparkSession, tables: str) -> DataFrame:
    return dedupe_deliveries(TableSet(spark, tables).ratings())


def timed_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings of a movie at a known time, with the star value as a number."""
    return ratings.select("user_id", "movie_id", "epoch_s", "received_at", rating_value("rating").alias("rating")).where(
        "rating is not null and movie_id is not null and epoch_s is not null")


def latest_per_movie(timed: DataFrame) -> DataFrame:
    """The current rating per (user_id, movie_id), and how many distinct times it was rated.

    Current means the largest epoch_s, then the later arrival, then the larger
    value: a ``max`` over a struct, which Spark aggregates partially on every
    task, so a user who re-rates one movie a million times costs few rows in
    the shuffle.
    """
    cur = timed.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("epoch_s", "received_at", "rating")).alias("_cur"),
        F.countDistinct("epoch_s", "rating").alias("times_rated"))
    return cur.select("user_id", "movie_id", "_cur.rating", "_cur.epoch_s", "_cur.received_at", "times_rated")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """:func:`latest_per_movie` of raw ratings."""
    return latest_per_movie(timed_ratings(ratings))


def latest_rating_upsert(spark: SparkSession, tables: str) -> DataFrame:
    return current_ratings(TableSet(spark, tables).ratings())


def rating_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Users who rated a movie more than once: first and latest value, and whether it changed."""
    t = TableSet(spark, tables)
    rows = t.ratings().select("user_id", "movie_id", "epoch_s",
                              rating_value("rating").alias("v")).where(
        F.col("v").isNotNull() & F.col("movie_id").isNotNull() & F.col("epoch_s").isNotNull())
    ev = rows.groupBy("user_id", "movie_id", "epoch_s", "v").agg(F.lit(1).alias("_e")).drop("_e")
    per = ev.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("events"),
        F.min(F.struct("epoch_s", (-F.col("v")).alias("nv"))).alias("_first"),
        F.max(F.struct("epoch_s", "v")).alias("_last"))
    per = per.where(F.col("events") >= 2)
    first = -F.col("_first.nv")
    last = F.col("_last.v")
    return per.select("user_id", "movie_id", "events", first.alias("first_rating"),
                      last.alias("latest_rating"), (first != last).alias("changed"))


def clean_ratings_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Usable, timed ratings of catalogue movies with their UTC year, repeats kept."""
    rows = ratings.select("user_id", "movie_id", rating_value("rating").alias("rating"),
                          "epoch_s", "received_at").where(
        F.col("rating").isNotNull() & F.col("epoch_s").isNotNull())
    rows = rows.join(movies.select("movie_id"), "movie_id", "left_semi")
    return rows.select("user_id", "movie_id", "rating", "epoch_s", "received_at",
                       year_of("epoch_s").alias("year"))


def write_ratings_by_year(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    return clean_ratings_by_year(t.ratings(), t.movies())


_VALID = r"""TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
              THEN regexp_replace(rating, '^\s+|\s+$', '', 'g') END AS DOUBLE)"""
_OK = "(v BETWEEN 0.5 AND 5.0 AND v * 2 = floor(v * 2))"

VALIDATE_RATINGS_SQL = f"""
WITH r AS (SELECT *, {_VALID} AS v FROM ratings),
c AS (SELECT r.*, CASE WHEN r.movie_id IS NULL THEN 'movie_id_null'
                   WHEN m.movie_id IS NULL THEN 'unknown_movie'
                   WHEN r.rating IS NULL THEN 'rating_null'
                   WHEN NOT coalesce({_OK}, false) THEN 'rating_invalid'
                   WHEN r.epoch_s IS NULL THEN 'epoch_null' END AS reason
      FROM r LEFT JOIN movies m ON r.movie_id = m.movie_id)
SELECT user_id, movie_id, rating, epoch_s, received_at, reason FROM c WHERE reason IS NOT NULL
ORDER BY ALL
"""

ORPHAN_RATINGS_SQL = r"""
WITH ids AS (SELECT 'rating' AS source, movie_id FROM ratings UNION ALL SELECT 'tag', movie_id FROM tags),
o AS (SELECT source, movie_id, count(*) AS rows FROM ids
      WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY 1, 2)
SELECT source, movie_id, rows,
       coalesce(ltrim(regexp_replace(movie_id, '\s', '', 'g'), '0') IN (SELECT movie_id FROM movies), false)
         AS trimmed_match
FROM o ORDER BY source, movie_id NULLS FIRST
"""

DEDUPE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, epoch_s, min(received_at) AS received_at
FROM ratings GROUP BY ALL ORDER BY ALL
"""

LATEST_RATING_UPSERT_SQL = f"""
WITH r AS (SELECT user_id, movie_id, epoch_s, received_at, {_VALID} AS v FROM ratings),
u AS (SELECT * FROM r WHERE {_OK} AND movie_id IS NOT NULL AND epoch_s IS NOT NULL)
SELECT user_id, movie_id, arg_max(v, (epoch_s, received_at, v)) AS rating, max(epoch_s) AS epoch_s,
       arg_max(received_at, (epoch_s, received_at, v)) AS received_at,
       count(DISTINCT (epoch_s, v)) AS times_rated
FROM u GROUP BY 1, 2 ORDER BY 1, 2
"""

RATING_CHANGES_SQL = f"""
WITH r AS (SELECT user_id, movie_id, epoch_s, {_VALID} AS v FROM ratings),
e AS (SELECT DISTINCT user_id, movie_id, epoch_s, v FROM r
      WHERE {_OK} AND movie_id IS NOT NULL AND epoch_s IS NOT NULL),
g AS (SELECT user_id, movie_id, count(*) AS events, arg_min(v, (epoch_s, -v)) AS first_rating,
             arg_max(v, (epoch_s, v)) AS latest_rating FROM e GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT *, first_rating <> latest_rating AS changed FROM g ORDER BY 1, 2
"""

WRITE_RATINGS_BY_YEAR_SQL = f"""
WITH r AS (SELECT *, {_VALID} AS v FROM ratings)
SELECT r.user_id, r.movie_id, r.v AS rating, r.epoch_s, r.received_at,
       CAST(year(DATE '1970-01-01' + CAST(floor(r.epoch_s / 86400) AS INTEGER)) AS INTEGER) AS year
FROM r WHERE {_OK} AND r.epoch_s IS NOT NULL AND r.movie_id IN (SELECT movie_id FROM movies)
ORDER BY ALL
"""

VALIDATE_TAGS_SQL = r"""
SELECT t.user_id, t.movie_id, t.tag, t.epoch_s, t.received_at,
       CASE WHEN t.movie_id IS NULL THEN 'movie_id_null'
            WHEN m.movie_id IS NULL THEN 'unknown_movie'
            WHEN t.tag IS NULL OR regexp_replace(t.tag, '[\s\p{Z}\x{85}]', '', 'g') = '' THEN 'tag_empty'
            WHEN t.epoch_s IS NULL THEN 'epoch_null' END AS reason
FROM tags t LEFT JOIN movies m ON t.movie_id = m.movie_id
WHERE reason IS NOT NULL
ORDER BY ALL
"""
