"""Rating statistics per movie, title, genre, decade and month.

Every plan totals ratings per movie id (and, where needed, per month or user)
before the catalogue join, so hot movies are absorbed by the map-side partial
aggregate and joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions.text import genre_names, release_year
from cinelytics.functions.time import month_of, year_of
from cinelytics.operators.ordering import with_running_sums
from cinelytics.operators.relational import (
    dealt_for_groups,
    explode_genres,
    mean_from_totals,
    merge_totals,
    rating_totals,
    top_n_per_group,
    used_ratings,
    with_titles,
)
from cinelytics.sources.tables import TableSet


def _per_movie(t: TableSet) -> DataFrame:
    return rating_totals(used_ratings(t.ratings()), ["movie_id"])


def movie_ranking_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Count and mean of usable ratings per movie id, most-rated first."""
    t = TableSet(spark, tables)
    return (with_titles(_per_movie(t), t.movies())
            .select("movie_id", "title", "rating_count", mean_from_totals().alias("avg_rating"))
            .orderBy(F.desc("rating_count"), F.asc("movie_id")))


def top_rated_titles(spark: SparkSession, tables: str, min_ratings: int = 50,
                     top: int = 100) -> DataFrame:
    """The best-rated titles among those with at least ``min_ratings`` ratings."""
    t = TableSet(spark, tables)
    per_title = merge_totals(with_titles(_per_movie(t), t.movies()), ["title"])
    ranked = (per_title.where(F.col("rating_count") >= min_ratings)
              .select("title", "rating_count", mean_from_totals().alias("avg_rating"))
              .orderBy(F.desc("avg_rating"), F.desc("rating_count"), F.asc("title"))
              .limit(top))
    # At most ``top`` rows remain, so numbering them in one window is bounded.
    w = Window.orderBy(F.desc("avg_rating"), F.desc("rating_count"), F.asc("title"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "title", "rating_count", "avg_rating")


def genre_token_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings count and mean per single genre name (a rating counts for each genre of its movie)."""
    t = TableSet(spark, tables)
    per_movie = with_titles(_per_movie(t), t.movies(), "genres")
    per_genre = per_movie.select("rating_count", "rating_sum",
                                 F.explode(genre_names("genres")).alias("genre"))
    return per_genre.groupBy("genre").agg(
        F.count("*").alias("movies"), F.sum("rating_count").alias("ratings"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"))


def genre_year_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings (any text, with a time) per genre name and UTC year."""
    t = TableSet(spark, tables)
    per_movie_year = (t.ratings().where(F.col("epoch_s").isNotNull())
                      .groupBy("movie_id", year_of("epoch_s").alias("year"))
                      .agg(F.count("*").alias("n")))
    genres = explode_genres(t.movies(), "movie_id")
    return (per_movie_year.join(genres, "movie_id", "inner")
            .groupBy("genre", "year").agg(F.sum("n").alias("ratings")))


def release_decade_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Movies, usable ratings and mean rating by release decade from the title's year."""
    t = TableSet(spark, tables)
    y = release_year("title")
    movies = t.movies().select("movie_id", (y - F.pmod(y, F.lit(10))).alias("decade"))
    joined = movies.join(_per_movie(t), "movie_id", "left")
    return joined.groupBy("decade").agg(
        F.count("*").alias("movies"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).alias("ratings"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"))


def movie_rating_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """First and last rating time, ratings and distinct raters per movie."""
    t = TableSet(spark, tables)
    used = used_ratings(t.ratings(), "user_id", "epoch_s", need_epoch=True)
    per_movie = used.groupBy("movie_id").agg(
        F.min("epoch_s").alias("first_epoch_s"), F.max("epoch_s").alias("last_epoch_s"),
        F.count("*").alias("ratings"), F.countDistinct("user_id").alias("raters"))
    return per_movie.join(t.movies().select("movie_id"), "movie_id", "inner")


def per_title_counts(t: TableSet) -> DataFrame:
    return merge_totals(with_titles(_per_movie(t), t.movies()), ["title"]).select(
        "title", "rating_count")


def title_rank_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Dense rank of every title by rating count, and the share of titles rated less.

    The ranks come from the histogram of counts (one row per distinct count),
    whose running sums are computed partition by partition.
    """
    t = TableSet(spark, tables)
    titles = per_title_counts(t)
    hist = titles.groupBy("rating_count").agg(F.count("*").alias("k"))
    # Ascending: counts up to this one, and titles up to it; totals give the rest.
    asc = with_running_sums(hist, [F.asc("rating_count")], {"counts": F.lit(1), "titles": "k"},
                            totals=True)
    scale = asc.select(
        "rating_count",
        (F.col("counts_total") - F.col("counts") + 1).cast("bigint").alias("rank"),
        ((F.col("titles") - F.col("k")) / F.col("titles_total")).alias("pct"))
    return titles.join(scale, "rating_count", "inner").select("title", "rating_count", "rank", "pct")


def movie_running_average(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly and cumulative count and mean of each movie's usable ratings."""
    t = TableSet(spark, tables)
    used = used_ratings(t.ratings(), "epoch_s", need_epoch=True)
    monthly = rating_totals(used, ["movie_id", year_of("epoch_s").alias("year"),
                                   month_of("epoch_s").alias("month")])
    monthly = monthly.join(t.movies().select("movie_id"), "movie_id", "inner")
    # One row per movie and month: a movie's window holds at most its months of history.
    w = (Window.partitionBy("movie_id").orderBy("year", "month")
               .rowsBetween(Window.unboundedPreceding, 0))
    cum_n = F.sum("rating_count").over(w)
    cum_s = F.sum("rating_sum").over(w)
    return monthly.select(
        "movie_id", "year", "month", F.col("rating_count").alias("ratings"),
        mean_from_totals().alias("avg_rating"),
        cum_n.alias("cum_ratings"), (cum_s / cum_n).alias("cum_avg_rating"))


def user_genre_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings count and mean of every user in every genre they rated."""
    t = TableSet(spark, tables)
    used = dealt_for_groups(used_ratings(t.ratings(), "user_id"), "user_id", "movie_id")
    per_user_movie = rating_totals(used, ["user_id", "movie_id"])
    genres = explode_genres(t.movies(), "movie_id")
    return (per_user_movie.join(genres, "movie_id", "inner")
            .groupBy("user_id", "genre")
            .agg(F.sum("rating_count").alias("ratings"),
                 (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating")))


def monthly_top_titles(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The ``top`` most-rated titles of every UTC month."""
    t = TableSet(spark, tables)
    used = used_ratings(t.ratings(), "epoch_s", need_epoch=True)
    per_movie_month = used.groupBy("movie_id", year_of("epoch_s").alias("year"),
                                   month_of("epoch_s").alias("month")).agg(F.count("*").alias("n"))
    per_title = (with_titles(per_movie_month, t.movies())
                 .groupBy("year", "month", "title").agg(F.sum("n").alias("ratings")))
    ranked = top_n_per_group(per_title, ["year", "month"],
                             [F.desc("ratings"), F.asc("title")], top)
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"), "title", "ratings")


_USED = r"""
rv AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                                                 '[0-9]+(\.[0-9]+)?')
                          THEN regexp_replace(rating, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS v0
  FROM ratings),
used AS (
  SELECT user_id, movie_id, epoch_s, v0 AS v,
         DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS d
  FROM rv WHERE v0 BETWEEN 0.5 AND 5.0 AND v0 * 2 = floor(v0 * 2)),
gm AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
"""

MOVIE_RANKING_BY_ID_SQL = "WITH " + _USED + """
SELECT m.movie_id, m.title, count(*) AS rating_count, avg(u.v) AS avg_rating
FROM used u JOIN movies m ON u.movie_id = m.movie_id
GROUP BY m.movie_id, m.title ORDER BY rating_count DESC, m.movie_id
"""

TOP_RATED_TITLES_SQL = "WITH " + _USED + """,
t AS (SELECT m.title, count(*) AS rating_count, avg(u.v) AS avg_rating
      FROM used u JOIN movies m ON u.movie_id = m.movie_id GROUP BY m.title HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, title) AS INTEGER) AS rank,
       title, rating_count, avg_rating
FROM t ORDER BY rank LIMIT 100
"""

GENRE_TOKEN_STATS_SQL = "WITH " + _USED + """
SELECT g.genre, count(DISTINCT u.movie_id) AS movies, count(*) AS ratings, avg(u.v) AS avg_rating
FROM used u JOIN gm g ON u.movie_id = g.movie_id WHERE g.genre <> ''
GROUP BY g.genre ORDER BY g.genre
"""

GENRE_YEAR_MATRIX_SQL = """
WITH gm AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT g.genre, CAST(year(DATE '1970-01-01' + CAST(floor(r.epoch_s / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS ratings
FROM ratings r JOIN gm g ON r.movie_id = g.movie_id
WHERE r.epoch_s IS NOT NULL AND g.genre <> ''
GROUP BY 1, 2 ORDER BY 1, 2
"""

RELEASE_DECADE_STATS_SQL = "WITH " + _USED + r""",
md AS (SELECT movie_id,
              TRY_CAST(nullif(regexp_extract(rtrim(title), '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS y
       FROM movies),
dec AS (SELECT movie_id, y - y % 10 AS decade FROM md),
pm AS (SELECT movie_id, count(*) AS n, sum(v) AS s FROM used GROUP BY movie_id)
SELECT CAST(d.decade AS INTEGER) AS decade, count(*) AS movies, coalesce(sum(pm.n), 0) AS ratings,
       sum(pm.s) / sum(pm.n) AS avg_rating
FROM dec d LEFT JOIN pm ON d.movie_id = pm.movie_id
GROUP BY d.decade ORDER BY d.decade NULLS FIRST
"""

MOVIE_RATING_TIMELINE_SQL = "WITH " + _USED + """
SELECT u.movie_id, min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s,
       count(*) AS ratings, count(DISTINCT user_id) AS raters
FROM used u JOIN movies m ON u.movie_id = m.movie_id
WHERE epoch_s IS NOT NULL GROUP BY u.movie_id ORDER BY u.movie_id
"""

TITLE_RANK_NUMBERS_SQL = "WITH " + _USED + """,
t AS (SELECT m.title, count(*) AS rating_count
      FROM used u JOIN movies m ON u.movie_id = m.movie_id GROUP BY m.title)
SELECT title, rating_count, dense_rank() OVER (ORDER BY rating_count DESC) AS rank,
       (SELECT count(*) FROM t t2 WHERE t2.rating_count < t.rating_count) / (SELECT count(*) FROM t) AS pct
FROM t ORDER BY title
"""

MOVIE_RUNNING_AVERAGE_SQL = "WITH " + _USED + """,
mm AS (SELECT u.movie_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
              count(*) AS ratings, sum(v) AS s
       FROM used u JOIN movies m ON u.movie_id = m.movie_id
       WHERE epoch_s IS NOT NULL GROUP BY 1, 2, 3)
SELECT movie_id, year, month, ratings, s / ratings AS avg_rating,
       sum(ratings) OVER w AS cum_ratings, sum(s) OVER w / sum(ratings) OVER w AS cum_avg_rating
FROM mm
WINDOW w AS (PARTITION BY movie_id ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY movie_id, year, month
"""

USER_GENRE_PROFILE_SQL = "WITH " + _USED + """
SELECT u.user_id, g.genre, count(*) AS ratings, avg(u.v) AS avg_rating
FROM used u JOIN gm g ON u.movie_id = g.movie_id WHERE g.genre <> ''
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_TOP_TITLES_SQL = "WITH " + _USED + """,
c AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, m.title, count(*) AS ratings
      FROM used u JOIN movies m ON u.movie_id = m.movie_id WHERE epoch_s IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY ratings DESC, title) AS INTEGER) AS rank
      FROM c)
SELECT year, month, rank, title, ratings FROM r WHERE rank <= 10 ORDER BY year, month, rank
"""
