"""The three reports of the service: title ranking, user activity, genre trend.

Each report is a function from DataFrames to a DataFrame, plus a text form
that is exactly what the report writer puts in its output folder. The
functions of (spark, tables) at the bottom run a report over a folder of
tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.text import activity_line, ranking_line, trend_line
from cinelytics.functions.time import report_date_text, wall_time, year_of
from cinelytics.operators.ordering import with_positions
from cinelytics.operators.relational import (
    genre_exists,
    mean_from_totals,
    merge_totals,
    movies_matching_genre,
    parse_user_id,
    rating_totals,
    used_ratings,
    with_titles,
)
from cinelytics.sources.tables import TableSet

log = logging.getLogger(__name__)



def ranking_order() -> list:
    """Ranking order: most ratings first, then title by code point."""
    return [F.desc("rating_count"), F.asc("title")]


def activity_order(ascending: bool = False) -> list:
    """Timeline order: by time (newest first by default), then title, kind, value."""
    time = F.asc("epoch_s") if ascending else F.desc("epoch_s")
    return [time, F.asc("title"), F.asc("kind"), F.asc_nulls_first("value")]


# ---------------------------------------------------------------- ranking


def movie_ranking(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number and mean of usable ratings per title, most-rated first.

    Movies that share a title merge into one row. Ratings are totalled per
    movie id first, so the catalogue join and the title aggregate see one row
    per movie however hot a movie is.
    """
    per_movie = rating_totals(used_ratings(ratings), ["movie_id"])
    per_title = merge_totals(with_titles(per_movie, movies), ["title"])
    return (per_title.select("title", "rating_count", mean_from_totals().alias("avg_rating"))
                     .orderBy(*ranking_order()))


def movie_ranking_lines(ranking: DataFrame) -> DataFrame:
    """(rank, line) for a ranking; line is '(title,(count,avg))'."""
    numbered = with_positions(
        ranking.select("title", "rating_count", "avg_rating"), ranking_order(), "rank")
    return (numbered.select("rank", ranking_line("title", "rating_count", "avg_rating").alias("line"))
                    .orderBy("rank"))


# ---------------------------------------------------------------- activity


def user_activity(movies: DataFrame, ratings: DataFrame, tags: DataFrame,
                  user_id: int | str, ascending: bool = False, tz: str = "UTC") -> DataFrame:
    """One user's ratings and tags with titles, as a single timeline.

    ``value`` is the stored rating or tag text verbatim and ``kind`` says which
    it is. The user filter is pushed into both scans. Newest first unless
    ``ascending``; ties are ordered by title, kind and value.
    """
    uid = parse_user_id(user_id)
    rating_events = ratings.where((F.col("user_id") == uid) & F.col("epoch_s").isNotNull()).select(
        "movie_id", F.col("rating").alias("value"), "epoch_s", F.lit("rating").alias("kind"))
    tag_events = tags.where((F.col("user_id") == uid) & F.col("epoch_s").isNotNull()).select(
        "movie_id", F.col("tag").alias("value"), "epoch_s", F.lit("tag").alias("kind"))
    events = with_titles(rating_events.unionByName(tag_events), movies)
    return events.select(
        "epoch_s", wall_time("epoch_s", tz).alias("event_time"), "title", "value", "kind",
    ).orderBy(*activity_order(ascending))


def user_activity_lines(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """(seq, line) for an activity timeline; line is '(date,(title,value))'."""
    numbered = with_positions(activity, activity_order(), "seq")
    return numbered.select(
        "seq",
        activity_line(report_date_text("epoch_s", tz), "title", "value").alias("line"),
    ).orderBy("seq")


# ---------------------------------------------------------------- trend


def genre_trend(movies: DataFrame, ratings: DataFrame, genre: str, tz: str = "UTC") -> DataFrame:
    """Ratings per calendar year (in ``tz``) of movies whose genres contain ``genre``.

    Matching ignores case and is a literal substring test. Every joined rating
    with a time counts, whatever its rating text. Years without ratings are
    absent.
    """
    per_movie_year = (ratings.where(F.col("epoch_s").isNotNull())
                             .groupBy("movie_id", year_of("epoch_s", tz).alias("year"))
                             .agg(F.count("*").alias("n")))
    matching = movies_matching_genre(movies, genre).select("movie_id")
    joined = per_movie_year.join(matching, "movie_id", "inner")
    return (joined.groupBy("year").agg(F.sum("n").alias("rating_count"))
                  .orderBy("year"))


def genre_trend_lines(trend: DataFrame) -> DataFrame:
    """(year, line) for a trend; line is '(year,count)'."""
    return trend.select("year", trend_line("year", "rating_count").alias("line")).orderBy("year")


def warn_if_no_genre(movies: DataFrame, genre: str) -> bool:
    """Log a warning when no movie matches ``genre``; return whether one does."""
    found = genre_exists(movies, genre)
    if not found:
        log.warning("no movie matches genre %r; the trend report will be empty", genre)
    return found


# ---------------------------------------------------------------- over a table folder


def ranking_report(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    return movie_ranking(t.movies(), t.ratings())


def ranking_report_text(spark: SparkSession, tables: str) -> DataFrame:
    return movie_ranking_lines(ranking_report(spark, tables))


def user_activity_report(spark: SparkSession, tables: str, user_id: int | str = 7,
                         tz: str = "UTC") -> DataFrame:
    t = TableSet(spark, tables)
    return user_activity(t.movies(), t.ratings(), t.tags(), user_id, tz=tz)


def activity_report_text(spark: SparkSession, tables: str, user_id: int | str = 7,
                         tz: str = "America/Los_Angeles") -> DataFrame:
    return user_activity_lines(user_activity_report(spark, tables, user_id, tz), tz)


def genre_trend_report(spark: SparkSession, tables: str, genre: str = "action",
                       tz: str = "UTC") -> DataFrame:
    t = TableSet(spark, tables)
    return genre_trend(t.movies(), t.ratings(), genre, tz)


def trend_report_text(spark: SparkSession, tables: str, genre: str = "Sci-Fi",
                      tz: str = "America/Los_Angeles") -> DataFrame:
    return genre_trend_lines(genre_trend_report(spark, tables, genre, tz))


# ---------------------------------------------------------------- expected results as SQL

# Usable ratings in DuckDB SQL: text without surrounding blanks, a decimal
# number from 0.5 to 5.0 in half steps.
USED_RATINGS_SQL = r"""
rv AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                                                 '[0-9]+(\.[0-9]+)?')
                          THEN regexp_replace(rating, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS v0
  FROM ratings),
used AS (
  SELECT * EXCLUDE (v0), v0 AS v FROM rv
  WHERE v0 BETWEEN 0.5 AND 5.0 AND v0 * 2 = floor(v0 * 2))
"""

RANKING_REPORT_SQL = "WITH " + USED_RATINGS_SQL + """
SELECT m.title, count(*) AS rating_count, avg(u.v) AS avg_rating
FROM used u JOIN movies m ON u.movie_id = m.movie_id
GROUP BY m.title
ORDER BY rating_count DESC, m.title
"""

USER_ACTIVITY_REPORT_SQL = """
WITH ev AS (
  SELECT movie_id, rating AS value, epoch_s, 'rating' AS kind FROM ratings
  WHERE user_id = 7 AND epoch_s IS NOT NULL
  UNION ALL
  SELECT movie_id, tag, epoch_s, 'tag' FROM tags WHERE user_id = 7 AND epoch_s IS NOT NULL)
SELECT ev.epoch_s, make_timestamp(ev.epoch_s * 1000000) AS event_time, m.title, ev.value, ev.kind
FROM ev JOIN movies m ON ev.movie_id = m.movie_id
ORDER BY ev.epoch_s DESC, m.title, ev.kind, ev.value NULLS FIRST
"""

GENRE_TREND_REPORT_SQL = """
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(r.epoch_s / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS rating_count
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.epoch_s IS NOT NULL AND contains(lower(m.genres), 'action')
GROUP BY 1 ORDER BY 1
"""

RANKING_REPORT_TEXT_SQL = "WITH " + USED_RATINGS_SQL + """,
r AS (SELECT m.title, count(*) AS rating_count, avg(u.v) AS avg_rating
      FROM used u JOIN movies m ON u.movie_id = m.movie_id GROUP BY m.title)
SELECT row_number() OVER (ORDER BY rating_count DESC, title) AS rank,
       '(' || title || ',(' || rating_count || ',' || CAST(CAST(avg_rating AS FLOAT) AS VARCHAR) || '))' AS line
FROM r ORDER BY rank
"""

TREND_REPORT_TEXT_SQL = """
WITH t AS (
  SELECT CAST(year(timezone('America/Los_Angeles', to_timestamp(r.epoch_s))) AS INTEGER) AS year,
         count(*) AS n
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.epoch_s IS NOT NULL AND contains(lower(m.genres), 'sci-fi')
  GROUP BY 1)
SELECT year, '(' || year || ',' || n || ')' AS line FROM t ORDER BY year
"""

ACTIVITY_REPORT_TEXT_SQL = """
WITH ev AS (
  SELECT movie_id, rating AS value, epoch_s, 'rating' AS kind FROM ratings
  WHERE user_id = 7 AND epoch_s IS NOT NULL
  UNION ALL
  SELECT movie_id, tag, epoch_s, 'tag' FROM tags WHERE user_id = 7 AND epoch_s IS NOT NULL),
j AS (
  SELECT ev.*, m.title, timezone('America/Los_Angeles', to_timestamp(ev.epoch_s)) AS l,
         make_timestamp(ev.epoch_s * 1000000) AS u
  FROM ev JOIN movies m ON ev.movie_id = m.movie_id)
SELECT row_number() OVER (ORDER BY epoch_s DESC, title, kind, value NULLS FIRST) AS seq,
       '(' || strftime(l, '%a %b %d %H:%M:%S ')
           || CASE WHEN l - u = INTERVAL '-8 hours' THEN 'PST' ELSE 'PDT' END
           || strftime(l, ' %Y') || ',(' || title || ',' || coalesce(value, 'null') || '))' AS line
FROM j ORDER BY seq
"""
