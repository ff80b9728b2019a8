"""Reports about the movie catalogue itself: genre matching, shared titles, defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.text import NO_GENRES, genre_contains, has_year_suffix
from cinelytics.functions.time import year_of
from cinelytics.operators.relational import movies_matching_genre, used_ratings
from cinelytics.sources.tables import TableSet


def menu_matches(movies: DataFrame, menu: DataFrame) -> DataFrame:
    """(genre_no, movie_id) for every menu entry and movie whose genres contain it.

    The menu is a fixed list of a couple of dozen typed names, so it is
    broadcast and tested against each catalogue row in one pass; the catalogue
    itself is never broadcast or repeated.
    """
    small_menu = F.broadcast(menu.select("genre_no", F.col("genre").alias("_typed")))
    return (movies.select("movie_id", "genres")
                  .join(small_menu, genre_contains(F.col("genres"), F.col("_typed")), "inner")
                  .select("genre_no", "movie_id"))


def filter_movies_by_genre(spark: SparkSession, tables: str, genre: str = "fi") -> DataFrame:
    """Catalogue movies whose genre list contains ``genre``, ignoring case."""
    return movies_matching_genre(TableSet(spark, tables).movies(), genre)


def genre_exists_check(spark: SparkSession, tables: str) -> DataFrame:
    """For each menu entry: whether any movie matches it and how many do."""
    t = TableSet(spark, tables)
    menu = t.genre_menu()
    counts = menu_matches(t.movies(), menu).groupBy("genre_no").agg(
        F.count("*").alias("matching_movies"))
    return (menu.join(counts, "genre_no", "left")
                .select("genre_no", "genre",
                        (F.coalesce("matching_movies", F.lit(0)) > 0).alias("found"),
                        F.coalesce("matching_movies", F.lit(0)).cast("bigint").alias("matching_movies")))


def genre_trend_all_menu(spark: SparkSession, tables: str) -> DataFrame:
    """The yearly genre trend (UTC) for every menu entry in one job.

    Ratings are counted per (movie, year) once; each menu entry then sums the
    counts of the movies it matches.
    """
    t = TableSet(spark, tables)
    per_movie_year = (t.ratings().where(F.col("epoch_s").isNotNull())
                      .groupBy("movie_id", year_of("epoch_s").alias("year"))
                      .agg(F.count("*").alias("n")))
    matches = menu_matches(t.movies(), t.genre_menu())
    return (per_movie_year.join(matches, "movie_id", "inner")
                          .groupBy("genre_no", "year")
                          .agg(F.sum("n").alias("rating_count")))


def shared_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Titles (exact text) carried by two or more movie ids, with those ids."""
    movies = TableSet(spark, tables).movies()
    return (movies.groupBy("title")
                  .agg(F.count("*").alias("movies"),
                       F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
                  .where(F.col("movies") >= 2))


def movie_defects(movies: DataFrame) -> DataFrame:
    """(movie_id, title, defect) for shared titles, missing years, untrimmed titles, no genres."""
    shared = movies.groupBy("title").agg(F.count("*").alias("_n")).where(F.col("_n") >= 2)
    shared_rows = movies.join(shared.select("title"), "title", "left_semi").select(
        "movie_id", "title", F.lit("shared_title").alias("defect"))
    flagged = movies.select("movie_id", "title", F.explode(F.array_compact(F.array(
        F.when(~has_year_suffix("title"), F.lit("no_year")),
        F.when(F.col("title").rlike(r"^\s|\s$"), F.lit("untrimmed_title")),
        F.when((F.col("genres") == NO_GENRES) | (F.col("genres") == ""), F.lit("no_genres")),
    ))).alias("defect"))
    return shared_rows.unionByName(flagged)


def validate_movies(spark: SparkSession, tables: str) -> DataFrame:
    return movie_defects(TableSet(spark, tables).movies())


def unrated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue movies without a single usable rating."""
    t = TableSet(spark, tables)
    rated = used_ratings(t.ratings()).select("movie_id").distinct()
    return t.movies().join(rated, "movie_id", "left_anti")


FILTER_MOVIES_BY_GENRE_SQL = """
SELECT movie_id, title, genres FROM movies WHERE contains(lower(genres), 'fi') ORDER BY movie_id
"""

GENRE_EXISTS_CHECK_SQL = """
SELECT g.genre_no, g.genre, count(m.movie_id) > 0 AS found, count(m.movie_id) AS matching_movies
FROM genre_menu g LEFT JOIN movies m ON contains(lower(m.genres), lower(g.genre))
GROUP BY g.genre_no, g.genre ORDER BY g.genre_no
"""

GENRE_TREND_ALL_MENU_SQL = """
SELECT g.genre_no,
       CAST(year(DATE '1970-01-01' + CAST(floor(r.epoch_s / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS rating_count
FROM genre_menu g JOIN movies m ON contains(lower(m.genres), lower(g.genre))
JOIN ratings r ON r.movie_id = m.movie_id
WHERE r.epoch_s IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

SHARED_TITLES_SQL = """
SELECT title, count(*) AS movies, list_sort(list(movie_id)) AS movie_ids
FROM movies GROUP BY title HAVING count(*) >= 2 ORDER BY title
"""

VALIDATE_MOVIES_SQL = r"""
WITH shared AS (SELECT title FROM movies GROUP BY title HAVING count(*) >= 2)
SELECT movie_id, title, 'shared_title' AS defect FROM movies WHERE title IN (SELECT title FROM shared)
UNION ALL
SELECT movie_id, title, 'no_year' FROM movies
WHERE NOT regexp_matches(rtrim(title), ' \([0-9]{4}\)$')
UNION ALL
SELECT movie_id, title, 'untrimmed_title' FROM movies WHERE regexp_matches(title, '^\s|\s$')
UNION ALL
SELECT movie_id, title, 'no_genres' FROM movies WHERE genres = '(no genres listed)' OR genres = ''
ORDER BY movie_id, defect
"""

UNRATED_MOVIES_SQL = r"""
WITH rv AS (
  SELECT movie_id, TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                                                 '[0-9]+(\.[0-9]+)?')
                          THEN regexp_replace(rating, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS v
  FROM ratings)
SELECT * FROM movies m WHERE NOT EXISTS (
  SELECT 1 FROM rv WHERE rv.movie_id = m.movie_id AND v BETWEEN 0.5 AND 5 AND v * 2 = floor(v * 2))
ORDER BY movie_id
"""
