"""Reports and jobs over the delivered text files, held line by line in ``raw_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.time import wall_time, year_of
from cinelytics.functions.text import genre_contains
from cinelytics.operators.relational import mean_from_totals, parse_user_id
from cinelytics.plans.reports import activity_order, movie_ranking, ranking_order
from cinelytics.sources.delivered import (
    KNOWN_HEADERS,
    clean_line,
    computed_once,
    parse_catalog_csv,
    parse_catalog_semicolon,
    parse_rating_lines,
    parse_tag_lines,
    unquote_field,
)
from cinelytics.sources.tables import TableSet

_INTEGER = r"^-?[0-9]{1,18}$"


def ingest_rating_files(spark: SparkSession, tables: str) -> DataFrame:
    return parse_rating_lines(TableSet(spark, tables).raw_lines()).good


def ingest_tag_files(spark: SparkSession, tables: str) -> DataFrame:
    return parse_tag_lines(TableSet(spark, tables).raw_lines()).good


def ingest_catalog_semicolon(spark: SparkSession, tables: str) -> DataFrame:
    return parse_catalog_semicolon(TableSet(spark, tables).raw_lines()).good


def ingest_catalog_csv(spark: SparkSession, tables: str) -> DataFrame:
    return parse_catalog_csv(TableSet(spark, tables).raw_lines()).good


def catalogue_differences(semicolon: DataFrame, csv: DataFrame) -> DataFrame:
    """Movie ids whose (title, genres) differ between two parsed catalogues, or that one lacks."""
    a = semicolon.select("movie_id", F.col("title").alias("title_semicolon"),
                         F.col("genres").alias("genres_semicolon"), F.lit(True).alias("_a"))
    b = csv.select("movie_id", F.col("title").alias("title_csv"),
                   F.col("genres").alias("genres_csv"), F.lit(True).alias("_b"))
    both = a.join(b, "movie_id", "full_outer")
    same = (F.col("_a").isNotNull() & F.col("_b").isNotNull()
            & (F.col("title_semicolon") == F.col("title_csv"))
            & (F.col("genres_semicolon") == F.col("genres_csv")))
    return both.where(~same).select("movie_id", "title_semicolon", "genres_semicolon",
                                    "title_csv", "genres_csv")


def compare_catalog_feeds(spark: SparkSession, tables: str) -> DataFrame:
    raw = TableSet(spark, tables).raw_lines()
    return catalogue_differences(parse_catalog_semicolon(raw).good, parse_catalog_csv(raw).good)


def first_line_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """The first line of every delivered file and whether it is a known header.

    Files are listed by a hash aggregate and their first lines picked by a
    filter, so no step sorts all lines.
    """
    raw = TableSet(spark, tables).raw_lines()
    listed = raw.groupBy("file_name", "feed").agg(F.count("*").alias("_n"))
    firsts = raw.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("first_line"))
    return listed.join(firsts, "file_name", "left").select(
        "file_name", "feed", "first_line",
        F.coalesce(clean_line("first_line").isin(*KNOWN_HEADERS), F.lit(False)).alias("has_header"))


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def file_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Line count, blank lines, CR-terminated lines, byte-order mark and longest line per file."""
    raw = TableSet(spark, tables).raw_lines()
    return raw.groupBy("file_name", "feed").agg(
        F.count("*").alias("lines"),
        _count_if(F.col("line").rlike("^[ \t]*\r?$")).alias("blank_lines"),
        _count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").startswith("\ufeff"))),
                   F.lit(False)).alias("has_bom"),
        F.max(F.length("line")).cast("int").alias("max_line_chars"))


# ---------------------------------------------------------------- whole jobs from files


def ranking_from_raw(raw: DataFrame) -> DataFrame:
    """The title ranking over the ';' catalogue feed and the rating feed."""
    movies = parse_catalog_semicolon(raw).good
    per_movie = (parse_rating_lines(raw).good.groupBy("movie_id")
                 .agg(F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")))
    joined = per_movie.join(movies.select("movie_id", "title"), "movie_id")
    per_title = joined.groupBy("title").agg(F.sum("rating_count").alias("rating_count"),
                                            F.sum("rating_sum").alias("rating_sum"))
    return per_title.select("title", "rating_count", mean_from_totals().alias("avg_rating")).orderBy(
        *ranking_order())


def ranking_from_files(spark: SparkSession, tables: str) -> DataFrame:
    return ranking_from_raw(TableSet(spark, tables).raw_lines())


def activity_from_raw(raw: DataFrame, user_id: int | str = 7, tz: str = "UTC") -> DataFrame:
    """One user's timeline over the ';' catalogue, rating and tag feeds."""
    uid = parse_user_id(user_id)
    movies = parse_catalog_semicolon(raw).good.select("movie_id", "title")
    r = parse_rating_lines(raw).good.where(F.col("user_id") == uid).select(
        "movie_id", F.col("rating_text").alias("value"), "epoch_s", F.lit("rating").alias("kind"))
    g = parse_tag_lines(raw).good.where(F.col("user_id") == uid).select(
        "movie_id", F.col("tag").alias("value"), "epoch_s", F.lit("tag").alias("kind"))
    ev = r.unionByName(g).join(movies, "movie_id")
    return ev.select("epoch_s", wall_time("epoch_s", tz).alias("event_time"), "title", "value",
                     "kind").orderBy(*activity_order())


def activity_from_files(spark: SparkSession, tables: str, user_id: int | str = 7,
                        tz: str = "UTC") -> DataFrame:
    return activity_from_raw(TableSet(spark, tables).raw_lines(), user_id, tz)


def trend_rating_lines(raw: DataFrame) -> DataFrame:
    """Rating lines that count for the trend: four fields, a movie id and an epoch in seconds.

    The rating text itself is not checked.
    """
    lines = raw.where(F.col("feed") == "ratings")
    staged = computed_once(lines, [], {"_parts": F.split(clean_line("line"), ",", -1)})
    parts = F.col("_parts")
    staged = computed_once(staged, [], {"_n": F.size(parts), "movie_id": unquote_field(F.get(parts, 1)),
                                        "_epoch": unquote_field(F.get(parts, 3))})
    ok = ((F.col("_n") == 4) & (F.col("movie_id") != "") & F.col("_epoch").rlike(_INTEGER))
    return (staged.where(ok)
                  .select("movie_id", F.col("_epoch").try_cast("bigint").alias("epoch_s"))
                  .where(F.col("epoch_s") < 10**11))


def trend_from_raw(raw: DataFrame, genre: str = "action", tz: str = "UTC") -> DataFrame:
    movies = parse_catalog_semicolon(raw).good
    matching = movies.where(genre_contains("genres", genre)).select("movie_id")
    per_movie_year = (trend_rating_lines(raw)
                      .groupBy("movie_id", year_of("epoch_s", tz).alias("year"))
                      .agg(F.count("*").alias("n")))
    return (per_movie_year.join(matching, "movie_id")
            .groupBy("year").agg(F.sum("n").alias("rating_count")).orderBy("year"))


def trend_from_files(spark: SparkSession, tables: str, genre: str = "action",
                     tz: str = "UTC") -> DataFrame:
    return trend_from_raw(TableSet(spark, tables).raw_lines(), genre, tz)


def ranking_report_comma(spark: SparkSession, tables: str) -> DataFrame:
    """The title ranking over the quoted ',' catalogue feed and the ratings table."""
    t = TableSet(spark, tables)
    movies = parse_catalog_csv(t.raw_lines()).good.select("movie_id", "title", "genres")
    return movie_ranking(movies, t.ratings())


FIRST_LINE_PER_FILE_SQL = """
SELECT file_name, min(feed) AS feed, max(CASE WHEN line_no = 1 THEN line END) AS first_line,
       coalesce(regexp_replace(regexp_replace(max(CASE WHEN line_no = 1 THEN line END), '^\ufeff', ''), '\r$', '')
         IN ('movie;title;genres', 'movie,title,genres', 'user,movie,rating,ts', 'user,movie,tag,ts'), false)
         AS has_header
FROM raw_lines GROUP BY file_name ORDER BY file_name
"""

FILE_PROFILE_SQL = """
SELECT file_name, min(feed) AS feed, count(*) AS lines,
       count(CASE WHEN regexp_full_match(line, '[ \t]*\r?') THEN 1 END) AS blank_lines,
       count(CASE WHEN suffix(line, chr(13)) THEN 1 END) AS crlf_lines,
       coalesce(bool_or(line_no = 1 AND prefix(line, chr(65279))), false) AS has_bom,
       CAST(max(length(line)) AS INTEGER) AS max_line_chars
FROM raw_lines GROUP BY file_name ORDER BY file_name
"""
