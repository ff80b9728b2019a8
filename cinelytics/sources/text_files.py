"""Readers for delimited text files as the service first received them.

``movies`` files separate fields with ';' and know no quoting; ``ratings`` and
``tags`` files separate them with ','. Quotes are ordinary characters unless
``quoted=True`` asks for standard CSV (a field in double quotes may hold the
separator and a doubled quote stands for one quote).

Headers are not skipped unless ``header=True``. Reads fail fast: a value that
does not fit its declared type stops the job instead of being dropped. Because
a scan only converts the columns a query reads, the value columns a report
needs are additionally checked with ``raise_error``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.functions.ratings import DECIMAL_TEXT, strip_blanks

_MOVIES_TEXT = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

_RATINGS_TEXT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating_text", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])

_TAGS_TEXT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: (file_name, line)."""
    return spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def _csv(spark: SparkSession, path: str, schema: T.StructType, sep: str,
         header: bool, quoted: bool) -> DataFrame:
    reader = (spark.read.schema(schema)
              .option("sep", sep)
              .option("header", header)
              .option("mode", "FAILFAST")
              .option("enforceSchema", True))
    if quoted:
        reader = reader.option("quote", '"').option("escape", '"')
    else:
        # No quote character: every '"' is an ordinary character.
        reader = reader.option("quote", "\u0000")
    return reader.csv(path)


def read_movies_text(spark: SparkSession, path: str, sep: str = ";",
                     header: bool = False, quoted: bool = False) -> DataFrame:
    """Catalogue files: movie_id, title, genres, all as text.

    An empty title comes back as '' rather than null.
    """
    df = _csv(spark, path, _MOVIES_TEXT, sep, header, quoted)
    return df.select("movie_id", F.coalesce("title", F.lit("")).alias("title"), "genres")


def read_ratings_text(spark: SparkSession, path: str, sep: str = ",",
                      header: bool = False, quoted: bool = False) -> DataFrame:
    """Rating files: user_id, movie_id, rating_text, epoch_s and the derived rating.

    A missing or non-numeric rating or time fails the query that reads it.
    """
    df = _csv(spark, path, _RATINGS_TEXT, sep, header, quoted)
    text = strip_blanks("rating_text")
    rating = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return df.select(
        "user_id",
        "movie_id",
        F.coalesce("rating_text", F.raise_error(F.lit("rating file: missing rating"))).alias("rating_text"),
        F.coalesce(rating, F.raise_error(F.concat(
            F.lit("rating file: not a number: "), F.col("rating_text")))).alias("rating"),
        F.coalesce("epoch_s", F.raise_error(F.lit("rating file: missing time"))).alias("epoch_s"),
    )


def read_tags_text(spark: SparkSession, path: str, sep: str = ",",
                   header: bool = False, quoted: bool = False) -> DataFrame:
    """Tag files: user_id, movie_id, tag, epoch_s. An empty tag is ''."""
    df = _csv(spark, path, _TAGS_TEXT, sep, header, quoted)
    return df.select(
        "user_id", "movie_id", F.coalesce("tag", F.lit("")).alias("tag"),
        F.coalesce("epoch_s", F.raise_error(F.lit("tag file: missing time"))).alias("epoch_s"),
    )


def first_line(spark: SparkSession, path: str) -> DataFrame:
    """The first line of a single text file, as a one-row DataFrame.

    Spark reads the first split of a file first, so for one file ``limit(1)``
    returns its first line; across many files there is no file order.
    """
    return spark.read.text(path).limit(1).select(F.col("value").alias("line"))


def read_delivered_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Delivered text files as a line table: feed, file_name, line_no (1-based), line.

    Lines end at line feeds; a carriage return before one stays part of the line
    and a final line feed does not start an empty line. A large file is read by
    several tasks: lines are numbered within each part of a file that Spark reads
    at once, and each part's numbers then go on from the parts before it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name", "part").agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        "file_name", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(parts, ["file_name", "part"]).select(
        F.lit(feed).alias("feed"), "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")


DELIVERED_FEEDS = ("movies", "movies_csv", "ratings", "tags")


def read_delivered_folder(spark: SparkSession, root: str, feeds: Sequence[str] = DELIVERED_FEEDS) -> DataFrame:
    """The delivered files of the given feeds, under ``root/<feed>/``, as a line table.

    Columns match the stored line table (line_id, feed, file_name, line_no,
    line); line_id is null because files carry no delivery-wide line number.
    Fails if a feed has no folder.
    """
    parts = [read_delivered_lines(spark, f"{root.rstrip('/')}/{feed}", feed).select(
        F.lit(None).cast("bigint").alias("line_id"), "feed", "file_name", "line_no", "line") for feed in feeds]
    return reduce(DataFrame.unionByName, parts)
