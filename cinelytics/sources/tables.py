"""Typed readers for the service's Parquet tables.

Each table has one explicit schema, so a scan never infers types and column
pruning plus predicate pushdown reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

RAW_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

GENRE_MENU_SCHEMA = T.StructType([
    T.StructField("genre_no", T.IntegerType()),
    T.StructField("genre", T.StringType()),
])

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "tags": TAGS_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
    "genre_menu": GENRE_MENU_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table stored as Parquet at ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class TableSet:
    """The tables of one deployment, stored as ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def movies(self) -> DataFrame:
        return self.table("movies")

    def ratings(self) -> DataFrame:
        return self.table("ratings")

    def tags(self) -> DataFrame:
        return self.table("tags")

    def raw_lines(self) -> DataFrame:
        return self.table("raw_lines")

    def genre_menu(self) -> DataFrame:
        return self.table("genre_menu")
