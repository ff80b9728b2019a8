"""Loads of whole deliveries into a store of tables, and removal of a user's data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.ratings import rating_value
from cinelytics.operators.relational import parse_user_id
from cinelytics.plans.merges import latest_catalogue_lines, merge_catalogue
from cinelytics.sinks.tables import SnapshotTable
from cinelytics.sources.delivered import (
    ParsedFeed,
    parse_catalog_csv,
    parse_catalog_semicolon,
    parse_rating_lines,
    parse_tag_lines,
)
from cinelytics.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, TAGS_SCHEMA, TableSet

CATALOGUE_FEEDS = ("movies", "movies_csv")
PARSERS = {"movies": parse_catalog_semicolon, "movies_csv": parse_catalog_csv,
           "ratings": parse_rating_lines, "tags": parse_tag_lines}
# Characters that may surround the first field of a line; \s covers all Unicode white space under (?U).
_AROUND = r'[\uFEFF\s"]*'


# ---------------------------------------------------------------- loading


def _first_lines(lines: DataFrame, table: DataFrame, content: list[str]) -> DataFrame:
    """Lines with content that neither ``table`` nor a line before them has."""
    stored = table.select(*content, F.lit(None).cast("bigint").alias("line_id"), F.lit(1).alias("stored"))
    held = lines.select(*content, "line_id", F.lit(0).alias("stored")).unionByName(stored)
    return (held.groupBy(*content).agg(F.min("line_id").alias("line_id"), F.max("stored").alias("stored"))
                .where(F.col("stored") == 0).drop("stored"))


def _new_lines(parsed: dict[str, ParsedFeed], movies: DataFrame, ratings: DataFrame,
               tags: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The lines of a delivery that hold new content, for the catalogue, the ratings and the tags."""
    catalogue = parsed["movies"].good.unionByName(parsed["movies_csv"].good)
    stars = ratings.select("user_id", "movie_id", "epoch_s", rating_value("rating").alias("rating"))
    return (_first_lines(catalogue, movies, ["movie_id", "title", "genres"]),
            _first_lines(parsed["ratings"].good, stars, ["user_id", "movie_id", "epoch_s", "rating"]),
            _first_lines(parsed["tags"].good, tags, ["user_id", "movie_id", "epoch_s", "tag"]))


def delivery_account(raw: DataFrame, movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per delivered file: its lines, and how many are new, known already or not usable.

    A usable line is known if the tables or a line before it hold the same
    content; both catalogue feeds go to the same table. Headers and lines of
    feeds without a table count as rejected.
    """
    parsed = {feed: parse(raw) for feed, parse in PARSERS.items()}
    new_ids = reduce(DataFrame.unionByName, [d.select("line_id") for d in _new_lines(parsed, movies, ratings, tags)])
    unread = ((F.col("feed").isin(*CATALOGUE_FEEDS) & (F.col("line_no") == 1))
              | ~F.col("feed").isin(*PARSERS))
    file = ["feed", "file_name"]
    counts = [raw.groupBy(*file).agg(F.count("*").alias("lines"), F.count_if(unread).alias("rejected"))]
    counts += [p.rejected.groupBy(F.lit(feed).alias("feed"), "file_name").agg(F.count("*").alias("rejected"))
               for feed, p in parsed.items()]
    counts.append(raw.select(*file, "line_id").join(new_ids, "line_id").groupBy(*file).agg(F.count("*").alias("loaded")))
    per_file = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy(*file).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "loaded", "rejected")])
    return per_file.select(*file, "lines", "loaded", (F.col("lines") - F.col("loaded") - F.col("rejected")).alias("known"),
                           "rejected")


def load_delivery(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """Load delivered lines into the tables under ``store``; returns the account of the load.

    ``raw`` has a line_id that is unique and rises with the order of delivery.
    The store holds ``movies``, ``ratings``, ``tags`` and ``quarantine`` as
    snapshot tables. Movies are inserted or updated, the largest line_id
    winning; ratings and tags are appended; lines that do not parse go to the
    quarantine with file, line number and reason. What a table already holds
    is never written again, so a load can be repeated, also after it stopped
    halfway. The account describes the store as this call found it.
    """
    tables = {name: SnapshotTable(spark, f"{store.rstrip('/')}/{name}")
              for name in ("movies", "ratings", "tags", "quarantine")}

    def held(name: str, schema) -> DataFrame:
        rows = tables[name].latest() if name == "movies" else tables[name].read_all()
        return spark.createDataFrame([], schema) if rows is None else rows

    def append(name: str, rows: DataFrame) -> None:
        if not rows.isEmpty() and not tables[name].write(rows, found[name] + 1):
            raise RuntimeError(f"another load wrote {name} in the meantime; run this one again")

    found = {name: max(table.versions(), default=0) for name, table in tables.items()}
    movies, ratings, tags = held("movies", MOVIES_SCHEMA), held("ratings", RATINGS_SCHEMA), held("tags", TAGS_SCHEMA)
    parsed = {feed: parse(raw) for feed, parse in PARSERS.items()}
    _, new_ratings, new_tags = _new_lines(parsed, movies, ratings, tags)

    incoming = latest_catalogue_lines(parsed["movies"].good.unionByName(parsed["movies_csv"].good))
    merged = merge_catalogue(movies, incoming)
    if not merged.where(F.col("action") != "same").isEmpty():
        append("movies", merged.drop("action"))
    now = F.current_timestamp().alias("received_at")
    texts = parsed["ratings"].good.select("line_id", "rating_text")
    append("ratings", new_ratings.join(texts, "line_id").select(
        "user_id", "movie_id", F.col("rating_text").alias("rating"), "epoch_s", now))
    append("tags", new_tags.select("user_id", "movie_id", "tag", "epoch_s", now))

    rejected = reduce(DataFrame.unionByName, [p.rejected.withColumn("feed", F.lit(f)) for f, p in parsed.items()])
    quarantined = tables["quarantine"].read_all()
    if quarantined is not None:
        place = ["feed", "file_name", "line_no", "line"]
        rejected = rejected.join(quarantined.select(*place), place, "left_anti")
    append("quarantine", rejected)
    return delivery_account(raw, movies, ratings, tags)


# ---------------------------------------------------------------- erasing a user


def line_is_of_user(user_id: int | str) -> Column:
    """Whether a rating or tag line starts with the user's number, however malformed the rest is."""
    uid = parse_user_id(user_id)
    if uid < 0:  # digits alone never make a negative number
        return F.lit(False)
    starts = F.col("line").rlike(rf"(?U)^{_AROUND}0*{uid}{_AROUND}(,|\z)")
    return F.col("feed").isin("ratings", "tags") & F.coalesce(starts, F.lit(False))


def _row_is_of_user(user_id: int | str) -> Column:
    return F.col("user_id").eqNullSafe(F.lit(parse_user_id(user_id)))


def erase_user_data(spark: SparkSession, tables: str, user_id: int | str = 7) -> DataFrame:
    """Per table and delivered file: its rows, how many are the user's, and how many stay."""
    t = TableSet(spark, tables)
    places = [t.table(name).groupBy(F.lit("table").alias("kind"), F.lit(name).alias("name")).agg(
        F.count("*").alias("rows_before"), F.count_if(_row_is_of_user(user_id)).alias("rows_erased"))
        for name in ("ratings", "tags")]
    places.append(t.raw_lines().groupBy(F.lit("file").alias("kind"), F.col("file_name").alias("name")).agg(
        F.count("*").alias("rows_before"), F.count_if(line_is_of_user(user_id)).alias("rows_erased")))
    return reduce(DataFrame.unionByName, places).withColumn("rows_left", F.col("rows_before") - F.col("rows_erased"))


def write_without_user(spark: SparkSession, tables: str, output: str, user_id: int | str) -> None:
    """Write ratings, tags and delivered lines without the user's to a new table folder.

    All other rows stay as they are; the lines of a file stay in order.
    """
    t, new = TableSet(spark, tables), TableSet(spark, output)
    for name in ("ratings", "tags"):
        t.table(name).where(~_row_is_of_user(user_id)).write.mode("errorifexists").parquet(new.path(name))
    (t.raw_lines().where(~line_is_of_user(user_id)).repartitionByRange("file_name", "line_no")
     .sortWithinPartitions("file_name", "line_no").write.mode("errorifexists").parquet(new.path("raw_lines")))
