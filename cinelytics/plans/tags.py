"""Reports over free-text tags, after folding spellings into one normalized tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions.ratings import rating_value
from cinelytics.functions.text import normalize_tag
from cinelytics.operators.graph import bipartite_components
from cinelytics.operators.ordering import reliable_checkpoint
from cinelytics.operators.relational import rating_totals, top_n_per_group, used_ratings
from cinelytics.operators.spelling import spelling_links
from cinelytics.plans.reports import USED_RATINGS_SQL
from cinelytics.sources.tables import TableSet


def normalized_tags(tags: DataFrame, *cols: str) -> DataFrame:
    """Tag rows with ``tag`` normalized (NFC, blanks folded, lower case); empty ones dropped."""
    return (tags.select(*cols, normalize_tag("tag").alias("tag"))
                .where(F.col("tag").isNotNull()))


def tag_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Uses, distinct users and distinct movies of every normalized tag."""
    t = TableSet(spark, tables)
    n = normalized_tags(t.tags(), "user_id", "movie_id")
    return n.groupBy("tag").agg(
        F.count("*").alias("uses"), F.countDistinct("user_id").alias("users"),
        F.countDistinct("movie_id").alias("movies"))


def top_tags_per_movie(spark: SparkSession, tables: str, top: int = 3) -> DataFrame:
    """The ``top`` most used normalized tags of every catalogue movie."""
    t = TableSet(spark, tables)
    uses = (normalized_tags(t.tags(), "movie_id").groupBy("movie_id", "tag")
            .agg(F.count("*").alias("uses")))
    uses = uses.join(t.movies().select("movie_id"), "movie_id", "inner")
    ranked = top_n_per_group(uses, ["movie_id"], [F.desc("uses"), F.asc("tag")], top)
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"), "tag", "uses")


def tag_movie_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Per normalized tag: catalogue movies carrying it and the mean of their usable ratings."""
    t = TableSet(spark, tables)
    carried = (normalized_tags(t.tags(), "movie_id").groupBy("tag", "movie_id")
               .agg(F.lit(1).alias("_c")).drop("_c"))
    carried = carried.join(t.movies().select("movie_id"), "movie_id", "inner")
    per_movie = rating_totals(used_ratings(t.ratings()), ["movie_id"])
    joined = carried.join(per_movie, "movie_id", "left")
    return joined.groupBy("tag").agg(
        F.count("*").alias("movies"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).alias("ratings"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"))


def ratings_behind_tags(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """(tag, uses, rating): tag rows with the tagger's latest usable rating of the movie until then.

    Rows that share user, movie, second and tag text come as one row with
    their number. Ratings are first looked up within the day of the tag and
    then, from one closing rating a day, in the days before, so no task needs
    to hold all events of a pair.
    """
    pair = ["user_id", "movie_id"]
    day = F.floor(F.col("epoch_s") / 86400).alias("day")
    used = tags.where(F.col("tag").isNotNull() & F.col("epoch_s").isNotNull())
    used = used.groupBy(*pair, "epoch_s", "tag").agg(F.count("*").alias("uses"))
    stars = ratings.select(*pair, "epoch_s", "received_at", rating_value("rating").alias("rating")).where(
        F.col("rating").isNotNull() & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
        & F.col("epoch_s").isNotNull())
    stars = stars.join(used.select(*pair), pair, "left_semi")
    stars = stars.groupBy(*pair, "epoch_s").agg(F.max(F.struct("received_at", "rating"))["rating"].alias("rating"))
    events = used.unionByName(stars, allowMissingColumns=True).select("*", day)
    closing = events.groupBy(*pair, "day").agg(
        F.max(F.when(F.col("rating").isNotNull(), F.struct("epoch_s", "rating")))["rating"].alias("closing"))
    days_before = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    closing = closing.select(*pair, "day", F.last("closing", ignorenulls=True).over(days_before).alias("earlier"))
    so_far = Window.partitionBy(*pair, "day").orderBy("epoch_s").rangeBetween(Window.unboundedPreceding, 0)
    same_day = events.withColumn("same_day", F.last("rating", ignorenulls=True).over(so_far))
    return same_day.where(F.col("tag").isNotNull()).join(closing, [*pair, "day"], "left").select(
        "tag", "uses", F.coalesce("same_day", "earlier").alias("rating"))


def tag_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Per normalized tag: its uses, those by users who had rated the movie, and the mean of these ratings."""
    t = TableSet(spark, tables)
    rated = F.when(F.col("rating").isNotNull(), F.col("uses"))
    per_text = ratings_behind_tags(t.tags(), t.ratings()).groupBy("tag").agg(
        F.sum("uses").alias("uses"), F.coalesce(F.sum(rated), F.lit(0)).alias("rated_uses"),
        F.sum(F.col("rating") * F.col("uses")).alias("total"))
    return normalized_tags(per_text, "uses", "rated_uses", "total").groupBy("tag").agg(
        F.sum("uses").alias("uses"), F.sum("rated_uses").alias("rated_uses"),
        F.when(F.sum("rated_uses") > 0, F.sum("total") / F.sum("rated_uses")).alias("avg_rating"))


def spelling_groups(uses: DataFrame) -> DataFrame:
    """(tag, uses, group_tag, group_uses): every tag with the most used of its group of misspellings.

    ``uses`` has each normalized tag once, with its number of uses.
    """
    uses = reliable_checkpoint(uses.select("tag", "uses"))
    links = reliable_checkpoint(spelling_links(uses.select(F.col("tag").alias("text"))))
    # A centre is linked to itself too, so that it takes part in its group.
    ends = links.unionByName(links.select(F.col("b").alias("a"), "b"))
    groups = bipartite_components(ends, ends, "a", "b").withColumnRenamed("a", "tag")
    grouped = uses.join(groups, "tag", "left").withColumn("component", F.coalesce("component", "tag"))
    named = grouped.groupBy("component").agg(
        F.min(F.struct(-F.col("uses"), "tag"))["tag"].alias("group_tag"), F.sum("uses").alias("group_uses"))
    return grouped.join(named, "component").select("tag", "uses", "group_tag", "group_uses")


def tag_spelling_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which tags are misspellings of each other, and their usual spelling."""
    tags = normalized_tags(TableSet(spark, tables).tags())
    return spelling_groups(tags.groupBy("tag").agg(F.count("*").alias("uses")))


_NORM = "NULLIF(lower(array_to_string(regexp_split_to_array(trim(nfc_normalize(tag), ' \t\n\r\v\f'), '\\s+'), ' ')), '')"

TAG_FREQUENCY_SQL = f"""
WITH n AS (SELECT user_id, movie_id, {_NORM} AS t FROM tags)
SELECT t AS tag, count(*) AS uses, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM n WHERE t IS NOT NULL GROUP BY t ORDER BY t
"""

TOP_TAGS_PER_MOVIE_SQL = f"""
WITH n AS (SELECT movie_id, {_NORM} AS t FROM tags),
u AS (SELECT n.movie_id, t AS tag, count(*) AS uses FROM n JOIN movies m ON n.movie_id = m.movie_id
      WHERE t IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY uses DESC, tag) AS INTEGER) AS rank FROM u)
SELECT movie_id, rank, tag, uses FROM r WHERE rank <= 3 ORDER BY movie_id, rank
"""

TAG_MOVIE_RATINGS_SQL = "WITH " + USED_RATINGS_SQL + f""",
n AS (SELECT movie_id, {_NORM} AS t FROM tags),
c AS (SELECT DISTINCT n.t, n.movie_id FROM n JOIN movies m ON n.movie_id = m.movie_id WHERE n.t IS NOT NULL),
pm AS (SELECT movie_id, count(*) AS k, sum(v) AS s FROM used GROUP BY movie_id)
SELECT c.t AS tag, count(*) AS movies, coalesce(sum(pm.k), 0) AS ratings, sum(pm.s) / sum(pm.k) AS avg_rating
FROM c LEFT JOIN pm ON c.movie_id = pm.movie_id GROUP BY c.t ORDER BY c.t
"""

TAG_SENTIMENT_SQL = "WITH " + USED_RATINGS_SQL + f""",
n AS (SELECT row_number() OVER () AS id, user_id, movie_id, epoch_s, {_NORM} AS t FROM tags),
b AS (SELECT n.id, n.t, arg_max(u.v, (u.epoch_s, u.received_at, u.v)) AS v
      FROM n LEFT JOIN used u ON u.user_id = n.user_id AND u.movie_id = n.movie_id AND u.epoch_s <= n.epoch_s
      WHERE n.t IS NOT NULL AND n.epoch_s IS NOT NULL GROUP BY n.id, n.t)
SELECT t AS tag, count(*) AS uses, count(v) AS rated_uses, avg(v) AS avg_rating FROM b GROUP BY t ORDER BY t
"""
