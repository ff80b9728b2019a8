"""The title ranking through time, as it was known then and as it turned out.

A rating has two times: when it was made and when the service received it. A
ranking printed at the end of a month only holds what had arrived by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions.time import month_of, year_of
from cinelytics.operators.ordering import reliable_checkpoint
from cinelytics.operators.relational import used_ratings, with_titles
from cinelytics.plans.reports import USED_RATINGS_SQL
from cinelytics.sources.tables import TableSet

SIDES = ("known", "settled")


def month_number(epoch_s: Column) -> Column:
    """Months since the year 0, so that calendar months can be counted and compared."""
    return year_of(epoch_s) * 12 + month_of(epoch_s) - 1


def monthly_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title, month, known, known_sum, settled, settled_sum): what each month adds to a title on either side."""
    received = F.unix_seconds("received_at")
    used = used_ratings(ratings, month_number(received).alias("received"),
                        month_number(F.coalesce("epoch_s", received)).alias("made"))
    # Per movie first, so that the catalogue join sees few rows of a hot movie.
    per_movie = used.groupBy("movie_id", "received", "made").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    none, nothing = F.lit(0).cast("long"), F.lit(0.0)
    side = lambda month, *sums: F.struct(F.col(month).alias("month"), *(
        x.alias(c) for x, c in zip(sums, ("known", "known_sum", "settled", "settled_sum"))))
    sides = F.inline(F.array(side("received", F.col("n"), F.col("total"), none, nothing),
                             side("made", none, nothing, F.col("n"), F.col("total"))))
    return (with_titles(per_movie, movies).select("title", "received", sides).groupBy("title", "month").agg(
        F.min("received").alias("first_received"), F.max("received").alias("last_received"),
        *(F.sum(c).alias(c) for side in SIDES for c in (side, f"{side}_sum"))))


def ranking_history(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The ranking at the end of every month, from the first to the last in which a rating arrived.

    ``known`` counts the ratings received by then, ``settled`` those made by
    then whenever they arrived. A title has a row from the first month in which
    it has a rating on either side. Windows hold the months of one title or the
    titles of one month, never ratings.
    """
    totals = reliable_checkpoint(monthly_totals(movies, ratings))
    first, last = totals.agg(F.min("first_received"), F.max("last_received")).first()
    columns = [c for side in SIDES for c in (side, f"{side}_sum")]
    # Ratings made before anything arrived count from the first month on.
    by_month = (totals.withColumn("month", F.greatest("month", F.lit(first).cast("int"))).where(F.col("month") <= F.lit(last))
                .groupBy("title", "month").agg(*(F.sum(c).alias(c) for c in columns)))
    months = Window.partitionBy("title").orderBy("month")
    changes = by_month.select(
        "title", "month", *(F.sum(c).over(months).alias(c) for c in columns),
        F.coalesce(F.lead("month").over(months) - 1, F.lit(last)).alias("until"))
    # A title's totals hold until the month before the next change.
    standing = changes.select("title", F.explode(F.sequence("month", "until")).alias("month"), *columns)
    ranked = standing.select("title", "month", *(x for side in SIDES for x in (
        F.col(side).alias(f"{side}_count"),
        F.when(F.col(side) > 0, F.col(f"{side}_sum") / F.col(side)).alias(f"{side}_avg"),
        F.when(F.col(side) > 0, F.row_number().over(Window.partitionBy("month").orderBy(F.desc(side), "title")))
        .cast("long").alias(f"{side}_rank"))))
    return ranked.select(F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"),
                         "title", *(f"{side}_{c}" for side in SIDES for c in ("count", "avg", "rank")))


def ranking_as_known(spark: SparkSession, tables: str) -> DataFrame:
    """Every month's ranking with the ratings known then, beside the one with those that arrived later."""
    t = TableSet(spark, tables)
    return ranking_history(t.movies(), t.ratings())


RANKING_AS_KNOWN_SQL = "WITH " + USED_RATINGS_SQL + """,
facts AS (
  SELECT m.title, u.v, date_trunc('month', timezone('UTC', u.received_at)) AS got,
         date_trunc('month', coalesce(epoch_ms(u.epoch_s * 1000), timezone('UTC', u.received_at))) AS made
  FROM used u JOIN movies m ON u.movie_id = m.movie_id),
months AS (SELECT unnest(generate_series(min(got), max(got), INTERVAL 1 MONTH)) AS month FROM facts),
counted AS (
  SELECT month, title, count(*) FILTER (got <= month) AS kc, avg(v) FILTER (got <= month) AS ka,
         count(*) FILTER (made <= month) AS sc, avg(v) FILTER (made <= month) AS sa
  FROM months JOIN facts ON got <= month OR made <= month GROUP BY month, title)
SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month, title,
       kc AS known_count, ka AS known_avg,
       CASE WHEN kc > 0 THEN row_number() OVER (PARTITION BY counted.month ORDER BY kc DESC, title) END AS known_rank,
       sc AS settled_count, sa AS settled_avg,
       CASE WHEN sc > 0 THEN row_number() OVER (PARTITION BY counted.month ORDER BY sc DESC, title) END AS settled_rank
FROM counted
"""
