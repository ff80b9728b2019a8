"""How users rate and tag over time: summaries, activity per day, sessions, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions.ratings import rating_value
from cinelytics.functions.time import delay_seconds, month_of, utc_date, wall_time, year_of
from cinelytics.operators.graph import bipartite_components
from cinelytics.operators.relational import dealt_for_groups
from cinelytics.operators.sessions import sessionize
from cinelytics.sources.tables import TableSet


def events(t: TableSet, need_epoch: bool = True) -> DataFrame:
    """Ratings and tags as one event table: user_id, movie_id, epoch_s, kind."""
    r = t.ratings().select("user_id", "movie_id", "epoch_s", F.lit("rating").alias("kind"))
    g = t.tags().select("user_id", "movie_id", "epoch_s", F.lit("tag").alias("kind"))
    ev = r.unionByName(g)
    return ev.where(F.col("epoch_s").isNotNull()) if need_epoch else ev


def user_rating_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per user: rating rows, usable ratings and their mean, tag rows, first and last activity."""
    t = TableSet(spark, tables)
    v = rating_value("rating")
    r = t.ratings().groupBy("user_id").agg(
        F.count("*").alias("ratings"), F.count(v).alias("valid_ratings"),
        F.avg(v).alias("avg_rating"), F.min("epoch_s").alias("r_first"),
        F.max("epoch_s").alias("r_last"))
    g = t.tags().groupBy("user_id").agg(
        F.count("*").alias("tags"), F.min("epoch_s").alias("t_first"),
        F.max("epoch_s").alias("t_last"))
    both = r.join(g, "user_id", "full_outer")
    return both.select(
        "user_id",
        F.coalesce("ratings", F.lit(0)).alias("ratings"),
        F.coalesce("valid_ratings", F.lit(0)).alias("valid_ratings"),
        "avg_rating",
        F.coalesce("tags", F.lit(0)).alias("tags"),
        F.least("r_first", "t_first").alias("first_epoch_s"),
        F.greatest("r_last", "t_last").alias("last_epoch_s"))


def rating_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Usable ratings per UTC year and star value, with the value's share of the year."""
    t = TableSet(spark, tables)
    used = t.ratings().select("epoch_s", rating_value("rating").alias("rating")).where(
        F.col("rating").isNotNull() & F.col("epoch_s").isNotNull())
    hist = used.groupBy(year_of("epoch_s").alias("year"), "rating").agg(F.count("*").alias("ratings"))
    # At most ten star values per year meet in a window partition.
    year_total = F.sum("ratings").over(Window.partitionBy("year"))
    return hist.withColumn("share", F.col("ratings") / year_total)


def ratings_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Usable ratings per UTC month: count, distinct users and mean."""
    t = TableSet(spark, tables)
    used = t.ratings().select("user_id", "epoch_s", rating_value("rating").alias("rating")).where(
        F.col("rating").isNotNull() & F.col("epoch_s").isNotNull())
    return used.groupBy(year_of("epoch_s").alias("year"), month_of("epoch_s").alias("month")).agg(
        F.count("*").alias("ratings"), F.countDistinct("user_id").alias("users"),
        F.avg("rating").alias("avg_rating"))


def daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active users per UTC day, and how many of them rated and tagged."""
    t = TableSet(spark, tables)
    per_user_day = events(t).groupBy(utc_date("epoch_s").alias("day"), "user_id").agg(
        F.max(F.when(F.col("kind") == "rating", 1).otherwise(0)).alias("rated"),
        F.max(F.when(F.col("kind") == "tag", 1).otherwise(0)).alias("tagged"))
    return per_user_day.groupBy("day").agg(
        F.count("*").alias("users"), F.sum("rated").cast("bigint").alias("raters"),
        F.sum("tagged").cast("bigint").alias("taggers"))


def user_sessions(spark: SparkSession, tables: str, gap_s: int = 1800) -> DataFrame:
    """Each user's ratings and tags split into sessions at silences over ``gap_s`` seconds."""
    t = TableSet(spark, tables)
    s = sessionize(events(t).select("user_id", "epoch_s", "kind"), gap_s)
    return s.select("user_id", "session_start", "session_end",
                    F.col("_n_rating").cast("bigint").alias("ratings"),
                    F.col("_n_tag").cast("bigint").alias("tags"))


def user_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Raters by cohort (UTC month of first rating) still rating ``months_after`` later.

    Ratings are first reduced to one row per (user, active month), so the
    per-user window holds at most the months of the history, and the
    per-cohort window at most one row per later month.
    """
    t = TableSet(spark, tables)
    r = t.ratings().where(F.col("epoch_s").isNotNull()).select(
        "user_id", (year_of("epoch_s") * 12 + month_of("epoch_s") - 1).alias("ym"))
    active = r.groupBy("user_id", "ym").agg(F.count("*").alias("_n"))
    with_cohort = active.withColumn("cohort", F.min("ym").over(Window.partitionBy("user_id")))
    per = with_cohort.groupBy("cohort", (F.col("ym") - F.col("cohort")).alias("months_after")).agg(
        F.count("*").alias("users"))
    # Every user is active in their cohort month, so months_after = 0 counts the cohort.
    size = F.max(F.when(F.col("months_after") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return per.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.pmod(F.col("cohort"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("months_after").cast("int").alias("months_after"), "users",
        size.alias("cohort_size"))


def user_activity_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings and tags per user, UTC year and kind, for movies in the catalogue."""
    t = TableSet(spark, tables)
    rows = dealt_for_groups(events(t), "user_id", "movie_id")
    per = rows.groupBy("user_id", year_of("epoch_s").alias("year"), "kind", "movie_id").agg(
        F.count("*").alias("n"))
    known = per.join(t.movies().select("movie_id"), "movie_id", "inner")
    return known.groupBy("user_id", "year", "kind").agg(
        F.sum("n").alias("events"), F.count("*").alias("movies"))


def hourly_weekday_pattern(spark: SparkSession, tables: str,
                           tz: str = "America/Los_Angeles") -> DataFrame:
    """Usable ratings by local weekday (1 = Monday) and hour in ``tz``."""
    t = TableSet(spark, tables)
    used = t.ratings().select("epoch_s", rating_value("rating").alias("rating")).where(
        F.col("rating").isNotNull() & F.col("epoch_s").isNotNull())
    local = wall_time("epoch_s", tz)
    return used.groupBy((F.weekday(local) + 1).cast("int").alias("weekday"),
                        F.hour(local).cast("int").alias("hour")).agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"))


def late_rows_report(spark: SparkSession, tables: str, late_after_s: int = 86400) -> DataFrame:
    """Per UTC month of arrival: rows, rows later than a day, and the largest delay."""
    t = TableSet(spark, tables)
    r = t.ratings().where(F.col("epoch_s").isNotNull()).select(
        "received_at", delay_seconds("received_at", "epoch_s").alias("delay"))
    arrival_day = utc_date(F.unix_seconds("received_at"))
    return r.groupBy(F.year(arrival_day).cast("int").alias("year"),
                     F.month(arrival_day).cast("int").alias("month")).agg(
        F.count("*").alias("rows"),
        F.sum(F.when(F.col("delay") > late_after_s, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max("delay").alias("max_delay_s"))


def user_movie_components(spark: SparkSession, tables: str) -> DataFrame:
    """Communities of users linked by rating the same movie, directly or through others."""
    t = TableSet(spark, tables)
    r = t.ratings()
    labels = bipartite_components(r.where(F.col("movie_id").isNotNull()), r.select("user_id"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("user_id", "component", "size")


_DAY = "DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER)"
_VALID = r"""TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
              THEN regexp_replace(rating, '^\s+|\s+$', '', 'g') END AS DOUBLE)"""
_USED_ROWS = f"""
rv AS (SELECT *, {_VALID} AS v0 FROM ratings),
used AS (SELECT *, v0 AS v FROM rv WHERE v0 BETWEEN 0.5 AND 5.0 AND v0 * 2 = floor(v0 * 2))
"""

USER_RATING_SUMMARY_SQL = f"""
WITH {_USED_ROWS},
r AS (SELECT user_id, count(*) AS ratings,
             count(CASE WHEN v0 BETWEEN 0.5 AND 5.0 AND v0 * 2 = floor(v0 * 2) THEN 1 END) AS valid_ratings,
             avg(CASE WHEN v0 BETWEEN 0.5 AND 5.0 AND v0 * 2 = floor(v0 * 2) THEN v0 END) AS avg_rating,
             min(epoch_s) AS f, max(epoch_s) AS l FROM rv GROUP BY user_id),
g AS (SELECT user_id, count(*) AS tags, min(epoch_s) AS f, max(epoch_s) AS l FROM tags GROUP BY user_id)
SELECT coalesce(r.user_id, g.user_id) AS user_id, coalesce(r.ratings, 0) AS ratings,
       coalesce(r.valid_ratings, 0) AS valid_ratings, r.avg_rating, coalesce(g.tags, 0) AS tags,
       CASE WHEN r.f IS NULL THEN g.f WHEN g.f IS NULL THEN r.f ELSE least(r.f, g.f) END AS first_epoch_s,
       CASE WHEN r.l IS NULL THEN g.l WHEN g.l IS NULL THEN r.l ELSE greatest(r.l, g.l) END AS last_epoch_s
FROM r FULL OUTER JOIN g ON r.user_id = g.user_id ORDER BY 1
"""

RATING_HISTOGRAM_SQL = f"""
WITH {_USED_ROWS},
h AS (SELECT CAST(year({_DAY}) AS INTEGER) AS year, v AS rating, count(*) AS ratings
      FROM used WHERE epoch_s IS NOT NULL GROUP BY 1, 2)
SELECT year, rating, ratings, ratings / sum(ratings) OVER (PARTITION BY year) AS share
FROM h ORDER BY year, rating
"""

RATINGS_PER_MONTH_SQL = f"""
WITH {_USED_ROWS}
SELECT CAST(year({_DAY}) AS INTEGER) AS year, CAST(month({_DAY}) AS INTEGER) AS month,
       count(*) AS ratings, count(DISTINCT user_id) AS users, avg(v) AS avg_rating
FROM used WHERE epoch_s IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH ev AS (SELECT user_id, epoch_s, 'r' AS k FROM ratings UNION ALL SELECT user_id, epoch_s, 't' FROM tags)
SELECT {_DAY} AS day, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN k = 'r' THEN user_id END) AS raters,
       count(DISTINCT CASE WHEN k = 't' THEN user_id END) AS taggers
FROM ev WHERE epoch_s IS NOT NULL GROUP BY 1 ORDER BY 1
"""

USER_SESSIONS_SQL = """
WITH ev AS (SELECT user_id, epoch_s, 1 AS r, 0 AS t FROM ratings WHERE epoch_s IS NOT NULL
            UNION ALL SELECT user_id, epoch_s, 0, 1 FROM tags WHERE epoch_s IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(epoch_s) OVER w IS NULL OR epoch_s - lag(epoch_s) OVER w > 1800
                     THEN 1 ELSE 0 END AS s
      FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY epoch_s, s DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT user_id, min(epoch_s) AS session_start, max(epoch_s) AS session_end,
       sum(r) AS ratings, sum(t) AS tags
FROM n GROUP BY user_id, sid ORDER BY 1, 2
"""

USER_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, year({_DAY}) * 12 + month({_DAY}) - 1 AS ym
           FROM ratings WHERE epoch_s IS NOT NULL),
f AS (SELECT user_id, min(ym) AS cohort FROM a GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT CAST(f.cohort // 12 AS INTEGER) AS cohort_year, CAST(f.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.ym - f.cohort AS INTEGER) AS months_after, count(*) AS users, any_value(s.cohort_size) AS cohort_size
FROM a JOIN f USING (user_id) JOIN s USING (cohort)
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

USER_ACTIVITY_COUNTS_SQL = f"""
WITH ev AS (SELECT user_id, movie_id, epoch_s, 'rating' AS kind FROM ratings
            UNION ALL SELECT user_id, movie_id, epoch_s, 'tag' FROM tags)
SELECT ev.user_id, CAST(year({_DAY}) AS INTEGER) AS year, kind, count(*) AS events,
       count(DISTINCT ev.movie_id) AS movies
FROM ev JOIN movies m ON ev.movie_id = m.movie_id WHERE epoch_s IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

HOURLY_WEEKDAY_PATTERN_SQL = f"""
WITH {_USED_ROWS},
l AS (SELECT v, timezone('America/Los_Angeles', to_timestamp(epoch_s)) AS t FROM used WHERE epoch_s IS NOT NULL)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
       count(*) AS ratings, avg(v) AS avg_rating
FROM l GROUP BY 1, 2 ORDER BY 1, 2
"""

LATE_ROWS_REPORT_SQL = """
WITH d AS (SELECT epoch(received_at)::BIGINT AS rs, epoch(received_at)::BIGINT - epoch_s AS delay
           FROM ratings WHERE epoch_s IS NOT NULL),
m AS (SELECT DATE '1970-01-01' + CAST(floor(rs / 86400) AS INTEGER) AS day, delay FROM d)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS rows,
       count(CASE WHEN delay > 86400 THEN 1 END) AS late_rows, max(delay) AS max_delay_s
FROM m GROUP BY 1, 2 ORDER BY 1, 2
"""
