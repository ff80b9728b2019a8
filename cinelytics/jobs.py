"""Submit-time entry points: read a table folder, build a report, write it.

Run with ``spark-submit -m``-style module execution, for example::

    spark-submit cinelytics/jobs.py ranking --tables /data/tables --output /data/output
    python -m cinelytics.jobs activity --tables /data/tables --user 7 --tz America/Los_Angeles
    python -m cinelytics.jobs trend --tables /data/tables --genre action

Each report goes to its own new folder under ``--output`` (``avg``,
``user<id>``, ``genre_trend/<genre>``, ``test``); a job fails without touching
anything if that folder exists.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.text import activity_line, ranking_line, trend_line
from cinelytics.functions.time import report_date_text
from cinelytics.operators.ordering import with_positions
from cinelytics.operators.relational import parse_user_id
from cinelytics.plans import delivery, files, merges, models, quality, reports
from cinelytics.sinks.tables import SnapshotTable, publish_by_year
from cinelytics.sinks.text_report import safe_folder_name, write_report
from cinelytics.sources.delivered import (
    parse_catalog_csv,
    parse_catalog_semicolon,
    parse_rating_lines,
    parse_tag_lines,
)
from cinelytics.sources.tables import TableSet
from cinelytics.sources.text_files import DELIVERED_FEEDS, read_delivered_folder
from cinelytics.streaming import jobs as streams

log = logging.getLogger("cinelytics.jobs")


def _out(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def run_ranking(spark: SparkSession, tables: str, output: str) -> str:
    path = _out(output, "avg")
    ranking = reports.ranking_report(spark, tables)
    write_report(ranking.select("rating_count", "title",
                                ranking_line("title", "rating_count", "avg_rating").alias("line")),
                 path, reports.ranking_order())
    return path


def run_activity(spark: SparkSession, tables: str, output: str, user: str,
                 tz: str = "UTC", oldest_first: bool = False) -> str:
    uid = parse_user_id(user)
    path = _out(output, f"user{uid}")
    act = reports.user_activity_report(spark, tables, uid, tz)
    lines = act.select("epoch_s", "title", "kind", "value",
                       activity_line(report_date_text("epoch_s", tz), "title", "value").alias("line"))
    write_report(lines, path, reports.activity_order(ascending=oldest_first))
    return path


def run_trend(spark: SparkSession, tables: str, output: str, genre: str, tz: str = "UTC") -> str:
    path = _out(output, "genre_trend", safe_folder_name(genre))
    t = TableSet(spark, tables)
    reports.warn_if_no_genre(t.movies(), genre)
    trend = reports.genre_trend(t.movies(), t.ratings(), genre, tz)
    write_report(trend.select("year", trend_line("year", "rating_count").alias("line")), path, ["year"])
    return path


def run_ranking_comma(spark: SparkSession, tables: str, output: str, parts: int = 10) -> str:
    path = _out(output, "test")
    ranking = files.ranking_report_comma(spark, tables)
    write_report(ranking.select("rating_count", "title",
                                ranking_line("title", "rating_count", "avg_rating").alias("line")),
                 path, reports.ranking_order(), partitions=parts)
    return path


FEEDS = {"ratings": ("ratings", parse_rating_lines), "tags": ("tags", parse_tag_lines),
         "movies_semicolon": ("movies", parse_catalog_semicolon), "movies_csv": ("movies_csv", parse_catalog_csv)}


def run_ingest(spark: SparkSession, tables: str | None, output: str,
               delivered: str | None = None, feeds: Sequence[str] = DELIVERED_FEEDS) -> dict[str, str]:
    """Parse delivered feeds into typed tables plus one quarantine table per feed.

    Lines come from the stored line table in ``tables``, or with ``delivered``
    straight from text files in ``<delivered>/<feed>/`` folders, one for each of ``feeds``.
    """
    raw = read_delivered_folder(spark, delivered, feeds) if delivered else TableSet(spark, tables).raw_lines()
    written = {}
    for name, (feed, parse) in FEEDS.items():
        if feed in feeds:
            parsed = parse(raw)
            good, bad = _out(output, name), _out(output, f"{name}_quarantine")
            parsed.good.write.mode("errorifexists").parquet(good)
            parsed.rejected.write.mode("errorifexists").parquet(bad)
            written[name] = good
    return written


# The feeds each report over delivered files reads.
REPORT_FEEDS = {"ranking": ("movies", "ratings"), "activity": ("movies", "ratings", "tags"), "trend": ("movies", "ratings")}


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException:
        return False
    return True


def run_from_files(spark: SparkSession, tables: str | None, output: str, *names: str, user: str = "7",
                   genre: str = "action", tz: str = "UTC", delivered: str | None = None,
                   oldest_first: bool = False) -> list[str]:
    """The named reports over delivered files, each into its own new folder; returns the folders.

    Lines come from the stored line table in ``tables``, or with ``delivered``
    from text files in ``<delivered>/<feed>/`` folders. Lines that do not parse go to
    ``quarantine/<report>/<feed>``. Nothing is written if an argument is invalid,
    a feed is missing or one of the folders exists.
    """
    uid = parse_user_id(user)
    paths = {"ranking": _out(output, "avg"), "activity": _out(output, f"user{uid}"),
             "trend": _out(output, "genre_trend", safe_folder_name(genre))}
    spark.range(1).select(report_date_text("id", tz)).collect()  # fails for an unknown zone
    for path in [p for n in names for p in (paths[n], _out(output, "quarantine", n))]:
        if _exists(spark, path):
            raise FileExistsError(path)
    needed = [feed for feed in DELIVERED_FEEDS if any(feed in REPORT_FEEDS[n] for n in names)]
    raw = read_delivered_folder(spark, delivered, needed) if delivered else TableSet(spark, tables).raw_lines()
    for name in names:
        for feed, parse in FEEDS.values():
            if feed in REPORT_FEEDS[name]:
                parse(raw).rejected.write.mode("errorifexists").parquet(_out(output, "quarantine", name, feed))
        if name == "ranking":
            rows, order = files.ranking_from_raw(raw), reports.ranking_order()
            line = ranking_line("title", "rating_count", "avg_rating")
        elif name == "activity":
            rows, order = files.activity_from_raw(raw, uid, tz), reports.activity_order(ascending=oldest_first)
            line = activity_line(report_date_text("epoch_s", tz), "title", "value")
        else:
            reports.warn_if_no_genre(parse_catalog_semicolon(raw).good, genre)
            rows, order, line = files.trend_from_raw(raw, genre, tz), ["year"], trend_line("year", "rating_count")
        write_report(rows.withColumn("line", line), paths[name], order)
    return [paths[n] for n in names]


def run_validate(spark: SparkSession, tables: str, output: str) -> None:
    t = TableSet(spark, tables)
    checked = quality.check_ratings(t.ratings(), t.movies())
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(
        _out(output, "ratings_quarantine"))
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(
        _out(output, "ratings_clean"))
    tags = quality.check_tags(t.tags(), t.movies())
    tags.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(
        _out(output, "tags_quarantine"))


def run_publish_by_year(spark: SparkSession, tables: str, target: str) -> None:
    publish_by_year(quality.write_ratings_by_year(spark, tables), target)


def run_dedupe(spark: SparkSession, tables: str, output: str) -> None:
    quality.dedupe_ratings(spark, tables).write.mode("errorifexists").parquet(output)


def run_latest_upsert(spark: SparkSession, tables: str, target: str) -> int:
    """Add a delivery to the events in ``target``/events and write the current ratings they give to ``target``."""
    events = SnapshotTable(spark, _out(target, "events"))
    events.merge(TableSet(spark, tables).ratings(), merges.merge_rating_events)
    return SnapshotTable(spark, target).merge(events.latest(), lambda _, known: quality.latest_per_movie(known))


def run_catalog_upsert(spark: SparkSession, tables: str, target: str) -> int:
    """Merge the delivered comma catalogue into the keyed catalogue at ``target``.

    The first merge starts from the catalogue table in ``tables``.
    """
    t = TableSet(spark, tables)
    incoming = merges.latest_catalogue_lines(parse_catalog_csv(t.raw_lines()).good)

    def combine(current, new):
        base = current if current is not None else t.movies()
        return merges.merge_catalogue(base.select("movie_id", "title", "genres"), new)

    return SnapshotTable(spark, target).merge(incoming, combine)


def run_load(spark: SparkSession, tables: str | None, store: str, delivered: str | None = None) -> None:
    """Load delivered lines into the tables under ``store`` and log what became of each file's lines."""
    if delivered:
        lines = read_delivered_folder(spark, delivered).drop("line_id")
        raw = with_positions(lines, ["feed", "file_name", "line_no"], "line_id")
    else:
        raw = TableSet(spark, tables).raw_lines()
    for row in delivery.load_delivery(spark, raw, store).orderBy("feed", "file_name").toLocalIterator():
        log.warning("%s %s: %d lines, %d loaded, %d known, %d rejected", *row)


def run_train_model(spark: SparkSession, tables: str, model_dir: str) -> dict[str, float]:
    t = TableSet(spark, tables)
    out, model, train = models.rating_prediction(t.ratings(), t.movies())
    model.als.save(_out(model_dir, "als"))
    model.movie_bias.write.parquet(_out(model_dir, "movie_bias"))
    model.user_bias.write.parquet(_out(model_dir, "user_bias"))
    model.users.write.parquet(_out(model_dir, "user_index"))
    model.items.write.parquet(_out(model_dir, "movie_index"))
    base = models.movie_mean_baseline(train, out)
    scores = {"rmse_model": models.rmse(out, "prediction"), "rmse_movie_mean": models.rmse(base, "baseline")}
    log.warning("held-out RMSE: model %.4f, movie mean %.4f", scores["rmse_model"], scores["rmse_movie_mean"])
    return scores


STREAMS = ("ranking", "daily-counts", "dedupe", "latest", "ingest", "windowed", "activity")


def run_stream(spark: SparkSession, kind: str, landing: str, sink: str, checkpoint: str,
               tables: str | None = None, tags_landing: str | None = None, user: str = "7",
               once: bool = False):
    """Start one streaming job over Parquet files landing in ``landing``.

    ``ranking`` and ``activity`` also need the catalogue (from ``tables``);
    ``activity`` reads tags from ``tags_landing``. With ``once`` the job
    processes what has arrived and stops; otherwise it runs until stopped,
    and a restart with the same checkpoint continues where it stopped.
    """
    ratings = streams.arriving(spark, landing, "ratings")
    if kind == "ranking":
        return streams.ranking_stream(ratings, TableSet(spark, tables).movies(), sink, checkpoint, once)
    if kind == "daily-counts":
        return streams.daily_counts_stream(ratings, sink, checkpoint, once)
    if kind == "dedupe":
        return streams.dedupe_stream(ratings, sink, checkpoint, once)
    if kind == "latest":
        return streams.latest_rating_stream(ratings, sink, checkpoint, once)
    if kind == "ingest":
        return streams.ingest_stream(ratings, sink, checkpoint, once)
    if kind == "windowed":
        return streams.windowed_counts_stream(ratings, sink, checkpoint, available_now=once)
    if kind == "activity":
        tags = streams.arriving(spark, tags_landing, "tags")
        return streams.activity_stream(ratings, tags, TableSet(spark, tables).movies(), user,
                                       sink, checkpoint, available_now=once)
    raise ValueError(f"unknown stream {kind!r}")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="cinelytics", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=["ranking", "activity", "trend", "ranking-comma", "ingest",
                                   "ranking-from-files", "activity-from-files", "trend-from-files", "reports-from-files",
                                   "validate", "publish-by-year", "dedupe", "latest-upsert",
                                   "catalog-upsert", "train-model", "load", "erase-user",
                                   *[f"stream-{k}" for k in STREAMS]])
    p.add_argument("--tables", help="folder with <table>.parquet files")
    p.add_argument("--landing", help="streams: folder where rating files land")
    p.add_argument("--tags-landing", help="activity stream: folder where tag files land")
    p.add_argument("--checkpoint", help="streams: checkpoint folder")
    p.add_argument("--once", action="store_true", help="streams: process what has arrived, then stop")
    p.add_argument("--delivered", help="ingest and *-from-files: folder with one subfolder of text files per feed")
    p.add_argument("--feeds", default=",".join(DELIVERED_FEEDS), help="ingest: feeds in the delivered folder")
    p.add_argument("--oldest-first", action="store_true", help="activity: oldest event first")
    p.add_argument("--output", default="output", help="output folder or target table")
    p.add_argument("--user", default="7")
    p.add_argument("--genre", default="action")
    p.add_argument("--tz", default="UTC")
    p.add_argument("--parts", type=int, default=10)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"cinelytics-{a.job}").getOrCreate()
    job = a.job
    if job.startswith("stream-"):
        q = run_stream(spark, job.removeprefix("stream-"), a.landing, a.output, a.checkpoint,
                       a.tables, a.tags_landing, a.user, a.once)
        q.awaitTermination()
        return 0
    if job == "ingest" and a.delivered:
        run_ingest(spark, None, a.output, a.delivered, a.feeds.split(","))
        return 0
    if job.endswith("-from-files") and (a.tables or a.delivered):
        names = REPORT_FEEDS if job == "reports-from-files" else [job.split("-")[0]]
        run_from_files(spark, a.tables, a.output, *names, user=a.user, genre=a.genre, tz=a.tz,
                       delivered=a.delivered, oldest_first=a.oldest_first)
        return 0
    if job == "load" and (a.tables or a.delivered):
        run_load(spark, a.tables, a.output, a.delivered)
        return 0
    if a.tables is None:
        p.error("--tables is required")
    if job == "ranking":
        run_ranking(spark, a.tables, a.output)
    elif job == "activity":
        run_activity(spark, a.tables, a.output, a.user, a.tz, a.oldest_first)
    elif job == "trend":
        run_trend(spark, a.tables, a.output, a.genre, a.tz)
    elif job == "ranking-comma":
        run_ranking_comma(spark, a.tables, a.output, a.parts)
    elif job == "ingest":
        run_ingest(spark, a.tables, a.output)
    elif job == "validate":
        run_validate(spark, a.tables, a.output)
    elif job == "publish-by-year":
        run_publish_by_year(spark, a.tables, a.output)
    elif job == "dedupe":
        run_dedupe(spark, a.tables, a.output)
    elif job == "latest-upsert":
        run_latest_upsert(spark, a.tables, a.output)
    elif job == "catalog-upsert":
        run_catalog_upsert(spark, a.tables, a.output)
    elif job == "train-model":
        run_train_model(spark, a.tables, a.output)
    elif job == "erase-user":
        delivery.write_without_user(spark, a.tables, a.output, a.user)
    return 0


if __name__ == "__main__":
    sys.exit(main())
