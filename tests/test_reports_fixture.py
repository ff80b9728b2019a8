"""The three reports on a small hand-made catalogue whose results were worked out by hand.

The data is made up for these tests: two movies share a title, one rating is
repeated, one rating names an unknown movie, one movie has no rating, and
two ratings fall exactly on New Year midnight UTC.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinelytics.functions.time import report_date_text
from cinelytics.jobs import run_activity, run_ranking, run_ranking_comma, run_trend
from cinelytics.plans import reports
from cinelytics.sources.text_files import (
    first_line,
    read_lines,
    read_movies_text,
    read_ratings_text,
    read_tags_text,
)

MOVIES = """1;Harbor Lights (1994);Action|Sci-Fi
2;Long Road, The (1994);Drama
3;Twin Title (2001);Action|Comedy
4;Twin Title (2001);Children|Drama
5;Never Rated (2010);Western
6;"Café" Noir (1947);Film-Noir|Drama
"""

RATINGS = """7,1,5,1511719809
7,2,3.5,1511719834
7,2,3.5,1511719834
7,99,4,1511719900
8,1,4,1514764800
9,1,4.0,1499000000
8,3,2,1199145600
9,4,3,1230811200
9,6,0.5,1230811200
"""

TAGS = """7,1,space opera,1511719809
7,6,moody,1499000000
7,99,orphan,1511719901
8,3,silly,1199145700
10,5,to watch,1509874200
"""

MOVIES_COMMA = '''movieId,title,genres
1,Harbor Lights (1994),Action|Sci-Fi
2,"Long Road, The (1994)",Drama
'''


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def fixture_files(scratch):
    return {
        "movies": _write(scratch, "movies.csv", MOVIES),
        "ratings": _write(scratch, "ratings.csv", RATINGS),
        "tags": _write(scratch, "tags.csv", TAGS),
        "movies21": _write(scratch, "movies21.csv", MOVIES_COMMA),
        "root": scratch,
    }


@pytest.fixture()
def frames(spark, fixture_files):
    movies = read_movies_text(spark, fixture_files["movies"])
    ratings = read_ratings_text(spark, fixture_files["ratings"]).select(
        "user_id", "movie_id", F.col("rating_text").alias("rating"), "epoch_s")
    tags = read_tags_text(spark, fixture_files["tags"])
    return movies, ratings, tags


def lines(df, col="line"):
    return [r[0] for r in df.select(col).collect()]


def test_ranking_merges_titles_and_counts_repeats(frames):
    movies, ratings, _ = frames
    got = reports.movie_ranking_lines(reports.movie_ranking(movies, ratings))
    assert lines(got) == [
        "(Harbor Lights (1994),(3,4.3333335))",
        "(Long Road, The (1994),(2,3.5))",
        "(Twin Title (2001),(2,2.5))",
        '("Café" Noir (1947),(1,0.5))',
    ]
    assert [r.rank for r in got.collect()] == [1, 2, 3, 4]


def test_activity_newest_first_in_los_angeles(frames):
    movies, ratings, tags = frames
    act = reports.user_activity(movies, ratings, tags, "7", tz="America/Los_Angeles")
    text = reports.user_activity_lines(act, "America/Los_Angeles")
    assert lines(text) == [
        "(Sun Nov 26 10:10:34 PST 2017,(Long Road, The (1994),3.5))",
        "(Sun Nov 26 10:10:34 PST 2017,(Long Road, The (1994),3.5))",
        "(Sun Nov 26 10:10:09 PST 2017,(Harbor Lights (1994),5))",
        "(Sun Nov 26 10:10:09 PST 2017,(Harbor Lights (1994),space opera))",
        '(Sun Jul 02 05:53:20 PDT 2017,("Café" Noir (1947),moody))',
    ]
    asc = reports.user_activity(movies, ratings, tags, 7, ascending=True)
    assert [r.epoch_s for r in asc.collect()] == sorted(r.epoch_s for r in act.collect())


def test_activity_user_given_as_text_or_number(frames):
    movies, ratings, tags = frames
    a = reports.user_activity(movies, ratings, tags, "7").collect()
    b = reports.user_activity(movies, ratings, tags, 7).collect()
    assert a == b
    assert reports.user_activity(movies, ratings, tags, 404).count() == 0
    with pytest.raises(ValueError):
        reports.user_activity(movies, ratings, tags, "seven")


def test_activity_tag_only_user_in_utc_whatever_session_zone(spark, frames):
    movies, ratings, tags = frames
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = reports.user_activity(movies, ratings, tags, 10).collect()
        assert [str(r.event_time) for r in rows] == ["2017-11-05 09:30:00"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_trend_utc_and_los_angeles(frames):
    movies, ratings, _ = frames
    utc = reports.genre_trend(movies, ratings, "action")
    assert [tuple(r) for r in utc.collect()] == [(2008, 1), (2017, 2), (2018, 1)]
    la = reports.genre_trend(movies, ratings, "action", tz="America/Los_Angeles")
    assert [tuple(r) for r in la.collect()] == [(2007, 1), (2017, 3)]
    assert lines(reports.genre_trend_lines(la)) == ["(2007,1)", "(2017,3)"]


@pytest.mark.parametrize("genre,ids", [("ACTION", {"1", "3"}), ("fi", {"1", "6"}),
                                       ("Children's", set()), ("%", set()), ("Western", {"5"})])
def test_genre_matching(frames, genre, ids):
    from cinelytics.operators.relational import movies_matching_genre

    movies, _, _ = frames
    assert {r.movie_id for r in movies_matching_genre(movies, genre).collect()} == ids


def test_comma_catalogue_with_header_and_quotes(spark, fixture_files, frames):
    _, ratings, _ = frames
    movies = read_movies_text(spark, fixture_files["movies21"], sep=",", header=True, quoted=True)
    got = reports.movie_ranking_lines(reports.movie_ranking(movies, ratings))
    assert lines(got) == ["(Harbor Lights (1994),(3,4.3333335))", "(Long Road, The (1994),(2,3.5))"]


def test_unquoted_catalogue_refuses_titles_split_by_the_separator(spark, fixture_files):
    # Without quoting, the comma inside a title makes an extra field; the
    # fail-fast reader stops instead of cutting the title short.
    movies = read_movies_text(spark, fixture_files["movies21"], sep=",", header=True)
    with pytest.raises(Exception):
        movies.collect()


def test_ratings_reader_fails_on_header_or_bad_rating(spark, scratch):
    with_header = _write(scratch, "h.csv", "userId,movieId,rating,timestamp\n7,1,5,1511719809\n")
    with pytest.raises(Exception):
        read_ratings_text(spark, with_header).agg(F.avg("rating")).collect()
    bad = _write(scratch, "b.csv", "7,1,five,1511719809\n")
    with pytest.raises(Exception):
        read_ratings_text(spark, bad).agg(F.avg("rating")).collect()


def test_first_line_and_lines(spark, fixture_files):
    assert first_line(spark, fixture_files["movies21"]).first().line == "movieId,title,genres"
    assert read_lines(spark, fixture_files["tags"]).count() == 5


def test_report_date_text_is_session_zone_independent(spark):
    df = spark.range(1).select(F.lit(1511719809).alias("e"))
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert df.select(report_date_text("e", "America/Los_Angeles")).first()[0] == \
            "Sun Nov 26 10:10:09 PST 2017"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def _read_parts(folder: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def test_jobs_write_reports_and_refuse_existing_folders(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "output")
    path = run_ranking(spark, tables, out)
    assert _read_parts(path) == lines(reports.ranking_report_text(spark, tables))
    with pytest.raises(Exception):
        run_ranking(spark, tables, out)
    act = run_activity(spark, tables, out, "7")
    assert len(_read_parts(act)) == reports.user_activity_report(spark, tables).count()
    oldest_first = run_activity(spark, tables, f"{out}/ascending", "7", oldest_first=True)
    assert sorted(_read_parts(oldest_first)) == sorted(_read_parts(act)) and _read_parts(oldest_first)[0] == _read_parts(act)[-1]
    trend = run_trend(spark, tables, out, "action")
    assert _read_parts(trend) == [f"({r.year},{r.rating_count})" for r in
                                  reports.genre_trend_report(spark, tables).collect()]
    for bad in ("../x", "a/b", ".."):
        with pytest.raises(ValueError):
            run_trend(spark, tables, out, bad)
    empty = run_trend(spark, tables, out, "Children's")
    assert _read_parts(empty) == []


def test_ten_ordered_parts(spark, data_root, scratch):
    from cinelytics.plans.files import ranking_report_comma

    tables = f"{data_root}/sf0.01"
    path = run_ranking_comma(spark, tables, os.path.join(scratch, "output"), parts=10)
    parts = [n for n in os.listdir(path) if n.startswith("part-")]
    assert 1 <= len(parts) <= 10
    want = [f"({r.title},({r.rating_count},{r.avg_rating}))" for r in
            ranking_report_comma(spark, tables).select(
                "title", "rating_count", F.col("avg_rating").cast("float").cast("string").alias("avg_rating"))
            .collect()]
    assert _read_parts(path) == want
