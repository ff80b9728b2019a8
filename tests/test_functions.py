"""Column expressions on small made-up values, edge cases included."""

from __future__ import annotations

import pytest

from cinelytics.functions import (
    float32_text,
    genre_contains,
    genre_names,
    has_year_suffix,
    is_blank_tag,
    normalize_tag,
    rating_value,
    release_year,
    report_date_text,
    utc_date,
    wall_time,
    year_of,
)
from cinelytics.operators.relational import parse_user_id


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


@pytest.mark.parametrize("text,value", [
    ("4", 4.0), ("4.0", 4.0), (" 3.50 ", 3.5), ("0.5", 0.5), ("5.0", 5.0), ("05", 5.0),
    ("00.5", 0.5), ("\t2.5\n", 2.5),
    ("0", None), ("0.0", None), ("5.5", None), ("10", None), ("-1", None), ("2.25", None),
    ("4,5", None), ("4.O", None), ("five", None), ("NaN", None), ("null", None), ("", None),
    (".5", None), ("5.", None), ("+4", None), ("1e0", None), (None, None),
])
def test_rating_value(spark, text, value):
    assert one(spark, rating_value("v"), text) == value


@pytest.mark.parametrize("epoch,zone,wall,year", [
    (1509874200, "UTC", "2017-11-05 09:30:00", 2017),
    (1509874200, "America/Los_Angeles", "2017-11-05 01:30:00", 2017),   # repeated hour, second time
    (1509870600, "America/Los_Angeles", "2017-11-05 01:30:00", 2017),   # repeated hour, first time
    (1514764800, "America/Los_Angeles", "2017-12-31 16:00:00", 2017),   # UTC New Year
    (1514764800, "UTC", "2018-01-01 00:00:00", 2018),
    (1514793600, "Asia/Tokyo", "2018-01-01 17:00:00", 2018),
])
def test_wall_time_and_year(spark, epoch, zone, wall, year):
    for session_zone in ("UTC", "Pacific/Auckland"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        row = spark.createDataFrame([(epoch,)], "e bigint").select(
            wall_time("e", zone).cast("string").alias("w"), year_of("e", zone).alias("y"),
            utc_date("e").cast("string").alias("d")).first()
        assert (row.w, row.y) == (wall, year)
        if zone == "UTC":
            assert row.d == wall[:10]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_report_dates_in_summer_and_winter(spark):
    df = spark.createDataFrame([(1511719809,), (1499000000,)], "e bigint")
    got = [r[0] for r in df.select(report_date_text("e", "America/Los_Angeles")).collect()]
    assert got == ["Sun Nov 26 10:10:09 PST 2017", "Sun Jul 02 05:53:20 PDT 2017"]


@pytest.mark.parametrize("genres,names", [
    ("Action|Sci-Fi", ["Action", "Sci-Fi"]), ("(no genres listed)", ["(no genres listed)"]),
    ("Drama||Drama|", ["Drama"]), ("", []), ("action|Action", ["action", "Action"]),
])
def test_genre_names(spark, genres, names):
    assert one(spark, genre_names("v"), genres) == names


@pytest.mark.parametrize("genres,typed,hit", [
    ("Action|Sci-Fi", "ACTION", True), ("Film-Noir", "fi", True), ("Comedy", "%", False),
    ("Drama", " Drama", False), ("Crime| Drama", " Drama", True), ("Action", "Children's", False),
])
def test_genre_contains(spark, genres, typed, hit):
    assert one(spark, genre_contains("v", typed), genres) is hit


@pytest.mark.parametrize("title,year,suffix", [
    ("Harbor, The (1994)", 1994, True), ("No Year", None, False), ("Spaced (2001)  ", 2001, True),
    ("Odd(1999)", 1999, False), ("Station 5: Golden River (1999) (extended)", None, False),
])
def test_release_year(spark, title, year, suffix):
    assert one(spark, release_year("v"), title) == year
    assert one(spark, has_year_suffix("v"), title) is suffix


def test_tag_normalization(spark):
    # Made-up spellings of the same tag: case, blanks, decomposed accents.
    tags = ["Déjà Vu", "  déjà   vu ", "DÉJÀ\tVU", "", "   ", None]
    df = spark.createDataFrame([(t,) for t in tags], "v string")
    got = [r[0] for r in df.select(normalize_tag("v")).collect()]
    assert got == ["déjà vu", "déjà vu", "déjà vu", None, None, None]
    blanks = [r[0] for r in df.select(is_blank_tag("v")).collect()]
    assert blanks == [False, False, False, True, True, True]
    assert one(spark, is_blank_tag("v"), "  ") is True


@pytest.mark.parametrize("x,text", [(13 / 3, "4.3333335"), (3.5, "3.5"), (4.0, "4.0"),
                                    (4.0579877, "4.0579877"), (0.5, "0.5")])
def test_float32_text(spark, x, text):
    assert one(spark, float32_text("v"), x, "v double") == text


@pytest.mark.parametrize("arg,value", [(7, 7), ("7", 7), (" 42 ", 42), ("-3", -3)])
def test_user_ids(arg, value):
    assert parse_user_id(arg) == value


@pytest.mark.parametrize("arg", ["seven", "7.0", "", True, "1e3"])
def test_bad_user_ids(arg):
    with pytest.raises(ValueError):
        parse_user_id(arg)


def test_dates_from_epochs(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (1514764799,)], "e bigint")
    assert [r[0] for r in df.select(utc_date("e").cast("string")).collect()] == [
        "1970-01-01", "1970-01-01", "1970-01-02", "2017-12-31"]
