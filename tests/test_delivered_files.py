"""Parsers of delivered files against plain-Python parsers of the same lines."""

from __future__ import annotations

import csv
import os
import re

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from cinelytics.plans import files, merges
from cinelytics.sources.delivered import (
    parse_catalog_csv,
    parse_catalog_semicolon,
    parse_rating_lines,
    parse_tag_lines,
)
from cinelytics.sources import delivered
from cinelytics.sources.tables import TableSet

INT = re.compile(r"-?[0-9]{1,18}")
NUM = re.compile(r"[0-9]+(\.[0-9]+)?")


def _clean(line: str) -> str:
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def _rating(text: str):
    t = text.strip()
    if not NUM.fullmatch(t):
        return None
    v = float(t)
    return v if 0.5 <= v <= 5.0 and v * 2 == int(v * 2) else None


def _unquote(f: str) -> str:
    f = f.strip()
    if len(f) >= 3 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1]
    return f.strip()


def py_ratings(raw: pd.DataFrame) -> dict[int, tuple]:
    out = {}
    for r in raw[raw.feed == "ratings"].itertuples():
        parts = [_unquote(p) for p in _clean(r.line).split(",")]
        if len(parts) != 4:
            continue
        u, m, rt, e = parts
        if not (INT.fullmatch(u) and INT.fullmatch(e) and m and int(e) < 10**11):
            continue
        v = _rating(rt)
        if v is not None:
            out[r.line_id] = (int(u), m, rt, v, int(e))
    return out


def py_tags(raw: pd.DataFrame) -> dict[int, tuple]:
    out = {}
    for r in raw[raw.feed == "tags"].itertuples():
        line = _clean(r.line)
        if not line.strip():
            continue
        fields = next(csv.reader([line], quotechar='"', doublequote=True))
        if len(fields) != 4:
            continue
        u, m, tag, e = fields[0].strip(), fields[1].strip(), fields[2], fields[3].strip()
        if INT.fullmatch(u) and INT.fullmatch(e) and m and int(e) < 10**11:
            out[r.line_id] = (int(u), m, tag, int(e))
    return out


def py_catalog(raw: pd.DataFrame, feed: str) -> dict[int, tuple]:
    out = {}
    for r in raw[(raw.feed == feed) & (raw.line_no != 1)].itertuples():
        line = _clean(r.line)
        if feed == "movies":
            fields = line.split(";")
        else:
            fields = next(csv.reader([line], quotechar='"', doublequote=True)) if line else [""]
        if len(fields) == 3 and fields[0] != "":
            out[r.line_id] = tuple(fields)
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture()
def raw_pd(tables):
    return pd.read_parquet(f"{tables}/raw_lines.parquet")


def _by_id(df, cols):
    return {r[0]: tuple(r[1:]) for r in df.select("line_id", *cols).collect()}


def test_rating_lines(spark, tables, raw_pd):
    raw = TableSet(spark, tables).raw_lines()
    parsed = parse_rating_lines(raw)
    got = _by_id(parsed.good, ["user_id", "movie_id", "rating_text", "rating", "epoch_s"])
    assert got == py_ratings(raw_pd)
    n = int((raw_pd.feed == "ratings").sum())
    assert parsed.good.count() + parsed.rejected.count() == n
    assert parsed.rejected.where("reason IS NULL OR file_name IS NULL").count() == 0


def test_tag_lines(spark, tables, raw_pd):
    parsed = parse_tag_lines(TableSet(spark, tables).raw_lines())
    got = _by_id(parsed.good, ["user_id", "movie_id", "tag", "epoch_s"])
    assert got == py_tags(raw_pd)
    assert parsed.good.count() + parsed.rejected.count() == int((raw_pd.feed == "tags").sum())


@pytest.mark.parametrize("feed,parse", [("movies", parse_catalog_semicolon), ("movies_csv", parse_catalog_csv)])
def test_catalogue_lines(spark, tables, raw_pd, feed, parse):
    parsed = parse(TableSet(spark, tables).raw_lines())
    assert _by_id(parsed.good, ["movie_id", "title", "genres"]) == py_catalog(raw_pd, feed)
    body = int(((raw_pd.feed == feed) & (raw_pd.line_no != 1)).sum())
    assert parsed.good.count() + parsed.rejected.count() == body


def test_csv_catalogue_reproduces_the_catalogue(spark, data_root):
    tables = f"{data_root}/sf0.01"
    t = TableSet(spark, tables)
    parsed = parse_catalog_csv(t.raw_lines()).good.select("movie_id", "title", "genres")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, t.movies().collect()))


def test_compare_feeds_lists_exactly_the_differences(spark, tables, raw_pd):
    semi = py_catalog(raw_pd, "movies")
    comma = py_catalog(raw_pd, "movies_csv")
    a: dict[str, list] = {}
    b: dict[str, list] = {}
    for m, t, g in semi.values():
        a.setdefault(m, []).append((t, g))
    for m, t, g in comma.values():
        b.setdefault(m, []).append((t, g))
    want = []
    for m in set(a) | set(b):
        for x in a.get(m, [None]):
            for y in b.get(m, [None]):
                if x is None or y is None or x != y:
                    want.append((m, *(x or (None, None)), *(y or (None, None))))
    got = [tuple(r) for r in files.compare_catalog_feeds(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_catalog_upsert(spark, tables, raw_pd):
    movies = pd.read_parquet(f"{tables}/movies.parquet")
    current = {r.movie_id: (r.title, r.genres) for r in movies.itertuples()}
    incoming = {}
    for line_id, (m, t, g) in sorted(py_catalog(raw_pd, "movies_csv").items()):
        incoming[m] = (t, g)
    want = {}
    for m in set(current) | set(incoming):
        if m not in incoming:
            want[m] = (*current[m], "same")
        elif m not in current:
            want[m] = (*incoming[m], "insert")
        else:
            want[m] = (*incoming[m], "update" if incoming[m] != current[m] else "same")
    got = {r.movie_id: (r.title, r.genres, r.action) for r in merges.catalog_upsert(spark, tables).collect()}
    assert got == want
    # Merging the result again changes nothing.
    again = merges.merge_catalogue(merges.catalog_upsert(spark, tables).drop("action"),
                                   merges.latest_catalogue_lines(
                                       parse_catalog_csv(TableSet(spark, tables).raw_lines()).good))
    assert again.where("action <> 'same'").count() == 0


def test_from_files_jobs_match_table_reports_on_parsed_feeds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = files.ranking_from_files(spark, tables)
    assert got.agg({"rating_count": "sum"}).first()[0] == sum(
        1 for _ in py_ratings(pd.read_parquet(f"{tables}/raw_lines.parquet")).values()
        if True) - _unjoined(spark, tables)
    act = files.activity_from_files(spark, tables).collect()
    assert all(a.epoch_s >= b.epoch_s for a, b in zip(act, act[1:]))
    assert files.trend_from_files(spark, tables).count() > 0


def _unjoined(spark, tables):
    raw = TableSet(spark, tables).raw_lines()
    good = parse_rating_lines(raw).good
    movies = parse_catalog_semicolon(raw).good.select("movie_id").distinct()
    return good.join(movies, "movie_id", "left_anti").count()


def test_ingest_from_delivered_text_folders(spark, scratch):
    from cinelytics.jobs import run_ingest

    # Made-up delivery: a rating file with a header, a byte-order mark, a
    # CRLF line and a bad line; a tag file with a quoted comma; no catalogue.
    root = os.path.join(scratch, "delivered")
    os.makedirs(os.path.join(root, "ratings"))
    os.makedirs(os.path.join(root, "tags"))
    with open(os.path.join(root, "ratings", "r1.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeffuser,movie,rating,ts\n7,1,4.5,1511719809\r\n8,2,five,1511719810\n9,3,3,1511719811\n")
    with open(os.path.join(root, "tags", "t1.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('7,1,"dark, gritty",1511719809\n7,1,dark, gritty,1511719809\n')
    out = os.path.join(scratch, "parsed")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_ingest(spark, None, out, delivered=root)
    run_ingest(spark, None, out, delivered=root, feeds=["ratings", "tags"])
    good = sorted((r.user_id, r.movie_id, r.rating, r.epoch_s) for r in
                  spark.read.parquet(os.path.join(out, "ratings")).collect())
    assert good == [(7, "1", 4.5, 1511719809), (9, "3", 3.0, 1511719811)]
    bad = {(r.line_no, r.reason) for r in spark.read.parquet(os.path.join(out, "ratings_quarantine")).collect()}
    assert bad == {(1, "header"), (3, "bad_rating")}
    tags = [r.tag for r in spark.read.parquet(os.path.join(out, "tags")).collect()]
    assert tags == ["dark, gritty"]
    assert spark.read.parquet(os.path.join(out, "tags_quarantine")).first().reason == "field_count"


def _lines(spark, feed, lines):
    """Made-up lines of one delivered file, after a header."""
    return spark.createDataFrame([(i, feed, "f", i + 2, line) for i, line in enumerate(lines)],
                                 "line_id long, feed string, file_name string, line_no long, line string")


def _outcome(parsed):
    good = {r["line_id"]: tuple(r)[1:] for r in parsed.good.collect()}
    return good | {r["line_id"]: r["reason"] for r in parsed.rejected.collect()}


def test_empty_first_middle_last_and_extra_fields(spark):
    tags = _outcome(delivered.parse_tag_lines(_lines(spark, "tags", [
        '7,1,tag,1511719809', '7,1,tag,1511719809,', '7,1,,1511719809', '7,1,"",1511719809', ',1,tag,1511719809',
        '7,,tag,1511719809', '7,1,tag,', '7,1,tag', '7,1,"a, ""b""",1511719809', '7,1,a,b,1511719809', '7,1,"open,1511719809',
        '7,1,"a, ""b"""  ,1511719809', '7,1,"tag" , 1511719809', '7,1,say "hi"  ,1511719809'])))
    good = (7, "1", "tag", 1511719809)
    assert [tags[i][2] for i in range(11, 14)] == ['a, "b"  ', "tag ", 'say "hi"  ']
    assert [tags[i] for i in range(11)] == [
        good, "field_count", (7, "1", "", 1511719809), (7, "1", "", 1511719809), "bad_user_id", "empty_movie_id",
        "bad_epoch", "field_count", (7, "1", 'a, "b"', 1511719809), "field_count", "field_count"]
    movies = _outcome(delivered.parse_catalog_csv(_lines(spark, "movies_csv", [
        "5,Title,", "5,Title,Drama,", "5,,Drama", ",Title,Drama", '5," T, ""x"" ",Drama', "5,Title"])))
    assert [movies[i] for i in range(6)] == [
        ("5", "Title", ""), "field_count", ("5", "", "Drama"), "empty_movie_id", ("5", ' T, "x" ', "Drama"), "field_count"]
    ratings = _outcome(delivered.parse_rating_lines(_lines(spark, "ratings", ['7,"",4.0,1511719809', '"7","1","4.0","1511719809"'])))
    assert ratings[0] == "empty_movie_id" and ratings[1][:2] == (7, "1")


def test_large_files_are_numbered_across_splits(spark, scratch):
    from cinelytics.sources.text_files import read_delivered_lines

    lines = [f"line {i} " + "x" * (i % 50) + ("\r" if i % 7 == 0 else "") for i in range(5000)]
    with open(f"{scratch}/one.csv", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        df = read_delivered_lines(spark, scratch, "ratings")
        assert df.select("line_no", "line").orderBy("line_no").collect() == list(enumerate(lines, 1))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_three_reports_from_text_files(spark, scratch):
    from cinelytics.jobs import run_from_files

    # A made-up delivery of three files.
    delivery = {
        "movies": "movie;title;genres\n1;Dawn (1990);Action|Drama\n2;Dusk, The (1991);Comedy\n",
        "ratings": "7,1,4.0,946684800\n8,1,5,946684799\n7,2,3.5,946684801\n7,2,oops,946684801\n",
        "tags": '7,2,"slow, sad",946684700\n',
    }
    for feed, text in delivery.items():
        os.makedirs(f"{scratch}/in/{feed}")
        with open(f"{scratch}/in/{feed}/{feed}.csv", "w") as f:
            f.write(text)
    out = f"{scratch}/out"
    with pytest.raises(ValueError):
        run_from_files(spark, None, out, "ranking", "trend", genre="../x", delivered=f"{scratch}/in")
    assert not os.path.exists(out)
    paths = run_from_files(spark, None, out, "ranking", "activity", "trend", delivered=f"{scratch}/in", oldest_first=True)
    assert [[r["value"] for r in spark.read.text(p).collect()] for p in paths] == [
        ["(Dawn (1990),(2,4.5))", "(Dusk, The (1991),(1,3.5))"],
        ["(Fri Dec 31 23:58:20 UTC 1999,(Dusk, The (1991),slow, sad))", "(Sat Jan 01 00:00:00 UTC 2000,(Dawn (1990),4.0))",
         "(Sat Jan 01 00:00:01 UTC 2000,(Dusk, The (1991),3.5))"],
        ["(1999,1)", "(2000,1)"]]
    assert spark.read.parquet(f"{out}/quarantine/ranking/ratings").select("line_no", "reason").collect() == [(4, "bad_rating")]
    with pytest.raises(FileExistsError):
        run_from_files(spark, None, out, "trend", genre="action", delivered=f"{scratch}/in")
