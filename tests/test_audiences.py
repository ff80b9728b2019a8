"""Bursts equal the best of all choices of spans; estimates of shared raters stay within their bounds."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from cinelytics.plans.audiences import audience_overlap, rating_bursts, shared_raters, strongest_spans
from cinelytics.plans.reports import USED_RATINGS_SQL
from tests.conftest import duck


def best_total(days: list[int], counts: list[int]) -> float:
    """The largest sum of strengths, from all spans between two days."""
    length = days[-1] - days[0] + 1
    rate = sum(counts) / length
    best = [0.0] * (len(days) + 1)
    for j in range(len(days)):
        best[j + 1] = max([best[j]] + [best[i] + sum(counts[i : j + 1]) * math.log(2) - rate * (days[j] - days[i] + 1)
                                       - math.log(length) for i in range(j + 1)])
    return best[-1]


@pytest.mark.parametrize("seed", range(40))
def test_spans_are_the_best(seed):
    rng = random.Random(seed)
    days = sorted(rng.sample(range(rng.choice((30, 400))), rng.randrange(1, 28)))
    counts = [rng.choice((1, 1, 2, 3, 30)) for _ in days]
    spans = strongest_spans(days, counts)
    assert sum(s[3] for s in spans) == pytest.approx(best_total(days, counts))
    assert all(s[3] > 0 and s[0] <= s[1] for s in spans) and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bursts_of_the_rating_table(spark, data_root, folder):
    rows = duck(f"{data_root}/{folder}").execute("""
        SELECT movie_id, epoch_s // 86400 AS day, count(DISTINCT user_id) FROM ratings
        WHERE movie_id IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL ORDER BY ALL""").fetchall()
    movies: dict[str, tuple[list, list]] = {}
    for movie, day, n in rows:
        movies.setdefault(movie, ([], []))[0].append(day)
        movies[movie][1].append(n)
    date = lambda day: datetime.date(1970, 1, 1) + datetime.timedelta(day)
    want = sorted((m, date(a), date(b), n, round(s, 9)) for m, of in movies.items() for a, b, n, s in strongest_spans(*of))
    got = rating_bursts(spark, f"{data_root}/{folder}").collect()
    assert sorted((*r[:4], round(r.strength, 9)) for r in got) == want and want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_raters_are_within_bounds(spark, data_root, folder):
    exact = duck(f"{data_root}/{folder}").execute("WITH " + USED_RATINGS_SQL + """,
        r AS (SELECT DISTINCT m.title, u.user_id FROM used u JOIN movies m ON u.movie_id = m.movie_id),
        t AS (SELECT m.title FROM used u JOIN movies m ON u.movie_id = m.movie_id
              GROUP BY 1 ORDER BY count(*) DESC, m.title LIMIT 200),
        n AS (SELECT title, count(*) AS n FROM r SEMI JOIN t USING (title) GROUP BY title),
        b AS (SELECT x.title AS a, y.title AS b, count(*) AS together FROM r x JOIN r y ON x.user_id = y.user_id AND x.title < y.title GROUP BY ALL)
        SELECT x.title, y.title, coalesce(together, 0) AS together, x.n + y.n - coalesce(together, 0)
        FROM n x JOIN n y ON x.title < y.title LEFT JOIN b ON b.a = x.title AND b.b = y.title""").fetchall()
    got = {(r.title, r.other_title): r.shared for r in audience_overlap(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == {(a, b) for a, b, _, _ in exact}
    off = [abs(got[a, b] - both) / (0.05 * math.sqrt(both * either) + 1) for a, b, both, either in exact]
    assert sum(x > 1 for x in off) <= 0.01 * len(off) and max(off) <= 3


def test_shared_raters_of_full_sketches(spark):
    """Far more users than a sketch holds; made-up audiences that share every third user."""
    ids = spark.range(300_000)
    rows = ids.selectExpr("id AS user_id", "'1' AS movie_id", "'4' AS rating").unionByName(
        ids.selectExpr("id * 3 AS user_id", "'2' AS movie_id", "'4' AS rating"))
    movies = spark.createDataFrame([("1", "A", ""), ("2", "B", ""), ("3", "C", "")], "movie_id string, title string, genres string")
    (row,) = shared_raters(movies, rows.unionByName(rows)).collect()
    assert abs(row.shared - 100_000) <= 0.05 * math.sqrt(100_000 * 500_000)
