"""Movie scores corrected for lenient users equal a direct solution of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from cinelytics.plans.fair_ranking import fair_movie_scores, movie_merits
from tests.conftest import duck


def solved_directly(rows: list[tuple[int, str, float]], shrinkage: float = 5.0) -> dict[str, float]:
    users = {u: i for i, u in enumerate(sorted({r[0] for r in rows}))}
    movies = {m: len(users) + i for i, m in enumerate(sorted({r[1] for r in rows}))}
    mean = sum(r[2] for r in rows) / len(rows)
    left, right = shrinkage * np.eye(len(users) + len(movies)), np.zeros(len(users) + len(movies))
    for user, movie, rating in rows:
        at = [users[user], movies[movie]]
        left[np.ix_(at, at)] += 1
        right[at] += rating - mean
    values = np.linalg.solve(left, right)
    return {m: mean + values[i] for m, i in movies.items()}


def test_scores_of_lenient_and_strict_users(spark):
    # Made up for the test: user 1 is lenient, user 2 strict; both saw 'both', each saw one film alone.
    rows = [(1, "both", 5.0), (2, "both", 2.0), (1, "a", 4.0), (2, "b", 4.0), (2, "b", 4.0)]
    got = {r.movie_id: r for r in movie_merits(spark.createDataFrame(rows, "user_id long, movie_id string, rating double")).collect()}
    assert {m: r.score for m, r in got.items()} == pytest.approx(solved_directly(rows), abs=1e-9)
    assert got["b"].score > got["a"].score and got["b"].rating_count == 2


def test_no_ratings_give_no_scores(spark):
    assert movie_merits(spark.createDataFrame([], "user_id long, movie_id string, rating double")).collect() == []


def test_scores_of_a_table_match_the_direct_solution(spark, sf0001):
    rows = duck(sf0001).execute("""
        SELECT r.user_id, r.movie_id, try_cast(trim(r.rating) AS double) v FROM ratings r JOIN movies USING (movie_id)
        WHERE regexp_full_match(trim(r.rating), '[0-9]+([.][0-9]+)?') AND v BETWEEN 0.5 AND 5 AND v * 2 = floor(v * 2)""").fetchall()
    got = {r.movie_id: r.score for r in fair_movie_scores(spark, sf0001).collect()}
    assert got == pytest.approx(solved_directly(rows), abs=1e-8)
