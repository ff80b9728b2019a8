"""Mistyped copies of catalogue entries are found, and entries that must or must not be one film are treated so."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from cinelytics.plans.same_films import same_films, shared_words
from cinelytics.sources.tables import TableSet


def parse(title: str) -> tuple[int | None, list[str]]:
    at = title.rfind("(")
    found = re.match(r"\(([0-9]{4})\)", title[at:]) if at >= 0 else None
    name = title[:at] + title[at + 6 :] if found else title
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)).lower()
    return int(found[1]) if found else None, [w for w in re.findall(r"[^\W_]+", plain) if w not in ("the", "a", "an")]


def check_rules(rows: list[tuple], film: dict[str, str]) -> None:
    equal, members = defaultdict(set), defaultdict(list)
    for movie_id, title, genres in rows:
        year, words = parse(title)
        if words:
            equal[year, genres, tuple(sorted(words))].add(film[movie_id])
        members[film[movie_id]].append((movie_id, year, words))
    assert all(len(ids) == 1 for ids in equal.values())
    numbers = lambda words: Counter(w for w in words if w.isdigit())
    for film_id, found in members.items():
        assert film_id == min(m for m, _, _ in found)
        for i, (_, year, words) in enumerate(found):
            for _, other_year, others in found[:i]:
                assert None in (year, other_year) or abs(year - other_year) <= 1
                assert numbers(words) == numbers(others)
                assert 2 * shared_words(words, others) > min(len(words), len(others))


def with_a_letter_changed(title: str, rng: random.Random) -> str:
    end = title.rfind("(") if re.search(r"\([0-9]{4}\)\s*$", title) else len(title)
    i = rng.choice([i for i, c in enumerate(title[:end]) if c.isalpha()])
    return title[:i] + rng.choice(("", rng.choice("bdkmruz"), title[i] + rng.choice("bdkmruz"))) + title[i + 1 :]


@pytest.mark.parametrize("folder, seed", [("sf0.1", 1), ("sf0.01", 2), ("odd", 3)])
def test_mistyped_copies_are_found(spark, data_root, folder, seed):
    movies = TableSet(spark, f"{data_root}/{folder}").movies()
    rows, rng = [tuple(r) for r in movies.collect()], random.Random(seed)
    # Made-up copies of a twentieth of the entries, each with one letter changed, dropped or added.
    originals = rng.sample([r for r in rows if any(c.isalpha() for c in r[1])], max(len(rows) // 20, 5))
    copies = [(f"9{i:06}", with_a_letter_changed(r[1], rng), r[2]) for i, r in enumerate(originals)]
    film = {r.movie_id: r.film_id for r in same_films(spark.createDataFrame(rows + copies, movies.schema)).collect()}
    assert film.keys() == {r[0] for r in rows + copies}
    found = sum(film[c[0]] == film[r[0]] for c, r in zip(copies, originals))
    assert found >= 0.9 * len(copies)
    check_rules(rows + copies, film)


def test_remakes_stay_apart(spark, sf001):
    movies = TableSet(spark, sf001).movies()
    rows = [tuple(r) for r in movies.collect()]
    made_up = [("x1", "Tower, The (1950)", "Drama|War"), ("x2", "The Tower (1950)", "Drama|War"), ("x3", "The Tower (1990)", "Drama|War"),
               ("x4", "Tower 2 (1950)", "Drama|War"), ("x5", "The (1950)", "War"), ("x6", "A (1950)", "War"), ("x7", "", "War")]
    film = {r.movie_id: r.film_id for r in same_films(spark.createDataFrame(rows + made_up, movies.schema)).collect()}
    assert [film[m[0]] for m in made_up] == ["x1", "x1", "x3", "x4", "x5", "x6", "x7"]


def test_no_movies(spark):
    assert same_films(spark.createDataFrame([], "movie_id string, title string, genres string")).collect() == []
