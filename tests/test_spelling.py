"""Groups of misspelled tags equal those found by comparing all pairs."""

from __future__ import annotations

import random

import pytest

from cinelytics.plans.tags import spelling_groups, tag_frequency, tag_spelling_groups


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_all_pairs(uses: dict[str, int]) -> list[tuple]:
    tags, group = sorted(uses, key=len), {t: t for t in uses}

    def top(t: str) -> str:
        while group[t] != t:
            t = group[t]
        return t

    for i, a in enumerate(tags):
        most = 0 if len(a) < 4 else 1 if len(a) < 8 else 2
        for b in tags[i + 1 :]:
            if len(b) - len(a) > most:
                break
            if top(a) != top(b) and edits(a, b) <= most:
                group[top(a)] = top(b)
    members: dict[str, list[str]] = {}
    for t in uses:
        members.setdefault(top(t), []).append(t)
    return sorted((t, uses[t], min(m, key=lambda x: (-uses[x], x)), sum(uses[x] for x in m)) for m in members.values() for t in m)


def test_made_up_misspellings(spark):
    rng = random.Random(5)
    words = ["abc", "abcd", "noir", "classic", "based on a book", "ünïcödé 🎬 film", "thought-provoking story of a family"]
    words += ["".join(rng.choice("ab") for _ in range(n)) for n in (3, 4, 5, 6, 7, 7, 8, 8, 9, 10, 11) for _ in range(4)]
    uses = {}
    for _ in range(500):
        letters = list(rng.choice(words))
        for _ in range(rng.randrange(5)):
            i = rng.randrange(len(letters))
            letters[i : i + rng.randrange(2)] = rng.choice(("", "b", "é"))
            letters = letters or ["x"]
        uses["".join(letters)] = rng.randrange(1, 5)
    got = spelling_groups(spark.createDataFrame(list(uses.items()), "tag string, uses long"))
    assert sorted(map(tuple, got.collect())) == by_all_pairs(uses)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_of_the_tag_table(spark, data_root, folder):
    uses = {r.tag: r.uses for r in tag_frequency(spark, f"{data_root}/{folder}").collect()}
    assert sorted(map(tuple, tag_spelling_groups(spark, f"{data_root}/{folder}").collect())) == by_all_pairs(uses)


def test_no_tags(spark):
    assert spelling_groups(spark.createDataFrame([], "tag string, uses long")).collect() == []
