"""Catalogue entries that are the same film under another title.

Entries with the same words, year and genres are one film. For others that
differ in a letter, in genres or by a year, weights are learned from the
catalogue itself: how often the genres and years of any two entries agree by
chance is counted on random pairs, and how often those of one film agree follows
by expectation maximisation over the pairs with nearly equal names. A remake
with the same name thus stays apart, and a mistyped copy is found.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from cinelytics.functions.text import genre_names
from cinelytics.operators.ordering import reliable_checkpoint
from cinelytics.operators.spelling import each, without
from cinelytics.sources.tables import TableSet

ARTICLES = ("the", "a", "an")
# The last parentheses of a title with four digits in them.
YEAR = r"(?s)^(.*)\(([0-9]{4})\)([^()]*)$"
WORD = re.compile(r"[^\W_]+")


@pandas_udf(T.ArrayType(T.StringType()))
def words_of(names: pd.Series) -> pd.Series:
    """The words of each name in alphabetical order, without case, accents and punctuation."""
    plain = lambda s: "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).lower()
    return names.map(lambda s: sorted(WORD.findall(plain(s or ""))))


def shared_words(a: list[str], b: list[str]) -> int:
    """How many words of two names can be paired up, equal ones first and then those one letter apart."""
    common = Counter(a) & Counter(b)
    rest, others = list((Counter(a) - common).elements()), list((Counter(b) - common).elements())
    forms = lambda w: {w, *(w[:i] + w[i + 1 :] for i in range(len(w)))}
    blanks = lambda w: {w[:i] + "\0" + w[i + 1 :] for i in range(len(w))}
    n = common.total()
    for word in rest:
        like = next((o for o in others if word in forms(o) or o in forms(word) or blanks(word) & blanks(o)), None)
        if like is not None:
            others.remove(like)
            n += 1
    return n


@pandas_udf(T.BooleanType())
def share_most_words(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether more than half of the shorter name's words are in the other name, give or take a letter."""
    return pd.Series([2 * shared_words(list(x), list(y)) > min(len(x), len(y)) for x, y in zip(a, b)], dtype=bool)


def entries(movies: DataFrame) -> DataFrame:
    """(movie_id, year, genres, words, core): ``core`` are the words without articles."""
    year = F.regexp_extract("title", YEAR, 2)
    name = F.when(year != "", F.concat(F.regexp_extract("title", YEAR, 1), F.regexp_extract("title", YEAR, 3))).otherwise(F.col("title"))
    named = movies.select("movie_id", F.nullif(year, F.lit("")).cast("int").alias("year"), "genres", words_of(name).alias("words"))
    return named.withColumn("core", F.filter("words", lambda w: ~w.isin(*ARTICLES)))


def name_keys(words: Column, year: Column) -> Column:
    """Codes of a name with a letter of one of its words left out; names up to a letter apart share one.

    Each code is given for the year and the next, so that years one apart share one too.
    """
    places = F.array_distinct(F.array(F.coalesce(year, F.lit(-9)), F.coalesce(year + 1, F.lit(-9))))
    others = lambda i: F.concat_ws(" ", F.slice(words, F.lit(1), i - 1), F.slice(words, i + 1, F.size(words)))
    # A changed letter can move a word in the alphabet, so the rest is put before it.
    forms = each(1, F.size(words), lambda i: F.transform(
        F.concat(F.array(words[i - 1]), each(1, F.length(words[i - 1]), lambda k: without(words[i - 1], k))),
        lambda form: F.xxhash64(others(i), form)))
    return F.flatten(F.transform(places, lambda y: F.transform(F.array_distinct(F.flatten(forms)), lambda f: F.xxhash64(f, y))))


def agreement(a: str, b: str) -> list[Column]:
    """How well two entries agree: genres (0 none shared, 1 some, 2 all), year (0 or 1), words (0 or 1)."""
    genres = lambda x: genre_names(F.col(f"{x}.genres"))
    same = F.sort_array(genres(a)) == F.sort_array(genres(b))
    return [F.when(same, 2).when(F.arrays_overlap(genres(a), genres(b)), 1).otherwise(0).alias("genres"),
            F.col(f"{a}.year").eqNullSafe(F.col(f"{b}.year")).cast("int").alias("year"),
            (F.col(f"{a}.core") == F.col(f"{b}.core")).cast("int").alias("words")]


def learn_matches(pairs: dict[tuple, int], chance: dict[tuple, int], rounds: int = 100) -> dict[tuple, float]:
    """The odds that two entries are one film, for the agreements (genres, year, words) at which they are above 1.

    ``pairs`` counts the agreements of pairs with nearly equal names, ``chance``
    those (genres, year) of random pairs at most a year apart. Features count
    independently. One observation is added to each case, so that none is ruled out.
    """
    levels = ((0, 1, 2), (0, 1), (0, 1))
    share = lambda counts, k: {v: (counts.get(v, 0.0) + 1) / (sum(counts.values()) + len(levels[k])) for v in levels[k]}

    def by_level(weights: dict[tuple, float], k: int) -> dict[int, float]:
        found = Counter()
        for case, n in weights.items():
            found[case[k]] += n
        return found

    apart = [share(by_level(chance, 0), 0), share(by_level(chance, 1), 1), {0: 0.5, 1: 0.5}]
    same = [{0: 0.05, 1: 0.15, 2: 0.8}, {0: 0.1, 1: 0.9}, {0: 0.5, 1: 0.5}]
    films = 0.5
    odds = lambda case: films / (1 - films) * math.prod(same[k][v] / apart[k][v] for k, v in enumerate(case))
    for _ in range(rounds):
        likely = {case: n * odds(case) / (1 + odds(case)) for case, n in pairs.items()}
        films = (sum(likely.values()) + 1) / (sum(pairs.values()) + 2)
        same = [share(by_level(likely, k), k) for k in range(3)]
        # How alike the names of different films are cannot be seen in random pairs.
        apart[2] = share(by_level({case: n - likely[case] for case, n in pairs.items()}, 2), 2)
    return {case: odds(case) for case in product(*levels) if odds(case) > 1}


def nearly_equal_names(films: DataFrame) -> DataFrame:
    """(a, b): structs of two films, the one with the smaller id first, that may be one."""
    film = F.struct("film_id", "year", "genres", "core")
    keyed = films.where("size(core) > 0").select(film.alias("a"), F.explode(name_keys(F.col("words"), F.col("year"))).alias("key"))
    ids = keyed.select("key", F.col("a.film_id").alias("a"))
    pairs = ids.join(ids.withColumnRenamed("a", "b"), "key").where("a < b").select("a", "b").distinct()
    numbers = lambda x: F.filter(F.col(f"{x}.core"), lambda w: w.rlike(r"^\d+$"))
    side = lambda x: films.select(F.col("film_id").alias(x), film.alias(f"{x}_film"))
    found = pairs.join(side("a"), "a").join(side("b"), "b").select(F.col("a_film").alias("a"), F.col("b_film").alias("b"))
    return found.where((numbers("a") == numbers("b")) & share_most_words("a.core", "b.core"))


def random_pairs(films: DataFrame) -> DataFrame:
    """(a, b): each film with the next one of its year, or of a year next to it, in an order without meaning."""
    film = F.struct("film_id", "year", "genres", "core")
    group = Window.partitionBy(F.floor(F.col("year") / 2), F.pmod(F.xxhash64("film_id"), F.lit(64))).orderBy(F.xxhash64("film_id", F.lit(1)))
    return films.select(film.alias("a"), F.lead(film).over(group).alias("b")).where("b is not null")


def mutual_best(links: DataFrame) -> DataFrame:
    """Links (a, b, odds) to which neither end has a better alternative."""
    best = links.select(F.explode(F.array("a", "b")).alias("end"), "odds").groupBy("end").agg(F.max("odds").alias("best"))
    kept = lambda found, end: found.join(best.withColumnRenamed("end", end), end).where("odds = best").drop("best")
    return kept(kept(links, "a"), "b").select("a", "b")


def chosen_films(links: DataFrame) -> DataFrame:
    """(member, film): every linked entry under the film it belongs to, never through a third entry.

    ``links`` has a < b. Entries smaller than all they are linked to stand for a
    film and take what is linked to them; then the same is done for the rest.
    """
    taken = None
    while not links.isEmpty():
        heads = reliable_checkpoint(links.select(F.col("a").alias("film")).distinct().join(
            links.select(F.col("b").alias("film")), "film", "left_anti"))
        found = links.join(heads, links["a"] == heads["film"]).groupBy(F.col("b").alias("member")).agg(F.min("film").alias("film"))
        taken = found if taken is None else taken.unionByName(found)
        settled = heads.select("film").union(found.select("member"))
        links = reliable_checkpoint(links.join(settled.toDF("a"), "a", "left_anti").join(settled.toDF("b"), "b", "left_anti"))
    return taken if taken is not None else links.select(F.col("b").alias("member"), F.col("a").alias("film"))


def same_films(movies: DataFrame) -> DataFrame:
    """(movie_id, film_id): every catalogue entry with the smallest id, as text, among those of its film.

    Entries more than a year apart, with other numbers in their names or with at
    most half of the shorter name's words in common are never one film, whatever
    lies between them.
    """
    named = entries(movies)
    alone = F.when(F.size("core") == 0, F.col("movie_id"))
    films = Window.partitionBy("year", "genres", "core", alone)
    named = reliable_checkpoint(named.withColumn("film_id", F.min("movie_id").over(films)))
    films = named.where("movie_id = film_id")
    pairs = reliable_checkpoint(nearly_equal_names(films).select("a", "b", *agreement("a", "b")))
    counted = {tuple(r)[:3]: r["count"] for r in pairs.groupBy("genres", "year", "words").count().collect()}
    chance = {tuple(r)[:2]: r["count"] for r in random_pairs(films).select(*agreement("a", "b")[:2]).groupBy("genres", "year").count().collect()}
    odds = F.coalesce(*(F.when((F.col("genres") == g) & (F.col("year") == y) & (F.col("words") == w), n)
                        for (g, y, w), n in learn_matches(counted, chance).items()), F.lit(None).cast("double"))
    same = reliable_checkpoint(pairs.select(F.col("a.film_id").alias("a"), F.col("b.film_id").alias("b"), odds.alias("odds"))
                               .where("odds is not null"))
    chosen = reliable_checkpoint(chosen_films(reliable_checkpoint(mutual_best(same))))
    # Two entries may each be like a third and still not be like each other: the later one goes.
    facts = films.select(F.col("film_id").alias("member"), "year", "core")
    members = reliable_checkpoint(chosen.join(facts, "member"))
    x, y = members.alias("x"), members.alias("y")
    unlike = (F.abs(F.col("x.year") - F.col("y.year")) > 1) | ~share_most_words("x.core", "y.core")
    misplaced = x.join(y, F.col("x.film") == F.col("y.film")).where("x.member < y.member").where(unlike).select(F.col("y.member").alias("member"))
    final = chosen.join(misplaced, "member", "left_anti")
    return named.join(final.withColumnRenamed("member", "film_id"), "film_id", "left").select(
        "movie_id", F.coalesce("film", "film_id").alias("film_id"))


def same_film_entries(spark: SparkSession, tables: str) -> DataFrame:
    return same_films(TableSet(spark, tables).movies())
