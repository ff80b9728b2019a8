"""Near copies, repeated passages and benchmark leaks against plain-Python versions on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cinelytics.llm.benchmark import find_items
from cinelytics.llm.components import connected_components
from cinelytics.llm.near_copies import near_copies
from cinelytics.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def make_texts(seed: int, n: int = 120) -> list[str | None]:
    """Made-up texts with copies, near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("la", "Mé", "to", "zu", "ri") for b in ("n", "ke", "sto", "9", "ß", "x-y")]
    passage = [rng.choice(vocabulary) for _ in range(70)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "x" * 5000, "a " * 3000]
    while len(texts) < n:
        kind = rng.randrange(4)
        words = [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 160))]
        if kind == 0 and texts[-1]:
            words = texts[-1].split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "changed"
        elif kind == 1:
            at = rng.randrange(20)
            words[at:at] = passage[at : at + rng.randrange(45, 60)]
        texts.append(rng.choice((" ", "\n", "  ")).join(words))
    return texts


@pytest.fixture(scope="module", params=[1, 2])
def documents(spark, request):
    rows = list(enumerate(make_texts(request.param)))
    random.Random(0).shuffle(rows)
    # Extra columns with names that the jobs use themselves.
    df = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, id string, code long").repartition(5)
    return dict(rows), df


def components(nodes, links) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_match_all_pairs(documents, size):
    texts, df = documents
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = ({tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
                   or ({tuple(words)} if words else set()))
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = {r["doc_id"]: r for r in near_copies(df, size=size).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}
    assert len(set(expected.values())) < len(expected)


@pytest.mark.parametrize("levels", [1, 2])
def test_repeated_passages_match_brute_force(documents, levels):
    texts, df = documents
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(df, levels=levels).collect()}
    assert found == expected
    assert any(n for _, n, _ in expected.values())


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_items_match_brute_force(spark, documents, block_bytes):
    texts, df = documents
    long_text = next(t for t in texts.values() if t and 60 < len(t.split()) < 200)
    items = [(1, " ".join(long_text.split()[5:30])), (2, "one"), (2, "TWO words!"), (3, None), (4, ""), (None, "changed"),
             (10, " ".join(long_text.upper().split()[:9])), (11, "never said anywhere at all " * 30)]
    found = {r["doc_id"]: r for r in find_items(df, spark.createDataFrame(items, "item_id long, text string"),
                                                block_bytes=block_bytes).collect()}
    windows = {}
    for item, text in items:
        words = ITEM_WORD.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item)
    for i, text in texts.items():
        words = ITEM_WORD.findall((text or "").translate(LOWER))
        hit, named = set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    named |= owners
        r = found[i]
        runs = {k for a, b in zip(r["hits"][::2], r["hits"][1::2]) for k in range(a, b)}
        assert (r["n_words"], runs, r["items"]) == (len(words), hit, sorted(str(n) for n in named - {None}))
        assert r["id"] == "x" and r["code"] == i


def test_word_jobs_on_null_and_repeated_ids(spark):
    text = " ".join(f"w{k}" for k in range(60))
    df = spark.createDataFrame([(None, text), (3, text), (3, text), (3, "other"), (7, text)], "doc_id long, text string")
    copies = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_copies(df).collect())
    assert copies == [(0, 3), (3, 3), (3, 3), (3, 3), (7, 3)]
    removed = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeats(df).collect())
    assert removed == [(0, 0), (3, 0), (3, 0), (3, 0), (7, 60)]


def test_word_jobs_on_empty_tables(spark, documents):
    _, df = documents
    none = df.where("false")
    assert near_copies(none).collect() == [] and remove_repeats(none).collect() == []
    assert find_items(none, none.select("doc_id", "text"), item_id="doc_id").collect() == []
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_items(df, items).where(F.size("hits") > 0).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    ring = [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)]
    links = [rng.choice(((a, b), (b, a))) for a, b in chain + star + ring + ring + [(5000, 5000)]]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()}
    assert found == components({n for link in links for n in link}, links)
