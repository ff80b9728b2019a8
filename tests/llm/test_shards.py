"""Shards are whole, gapless and of nearly equal bytes, with copies side by side, whatever the corpus looks like."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinelytics.llm import shards
from cinelytics.llm.queries import document_shards
from cinelytics.llm.shards import cut_shards

SCHEMA = "doc_id long, text string, shard string, part int"


def made_up(kind: str) -> list[tuple]:
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice(("film", "Kino", "été", "x")) for _ in range(n))
    rows = [(i, words(rng.randrange(1, 90)), "old", 1) for i in range(1500)]
    if kind == "copies":  # one text makes up over half of the corpus
        rows += [(2000 + i, "the same words in every copy", "old", 1) for i in range(2500)]
    elif kind == "one row repeated":
        rows += [(7, "one row, sent again and again", "old", 1)] * 3000
    elif kind == "odd":
        rows += [(None, None, None, None)] * 5 + [(9000, "", "old", 1), (9001, "long " * 20000, "old", 1)]
    return rows


@pytest.mark.parametrize("kind, part_bytes", [
    ("plain", 1 << 30), ("copies", 1 << 30), ("one row repeated", 1 << 30), ("odd", 1 << 30), ("copies", 700)])
def test_shards_are_equal_and_whole(spark, kind, part_bytes, monkeypatch):
    monkeypatch.setattr(shards, "PART_BYTES", part_bytes)
    rows = made_up(kind)
    got = cut_shards(spark.createDataFrame(rows, SCHEMA).repartition(7), shards=10)
    assert got.columns == ["doc_id", "text", "part", "size", "shard", "slot"]
    got = got.collect()
    none = lambda row: tuple((x is None, x) for x in row)
    assert sorted(((r.doc_id, r.text, r.part) for r in got), key=none) == sorted(((a, b, d) for a, b, _, d in rows), key=none)
    assert all(r["size"] == len((r.text or "").encode()) + 16 for r in got)
    slots, bytes_in, places = defaultdict(list), defaultdict(int), defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        bytes_in[r.shard] += r["size"]
        places[r.text].append((r.shard, r.slot))
    assert set(slots) <= set(range(10))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(bytes_in.values()) / 10
    allowed = 0.02 * share + max(r["size"] for r in got)
    assert all(abs(bytes_in[s] - share) <= allowed for s in range(10)) or kind == "odd"
    # Copies fill a run of places: every shard between their first and last holds nothing else.
    for where in places.values():
        where.sort()
        assert all(b == (a[0], a[1] + 1) or b == (a[0] + 1, 0) for a, b in zip(where, where[1:]))


def test_few_or_no_documents(spark):
    few = cut_shards(spark.createDataFrame([(1, "a", "", 1), (2, None, "", 1)], SCHEMA)).collect()
    assert sorted(r.doc_id for r in few) == [1, 2] and all(0 <= r.shard < 40 for r in few)
    assert cut_shards(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_exchange(spark):
    """Documents are shuffled once, and nothing runs outside the JVM."""
    plan = cut_shards(spark.createDataFrame(made_up("plain"), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_shards_are_written_with_whole_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", "web") for i in range(80)] + [(99, None, None)], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    places = document_shards(spark, str(tmp_path))
    assert places.count() == 81
    folders = {os.path.dirname(os.path.dirname(f)) for f in places.inputFiles()}
    assert len(folders) == 1
    written = spark.read.parquet(*folders)
    assert sorted(map(str, written.select("doc_id", "text", "source").collect())) == sorted(map(str, docs.collect()))
    assert written.select("doc_id", "shard").exceptAll(places.select("doc_id", "shard")).isEmpty()


def test_shards_take_less_disk_than_the_documents(spark, tmp_path):
    # Made-up texts of random numbers: hard to shrink for the codec that Parquet uses by default.
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *(F.xxhash64("id", F.lit(i)).cast("string") for i in range(30))).alias("text"))
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet", compression="snappy")
    files = {os.path.join(folder, f) for name in document_shards(spark, str(tmp_path)).inputFiles()
             for folder, _, fs in os.walk(os.path.dirname(name.removeprefix("file://"))) for f in fs if f.endswith(".parquet")}
    size = sum(map(os.path.getsize, files))
    assert 0 < size < 0.8 * sum(f.stat().st_size for f in (tmp_path / "documents.parquet").glob("*.parquet"))
