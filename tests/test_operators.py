"""Operators against brute-force versions on small inputs built here, odd rows included."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from cinelytics.operators.ordering import with_positions, with_running_sums
from cinelytics.operators.relational import dealt_for_groups
from cinelytics.operators.sessions import sessionize
from cinelytics.operators.sketches import approx_distinct, heavy_tags, value_quantiles
from cinelytics.plans import approx, quality, tags as tag_plans, usage
from cinelytics.plans.merges import merge_rating_events
from cinelytics.sources.tables import RATINGS_SCHEMA, TableSet
from tests.conftest import duck


def py_sessions(events, gap=1800):
    out = {}
    by_user = {}
    for u, e, k in events:
        if e is not None:
            by_user.setdefault(u, []).append((e, k))
    for u, evs in by_user.items():
        evs.sort()
        start = prev = None
        for e, k in evs:
            if prev is None or e - prev > gap:
                start = e
                out[(u, start)] = [start, e, 0, 0]
            s = out[(u, start)]
            s[1] = e
            s[2 if k == "rating" else 3] += 1
            prev = e
    return {(u, s): tuple(v) for (u, s), v in out.items()}


def test_sessions_cross_day_boundaries(spark):
    day = 86400
    # Made-up events: a session running over midnight, a gap of exactly 1800 s
    # (same session), 1801 s (new session), repeats, a null time and a long
    # quiet stretch between days.
    ev = [(1, day - 100, "rating"), (1, day + 1000, "tag"), (1, day + 2800, "rating"),
          (1, day + 4601, "rating"), (1, day + 4601, "rating"), (1, None, "tag"),
          (1, 5 * day, "tag"), (2, 10, "rating"), (2, 10, "tag"), (3, 2 * day - 1, "tag"),
          (3, 2 * day + 1799, "rating"), (3, 3 * day + 1798, "rating")]
    df = spark.createDataFrame(ev, "user_id bigint, epoch_s bigint, kind string")
    got = {(r.user_id, r.session_start): (r.session_start, r.session_end, r._n_rating, r._n_tag)
           for r in sessionize(df).collect()}
    assert got == py_sessions(ev)


def test_sessions_on_odd_tables(spark, data_root):
    tables = f"{data_root}/odd"
    r = pd.read_parquet(f"{tables}/ratings.parquet")
    t = pd.read_parquet(f"{tables}/tags.parquet")
    ev = [(u, None if pd.isna(e) else int(e), "rating") for u, e in zip(r.user_id, r.epoch_s)]
    ev += [(u, None if pd.isna(e) else int(e), "tag") for u, e in zip(t.user_id, t.epoch_s)]
    got = {(x.user_id, x.session_start): (x.session_start, x.session_end, x.ratings, x.tags)
           for x in usage.user_sessions(spark, tables).collect()}
    assert got == py_sessions(ev)


def py_components(edges, users):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        a, b = find(("u", u)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for u in users:
        groups.setdefault(find(("u", u)), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_components_on_odd_tables(spark, data_root):
    tables = f"{data_root}/odd"
    r = pd.read_parquet(f"{tables}/ratings.parquet")
    edges = [(u, m) for u, m in zip(r.user_id, r.movie_id) if m is not None]
    want = py_components(edges, set(r.user_id))
    got = {x.user_id: (x.component, x.size) for x in usage.user_movie_components(spark, tables).collect()}
    assert got == want


def test_positions_and_running_sums(spark):
    rows = [(i % 7, f"t{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "n int, t string").repartition(5)
    pos = with_positions(df, [F.desc("n"), F.asc("t")], "p")
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.n, r.t, r.p) for r in pos.orderBy("p").collect()] == \
        [(n, t, i + 1) for i, (n, t) in enumerate(want)]
    sums = with_running_sums(df, [F.asc("t")], {"s": "n"})
    acc, expect = 0, {}
    for n, t in sorted(rows, key=lambda r: r[1]):
        acc += n
        expect[t] = acc
    assert {r.t: r.s for r in sums.collect()} == expect


def test_value_quantiles(spark):
    rows = [("a", v, c) for v, c in [(1.0, 2), (2.0, 3), (3.0, 5)]] + [("b", 4.0, 1)]
    df = spark.createDataFrame(rows, "g string, v double, n long")
    got = {r.g: (r.lo, r.mid) for r in value_quantiles(df, ["g"], "v", "n", {"lo": 0.25, "mid": 0.5}).collect()}
    assert got == {"a": (2.0, 2.0), "b": (4.0, 4.0)}
    # Ranks of a: 2, 5, 10 of n = 10. The median's exact lower value is 2.0
    # (rank 5 reaches 5); with a tolerance of 0.3 n, 1.0 (rank 2) is close
    # enough for the first quartile (2.5).
    tol = {r.g: r.lo for r in value_quantiles(df, ["g"], "v", "n", {"lo": 0.25}, 0.3).collect()}
    assert tol["a"] == 1.0


def test_genre_quartiles_meet_the_rank_rule(spark, data_root):
    tables = f"{data_root}/sf0.01"
    t = TableSet(spark, tables)
    from cinelytics.operators.relational import explode_genres, used_ratings

    rows = used_ratings(t.ratings()).join(explode_genres(t.movies(), "movie_id"), "movie_id")
    per = {}
    for r in rows.groupBy("genre", "rating").count().collect():
        per.setdefault(r.genre, {})[r.rating] = r["count"]
    for r in approx.approx_median_rating_by_genre(spark, tables).collect():
        hist = per[r.genre]
        n = sum(hist.values())
        for q, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            below = sum(c for x, c in hist.items() if x < v)
            upto = below + hist[v]
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def _norm(s):
    if s is None:
        return None
    t = " ".join(unicodedata.normalize("NFC", s).split()).lower()
    return t or None


def test_heavy_tags_against_exact_counts(spark, data_root):
    tables = f"{data_root}/sf0.1"
    t = pd.read_parquet(f"{tables}/tags.parquet")
    norm = t.tag.map(_norm).dropna()
    n = len(norm)
    exact = norm.value_counts()
    got = {r.tag: r.uses for r in approx.approx_heavy_tags(spark, tables).collect()}
    for tag, c in exact.items():
        if c > 0.01 * n:
            assert tag in got
        if c < 0.005 * n:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * n


def test_heavy_tags_with_tiny_summaries(spark):
    # Made-up stream where one tag dominates and many appear once; k = 5
    # forces the summary to shed counters on every task.
    tags = ["Hot"] * 300 + ["warm "] * 120 + [f"rare {i}" for i in range(400)] + [None, "  "]
    df = spark.createDataFrame([(x,) for x in tags], "tag string").repartition(4)
    got = {r.tag: r.uses for r in heavy_tags(df, share=0.1, k=50).collect()}
    n = 820
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 300) <= n / 51 and abs(got["warm"] - 120) <= n / 51
    assert not any(t.startswith("rare") for t in got)


def test_approx_distinct_small_groups_exact(spark, data_root):
    tables = f"{data_root}/sf0.01"
    r = pd.read_parquet(f"{tables}/ratings.parquet")
    exact = r[r.movie_id.notna()].groupby("movie_id").user_id.nunique()
    got = {x.movie_id: x.raters for x in approx.approx_raters_per_movie(spark, tables).collect()}
    assert set(got) == set(exact.index)
    rel = [abs(got[m] - c) / c for m, c in exact.items()]
    assert all(got[m] == c for m, c in exact.items() if c <= 100)
    assert max(rel) <= 0.15 and sum(x <= 0.05 for x in rel) >= 0.95 * len(rel)
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), "id")
    est = {r.g: r.d for r in df.groupBy("g").agg(approx_distinct("id").alias("d")).collect()}
    assert all(abs(v - 5000 / 3) / (5000 / 3) < 0.05 for v in est.values())


def test_delay_quantiles_and_sample(spark, data_root):
    tables = f"{data_root}/sf0.01"
    r = pd.read_parquet(f"{tables}/ratings.parquet")
    r = r[r.epoch_s.notna()]
    received = (r.received_at - pd.Timestamp(0, tz="UTC")).dt.total_seconds().astype("int64")
    delay = received - r.epoch_s.astype("int64")
    years = pd.to_datetime(r.epoch_s.astype("int64"), unit="s").dt.year
    for row in approx.approx_delay_quantiles(spark, tables).collect():
        d = delay[years == row.year].sort_values().to_numpy()
        n = len(d)
        assert row.rows == n
        for q, v in [(0.5, row.p50), (0.99, row.p99), (0.999, row.p999)]:
            lo = (d < v).sum()
            hi = (d <= v).sum()
            assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1
    s1 = approx.sample_ratings(spark, tables)
    n = TableSet(spark, tables).ratings().count()
    assert abs(s1.count() - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(map(tuple, s1.collect()), key=str) == sorted(
        map(tuple, approx.sample_ratings(spark, tables).collect()), key=str)


def test_dedupe_is_idempotent_and_keeps_nulls(spark):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    # Made-up deliveries: an exact repeat, a re-delivery arriving later, a
    # null-keyed pair and a re-rating with another epoch.
    rows = [(1, "1", "4", 10, t), (1, "1", "4", 10, t), (1, "1", "4", 10, t + dt.timedelta(days=3)),
            (1, None, None, None, t + dt.timedelta(days=1)), (1, None, None, None, t),
            (1, "1", "4", 11, t)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    once = quality.dedupe_deliveries(df)
    twice = quality.dedupe_deliveries(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == 3
    assert once.where("movie_id IS NULL").first().received_at == t


def test_current_rating_merge_any_batches(spark, data_root):
    tables = f"{data_root}/odd"
    ratings = TableSet(spark, tables).ratings()
    whole = quality.current_ratings(ratings)
    cuts = ratings.select(F.unix_seconds("received_at").alias("s")).approxQuantile("s", [0.3, 0.7], 0.0)
    s = F.unix_seconds("received_at")
    parts = [ratings.where(s < cuts[0]), ratings.where((s >= cuts[0]) & (s < cuts[1])),
             ratings.where(s >= cuts[1])]
    state = None
    for p in parts + parts[1:2]:  # the middle batch replayed
        state = merge_rating_events(state, p)
    def key(r):
        return r.user_id, r.movie_id

    assert sorted(whole.collect(), key=key) == sorted(quality.latest_per_movie(state).collect(), key=key)


def test_validate_tags_against_pandas(spark, data_root):
    tables = f"{data_root}/odd"
    t = pd.read_parquet(f"{tables}/tags.parquet")
    ids = set(pd.read_parquet(f"{tables}/movies.parquet").movie_id)

    def reason(r):
        if r.movie_id is None:
            return "movie_id_null"
        if r.movie_id not in ids:
            return "unknown_movie"
        if r.tag is None or r.tag.strip() == "":
            return "tag_empty"
        if pd.isna(r.epoch_s):
            return "epoch_null"
        return None

    want = sorted(((r.user_id, r.movie_id, r.tag, reason(r)) for r in t.itertuples() if reason(r)),
                  key=str)
    got = sorted(((r.user_id, r.movie_id, r.tag, r.reason) for r in
                  quality.validate_tags(spark, tables).collect()), key=str)
    assert got == want


def test_tag_movie_ratings_against_pandas(spark, data_root):
    tables = f"{data_root}/odd"
    t = pd.read_parquet(f"{tables}/tags.parquet")
    r = pd.read_parquet(f"{tables}/ratings.parquet")
    ids = set(pd.read_parquet(f"{tables}/movies.parquet").movie_id)
    from tests.test_delivered_files import _rating

    r["v"] = r.rating.map(lambda x: None if x is None else _rating(x))
    used = r[r.v.notna() & r.movie_id.isin(ids)]
    per_movie = used.groupby("movie_id").v.agg(["count", "sum"])
    t["n"] = t.tag.map(_norm)
    carried = t[t.n.notna() & t.movie_id.isin(ids)][["n", "movie_id"]].drop_duplicates()
    want = {}
    for tag, grp in carried.groupby("n"):
        c = sum(per_movie["count"].get(m, 0) for m in grp.movie_id)
        s = sum(per_movie["sum"].get(m, 0.0) for m in grp.movie_id)
        want[tag] = (len(grp), c, round(s / c, 9) if c else None)
    got = {x.tag: (x.movies, x.ratings, None if x.avg_rating is None else round(x.avg_rating, 9))
           for x in tag_plans.tag_movie_ratings(spark, tables).collect()}
    assert got == want


def test_rating_sample_does_not_depend_on_the_split_size(spark, data_root):
    from cinelytics.plans.approx import sample_ratings

    samples = []
    for size in ("128m", "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            samples.append(sorted(map(str, sample_ratings(spark, f"{data_root}/sf0.01", fraction=0.05).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and samples[0]


def test_daily_distinct_users_are_close(spark, sf001):
    exact = dict(duck(sf001).execute("""
        SELECT DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER), count(DISTINCT user_id)
        FROM (SELECT user_id, epoch_s FROM ratings UNION ALL SELECT user_id, epoch_s FROM tags)
        WHERE epoch_s IS NOT NULL GROUP BY 1""").fetchall())
    exact = {getattr(day, "date", lambda: day)(): n for day, n in exact.items()}
    got = {r.day: r.users for r in approx.approx_daily_distinct_users(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    off = [abs(got[d] - n) / n for d, n in exact.items()]
    assert max(off) <= 0.15 and sum(x > 0.05 for x in off) <= 0.05 * len(off)
    assert all(got[d] == n for d, n in exact.items() if n <= 100)


def test_grouping_by_rare_keys_has_many_tasks(spark):
    rows = spark.range(0, 1000, 1, 2).select((F.col("id") % 400).alias("user_id"))
    dealt = dealt_for_groups(rows, "user_id")
    assert dealt.rdd.getNumPartitions() == 32
    per_task = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("user_id").alias("users"))
    assert per_task.agg(F.sum("users"), F.max("users") < 40).first() == (400, True)
