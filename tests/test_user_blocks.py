"""Ratings packed by user give the sums that joins give."""

from __future__ import annotations

import pyarrow as pa
import pytest

from cinelytics.operators.user_blocks import UserBlocks


def test_sums_over_many_blocks(spark):
    # Made-up ratings: the value is the user's number plus that of the movie.
    rows = [(u, f"m{m}", float(u + m)) for u in range(40) for m in range(12) if (u + m) % 3]
    pairs = spark.createDataFrame([*rows, (None, "m1", 1.0), (1, None, 1.0)], "user_id long, movie_id string, value double")
    blocks = UserBlocks(pairs, ["value"], len(rows), pairs_per_block=50)
    assert 1 < blocks.blocks.count() <= len(rows) // 50 + 1
    factors = spark.createDataFrame([(f"m{m}", float(m)) for m in range(12)], "movie_id string, factor double")

    def work(block, factor):
        users = block.by_user(block.columns["value"] * factor[block.movie])
        return pa.table({"movie_id": block.movies, "back": block.by_movie(users[block.user])})

    got = blocks.visit(factors, work, "movie_id string, back double").groupBy("movie_id").sum("back").collect()
    users = {u: sum(v * int(m[1:]) for w, m, v in rows if w == u) for u in range(40)}
    assert dict(map(tuple, got)) == pytest.approx({f"m{m}": sum(users[u] for u, n, _ in rows if n == f"m{m}") for m in range(12)})
